"""Brute-force reference implementations of the corpus operators. Rows are (id, text, source)."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, width: int) -> list:
    sequence = sequence if isinstance(sequence, bytes) else tuple(sequence)
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def coverage_mask(sequence, width: int, predicate) -> bytearray:
    """Return a mask of the elements covered by any window that satisfies ``predicate``."""
    mask = bytearray(len(sequence))
    for start, window in enumerate(windows(sequence, width)):
        if predicate(window):
            mask[start : start + width] = b"\1" * width
    return mask


def near_duplicates(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    sequences = [split_words(lower(text)) for _, text, _ in rows]
    shingle_sets = [
        set(windows(words, min(5, len(words)))) if words else set()
        for words in sequences
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            old_label, new_label = labels[a], labels[b]
            labels = [new_label if label == old_label else label for label in labels]
    result = []
    for (doc_id, _, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        component_id = min(member_ids, default=None)
        result.append((doc_id, len(shingles), component_id, doc_id == component_id))
    return result


def url_verdict(url: str | None, rules: list) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups() if separator else ("", "")
    host = lower(host)
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    if not matching_rules:
        return host, path, None, "allow"
    best_rule = max(
        matching_rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "block"),
    )
    return host, path, best_rule.host + best_rule.path, best_rule.verdict


def repeated_passages(rows: list[tuple], width: int) -> list[tuple]:
    first_doc_ids = {}
    for doc_id, text, _ in sorted(
        (r for r in rows if r[0] is not None), key=lambda r: r[0]
    ):
        for window in windows(split_words(text), width):
            first_doc_ids.setdefault(window, doc_id)
    result = []
    for doc_id, text, _ in rows:
        words = split_words(text)
        removed_mask = coverage_mask(
            words, width, lambda w: doc_id is not None and first_doc_ids[w] < doc_id
        )
        kept_words = [word for word, flag in zip(words, removed_mask) if not flag]
        result.append((doc_id, len(words), sum(removed_mask), " ".join(kept_words)))
    return result


def repeated_bytes(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(window for data in texts for window in windows(data, width))
    result = []
    for (doc_id, _, _), data in zip(rows, texts):
        removed_mask = coverage_mask(data, width, lambda window: counts[window] > 1)
        kept_bytes = bytes(byte for byte, flag in zip(data, removed_mask) if not flag)
        result.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                sum(flag for flag, _ in groupby(removed_mask)),
                kept_bytes,
            )
        )
    return result


def contamination(
    rows: list[tuple], items: list[tuple], width: int = 13
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    result = []
    for doc_id, text, _ in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        result.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return result


def common_lines(rows: list[tuple], min_documents: int = 10) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    documents = {(doc_id, text or "") for doc_id, text, _ in rows}
    counts = Counter(
        k for _, text in documents for k in set(map(normalize, text.split("\n"))) if k
    )
    result = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if counts[normalize(line)] < min_documents]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def quality(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, five counts, ``base_failed``, ``kept`` and text without boilerplate."""

    def normalize(line: str) -> tuple:
        return tuple(split_words(lower(line)))

    documents = {(doc_id, text or "", host) for doc_id, text, host in rows}
    docs_per_host = Counter(host for _, _, host in documents)
    counts = Counter(
        (h, k)
        for _, text, h in documents
        for k in set(map(normalize, text.split("\n")))
    )
    boilerplate = {
        (host, k)
        for (host, k), n in counts.items()
        if k and (n > 10 or n >= 5 and 2 * n > docs_per_host[host])
    }
    result = []
    for doc_id, text, host in rows:
        words, lines = split_words(text), (text or "").split("\n")
        trigram_counts = Counter(windows(words, 3))
        n_repeated_words = sum(
            coverage_mask(words, 3, lambda window: trigram_counts[window] > 1)
        )
        n_duplicate_lines = sum(
            n - 1 for line, n in Counter(lines).items() if split_words(line)
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
        kept_text = "\n".join(
            line for line in lines if (host, normalize(line)) not in boilerplate
        )
        is_kept = not base_failed and 2 * len(split_words(kept_text)) >= len(words)
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            n_duplicate_lines,
            n_repeated_words,
        )
        result.append((doc_id, *metrics, base_failed, is_kept, kept_text))
    return result
