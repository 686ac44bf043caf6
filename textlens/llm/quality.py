"""Quality rules based on per-document metrics and per-host boilerplate detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
)

from textlens.llm.corpus import (
    KEY,
    join_findings,
    document_key,
    select_keyed_texts,
    lookup_join,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from textlens.llm.expressions import WHITE_SPACE, array_or_empty, remove_lines
from textlens.llm.sequences import hash_each, isin_sorted, rolling_reduce
from textlens.llm.tasks import make_row_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Removing whitespace and UTF-8 continuation bytes leaves one byte per code point in a word.
_UNCOUNTED_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS) + (
    ", lines array<struct<position: int, line_hash: long, line_words: int>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for ``apply_quality_rules``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams. A line is boilerplate for a host
    if it appears in more than ``max_line_documents`` of the host's documents. To cover small hosts,
    it is also boilerplate if it appears in more than ``max_line_percent`` of them and in at least
    ``min_line_documents``. A document is flagged as ``depleted`` if boilerplate makes up more
    than ``max_removed_percent`` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_percent: int = 50
    min_line_documents: int = 5
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove per-host boilerplate lines and flag short, repetitive or boilerplate-heavy documents.

    Words are split on ASCII whitespace. Across documents, lines are compared by their words with
    A-Z lowercased. Adds these columns:

    - ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in
      ``SYMBOLS``); ``n_dup_lines`` (non-blank lines that duplicate an earlier line); and
      ``n_repeat_words`` (words in trigrams that occur more than once);
    - ``removed_lines`` (zero-based positions), ``n_removed_words`` and ``kept_text``;
    - ``base_failed``, ``depleted`` and ``kept``, which is true if the other two are false.

    A value exactly at a threshold passes. Null or empty text has no words and fails the base rules.
    Null hosts are grouped as one host, and a null id is treated like any other id. Duplicate rows
    count as one document. Long texts are not truncated, empty input gives empty output, and
    existing columns with the output names are overwritten.

    Lines are aggregated by (host, line hash) to avoid skew from large hosts. Texts are shuffled
    only if ``kept_text`` or the text column is selected from the result.
    """
    key = document_key(id_col, text_col) | {"host": col(host_col)}
    profile = make_row_udf(_profile_text, _PROFILE_SCHEMA)(col("text").cast("binary"))
    profiles = checkpoint_and_release_shuffles(
        select_keyed_texts(docs, key, text_col)
        .select(*key, inline(array(profile)))
        .dropDuplicates(list(key))
    )
    lines = profiles.select(*key, inline("lines"))
    boilerplate_by_doc = (
        lookup_join(
            lines,
            _find_boilerplate_lines(profiles, lines, thresholds),
            ["host", "line_hash"],
            "semi",
        )
        .groupBy(*key)
        .agg(
            sort_array(collect_list("position")).alias("removed_lines"),
            F.sum("line_words").alias("n_removed_words"),
        )
    )
    metrics = lookup_join(profiles.drop("lines"), boilerplate_by_doc, list(key), "left")

    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    fails_base_rules = (n_words < thresholds.min_words) | is_repetitive
    is_boilerplate_heavy = (
        100 * n_removed_words > thresholds.max_removed_percent * n_words
    )
    return join_findings(
        docs, checkpoint_and_release_shuffles(metrics), key
    ).withColumns(
        {
            "removed_lines": array_or_empty("removed_lines"),
            "n_removed_words": n_removed_words,
            "kept_text": remove_lines(
                text_or_empty(text_col), array_or_empty("removed_lines")
            ),
            "base_failed": fails_base_rules,
            "depleted": is_boilerplate_heavy,
            "kept": ~fails_base_rules & ~is_boilerplate_heavy,
        }
    )


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``host`` and ``line_hash`` of lines that exceed a document frequency threshold."""
    host_counts = profiles.groupBy("host").agg(count("*").alias("host_documents"))
    line_counts = (
        lines.select("host", "line_hash", *KEY)
        .distinct()
        .groupBy("host", "line_hash")
        .count()
    )
    doc_freq = col("count")
    exceeds_max = doc_freq > thresholds.max_line_documents
    meets_min = doc_freq >= thresholds.min_line_documents
    exceeds_percent = 100 * doc_freq > thresholds.max_line_percent * col(
        "host_documents"
    )
    return lookup_join(
        line_counts.filter(exceeds_max | meets_min), host_counts, ["host"]
    ).filter(exceeds_max | exceeds_percent)


def _profile_text(text: bytes) -> tuple:
    """Compute ``COUNT_COLUMNS`` plus the position, hash and word count of each non-blank line."""
    words = text.split()
    lines = {
        position: line
        for position, line in enumerate(text.split(b"\n"))
        if line.strip()
    }
    line_words = [line.lower().split() for line in lines.values()]
    line_hashes = hash_each([b" ".join(line) for line in line_words]).view(np.int64)
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines.values())),
        _count_repeated_words(words),
        list(zip(lines, line_hashes.tolist(), map(len, line_words))),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = rolling_reduce(hash_each(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    starts = np.flatnonzero(
        isin_sorted(
            ngram_hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
    )
    return int(np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW).sum())
