"""Brute-force reference implementations in plain Python, used to verify the library's results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import regex


class Board:
    """A petition board dataset loaded into memory from a data directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.petitions = sorted(self.table("petitions"), key=lambda row: row.article_id)
        self.kept = [row for row in self.petitions if is_within_vote_bounds(row.votes)]
        self.labels = compute_labels(self.kept)
        split_index = int(len(self.kept) * 0.7)
        self.train, self.test = self.kept[:split_index], self.kept[split_index:]
        self.fragments = {row.fragment for row in self.table("blocked_fragments")} - {
            ""
        }
        self.stop_words = {
            row.word.lower() + suffix
            for row in self.table("stop_words")
            for suffix in (["", "."] if row.list_name == "custom" else [""])
        }

    def table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(Path(self.data_dir, f"{name}.parquet")).to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def tokens(self, title: str | None) -> list[str]:
        raw_tokens = regex.findall(r"[^ \t-\r]+", (title or "").lower())
        return [token for token in raw_tokens if token not in self.stop_words]

    def cloud_tokens(self, title: str | None) -> list[str]:
        short_tokens = [token for token in self.tokens(title) if len(token) <= 10]
        return [
            token
            for token in short_tokens
            if not any(fragment in token for fragment in self.fragments)
        ]

    def terms(self, title: str | None) -> list[str]:
        return ngrams(regex.findall(r"[\p{L}\p{N}_]{2,}", " ".join(self.tokens(title))))

    def vocabulary(
        self, petitions: Iterable, size: int = 2000
    ) -> list[tuple[str, int, int]]:
        return build_vocabulary([self.terms(row.title) for row in petitions], size)

    def training_matrix(self) -> np.ndarray:
        vocabulary = self.vocabulary(self.train)
        idf = np.array(
            [math.log(len(self.train) / doc_freq) + 1 for _, _, doc_freq in vocabulary]
        )
        counts = [Counter(self.terms(row.title)) for row in self.train]
        tfidf = (
            np.array([[count[term] for term, _, _ in vocabulary] for count in counts])
            * idf
        )
        return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)


def is_within_vote_bounds(votes: int | None) -> bool:
    return votes is not None and 100 < votes <= 200_000


def compute_labels(petitions: Iterable) -> dict[int, int]:
    votes = {
        row.article_id: row.votes
        for row in petitions
        if is_within_vote_bounds(row.votes)
    }
    total = sum(votes.values())
    return {article_id: int(n * len(votes) > total) for article_id, n in votes.items()}


def ngrams(words: Sequence[str]) -> list[str]:
    return [
        " ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)
    ]


def build_vocabulary(
    documents: list[list[str]], size: int
) -> list[tuple[str, int, int]]:
    corpus_freq = Counter(term for terms in documents for term in terms)
    doc_freq = Counter(term for terms in documents for term in set(terms))
    ranked_terms = sorted(
        (term for term in corpus_freq if doc_freq[term] >= 2),
        key=lambda term: (-corpus_freq[term], term),
    )
    return [
        (term, corpus_freq[term], doc_freq[term])
        for term in sorted(ranked_terms[:size])
    ]


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def is_near_quantile(estimate: int, values: Sequence[int], quantile: float) -> bool:
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    rank_tolerance = 0.001 * len(values) + 1
    return any(abs(rank - quantile * len(values)) <= rank_tolerance for rank in ranks)
