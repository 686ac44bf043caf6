"""Tests for the shuffle volume of passage deduplication."""

from __future__ import annotations

import random

from tests.comparison import assert_rows_equal
from tests.llm.corpora import corpus, make_document_rows, random_text
from tests.shuffles import bytes_shuffled
from textlens.llm import substring_dedup


def test_hot_passage_yields_one_span_per_document(spark, monkeypatch):
    captured_dfs = []
    original_extend = substring_dedup._extend_in_groups

    def spy_extend(*args):
        captured_dfs.append(original_extend(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(substring_dedup, "_extend_in_groups", spy_extend)
    texts = [f"{random_text(n, n)} {random_text('hot', 400)}" for n in range(8)]
    substring_dedup.remove_repeated_passages(corpus(spark, make_document_rows(texts)))
    spans = captured_dfs[0].select("doc_id", "start", "end", "source_id")
    assert_rows_equal(spans, [(n, n, n + 400, 0) for n in range(1, 8)])


def test_texts_are_shuffled_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    hot_passage = random_text("hot", 50)
    removed_counts = []
    # Long random words do not compress and are much larger than their probes.
    unique_texts = [
        " ".join(rng.randbytes(200).hex() for _ in range(100)) for _ in range(100)
    ]
    texts = [
        f"{random_text(n // 2, 50)} {text} {hot_passage}"
        for n, text in enumerate(unique_texts)
    ]

    def run_dedup():
        result = substring_dedup.remove_repeated_passages(
            corpus(spark, make_document_rows(texts))
        )
        removed_counts.extend(row.n_removed for row in result.collect())

    assert bytes_shuffled(spark, run_dedup) < 1.5 * sum(map(len, texts))
    assert sum(removed_counts) == 50 * (50 + 99)
