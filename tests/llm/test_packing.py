"""Tests for length bucketing, batch packing and token counting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    make_document_rows,
    random_text,
    read_document_rows,
    with_conflicting_columns,
)
from textlens.llm import queries
from textlens.llm.packing import (
    BatchShape,
    materialize_batches,
    optimal_boundaries,
    plan_batches,
)
from textlens.llm.tokens import Tokenizer

SHAPE = BatchShape(max_length=64, n_buckets=4, token_budget=200)
ROWS = (
    make_document_rows(
        [random_text(n, n % 20) for n in range(150)] + [random_text("long", 2000)]
    )
    + EDGE_CASE_ROWS
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*subset, max_length]
        for k in range(n_buckets)
        for subset in combinations(shorter_lengths, k)
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_per_word_tokenization_matches_full_text_encoding(tokenizer):
    rng = random.Random(0)
    encode_full_text = tokenizer._encoding.encode_ordinary
    parts = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "the",
        "'s",
        "12",
        "é",
        "한",
        ".",
        "<|endoftext|>",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert tokenizer.encode(text) == [
            *encode_full_text(text),
            tokenizer.end_of_text,
        ]
        assert tokenizer.count(text) == len(encode_full_text(text)) + 1


@pytest.mark.parametrize("character", ["a", " "])
def test_long_character_run_round_trips(tokenizer, character):
    text = f"x {character * 50_000} y"
    tokens = tokenizer.encode(text)
    assert (
        len(tokens) == tokenizer.count(text)
        and tokenizer._encoding.decode(tokens[:-1]) == text
    )


def assert_valid_plan(plan, rows, tokenizer, shape):
    expected = Counter()
    for doc_id, text, _ in rows:
        n_tokens = len(tokenizer.encode(text or ""))
        starts = range(0, n_tokens, shape.max_length)
        expected.update(
            (doc_id, start, min(n_tokens - start, shape.max_length)) for start in starts
        )
    assert (
        Counter((row.doc_id, row.token_start, row.n_tokens) for row in plan) == expected
    )

    boundaries = optimal_boundaries(
        Counter(row.n_tokens for row in plan), shape.n_buckets
    )
    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in plan:
        assert row.padded_length == boundaries[row.bucket]
        assert row.padded_length == padded_size({row.n_tokens: 1}, boundaries)
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= shape.token_budget
        partial_batch_counts[length] += (len(batch) + 1) * length <= shape.token_budget
    assert max(partial_batch_counts.values()) <= 1


def test_plan_covers_all_tokens_regardless_of_partitioning(spark, tokenizer):
    docs = with_conflicting_columns(corpus(spark, ROWS), "n_tokens", "bucket")
    plan = plan_batches(docs, tokenizer, SHAPE)
    assert_valid_plan(plan.collect(), ROWS, tokenizer, SHAPE)
    assert_rows_equal(
        plan_batches(docs.repartition(3), tokenizer, SHAPE), collect_rows(plan)
    )


def test_packing_query_returns_valid_plan(spark, tokenizer, small_dir):
    plan = queries.packing(spark, small_dir).collect()
    assert_valid_plan(plan, read_document_rows(small_dir), tokenizer, BatchShape())


def test_materialized_batches_decode_to_original_texts(spark, tokenizer):
    docs = corpus(spark, ROWS)
    plan = plan_batches(docs, tokenizer, SHAPE)
    batches = {
        row.batch_id: row
        for row in materialize_batches(docs, plan, tokenizer).collect()
    }
    chunks_by_doc = defaultdict(dict)
    for row in plan.collect():
        batch = batches[row.batch_id]
        token_ids = batch.input_ids[row.slot]
        assert (len(token_ids), batch.doc_ids[row.slot]) == (
            row.padded_length,
            row.doc_id,
        )
        chunks_by_doc[row.doc_id, row.text_hash][row.token_start] = token_ids[
            : batch.lengths[row.slot]
        ]
    texts = {
        (
            doc_id,
            tokenizer._encoding.decode(
                [i for start in sorted(chunks) for i in chunks[start]][:-1]
            ),
        )
        for (doc_id, _), chunks in chunks_by_doc.items()
    }
    assert texts == {(doc_id, text or "") for doc_id, text, _ in ROWS}


def test_packs_text_with_invalid_utf8(spark, tokenizer):
    # The invalid byte (0xFF) is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert_rows_equal(
        plan_batches(docs, tokenizer).select("n_tokens"),
        [(tokenizer.count("a\ufffdb"),)],
    )


def test_empty_input_returns_no_batches_and_invalid_shape_raises(spark, tokenizer):
    assert_rows_equal(plan_batches(corpus(spark, []), tokenizer), [])
    with pytest.raises(ValueError, match="max_length"):
        BatchShape(max_length=10, token_budget=9)
