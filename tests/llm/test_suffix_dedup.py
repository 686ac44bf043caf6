"""Tests for byte-level substring deduplication and suffix array construction."""

from __future__ import annotations

import random
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    make_document_rows,
    random_text,
    with_conflicting_columns,
)
from textlens.llm.difference_cover import suffix_array
from textlens.llm.suffix_dedup import _segment_piece, remove_repeated_bytes

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes")


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_difference_cover_sorts_all_suffixes(symbols, n_repeats):
    symbols = symbols * n_repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_removed_span_can_split_multibyte_character(spark):
    result = remove_repeated_bytes(
        corpus(spark, make_document_rows(["1abcé", "2abcè", "abc"])), 4
    )
    spans = [{"start": 1, "end": 5}]
    assert_rows_equal(
        result.select("doc_id", "removed_spans", "kept_bytes", "kept_text"),
        [
            (0, spans, b"1\xa9", "1�"),
            (1, spans, b"2\xa8", "2�"),
            (2, [], b"abc", "abc"),
        ],
    )


def test_handles_length_threshold_overlaps_and_edge_cases(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=1600))
    long_text = random_text("long", 10_000)
    texts = [
        f"1{letters[:400]}2",
        f"3{letters[:400]}4",
        f"5{letters[400:799]}6",
        f"7{letters[400:799]}8",
        letters[800:1000],
        letters[1000:1200],
        letters[800:1200],
        f"{letters[1200:]}-{letters[1200:]}",
        "x" * 400,
        "y" * 401,
        "zw" * 3000,
        long_text,
        replace_random_words(long_text, 150, 1),
    ]
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(None, random_text("row", 80), "a")] * 2
    )
    docs = with_conflicting_columns(corpus(spark, rows), "removed_spans", "N_BYTES")
    result = remove_repeated_bytes(docs).selectExpr(*RESULT_COLUMNS)
    assert_rows_equal(result, brute_force.repeated_bytes(rows, 400))


@pytest.mark.parametrize(
    ("width", "max_anchor_bytes"), [(12, 40), (13, 100_000), (1, 40)]
)
def test_redistributes_skewed_anchors_without_missing_duplicates(
    spark, width, max_anchor_bytes
):
    rng = random.Random(width)
    rows = make_document_rows(
        "".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)
    )
    result = remove_repeated_bytes(
        corpus(spark, rows), width, max_anchor_bytes=max_anchor_bytes
    )
    assert_rows_equal(
        result.selectExpr(*RESULT_COLUMNS), brute_force.repeated_bytes(rows, width)
    )


def test_periodic_text_yields_few_segments_without_missing_duplicates(spark):
    anchors, *_ = _segment_piece(
        b"=" * 200_000 + b"-+" * 100_000, 0, width=400, slack=200
    )
    assert len(anchors) < 100

    rng = random.Random(0)
    patterns = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(90)]
    rows = make_document_rows(
        map("".join, batched((pattern * rng.randint(1, 20) for pattern in patterns), 3))
    )
    result = remove_repeated_bytes(corpus(spark, rows), 16)
    assert_rows_equal(
        result.selectExpr(*RESULT_COLUMNS), brute_force.repeated_bytes(rows, 16)
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        remove_repeated_bytes(corpus(spark, [])).selectExpr(*RESULT_COLUMNS), []
    )
