"""Tests for removing passages that already appear in an earlier document."""

from __future__ import annotations

import random

import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    make_document_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from textlens.llm.substring_dedup import remove_repeated_passages

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def assert_matches_brute_force(docs, rows, width, **options):
    result = collect_rows(
        remove_repeated_passages(docs, width, **options).select(*RESULT_COLUMNS)
    )
    normalized = [
        (*row[:3], " ".join(brute_force.split_words(row[3]))) for row in result
    ]
    assert sorted(normalized, key=repr) == sorted(
        brute_force.repeated_passages(rows, width), key=repr
    )


def test_removes_maximal_span_and_preserves_remaining_whitespace(spark):
    passage = words("passage", 130)
    texts = [
        f"{random_text(0, 7)} {' '.join(passage)} end",
        "Own  words\n\n" + "\t".join(passage) + "\nand\tmore ",
        " ".join(passage[:49]),
    ]
    result = remove_repeated_passages(corpus(spark, make_document_rows(texts)))
    assert_rows_equal(
        result.select("doc_id", "repeats", "kept_text"),
        [
            (0, [], texts[0]),
            (1, [{"start": 2, "end": 132, "source_id": 0}], "Own  words\n\nand\tmore "),
            (2, [], texts[2]),
        ],
    )


def test_handles_all_alignments_frequent_passage_and_edge_cases(spark):
    frequent_passage = words("hot", 90)
    long_text = random_text("long", 40_000)
    repeated_text = random_text("twice", 60)
    texts = [
        f"{random_text(offset, offset)} {random_text(f'p{offset}', 50)} x"
        for offset in range(26)
    ]
    texts += [f"y {random_text(f'p{offset}', 50)} z" for offset in range(26)]
    texts += [
        f"{random_text(f'h{n}', n)} {' '.join(frequent_passage[n % 30 : 45 + n])} {n}"
        for n in range(45)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 300, 1),
        "la " * 500,
        "la " * 70,
        f"{repeated_text} {repeated_text}",
    ]
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(None, long_text, "a"), *[(8000, random_text("row", 80), "a")] * 2]
    )
    docs = with_conflicting_columns(corpus(spark, rows), "repeats", "N_WORDS")
    assert_matches_brute_force(docs, rows, 50, chunk_bytes=20_000)


@pytest.mark.parametrize(("width", "paired"), [(6, 0), (7, 1000), (8, 4), (1, 4)])
def test_small_vocabulary_matches_brute_force(spark, width, paired):
    rng = random.Random(width)
    rows = make_document_rows(
        " ".join(rng.choices("abcA", k=rng.randint(0, 60))) for _ in range(40)
    )
    assert_matches_brute_force(
        corpus(spark, rows), rows, width, max_paired_places=paired
    )


@pytest.mark.parametrize("copies", [1, 3])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_preserves_rows_and_columns_with_null_or_duplicate_ids(
    spark, configure, copies, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shared = random_text("shared", 60)
    other = random_text("other", 60)
    shared_spans = [{"start": 0, "end": 60, "source_id": 1}]
    expected = [
        (1, shared, "a", [], shared),
        (1, f"{shared} more", "b", [], f"{shared} more"),
        (None, shared, "c", [], shared),
        (None, other, "d", [], other),
        (None, None, None, [], ""),
        (2, other, "e", [], other),
        (3, None, "f", [], ""),
        (4, "", "g", [], ""),
        *[
            (5, f"{shared} end", f"copy {n}", shared_spans, "end")
            for n in range(copies)
        ],
    ]
    docs = spark.createDataFrame(
        [row[:3] for row in expected], "id int, body string, chunk string"
    )
    result = remove_repeated_passages(docs, id_col="id", text_col="body")
    assert result.columns == [*docs.columns, "repeats", *RESULT_COLUMNS[1:]]
    assert_rows_equal(result.drop("n_words", "n_removed"), expected)
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        remove_repeated_passages(corpus(spark, [])).select(*RESULT_COLUMNS), []
    )
