"""Tests for line-level deduplication across documents."""

from __future__ import annotations

from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    corpus,
    make_document_rows,
    with_conflicting_columns,
)
from textlens.llm.line_dedup import drop_common_lines

RESULT_COLUMNS = ("doc_id", "n_lines", "size(dropped_lines)", "kept_text")


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    texts = ["Menu\nÉ\n\nfirst\r", "\t MENU\r\né\n\nmenu", "me nu\nMenu ", "menu"]
    result = drop_common_lines(
        corpus(spark, make_document_rows(texts)), min_documents=2
    )
    assert_rows_equal(
        result.select("doc_id", "n_lines", "dropped_lines", "kept_text"),
        [
            (0, 4, [0], "É\n\nfirst\r"),
            (1, 4, [0, 3], "é\n"),
            (2, 2, [1], "me nu"),
            (3, 1, [0], ""),
        ],
    )


def test_handles_threshold_edge_cases_and_long_text(spark):
    texts = [f"in ten\nown {n}" + "\nin nine" * (3 if n else 0) for n in range(10)]
    texts.append("\n".join(f"line {n}\nin ten" for n in range(50_000)))
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(50, "one row twelve times", "a")] * 12
    )
    rows += [(None, f"without ids\n{n}", "a") for n in range(10)]
    docs = with_conflicting_columns(corpus(spark, rows), "Kept_Text", "dropped_lines")
    result = drop_common_lines(docs)
    assert_rows_equal(
        result.selectExpr(*RESULT_COLUMNS), brute_force.common_lines(rows)
    )
    assert set(
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    ) == {"mine"}


def test_supports_min_chars_and_custom_column_names(spark):
    docs = corpus(spark, make_document_rows(["😀😀\nabc"] * 2)).toDF(
        "id", "body", "text"
    )
    result = drop_common_lines(docs, 2, min_chars=3, id_col="id", text_col="body")
    assert_rows_equal(
        result.select("id", "kept_text", "text"), [(0, "😀😀", "a"), (1, "😀😀", "a")]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        drop_common_lines(corpus(spark, [])).selectExpr(*RESULT_COLUMNS), []
    )
