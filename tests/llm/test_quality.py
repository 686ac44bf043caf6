"""Tests for quality metrics, per-host boilerplate removal and documents it leaves too short."""

from __future__ import annotations

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    make_document_rows,
    random_text,
    with_conflicting_columns,
)
from textlens.llm.quality import COUNT_COLUMNS, apply_quality_rules

RESULT_COLUMNS = ("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "kept_text")


def test_counts_match_expected_values(spark):
    docs = corpus(
        spark,
        make_document_rows(["a b c d\na b c d\n \n \n#é😀 <x>", "x x x x", "x x x"]),
    )
    assert_rows_equal(
        apply_quality_rules(docs).select("doc_id", *COUNT_COLUMNS),
        [(0, 10, 14, 3, 1, 8), (1, 4, 4, 0, 0, 4), (2, 3, 3, 0, 0, 0)],
    )


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(spark):
    footer = random_text("footer", 40)
    footer_variant = footer.replace("a", "A").replace(" ", "  ")

    def make_host_rows(host, n_with_footer, n_plain):
        bodies = [random_text((host, n), 39 + n) for n in range(n_with_footer)]
        texts = [
            f"{text}\n{(footer, footer_variant)[n % 2]}"
            for n, text in enumerate(bodies)
        ]
        return make_document_rows(
            texts + [random_text((host, "plain", n), 60) for n in range(n_plain)], host
        )

    rows = (
        make_host_rows("over", 11, 20)
        + make_host_rows("at", 10, 20)
        + make_host_rows(None, 5, 4)
        + make_host_rows("tiny", 4, 0)
    )
    result = apply_quality_rules(corpus(spark, rows))
    assert_rows_equal(result.select(*RESULT_COLUMNS), brute_force.quality(rows))
    cleaned_counts = result.filter("n_removed_words = 40").groupBy("source").count()
    assert_rows_equal(cleaned_counts, [("over", 11), (None, 5)])
    assert set(
        collect_rows(result.filter("NOT kept").select("doc_id", "depleted"))
    ) == {(0, True)}


def test_base_rule_thresholds_edge_cases_and_long_text(spark):
    repeated_text = random_text("quarter", 15)
    texts = [random_text(0, 49), random_text(1, 50), random_text(2, 100_000)]
    texts += [f"{repeated_text} {random_text(n, n)} {repeated_text}" for n in (29, 30)]
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(50, random_text("row", 60), "a")] * 12
    )
    docs = with_conflicting_columns(
        corpus(spark, rows), "host", "lines", "KEPT", "n_words"
    )
    expected = brute_force.quality(rows)
    assert [row[7] for row in expected[:5]] == [False, True, True, False, True]
    assert_rows_equal(apply_quality_rules(docs).select(*RESULT_COLUMNS), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        apply_quality_rules(corpus(spark, [])).select(*RESULT_COLUMNS), []
    )
