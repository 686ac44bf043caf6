"""Tests comparing the built-in corpus queries on stored tables with brute force and DuckDB."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import read_document_rows, read_table_rows
from textlens.llm import queries, queries_sql
from textlens.llm.url_filter import UrlRule


def hash_last_column(rows):
    return [(*row[:-1], sha256(row[-1])) for row in rows]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.minhash_dedup, "NEAR_DUPLICATE_GROUPS"),
        (queries.url_filter, "URL_VERDICTS"),
        (queries.substring_dedup, "WITHOUT_EARLIER_PASSAGES"),
        (queries.decontamination, "BENCHMARK_OVERLAP"),
        (queries.line_dedup, "WITHOUT_COMMON_LINES"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(
        query(spark, sample_dir), getattr(queries_sql, statement), sample_dir
    )


def test_minhash_dedup(spark, small_dir):
    expected = brute_force.near_duplicates(read_document_rows(small_dir), 85)
    assert_rows_equal(queries.minhash_dedup(spark, small_dir), expected)


def test_url_filter(spark, sample_dir):
    rules = [UrlRule.parse(line) for line in queries.URL_RULES]
    pages = read_table_rows(sample_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *brute_force.url_verdict(url, rules)) for page_id, url in pages
    ]
    assert_rows_equal(queries.url_filter(spark, sample_dir), expected)


def test_substring_dedup(spark, sample_dir):
    expected = brute_force.repeated_passages(read_document_rows(sample_dir), 50)
    assert_rows_equal(
        queries.substring_dedup(spark, sample_dir), hash_last_column(expected)
    )


def test_suffix_array_dedup(spark, small_dir):
    expected = brute_force.repeated_bytes(read_document_rows(small_dir), 400)
    assert_rows_equal(
        queries.suffix_array_dedup(spark, small_dir), hash_last_column(expected)
    )


def test_decontamination(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    overlaps = brute_force.contamination(read_document_rows(sample_dir), items)
    expected = [
        (*counts, len(ids), sha256(",".join(sorted(map(str, ids)))), contaminated)
        for *counts, ids, contaminated in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.decontamination(spark, sample_dir), expected)


def test_line_dedup(spark, sample_dir):
    expected = brute_force.common_lines(read_document_rows(sample_dir))
    assert_rows_equal(queries.line_dedup(spark, sample_dir), hash_last_column(expected))


def test_quality_rules(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir)
    expected = [row[:8] for row in brute_force.quality(read_document_rows(sample_dir))]
    assert_rows_equal(result.select(result.columns[:8]), expected)
