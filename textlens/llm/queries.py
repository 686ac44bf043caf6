"""Queries that run each corpus operator on a full table, returning digests instead of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    lit,
    nullif,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from textlens.execution import repartition_small_scan
from textlens.llm.decontamination import mark_contamination
from textlens.llm.license_catalogue import build_default_catalogue
from textlens.llm.licenses import identify_licenses
from textlens.llm.line_dedup import drop_common_lines
from textlens.llm.near_duplicates import group_near_duplicates
from textlens.llm.odd_sketches import MinHasher
from textlens.llm.packing import plan_batches
from textlens.llm.quality import COUNT_COLUMNS, apply_quality_rules
from textlens.llm.substring_dedup import remove_repeated_passages
from textlens.llm.suffix_dedup import remove_repeated_bytes
from textlens.llm.tokens import Tokenizer
from textlens.llm.url_filter import UrlRule, apply_url_rules

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table, repartitioning across all cores if it has only a few small files."""
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity and flag which ones to keep."""
    clusters = group_near_duplicates(read_corpus_table(spark, data_dir), MinHasher(85))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching URL rule and verdict for each page. Unmatched URLs are allowed."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), map(UrlRule.parse, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and summarize each result."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses in each document and flag documents that contain only license text."""
    scanned = identify_licenses(
        read_corpus_table(spark, data_dir), build_default_catalogue(spark)
    )
    return scanned.select(
        "doc_id",
        size("license_ids").cast("long").alias("n_licenses"),
        nullif(array_join("license_ids", ","), lit("")).alias("licenses"),
        array_contains("license_matches.scope", "text").alias("is_license_text"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that are repeated in the corpus and summarize each result."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 13-gram overlap with the benchmark and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return mark_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to every training sequence in the corpus."""
    return plan_batches(read_corpus_table(spark, data_dir), Tokenizer(spark))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarize each result."""
    return drop_common_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and pass/fail flags."""
    return apply_quality_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
        "depleted",
    )
