"""Approximate term statistics from fixed-size sketches, in one pass and without shuffling terms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from textlens.functions import text

# A frequent-items sketch with m slots has a maximum error of 3.5 / m of the total count and a
# load factor of 0.75.
_ERROR_PER_SLOT = 3.5
_LOAD_FACTOR = 0.75

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


def find_frequent_terms(
    occurrences: DataFrame, support: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find every ``term`` that makes up at least ``support`` of all occurrences.

    Counts are never underestimated, and are overestimated by at most ``error`` times the exact
    ``total``. This bound is guaranteed, so no term below ``support - error`` is reported.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    n_slots = 2 ** math.ceil(math.log2(_ERROR_PER_SLOT / error))
    max_results = math.ceil(1 / (support - error))
    max_tracked = lit(max(int(n_slots * _LOAD_FACTOR), max_results))
    merged_df = (
        occurrences.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("term"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        # Spark cannot combine zero sketches. Grouping by a constant yields no rows for empty input.
        .groupBy(lit(True))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return (
        merged_df.select(inline(estimates).alias("term", "n_estimate"), "total")
        .filter(col("n_estimate") / col("total") >= support)
        .select("term", text.word_count("term").alias("n_words"), "n_estimate", "total")
    )


def estimate_term_growth(occurrences: DataFrame, period: str) -> DataFrame:
    """Estimate per-period and cumulative distinct term counts for each term length."""
    cumulative_window = Window.partitionBy("n_words").orderBy(period)
    return (
        occurrences.groupBy(period, "n_words")
        .agg(
            count("*").alias("n_occurrences"),
            hll_sketch_agg("term", HLL_PRECISION).alias("sketch"),
        )
        .select(
            period,
            "n_words",
            "n_occurrences",
            hll_sketch_estimate("sketch").alias("distinct_in_period"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "distinct_so_far"
            ),
        )
    )
