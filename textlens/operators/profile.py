"""Descriptive statistics: summaries, histograms, quantiles and value counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    grouping,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from textlens.execution import create_local_dataframe
from textlens.operators.labels import Bounds
from textlens.operators.ranking import ValueRange, find_values_at_ranks
from textlens.operators.splits import TRAIN_FRACTION

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_SUMMARY_COLUMNS = (
    "n_rows",
    "n",
    "mean",
    "stddev",
    "min_value",
    *QUARTILES,
    "max_value",
)


def _build_approx_quantile_columns(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def summarize(df: DataFrame, columns: Sequence[str], exact: bool = False) -> DataFrame:
    """Return counts, mean, sample standard deviation, min, max and quartiles per numeric column.

    Nulls are counted only in ``n_rows``. Quartiles are never interpolated. By default they are
    approximated in the same pass as the other statistics. With ``exact``, each is the value at rank
    ``ceil(q * n)``, which takes a few more passes and requires integer columns.
    """
    all_integral = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in columns
    )

    def build_stats(name: str) -> Column:
        value = col(name).cast("bigint" if all_integral else "double")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *([] if exact else _build_approx_quantile_columns(value, QUARTILES)),
        )

    summary = df.agg(array(*map(build_stats, columns)).alias("rows")).select(
        inline("rows")
    )
    if exact:
        summary = _with_exact_quartiles(summary, df)
    return summary.select("column_name", *_SUMMARY_COLUMNS)


def _with_exact_quartiles(summary: DataFrame, df: DataFrame) -> DataFrame:
    summary_rows = summary.collect()
    targets = {
        (row.column_name, name): (
            ValueRange(row.column_name, row.n, row.min_value, row.max_value),
            math.ceil(quantile * row.n),
        )
        for row in summary_rows
        for name, quantile in QUARTILES.items()
        if row.n
    }
    values = dict(zip(targets, find_values_at_ranks(df, list(targets.values()))))
    rows = [
        (*row, *(values.get((row.column_name, name)) for name in QUARTILES))
        for row in summary_rows
    ]
    schema = ", ".join(
        [summary.schema.toDDL(), *(f"{name} bigint" for name in QUARTILES)]
    )
    return create_local_dataframe(df.sparkSession, rows, schema)


def compute_quantile_cube(
    df: DataFrame,
    measure: str,
    dimensions: Mapping[str, str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute a measure's count, mean and approximate quantiles for every subset of dimensions.

    ``dimensions`` maps short names to columns. ``level`` concatenates the names that a row is
    grouped by, or is ``'all'``, which distinguishes a null group from a total.
    """
    non_null_df = df.filter(col(measure).isNotNull())
    columns = list(dimensions.values())
    agg_exprs = [
        count("*").alias("n"),
        avg(measure).alias(f"mean_{measure}"),
        *_build_approx_quantile_columns(col(measure), quantiles),
    ]
    # Spark falls back to sort-based aggregation when it has too many sketches in memory. Rollups
    # need few, so aggregate the finest level separately to avoid sorting the expanded rows.
    detail_df = non_null_df.groupBy(columns).agg(
        lit("_".join(dimensions)).alias("level"), *agg_exprs
    )
    grouping_sets = [
        list(subset)
        for size in range(len(columns))
        for subset in combinations(columns, size)
    ]
    level_parts = [
        when(grouping(column) == 0, name) for name, column in dimensions.items()
    ]
    level = when(coalesce(*level_parts).isNull(), "all").otherwise(
        concat_ws("_", *level_parts)
    )
    rollup_df = non_null_df.groupingSets(grouping_sets, *columns).agg(
        level.alias("level"), *agg_exprs
    )
    return detail_df.unionByName(rollup_df).select(
        "level", *columns, "n", f"mean_{measure}", *quantiles
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count the values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins are closed on the left, and the last is also closed on the right. If all values are equal,
    the range is widened by 0.5 on each side. The result is empty if there are no non-null values.
    """
    value = col(column).cast("double")
    low, high = df.agg(F.min(value), F.max(value)).first()
    bins_df = df.sparkSession.range(0 if low is None else bins, numPartitions=1)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5

    # Multiplying before dividing keeps a value that lies exactly on an edge in the upper bin.
    bin_index = least(floor((value - low) * bins / (high - low)), lit(bins - 1))
    counts = df.filter(value.isNotNull()).groupBy(bin_index.alias("id")).count()
    return bins_df.join(counts, "id", "left").select(
        col("id").cast("int").alias("bin"),
        (low + col("id") * (high - low) / bins).alias("bin_low"),
        (low + (col("id") + 1) * (high - low) / bins).alias("bin_high"),
        coalesce("count", lit(0)).alias("n"),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per non-null value of a few categorical columns, ranked by frequency."""
    frequency_window = Window.partitionBy(*by, "column_name").orderBy(
        desc("n_rows"), "value"
    )
    return (
        df.unpivot(list(by), list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy(*by, "column_name", "value")
        .agg(count("*").alias("n_rows"))
        .withColumn("rank", row_number().over(frequency_window))
    )


def first_rows(df: DataFrame, key: str = "article_id", n: int = 3) -> DataFrame:
    """Return the ``n`` rows with the smallest keys as a preview of the table."""
    return df.orderBy(key).limit(n)


def count_rows_by_stage(
    df: DataFrame,
    measure: str = "votes",
    bounds: Bounds = Bounds(),
    fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Count the rows at each stage of outlier filtering and train/test splitting in one pass."""
    value = col(measure)
    total = count("*")
    n_in_bounds = count_if(bounds.keeps(measure))
    n_train = (n_in_bounds * fraction).cast("bigint")
    stage_counts = {
        "all": total,
        f"no_{measure}": count_if(value.isNull()),
        "too_few": count_if(value <= bounds.low),
        "too_many": count_if(value > bounds.high),
        "kept": n_in_bounds,
        "train": n_train,
        "test": n_in_bounds - n_train,
    }
    rows = [
        struct(
            lit(stage).alias("stage"), n.alias("n"), try_divide(n, total).alias("share")
        )
        for stage, n in stage_counts.items()
    ]
    return df.agg(array(*rows).alias("rows")).select(inline("rows"))
