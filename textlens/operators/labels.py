"""Outlier filtering and popularity labels for petitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, try_divide, when

from textlens.execution import create_local_dataframe, materialize
from textlens.functions.columns import array_literal, sum_if

# Petitions with more votes than this require an answer.
ANSWER_THRESHOLD = 200_000
# Petitions with at most this many votes are most likely mass reposts.
NOISE_THRESHOLD = 100


@dataclass(frozen=True)
class Bounds:
    """The range of non-outlier vote counts, from ``low`` (exclusive) to ``high`` (inclusive)."""

    low: int = NOISE_THRESHOLD
    high: int = ANSWER_THRESHOLD

    def keeps(self, measure: str = "votes") -> Column:
        """Return a predicate for rows within the bounds. It is null if the measure is null."""
        return (col(measure) > self.low) & (col(measure) <= self.high)


def flag_above(
    df: DataFrame,
    measure: str = "votes",
    threshold: int = ANSWER_THRESHOLD,
    output_col: str = "answer",
) -> DataFrame:
    """Add a flag that is true strictly above the threshold and null for a null measure."""
    return df.withColumn(output_col, col(measure) > threshold)


def drop_outliers(
    df: DataFrame, measure: str = "votes", bounds: Bounds = Bounds()
) -> DataFrame:
    """Keep the rows within the bounds. Rows with a null measure are dropped."""
    return df.filter(bounds.keeps(measure))


def compute_mean_literal(df: DataFrame, measure: str) -> Column:
    """Return the mean of a column's non-null values as a scalar subquery usable in other plans."""
    return df.agg(avg(measure)).scalar()


def label_above_mean(
    df: DataFrame, measure: str = "votes", mean: Column | None = None
) -> DataFrame:
    """Add ``<measure>_mean`` and ``label``, which is 1 strictly above the mean and 0 otherwise.

    ``mean`` defaults to the mean of the measure in ``df``.
    """
    if mean is None:
        mean = compute_mean_literal(df, measure)
    label = (col(measure) > col(f"{measure}_mean")).cast("int")
    return df.withColumn(f"{measure}_mean", mean).withColumn("label", label)


def label_within_bounds(
    df: DataFrame, measure: str = "votes", bounds: Bounds = Bounds()
) -> Column:
    """Return a label column comparing each row with the non-outlier mean. Outliers get null."""
    mean = compute_mean_literal(drop_outliers(df, measure, bounds), measure)
    return when(bounds.keeps(measure), (col(measure) > mean).cast("int"))


def _count_by_value(df: DataFrame, measure: str) -> DataFrame:
    return df.groupBy(col(measure).alias("value")).agg(count("*").alias("n"))


def sweep_bounds(
    df: DataFrame, lows: Sequence[int], highs: Sequence[int], measure: str = "votes"
) -> DataFrame:
    """Report row count, mean and class balance for every combination of lower and upper bound.

    The table is scanned once and aggregated to one row per value of the integer measure. Later
    steps use only that aggregate, whose size is limited by the widest bounds.
    """
    grid = [{"lo": low, "hi": high} for low, high in product(set(lows), set(highs))]
    exploded_grid = inline(array_literal(grid, "struct<lo: bigint, hi: bigint>"))
    prefiltered_df = drop_outliers(df, measure, Bounds(min(lows), max(highs)))
    value, n = col("value"), col("n")
    in_bounds_df = (
        _count_by_value(prefiltered_df, measure)
        .select("value", "n", exploded_grid)
        .filter((value > col("lo")) & (value <= col("hi")))
        .unionByName(
            df.sparkSession.range(1).select(exploded_grid), allowMissingColumns=True
        )
    )
    bounds_window = Window.partitionBy("lo", "hi")
    mean = F.sum(value.cast("double") * n).over(bounds_window) / F.sum(n).over(
        bounds_window
    )
    return (
        in_bounds_df.withColumn("mean", mean)
        .groupBy("lo", "hi")
        .agg(
            sum_if(value.isNotNull(), n).alias("n_kept"),
            F.max("mean").alias(f"{measure}_mean"),
            sum_if(value > col("mean"), n).alias("positives"),
        )
        .withColumn("positive_share", try_divide("positives", "n_kept"))
    )


def trim_outliers(
    df: DataFrame,
    measure: str = "votes",
    low: int = NOISE_THRESHOLD,
    n_stddevs: float = 3.0,
) -> DataFrame:
    """Iteratively remove values far above the mean (sigma clipping) until none are removed.

    Returns one row per iteration; the last ``cutoff`` is a data-driven upper bound. The table is
    scanned once, and each iteration aggregates only the distinct values and their counts.
    """
    schema = "round_no int, n bigint, mean double, stddev double, cutoff double, n_removed bigint"
    frequencies = materialize(_count_by_value(df.filter(col(measure) > low), measure))
    value, weight = col("value"), col("n")

    # Shift by the minimum, which is never removed, to keep the sum of squares numerically stable.
    min_value = frequencies.agg(F.min(value)).first()[0]
    if min_value is None:
        return create_local_dataframe(df.sparkSession, [], schema)
    offset = (value - min_value).cast("double")
    moments = F.sum(weight), F.sum(weight * offset), F.sum(weight * offset * offset)

    iterations = []
    upper_bound = math.inf
    n_before = None
    n, total, sum_squares = frequencies.agg(*moments).first()
    while n != n_before:
        n_before = n
        mean = min_value + total / n
        stddev = None
        cutoff = None
        if n > 1:
            stddev = math.sqrt(max(sum_squares - total * total / n, 0.0) / (n - 1))
            cutoff = mean + n_stddevs * stddev
            upper_bound = min(upper_bound, cutoff)
            n, total, sum_squares = (
                frequencies.filter(value <= upper_bound).agg(*moments).first()
            )
        iterations.append(
            (len(iterations) + 1, n_before, mean, stddev, cutoff, n_before - n)
        )
    return create_local_dataframe(df.sparkSession, iterations, schema)
