"""Exact ranking for tables of any size, without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from textlens.functions.columns import array_literal

# Each search pass splits a value range into about 2 ** 12 buckets.
_BUCKET_BITS = 12
# Ranges known to contain at most this many values are sorted in a single task.
_SORT_LIMIT = 100_000
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class ValueRange:
    """The ``count`` values of an integer column that lie from ``low`` to ``high`` inclusive."""

    column: str
    count: int
    low: int | None
    high: int | None

    def holds(self) -> Column:
        """Return a predicate for rows whose value is in the range."""
        return col(self.column).between(self.low, self.high)

    def cell(self) -> Column:
        """Return the bucket ID of a row's value, or null if it is outside the range."""
        shift = max((self.high - self.low).bit_length() - _BUCKET_BITS, 0)
        return when(self.holds(), shiftright(col(self.column).cast("bigint"), shift))

    def sorted_values(self) -> Column:
        """Aggregate the range's values into an ascending array. Use only for small ranges."""
        return sort_array(collect_list(when(self.holds(), col(self.column))))


def compute_value_range(df: DataFrame, column: str) -> ValueRange:
    """Count and bound the non-null values of an integer column."""
    return ValueRange(
        column, *df.agg(F.count(column), F.min(column), F.max(column)).first()
    )


def find_values_at_ranks(
    df: DataFrame,
    targets: Sequence[tuple[ValueRange, int]],
    sort_limit: int = _SORT_LIMIT,
) -> list[int]:
    """For each ``(range, rank)`` target, find the value at that 1-based rank in ascending order.

    Each pass counts the rows per bucket of every large range and narrows the range to the bucket
    containing the rank. Only counts are shuffled, and the range filters are pushed down to the
    scan. Once a range is small or has a single distinct value, the result is looked up directly.
    A trillion uniformly distributed IDs need two passes, and 64-bit values need at most six.
    """
    for value_range, rank in targets:
        if not 1 <= rank <= value_range.count:
            raise ValueError(
                f"{value_range.column} has no rank {rank} among {value_range.count} values"
            )
        if not isinstance(value_range.low, int):
            raise TypeError(
                f"exact ranks need an integer column, and {value_range.column} is none"
            )

    def get_unresolved_ranges() -> set[ValueRange]:
        return {r for r, _ in targets if r.low < r.high}

    while large_ranges := [r for r in get_unresolved_ranges() if r.count > sort_limit]:
        buckets = _split_into_buckets(df, large_ranges)
        targets = [
            _find_bucket_for_rank(buckets.get(r, [r]), rank) for r, rank in targets
        ]
    sorted_by_range = {r: r.sorted_values() for r in get_unresolved_ranges()}
    if not sorted_by_range:
        return [r.low for r, _ in targets]
    value_exprs = [
        sorted_by_range[r][rank - 1] if r in sorted_by_range else lit(r.low)
        for r, rank in targets
    ]
    return list(_filter_to_ranges(df, sorted_by_range).agg(*value_exprs).first())


def _filter_to_ranges(df: DataFrame, ranges: Iterable[ValueRange]) -> DataFrame:
    return df.filter(reduce(or_, (r.holds() for r in ranges)))


def _split_into_buckets(
    df: DataFrame, ranges: list[ValueRange]
) -> dict[ValueRange, list[ValueRange]]:
    """Split each range into its non-empty buckets, in ascending order, in one pass over ``df``."""
    bucket_exprs = [
        struct(r.cell().alias("cell"), col(r.column).cast("bigint").alias("value"))
        for r in ranges
    ]
    bucket_stats = (
        _filter_to_ranges(df, ranges)
        .select(posexplode(array(*bucket_exprs)).alias("range", "placed"))
        .filter(col("placed.cell").isNotNull())
        .groupBy("range", "placed.cell")
        .agg(F.count("*"), F.min("placed.value"), F.max("placed.value"))
        .collect()
    )
    buckets = {r: [] for r in ranges}
    for index, _, count, low, high in sorted(bucket_stats):
        buckets[ranges[index]].append(
            ValueRange(ranges[index].column, count, low, high)
        )
    return buckets


def _find_bucket_for_rank(
    buckets: list[ValueRange], rank: int
) -> tuple[ValueRange, int]:
    for bucket in buckets:
        if rank <= bucket.count:
            return bucket, rank
        rank -= bucket.count
    raise RuntimeError("the table changed while it was being ranked")


def with_row_number(df: DataFrame, key: str, output_col: str = "row_pos") -> DataFrame:
    """Add consecutive 1-based row numbers, ordered by a unique, non-null numeric ``key``.

    Approximate quantiles split the keys into ranges of similar size. Each range is numbered
    independently and offset by the exact row count of the preceding ranges.
    """
    n_ranges = _RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = [step / n_ranges for step in range(1, n_ranges)]
    boundaries = sorted(set(df.approxQuantile(key, quantiles, 0.25 / n_ranges))) or [
        0.0
    ]
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketed_df = Bucketizer(splits=splits, inputCol=key, outputCol="_range").transform(
        df
    )
    bucketed_df = bucketed_df.withColumn(
        "_range", col("_range").cast("int").alias("_range", metadata={})
    )

    sizes = dict(bucketed_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(len(boundaries))), initial=0
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(key))
    global_row_number = (
        array_literal(offsets, "bigint")[col("_range")] + local_row_number
    )
    return bucketed_df.withColumn(output_col, global_row_number).drop("_range")


def get_top_k_rows(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, overall or per group, with a 1-based ``rank``.

    Each task limits its rows to ``k`` per group before the shuffle.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
