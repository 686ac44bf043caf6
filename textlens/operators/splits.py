"""Deterministic train/test splits, cross-validation folds and calendar batches.

Each computes a few boundary values and assigns rows by comparing against them. The full table is
never sorted or shuffled, and results do not depend on row order or partitioning.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from textlens.functions.columns import literal
from textlens.functions.dates import utc_date, utc_midnight
from textlens.operators.ranking import compute_value_range, find_values_at_ranks

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7
FOLDS = 5


@dataclass(frozen=True)
class Split:
    """A train/test split at a key boundary. It applies to any table with the same keys."""

    key: str
    last_train_key: int | None
    n_train: int
    n_test: int

    def is_train(self) -> Column:
        """Return a predicate for rows in the training set."""
        if self.last_train_key is None:
            return lit(False)
        return col(self.key) <= self.last_train_key

    def side(self) -> Column:
        """Return each row's split name, ``'train'`` or ``'test'``."""
        return when(self.is_train(), TRAIN).otherwise(TEST)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows of ``df``."""
        return df.filter(self.is_train())

    def test(self, df: DataFrame) -> DataFrame:
        """Return the test rows of ``df``."""
        return df.filter(~self.is_train())


def split_in_order(
    df: DataFrame, key: str = "article_id", fraction: float = TRAIN_FRACTION
) -> Split:
    """Split after the first ``int(n * fraction)`` rows, ordered by a unique integer key.

    The product is computed in double precision, so 90 rows at 0.7 give 62 training rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the training fraction must lie from 0 to 1, not {fraction}")
    key_range = compute_value_range(df, key)
    n_train = int(key_range.count * fraction)
    last_train_key = (
        find_values_at_ranks(df, [(key_range, n_train)])[0] if n_train else None
    )
    return Split(key, last_train_key, n_train, key_range.count - n_train)


def compute_fold_sizes(n_rows: int, folds: int = FOLDS) -> list[int]:
    """Return fold sizes that differ by at most one, largest first."""
    size, remainder = divmod(n_rows, folds)
    return [size + (fold < remainder) for fold in range(folds)]


def assign_folds(
    df: DataFrame, key: str = "article_id", folds: int = FOLDS, seed: int = 0
) -> DataFrame:
    """Assign each row to a random, unstratified ``fold``, sized by :func:`compute_fold_sizes`.

    Rows are ranked by a seeded 64-bit hash of the unique integer ``key``. Distinct integers hash
    to distinct values, so the assignment depends only on the seed and the set of keys.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    key_hash = xxhash64(lit(seed).cast("bigint"), col(key).cast("bigint"))
    hashed_df = df.select(key_hash.alias("ticket"))
    hash_range = compute_value_range(hashed_df, "ticket")
    end_ranks = [
        rank
        for rank in accumulate(compute_fold_sizes(hash_range.count, folds))
        if rank < hash_range.count
    ]
    boundaries = find_values_at_ranks(
        hashed_df, [(hash_range, rank) for rank in end_ranks]
    )
    above_boundary_flags = (
        (key_hash > boundary).cast("int") for boundary in boundaries
    )
    return df.withColumn("fold", sum(above_boundary_flags, lit(0)))


def split_by_quarter(df: DataFrame, column: str) -> dict[datetime.date, DataFrame]:
    """Return one DataFrame per calendar quarter in the data, keyed by start date, oldest first.

    ``column`` holds dates, or timestamps interpreted in UTC. Rows where it is null are excluded.
    """
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    day = utc_date(column) if is_timestamp else col(column)
    quarter_starts = df.select(trunc(day, "quarter")).dropna().distinct().collect()

    def build_boundary(start: datetime.date, month_offset: int) -> Column:
        date = add_months(literal(start), month_offset)
        return utc_midnight(date) if is_timestamp else date

    return {
        start: df.filter(
            (col(column) >= build_boundary(start, 0))
            & (col(column) < build_boundary(start, 3))
        )
        for (start,) in sorted(quarter_starts)
    }


def class_balance(
    df: DataFrame, key: str = "article_id", label: str = "label"
) -> DataFrame:
    """Count rows and positive labels per ``split`` (train and test), including empty splits."""

    def build_stats(split_name: str) -> Column:
        in_split = col("split") == split_name
        n_rows = count_if(in_split)
        positives = count_if(in_split & (col(label) == 1))
        return struct(
            lit(split_name).alias("split"),
            n_rows.alias("n_rows"),
            positives.alias("positives"),
            try_divide(positives, n_rows).alias("positive_share"),
            F.min(when(in_split, col(key))).alias(f"first_{key}"),
            F.max(when(in_split, col(key))).alias(f"last_{key}"),
        )

    return df.agg(array(build_stats(TRAIN), build_stats(TEST)).alias("sides")).select(
        inline("sides")
    )
