"""Incrementally updated Parquet tables whose update cost scales with the batch size.

Writes are idempotent per batch ID, which gives ``foreachBatch`` sinks and resumed jobs exactly-once
semantics. A batch writes only its own rows, plus a manifest of the few earlier *parts* that hold
the rest. Parts are sorted by the first key column, so a filter from :func:`build_range_filter`
lets Parquet skip data outside a batch's key ranges.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    isnull,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from textlens.execution import materialize
from textlens.functions.columns import literal
from textlens.sources.files import get_size_bytes, list_names, read_text, write_text
from textlens.sources.versions import Version, VersionedFolder, generate_version_name

MAX_PARTS = 16

# Metadata column holding the ID of the batch that upserted each row.
_BATCH_COLUMN = "_batch"
_MAX_BROADCAST_KEYS = 1_000_000
# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**19


def build_range_filter(df: DataFrame, column: str, n_ranges: int = 16) -> Column:
    """Build a predicate of at most ``n_ranges`` ranges covering every non-null value of a column.

    Sparse integers are split at their widest gaps, so that a few outlier IDs do not extend a range
    over the whole table. All other values are range-partitioned into roughly equal buckets.
    """
    values, min_max_exprs, ranges = (
        df.select(column).dropna(),
        (F.min(column), F.max(column)),
        [],
    )
    if isinstance(values.schema[0].dataType, IntegralType):
        # Log-scale buckets, each 0.1% wide. Fewer than 90,000 cover all 64-bit integers.
        ranges = (
            values.groupBy(floor(asinh(column) * 1000)).agg(*min_max_exprs).collect()
        )
    if len(ranges) < n_ranges:
        partitioned_df = values.distinct().repartitionByRange(n_ranges, column)
        ranges = (
            partitioned_df.groupBy(spark_partition_id()).agg(*min_max_exprs).collect()
        )
    merged_ranges = _merge_closest_ranges(
        sorted((low, high) for _, low, high in ranges), n_ranges
    )
    predicates = (
        col(column).between(literal(low), literal(high)) for low, high in merged_ranges
    )
    return reduce(or_, predicates, lit(False))


def _merge_closest_ranges(ranges: list[tuple], n_ranges: int) -> list[tuple]:
    """Merge sorted, disjoint ranges across their narrowest gaps until ``n_ranges`` remain."""
    if len(ranges) <= n_ranges:
        return ranges
    lows, highs = zip(*ranges)
    indices_by_gap = sorted(range(1, len(ranges)), key=lambda i: highs[i - 1] - lows[i])
    split_points = [0, *sorted(indices_by_gap[: n_ranges - 1]), len(ranges)]
    return [(lows[start], highs[end - 1]) for start, end in pairwise(split_points)]


def build_bloom_filter(keys: DataFrame) -> Callable[..., DataFrame]:
    """Return a transform that keeps all rows matching ``keys``, plus a few false positives.

    It broadcasts a bounded-size Bloom filter, in which each key sets three bits of one word, so the
    rows are not shuffled. With join type ``left_anti``, the transform returns the exact complement.
    """
    word_index = pmod(F.hash(*keys.columns), lit(_BLOOM_FILTER_WORDS))
    bit_positions = (F.hash(*keys.columns, lit(salt)) for salt in range(3))
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return lambda df, how="left_semi": df.join(broadcast(bloom_df), might_contain, how)


class _BatchTable(VersionedFolder, ABC):
    """A merge-on-read table, keyed by ``key`` and stored in up to about ``max_parts`` parts.

    Beyond that limit the newest parts are compacted into one. An older part is included only if it
    is at most twice their combined size, so small batches never trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, folder)
        self.key = list(key)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._merged(self._parts(self.latest())).drop(_BATCH_COLUMN)

    def note(self, batch_id: int) -> str | None:
        """Return the note stored with a batch, or ``None`` if the batch does not exist."""
        version = self.find(batch_id)
        return self._record(version)["note"] if version else None

    def superseded(self) -> list[str]:
        """List the subfolders whose Parquet files are safe to delete. Manifests must be kept."""
        latest_version = self.latest()
        live_parts = self._parts(latest_version)
        upper_bound = f"{latest_version.number + 1:012d}"
        names = list_names(self.spark, self.folder)
        return self._paths(
            [name for name in names if name < upper_bound and name not in live_parts]
        )

    def _store(self, df: DataFrame, batch_id: int, note: str = "") -> Version:
        def write_batch(path: str) -> None:
            latest_version = self.newest()
            if latest_version and batch_id < latest_version.number:
                raise ValueError(
                    f"batch {batch_id} is older than one already in {self.folder}"
                )
            previous_parts = (
                self._compacted(self._parts(latest_version), batch_id)
                if latest_version
                else []
            )
            df.sortWithinPartitions(self.key[0]).write.parquet(path)
            manifest = json.dumps({"earlier": previous_parts, "note": note})
            write_text(self.spark, f"{path}/_batch.json", manifest)

        self._schema = df.schema
        return self.publish(batch_id, write_batch)

    def _compacted(self, parts: list[str], batch_id: int) -> list[str]:
        if len(parts) < max(self.max_parts, 2):
            return parts
        sizes = [get_size_bytes(self.spark, path) for path in self._paths(parts)]
        start = len(parts) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        name = generate_version_name(batch_id)
        self._merged(parts[start:]).orderBy(self.key).write.parquet(
            f"{self.folder}/{name}"
        )
        return [*parts[:start], name]

    def _record(self, version: Version) -> dict:
        return json.loads(read_text(self.spark, f"{version.path}/_batch.json"))

    def _parts(self, version: Version) -> list[str]:
        return [*self._record(version)["earlier"], version.path.rpartition("/")[2]]

    def _paths(self, parts: list[str]) -> list[str]:
        return [f"{self.folder}/{part}" for part in parts]

    def _rows(self, parts: list[str]) -> DataFrame:
        return self.scan(*self._paths(parts))

    @abstractmethod
    def _merged(self, parts: list[str]) -> DataFrame:
        """Merge consecutive parts, ordered oldest first."""


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its rows as stored."""
        return self.scan(self._store(df, batch_id).path)

    def earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows stored before ``batch_id`` within the ranges of ``df``'s first key column."""
        if replayed_version := self.find(batch_id):
            parts = self._record(replayed_version)["earlier"]
        else:
            parts = (
                self._parts(latest_version) if (latest_version := self.newest()) else []
            )
        if not parts:
            return df.limit(0)
        return (
            self._rows(parts)
            .filter(build_range_filter(df, self.key[0]))
            .select(df.columns)
        )

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``df`` by key and drop non-null keys already stored by earlier batches."""
        existing_keys = self.earlier(df.select(self.key), batch_id)
        return df.dropDuplicates(self.key).join(existing_keys, self.key, "left_anti")

    def _merged(self, parts: list[str]) -> DataFrame:
        return self._rows(parts)


class UpsertTable(_BatchTable):
    """A table in which a batch replaces all earlier rows for the non-null keys it contains."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows for new or changed keys."""
        self._store(
            df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("bigint")), batch_id
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``df``, plus a few Bloom filter false positives.

        Other rows are filtered out during the scan, before the parts are merged. ``df`` is
        evaluated twice, so it should be materialized rather than an expensive plan.
        """
        parts = self._parts(self.latest())
        stored_schema = self._rows(parts).schema
        keys = df.select(
            [col(name).cast(stored_schema[name].dataType) for name in self.key]
        )
        range_filter = build_range_filter(keys, self.key[0])
        bloom_filter = build_bloom_filter(keys)
        return self._current(bloom_filter(self._rows(parts).filter(range_filter))).drop(
            _BATCH_COLUMN
        )

    def read_in_place(self) -> DataFrame:
        """Like :meth:`read`, but optimized for a large first part that is mostly still current.

        That part is scanned twice, and only its rows that may have been replaced are shuffled.
        """
        parts = self._parts(self.latest())
        if len(parts) == 1:
            return self._rows(parts).drop(_BATCH_COLUMN)
        bloom_filter = build_bloom_filter(self._rows(parts[1:]).select(self.key))
        merged_df = self._current(bloom_filter(self._rows(parts)))
        return (
            bloom_filter(self._rows(parts[:1]), "left_anti")
            .unionByName(merged_df)
            .drop(_BATCH_COLUMN)
        )

    def _merged(self, parts: list[str]) -> DataFrame:
        df = self._rows(parts)
        if len(parts) == 1:
            return df
        latest_batches = (
            self._rows(parts[1:])
            .groupBy(self.key)
            .agg(F.max(_BATCH_COLUMN).alias("_newest"))
        )
        is_current = col("_newest").isNull() | (col(_BATCH_COLUMN) == col("_newest"))
        return (
            df.join(latest_batches, self.key, "left")
            .filter(is_current)
            .select(df.columns)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        """Keep the rows from each key's latest batch in one scan, where :meth:`_merged` takes two.

        ``df`` must contain all stored rows for its keys. It is fully shuffled, so filter it first.
        """
        latest_batch_id = F.max(_BATCH_COLUMN).over(Window.partitionBy(self.key))
        is_current = reduce(
            or_, map(isnull, self.key), col(_BATCH_COLUMN) == col("_newest")
        )
        return (
            df.withColumn("_newest", latest_batch_id)
            .filter(is_current)
            .select(df.columns)
        )


class CountTable(_BatchTable):
    """A table of counters, in which each batch increments the totals for its keys."""

    def add(self, increments: DataFrame, batch_id: int, note: str = "") -> None:
        """Write a batch of increments, one row per key."""
        self._store(increments, batch_id, note)

    def at_least(self, count_column: str, min_count: int) -> DataFrame:
        """Return the totals for non-null keys whose ``count_column`` is at least ``min_count``.

        A qualifying key must reach ``min_count`` divided by the number of parts in at least one
        part. If few keys do, they are broadcast and only their rows are aggregated.
        """
        parts = self._parts(self.latest())
        df = self._rows(parts)
        part_threshold = math.ceil(min_count / len(parts))
        candidates = df.filter(col(count_column) >= part_threshold).select(self.key)
        if part_threshold > 1 and candidates.count() <= _MAX_BROADCAST_KEYS:
            df = df.join(broadcast(candidates), self.key, "left_semi")
        return self._sum(df).filter(col(count_column) >= min_count)

    def _merged(self, parts: list[str]) -> DataFrame:
        return self._sum(self._rows(parts)) if len(parts) > 1 else self._rows(parts)

    def _sum(self, df: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name) for name in df.columns if name not in self.key
        ]
        return df.groupBy(self.key).agg(*totals)
