"""Incremental upserts of crawler snapshots into the petition archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from textlens.execution import materialize
from textlens.operators.labels import Bounds, label_within_bounds
from textlens.sources.tables import STATE_COLUMNS


def build_recency_key() -> Column:
    """Build the sort key for a petition's snapshots: ``seen_at``, then ``snapshot_id``."""
    return struct("seen_at", "snapshot_id")


def get_latest_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each petition's latest snapshot, including nulls.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    latest = max_by(struct(*columns), build_recency_key()).alias("latest")
    return snapshots.groupBy("article_id").agg(latest).select("article_id", "latest.*")


def build_initial_state(petitions: DataFrame) -> DataFrame:
    """Convert the archive to the schema of :func:`get_rows_to_upsert`, with no snapshots applied."""
    return petitions.select(
        "article_id",
        *STATE_COLUMNS,
        lit(None).cast("bigint").alias("snapshot_id"),
        lit(None).cast("timestamp").alias("seen_at"),
        lit("unchanged").alias("status"),
        when(lit(False), struct(*STATE_COLUMNS)).alias("archived"),
    )


def get_latest_states(snapshots: DataFrame) -> DataFrame:
    """Return each petition's latest snapshot with the columns :func:`get_rows_to_upsert` needs."""
    return get_latest_snapshots(snapshots, *STATE_COLUMNS, "snapshot_id", "seen_at")


def get_rows_to_upsert(
    current_df: DataFrame, snapshots: DataFrame, are_latest: bool = False
) -> DataFrame:
    """Return the rows to insert or update in ``current_df`` for a batch of snapshots.

    A snapshot always replaces an archive row, but replaces another snapshot only if it is strictly
    newer, so stale and duplicate snapshots are ignored. Updated rows retain their ``archived``
    state, so ``status`` is always relative to the archive rather than the previous snapshot.

    ``current_df`` is shuffled and only needs to contain the batch's petitions. Set ``are_latest``
    if ``snapshots`` is already the output of :func:`get_latest_states`.
    """
    state = struct(*STATE_COLUMNS)
    is_from_archive = col("snapshot_id").isNull()
    stored_df = current_df.select(
        "article_id",
        when(~is_from_archive, build_recency_key()).alias("stored_recency"),
        when(is_from_archive, state).otherwise(col("archived")).alias("archived"),
    )
    status = (
        when(col("archived").isNull(), "inserted")
        .when(state.eqNullSafe(col("archived")), "unchanged")
        .otherwise("updated")
    )
    latest_df = snapshots if are_latest else get_latest_states(snapshots)
    return (
        latest_df.join(stored_df, "article_id", "left")
        .filter(
            col("stored_recency").isNull()
            | (build_recency_key() > col("stored_recency"))
        )
        .withColumn("status", status)
        .select(current_df.columns)
    )


def find_label_changes(
    petitions: DataFrame, snapshots: DataFrame, bounds: Bounds = Bounds()
) -> DataFrame:
    """Return the petitions whose label changes under the latest vote counts, with the cause."""
    old_df = petitions.select(
        "article_id", col("votes").alias("old_votes"), lit(True).alias("archived")
    )
    has_snapshot = col("snapshot_id").isNotNull()
    joined_df = old_df.join(
        get_latest_snapshots(snapshots, "snapshot_id", "votes"), "article_id", "full"
    )
    new_votes = (
        when(has_snapshot, col("votes")).otherwise(col("old_votes")).alias("new_votes")
    )
    # Materialize the join because both the output rows and the new mean depend on it.
    joined_df = materialize(
        joined_df.select("article_id", "archived", "old_votes", new_votes)
    )
    cause = (
        when(col("archived").isNull(), "new")
        .when(col("old_votes") == col("new_votes"), "mean")
        .otherwise("votes")
    )
    return joined_df.select(
        "article_id",
        "old_votes",
        "new_votes",
        label_within_bounds(old_df, "old_votes", bounds).alias("old_label"),
        label_within_bounds(joined_df, "new_votes", bounds).alias("new_label"),
        cause.alias("cause"),
    ).filter(~col("old_label").eqNullSafe(col("new_label")))
