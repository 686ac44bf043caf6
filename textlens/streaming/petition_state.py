"""Track each petition's state across crawler snapshots.

Both jobs keep one small row of state per petition. They use only min and max aggregates, so
duplicate snapshots have no effect and partial aggregation reduces a hot key to one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from textlens.functions.dates import whole_seconds_between
from textlens.operators.labels import ANSWER_THRESHOLD, Bounds, label_within_bounds
from textlens.operators.snapshots import build_recency_key
from textlens.sources.stored_tables import UpsertTable
from textlens.streaming.job import StreamingAggregateJob


class LatestState(StreamingAggregateJob):
    """Maintains the latest state of each crawled petition."""

    def __init__(self, spark: SparkSession, job_dir: str, bounds: Bounds = Bounds()):
        super().__init__(spark, job_dir)
        self.bounds = bounds
        self.table = UpsertTable(spark, f"{job_dir}/states", ["article_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute each petition's latest snapshot, first-seen time and peak vote count."""
        state = struct("snapshot_id", "seen_at", "answered", "votes", "title")
        petitions_df = stream_df.groupBy("article_id").agg(
            max_by(state, build_recency_key()).alias("latest"),
            F.min("seen_at").alias("first_seen_at"),
            F.max("votes").alias("peak_votes"),
        )
        return petitions_df.select(
            "article_id", "latest.*", "first_seen_at", "peak_votes"
        )

    def result(self) -> DataFrame:
        """Return the states with ``label``, computed on read since each batch changes the mean."""
        states_df = self.table.read()
        return states_df.withColumn(
            "label", label_within_bounds(states_df, bounds=self.bounds)
        )


class ThresholdAlerts(StreamingAggregateJob):
    """Maintains one alert per petition whose vote count has exceeded the answer threshold."""

    def __init__(
        self, spark: SparkSession, job_dir: str, threshold: int = ANSWER_THRESHOLD
    ):
        super().__init__(spark, job_dir)
        self.threshold = threshold
        self.table = UpsertTable(spark, f"{job_dir}/alerts", ["article_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Track the first threshold crossing and answer. Late snapshots may move either earlier."""
        is_above_threshold = col("votes") > self.threshold
        is_answered = col("answered") == 1
        return (
            stream_df.filter(is_above_threshold | is_answered)
            .groupBy("article_id")
            .agg(
                F.min(
                    when(is_above_threshold, struct("seen_at", "snapshot_id", "votes"))
                ).alias("first"),
                F.min(when(is_answered, col("seen_at"))).alias("answered_at"),
            )
            .filter(col("first").isNotNull())
            .select(
                "article_id",
                col("first.seen_at").alias("crossed_at"),
                col("first.votes").alias("votes_at_crossing"),
                "answered_at",
            )
            .withColumn(
                "wait_seconds", whole_seconds_between("crossed_at", "answered_at")
            )
        )

    def result(self) -> DataFrame:
        """Return the alerts. ``wait_seconds`` is negative if answered first, null if unanswered."""
        return self.table.read()
