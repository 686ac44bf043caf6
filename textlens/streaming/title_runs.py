"""Sessionize posts by title and date gap, and flag high-volume sessions as floods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lit, when

from textlens.execution import cached
from textlens.functions.columns import sum_if
from textlens.sources.stored_tables import (
    AppendTable,
    CountTable,
    UpsertTable,
    build_range_filter,
)
from textlens.streaming.job import StreamJob

MAX_GAP_DAYS = 3
FLOOD_SIZE = 3

_PETITION_TITLE_KEY = ["article_id", "title"]
_DAILY_KEY = ["title", "start_date", "previous_date"]


class TitleRuns(StreamJob):
    """Maintains each title's sessions (``runs``). A late post can extend a session or merge two.

    A petition may appear under several dates but must count once per session. Daily counts are
    therefore also keyed by the petition's ``previous_date``, and a session sums only those whose
    previous date is null or outside it. Sessions are rebuilt from these counts alone, which avoids
    shuffling all posts of a skewed title to a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        max_gap_days: int = MAX_GAP_DAYS,
        flood_size: int = FLOOD_SIZE,
    ):
        super().__init__(spark, job_dir)
        self.max_gap_days = max_gap_days
        self.flood_size = flood_size
        self.posts = AppendTable(
            spark, f"{job_dir}/posts", [*_PETITION_TITLE_KEY, "start_date"]
        )
        self.days = CountTable(spark, f"{job_dir}/days", _DAILY_KEY)
        self.runs = UpsertTable(spark, f"{job_dir}/runs", ["title"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Keep the snapshots that have a non-empty title and a start date."""
        is_valid = col("start_date").isNotNull() & (col("title") != "")
        return stream_df.filter(is_valid).select(*_PETITION_TITLE_KEY, "start_date")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new posts, update the daily counts and rebuild sessions for affected titles."""
        batch_keys_df = batch_df.select(_PETITION_TITLE_KEY).distinct()
        with cached(
            self.posts.earlier(batch_df, batch_id).join(
                batch_keys_df, _PETITION_TITLE_KEY, "left_semi"
            )
        ) as existing_df:
            new_df = self.posts.append(
                batch_df.distinct().join(existing_df, self.posts.key, "left_anti"),
                batch_id,
            )
            self.days.add(
                _compute_count_deltas(
                    existing_df.join(new_df, _PETITION_TITLE_KEY, "left_semi"), new_df
                ),
                batch_id,
            )
        candidate_counts_df = self.days.read().filter(
            build_range_filter(new_df, "title")
        )
        affected_counts_df = candidate_counts_df.join(
            new_df.select("title").distinct(), "title", "left_semi"
        )
        self.runs.upsert(self._runs(affected_counts_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row per title and session."""
        return self.runs.read()

    def _runs(self, daily_counts_df: DataFrame) -> DataFrame:
        title_window = Window.partitionBy("title").orderBy("start_date")
        gap_days = datediff("start_date", lag("start_date").over(title_window))
        session_start = F.max(when(col("opens_run"), col("start_date"))).over(
            title_window
        )
        previous_date = col("previous_date")
        is_first_in_session = previous_date.isNull() | (
            previous_date < col("first_date")
        )
        return (
            daily_counts_df.withColumn(
                "opens_run", gap_days.isNull() | (gap_days > self.max_gap_days)
            )
            .withColumn("first_date", session_start)
            .groupBy("title", "first_date")
            .agg(
                F.max("start_date").alias("last_date"),
                sum_if(is_first_in_session, col("n")).alias("n_petitions"),
            )
            .withColumn("is_flood", col("n_petitions") >= self.flood_size)
        )


def _compute_count_deltas(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return daily count deltas by retracting and recounting the petitions with new posts."""
    previous_date = lag("start_date").over(
        Window.partitionBy(*_PETITION_TITLE_KEY).orderBy("start_date")
    )
    retractions_df = existing_df.withColumns(
        {"previous_date": previous_date, "n": lit(-1)}
    )
    additions_df = existing_df.unionByName(new_df).withColumns(
        {"previous_date": previous_date, "n": lit(1)}
    )
    deltas_df = (
        additions_df.unionByName(retractions_df)
        .groupBy(*_DAILY_KEY)
        .agg(F.sum("n").alias("n"))
    )
    return deltas_df.filter(col("n") != 0)
