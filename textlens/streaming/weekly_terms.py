"""Build a weekly word cloud from crawled petition titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, trunc

from textlens.execution import cached
from textlens.functions.dates import utc_date
from textlens.operators.cloud import CLOUD_SIZE, CloudFilter
from textlens.operators.labels import Bounds, drop_outliers
from textlens.operators.ranking import get_top_k_rows
from textlens.operators.word_lists import flatten_tokens
from textlens.sources.stored_tables import AppendTable, CountTable
from textlens.streaming.job import StreamJob


class WeeklyTerms(StreamJob):
    """Counts distinct petitions per term and week. Weeks begin on Monday in UTC.

    Only the first occurrence of a term per petition and week is stored and counted, so frequent
    polling and redelivery do not inflate the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        cloud_filter: CloudFilter,
        bounds: Bounds = Bounds(),
        cloud_size: int = CLOUD_SIZE,
    ):
        super().__init__(spark, job_dir)
        self.cloud_filter = cloud_filter
        self.bounds = bounds
        self.cloud_size = cloud_size
        self.uses = AppendTable(
            spark, f"{job_dir}/uses", ["week_start", "article_id", "term"]
        )
        self.counts = CountTable(spark, f"{job_dir}/counts", ["week_start", "term"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Drop outlier snapshots and derive ``week_start`` from ``seen_at``."""
        week_start = trunc(utc_date("seen_at"), "week").alias("week_start")
        return drop_outliers(stream_df, bounds=self.bounds).select(
            week_start, "article_id", "title"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Count new term occurrences, scanning only the weeks covered by the micro-batch."""
        tokens_df = self.cloud_filter.tokens(batch_df.distinct())
        exploded_df = flatten_tokens(tokens_df, "week_start", "article_id").drop("pos")
        with cached(exploded_df.withColumnRenamed("token", "term")) as occurrences_df:
            new_occurrences_df = self.uses.append(
                self.uses.unseen(occurrences_df, batch_id), batch_id
            )
        increments_df = new_occurrences_df.groupBy("week_start", "term").agg(
            count("*").alias("n_petitions")
        )
        self.counts.add(increments_df, batch_id)

    def result(self) -> DataFrame:
        """Return each week's top terms with their ``rank``."""
        order_by = [desc("n_petitions"), "term"]
        return get_top_k_rows(
            self.counts.read(), self.cloud_size, order_by, by=["week_start"]
        )
