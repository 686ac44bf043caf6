"""Monitor the daily accuracy of external forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from textlens.functions.columns import sum_if
from textlens.functions.dates import utc_date
from textlens.functions.statistics import percentage
from textlens.operators.labels import Bounds, drop_outliers, label_above_mean
from textlens.sources.stored_tables import CountTable, build_range_filter
from textlens.sources.versions import VersionedFolder
from textlens.streaming.job import StreamJob

_DAILY_KEY = ["forecaster", "made_on"]


class AccuracyMonitor(StreamJob):
    """Scores every forecast in a stream, including revisions, against fixed labels.

    Labels are computed from ``petitions`` and persisted on the first run, so restarting with a
    changed archive cannot mix two sets of labels in one day's metrics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        petitions: DataFrame,
        bounds: Bounds = Bounds(),
    ):
        super().__init__(spark, folder)
        labels = label_above_mean(drop_outliers(petitions, bounds=bounds))
        self.labels = VersionedFolder(spark, f"{folder}/labels").write(
            labels.select("article_id", "label").orderBy("article_id"), 0
        )
        self.days = CountTable(spark, f"{folder}/days", _DAILY_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch to the daily counts."""
        self.days.add(self.daily_counts(batch_df), batch_id)

    def daily_counts(self, forecasts: DataFrame) -> DataFrame:
        """Score forecasts per forecaster and day, reading only the labels for their petitions.

        Identical predictions are pre-aggregated to avoid join skew from popular petitions.
        """
        pruned_labels = self.labels.filter(build_range_filter(forecasts, "article_id"))
        labels = pruned_labels.join(
            forecasts.select("article_id").distinct(), "article_id", "left_semi"
        )
        count = col("count")
        predicted = col("predicted")
        label = col("label")
        return (
            forecasts.withColumn("made_on", utc_date("made_at"))
            .groupBy(*_DAILY_KEY, "article_id", "predicted")
            .count()
            .join(labels, "article_id", "left")
            .groupBy(*_DAILY_KEY)
            .agg(
                F.sum(count).alias("n_forecasts"),
                sum_if(predicted.isin(0, 1) & label.isNotNull(), count).alias(
                    "n_scored"
                ),
                sum_if(predicted == label, count).alias("n_correct"),
            )
        )

    def result(self) -> DataFrame:
        """Return forecast counts and accuracy per forecaster and UTC day."""
        accuracy_pct = percentage(col("n_correct"), col("n_scored"))
        return self.days.read().withColumn("accuracy_pct", accuracy_pct)
