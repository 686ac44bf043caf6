"""Score incoming petitions with a saved popularity model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.models.popularity import PopularityModel
from textlens.sources.stored_tables import AppendTable
from textlens.streaming.job import StreamJob


class PopularityScoring(StreamJob):
    """Appends one score per snapshot, regardless of duplicate or late delivery."""

    def __init__(self, spark: SparkSession, job_dir: str, model: PopularityModel):
        super().__init__(spark, job_dir)
        self.model = model
        self.scores = AppendTable(spark, f"{job_dir}/scores", ["snapshot_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select only the columns needed for scoring."""
        return stream_df.select("snapshot_id", "article_id", "title")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the snapshots that have no score yet."""
        unscored_df = self.scores.unseen(batch_df, batch_id)
        self.scores.append(self.model.score(unscored_df).drop("title"), batch_id)

    def result(self) -> DataFrame:
        """Return all stored scores."""
        return self.scores.read()
