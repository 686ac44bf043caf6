"""Base classes for streaming jobs that keep their tables and checkpoint in one directory."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textlens.sources.stored_tables import UpsertTable


class StreamJob(ABC):
    """Writes a stream to tables. A new job in the same directory resumes from the checkpoint.

    After a failure, Spark retries the last micro-batch with the same batch ID. The tables skip
    batch IDs they have already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""


class StreamingAggregateJob(StreamJob):
    """Maintains an aggregate in Spark's state store and upserts changed rows into a table."""

    output_mode = "update"
    table: UpsertTable

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the groups updated by the micro-batch."""
        if self.table.find(batch_id):
            # The state store commits only when a batch is fully consumed, even on a retry.
            batch_df.write.format("noop").mode("append").save()
        self.table.upsert(batch_df, batch_id)
