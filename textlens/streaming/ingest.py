"""Ingest CSV exports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from textlens.execution import cached
from textlens.functions.columns import sum_if
from textlens.operators import ingest
from textlens.operators.labels import Bounds
from textlens.sources.csv_records import assemble_records
from textlens.sources.stored_tables import AppendTable, CountTable
from textlens.streaming.job import StreamJob

# Size of the record ID range reserved for each batch of files.
_IDS_PER_BATCH = 2**40


class CsvIngest(StreamJob):
    """Appends valid records to a typed table, quarantines invalid ones and tracks per-file counts.

    The stream contains either raw records or CSV lines from
    :func:`textlens.sources.csv_records.read_lines`. Records from files are parsed by header name
    and assigned IDs that increase across batches, so a later export supersedes an earlier one.
    A file whose header lacks a required column is quarantined without failing the stream.
    """

    def __init__(self, spark: SparkSession, folder: str, bounds: Bounds = Bounds()):
        super().__init__(spark, folder)
        self.bounds = bounds
        self.petitions = AppendTable(spark, f"{folder}/petitions", ["record_id"])
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", ["record_id"])
        self.ledger = CountTable(spark, f"{folder}/ledger", ["file_name"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate the batch once and write it to all three tables."""
        if "record_text" not in batch_df.columns:
            batch_df = assemble_records(batch_df, first_id=batch_id * _IDS_PER_BATCH)
        with cached(ingest.check_records(batch_df)) as validated_df:
            self.petitions.append(ingest.select_valid_records(validated_df), batch_id)
            self.quarantine.append(ingest.rejected_records(validated_df), batch_id)
            self.ledger.add(self._account_for(validated_df), batch_id)

    def result(self) -> DataFrame:
        """Return ingestion metrics, one row per file."""
        return self.ledger.read()

    def _account_for(self, validated_df: DataFrame) -> DataFrame:
        outcome = col("outcome")
        is_valid_inlier = (outcome == ingest.VALID) & self.bounds.keeps()
        return validated_df.groupBy("file_name").agg(
            count_if(outcome != ingest.HEADER).alias("n_records"),
            count_if(outcome == ingest.VALID).alias("n_valid"),
            count_if(outcome == ingest.REJECTED).alias("n_rejected"),
            count_if(is_valid_inlier).alias("n_kept"),
            sum_if(is_valid_inlier, col("votes")).alias("kept_votes"),
        )
