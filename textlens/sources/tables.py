"""Petition board tables, each stored in a data folder as a ``NAME.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_STATE_SCHEMA = (
    "start_date date, category string, answered int, votes bigint, title string"
)

# Columns describing a petition's state at a point in time, excluding its ID.
STATE_COLUMNS = ("start_date", "category", "answered", "votes", "title")
NUMERIC_COLUMNS = ("article_id", "answered", "votes")

SCHEMAS = {
    "petitions": f"article_id bigint, {_STATE_SCHEMA}",
    "petition_csv": "record_id bigint, file_name string, record_no bigint, record_text string",
    "petition_snapshots": (
        f"snapshot_id bigint, article_id bigint, seen_at timestamp, received_at timestamp, {_STATE_SCHEMA}"
    ),
    "forecasts": (
        "forecast_id bigint, article_id bigint, forecaster string, made_at timestamp, "
        "predicted int, score double"
    ),
    "stop_words": "word string, list_name string",
    "blocked_fragments": "fragment string",
    "documents": "doc_id bigint, text string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``, with the schema of table ``name``.

    A backlog is processed in micro-batches of at most ``max_bytes_per_batch``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(input_dir)
