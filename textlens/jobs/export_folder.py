"""Load a folder of CSV exports with varying schemas into one validated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.execution import cached
from textlens.operators.ingest import (
    FIELDS,
    check_records,
    rejected_records,
    select_valid_records,
)
from textlens.sources.csv_records import column_names, read_records
from textlens.sources.job_output import write_output

# Exports are mostly free text, which zstd compresses far better than Parquet's default codec.
_COMPRESSION = "zstd"


def load_exports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write and return one typed row per valid record, without deduplicating.

    Columns are resolved by name from each file's header. A file missing any of the six petition
    columns fails the load before anything is written. Extra named columns pass through as strings
    and are null for files that lack them. The outputs are ``records`` and ``quarantine``, which
    holds each invalid record with its file, line, rejection reason and raw text.
    """
    records = read_records(spark, input_dir)
    extra_names = [
        name for name in column_names(records, FIELDS) if name and name not in FIELDS
    ]
    extra_cols = [col("extra")[i].alias(name) for i, name in enumerate(extra_names)]
    with cached(check_records(records, extra_names)) as checked:
        write_output(rejected_records(checked), output_dir, "quarantine", _COMPRESSION)
        valid_records = select_valid_records(checked).select(*FIELDS, *extra_cols)
        return write_output(valid_records, output_dir, "records", _COMPRESSION)
