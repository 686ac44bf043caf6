"""Run a streaming job over a feed that has already been stored as a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col

from textlens.execution import new_scratch_dir
from textlens.sources.tables import read_table_stream, read_table
from textlens.streaming.job import StreamJob

# The non-null column that defines the arrival order of each feed's rows.
ARRIVAL_ORDER = {
    "petition_csv": "record_id",
    "petition_snapshots": "received_at",
    "forecasts": "forecast_id",
}


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_factory: Callable[[SparkSession, str], StreamJob],
) -> StreamJob:
    """Stream all of ``table_name`` through a job in a new scratch directory and return the job.

    The earlier rows are processed first. The job then stops, and a new instance resumes from its
    checkpoint to process the later rows, as a scheduled job would.
    """
    scratch_dir = new_scratch_dir(spark, "replay")
    source_df = read_table(spark, data_dir, table_name)
    arrival_order = col(ARRIVAL_ORDER[table_name]).cast("bigint")
    is_early = arrival_order <= (source_df.agg(avg(arrival_order)).first()[0] or 0)
    for split_filter in (is_early, ~is_early):
        source_df.filter(split_filter).write.mode("append").parquet(
            f"{scratch_dir}/inbox"
        )
        job = job_factory(spark, f"{scratch_dir}/job")
        job.catch_up(read_table_stream(spark, f"{scratch_dir}/inbox", table_name))
    return job
