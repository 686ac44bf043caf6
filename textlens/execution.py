"""Spark execution helpers for shared scratch space, checkpointing, caching and parallelism."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textlens.sources.files import get_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory when it is unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="textlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for a job with no output directory."""
    return f"{get_shared_dir(spark)}/textlens/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so multiple plans can reuse the result."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def shared_value(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value, such as a model being trained, for the duration of a ``with`` block."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    The DataFrame is returned without a shuffle if it has enough splits or files to use all cores,
    or is not backed by files. Only file sizes are inspected; the plan is not executed.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < parallelism:
        return df
    total_bytes = sum(get_size_bytes(spark, unquote(file)) for file in files)
    return (
        df
        if total_bytes > parallelism * _get_split_bytes(spark)
        else df.repartition(parallelism)
    )


def _get_split_bytes(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.files.maxPartitionBytes").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model metrics.

    Rows are transferred via Arrow, so Spark knows their size and needs no Python worker to read them.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 5,
) -> list[Result]:
    """Run independent Spark jobs on up to ``width`` threads and return results in input order."""
    with ThreadPoolExecutor(max_workers=width) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
