"""Versioned batch job outputs that allow an interrupted run to be resumed."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, to_json, xxhash64

from textlens.sources.files import list_names, read_text, write_text
from textlens.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


class JobRun:
    """A single job run. Each output is a subfolder with one version per run that committed it.

    If the folder's last run was interrupted and had the same ``description`` of input and settings,
    it is resumed: committed outputs are reused and partially written ones are recomputed.
    Otherwise, or without ``resume``, a new run recomputes everything and retains earlier results.
    """

    def __init__(
        self, spark: SparkSession, folder: str, description: str, resume: bool = True
    ):
        self.spark = spark
        self.folder = folder
        runs = self._output("_runs")
        run_number = runs.next_number()
        if resume and run_number and self._can_go_on(runs.latest(), description):
            run_number -= 1
        self._run = runs.publish(
            run_number,
            lambda path: write_text(spark, f"{path}/description", description),
        )

    def finished(self, name: str) -> str | None:
        """Return the path of an output, or ``None`` if this run has not committed it."""
        version = self._output(name).find(self._run.number)
        return version.path if version else None

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table ``name``, building it first unless this run already has."""
        if path := self.finished(name):
            log.info("reusing %s", name)
            return self.spark.read.parquet(path)
        stored_df = self._output(name).write(build_fn(), self._run.number)
        log.info("stored %s", name)
        return stored_df

    def files(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write a non-tabular output, such as a model."""
        self._output(name).publish(self._run.number, write_fn)

    def complete(self) -> None:
        """Mark the run as complete so that the next one starts from scratch."""
        write_text(self.spark, f"{self._run.path}/complete", "")

    def _can_go_on(self, run: Version, description: str) -> bool:
        is_incomplete = "complete" not in list_names(self.spark, run.path)
        return (
            is_incomplete
            and read_text(self.spark, f"{run.path}/description") == description
        )

    def _output(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/{name}")


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a digest of the name, size and modification time of each file under ``path``."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return digest_of_rows(files.drop("content"))


def digest_of_rows(df: DataFrame) -> str:
    """Return a digest of a DataFrame's schema and rows, independent of row order."""
    renamed_df = df.toDF(*(f"value_{index}" for index in range(len(df.columns))))
    # Maps are not hashable, so serialize them. xxhash64 skips nulls, so hash null flags as well
    # to distinguish rows that differ only in which columns are null.
    values = [
        to_json(name) if "map<" in dtype else col(name)
        for name, dtype in renamed_df.dtypes
    ]
    hashes = xxhash64(*values, *map(isnull, renamed_df.columns)).cast("decimal(38)")
    n_rows, hash_sum = renamed_df.agg(count("*"), F.sum(hashes)).first()
    return f"{n_rows} rows of {df.schema.simpleString()} with hash sum {hash_sum}"


def get_latest_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the latest committed version of a job's output."""
    return VersionedFolder(spark, f"{folder}/{name}").latest().path


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest committed version of a job's output table."""
    return spark.read.parquet(get_latest_output_path(spark, folder, name))


def write_output(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as the next version of an output and read it back."""
    output = VersionedFolder(df.sparkSession, f"{folder}/{name}")
    return output.write(df, output.next_number(), compression)


def write_output_files(
    spark: SparkSession, write_fn: Callable[[str], None], folder: str, name: str
) -> str:
    """Write a non-tabular result, versioned as in :func:`write_output`, and return its path."""
    output = VersionedFolder(spark, f"{folder}/{name}")
    return output.publish(output.next_number(), write_fn).path
