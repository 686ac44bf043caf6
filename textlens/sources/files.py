"""Helpers for small files, such as markers and settings, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Fetch the listing as one string, since a JVM call per entry would slow a long-running stream.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, or of a single file."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a UTF-8 file. Fail without overwriting if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
