"""SparkSession configuration for the CLI."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Jobs with many short steps spend much of their time compiling generated code. With a class loader
# per session, executors look up classes over the network, and the default 100-entry codegen cache
# evicts classes before similar steps can reuse them. No job here adds its own JARs, so artifact
# isolation is safe to disable.
COMPILER_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SESSION_DEFAULTS = {
    **COMPILER_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams accept arbitrarily late data, so use RocksDB to let state grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(job_name: str) -> SparkSession:
    """Get or create a session. Master, memory and shared directory come from ``spark-submit``."""
    builder = SparkSession.builder.appName(f"textlens {job_name}")
    return (
        SparkSession.getActiveSession()
        or builder.config(map=SESSION_DEFAULTS).getOrCreate()
    )
