"""Helper for measuring the shuffle write size of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the shuffle bytes written. Requires a local session."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
