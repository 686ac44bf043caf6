"""Helpers for collecting stage and input metrics from Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's status data for each stage it executed."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    stages = map(context.statusStore().lastStageAttempt, stage_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows it read from files."""
    return sum(stage.inputRecords() for stage in capture_stages(spark, action))
