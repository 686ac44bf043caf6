"""Tests that the corpus operators' physical plans scale to large, skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from textlens.llm import corpus, queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, small_dir, configure, monkeypatch):
    """Return a function that captures the plan of each query step, with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    step_plans = []
    original_materialize = corpus.materialize

    def record_and_materialize(df):
        step_plans.append(plan_text(df))
        return original_materialize(df)

    def capture_plans(query) -> str:
        monkeypatch.setattr(corpus, "materialize", record_and_materialize)
        final_plan = plan_text(query(spark, small_dir))
        return "\n".join([*step_plans, final_plan])

    return capture_plans


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.license_scan, queries.decontamination]
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plans_of, query):
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plans_of(query))


def test_quality_rules_do_not_shuffle_text_column(plans_of):
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n.*?- (.*)", plans_of(queries.quality_rules)
    )
    assert shuffle_inputs and not any(
        re.search(r"[\[ ]text#\d+[,\]]", node) for node in shuffle_inputs
    )


def test_skewed_join_key_is_split_between_two_aggregations(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id)) noise"
    )
    joined = corpus.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result = joined.groupBy("key").agg(F.max("noise"), F.max("count"))
    assert len(result.collect()) == 60_001 and "skew=true" in plan_text(result)


def test_checkpoint_is_reliable_and_restores_session_config(spark):
    original_setting = spark.conf.get(corpus.SHUFFLE_CLEANUP_SETTING)
    checkpointed = corpus.checkpoint_and_release_shuffles(spark.range(5).repartition(2))
    assert (
        checkpointed._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
        .isDefined()
    )
    assert (
        checkpointed.count() == 5
        and spark.conf.get(corpus.SHUFFLE_CLEANUP_SETTING) == original_setting
    )
