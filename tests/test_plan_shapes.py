"""Tests that physical query plans scale to large tables."""

from __future__ import annotations

import re

import pytest

from textlens.execution import repartition_small_scan
from textlens.models.forest import ForestSettings
from textlens.models.popularity import ModelSettings, PopularityModel
from textlens.plans import board_reports, features, forecasts, preparation, titles
from textlens.plans.board_data import BoardData


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    """Explain a query as if its tables had many splits and were too large to broadcast."""
    configure(
        "spark.sql.files.maxPartitionBytes",
        16_000 // spark.sparkContext.defaultParallelism,
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(query):
        query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (titles.remove_stopwords, 0),
        (titles.cloud_tokens, 0),
        (features.word_ngrams, 0),
        (features.tfidf_vectors, 0),
        (features.tfidf_options, 0),
        (titles.top_terms, 1),
        (titles.cloud_word_counts, 1),
        (features.idf_fit, 1),
        (board_reports.repeated_titles, 2),
    ],
)
def test_titles_are_read_and_tokenized_once(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("Exchange") == shuffles
    assert plan.count("FileScan") == plan.count("lower(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        preparation.ordered_split,
        preparation.outlier_bound_sweep,
        titles.blocklist_impact,
        titles.cloud_collocations,
        forecasts.roc_auc,
        forecasts.decision_threshold_sweep,
        board_reports.label_refresh,
    ],
)
def test_plan_has_no_cross_join_broadcast_or_single_partition_window(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Cartesian|Broadcast|Python", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_label_refresh_avoids_full_outer_join(plan_of):
    assert "FullOuter" not in plan_of(board_reports.label_refresh)


def test_only_coarse_quantile_levels_are_expanded(plan_of):
    (projections,) = re.findall(
        r"Expand \[(.*)\], \[", plan_of(preparation.approx_vote_quantiles)
    )
    assert projections.count("[") == 3


def test_filtering_on_predictions_does_not_score_twice(plan_of):
    def select_predicted_popular(spark, data_dir):
        board = BoardData(spark, data_dir)
        settings = ModelSettings(forest=ForestSettings(trees=2, max_depth=2))
        model = PopularityModel.fit(
            board.labelled(board.kept), board.stop_list, settings
        )
        return model.score(board.petitions).filter("predicted = 1")

    plan = plan_of(select_predicted_popular)
    assert plan.count("lower(") == 1 and "Exchange" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = re.search("PushedFilters: .*", plan_of(features.idf_fit))[0]
    assert "GreaterThan(votes,100)" in scan and "LessThanOrEqual(article_id," in scan
    assert "struct<article_id:bigint,votes:bigint,title:string>" in scan


def test_top_terms_by_segment_applies_group_limit_before_final_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(titles.top_terms_by_segment)
    )


def test_small_scan_is_repartitioned_to_default_parallelism(spark, small_dir):
    repartitioned_df = repartition_small_scan(BoardData(spark, small_dir).petitions)
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_scan_with_many_splits_is_not_repartitioned(spark, tmp_path, configure):
    path = f"{tmp_path}/50% of a+b"
    spark.range(100_000, numPartitions=1).selectExpr(
        "md5(string(id)) noise"
    ).write.parquet(path)
    scan_df = spark.read.parquet(path)
    assert repartition_small_scan(scan_df) is not scan_df
    configure("spark.sql.files.maxPartitionBytes", "4KB")
    assert repartition_small_scan(scan_df) is scan_df


def test_repartition_small_scan_does_not_trigger_execution(spark, small_dir):
    petitions_df = BoardData(spark, small_dir).petitions
    failing_df = (
        petitions_df.selectExpr("int(raise_error(title)) AS never")
        .groupBy("never")
        .count()
    )
    assert repartition_small_scan(failing_df).columns == ["never", "count"]
