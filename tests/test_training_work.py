"""Check on synthetic titles that expensive steps avoid recomputation and use all partitions."""

from __future__ import annotations

import math

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import raise_error, spark_partition_id, udf, when

from textlens.functions import text
from textlens.jobs import training
from textlens.jobs.analysis import run_analysis
from textlens.models import validation
from textlens.models.forest import ForestSettings
from textlens.models.popularity import ModelSettings, PopularityModel
from textlens.operators import vectors
from textlens.operators.word_lists import StopList

SMALL_MODEL_SETTINGS = ModelSettings(forest=ForestSettings(trees=2, max_depth=1))


@pytest.fixture
def petitions(spark):
    """100 petitions spanning two quarters in one partition: 70 for training and 30 for testing."""
    return spark.range(100, numPartitions=1).selectExpr(
        "id article_id",
        "date_add(date'2023-02-01', int(id)) start_date",
        "200 + id % 2 * 900 votes",
        "if(id % 2 = 0, 'road', 'school') title",
    )


@pytest.fixture
def tokenized(spark, configure, monkeypatch):
    """Return a callable that reports the number of titles tokenized in each of four partitions."""
    configure("spark.sql.shuffle.partitions", 4)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    counters = [spark.sparkContext.accumulator(0) for _ in range(4)]
    original_words = text.words

    @udf("array<string>", useArrow=False)
    def count_calls(words):
        counters[TaskContext.get().partitionId() % 4].add(1)
        return words

    monkeypatch.setattr(
        text,
        "words",
        lambda tokens: count_calls.asNondeterministic()(original_words(tokens)),
    )
    return lambda: [counter.value for counter in counters]


def test_only_vectors_with_a_repeated_term_are_rebuilt(spark, monkeypatch):
    words_df = spark.createDataFrame(
        [(["aa", "bb"],), (["aa", "aa", "bb"],)], "words array<string>"
    )
    weighting = vectors.Weighting(norm=None, use_idf=False, sublinear_tf=True)
    vectorizer = vectors.Vectorizer(
        vectors.Vectorizer.fit(words_df).vocabulary, weighting=weighting
    )
    original_with_values = vectors.with_values

    def checked_with_values(vector, values):
        changed_values = when(values != vectors.get_nonzero_values(vector), values)
        return original_with_values(
            vector, changed_values.otherwise(raise_error("rebuilt without need"))
        )

    monkeypatch.setattr(vectors, "with_values", checked_with_values)
    without_repeats, with_repeats = (
        list(row.features) for row in vectorizer.features(words_df).collect()
    )
    assert without_repeats == [1, 1, 1]
    assert with_repeats == pytest.approx([1 + math.log(2), 1, 1])


def test_champion_and_challenger_share_tokenized_titles(
    spark, petitions, tokenized, tmp_path
):
    registry = training.ModelRegistry(spark, str(tmp_path))
    registry.install(petitions, StopList.of(spark), SMALL_MODEL_SETTINGS)
    assert registry.challenge(petitions).count() == 2 * 30
    assert sum(tokenized()) == 2 * 70 + 30


def test_analysis_tokenizes_each_title_once(spark, petitions, tokenized, tmp_path):
    assert run_analysis(spark, petitions, str(tmp_path), "features").count() == 100
    assert sum(tokenized()) == 100


def test_backtest_distributes_tokenization_across_partitions(
    spark, petitions, tokenized
):
    assert (
        validation.backtest_by_quarter(
            petitions, StopList.of(spark), SMALL_MODEL_SETTINGS
        ).count()
        == 1
    )
    assert sum(tokenized()) == 100
    assert max(tokenized()) < 40


def test_ordered_train_and_test_splits_use_all_partitions(petitions, configure):
    configure("spark.sql.shuffle.partitions", 4)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    for split_df in training.label_and_split(petitions):
        assert split_df.select(spark_partition_id()).distinct().count() == 4


def test_model_fit_distributes_tokenization_across_partitions(
    spark, petitions, tokenized
):
    labelled_df = petitions.selectExpr("*", "article_id % 2 label")
    PopularityModel.fit(labelled_df, StopList.of(spark), SMALL_MODEL_SETTINGS)
    assert sum(tokenized()) == 100
    assert max(tokenized()) < 40
