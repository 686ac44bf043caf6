"""Check that models avoid generating and counting unnecessary n-grams, using synthetic titles."""

from __future__ import annotations

import random

import pytest

from tests.comparison import assert_rows_equal, collect_rows
from textlens.jobs.analysis import run_analysis
from textlens.models import validation
from textlens.models.forest import ForestSettings
from textlens.models.popularity import ModelSettings, PopularityModel
from textlens.operators import terms, vocabulary
from textlens.operators.vectors import Vectorizer, Weighting
from textlens.operators.vocabulary import VocabularySettings
from textlens.operators.word_lists import StopList
from textlens.plans import modelling

SMALL_MODEL_SETTINGS = ModelSettings(forest=ForestSettings(trees=2, max_depth=1))
SETTINGS = [VocabularySettings(25), VocabularySettings(min_df=0, min_words=2)]


@pytest.fixture
def petitions(spark):
    """Return 100 petitions whose titles each contain one common word and one unique word."""
    return spark.range(100, numPartitions=1).selectExpr(
        "id article_id",
        "200 + id % 2 * 900 votes",
        "concat(if(id % 2 = 0, 'road', 'school'), ' rare', id) title",
    )


@pytest.fixture
def board_dir(spark, petitions, tmp_path):
    petitions.write.parquet(f"{tmp_path}/petitions.parquet")
    StopList.of(spark).table.write.parquet(f"{tmp_path}/stop_words.parquet")
    return str(tmp_path)


@pytest.fixture
def shuffled_phrases(monkeypatch):
    """Record the number of distinct multi-word terms aggregated in each vocabulary fit."""
    phrase_counts = []
    original_term_statistics = vocabulary.term_statistics

    def term_statistics_spy(df, max_words, min_words=1):
        stats_df = original_term_statistics(df, max_words, min_words)
        if max_words > 1:
            phrase_counts.append(stats_df.filter("term LIKE '% %'").count())
        return stats_df

    monkeypatch.setattr(vocabulary, "term_statistics", term_statistics_spy)
    return phrase_counts


@pytest.fixture
def words(spark):
    rng = random.Random(1)
    rows = [
        (n, n % 3, rng.choices("aaabbcdefg", k=rng.randrange(7))) for n in range(60)
    ]
    return spark.createDataFrame(rows, "id int, fold int, words array<string>")


@pytest.mark.parametrize("settings", SETTINGS)
def test_fold_vocabulary_excludes_held_out_fold(words, settings):
    for fold, vocabulary_df in enumerate(
        vocabulary.fit_fold_vocabularies(words, 3, settings)
    ):
        train_df = words.filter(f"fold != {fold}")
        assert_rows_equal(
            vocabulary_df,
            collect_rows(vocabulary.fit_vocabulary(train_df, settings)),
            tolerance=0,
        )


def test_ngrams_are_generated_once_for_all_folds(spark, petitions, monkeypatch):
    calls, original_runs = [], terms._runs
    monkeypatch.setattr(
        terms, "_runs", lambda length: calls.append(length) or original_runs(length)
    )
    labelled_df = petitions.selectExpr("*", "article_id % 2 label")
    assert (
        validation.predict_out_of_fold(
            labelled_df, StopList.of(spark), SMALL_MODEL_SETTINGS
        ).count()
        == 100
    )
    assert calls == [3]


def test_classifiers_read_train_and_test_splits_separately(
    spark, board_dir, monkeypatch, capsys
):
    monkeypatch.setattr(modelling, "compare_classifiers", lambda *splits: splits)
    for split_df, expected_count in zip(
        modelling.classifier_comparison(spark, board_dir), (70, 30), strict=True
    ):
        split_df.explain()
        assert "Filter" not in capsys.readouterr().out
        assert split_df.count() == expected_count


def test_model_prunes_phrases_with_rare_words(spark, petitions, shuffled_phrases):
    labelled_df = petitions.selectExpr("*", "article_id % 2 label")
    model = PopularityModel.fit(labelled_df, StopList.of(spark), SMALL_MODEL_SETTINGS)
    assert model.vectorizer.vocabulary.column("term") == ["road", "school"]
    assert shuffled_phrases == [0]


def test_candidate_terms_extend_only_vocabulary_prefixes(spark):
    df = spark.createDataFrame([(list("abcabd"),)], "words array<string>")
    actual = terms.with_candidate_terms(df, ["a b c", "d"]).first().terms
    assert actual == [*"abcabd", "a b", "a b", "a b c", "a b d"]


@pytest.mark.parametrize("settings", [*SETTINGS, VocabularySettings(2)])
def test_features_count_all_occurrences_of_vocabulary_terms(words, settings):
    fitted_vocabulary = Vectorizer.fit(words, settings).vocabulary
    vectorizer = Vectorizer(
        fitted_vocabulary, settings, Weighting(norm=None, use_idf=False)
    )
    rows = vectorizer.counts(vectorizer.features(words)).collect()
    assert [row.features for row in rows] == [row.counts for row in rows]


def test_weighted_forest_prunes_phrases_with_rare_words(
    spark, board_dir, shuffled_phrases
):
    scored_df = modelling.class_weighted_forest(spark, board_dir)
    assert scored_df.filter("label = predicted").count() == 30
    assert shuffled_phrases == [0]


def test_analysis_prunes_phrases_with_rare_words(
    spark, petitions, shuffled_phrases, tmp_path
):
    assert run_analysis(spark, petitions, str(tmp_path), "features").count() == 100
    assert shuffled_phrases == [0]
