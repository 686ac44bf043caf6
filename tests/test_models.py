"""Model tests using held-out petitions and brute-force reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests import brute_force
from tests.comparison import assert_rows_equal, collect_rows
from textlens.execution import create_local_dataframe
from textlens.models import forest, validation
from textlens.models.comparison import compare_classifiers
from textlens.models.forest import ForestSettings, fit_forest
from textlens.models.linear import predict_log_votes, term_weights
from textlens.models.popularity import (
    EmptyVocabularyError,
    ModelSettings,
    PopularityModel,
)
from textlens.models.topics import NO_TOPIC, TopicSettings, describe_topics
from textlens.operators.word_lists import StopList
from textlens.plans import features, modelling
from textlens.plans.board_data import BoardData

FAST_MODEL_SETTINGS = ModelSettings(forest=ForestSettings(trees=20, max_depth=6))


@pytest.fixture(scope="module")
def board(sample_dir):
    return brute_force.Board(sample_dir)


def majority_share(board, petitions):
    positive_rate = statistics.fmean(board.labels[row.article_id] for row in petitions)
    return max(positive_rate, 1 - positive_rate)


def assert_valid_scores(scores, board, petitions):
    """Assert each petition has one score and its true label, and equal term lists score equally."""
    assert sorted(scores.article_id) == [row.article_id for row in petitions]
    assert list(scores.label) == [
        board.labels[article_id] for article_id in scores.article_id
    ]
    assert scores.probability.between(0, 1).all()
    assert (scores.predicted == (scores.probability > 0.5)).all()
    terms_by_id = {
        row.article_id: "|".join(board.terms(row.title)) for row in petitions
    }
    assert (
        scores.groupby(scores.article_id.map(terms_by_id)).probability.nunique().max()
        == 1
    )


def titles(spark, rows):
    indexed_rows = [(article_id, *row) for article_id, row in enumerate(rows)]
    return spark.createDataFrame(
        indexed_rows, "article_id bigint, title string, label int"
    )


def test_most_important_terms_are_associated_with_label(spark, board):
    importances = (
        modelling.forest_fit(spark, board.data_dir).toPandas().sort_values("rank")
    )
    association = features.term_label_association(spark, board.data_dir).toPandas()
    assert (
        importances.term.head(10)
        .isin(association.nlargest(100, "chi_square").term)
        .sum()
        >= 8
    )
    assert (
        importances.importance.is_monotonic_decreasing
        and importances.importance.min() >= 0
    )
    assert importances.importance.sum() == pytest.approx(1)
    vocabulary = [term for term, _, _ in board.vocabulary(board.train)]
    assert list(importances.sort_values("term_index").term) == vocabulary


def test_reloaded_forest_beats_majority_baseline(spark, board):
    scores = modelling.forest_predict(spark, board.data_dir).toPandas()
    test_scores = scores[scores.split == "test"]
    excluded_scores = scores[scores.split == "outside"]
    assert_valid_scores(test_scores, board, board.test)
    assert_valid_scores(scores[scores.split == "train"], board, board.train)
    assert (
        len(excluded_scores) == len(board.petitions) - len(board.kept)
        and excluded_scores.label.isna().all()
    )
    assert (test_scores.label == test_scores.predicted).mean() > majority_share(
        board, board.test
    )
    assert brute_force.auc(test_scores.label, test_scores.probability) >= 0.75


def test_class_weighted_forest_recalls_most_popular_petitions(spark, board):
    scores = modelling.class_weighted_forest(spark, board.data_dir).toPandas()
    assert_valid_scores(scores, board, board.test)
    assert scores.predicted[scores.label == 1].mean() >= 0.55
    assert scores.predicted[scores.label == 0].mean() <= 0.25


def test_recall_decreases_as_threshold_increases(spark, board):
    sweep = modelling.forest_threshold_sweep(spark, board.data_dir).toPandas()
    sweep = sweep.set_index("threshold_pct").sort_index()
    assert list(sweep.index) == list(range(101))
    assert set(sweep.tp + sweep.fp + sweep.fn + sweep.tn) == {len(board.test)}
    assert sweep.recall.is_monotonic_decreasing and sweep.recall[100] == 0
    assert (
        sweep.accuracy.max() >= sweep.accuracy[50] > majority_share(board, board.test)
    )


def test_random_labels_give_chance_level_auc(spark, sample_dir):
    data = BoardData(spark, sample_dir)
    random_labels_df = data.kept.withColumn(
        "label", (xxhash64("article_id") > 0).cast("int")
    )
    model = PopularityModel.fit(
        data.split.train(random_labels_df), data.stop_list, FAST_MODEL_SETTINGS
    )
    scores = model.score(data.split.test(random_labels_df)).toPandas()
    assert brute_force.auc(scores.label, scores.probability) == pytest.approx(
        0.5, abs=0.05
    )


def test_scores_are_identical_after_reload_or_refit_on_reordered_rows(
    spark, tmp_path, awkward_dir
):
    data = BoardData(spark, awkward_dir)
    train_df = data.labelled(data.kept)
    model = PopularityModel.fit(train_df, data.stop_list, FAST_MODEL_SETTINGS)
    model.save(f"{tmp_path}/model")
    loaded_model = PopularityModel.load(spark, f"{tmp_path}/model")
    refitted_model = PopularityModel.fit(
        train_df.repartition(3, "votes"), data.stop_list, FAST_MODEL_SETTINGS
    )
    assert loaded_model.settings == FAST_MODEL_SETTINGS
    for other_model in (loaded_model, refitted_model):
        assert_rows_equal(
            other_model.score(data.petitions),
            collect_rows(model.score(data.petitions)),
            tolerance=0,
        )


def test_fit_raises_on_empty_vocabulary(spark):
    train_df = titles(spark, [("road", 0), ("school", 1), (None, 1)])
    with pytest.raises(EmptyVocabularyError, match="vocabulary is empty"):
        PopularityModel.fit(train_df, StopList.of(spark))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_forest_predicts_that_class(spark, label):
    train_df = titles(spark, [("road", label)] * 40)
    scores_df = PopularityModel.fit(
        train_df, StopList.of(spark), FAST_MODEL_SETTINGS
    ).score(titles(spark, [(None, 0)]))
    assert_rows_equal(
        scores_df.select("n_known", "probability", "predicted"),
        [(0, float(label), label)],
    )


def test_cross_validation(spark, board):
    folds = (
        modelling.cross_validate(spark, board.data_dir).toPandas().sort_values("fold")
    )
    n_rows = len(board.train)
    assert list(folds.n_held) == [len(range(fold, n_rows, 5)) for fold in range(5)]
    assert (folds.n_fit + folds.n_held == n_rows).all()
    assert (folds.accuracy == folds.n_correct / folds.n_held).all()
    assert set(folds.mean_accuracy_pct) == {np.round(folds.accuracy.mean() * 100, 2)}
    assert folds.accuracy.mean() > majority_share(board, board.train)


def test_cross_validation_excludes_held_out_fold_from_training(spark, awkward_dir):
    vectors_df = BoardData(spark, awkward_dir).vectors
    train_ids_by_fold = []

    def fit_spy(train_df):
        train_ids_by_fold.append(
            {
                article_id
                for (article_id,) in collect_rows(train_df.select("article_id"))
            }
        )
        return fit_forest(train_df, FAST_MODEL_SETTINGS.forest)

    validation.fold_scores(vectors_df, fit_spy, folds=3)
    held_out_ids = [
        article_id
        for train_ids in train_ids_by_fold
        for article_id in set.union(*train_ids_by_fold) - train_ids
    ]
    assert_rows_equal(vectors_df.select("article_id"), zip(held_out_ids))
    with pytest.raises(ValueError, match="at least 5 training rows"):
        validation.fold_scores(vectors_df.orderBy("article_id").limit(4))


def test_concurrent_forest_fits_respect_configured_limit(
    spark, awkward_dir, configure, monkeypatch
):
    active_learners = []
    concurrency_levels = []
    original_fit = forest._ForestLearner.fit

    def fit_spy(learner, rows):
        active_learners.append(learner)
        concurrency_levels.append(len(active_learners))
        model = original_fit(learner, rows)
        active_learners.remove(learner)
        return model

    monkeypatch.setattr(forest._ForestLearner, "fit", fit_spy)
    configure(forest.CONCURRENT_FITS_SETTING, 1)
    vectors_df = BoardData(spark, awkward_dir).vectors
    validation.fold_scores(
        vectors_df, partial(fit_forest, settings=FAST_MODEL_SETTINGS.forest), folds=3
    )
    assert concurrency_levels == [1, 1, 1]


def test_mean_accuracy_is_between_fold_min_and_max(spark, small_dir):
    (row,) = modelling.cv_mean_accuracy(spark, small_dir).collect()
    assert row.n_folds == 5
    assert row.min_accuracy < row.mean_accuracy_pct / 100 < row.max_accuracy


def test_per_fold_refit_prevents_vocabulary_leakage(spark, board):
    scores = modelling.cross_validate_refit(spark, board.data_dir).toPandas()
    assert len(scores) == len(board.train)
    assert brute_force.auc(scores.label, scores.probability) >= 0.75
    for _, fold_scores in scores.sort_values("article_id").groupby("fold"):
        held_out_ids = set(fold_scores.article_id)
        held_out_rows = [row for row in board.train if row.article_id in held_out_ids]
        train_rows = [row for row in board.train if row.article_id not in held_out_ids]
        vocabulary = {term for term, _, _ in board.vocabulary(train_rows)}
        assert_valid_scores(fold_scores, board, held_out_rows)
        assert list(fold_scores.n_known) == [
            len(vocabulary.intersection(board.terms(r.title))) for r in held_out_rows
        ]


def test_tuning_saves_best_model(spark, tmp_path, board):
    trials = modelling.forest_tuning(spark, board.data_dir, str(tmp_path)).collect()
    n_fit = int(len(board.train) * 0.7)
    assert sorted(row[:5] for row in trials) == [
        (vocab_size, depth, vocab_size, n_fit, len(board.train) - n_fit)
        for vocab_size in (500, 2000)
        for depth in (10, 30)
    ]
    best_trial = min(
        trials, key=lambda row: (-row.n_correct, row.max_features, row.max_depth)
    )
    assert [row for row in trials if row.is_best] == [best_trial]
    assert best_trial.accuracy > majority_share(board, board.train[n_fit:])
    saved_settings = PopularityModel.load(spark, f"{tmp_path}/model").settings
    assert (
        saved_settings.vocabulary.max_features,
        saved_settings.forest.max_depth,
    ) == best_trial[:2]


def test_backtest_trains_only_on_prior_quarters(spark, board):
    votes_by_quarter = defaultdict(list)
    for row in board.kept:
        if day := row.start_date:
            votes_by_quarter[date(day.year, day.month - (day.month - 1) % 3, 1)].append(
                row.votes
            )
    results = sorted(modelling.quarterly_backtest(spark, board.data_dir).collect())
    assert [row.quarter_start for row in results] == sorted(votes_by_quarter)[1:]
    for row in results:
        train_votes = [
            n
            for start, votes in votes_by_quarter.items()
            if start < row.quarter_start
            for n in votes
        ]
        train_mean, votes = (
            statistics.fmean(train_votes),
            votes_by_quarter[row.quarter_start],
        )
        assert (row.n_train, row.n_test) == (len(train_votes), len(votes))
        assert row.votes_mean == pytest.approx(train_mean)
        assert row.positives == sum(n > train_mean for n in votes)
        assert row.accuracy == row.n_correct / row.n_test and row.auc >= 0.7


def test_backtest_metrics_are_null_for_empty_vocabulary(spark):
    rows = [
        (1, date(2023, 1, 5), 200, "road"),
        (2, date(2023, 9, 1), 300, None),
        (3, None, 9, "x"),
    ]
    petitions_df = spark.createDataFrame(
        rows, ["article_id", "start_date", "votes", "title"]
    )
    results_df = validation.backtest_by_quarter(petitions_df, StopList.of(spark))
    assert_rows_equal(
        results_df, [(date(2023, 7, 1), 1, 1, 200.0, 1, None, None, None)]
    )


def test_backtest_handles_mistyped_years(spark):
    rows = [(1, date(23, 1, 5), 200, "road"), (2, date(202, 9, 1), 200, "school")]
    schema = "article_id bigint, start_date date, votes bigint, title string"
    results_df = validation.backtest_by_quarter(
        create_local_dataframe(spark, rows, schema), StopList.of(spark)
    )
    assert_rows_equal(
        results_df.select("quarter_start", "n_train", "n_test"),
        [(date(202, 7, 1), 1, 1)],
    )


def test_all_trained_classifiers_beat_majority_baseline(spark, board):
    metrics_by_model = {
        r.model: r
        for r in modelling.classifier_comparison(spark, board.data_dir).collect()
    }
    positives = sum(board.labels[row.article_id] for row in board.test)
    for row in metrics_by_model.values():
        assert row.tp + row.fp + row.fn + row.tn == row.n_test == len(board.test)
        assert row.tp + row.fn == row.positives == positives
    baseline = metrics_by_model.pop("majority")
    assert (baseline.tp, baseline.fp, baseline.auc) == (0, 0, 0.5)
    assert set(metrics_by_model) == {"naive_bayes", "logistic", "forest"}
    assert all(
        row.auc >= 0.75 and row.accuracy > baseline.accuracy
        for row in metrics_by_model.values()
    )


def test_single_class_gives_empty_weights_and_null_auc(spark, awkward_dir):
    data = BoardData(spark, awkward_dir)
    positives_df = data.vectors.where("label = 1")
    assert term_weights(positives_df, data.vectorizer.vocabulary).isEmpty()
    assert_rows_equal(
        compare_classifiers(positives_df, positives_df).select("accuracy", "auc"),
        [(1.0, None)] * 4,
    )


@pytest.mark.parametrize("name", ["sample_dir", "awkward_dir"])
def test_logistic_weights_match_newtons_method(spark, request, name):
    board = brute_force.Board(request.getfixturevalue(name))
    x = np.column_stack([np.ones(len(board.train)), board.training_matrix()])
    y = np.array([board.labels[row.article_id] for row in board.train])
    penalty = np.diag([0.0] + [2 * 0.0005] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(8):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probs * (1 - probs)) @ x / len(y) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probs - y) / len(y) + penalty @ weights
        )

    terms = [None, *(term for term, _, _ in board.vocabulary(board.train))]
    expected = zip(range(-1, len(terms)), terms, weights.tolist())
    assert_rows_equal(
        modelling.logistic_term_weights(spark, board.data_dir),
        expected,
        tolerance=0.002,
    )


def test_vote_regression_beats_baseline(spark, board):
    scores = (
        modelling.vote_regression(spark, board.data_dir)
        .toPandas()
        .sort_values("article_id")
    )
    assert np.allclose(scores.log_votes, [math.log(row.votes) for row in board.test])
    assert np.allclose(
        scores.baseline, statistics.fmean(math.log(r.votes) for r in board.train)
    )
    l2_error = partial(math.dist, scores.log_votes)
    assert l2_error(scores.predicted_log_votes) <= 0.95 * l2_error(scores.baseline)


def test_vote_regression_handles_constant_target(spark, awkward_dir):
    vectors_df = BoardData(spark, awkward_dir).vectors.withColumn("votes", lit(500))
    predictions = (
        predict_log_votes(vectors_df, vectors_df)
        .select("predicted_log_votes")
        .toPandas()
    )
    assert np.allclose(predictions, math.log(500))


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(4)
    terms_by_votes = {
        200: ["road", "lane", "bus", "car"],
        9000: ["school", "meal", "class", "book"],
    }
    rows = [
        (votes, int(votes > 200), rng.sample(terms_by_votes[votes], 3))
        for votes in [200, 9000] * 200
    ]
    petitions_df = spark.createDataFrame(
        [(article_id, *row) for article_id, row in enumerate([*rows, (150, 0, [])])],
        "article_id bigint, votes bigint, label int, words array<string>",
    )
    unassigned, *topics = sorted(
        describe_topics(petitions_df, TopicSettings(2, leading_terms=4)).collect()
    )
    assert (unassigned.topic, unassigned.n_petitions) == (NO_TOPIC, 1)
    actual = {row.mean_votes: sorted(row.leading_terms.split(", ")) for row in topics}
    assert actual == {votes: sorted(words) for votes, words in terms_by_votes.items()}


@pytest.mark.parametrize("name", ["sample_dir", "empty_dir"])
def test_topics_cover_all_retained_petitions(spark, request, name):
    board = brute_force.Board(request.getfixturevalue(name))
    topics = modelling.title_topics(spark, board.data_dir).toPandas()
    assert topics.n_petitions.sum() == len(board.kept)
    total_votes = (topics.n_petitions * topics.mean_votes).sum()
    assert total_votes == pytest.approx(sum(row.votes for row in board.kept))
    top_term_counts = Counter(
        term for terms in topics.leading_terms.dropna() for term in terms.split(", ")
    )
    assert max(top_term_counts.values(), default=0) <= 3
