"""Tests for prediction evaluation metrics."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.boards import utc_timestamp
from tests.comparison import assert_rows_equal
from textlens.functions.statistics import round_half_even
from textlens.operators import evaluation


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1, 1), (0, 0), (1, 0), (0, 0)], (4, 3, 75.0, 50.0)),
        ([(1, 0)], (1, 0, 0.0, 100.0)),
        ([(1, 1), (1, None), (None, 0)], (1, 1, 100.0, 100.0)),
        ([], (0, 0, None, None)),
    ],
)
def test_accuracy(spark, rows, expected):
    df = spark.createDataFrame(rows, "label int, predicted int")
    assert_rows_equal(evaluation.accuracy(df), [expected])


def test_undefined_metrics_are_null(spark):
    df = spark.createDataFrame([(0, 0)], "label int, predicted int")
    assert_rows_equal(
        evaluation.compute_confusion_metrics(df), [(0, 0, 0, 1, 1.0, None, None, None)]
    )


def test_round_half_even_matches_numpy(spark):
    values = [1.015, 0.545, 0.125, 86.665]
    df = spark.createDataFrame(list(zip(values)), ["x"]).select(
        round_half_even(col("x"))
    )
    assert_rows_equal(df, zip(np.round(values, 2).tolist()), tolerance=0)


def test_mean_fold_accuracy_is_unweighted(spark):
    folds_df = spark.createDataFrame([(3, 2 / 3), (2, 1.0)], ["n_held", "accuracy"])
    assert_rows_equal(folds_df.agg(evaluation.mean_accuracy_pct()), [(83.33,)])


def test_keeps_latest_valid_forecast(spark):
    forecasts_df = spark.createDataFrame(
        [
            (9, 1, "ash", utc_timestamp(1), 0, 0.1),
            (2, 1, "ash", utc_timestamp(2), 0, 0.2),
            (3, 1, "ash", utc_timestamp(2), 1, None),
            (4, 1, "ash", utc_timestamp(3), -1, 0.4),
            (5, 1, "elm", utc_timestamp(3), None, 0.5),
        ],
        ["forecast_id", "article_id", "forecaster", "made_at", "predicted", "score"],
    )
    assert_rows_equal(
        evaluation.get_latest_valid_forecasts(forecasts_df), [(1, "ash", 1, None)]
    )


@pytest.mark.parametrize("width", [0.0, 1e-15, 1e-9, 1e-4, 0.5])
def test_auc_is_exact_for_tied_and_near_tied_scores(spark, width):
    rng = random.Random(3)
    labels = rng.choices([0, 1], k=1500)
    offsets = [
        rng.choice([0.5, rng.random(), label * rng.random()]) for label in labels
    ]
    scores = [0.25 + width * offset for offset in offsets]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    metrics = evaluation.compute_auc_and_brier(df, "score").first()
    assert metrics.auc == pytest.approx(brute_force.auc(labels, scores), abs=1e-12)
