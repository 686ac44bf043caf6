"""Evaluate external forecasters on the test set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import evaluation
from textlens.operators.profile import value_counts
from textlens.plans.board_data import BoardData

_GROUP_COLUMNS = ["forecaster"]


def _join_test_forecasts(board: BoardData, how: str = "inner") -> DataFrame:
    """Join labelled test petitions to each forecaster's latest valid forecast."""
    test_df = board.labelled(board.split.test(board.kept))
    latest_df = evaluation.get_latest_valid_forecasts(
        board.split.test(board.table("forecasts"))
    )
    return evaluation.join_predictions(test_df, latest_df, how=how)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join test petitions to their latest valid forecasts and flag incorrect predictions."""
    joined_df = _join_test_forecasts(BoardData(spark, data_dir), "left")
    return joined_df.select(
        "article_id", "forecaster", "title", "label", "predicted", "pred_diff"
    )


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute error of each latest valid forecast in the test set."""
    joined_df = _join_test_forecasts(BoardData(spark, data_dir))
    return joined_df.select(
        "article_id", "forecaster", "label", "predicted", "pred_diff"
    )


def prediction_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forecaster's predictions by predicted class and by error."""
    return value_counts(
        _join_test_forecasts(BoardData(spark, data_dir)),
        ["predicted", "pred_diff"],
        _GROUP_COLUMNS,
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's accuracy with the majority-class baseline."""
    board = BoardData(spark, data_dir)
    forecasters_df = board.table("forecasts").select(_GROUP_COLUMNS).distinct()
    accuracy_df = evaluation.accuracy(_join_test_forecasts(board), _GROUP_COLUMNS)
    return forecasters_df.join(accuracy_df, _GROUP_COLUMNS, "left").fillna(
        0, ["n_scored", "n_correct"]
    )


def confusion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's confusion matrix and metrics, per category and overall."""
    return evaluation.compute_confusion_by_segment(
        _join_test_forecasts(BoardData(spark, data_dir)), "category", _GROUP_COLUMNS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's ROC AUC and Brier score."""
    return evaluation.compute_auc_and_brier(
        _join_test_forecasts(BoardData(spark, data_dir)), "score", _GROUP_COLUMNS
    )


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's accuracy, precision and recall at each decision threshold."""
    return evaluation.sweep_thresholds(
        _join_test_forecasts(BoardData(spark, data_dir)), "score", _GROUP_COLUMNS
    ).drop("f1")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each forecaster's probability calibration in ten score bins from 0 to 1."""
    return evaluation.compute_calibration(
        _join_test_forecasts(BoardData(spark, data_dir)), "score", _GROUP_COLUMNS
    )
