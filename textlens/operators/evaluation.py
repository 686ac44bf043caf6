"""Evaluation metrics for predictions from this library's models or from external sources.

Metrics use the binary columns ``label`` and ``predicted``, overall or grouped by ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    grouping,
    least,
    lit,
    max_by,
    rint,
    sequence,
    struct,
    try_divide,
)

from textlens.functions.columns import sum_if
from textlens.functions.statistics import percentage, prediction_error, round_half_even

# Scores are ranked within progressively wider bands: 2 ** -36, then 2 ** -18, then the full range.
_BANDS_PER_UNIT = (2.0**36, 2.0**18, 0.0)


def get_latest_valid_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the latest valid prediction and its score for each petition and forecaster."""
    latest = max_by(struct("predicted", "score"), struct("made_at", "forecast_id"))
    return (
        forecasts_df.filter(col("predicted").isin(0, 1))
        .groupBy("article_id", "forecaster")
        .agg(latest.alias("latest"))
        .select("article_id", "forecaster", "latest.*")
    )


def join_predictions(
    labelled_df: DataFrame,
    predictions_df: DataFrame,
    join_key: str = "article_id",
    how: str = "left",
) -> DataFrame:
    """Join predictions to labelled rows and add ``pred_diff``: 0 if correct, 1 if incorrect."""
    joined_df = labelled_df.join(predictions_df, join_key, how)
    return joined_df.withColumn(
        "pred_diff", prediction_error(col("label"), col("predicted"))
    )


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy along with the majority-class baseline.

    Only rows with both a label and a prediction are scored.
    """
    is_scored = col("label").isNotNull() & col("predicted").isNotNull()
    n_scored = count_if(is_scored)
    n_correct = count_if(col("label") == col("predicted"))
    positives = count_if(is_scored & (col("label") == 1))
    return df.groupBy(*by).agg(
        n_scored.alias("n_scored"),
        n_correct.alias("n_correct"),
        percentage(n_correct, n_scored).alias("accuracy_pct"),
        percentage(greatest(positives, n_scored - positives), n_scored).alias(
            "majority_pct"
        ),
    )


def mean_accuracy_pct(fold_accuracy: Column | str = "accuracy") -> Column:
    """Aggregate fold accuracies into an unweighted mean percentage, rounded to two decimals."""
    return round_half_even(avg(fold_accuracy) * 100)


def build_confusion_aggregates(
    predicted_positive: Column, weight: Column | None = None
) -> list[Column]:
    """Build the confusion matrix aggregates ``tp``, ``fp``, ``fn`` and ``tn``."""
    actual_positive = col("label") == 1
    conditions = {
        "tp": predicted_positive & actual_positive,
        "fp": predicted_positive & ~actual_positive,
        "fn": ~predicted_positive & actual_positive,
        "tn": ~predicted_positive & ~actual_positive,
    }
    row_weight = lit(1) if weight is None else weight
    return [
        sum_if(condition, row_weight).alias(name)
        for name, condition in conditions.items()
    ]


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts; null where undefined."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return counts_df.withColumns(
        {
            "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
            "precision": try_divide(tp, tp + fp),
            "recall": try_divide(tp, tp + fn),
            "f1": try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def compute_confusion_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts and the derived classification metrics."""
    return with_classification_metrics(
        df.groupBy(*by).agg(*build_confusion_aggregates(col("predicted") == 1))
    )


def compute_confusion_by_segment(
    df: DataFrame, segment_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`compute_confusion_metrics` per segment, plus totals flagged ``is_total``."""
    counts_df = df.groupingSets([[*by, segment_col], list(by)], *by, segment_col).agg(
        (grouping(segment_col) == 1).alias("is_total"),
        *build_confusion_aggregates(col("predicted") == 1),
    )
    return with_classification_metrics(
        counts_df.select(*by, "is_total", segment_col, "tp", "fp", "fn", "tn")
    )


def sweep_thresholds(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`compute_confusion_metrics` for each ``threshold_pct`` from 0 to 100.

    Scores above the threshold are predicted positive. Rows are pre-aggregated by the number of
    thresholds they exceed, so only those counts are exploded. Scores outside [0, 1] are excluded.
    """
    nearest_pct = rint(col(score_col) * 100).cast("int")
    n_cleared = nearest_pct + (col(score_col) > nearest_pct / 100).cast("int")
    predicted_positive = col("threshold_pct") < col("n_cleared")
    counts_df = (
        df.filter(col(score_col).between(0, 1))
        .groupBy(*by, "label", n_cleared.alias("n_cleared"))
        .count()
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(*build_confusion_aggregates(predicted_positive, col("count")))
    )
    return with_classification_metrics(counts_df)


def compute_calibration(
    df: DataFrame, score_col: str, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate for each non-empty score bin.

    ``gap`` is positive where scores overestimate that rate. Scores outside [0, 1] are excluded.
    """
    bin_index = least(floor(col(score_col) * bins), lit(bins - 1)).cast("int")
    return (
        df.filter(col(score_col).between(0, 1))
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            count("*").alias("n"),
            avg(score_col).alias("mean_score"),
            avg("label").alias("positive_share"),
        )
        .withColumn("gap", col("mean_score") - col("positive_share"))
    )


def compute_auc_and_brier(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC, with ties counted as half, and the Brier score.

    Scores outside [0, 1] are excluded. Rows are aggregated by score and then into progressively
    wider bands. Each pass counts the concordant pairs (a positive ranked above a negative) within
    each band, so no single task has to sort all the scores of a group.
    """
    positives = col("positives")
    negatives = col("negatives")
    aggregated_df = (
        df.filter(col(score_col).between(0, 1))
        .groupBy(*by, score_col)
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
            F.sum(F.pow(col(score_col) - col("label"), 2)).alias("squared_error"),
        )
        .withColumn("wins", positives * (negatives / 2))
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in aggregated_df.columns
        if name not in (*by, score_col)
    ]
    for bands_per_unit in _BANDS_PER_UNIT:
        band_window = Window.partitionBy(*by, "band").orderBy(score_col)
        negatives_below = (F.sum(negatives).over(band_window) - negatives).cast(
            "double"
        )
        aggregated_df = (
            aggregated_df.withColumn("band", floor(col(score_col) * bands_per_unit))
            .withColumn("wins", col("wins") + positives * negatives_below)
            .groupBy(*by, "band")
            .agg(F.min(score_col).alias(score_col), *sum_exprs)
        )
    return aggregated_df.select(
        *by,
        positives,
        negatives,
        try_divide("wins", positives * negatives.cast("double")).alias("auc"),
        try_divide("squared_error", positives + negatives).alias("brier"),
    )
