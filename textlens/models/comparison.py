"""Benchmark the random forest against cheaper classifiers on the same feature vectors."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from textlens.execution import run_in_parallel, materialize
from textlens.models.common import Learner, predict
from textlens.models.forest import fit_forest
from textlens.models.linear import fit_logistic
from textlens.operators.evaluation import (
    compute_confusion_metrics,
    compute_auc_and_brier,
)


def fit_naive_bayes(vectors: DataFrame) -> NaiveBayesModel:
    """Train a multinomial naive Bayes classifier on data containing both classes."""
    return NaiveBayes(modelType="multinomial").fit(vectors)


LEARNERS: Mapping[str, Learner] = {
    "naive_bayes": fit_naive_bayes,
    "logistic": partial(fit_logistic, penalty=0.00005, tolerance=1e-6),
    "forest": fit_forest,
}


def compare_classifiers(
    train_df: DataFrame, test_df: DataFrame, learners: Mapping[str, Learner] = LEARNERS
) -> DataFrame:
    """Return test confusion counts, accuracy and AUC for each learner and a ``majority`` baseline.

    The baseline always predicts the most frequent training label, or 0 on a tie. If the training
    data has only one class, fitting is skipped and every model predicts that class.
    """
    n_rows, n_positives = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    majority_label = lit(int(2 * n_positives > n_rows))
    baseline_df = test_df.withColumns(
        {"probability": majority_label.cast("double"), "predicted": majority_label}
    )

    def fit_and_predict(fit: Learner) -> DataFrame:
        return (
            predict(fit(train_df), test_df) if 0 < n_positives < n_rows else baseline_df
        )

    predictions = run_in_parallel(
        train_df.sparkSession, fit_and_predict, learners.values()
    )
    model_scores = [
        scored_df.select(lit(name).alias("model"), "label", "probability", "predicted")
        for name, scored_df in [("majority", baseline_df), *zip(learners, predictions)]
    ]
    scores = materialize(reduce(DataFrame.unionByName, model_scores))
    return (
        compute_confusion_metrics(scores, ["model"])
        .join(compute_auc_and_brier(scores, "probability", ["model"]), "model")
        .withColumn("n_test", col("positives") + col("negatives"))
        .select(
            "model", "n_test", "positives", "tp", "fp", "fn", "tn", "accuracy", "auc"
        )
    )
