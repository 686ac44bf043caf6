"""Shared model helpers for partitioning training data and generating predictions.

Training data is always checkpointed first. Learners make many passes over it, and would otherwise
serialize the whole text-processing plan, including the vocabulary, with every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from textlens.execution import materialize
from textlens.functions.columns import evaluate_once
from textlens.models.forest import Forest

Classifier = Forest | ProbabilisticClassificationModel

# Trains a classifier on a DataFrame with ``features`` and a 0/1 ``label``.
Learner = Callable[[DataFrame], Classifier]


def repartition_for_training(df: DataFrame) -> DataFrame:
    """Rebalance training data into evenly sized partitions, for learners that do not sample."""
    return materialize(df.hint("rebalance"))


def binary_label() -> Column:
    """Return ``label`` with two-class metadata, so single-class data still gives a binary model."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return col("label").cast("double").alias("label", metadata=label_metadata)


def predict(model: Classifier, vectors: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and ``predicted``, which is 1 if it exceeds 0.5."""
    if isinstance(model, Forest):
        probability = model.chance("features")
    else:
        disabled_outputs = {model.rawPredictionCol: "", model.predictionCol: ""}
        vectors = model.transform(
            vectors, {model.probabilityCol: "_chances", **disabled_outputs}
        )
        probability = vector_to_array("_chances")[1]
    return (
        vectors.withColumn("probability", evaluate_once(probability))
        .withColumn("predicted", (col("probability") > 0.5).cast("int"))
        .drop("_chances")
    )
