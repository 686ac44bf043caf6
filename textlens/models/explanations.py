"""Explain a model's prediction for a title by leave-one-out term ablation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zip_with

from textlens.functions.columns import evaluate_once
from textlens.models.common import Classifier, predict
from textlens.models.forest import Forest
from textlens.operators.vectors import (
    Vectorizer,
    get_nonzero_indices,
    get_nonzero_values,
    with_values,
)


def term_effects(
    model: Classifier,
    vectorizer: Vectorizer,
    vectors: DataFrame,
    id_col: str = "article_id",
) -> DataFrame:
    """Return the predicted probability with and without each in-vocabulary term of each row.

    A term is ablated by setting its weight to 0, leaving the other weights unchanged. ``effect``
    is the original probability minus the ablated one. A row with no in-vocabulary terms yields a
    single ``NO_TERM`` row with no effect. No shuffle is required.
    """
    scored_df = predict(model, vectors).select(
        id_col, "features", col("probability").alias("whole")
    )
    terms = vectorizer.entries(scored_df, "features", id_col, "features", "whole")
    ablated_values = zip_with(
        get_nonzero_indices("features"),
        get_nonzero_values("features"),
        lambda index, value: when(index == col("term_index"), 0.0).otherwise(value),
    )
    if isinstance(model, Forest):
        # Building a vector per term costs more than scoring it, so pass the values directly.
        ablated_df = terms.withColumn(
            "probability", evaluate_once(model.chance("features", ablated_values))
        )
    else:
        ablated_df = predict(
            model, terms.withColumn("features", with_values("features", ablated_values))
        )
    return ablated_df.selectExpr(
        f"`{id_col}`",
        "term_index",
        "term",
        "value AS weight",
        "whole AS probability",
        "probability AS probability_without",
        "whole - probability AS effect",
    )
