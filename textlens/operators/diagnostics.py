"""Diagnostics for a fitted vocabulary: coverage and term-label association."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, size, try_divide

from textlens.functions.statistics import chi_square
from textlens.operators.vectors import NO_TERM, Vectorizer, vector_sum


def compute_term_totals(df: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """Return the ``total`` count of each vocabulary term that occurs in ``words``."""
    return (
        vectorizer.entries(vectorizer.counts(df), "counts")
        .filter(col("term_index") != NO_TERM)
        .groupBy("term_index", "term")
        .agg(F.sum(col("value").cast("bigint")).alias("total"))
    )


def compute_vocabulary_coverage(
    df: DataFrame, vectorizer: Vectorizer, by: Sequence[str]
) -> DataFrame:
    """Compute each group's in-vocabulary share of term occurrences and count its zero vectors."""
    return (
        vectorizer.counts(df)
        .withColumn("known", vector_sum("counts").cast("bigint"))
        .groupBy(*by)
        .agg(
            count("*").alias("n_petitions"),
            count_if(col("known") == 0).alias("n_blank"),
            F.sum(size("terms")).alias("n_terms"),
            F.sum("known").alias("n_known"),
        )
        .withColumn("known_share", try_divide("n_known", "n_terms"))
    )


def compute_label_association(
    df: DataFrame, vectorizer: Vectorizer, measure: str = "votes"
) -> DataFrame:
    """Compute label counts, mean ``measure``, lift and chi-square for rows containing each term."""
    is_positive = col("label") == 1
    total_positives, total_negatives = df.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    positives = col("positives")
    negatives = col("negatives")
    base_rate = try_divide(lit(total_positives), lit(total_positives + total_negatives))
    return (
        vectorizer.entries(vectorizer.counts(df), "counts", "label", measure)
        .filter(col("term_index") != NO_TERM)
        .groupBy("term")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            avg(measure).alias(f"mean_{measure}"),
        )
        .withColumn("lift", try_divide(positives / (positives + negatives), base_rate))
        .withColumn(
            "chi_square",
            chi_square(
                positives,
                negatives,
                total_positives - positives,
                total_negatives - negatives,
            ),
        )
    )
