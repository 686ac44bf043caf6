"""Topic modelling of titles with latent Dirichlet allocation (Blei et al., 2003)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    count,
    lit,
    percentile_approx,
    size,
    try_divide,
)

from textlens.execution import create_local_dataframe, materialize, shared_value
from textlens.models.mixtures import (
    compute_exp_topic_term_weights,
    iter_expected_topic_counts,
)
from textlens.operators.profile import QUANTILE_ACCURACY
from textlens.operators.vectors import (
    Vectorizer,
    get_nonzero_indices,
    get_nonzero_values,
)

# Sentinel topic ID for titles with no in-vocabulary terms.
NO_TOPIC = -1

# Pass ``n`` has learning rate ``(offset + n) ** -decay``. It is full-batch, so the offset is small.
_LEARNING_OFFSET, _LEARNING_DECAY = 0.01, 0.51
# Fixed-point unit for expected counts, which makes their sums independent of summation order.
_COUNT_UNIT = 2.0**-20
_LEAST_VECTORS_PER_TASK = 5_000
_VECTORS_PER_TASK = 500_000


@dataclass(frozen=True)
class TopicSettings:
    """LDA settings: number of topics, number of full passes and selection of top terms.

    Top terms are ranked by relevance (Sievert and Shirley, 2014): their probability in the topic,
    divided by their relative corpus frequency raised to the power ``distinctiveness``.
    """

    topics: int = 20
    passes: int = 32
    seed: int = 2018
    leading_terms: int = 10
    distinctiveness: float = 0.7


def describe_topics(
    df: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit LDA on the ``words`` of labelled petitions and return a summary of each topic.

    Each petition is assigned to its title's dominant topic. Petitions with no in-vocabulary terms
    are grouped under ``NO_TOPIC``, so the counts sum to the total number of petitions.
    """
    vectorizer = Vectorizer.fit(df)
    terms = vectorizer.vocabulary.column("term")
    sparse_cols = get_nonzero_indices("counts").alias("indices"), get_nonzero_values(
        "counts"
    ).alias("values")
    counts = vectorizer.counts(df).select("votes", "label", *sparse_cols)
    descriptions = [(NO_TOPIC, None)]
    if terms:
        counts = materialize(counts)
        model = _fit(counts, len(terms), settings)
        assigned_df = _assign_dominant_topic(model, counts)
        frequencies = vectorizer.vocabulary.column("cf")
        for topic, indices in enumerate(
            _rank_terms_by_relevance(model, frequencies, settings)
        ):
            descriptions.append((topic, ", ".join(terms[index] for index in indices)))
    else:
        assigned_df = counts.withColumn("topic", lit(NO_TOPIC))

    topic_stats_df = assigned_df.groupBy("topic").agg(
        count("*").alias("n_petitions"),
        avg("votes").alias("mean_votes"),
        percentile_approx("votes", 0.5, QUANTILE_ACCURACY).alias("median_votes"),
        avg("label").alias("popular_share"),
    )
    share = try_divide("n_petitions", F.sum("n_petitions").over(Window.partitionBy()))
    return (
        create_local_dataframe(
            df.sparkSession, descriptions, "topic int, leading_terms string"
        )
        .join(topic_stats_df, "topic", "left")
        .fillna({"n_petitions": 0})
        .withColumn("share", share)
    )


def _fit(counts: DataFrame, n_terms: int, settings: TopicSettings) -> np.ndarray:
    """Fit Dirichlet parameters by term and topic using online variational Bayes on all titles.

    Identical count vectors share a mixture, so they are deduplicated and weighted by frequency.
    """
    spark = counts.sparkSession
    distinct_df = materialize(
        counts.groupBy("indices", "values").agg(count("*").alias("copies"))
    )
    n_vectors = distinct_df.count()
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_vectors / _VECTORS_PER_TASK / cores)
    n_tasks = min(
        tasks_per_core * cores, math.ceil(n_vectors / _LEAST_VECTORS_PER_TASK)
    )
    vectors = materialize(
        distinct_df.repartition(n_tasks).sortWithinPartitions(size("values"))
    )

    rng = np.random.default_rng(settings.seed % 2**64)
    model = rng.gamma(100, 0.01, (n_terms, settings.topics))
    for iteration in range(1, settings.passes + 1):
        with shared_value(
            spark, compute_exp_topic_term_weights(model)
        ) as broadcast_weights:
            expected_counts = _expected_counts(vectors, broadcast_weights).reshape(
                model.shape
            )
        learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        model = (1 - learning_rate) * model + learning_rate * (
            expected_counts + 1 / settings.topics
        )
    return model


def _expected_counts(vectors: DataFrame, affinities: Broadcast) -> np.ndarray:
    """Return the expected count for each term and topic, flattened in term-major order."""
    n_cells = affinities.value.size
    n_topics = affinities.value.shape[1]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scaled_totals = np.zeros(n_cells, np.int64)
        for indices, values, n_copies in (batch.columns for batch in batches):
            for rows, terms, expected_counts in iter_expected_topic_counts(
                indices, values, affinities.value
            ):
                scaled_counts = (
                    np.int64(expected_counts / _COUNT_UNIT + 0.5)
                    * n_copies.to_numpy()[rows, None, None]
                )
                flat_indices = terms[:, :, None] * np.int64(n_topics) + np.arange(
                    n_topics
                )
                np.add.at(scaled_totals, flat_indices.ravel(), scaled_counts.ravel())
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(scaled_totals),
                "units": scaled_totals[scaled_totals != 0],
            }
        )

    partial_sums_df = vectors.mapInArrow(accumulate_counts, "cell bigint, units bigint")
    flat_indices, scaled_totals = (
        partial_sums_df.groupBy("cell").sum("units").toArrow().columns
    )
    return np.bincount(
        flat_indices.to_numpy(), scaled_totals.to_numpy() * _COUNT_UNIT, n_cells
    )


def _rank_terms_by_relevance(
    model: np.ndarray, frequencies: list[int], settings: TopicSettings
) -> np.ndarray:
    """Return the indices of the most relevant terms, one row per topic."""
    relevance = model.T / np.power(frequencies, settings.distinctiveness)
    return np.argsort(-relevance, kind="stable")[:, : settings.leading_terms]


def _assign_dominant_topic(model: np.ndarray, counts: DataFrame) -> DataFrame:
    topic_term_weights = compute_exp_topic_term_weights(model)

    def infer_dominant_topic(indices: pa.Array, values: pa.Array) -> pa.Array:
        topics = np.full(len(values), NO_TOPIC, np.int32)
        for rows, _, expected_counts in iter_expected_topic_counts(
            indices, values, topic_term_weights
        ):
            topics[rows] = expected_counts.sum(axis=1).argmax(axis=1)
        return pa.array(topics)

    return counts.withColumn(
        "topic", arrow_udf(infer_dominant_topic, "int")("indices", "values")
    )
