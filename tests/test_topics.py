"""Compare topic inference on synthetic counts against a per-document reference implementation."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from textlens.models import topics
from textlens.models.mixtures import (
    TOLERANCE,
    exp_digamma,
    compute_exp_topic_term_weights,
    iter_expected_topic_counts,
)


@pytest.mark.parametrize("x", [0.01, 0.05, 0.3, 1.0, 7.0, 10_000.0])
def test_digamma_matches_log_gamma_derivative(x):
    derivative = (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 0.00002)
    assert exp_digamma(np.array(x)) / math.exp(derivative) == pytest.approx(1, abs=1e-5)


def test_batch_inference_matches_per_document_inference():
    rng = np.random.default_rng(1)
    term_weights = compute_exp_topic_term_weights(rng.gamma(2, 2, (30, 4)))
    indices = [rng.permutation(30)[: n % 6] for n in range(60)]
    values = [rng.integers(1, 4, len(terms)).astype(float) for terms in indices]
    batches = iter_expected_topic_counts(
        pa.array(indices), pa.array(values), term_weights
    )
    actual = {
        row: doc_counts
        for rows, _, batch_counts in batches
        for row, doc_counts in zip(rows, batch_counts)
    }
    assert set(actual) == {n for n in range(60) if n % 6}
    for row, topic_counts in actual.items():
        doc_term_weights = term_weights[indices[row]]
        counts = values[row]
        mixture, prev_mixture = np.ones(4), np.zeros(4)
        while np.abs(mixture - prev_mixture).mean() > TOLERANCE:
            weights = exp_digamma(mixture)
            mixture, prev_mixture = (
                0.25
                + weights * (counts / (doc_term_weights @ weights) @ doc_term_weights),
                mixture,
            )
        weights = exp_digamma(mixture)
        assert topic_counts == pytest.approx(
            doc_term_weights
            * weights
            * (counts / (doc_term_weights @ weights))[:, None]
        )


def test_duplicate_titles_are_inferred_once_and_weighted_by_frequency(
    spark, monkeypatch
):
    passes = []
    original_expected_counts = topics._expected_counts

    def expected_counts_spy(vectors_df, term_weights):
        counts = original_expected_counts(vectors_df, term_weights)
        passes.append((vectors_df.count(), round(counts.sum())))
        return counts

    monkeypatch.setattr(topics, "_expected_counts", expected_counts_spy)
    rows = [(200, 0, ["road"])] * 300 + [(900, 1, ["school", "meal"])] * 100
    petitions_df = spark.createDataFrame(
        rows, "votes bigint, label int, words array<string>"
    )
    topics.describe_topics(petitions_df, topics.TopicSettings(2, passes=3))
    assert passes == [(2, 300 + 3 * 100)] * 3
