"""Batched variational inference of per-document topic mixtures (Hoffman et al., 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Convergence threshold for the mean absolute change in a document's topic parameters.
TOLERANCE = 1e-3

_MAX_BATCH_ELEMENTS = 200_000
_EPSILON = 1e-100


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to five digits using three recurrence steps and a series."""
    shifted = x + 2.5
    inverse = 1 / shifted
    series = shifted + inverse * (1 / 24 - 0.0059 * inverse * inverse)
    product = x * (x + 2)
    return series * np.exp((-3 * product - 2) / (product * (x + 1)))


def compute_exp_topic_term_weights(topic_terms: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log beta])`` by term and topic from the topics' Dirichlet parameters."""
    return exp_digamma(topic_terms) / exp_digamma(topic_terms.sum(axis=0))


def iter_expected_topic_counts(
    indices: pa.Array, values: pa.Array, topic_term_weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distribute sparse term counts across topics, batching vectors of equal length.

    Yields each batch's row indices, term indices, and expected counts by row, term and topic.
    """
    lengths = values.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    terms = indices.flatten().to_numpy()
    counts = values.flatten().to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        same_length_rows = np.flatnonzero(lengths == length)
        n_batches = math.ceil(
            len(same_length_rows)
            * length
            * topic_term_weights.shape[1]
            / _MAX_BATCH_ELEMENTS
        )
        for rows in np.array_split(
            same_length_rows, min(n_batches, len(same_length_rows))
        ):
            entries = offsets[rows, None] + np.arange(length)
            batch_weights = topic_term_weights[terms[entries]]
            expected_counts = (
                batch_weights
                * _infer_doc_topic_weights(batch_weights, counts[entries])[:, None, :]
            )
            expected_counts *= (
                counts[entries] / (np.einsum("ntk->nt", expected_counts) + _EPSILON)
            )[:, :, None]
            yield rows, terms[entries], expected_counts


def _infer_doc_topic_weights(
    topic_term_weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Infer ``exp(E[log theta])`` by document and topic, checking convergence per document."""
    n_docs, _, n_topics = topic_term_weights.shape
    result = np.empty((n_docs, n_topics))
    active_docs = np.arange(n_docs)
    gamma = weights = np.ones_like(result)
    while len(active_docs):
        scaled_counts = counts / (
            np.einsum("ntk,nk->nt", topic_term_weights, weights) + _EPSILON
        )
        new_gamma = (
            weights * np.einsum("ntk,nt->nk", topic_term_weights, scaled_counts)
            + 1 / n_topics
        )
        is_active = np.einsum("nk->n", np.abs(new_gamma - gamma)) > TOLERANCE * n_topics
        gamma, weights = new_gamma, exp_digamma(new_gamma)
        if not is_active.all():
            result[active_docs[~is_active]] = weights[~is_active]
            state = (active_docs, topic_term_weights, counts, gamma, weights)
            active_docs, topic_term_weights, counts, gamma, weights = (
                a.compress(is_active, 0) for a in state
            )
    return result
