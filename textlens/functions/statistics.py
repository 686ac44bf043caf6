"""Statistical formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log, rint, try_divide, when

# Avoids log(0) when a probability is exactly 0 or 1.
MIN_PROBABILITY = 1e-10


def inverse_document_frequency(
    n_docs: Column, doc_freq: Column, smooth: bool = False
) -> Column:
    """Compute ``ln(n_docs / doc_freq) + 1``. Smoothing adds one document containing every term.

    Unlike MLlib's ``IDF``, a term found in every document keeps a weight of 1.
    """
    smoothing = int(smooth)
    return log((n_docs + smoothing) / (doc_freq + smoothing)) + 1


def log_likelihood_ratio(c1: Column, c2: Column, c12: Column, total: Column) -> Column:
    """Compute the log-likelihood ratio of a bigram against independence (Dunning, 1993).

    ``c1`` and ``c2`` are the unigram counts, ``c12`` the bigram count and ``total`` the word total.
    """

    def binomial_log_likelihood(
        successes: Column, trials: Column, prob: Column
    ) -> Column:
        min_prob = lit(MIN_PROBABILITY)
        failures = trials - successes
        return successes * log(greatest(prob, min_prob)) + failures * log(
            greatest(1 - prob, min_prob)
        )

    c2_without_c1, not_c1 = c2 - c12, total - c1
    independent = binomial_log_likelihood(
        c12, c1, c2 / total
    ) + binomial_log_likelihood(c2_without_c1, not_c1, c2 / total)
    dependent = binomial_log_likelihood(c12, c1, c12 / c1) + binomial_log_likelihood(
        c2_without_c1, not_c1, c2_without_c1 / not_c1
    )
    return when((c1 == total) | (c2 == total), 0.0).otherwise(
        2 * (dependent - independent)
    )


def chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return Pearson's chi-square for counts ``[[a, b], [c, d]]``, or null if a marginal is 0."""
    a, b, c, d = (count.cast("double") for count in (a, b, c, d))
    marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
    return try_divide((a + b + c + d) * F.pow(a * d - b * c, 2), marginal_product)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` without rounding, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, and scale back."""
    scale = 10**decimals
    return rint(value * scale) / scale


def prediction_error(label: Column, prediction: Column) -> Column:
    """Return the zero-one loss for two 0/1 columns: 0 if they match and 1 if they differ."""
    return F.abs(label - prediction)
