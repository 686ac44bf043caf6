"""Tests for outlier removal, labelling and descriptive statistics."""

from __future__ import annotations

import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_rows_equal
from textlens.operators import labels, profile
from textlens.plans import preparation

BOUNDARY_VOTES = [100, 101, 899, 67_000, 200_000, 200_001, 350_000, None]


def votes(spark, values):
    return spark.createDataFrame(list(zip(values)), "votes bigint")


def test_flag_above_excludes_threshold_value(spark):
    flags = [False] * 5 + [True, True, None]
    assert_rows_equal(
        labels.flag_above(votes(spark, BOUNDARY_VOTES)), zip(BOUNDARY_VOTES, flags)
    )


def test_petition_at_mean_is_not_labelled_popular(spark):
    labelled_df = labels.label_above_mean(
        labels.drop_outliers(votes(spark, BOUNDARY_VOTES))
    )
    assert_rows_equal(
        labelled_df, zip([101, 899, 67_000, 200_000], [67_000.0] * 4, [0, 0, 0, 1])
    )


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [4, 2, None, 3, 1],
            (5, 4, 2.5, statistics.stdev([1, 2, 3, 4]), 1, 1, 2, 3, 4),
        ),
        ([7], (1, 1, 7.0, None, 7, 7, 7, 7, 7)),
        ([None], (1, 0, *[None] * 7)),
    ],
)
def test_summary_statistics(spark, values, expected, exact):
    assert_rows_equal(
        profile.summarize(votes(spark, values), ["votes"], exact),
        [("votes", *expected)],
    )


def test_summary_preserves_fractional_values(spark):
    shares_df = spark.createDataFrame([(0.25,), (0.5,), (0.75,)], ["share"])
    expected = [("share", 3, 3, 0.5, 0.25, 0.25, 0.25, 0.5, 0.75, 0.75)]
    assert_rows_equal(profile.summarize(shares_df, ["share"]), expected)


@pytest.mark.parametrize("values", [[5, 5], BOUNDARY_VOTES[1:5], list(range(-10, 21))])
def test_histogram_matches_numpy(spark, values):
    counts, edges = (array.tolist() for array in np.histogram(values))
    histogram_df = profile.histogram(votes(spark, [*values, None]), "votes")
    assert_rows_equal(histogram_df, zip(range(10), edges, edges[1:], counts))


@pytest.mark.parametrize("name", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approximate_quantiles_are_within_error_bound(spark, request, name):
    board = brute_force.Board(request.getfixturevalue(name))
    groups = defaultdict(list)
    for row in board.petitions:
        if row.votes is not None:
            month = row.start_date and row.start_date.replace(day=1)
            groups["category_month", row.category, month].append(row.votes)
            groups["category", row.category, None].append(row.votes)
            groups["month", None, month].append(row.votes)
            groups["all", None, None].append(row.votes)

    for row in preparation.approx_vote_quantiles(spark, board.data_dir).collect():
        values = groups.pop((row.level, row.category, row.month_start))
        assert (row.n, row.mean_votes) == (
            len(values),
            pytest.approx(statistics.fmean(values)),
        )
        for percentile in (25, 50, 75, 99):
            assert brute_force.is_near_quantile(
                row[f"p{percentile}"], values, percentile / 100
            )
    assert not groups


def reference_trim_passes(values):
    remaining, passes = [
        value for value in values if value is not None and value > 100
    ], []
    while remaining and (not passes or passes[-1][-1]):
        mean = statistics.fmean(remaining)
        n = len(remaining)
        stddev = statistics.stdev(remaining) if n > 1 else None
        cutoff = mean + 3 * stddev if n > 1 else None
        remaining = [value for value in remaining if cutoff is None or value <= cutoff]
        passes.append((len(passes) + 1, n, mean, stddev, cutoff, n - len(remaining)))
    return passes


@pytest.mark.parametrize(
    "values",
    [
        [None, 100],
        [500],
        [500] * 4,
        [200] * 30 + [10**power for power in range(3, 19)],
        [10**12 + offset for offset in range(20)],
    ],
)
def test_trim_outliers_edge_cases(spark, values):
    assert_rows_equal(
        labels.trim_outliers(votes(spark, values)), reference_trim_passes(values)
    )


def test_outlier_trim_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_trim_passes(
        [row.votes for row in brute_force.Board(sample_dir).petitions]
    )
    assert_rows_equal(preparation.iterative_outlier_trim(spark, sample_dir), expected)
