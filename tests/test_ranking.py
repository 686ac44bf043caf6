"""Tests for exact ranking, dataset splits and fold assignment."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from tests import brute_force
from tests.boards import utc_timestamp
from tests.comparison import assert_rows_equal, collect_rows
from textlens.operators.ranking import (
    compute_value_range,
    find_values_at_ranks,
    with_row_number,
)
from textlens.operators.splits import assign_folds, split_by_quarter, split_in_order
from textlens.plans import preparation

rng = random.Random(1)
KEY_DISTRIBUTIONS = {
    "dense": list(range(5000)),
    "full range": [
        -(2**63),
        2**63 - 1,
        *(rng.randint(-(2**63), 2**63 - 1) for _ in range(3000)),
    ],
    "far clusters": [*range(-(2**63), -(2**63) + 900), *range(2**62, 2**62 + 900)],
    "powers of two": [sign * 2**power for power in range(63) for sign in (1, -1)],
    "one": [42],
}


def table(spark, values):
    shuffled = random.Random(2).sample(values, len(values))
    return spark.createDataFrame(list(zip(shuffled)), "article_id bigint")


@pytest.mark.parametrize("sort_limit", [0, 50, 100_000])
@pytest.mark.parametrize("shape", KEY_DISTRIBUTIONS)
def test_find_values_at_ranks_handles_skew_and_nulls(spark, shape, sort_limit):
    values = sorted(
        KEY_DISTRIBUTIONS[shape]
        + [KEY_DISTRIBUTIONS[shape][-1]] * (len(KEY_DISTRIBUTIONS[shape]) // 2)
    )
    df = table(spark, [*values, None])
    ranks = [1, len(values) // 4 + 1, len(values) // 2 + 1, len(values)]
    value_range = compute_value_range(df, "article_id")
    actual = find_values_at_ranks(
        df, [(value_range, rank) for rank in ranks], sort_limit
    )
    assert actual == [values[rank - 1] for rank in ranks]


def test_rejects_out_of_range_rank_and_non_integer_key(spark):
    df = table(spark, [1, 2])
    with pytest.raises(ValueError, match="no rank 3"):
        find_values_at_ranks(df, [(compute_value_range(df, "article_id"), 3)])
    with pytest.raises(TypeError, match="integer column"):
        split_in_order(df.selectExpr("article_id / 2 AS article_id"))


@pytest.mark.parametrize("shape", KEY_DISTRIBUTIONS)
def test_row_numbers_are_consecutive(spark, shape):
    expected = [
        (key, row_number)
        for row_number, key in enumerate(sorted(KEY_DISTRIBUTIONS[shape]), start=1)
    ]
    assert_rows_equal(
        with_row_number(table(spark, KEY_DISTRIBUTIONS[shape]), "article_id"), expected
    )


@pytest.mark.parametrize(("n", "n_train"), [(0, 0), (1, 0), (2, 1), (10, 7), (90, 62)])
def test_train_size_truncates_floating_point_product(spark, n, n_train):
    df = table(spark, list(range(n)))
    split = split_in_order(df)
    assert (split.n_train, split.n_test) == (n_train, n - n_train)
    assert_rows_equal(split.train(df), zip(range(n_train)))
    assert_rows_equal(split.test(df), zip(range(n_train, n)))


@pytest.mark.parametrize(
    ("n", "sizes"), [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1]), (0, [])]
)
def test_fold_sizes(spark, n, sizes):
    fold_counts_df = assign_folds(table(spark, list(range(n)))).groupBy("fold").count()
    assert_rows_equal(fold_counts_df, enumerate(sizes))


def test_folds_depend_only_on_seed_and_keys(spark):
    df = table(spark, KEY_DISTRIBUTIONS["far clusters"])
    folds = sorted(collect_rows(assign_folds(df)))
    assert_rows_equal(
        assign_folds(df.repartition(3).sortWithinPartitions("article_id")), folds
    )
    assert sorted(collect_rows(assign_folds(df, seed=1))) != folds


def test_training_petitions_are_randomly_assigned_to_folds(spark, sample_dir):
    board = brute_force.Board(sample_dir)
    ids, labels, folds = zip(
        *sorted(collect_rows(preparation.kfold_assign(spark, sample_dir)))
    )
    assert list(ids) == [row.article_id for row in board.train]
    assert list(labels) == [board.labels[article_id] for article_id in ids]
    assert Counter(folds) == Counter(index % 5 for index in range(len(ids)))
    assert 0.16 < sum(a == b for a, b in zip(folds, folds[1:])) / len(folds) < 0.24


def test_split_by_quarter_uses_utc_boundaries(spark):
    rows = [
        (1, utc_timestamp(90, 23.99)),
        (2, utc_timestamp(91)),
        (3, utc_timestamp(365)),
        (4, None),
    ]
    quarters = split_by_quarter(
        spark.createDataFrame(rows, "id int, at timestamp"), "at"
    )
    assert [
        (start, collect_rows(quarter_df.select("id")))
        for start, quarter_df in quarters.items()
    ] == [
        (date(2023, 1, 1), [(1,)]),
        (date(2023, 4, 1), [(2,)]),
        (date(2023, 10, 1), [(3,)]),
    ]
