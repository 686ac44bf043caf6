"""Tests for forest training efficiency and histogram correctness on synthetic sparse data."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from tests.comparison import assert_rows_equal
from textlens.models import forest, trees
from textlens.models.common import predict

N_ROWS = 1500
N_TREES = 4
N_FEATURES = 100
N_BINS = 300
COLUMNS = np.arange(N_BINS) // 3 * 2


def grow_random_tree(rng):
    """Grow a tree for 12 levels, splitting the root leaf and up to three others at each level."""
    tree = forest._GrowingTree(np.array([100, 100]))
    for _ in range(12):
        leaves = np.union1d(0, rng.integers(len(tree.totals), size=3))
        split_stats = dict.fromkeys(
            ["gain", "negatives", "positives"], np.ones_like(leaves)
        )
        tree.grow(
            {
                "leaf": leaves,
                "bin": rng.integers(N_BINS, size=len(leaves)),
                **split_stats,
            }
        )
    tree.open_leaves = np.flatnonzero(np.arange(len(tree.totals)) % 5 != 4)
    return tree


def test_level_histograms_count_all_rows_but_scan_only_non_root_rows(monkeypatch):
    rng = np.random.default_rng(7)
    trees_by_id = {tree_id: grow_random_tree(rng) for tree_id in range(N_TREES)}
    trees_by_id[0].open_leaves = trees_by_id[0].open_leaves[1:]
    level = forest._Level(trees_by_id, COLUMNS, N_FEATURES, (1, 12))
    row_indices, features = np.nonzero(rng.random((N_ROWS, N_FEATURES)) < 0.04)
    bins = 3 * features + rng.integers(3, size=len(features))
    row_seeds = rng.integers(2**64, size=N_ROWS, dtype="uint64")
    labels = rng.integers(2, size=N_ROWS)

    expected = Counter()
    for (tree_id, tree), root in zip(trees_by_id.items(), level.grove.roots):
        leaves = np.zeros(N_ROWS, int)
        for new_leaf, (source_leaf, split_bin) in enumerate(
            zip(tree.sources, tree.bins), 1
        ):
            matching_rows = row_indices[
                (features == split_bin // 3) & (bins >= split_bin)
            ]
            leaves[matching_rows[leaves[matching_rows] == source_leaf]] = new_leaf
        bootstrap_counts = forest._bootstrap_counts(row_seeds * level.factors[tree_id])
        for row, feature, bin_index in zip(row_indices, features, bins):
            if bootstrap_counts[row] and feature in level.draw.features_of(
                tree_id, root + leaves[row]
            ):
                expected[
                    tree_id, (leaves[row] * N_BINS + bin_index) * 2 + labels[row]
                ] += int(bootstrap_counts[row])

    scan_sizes = []
    original_few_true = trees._few_true
    monkeypatch.setattr(
        trees,
        "_few_true",
        lambda mask: scan_sizes.append(mask.size) or original_few_true(mask),
    )
    index = trees.InvertedRowIndex.of(
        row_indices, 2 * bins + labels[row_indices], 2 * N_BINS
    )
    row_lengths = np.bincount(row_indices, minlength=N_ROWS)
    histograms = level.histograms(
        row_seeds, labels, row_lengths, bins, index.starts, index.rows
    )
    assert {
        (tree_id, key): n for tree_id, counts in histograms for key, n in counts.T
    } == expected
    assert sum(scan_sizes) < len(bins) * N_TREES * 0.7


def test_training_rows_are_materialized_in_chunks(spark, monkeypatch):
    df = spark.range(25_000, numPartitions=2).selectExpr(
        "id article_id", "id % 2 label"
    )
    df = df.withColumn("features", array_to_vector(array(col("label").cast("double"))))
    materialized_dfs = []
    original_materialize = forest.materialize
    monkeypatch.setattr(
        forest,
        "materialize",
        lambda input_df: materialized_dfs.append(original_materialize(input_df))
        or materialized_dfs[-1],
    )
    model = forest.fit_forest(df, forest.ForestSettings(trees=2, max_depth=1))
    scores_df = predict(model, df)
    assert_rows_equal(
        scores_df.select("label", "probability").distinct(), [(0, 0.0), (1, 1.0)]
    )
    assert max(materialized_df.count() for materialized_df in materialized_dfs) <= 4
