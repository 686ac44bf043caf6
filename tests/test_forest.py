"""Random forest tests on synthetic vectors, checked against naive tree traversal and counting."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from tests.comparison import assert_rows_equal, collect_rows
from textlens.models.common import predict
from textlens.models.forest import ForestSettings, fit_forest, load_forest
from textlens.models.trees import (
    FeatureSampler,
    TreeBatch,
    SparseRows,
    Tree,
    find_best_splits,
    summed,
)


def table(spark, rows):
    indexed_rows = [(article_id, *row) for article_id, row in enumerate(rows)]
    return spark.createDataFrame(indexed_rows, ["article_id", "features", "label"])


def to_sparse_rows(matrix):
    row_indices, col_indices = np.nonzero(matrix)
    return SparseRows(
        *matrix.shape, row_indices, col_indices, matrix[row_indices, col_indices]
    )


def random_splits(rng, width):
    source_leaves = rng.integers(np.arange(300) // 4 + 1)
    return source_leaves, rng.integers(width, size=300), rng.integers(1, 6, size=300)


def test_leaf_assignment_matches_sequential_splits():
    rng = np.random.default_rng(1)
    matrix = rng.integers(6, size=(2000, 32)) * (rng.random((2000, 32)) < 0.2)
    splits = random_splits(rng, 32)
    expected = np.zeros(2000, int)
    for split_index, (source_leaf, column, threshold) in enumerate(zip(*splits)):
        expected[(expected == source_leaf) & (matrix[:, column] >= threshold)] = (
            split_index + 1
        )
    assert len(set(expected)) > 50
    assert list(Tree(32, *splits).leaves(to_sparse_rows(matrix))) == list(expected)


def test_tree_batch_sums_leaf_values_across_trees():
    rng = np.random.default_rng(5)
    matrix = rng.integers(6, size=(3000, 32)) * (
        rng.random((3000, 32)) < rng.random((3000, 1))
    )
    single_leaf_tree = Tree(32, *np.zeros((3, 0), int))
    trees = [
        single_leaf_tree,
        *(Tree(32, *random_splits(rng, 32)) for _ in range(4)),
        single_leaf_tree,
    ]
    values_by_tree = [rng.random(len(tree.sources) + 1) for tree in trees]
    expected = np.zeros(3000)
    for tree, leaf_values in zip(trees, values_by_tree):
        leaves = np.zeros(3000, int)
        for n, source_leaf in enumerate(tree.sources):
            leaves[
                (leaves == source_leaf)
                & (matrix[:, tree.columns[n]] >= tree.thresholds[n])
            ] = (n + 1)
        expected += leaf_values[leaves]
    batch, bin_edges = TreeBatch.of(trees)
    actual = batch.totals(
        *to_sparse_rows(matrix).binned(bin_edges), np.concatenate(values_by_tree)
    )
    assert list(actual) == list(expected)


@pytest.mark.parametrize(
    ("n_features", "n_tried"), [(1, 1), (127, 12), (2000, 45), (40_000, 200)]
)
def test_each_leaf_samples_a_cyclic_window_of_permuted_features(n_features, n_tried):
    sampler = FeatureSampler(
        n_features, n_tried, [(50, np.arange(50), np.random.default_rng(6))]
    )
    features = np.tile(np.arange(-1, n_features)[:, None], 50)
    entries, _, leaves = sampler.tried(features, np.arange(50)[:, None], True)
    rng = np.random.default_rng(6)
    positions = rng.permutation(n_features)[:, None] + rng.integers(n_features, size=50)
    expected = np.argwhere(positions % n_features < n_tried)
    assert np.array_equal(np.column_stack([features.take(entries), leaves]), expected)


@pytest.mark.parametrize("large", [9, 2**62])
def test_sum_by_key_handles_small_and_large_keys(large):
    actual = summed(np.array([large, 0, large]), np.uint8([200, 3, 100]))
    assert actual.tolist() == [[0, large], [3, 300]]


def test_candidate_feature_entries_cover_all_sampled_rows_in_active_leaves():
    rng = np.random.default_rng(2)
    rows = to_sparse_rows(rng.integers(1, 6, size=(2000, 32)))
    sample_mask = rng.random(2000) < 0.6
    tree = Tree(32, np.array([0, 0, 1]), np.array([3, 8, 5]), np.array([4, 5, 3]))
    entries, leaves = tree.tried_entries(rows, sample_mask, np.array([0, 1, 3]), 4, rng)
    assert set(leaves) == {0, 1, 3}
    for leaf in (0, 1, 3):
        leaf_entries = entries[leaves == leaf]
        row_mask = sample_mask & (tree.leaves(rows) == leaf)
        assert len(set(rows.columns[leaf_entries] // 2)) == 4
        assert sorted(rows.owners[leaf_entries]) == list(
            np.repeat(np.flatnonzero(row_mask), 8)
        )


@pytest.mark.parametrize(("weights", "least"), [((1.0, 1.0), 1), ((0.6, 2.5), 30)])
def test_best_split_maximizes_gini_gain(weights, least):
    rng = np.random.default_rng(3)
    matrix = rng.integers(4, size=(900, 5)) * (rng.random((900, 5)) < 0.4)
    leaves = rng.integers(4, size=900)
    labels = rng.integers(2, size=900)
    row_indices, col_indices = np.nonzero(matrix)
    keys = (
        leaves[row_indices] * 15
        + 3 * col_indices
        + matrix[row_indices, col_indices]
        - 1
    ) * 2 + labels[row_indices]
    class_counts = np.bincount(2 * leaves + labels).reshape(4, 2)
    histogram = summed(keys, np.ones_like(keys))
    best_splits = find_best_splits(
        histogram, class_counts, np.arange(15) // 3, np.array(weights), least
    )

    def weighted_gini(row_mask):
        weighted_counts = np.bincount(labels[row_mask], minlength=2) * weights
        return weighted_counts.sum() * (
            1 - ((weighted_counts / weighted_counts.sum()) ** 2).sum()
        )

    def split_gain(row_mask, bin_index):
        goes_right = matrix[:, bin_index // 3] > bin_index % 3
        child_masks = [row_mask & goes_right, row_mask & ~goes_right]
        return (
            weighted_gini(row_mask) - sum(map(weighted_gini, child_masks))
            if min(map(sum, child_masks)) >= least
            else 0
        )

    gains = np.array(
        [
            [split_gain(leaves == leaf, bin_index) for bin_index in range(15)]
            for leaf in range(4)
        ]
    )
    assert list(best_splits["bin"]) == list(gains.argmax(axis=1))
    assert best_splits["gain"] == pytest.approx(gains.max(axis=1))


def test_high_dimensional_sparse_vectors_are_not_densified(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "_fit", lambda *_: pytest.fail("dense rows")
    )
    positive_vector = Vectors.sparse(40_000, dict.fromkeys(range(0, 40_000, 20), 1.0))
    df = table(
        spark, [(positive_vector, 1)] * 20 + [(Vectors.sparse(40_000, {}), 0)] * 2000
    )
    scores_df = predict(fit_forest(df, ForestSettings(trees=3, max_depth=2)), df)
    assert_rows_equal(
        scores_df.select("label", "probability").distinct(), [(0, 0.0), (1, 1.0)]
    )


def test_dense_vectors_are_split_by_sign_and_magnitude(spark):
    cases = [(-2.0, 0), (-1.0, 1), (0.0, 0), (1.0, 0), (2.0, 1)]
    df = table(spark, [(Vectors.dense([value]), label) for value, label in cases] * 30)
    scores_df = predict(fit_forest(df, ForestSettings(trees=3, max_depth=4)), df)
    assert_rows_equal(
        scores_df.select("label", "probability").distinct(), [(0, 0.0), (1, 1.0)]
    )


def test_predictions_are_independent_of_block_count(spark, monkeypatch):
    rng = np.random.default_rng(4)
    settings = ForestSettings(trees=4, max_depth=3, balanced=True)
    df = table(
        spark, [(Vectors.dense(x), int(x.sum() > 3)) for x in rng.random((400, 5))]
    )
    expected = collect_rows(predict(fit_forest(df, settings), df).drop("features"))
    monkeypatch.setattr("textlens.models.forest._block_count", lambda *_: 5)
    assert_rows_equal(
        predict(fit_forest(df, settings), df).drop("features"), expected, tolerance=0
    )


def test_loads_and_scores_forest_saved_by_mllib(spark, tmp_path):
    df = table(spark, [(Vectors.dense([n % 2]), n % 2) for n in range(40)])
    RandomForestClassifier(numTrees=2, seed=1).fit(df).save(f"{tmp_path}/forest")
    scores_df = predict(load_forest(spark, f"{tmp_path}/forest"), df)
    assert_rows_equal(
        scores_df.select("label", "predicted").distinct(), [(0, 0), (1, 1)]
    )
