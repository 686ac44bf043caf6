"""Random forest classifier for DataFrames with a ``features`` vector and a 0/1 ``label``.

A title contains only a few vocabulary terms, so rows stay sparse throughout; MLlib's forest would
store and scan every term of every row. All trees are trained together, one Spark job per level:
each block of rows computes label histograms per leaf and bin, the histograms are shuffled by tree
and summed, and only the best splits are collected to the driver. Most rows stay in a tree's root,
so each block keeps an inverted index by bin, which lets roots read only their candidate features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched, groupby
from operator import itemgetter
from threading import Semaphore

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    row_number,
    sequence,
    unwrap_udt,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from textlens.execution import materialize, shared_value
from textlens.models.trees import (
    FeatureSampler,
    TreeBatch,
    InvertedRowIndex,
    SparseRows,
    Tree,
    find_best_splits,
    find_bin_indices,
    get_nonzero_entries,
    summed,
)
from textlens.operators.vectors import get_nonzero_indices, get_nonzero_values
from textlens.sources.files import list_names

# Maximum number of concurrent forest fits. The default covers five folds plus the final fit.
CONCURRENT_FITS_SETTING = "spark.textlens.concurrentFits"
CONCURRENT_FITS = 6

# Block size in rows plus entries: small enough for task memory, large enough to justify a task.
_BLOCK_SIZE = 3_000_000
_LEAST_BLOCK_SIZE = 100_000
# Log-scale quantization: values less than one step (about 1%) apart may share a bin.
_STEPS_PER_OCTAVE = 64
# Lookup table for a row's bootstrap count: 65,536 quantiles of the Poisson(1) distribution.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_MIN_IN_BAG_HASH = np.uint64(np.count_nonzero(_POISSON_LOOKUP == 0)) << np.uint64(48)

_CHUNK_SCHEMA = (
    "n_labelled bigint, positives bigint, size int, tickets array<bigint>, labels array<tinyint>, "
    "lengths array<int>, indices array<int>, values array<double>"
)
_BLOCK_TYPES = {
    "tickets": "uint64",
    "labels": "int8",
    "lengths": "int32",
    "bins": "int32",
    "index_starts": "int32",
    "index_rows": "int32",
}
_SPLIT_SCHEMA = "tree bigint, leaf bigint, bin bigint, gain double, negatives bigint, positives bigint"


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bootstrapped Gini trees that sample sqrt(n_features) features per split.

    A split on a sparse term separates only a few rows, so trees must be deep; each level costs one
    pass over the data. ``balanced`` applies class weights so that both classes count equally.
    """

    trees: int = 100
    seed: int = 2018
    max_depth: int = 20
    max_bins: int = 32
    min_leaf_rows: int = 1
    balanced: bool = False

    def __post_init__(self) -> None:
        for name, minimum in {
            "trees": 1,
            "max_depth": 0,
            "max_bins": 2,
            "min_leaf_rows": 1,
        }.items():
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")


class Forest:
    """A trained forest. A row's probability of label 1 is the mean positive rate of its leaves.

    Each tree stores the ``sources``, ``columns``, ``thresholds`` and ``gains`` of its splits, as in
    :class:`textlens.models.trees.Tree`, and its leaf probabilities under ``chances``.
    """

    def __init__(
        self, spark: SparkSession, n_features: int, trees: list[dict[str, np.ndarray]]
    ):
        self.spark = spark
        self.n_features = n_features
        self.trees = trees

    @property
    def featureImportances(self) -> DenseVector:
        """Impurity decrease per feature, normalized per tree and averaged as in MLlib."""
        importances = [
            np.bincount(tree["columns"] // 2, tree["gains"], self.n_features)
            / tree["gains"].sum()
            for tree in self.trees
            if len(tree["gains"])
        ]
        return DenseVector(
            np.mean(importances, axis=0) if importances else np.zeros(self.n_features)
        )

    def chance(self, vector_col: str, weights: Column | None = None) -> Column:
        """Return the probability of label 1. If given, ``weights`` replace the vector's values."""
        broadcast_trees = self._shared_trees
        width = 2 * self.n_features

        def predict_probability(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            tree_batch, edges, leaf_probs = broadcast_trees.value
            for indices, values in batches:
                rows = SparseRows(
                    len(values), width, *get_nonzero_entries(indices, values)
                )
                yield pa.array(
                    tree_batch.totals(*rows.binned(edges), leaf_probs)
                    / len(tree_batch.roots)
                )

        weights = get_nonzero_values(vector_col) if weights is None else weights
        return arrow_udf(predict_probability, "double")(_indices(vector_col), weights)

    def save(self, folder: str) -> None:
        """Write the trees, one per row, as a new Parquet table."""
        fields = {name: [tree[name] for tree in self.trees] for name in self.trees[0]}
        trees_df = self.spark.createDataFrame(
            pa.table({"tree": range(len(self.trees)), **fields})
        )
        trees_df.withColumn("n_features", lit(self.n_features)).write.parquet(folder)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        get_splits = itemgetter("sources", "columns", "thresholds")
        tree_batch, edges = TreeBatch.of(
            [Tree(2 * self.n_features, *get_splits(tree)) for tree in self.trees]
        )
        leaf_probs = np.concatenate([tree["chances"] for tree in self.trees])
        return self.spark.sparkContext.broadcast((tree_batch, edges, leaf_probs))


def load_forest(
    spark: SparkSession, folder: str
) -> Forest | RandomForestClassificationModel:
    """Load a saved forest. Also supports the MLlib format written by earlier versions."""
    if "metadata" in list_names(spark, folder):
        return RandomForestClassificationModel.load(folder)
    table = spark.read.parquet(folder).toArrow().sort_by("tree")
    names = table.drop_columns(["tree", "n_features"]).column_names
    trees = [
        {name: table[name][n].values.to_numpy() for name in names}
        for n in range(len(table))
    ]
    return Forest(spark, table["n_features"][0].as_py(), trees)


def fit_forest(
    vectors: DataFrame,
    settings: ForestSettings = ForestSettings(),
    key: str = "article_id",
) -> Forest:
    """Train a forest on all rows, including zero vectors.

    Bootstrap sampling uses a seeded hash of each row and all sums are integers, so the result is
    deterministic regardless of input order and cluster size.
    """
    indices = _indices("features")
    values = get_nonzero_values("features")
    train_df = vectors.select(
        xxhash64(lit(settings.seed), key, indices, values).alias("ticket"),
        when(col("label").isin(0, 1), col("label").cast("tinyint")).alias("label"),
        coalesce(unwrap_udt("features")["size"], F.size(values)).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    max_concurrent_fits = int(
        vectors.sparkSession.conf.get(CONCURRENT_FITS_SETTING, str(CONCURRENT_FITS))
    )
    with _get_fit_semaphore(max_concurrent_fits):
        return _ForestLearner(settings).fit(materialize(_pack_chunks(train_df)))


@cache
def _get_fit_semaphore(width: int) -> Semaphore:
    if width < 1:
        raise ValueError(f"{CONCURRENT_FITS_SETTING} must be at least 1")
    return Semaphore(width)


def _indices(vector_col: str) -> Column:
    """Return the indices of the values stored in a sparse or dense vector."""
    return coalesce(
        get_nonzero_indices(vector_col),
        sequence(lit(0), F.size(get_nonzero_values(vector_col)) - 1),
    )


def _pack_chunks(df: DataFrame) -> DataFrame:
    """Pack each Arrow batch into a single row, which is much cheaper to store and shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_hashes, labels, sizes, indices, values in (
            batch.columns for batch in batches
        ):
            stats = pc.count(labels), pc.sum(labels), pc.max(sizes)
            fields = (
                row_hashes,
                labels,
                values.value_lengths(),
                indices.flatten(),
                values.flatten(),
            )
            lists = [
                pa.ListArray.from_arrays([0, len(field)], field) for field in fields
            ]
            yield pa.record_batch(
                [*(pa.repeat(stat, 1) for stat in stats), *lists], names
            )

    names = StructType.fromDDL(_CHUNK_SCHEMA).names
    return df.mapInArrow(pack_batches, _CHUNK_SCHEMA)


class _GrowingTree:
    """A tree's training state: splits, sample ``totals`` by leaf and label, and open leaves."""

    def __init__(self, label_totals: np.ndarray):
        self.sources = np.int32([])
        self.bins = np.int32([])
        self.gains = np.float64([])
        self.totals = np.array([label_totals])
        self.open_leaves = np.flatnonzero(self.totals.all(axis=1))

    def grow(self, splits: dict[str, np.ndarray]) -> None:
        """Apply one level of splits. Pure leaves and leaves with no split become terminal."""
        new_leaf_totals = np.column_stack([splits["negatives"], splits["positives"]])
        updated_leaves = np.append(
            splits["leaf"], len(self.totals) + np.arange(len(new_leaf_totals))
        )
        self.totals[splits["leaf"]] -= new_leaf_totals
        self.totals = np.concatenate([self.totals, new_leaf_totals])
        self.sources = np.append(self.sources, np.int32(splits["leaf"]))
        self.bins = np.append(self.bins, np.int32(splits["bin"]))
        self.gains = np.append(self.gains, splits["gain"])
        self.open_leaves = updated_leaves[self.totals[updated_leaves].all(axis=1)]


class _Level:
    """Tree state broadcast to the tasks that train the next level."""

    def __init__(
        self,
        trees: dict[int, _GrowingTree],
        columns: np.ndarray,
        n_features: int,
        seed: tuple,
    ):
        self.columns = columns
        self.factors = _bootstrap_multipliers(trees)
        self.totals = {tree_id: tree.totals for tree_id, tree in trees.items()}
        self.grove = TreeBatch(
            columns, [(tree.sources, tree.bins) for tree in trees.values()]
        )
        sampler_inputs = [
            (
                len(tree.totals),
                tree.open_leaves,
                np.random.default_rng([*seed, tree_id]),
            )
            for tree_id, tree in trees.items()
        ]
        self.draw = FeatureSampler(
            n_features, math.ceil(math.sqrt(n_features)), sampler_inputs
        )
        # Per root, key ranges (``2 * bin + label``) for candidate features and for rows split off.
        self._tried, self._leaving = [], []
        for position, (root, tree) in enumerate(zip(self.grove.roots, trees.values())):
            features = self.draw.features_of(position, root)
            split_bins = tree.bins[tree.sources == 0]
            ends = np.searchsorted(columns, columns[split_bins], "right")
            self._tried.append(
                2 * np.searchsorted(columns, 2 * features[:, None] + [0, 2])
            )
            self._leaving.append(2 * np.column_stack([split_bins, ends]))

    def histograms(
        self,
        tickets: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        bins: np.ndarray,
        *index: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(tree_id, histogram)`` pairs for a block. ``tickets`` holds its row hashes."""
        root_counts = self._root_counts(tickets, InvertedRowIndex(*index))
        non_root_counts = self._other_counts(tickets, labels, lengths, bins)
        for tree_id, *partials in zip(self.totals, root_counts, non_root_counts):
            if (counts := np.concatenate(partials, axis=1)).size:
                yield tree_id, counts

    def _root_counts(
        self, tickets: np.ndarray, index: InvertedRowIndex
    ) -> Iterator[np.ndarray]:
        """Yield each root's histogram, reading only rows that contain a candidate feature."""
        for multiplier, candidate_ranges, split_ranges in zip(
            self.factors, self._tried, self._leaving
        ):
            in_root = np.ones(len(tickets), bool)
            rows = index.within(candidate_ranges)
            in_root[index.within(split_ranges)] = False
            yield index.summed(
                candidate_ranges,
                _bootstrap_counts(tickets.take(rows) * multiplier) * in_root.take(rows),
            )

    def _other_counts(
        self,
        tickets: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        bins: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute the non-root histograms of all trees in a single pass over the rows."""
        features = np.append(self.columns // 2, -1)
        n_bins = len(self.columns)
        keys, sample_counts = [], []
        for rows, tile in self.grove.tiles(lengths, bins):
            cells, branches = self.grove.branches(tile)
            row_positions, trees = self.grove.locate(cells)
            sample_hashes = tickets.take(rows).take(row_positions) * self.factors.take(
                trees
            )
            in_bag = np.flatnonzero(sample_hashes >= _MIN_IN_BAG_HASH)
            cells = cells.take(in_bag)
            leaves = self.grove.leaves(tile, cells, branches.take(in_bag))
            entries, matches = self.draw.tried_in(features.take(tile), cells, leaves)
            leaves = leaves.take(matches)
            matches = in_bag.take(matches)
            tile_keys = (
                2 * (leaves * n_bins + tile.take(entries))
                + labels[rows[row_positions[matches]]]
            )
            is_open = self.draw.is_open.take(leaves)
            keys.append(tile_keys[is_open])
            sample_counts.append(
                _bootstrap_counts(sample_hashes.take(matches[is_open]))
            )
        counts = summed(np.concatenate(keys), np.concatenate(sample_counts))
        key_offsets = 2 * n_bins * self.grove.roots
        histograms = np.split(
            counts, np.searchsorted(counts[0], key_offsets[1:]), axis=1
        )
        return [
            histogram - [[offset], [0]]
            for offset, histogram in zip(key_offsets, histograms)
        ]


@dataclass(eq=False)
class _ForestLearner:
    settings: ForestSettings

    def fit(self, chunks: DataFrame) -> Forest:
        """Bin the feature values, pack the rows into blocks and grow the trees level by level."""
        spark = chunks.sparkSession
        settings = self.settings
        sum_exprs = map(
            F.sum, (F.size("tickets"), F.size("values"), "n_labelled", "positives")
        )
        summary = chunks.agg(*sum_exprs, F.max("size")).first()
        n_rows, n_entries, n_labelled, positives, n_features = summary
        if not n_rows:
            raise ValueError("a forest needs at least one training row")
        if n_labelled < n_rows:
            raise ValueError("every training row needs a label of 0 or 1")
        class_sizes = np.maximum([n_rows - positives, positives], 1)
        class_weights = (
            n_rows / (2.0 * class_sizes) if settings.balanced else np.ones(2)
        )

        columns, thresholds = _compute_bins(chunks, settings.max_bins)
        n_blocks = _block_count(
            n_rows + n_entries, spark.sparkContext.defaultParallelism
        )
        blocks = _pack_blocks(chunks.repartition(n_blocks), columns, thresholds)
        trees = [
            _GrowingTree(totals)
            for totals in _bootstrap_label_totals(blocks, settings.trees)
        ]
        for depth in range(settings.max_depth if len(columns) else 0):
            active_trees = {
                n: tree for n, tree in enumerate(trees) if len(tree.open_leaves)
            }
            if not active_trees:
                break
            level = _Level(
                active_trees, columns, n_features, (settings.seed % 2**64, depth)
            )
            with shared_value(spark, level) as broadcast_level:
                histograms = _compute_histograms(blocks, broadcast_level)
                by_tree = histograms.repartition(
                    min(n_blocks, len(active_trees)), "tree"
                )
                best_splits = _find_best_splits(
                    by_tree, broadcast_level, class_weights, settings.min_leaf_rows
                ).toArrow()
            best_splits = best_splits.sort_by(
                [("tree", "ascending"), ("leaf", "ascending")]
            )
            splits = {
                name: best_splits[name].to_numpy() for name in best_splits.column_names
            }
            for tree_id in active_trees:
                tree_slice = slice(
                    *np.searchsorted(splits["tree"], [tree_id, tree_id + 1])
                )
                trees[tree_id].grow(
                    {name: values[tree_slice] for name, values in splits.items()}
                )

        fitted_trees = [
            {
                "sources": tree.sources,
                "columns": columns[tree.bins],
                "thresholds": thresholds[tree.bins],
                "gains": tree.gains,
                # Tiny inputs can give an empty bootstrap sample; fall back to overall label counts.
                "chances": _weighted_positive_rate(
                    (
                        tree.totals
                        if tree.totals.any()
                        else [[n_rows - positives, positives]]
                    ),
                    class_weights,
                ),
            }
            for tree in trees
        ]
        return Forest(spark, n_features, fitted_trees)


def _weighted_positive_rate(
    label_totals: np.ndarray | list, class_weights: np.ndarray
) -> np.ndarray:
    weighted = label_totals * class_weights
    return weighted[:, 1] / weighted.sum(axis=1)


def _block_count(size: int, cores: int) -> int:
    """Return a block count that caps block size: a multiple of ``cores`` unless blocks get tiny."""
    return min(
        cores * math.ceil(size / _BLOCK_SIZE / cores),
        math.ceil(size / _LEAST_BLOCK_SIZE),
    )


def _compute_bins(chunks: DataFrame, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and lower edge of each bin in ascending order. The zero bin is implicit.

    Each column's non-zero values, across all rows, are split into roughly equal-frequency bins.
    """
    value = col("values")
    step_counts = (
        chunks.select(inline(arrays_zip("indices", "values")))
        .filter(value != 0)
        .groupBy(
            (2 * col("indices") + (value < 0).cast("int")).alias("column"),
            floor(log2(F.abs(value)) * _STEPS_PER_OCTAVE).alias("step"),
        )
        .agg(count("*").alias("n"), F.min(F.abs(value)).alias("least"))
    )
    column_window = Window.partitionBy("column")
    step_window = column_window.orderBy("step")
    fraction_below = (F.sum("n").over(step_window) - col("n")) / F.sum("n").over(
        column_window
    )
    bin_index = when(
        count("*").over(column_window) < max_bins, row_number().over(step_window) - 1
    )
    edges = (
        step_counts.withColumn(
            "bin", bin_index.otherwise(floor(fraction_below * (max_bins - 1)))
        )
        .groupBy("column", "bin")
        .agg(F.min(when(col("bin") == 0, 0.0).otherwise(col("least"))).alias("edge"))
        .toArrow()
        .sort_by([("column", "ascending"), ("edge", "ascending")])
    )
    return edges["column"].to_numpy(), edges["edge"].to_numpy()


def _pack_blocks(
    chunks: DataFrame, bin_columns: np.ndarray, thresholds: np.ndarray
) -> DataFrame:
    """Materialize one row per training block, holding its binned entries and an inverted index."""
    edges = bin_columns + 1j * thresholds

    def bin_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        row_hashes, labels, lengths, *entries = (
            field.flatten() for field in chunk.columns[3:]
        )
        offsets = np.append(0, np.cumsum(lengths.to_numpy()))
        vectors = (pa.ListArray.from_arrays(offsets, field) for field in entries)
        row_indices, columns, values = get_nonzero_entries(*vectors)
        lengths = np.bincount(row_indices, minlength=len(row_hashes))
        return (
            row_hashes.to_numpy(),
            labels.to_numpy(),
            lengths,
            find_bin_indices(edges, columns, values),
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned = (
            bin_chunk(batch[n : n + 1]) for batch in batches for n in range(len(batch))
        )
        for block_chunks in batched(binned, 128):
            row_hashes, labels, lengths, bins = map(np.concatenate, zip(*block_chunks))
            row_indices = np.repeat(np.arange(len(lengths)), lengths)
            index = InvertedRowIndex.of(
                row_indices, 2 * bins + labels[row_indices], 2 * len(edges)
            )
            block = (row_hashes, labels, lengths, bins, index.starts, index.rows)
            fields = zip(_BLOCK_TYPES.items(), block)
            packed = {
                name: [values.astype(dtype).tobytes()]
                for (name, dtype), values in fields
            }
            yield pa.record_batch(packed)

    schema = ", ".join(f"{name} binary" for name in _BLOCK_TYPES)
    return materialize(chunks.mapInArrow(pack_batches, schema))


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for block in zip(*batch.columns):
            fields = zip(block, _BLOCK_TYPES.values())
            yield [np.frombuffer(field.as_py(), dtype) for field, dtype in fields]


def _bootstrap_multipliers(trees: Iterable[int]) -> np.ndarray:
    """Return an odd multiplier per tree that maps a row hash to its sample hash for that tree."""
    states = [
        np.random.SeedSequence(tree_id).generate_state(1, np.uint64)
        for tree_id in trees
    ]
    return np.concatenate(states) | np.uint64(1)


def _bootstrap_counts(sample_hashes: np.ndarray) -> np.ndarray:
    """Map each row's sample hash to the number of times it occurs in the bootstrap sample."""
    return _POISSON_LOOKUP.take((sample_hashes >> np.uint64(48)).view(np.int64))


def _bootstrap_label_totals(blocks: DataFrame, n_trees: int) -> np.ndarray:
    """Count the rows in each tree's bootstrap sample by label."""
    multipliers = _bootstrap_multipliers(range(n_trees))

    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_hashes, labels, *_ in _unpack_blocks(batches):
            counts = [
                np.bincount(labels, _bootstrap_counts(row_hashes * multiplier), 2)
                for multiplier in multipliers
            ]
            yield pa.record_batch(
                {"cell": np.arange(2 * n_trees), "n": np.int64(counts).ravel()}
            )

    totals = (
        blocks.mapInArrow(count_labels, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    return np.int64([n for _, n in sorted(totals)]).reshape(n_trees, 2)


def _compute_histograms(blocks: DataFrame, broadcast_level: Broadcast) -> DataFrame:
    """Count sampled rows by open leaf, candidate feature bin and label, per block and tree."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpack_blocks(batches):
            histograms = broadcast_level.value.histograms(*block)
            rows = [
                {"tree": tree_id, **_compress_histogram(counts)}
                for tree_id, counts in histograms
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return blocks.mapInArrow(
        build_histograms, "tree bigint, n_bytes bigint, counts binary"
    )


def _compress_histogram(histogram: np.ndarray) -> dict:
    """Delta-encode the keys, byte-shuffle and compress. Small deltas and counts compress well."""
    encoded = np.append(np.diff(histogram[0], prepend=0), histogram[1])
    byte_planes = encoded.view(np.uint8).reshape(-1, 8).T.tobytes()
    return {
        "n_bytes": len(byte_planes),
        "counts": pa.compress(byte_planes, "zstd", asbytes=True),
    }


def _decompress_histogram(row: dict) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(row["counts"], row["n_bytes"], "zstd"), np.uint8
    )
    key_deltas, counts = (
        byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(2, -1)
    )
    return np.stack([np.cumsum(key_deltas), counts])


def _find_best_splits(
    histograms: DataFrame,
    broadcast_level: Broadcast,
    class_weights: np.ndarray,
    min_leaf_rows: int,
) -> DataFrame:
    """Merge each tree's partial histograms in batches and select the best split for each leaf."""

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = broadcast_level.value.columns
        totals = broadcast_level.value.totals
        rows = (row for batch in batches for row in batch.to_pylist())
        for tree_id, tree_rows in groupby(rows, itemgetter("tree")):
            merged = np.zeros((2, 0), np.int64)
            for partials in batched(map(_decompress_histogram, tree_rows), 64):
                merged = summed(*np.concatenate([merged, *partials], axis=1))
            splits = find_best_splits(
                merged, totals[tree_id], columns, class_weights, min_leaf_rows
            )
            yield pa.record_batch(
                {"tree": np.full(len(splits["leaf"]), tree_id), **splits}
            )

    return histograms.sortWithinPartitions("tree").mapInArrow(
        select_splits, _SPLIT_SCHEMA
    )
