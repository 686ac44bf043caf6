"""Task-level random forest kernels: tree traversal and split evaluation on blocks of sparse rows.

A split moves rows whose column value is at or above a threshold to a new leaf. All other rows stay
in their current leaf, so only non-zero entries need to be read. Feature ``f`` maps to two columns:
``2f`` for its positive values and ``2f + 1`` for the magnitudes of its negative values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Tile limits (rows, entries * trees): enough to amortize NumPy call overhead in a few megabytes.
_TILE_ROWS, _TILE_CELLS = 8192, 4_000_000
# Number of traversal steps before rows that have reached a leaf are dropped from the active set.
_STEPS_AT_ONCE = 4


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal keys. Keys must be non-negative."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(keys))


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without bounds checking, which is about twice as fast."""
    return table.take(indices, axis=0, mode="wrap")


def _few_true(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, skipping eight false elements at a time."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed > 0)
    bit_indices = np.flatnonzero(
        np.unpackbits(_take_unchecked(packed, byte_indices)).view(bool)
    )
    return _take_unchecked(byte_indices, bit_indices >> 3) << 3 | bit_indices & 7


def get_nonzero_entries(indices: pa.Array, values: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row, column and magnitude of each non-zero entry in a batch of vectors."""
    row_ids = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy())
    signed = values.flatten().to_numpy()
    columns = 2 * indices.flatten().to_numpy() + (signed < 0)
    return row_ids[signed != 0], columns[signed != 0], np.abs(signed[signed != 0])


def summed(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum counts by key into a two-row array: the sorted distinct keys and their totals."""
    count_bits = int(counts.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + count_bits < 64:
        # Sorting packed integers is several times faster than argsort.
        packed = keys << count_bits | counts
        packed.sort()
        keys = packed >> count_bits
        counts = packed & (1 << count_bits) - 1
    else:
        order = np.argsort(keys)
        keys = keys[order]
        counts = counts[order].astype(np.int64)
    ends = np.flatnonzero(np.diff(keys, append=-1) != 0)
    return np.stack([keys.take(ends), np.diff(np.cumsum(counts).take(ends), prepend=0)])


def find_bin_indices(
    edges: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return each entry's bin, or ``len(edges)`` if its column has no edge at or below its value.

    Edges are encoded as ``column + 1j * value``, so they sort by column and then by value.
    """
    bins = np.searchsorted(edges, columns + 1j * values, "right") - 1
    return np.where(np.append(edges.real, -1)[bins] == columns, bins, len(edges))


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A block of sparse rows in coordinate (COO) format, ordered by row index (``owners``)."""

    n_rows: int
    width: int
    owners: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def binned(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of entries per row and the bin index of each entry."""
        lengths = np.bincount(self.owners, minlength=self.n_rows)
        return lengths, find_bin_indices(edges, self.columns, self.values)


@dataclass(frozen=True, eq=False)
class InvertedRowIndex:
    """Inverted index from entry key to a block's rows. Key ``k`` begins at offset ``starts[k]``."""

    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, row_ids: np.ndarray, keys: np.ndarray, n_keys: int) -> InvertedRowIndex:
        """Build the index from the row and key of each entry."""
        packed = np.sort(keys.astype(np.int64) << 32 | row_ids)
        return cls(
            np.searchsorted(packed, np.arange(n_keys + 1) << 32), packed & 2**32 - 1
        )

    def within(self, key_ranges: np.ndarray) -> np.ndarray:
        """Return the rows for the given half-open key ranges ``[start, end)``."""
        parts = [
            self.rows[start:end] for start, end in self.starts[key_ranges].tolist()
        ]
        return np.concatenate([self.rows[:0], *parts], dtype=np.intp)

    def summed(self, key_ranges: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum one count per row of :meth:`within` like :func:`summed`, dropping zero totals."""
        keys = _concat_ranges(key_ranges[:, 0], key_ranges[:, 1] - key_ranges[:, 0])
        sizes = self.starts[keys + 1] - self.starts[keys]
        keys, sizes = keys[sizes > 0], sizes[sizes > 0]
        totals = np.add.reduceat(counts, np.cumsum(sizes) - sizes, dtype=np.int64)
        return np.stack([keys[totals > 0], totals[totals > 0]])


@dataclass(frozen=True, eq=False)
class Tree:
    """A tree whose rows start in leaf 0. Split ``i`` moves rows from ``sources[i]`` to ``i + 1``."""

    width: int
    sources: np.ndarray
    columns: np.ndarray
    thresholds: np.ndarray

    def leaves(self, rows: SparseRows) -> np.ndarray:
        """Return the leaf index of each row."""
        batch, edges = TreeBatch.of([self])
        return batch.totals(*rows.binned(edges), np.arange(len(self.sources) + 1))

    def tried_entries(
        self,
        rows: SparseRows,
        is_selected: np.ndarray,
        open_leaves: np.ndarray,
        n_sampled: int,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return selected rows' entries whose feature their open leaf samples, and those leaves."""
        sampler = FeatureSampler(
            self.width // 2, n_sampled, [(len(self.sources) + 1, open_leaves, rng)]
        )
        leaves = self.leaves(rows)[rows.owners, None]
        is_selected = is_selected[rows.owners, None]
        entries, _, leaves = sampler.tried(rows.columns[None] // 2, leaves, is_selected)
        return entries[sampler.is_open[leaves]], leaves[sampler.is_open[leaves]]


class TreeBatch:
    """A batch of trees traversed together, so each row's entries are read only once.

    Each tree is defined by the ``sources`` and ``bins`` of its splits. Leaf indices are global to
    the batch, with each tree's offset stored in ``roots``. The split that created leaf ``n`` has
    two transitions: ``2n`` for rows that stay and ``2n + 1`` for rows that move. A transition leads
    to the next split of the rows' leaf, or loops back to itself if there is none.

    Most sparse rows stay in a tree's root, and most others stay in a *branch*, a leaf created by a
    root split. Per-bin lookup tables resolve both cases, so only the rest need a full traversal.
    A *cell* is a (row, tree) pair within a tile, indexed as ``row * trees + tree``.
    """

    def __init__(
        self, bin_columns: np.ndarray, trees: Sequence[tuple[np.ndarray, np.ndarray]]
    ):
        sizes = [len(sources) for sources, _ in trees]
        self.n_bins = len(bin_columns)
        self.roots = np.cumsum([0, *sizes[:-1]]) + np.arange(len(trees))
        tree_ids = np.repeat(np.arange(len(trees)), sizes)
        sources, bins = map(np.concatenate, zip(*trees))
        sources, targets = (
            sources + self.roots[tree_ids],
            np.arange(len(bins)) + tree_ids + 1,
        )
        self._link_ways(bin_columns, sources, targets, bins)
        self._list_exits(bin_columns, tree_ids, sources, targets, bins)

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> tuple[TreeBatch, np.ndarray]:
        """Return a batch of fitted trees and the bin edges derived from their thresholds."""
        cuts = [tree.columns + 1j * tree.thresholds for tree in trees]
        edges, bins = np.unique(np.concatenate(cuts), return_inverse=True)
        bins_by_tree = np.split(bins, np.cumsum(list(map(len, cuts))))
        return (
            cls(
                edges.real,
                [
                    (tree.sources, tree_bins)
                    for tree, tree_bins in zip(trees, bins_by_tree)
                ],
            ),
            edges,
        )

    def _link_ways(
        self,
        bin_columns: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        bins: np.ndarray,
    ) -> None:
        """Map each transition to its leaf and the next split's stay transition and bin range."""
        self._onward = np.arange(2 * (len(targets) + len(self.roots)), dtype=np.uint32)
        self._leaves = self._onward // 2
        self._leaves[2 * targets] = sources
        order = np.argsort(sources, kind="stable")
        sources = sources[order]
        targets = targets[order]
        bins = bins[order]
        transitions = np.where(
            np.diff(sources, prepend=-1), 2 * sources + 1, 2 * np.roll(targets, 1)
        )
        self._onward[transitions] = 2 * targets
        bin_ranges = np.zeros((2, len(self._onward)), np.min_scalar_type(self.n_bins))
        bin_ranges[:, transitions] = (
            bins,
            np.searchsorted(bin_columns, bin_columns, "right")[bins] - bins,
        )
        self._first_moving, self._n_moving = bin_ranges

    def _list_exits(
        self,
        bin_columns: np.ndarray,
        trees: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        bins: np.ndarray,
    ) -> None:
        """Map each (bin, tree) to its first matching branch and a bitmask of branches it exits.

        Branches share eight bits, so a collision can cause an extra traversal but never skip one.
        """

        def build_lookup(
            split_mask: np.ndarray, values: np.ndarray, merge: np.ufunc, fill_value: int
        ) -> tuple:
            cuts, cut_indices = np.unique(bins[split_mask], return_inverse=True)
            table = np.full(
                (len(cuts) + 1, len(self.roots)),
                _downcast_unsigned(np.array(fill_value)),
            )
            merge.at(
                table,
                (cut_indices, trees[split_mask]),
                values[split_mask].astype(table.dtype),
            )
            starts, lengths = _runs(bin_columns[cuts])
            for rank in range(1, lengths.max(initial=0)):
                indices = starts[lengths > rank] + rank
                table[indices] = merge(table[indices - 1], table[indices])
            table_rows = find_bin_indices(
                bin_columns[cuts] + 1j * cuts, bin_columns, np.arange(self.n_bins)
            )
            return table, _downcast_unsigned(np.append(table_rows, len(cuts)))

        is_root_split = sources == self.roots[trees]
        local_targets = targets - self.roots[trees]
        self._no_exit = int(local_targets[is_root_split].max(initial=0)) + 1
        self._exits, self._exit_lines = build_lookup(
            is_root_split, local_targets, np.minimum, self._no_exit
        )
        self._branch_marks = np.zeros(len(targets) + len(self.roots), np.uint8)
        self._branch_marks[targets[is_root_split]] = (
            1 << np.arange(is_root_split.sum()) % 8
        )
        bitmasks = self._branch_marks[sources]
        self._marks, self._mark_lines = build_lookup(
            bitmasks > 0, bitmasks, np.bitwise_or, 0
        )

    def tiles(
        self, lengths: np.ndarray, bins: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield similar-length rows and their bins, one column per row, padded with ``n_bins``."""
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(_downcast_unsigned(lengths), kind="stable")
        bins = np.append(bins, self.n_bins).astype(self._first_moving.dtype)
        while len(order):
            max_length = max(lengths[order[-1]], 1)
            tile_size = max(
                min(_TILE_ROWS, _TILE_CELLS // len(self.roots) // max_length), 1
            )
            order, rows = order[:-tile_size], order[-tile_size:]
            offsets = np.arange(max_length)[:, None]
            yield rows, bins.take(
                np.where(offsets < lengths[rows], starts[rows] + offsets, -1)
            )

    def branches(self, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells of a tile that exit their root, and the branch each one enters."""
        exits = (
            _take_unchecked(self._exits, _take_unchecked(self._exit_lines, tile))
            .min(axis=0)
            .ravel()
        )
        cells = np.flatnonzero(exits < self._no_exit)
        return cells, _take_unchecked(
            self.roots, self.locate(cells)[1]
        ) + _take_unchecked(exits, cells)

    def locate(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and tree index of each cell."""
        rows = cells // len(self.roots)
        return rows, cells - rows * len(self.roots)

    def leaves(
        self, tile: np.ndarray, cells: np.ndarray, branches: np.ndarray
    ) -> np.ndarray:
        """Return the final leaves for any subset of the cells returned by :meth:`branches`."""
        bitmasks = np.bitwise_or.reduce(
            _take_unchecked(self._marks, _take_unchecked(self._mark_lines, tile))
        ).ravel()
        active = np.flatnonzero(
            _take_unchecked(bitmasks, cells)
            & _take_unchecked(self._branch_marks, branches)
            > 0
        )
        leaves = branches.copy()
        transitions = 2 * _take_unchecked(branches, active) + 1
        active_bins = tile.take(
            _take_unchecked(cells, active) // len(self.roots), axis=1, mode="wrap"
        )
        while len(active):
            for _ in range(_STEPS_AT_ONCE):
                # Bins are unsigned, so those below the split threshold wrap around to large values.
                min_offsets = (
                    active_bins - _take_unchecked(self._first_moving, transitions)
                ).min(axis=0)
                should_move = min_offsets < _take_unchecked(self._n_moving, transitions)
                transitions = (
                    _take_unchecked(self._onward, transitions) + should_move
                ).astype(np.intp)
            leaves[active] = _take_unchecked(self._leaves, transitions).astype(np.intp)
            pending = np.flatnonzero(_take_unchecked(self._n_moving, transitions) > 0)
            active = _take_unchecked(active, pending)
            transitions = _take_unchecked(transitions, pending)
            active_bins = active_bins.take(pending, 1, mode="wrap")
        return leaves

    def totals(
        self, lengths: np.ndarray, bins: np.ndarray, leaf_values: np.ndarray
    ) -> np.ndarray:
        """Sum the leaf values for each row, always accumulating in tree order."""
        totals = np.zeros(len(lengths), leaf_values.dtype)
        for rows, tile in self.tiles(lengths, bins):
            values = np.tile(leaf_values[self.roots], len(rows))
            cells, branches = self.branches(tile)
            values[cells] = _take_unchecked(
                leaf_values, self.leaves(tile, cells, branches)
            )
            totals[rows] = sum(values.reshape(len(rows), -1).T)
        return totals


class FeatureSampler:
    """Samples candidate features for open leaves, given each tree's size, open leaves and RNG.

    Each tree's features are shuffled into a ring, and each leaf takes ``n_sampled`` from a random
    offset. Positions are scaled to the full range of an unsigned dtype, so overflow wraps around
    the ring. Each feature spans at least two values, so rounding never carries a sum into the next.
    """

    def __init__(
        self,
        n_features: int,
        n_sampled: int,
        trees: Iterable[tuple[int, np.ndarray, np.random.Generator]],
    ):
        dtype = np.min_scalar_type(2 * n_features)

        def scale_to_ring(positions: np.ndarray | int) -> np.ndarray | int:
            return -(-positions * 256**dtype.itemsize // n_features)

        positions, shifts = [], []
        for n_leaves, open_leaves, rng in trees:
            positions.append(scale_to_ring(rng.permutation(n_features)).astype(dtype))
            shifts.append(np.full(n_leaves, -1))
            shifts[-1][open_leaves] = rng.integers(n_features, size=len(open_leaves))
        shifts = np.concatenate(shifts)
        self.is_open = shifts >= 0
        self._shifts = scale_to_ring(shifts).astype(dtype)
        self._places = np.column_stack(positions)
        self._last_tried = scale_to_ring(n_sampled) - 1

    def tried(
        self, features: np.ndarray, leaves: np.ndarray, is_selected: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the entry, cell and leaf index for each selected entry and leaf that samples it.

        ``features`` has one column per row, padded with -1. The other inputs are indexed by row
        and tree. Results are only valid for leaves where ``is_open`` is true.
        """
        cells = np.flatnonzero(np.broadcast_to(is_selected, leaves.shape))
        entries, cell_indices = self.tried_in(features, cells, leaves.take(cells))
        return entries, cells[cell_indices], leaves.take(cells[cell_indices])

    def tried_in(
        self, features: np.ndarray, cells: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices sampled by the cells' leaves, and their indices in ``cells``."""
        positions = (
            _take_unchecked(self._places, features)
            .reshape(len(features), -1)
            .take(cells, 1, mode="wrap")
        )
        positions += _take_unchecked(self._shifts, leaves)
        offsets, cell_indices = np.divmod(
            _few_true(positions <= self._last_tried), len(cells)
        )
        entries = (
            offsets * features.shape[1]
            + _take_unchecked(cells, cell_indices) // self._places.shape[1]
        )
        is_entry = features.take(entries) >= 0
        return entries[is_entry], cell_indices[is_entry]

    def features_of(self, tree: int, leaf: int) -> np.ndarray:
        """Return a leaf's sampled features in ascending order, or none if it is not open."""
        is_sampled = self._places[:, tree] + self._shifts[leaf] <= self._last_tried
        return np.flatnonzero(is_sampled & self.is_open[leaf])


def find_best_splits(
    histogram: np.ndarray,
    class_counts: np.ndarray,
    bin_columns: np.ndarray,
    class_weights: np.ndarray,
    min_leaf_rows: int,
) -> dict[str, np.ndarray]:
    """Find the split with the largest Gini gain for each leaf, omitting leaves with no gain.

    ``histogram`` holds row counts sorted by the key ``(leaf * bins + bin) * 2 + label``, and
    ``class_counts`` holds row counts by leaf and label. A split moves the rows in its bin and in
    all higher bins of the same column.
    """
    keys, counts = histogram
    starts, lengths = _runs(keys >> 1)
    leaves, bins = np.divmod(keys[starts] >> 1, len(bin_columns))
    prefix_sums = np.zeros((2, len(starts) + 1), np.int64)
    prefix_sums[keys & 1, np.repeat(np.arange(len(starts)) + 1, lengths)] = counts
    prefix_sums = np.cumsum(prefix_sums, axis=1)
    starts, lengths = _runs(leaves * (bin_columns[-1] + 1) + bin_columns[bins])
    right_counts = (
        prefix_sums[:, np.repeat(starts + lengths, lengths)] - prefix_sums[:, :-1]
    )
    left_counts = class_counts[leaves].T - right_counts

    valid_splits = np.flatnonzero(
        np.minimum(sum(right_counts), sum(left_counts)) >= min_leaf_rows
    )
    right, left = (
        side[:, valid_splits].astype(float) for side in (right_counts, left_counts)
    )
    contrast = (right[0] * left[1] - right[1] * left[0]) * class_weights.prod()
    right, left = (sum(side * class_weights[:, None]) for side in (right, left))
    gains = np.zeros(len(leaves))
    gains[valid_splits] = 2 * contrast**2 / (right * left * (right + left))

    starts, lengths = _runs(leaves)
    max_gains = np.repeat(np.maximum.reduceat(gains, starts), lengths)
    best = np.flatnonzero((gains == max_gains) & (gains > 0))
    best = best[_runs(leaves[best])[0]]
    return {
        "leaf": leaves[best],
        "bin": bins[best],
        "gain": gains[best],
        "negatives": right_counts[0, best],
        "positives": right_counts[1, best],
    }
