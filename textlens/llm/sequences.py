"""Per-document NumPy helpers for word and window hashes, sorted arrays and spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import xxhash

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_each(byte_strings: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit values."""
    hashes = left * HASH_MULTIPLIER
    hashes += right
    hashes ^= hashes >> np.uint64(29)
    return hashes


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable = hash_pairs
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values to a single value, by default its hash.

    Each step combines two shorter windows, so this takes O(log width) passes.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def sort_and_cap_duplicates(values: np.ndarray, times: int = 1) -> np.ndarray:
    """Sort the values, keeping at most ``times`` occurrences of each."""
    sorted_values = np.sort(values)
    keep_mask = np.ones(len(sorted_values), bool)
    keep_mask[times:] = sorted_values[times:] != sorted_values[:-times]
    return sorted_values[keep_mask]


def isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur in ``sorted_array``."""
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged
