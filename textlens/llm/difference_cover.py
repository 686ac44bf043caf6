"""Suffix array construction for one shard with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols or ranks of this bit width pack into one 64-bit sort key.
_BITS = 21
MAX_SYMBOLS = 2**_BITS - 2
_COMPARED_BYTES = 2**20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Symbols are integers >= 1."""
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # Sort the triples at positions 1 and 2 modulo 3. An all-zero sentinel triple terminates the
    # mod-1 class when its last suffix would otherwise continue into the mod-2 class.
    mod1_positions = np.arange(1, n + 1, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, n, 3)])
    triples = _key(text[:-2], text[1:-1], text[2:])[sample]
    order = np.argsort(triples)

    # Rank the triples. If the ranks are not unique, recurse on them to break ties.
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        triple_ranks = np.empty_like(sorted_ranks)
        triple_ranks[order] = sorted_ranks
        order = suffix_array(triple_ranks)
    order = order[1:] if n % 3 == 1 else order
    sorted_sample = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # Merge in the mod-0 suffixes. At an offset of 1 or 2, both compared suffixes are in the sample.
    mod1_keys = _key(text[:-1], rank[1:])
    mod2_keys = _key(text[:-2], text[1:-1], rank[2:])
    sorted_mod0 = 3 * np.argsort(mod1_keys[:n:3])
    is_mod1 = order < len(mod1_positions)
    merge_indices = (
        np.arange(len(sorted_mod0))
        + np.searchsorted(mod1_keys[sorted_sample[is_mod1]], mod1_keys[sorted_mod0])
        + np.searchsorted(mod2_keys[sorted_sample[~is_mod1]], mod2_keys[sorted_mod0])
    )
    suffixes = np.full(n, -1)
    suffixes[merge_indices] = sorted_mod0
    suffixes[suffixes < 0] = sorted_sample
    return suffixes


def find_repeat_starts(
    data: np.ndarray, eligible: np.ndarray, width: int
) -> np.ndarray:
    """Return sorted ``eligible`` positions whose ``width``-byte substring occurs at another one.

    Suffixes with a common prefix are contiguous in the suffix array, so only adjacent entries need
    to be compared.
    """
    suffixes = suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[eligible[suffixes]]
    prefixes = sliding_window_view(data, width)
    chunk_size = max(_COMPARED_BYTES // width, 1)
    is_repeated = np.zeros(len(data), bool)
    for start in range(0, len(suffixes) - 1, chunk_size):
        chunk = suffixes[start : start + chunk_size + 1]
        chunk_prefixes = prefixes[chunk]
        matches_next = (chunk_prefixes[1:] == chunk_prefixes[:-1]).all(axis=1)
        is_repeated[chunk[1:][matches_next]] = is_repeated[chunk[:-1][matches_next]] = (
            True
        )
    return np.flatnonzero(is_repeated)


def _key(key: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    for part in parts:
        key = key << _BITS | part
    return key
