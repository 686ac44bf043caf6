"""MinHash signatures as LSH band keys and odd sketches (Mitzenmacher et al., 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from textlens.llm.sequences import (
    HASH_MULTIPLIER,
    hash_each,
    isin_sorted,
    rolling_reduce,
    sort_and_cap_duplicates,
)

# Shingles are permuted in blocks that fit in the CPU cache.
_BLOCK = 128


@dataclass(frozen=True)
class MinHasher:
    """MinHash parameters and operations for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold_percent``. LSH uses enough bands of ``band_samples`` samples
    to keep the false-negative rate below ``miss_chance`` for pairs exactly at the threshold. A
    sketch compresses ``sketch_samples`` samples into ``sketch_bits`` bits, and rejects a pair only
    if its estimate is more than ``sketch_margin`` standard deviations below the threshold.
    """

    threshold_percent: int = 80
    shingle_words: int = 5
    band_samples: int = 7
    miss_chance: float = 1e-6
    sketch_samples: int = 1024
    sketch_bits: int = 2048
    sketch_margin: float = 5.5

    def __post_init__(self) -> None:
        if not 0 < self.threshold_percent <= 100 or self.sketch_bits % 64:
            raise ValueError(
                "the threshold is a percentage, and sketch_bits a multiple of 64"
            )

    @cached_property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.threshold_percent / 100) ** self.band_samples
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        threshold = self.threshold_percent / 100
        n_samples = self.sketch_samples
        load = 8 * n_samples * (1 - threshold) / self.sketch_bits
        sampling_variance = threshold * (1 - threshold) / n_samples
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (16 * n_samples**2)
        )
        return threshold - self.sketch_margin * math.sqrt(
            sampling_variance + sketch_variance
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted 64-bit hashes of the distinct shingles. A short text yields one shingle."""
        word_hashes = hash_each(text.lower().split())
        return sort_and_cap_duplicates(
            rolling_reduce(word_hashes, min(self.shingle_words, len(word_hashes)))
        )

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or an empty array if there are no shingles."""
        if not len(shingles):
            return np.empty(0, np.int64)
        samples = self._samples(shingles, self.n_bands * self.band_samples)
        return samples.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)

    def sketch(self, shingles: np.ndarray) -> bytes:
        """Build an odd sketch. Each sample flips one bit, so shared samples cancel under XOR."""
        bit_indices = self._samples(shingles, self.sketch_samples) % np.uint64(
            self.sketch_bits
        )
        flip_counts = np.bincount(
            bit_indices.astype(np.intp), minlength=self.sketch_bits
        )
        return np.packbits(flip_counts % 2).tobytes()

    def estimates(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the similarity of ``sketch`` to each row of ``others`` (both uint64 arrays)."""
        odd_fraction = np.bitwise_count(others ^ sketch).sum(axis=1) / self.sketch_bits
        symmetric_diff_size = (
            -self.sketch_bits / 2 * np.log(np.maximum(1 - 2 * odd_fraction, 1e-9))
        )
        return np.maximum(1 - symmetric_diff_size / (2 * self.sketch_samples), 0)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = np.count_nonzero(isin_sorted(left, right))
        return 100 * n_shared >= self.threshold_percent * (
            len(left) + len(right) - n_shared
        )

    @cached_property
    def _seeds(self) -> np.ndarray:
        n_seeds = max(self.sketch_samples, self.n_bands * self.band_samples)
        return hash_each([b"%d" % i for i in range(n_seeds)]) | np.uint64(1)

    def _samples(self, shingles: np.ndarray, n_samples: int) -> np.ndarray:
        """Return ``n_samples`` MinHash values, each rehashed with its permutation's seed."""
        seeds = self._seeds[:n_samples]
        multipliers = seeds.astype(np.uint32)
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(n_samples, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _BLOCK):
            permuted = values[start : start + _BLOCK, None] * multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        mixed = (min_hashes ^ seeds) * HASH_MULTIPLIER
        return mixed ^ (mixed >> np.uint64(32))
