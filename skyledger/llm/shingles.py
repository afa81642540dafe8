"""Shingle sets and their min-max hash signatures, computed on a batch of texts inside a task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.hashed_words import extend_hash, split_words


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` yields one shingle, and a text without words yields none.
    """
    words = split_words(texts)
    # Zero-pad each text so that short texts still fill one window.
    padding = width - 1
    offsets = np.cumsum(words.counts + padding) - words.counts - padding
    word_hashes = np.insert(
        words.vocabulary[words.ids], np.repeat(np.cumsum(words.counts), padding), 0
    )
    shingles = word_hashes[: len(word_hashes) - padding]
    for shift in range(1, width):
        shingles = extend_hash(shingles, word_hashes[shift : shift + len(shingles)])
    counts = np.where(words.counts > 0, np.maximum(words.counts - padding, 1), 0)
    shingles = shingles.view(np.int64)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


@dataclass(frozen=True)
class MinMaxBands:
    """LSH band keys from min-max hashing (Ji et al., "Min-max hash for Jaccard similarity", 2013).

    Each permutation yields a minimum and a maximum, and two sets collide on each with probability equal to their
    Jaccard similarity. A group of ``rows`` permutations forms two bands, one of minima and one of maxima. This keeps
    the values within a band independent, and the slight negative correlation between a minimum and its maximum only
    lowers the false negative rate.
    """

    rows: int
    groups: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, rows: int, seed: int = 0
    ) -> "MinMaxBands":
        """Choose enough bands that the false negative rate for pairs at the threshold is at most ``miss_rate``."""
        n_bands = (
            math.log(miss_rate) / math.log1p(-(threshold**rows)) if threshold < 1 else 1
        )
        return cls(rows, math.ceil(n_bands / 2), seed)

    def keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of ``2 * groups`` keys per set. Sets must be non-empty. Keys are distinct across bands."""
        keys = np.tile(
            np.arange(1, 2 * self.groups + 1, dtype=np.uint64), (len(sets), 1)
        )
        for extrema in self.signatures(sets).reshape(
            self.rows, 2 * self.groups, len(sets)
        ):
            keys = extend_hash(keys, extrema.T)
        return keys.view(np.int64)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum and maximum under each permutation, with shape ``(n_permutations, 2, n_sets)``."""
        # Multiplying by an odd number permutes the 32-bit integers, and the shingle hashes are already well mixed.
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=self.rows * self.groups, dtype=np.uint32) | 1
        )
        extrema = np.empty((len(multipliers), 2, len(sets)), np.uint32)
        if sets:
            values = np.concatenate(sets).astype(np.uint32)
            offsets = np.cumsum([0, *map(len, sets[:-1])])
            permuted = np.empty_like(values)
            for multiplier, (minima, maxima) in zip(multipliers, extrema):
                np.multiply(values, multiplier, out=permuted)
                np.minimum.reduceat(permuted, offsets, out=minima)
                np.maximum.reduceat(permuted, offsets, out=maxima)
        return extrema
