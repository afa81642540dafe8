"""Encode texts as arrays of 64-bit word hashes, for operators that process whole batches inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """The concatenated words of several texts, as ``ids`` into a ``vocabulary`` of hashes, and word counts per text."""

    vocabulary: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the words. A null text has no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy()
    return HashedWords(
        vocabulary,
        encoded.indices.to_numpy(),
        np.diff(offsets - np.searchsorted(empty_indices, offsets)),
    )


def extend_hash(prefix_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one word."""
    mixed = prefix_hash * _GOLDEN + word_hash
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MIX_A
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_B
    return mixed ^ (mixed >> np.uint64(31))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` of ``text`` to bound memory. Texts are never split."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        while len(sizes):
            n_rows = int(np.searchsorted(np.cumsum(sizes), remaining_bytes)) + 1
            buffered.append(batch.slice(0, n_rows))
            remaining_bytes -= int(sizes[:n_rows].sum())
            batch, sizes = batch.slice(n_rows), sizes[n_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)
