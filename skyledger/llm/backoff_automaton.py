"""Build and traverse the part of an n-gram automaton that is reachable from one block of text. Runs inside a task.

A block is a stream of word ids in which 0 marks both the end of a document and the start of the next one.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skyledger.llm.hashed_words import extend_hash

END_TOKEN_ID = 0
_LANE_TOKENS = 32


class NGrams(NamedTuple):
    """A block's distinct n-grams of one order, sorted by ``prefix`` and last ``word``.

    ``prefix`` and ``suffix`` index the next lower order: the n-gram without its last and first word, respectively.
    """

    prefix: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    hashes: np.ndarray
    training_counts: np.ndarray


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative integers. Sorting packed key-index pairs is much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def ngrams_by_order(
    vocabulary: np.ndarray, tokens: np.ndarray, train_mask: np.ndarray, order: int
) -> list[NGrams]:
    """Return the n-grams of orders 1 to ``order``, counted where ``train_mask`` is set. They never span documents."""
    vocab_size = len(vocabulary)
    root = np.zeros(vocab_size, np.int32)
    levels = [
        NGrams(
            root,
            np.arange(vocab_size, dtype=np.int32),
            root,
            vocabulary,
            np.bincount(tokens[train_mask], None, vocab_size),
        )
    ]
    ngram_ending_at = tokens
    for length in range(2, order + 1):
        history = np.roll(ngram_ending_at, 1)
        positions = np.flatnonzero(
            (history >= 0) & ((np.roll(tokens, 1) != END_TOKEN_ID) | (length == 2))
        )
        positions = positions[
            stable_argsort(
                history[positions].astype(np.int64) * vocab_size + tokens[positions]
            )
        ]
        prefix = history[positions]
        word = tokens[positions]
        is_new = (np.diff(prefix, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0)
        prefix = prefix[is_new]
        word = word[is_new]
        suffix = ngram_ending_at[positions[is_new]]
        ngram_ids = np.cumsum(is_new, dtype=np.int32) - 1
        counts = np.bincount(ngram_ids[train_mask[positions]], None, len(word)).astype(
            np.int32
        )
        levels.append(
            NGrams(
                prefix,
                word,
                suffix,
                extend_hash(levels[-1].hashes[prefix], vocabulary[word]),
                counts,
            )
        )
        ngram_ending_at = np.full(len(tokens), -1, np.int32)
        ngram_ending_at[positions] = ngram_ids
    return levels


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) of each order with the next lower order.

    A context's counts get ``prior`` pseudo-observations from the shorter context. The result is then interpolated
    with the shorter context, which has weight ``reserve``. Each unigram gets ``pseudo_count``, as does a single class
    for all unknown words. Every context's probabilities sum to 1, and its backoff weight depends only on its own count.
    """

    prior: float = 10.0
    reserve: float = 0.5
    pseudo_count: float = 0.5

    def word_probability(
        self, count: np.ndarray, n_tokens: int, n_distinct: int
    ) -> np.ndarray:
        return (count + self.pseudo_count) / (
            n_tokens + self.pseudo_count * (n_distinct + 1)
        )

    def own_share(self, count: np.ndarray, context_count: np.ndarray) -> np.ndarray:
        return (1 - self.reserve) * count / (context_count + self.prior)

    def failure_share(self, context_count: np.ndarray) -> np.ndarray:
        return 1 - self.own_share(context_count, context_count)


class BackoffAutomaton:
    """A weighted automaton whose states are contexts. State 0 is the empty context. Weights are log10 probabilities.

    Each n-gram seen in training is an arc from the state of its prefix. Every state except 0 has a failure arc to its
    suffix, taken when no arc matches the next word. State 0 has an arc for every word, so backoff always terminates.
    """

    def __init__(
        self,
        levels: list[NGrams],
        counts: list[np.ndarray],
        word_probability: np.ndarray,
        smoothing: Smoothing,
    ):
        """Build the automaton. ``counts`` holds the n-gram counts over the whole training corpus."""
        self._order = len(levels)
        self._size = len(word_probability)
        state_offsets = np.cumsum([0, 1, *(len(level.word) for level in levels[:-1])])
        self._start = state_offsets[1] + END_TOKEN_ID
        keys = [levels[0].word]
        weights = [np.log10(word_probability)]
        targets = [state_offsets[1] + levels[0].word]
        backoff_states, backoff_weights = [[0]], [[0.0]]
        probability = word_probability
        for n, (context, level) in enumerate(zip(levels, levels[1:]), 1):
            backoff = smoothing.failure_share(counts[n - 1])
            backoff_states.append(state_offsets[n - 1] + context.suffix)
            backoff_weights.append(np.log10(backoff))

            context_count = counts[n - 1][level.prefix]
            count = np.minimum(counts[n], context_count)
            probability = (
                smoothing.own_share(count, context_count)
                + backoff[level.prefix] * probability[level.suffix]
            )
            seen = np.flatnonzero(count)
            target = (
                state_offsets[n + 1] + seen
                if n + 1 < self._order
                else state_offsets[n] + level.suffix[seen]
            )
            keys.append(
                (state_offsets[n] + level.prefix[seen]) * self._size + level.word[seen]
            )
            weights.append(np.log10(probability[seen]))
            targets.append(
                np.where(level.word[seen] == END_TOKEN_ID, self._start, target).astype(
                    np.int32
                )
            )
        self._keys, self._weights, self._penalties = map(
            np.concatenate, (keys, weights, backoff_weights)
        )
        self._targets, self._fallbacks = (
            np.concatenate(states, dtype=np.int32)
            for states in (targets, backoff_states)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its left context.

        The stream is split into lanes that advance in lockstep. A state depends only on the last ``order - 1`` tokens,
        so warming up each lane on those tokens gives the same state as a sequential scan.
        """
        warmup = self._order - 1
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(
            tokens,
            (warmup, n_lanes * _LANE_TOKENS - len(tokens)),
            constant_values=END_TOKEN_ID,
        )
        states = np.full(n_lanes, self._start)
        weights = [
            self._step(states, padded[step::_LANE_TOKENS][:n_lanes])
            for step in range(warmup + _LANE_TOKENS)
        ]
        return np.stack(weights[warmup:], axis=1).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, in place, and return the total weight of the arcs each one took."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = states[pending] * self._size + words[pending]
            # Search in ascending key order for CPU cache locality.
            sort_order = stable_argsort(lookup_keys)
            pending = pending[sort_order]
            lookup_keys = lookup_keys[sort_order]
            arc = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            matched = self._keys[arc] == lookup_keys
            advanced = pending[matched]
            arc = arc[matched]
            pending = pending[~matched]
            weights[advanced] += self._weights[arc]
            states[advanced] = self._targets[arc]
            weights[pending] += self._penalties[states[pending]]
            states[pending] = self._fallbacks[states[pending]]
        return weights
