import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.hashed_words import extend_hash, split_words
from skyledger.llm.language_model import score_documents
from skyledger.llm.packed_numbers import pack, pack_rising, unpack, unpack_deltas
from tests.llm.corpus import make_documents, reference_words
from tests.support.tables import assert_same_rows
from tests.support.tasks import measure_shuffle_bytes

MARK = " "


def reference_scores(rows, is_held_out, order):
    """Yield the expected scores from a recursive, in-memory implementation of the n-gram model."""
    sequences = [[MARK, *reference_words(text, lower=True), MARK] for _, text in rows]
    ngram_counts = Counter()
    context_counts = Counter()
    for (doc_id, _), tokens in zip(rows, sequences):
        for pos in range(1, len(tokens)) if not is_held_out(doc_id) else ():
            for start in range(max(0, pos - order + 1), pos + 1):
                ngram_counts[tuple(tokens[start : pos + 1])] += 1
                context_counts[tuple(tokens[start:pos])] += 1
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / (
                context_counts[()] + 0.5 * (vocab_size + 1)
            )
        lower_order = probability(ngram[1:])
        return (
            0.5
            * (ngram_counts[ngram] + 10 * lower_order)
            / (context_counts[ngram[:-1]] + 10)
            + 0.5 * lower_order
        )

    for (doc_id, _), tokens in zip(rows, sequences):
        ngrams = [
            tuple(tokens[max(0, pos - order + 1) : pos + 1])
            for pos in range(1, len(tokens))
        ]
        n_in_vocab = sum(ngram[-1:] in ngram_counts for ngram in ngrams)
        scores = (
            sum(math.log10(probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, order)
        )
        yield doc_id, is_held_out(doc_id), len(
            ngrams
        ), n_in_vocab, *scores, context_counts[()]


@pytest.mark.parametrize("order, block_bytes", [(2, 1 << 20), (3, 300), (4, 5000)])
def test_scores_match_recursive_reference(spark, order, block_bytes):
    rng = random.Random(6)
    fragments = ["a ", "b ", "B\n", "c\t", "É ", "é ", "</s> ", " ", "\xa0", "x"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.choice([0, 1, 5, 40, 700]))))
        for i in range(60)
    ]
    rows += [
        (61, "never seen before"),
        (62, None),
        (None, "a b c"),
        rows[3],
        rows[3],
        (63, "a b " * 20_000),
    ]
    scores = score_documents(
        make_documents(spark, rows),
        F.col("doc_id") % 5 == 1,
        order,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        scores,
        reference_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 5 == 1, order
        ),
    )


def test_bigrams_with_same_hash_prefix_are_counted_separately(spark):
    # Synthetic words, chosen so that the hashes of the two bigrams share their first 40 bits.
    rows = [(0, "w706 w972"), (1, "w1898 w1610")]
    word_hashes = split_words(pa.array([text for _, text in rows])).vocabulary
    hash_a, hash_b = extend_hash(word_hashes[::2], word_hashes[1::2]).tolist()
    assert hash_a != hash_b and hash_a >> 24 == hash_b >> 24
    assert_same_rows(
        score_documents(make_documents(spark, rows), F.lit(False)),
        reference_scores(rows, lambda _: False, 3),
    )


def test_block_local_trigrams_are_not_shuffled(spark):
    rng = random.Random(8)
    # Synthetic words in random order, so that almost every bigram is unique.
    rows = [
        (i, " ".join(f"w{rng.randrange(3000)}" for _ in range(25_000)))
        for i in range(4)
    ]
    bigram_scores, trigram_scores = (
        score_documents(make_documents(spark, rows), F.lit(False), n, block_bytes=1000)
        for n in (2, 3)
    )
    assert measure_shuffle_bytes(trigram_scores) < 1.2 * measure_shuffle_bytes(
        bigram_scores
    )
    assert_same_rows(trigram_scores, reference_scores(rows, lambda _: False, 3))


def test_held_out_text_scores_higher_than_permuted_text(spark):
    rng = random.Random(7)

    def generate_random_walk():
        return np.cumsum(rng.choices([1, 2], k=200)) % 50

    held_out_words = list(map(str, generate_random_walk()))
    rows = [(i, " ".join(map(str, generate_random_walk()))) for i in range(2, 40)]
    rows += [
        (0, " ".join(held_out_words)),
        (1, " ".join(rng.sample(held_out_words, len(held_out_words)))),
    ]
    original, permuted = (
        score_documents(make_documents(spark, rows), F.col("doc_id") < 2)
        .orderBy("doc_id")
        .take(2)
    )
    assert original.unigram_score == pytest.approx(permuted.unigram_score)
    assert (
        original.score > original.unigram_score / 2
        and permuted.score < permuted.unigram_score
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_training_set(spark, rows):
    scores = score_documents(make_documents(spark, rows), F.lit(True))
    assert_same_rows(scores, [(1, True, 1, 0, 0.0, 0.0, 0)] * len(rows))


@pytest.mark.parametrize(
    "numbers", [[], [0], [5, 2**64 - 1, 0, 256], list(range(0, 10**7, 97))]
)
def test_packed_numbers_round_trip(numbers):
    array = np.array(numbers, np.uint64)
    assert (
        unpack(pack(array)).tolist()
        == unpack_deltas(pack_rising(array)).tolist()
        == numbers
    )
