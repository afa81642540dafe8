"""Score documents with an n-gram backoff automaton that is trained on the corpus and never collected on one node.

Texts are tokenised once, into blocks of bounded size. Each block sends its distinct n-grams, with their training
counts, to the shards that own them, and receives their corpus-wide counts. From these it builds and traverses the
states and arcs reachable from its texts. A frequent word contributes one entry per block, so there are no hot shards,
and nothing is broadcast or pruned.

An n-gram can occur in two blocks only if both its prefix and its suffix do. For orders 3 and up, a block therefore
sends only n-grams whose prefix and suffix also occur in other blocks. For the rest, the local count is already global.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.backoff_automaton import (
    END_TOKEN_ID,
    BackoffAutomaton,
    NGrams,
    Smoothing,
    ngrams_by_order,
    stable_argsort,
)
from skyledger.llm.hashed_words import rebatch_by_size, split_words
from skyledger.llm.packed_numbers import pack, pack_rising, unpack, unpack_deltas
from skyledger.runtime import checkpoint, repartition_by_key, task_count

DEFAULT_SMOOTHING = Smoothing()
_KEYS_PER_SHARD = 1 << 20
_SORTED_BITS = 40
_BLOCK_SCHEMA = "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, vocabulary binary, tokens binary"
_ROUTING_SCHEMA = "asker bigint, n bigint, shard bigint"
_REQUEST_SCHEMA = f"{_ROUTING_SCHEMA}, keys binary, counts binary"
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = DEFAULT_SMOOTHING,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, unigram_score, score, train_tokens`` for each row.

    The model is trained on all rows where ``held_out`` is false or null, and scores every row. Tokens are a text's
    words, with ASCII letters lowercased, plus an end token. ``score`` is their total log10 probability,
    ``unigram_score`` is the same without context, and ``n_known`` counts the tokens seen in training.

    Words and longer n-grams are counted by their full 64-bit hashes. A task holds ``block_bytes`` of text at a time,
    or one document if that is larger.

    A null or empty text has only the end token. Duplicate rows are each used for training and scored. Without
    training data, every token is unknown and has probability 1. Other columns are ignored.
    """
    if order < 2:
        raise ValueError("The order must be 2 or more.")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text",
    )
    blocks = checkpoint(
        _tokenize(texts, block_bytes).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    n_tokens = (
        blocks.select(F.explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )
    n_shards = max(task_count(docs.sparkSession), n_tokens // _KEYS_PER_SHARD)

    word_counts = checkpoint(
        _aggregate_corpus_counts(_request_all_ngrams(blocks, 1, n_shards))
    )
    train_tokens, n_distinct = (
        total or 0
        for total in word_counts.agg(F.sum("total"), F.sum("n_distinct")).first()
    )
    counts = repartition_by_key(
        word_counts.union(
            _aggregate_corpus_counts(_request_all_ngrams(blocks, 2, n_shards))
        ),
        "asker",
    )
    partitioned_blocks = repartition_by_key(blocks, "block")
    for n in range(3, order + 1):
        counts = counts.union(
            repartition_by_key(
                _aggregate_corpus_counts(
                    _request_shared_ngrams(partitioned_blocks, counts, n, n_shards)
                ),
                "asker",
            )
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, is_held_out, lengths = (
            block[name][0].values for name in ("doc_ids", "held_out", "lengths")
        )
        tokens, levels = _read_block(block, order)
        corpus_counts, _ = _align_responses(responses, levels)
        word_probability = smoothing.word_probability(
            corpus_counts[0], train_tokens, n_distinct
        )
        per_token = {
            "n_known": (corpus_counts[0] > 0).astype(np.int64)[tokens],
            "unigram_score": np.log10(word_probability)[tokens],
            "score": BackoffAutomaton(
                levels, corpus_counts, word_probability, smoothing
            ).traverse(tokens),
        }
        doc_offsets = np.cumsum(lengths) - lengths
        sums = {
            name: np.add.reduceat(values, doc_offsets)
            for name, values in per_token.items()
        }
        return pa.table(
            {"doc_id": doc_ids, "held_out": is_held_out, "n_tokens": lengths, **sums}
        )

    cogrouped = partitioned_blocks.groupBy("block").cogroup(counts.groupBy("asker"))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA).withColumn(
        "train_tokens", F.lit(train_tokens).cast("long")
    )


def _tokenize(texts: DataFrame, block_bytes: int) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, block_bytes):
            words = split_words(batch["text"])
            # Assign ids by descending frequency, then ascending hash, so that both ids and hashes compress well.
            by_frequency = np.lexsort((words.vocabulary, -np.bincount(words.ids)))
            ids = (np.argsort(by_frequency) + 1).astype(np.int32)[words.ids]
            per_document = (
                batch["doc_id"],
                batch["held_out"],
                pa.array(words.counts + 1, pa.int64()),
            )
            columns = [
                *(
                    pa.ListArray.from_arrays([0, batch.num_rows], values)
                    for values in per_document
                ),
                pa.array(
                    [
                        pack_rising(
                            np.insert(words.vocabulary[by_frequency], END_TOKEN_ID, 1)
                        )
                    ]
                ),
                pa.array([pack(np.insert(ids, np.cumsum(words.counts), END_TOKEN_ID))]),
            ]
            yield pa.record_batch(
                columns, ["doc_ids", "held_out", "lengths", "vocabulary", "tokens"]
            )

    return texts.mapInArrow(tokenize, _BLOCK_SCHEMA)


def _read_block(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, list[NGrams]]:
    tokens = unpack(block["tokens"][0].as_py()).astype(np.int32)
    held_out = np.repeat(
        block["held_out"][0].values.to_numpy(zero_copy_only=False),
        block["lengths"][0].values,
    )
    return tokens, ngrams_by_order(
        unpack_deltas(block["vocabulary"][0].as_py()), tokens, ~held_out, order
    )


def _get_request_order(level: NGrams, is_shared: np.ndarray | None) -> np.ndarray:
    """Return the indices of the n-grams to request: all, or those whose prefix and suffix both have ``is_shared`` set.

    They are sorted by the leading hash bits, which keeps each shard's n-grams contiguous and the deltas small.
    """
    indices = (
        np.arange(len(level.word))
        if is_shared is None
        else np.flatnonzero(is_shared[level.prefix] & is_shared[level.suffix])
    )
    return indices[
        stable_argsort(level.hashes[indices] >> np.uint64(64 - _SORTED_BITS))
    ]


def _build_request_batch(
    block_id: pa.Scalar,
    levels: list[NGrams],
    is_shared: np.ndarray | None,
    n_shards: int,
) -> pa.RecordBatch:
    """Build one request row per shard from a block's highest-order n-grams and their training counts."""
    indices = _get_request_order(levels[-1], is_shared)
    hashes = levels[-1].hashes[indices]
    counts = levels[-1].training_counts[indices]
    shards = (hashes >> np.uint64(32)).astype(np.int64) * n_shards >> 32
    shard_offsets = np.flatnonzero(np.diff(shards, prepend=-1))
    return pa.record_batch(
        {
            "asker": pa.repeat(block_id, len(shard_offsets)),
            "n": np.full(len(shard_offsets), len(levels)),
            "shard": shards[shard_offsets],
            "keys": pa.array(
                map(pack_rising, np.split(hashes, shard_offsets)[1:]), pa.binary()
            ),
            "counts": pa.array(
                map(pack, np.split(counts, shard_offsets)[1:]), pa.binary()
            ),
        }
    )


def _request_all_ngrams(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            yield _build_request_batch(
                block["block"][0], _read_block(block, n)[1], None, n_shards
            )

    return blocks.mapInArrow(build_requests, _REQUEST_SCHEMA)


def _request_shared_ngrams(
    blocks: DataFrame, lower_order_counts: DataFrame, n: int, n_shards: int
) -> DataFrame:
    def build_requests(block: pa.Table, responses: pa.Table) -> pa.Table:
        _, levels = _read_block(block, n)
        _, is_shared = _align_responses(responses, levels[:-1])
        return pa.Table.from_batches(
            [_build_request_batch(block["block"][0], levels, is_shared, n_shards)]
        )

    return (
        blocks.groupBy("block")
        .cogroup(lower_order_counts.groupBy("asker"))
        .applyInArrow(build_requests, _REQUEST_SCHEMA)
    )


def _aggregate_corpus_counts(requests: DataFrame) -> DataFrame:
    """Return the ``counts`` of the requested keys for each requesting block (``asker``), order ``n`` and ``shard``.

    Each value is the corpus count plus one, or 0 if no other block sent the key. Keys are range-partitioned across
    shards. One row per order and shard also holds its ``total`` count and ``n_distinct``, the number of keys seen in training.
    """

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        keys = [unpack_deltas(packed) for packed in requests["keys"].to_pylist()]
        _, key_ids = np.unique(np.concatenate(keys), return_inverse=True)
        block_counts = np.concatenate(
            [unpack(packed) for packed in requests["counts"].to_pylist()]
        )
        corpus_counts = np.bincount(key_ids, block_counts).astype(np.int64)
        encoded_counts = np.where(np.bincount(key_ids) > 1, corpus_counts + 1, 0)
        responses = np.split(
            encoded_counts[key_ids], np.cumsum([len(part) for part in keys])[:-1]
        )
        is_first = np.arange(len(keys)) == 0
        return pa.table(
            {
                **{name: requests[name] for name in ("asker", "n", "shard")},
                "counts": pa.array(map(pack, responses), pa.binary()),
                "total": is_first * corpus_counts.sum(),
                "n_distinct": is_first * np.count_nonzero(corpus_counts),
            }
        )

    by_shard = repartition_by_key(requests, "n", "shard").groupBy("n", "shard")
    return by_shard.applyInArrow(
        aggregate_shard,
        f"{_ROUTING_SCHEMA}, counts binary, total bigint, n_distinct bigint",
    )


def _align_responses(
    responses: pa.Table, levels: list[NGrams]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the corpus counts for each order, and a mask of the highest-order n-grams shared with another block.

    Responses contain no keys: when sorted by shard, their counts are in request order.
    """
    corpus_counts, is_shared = [], None
    for n, level in enumerate(levels, 1):
        packed_counts = (
            responses.filter(responses["n"].to_numpy() == n)
            .sort_by("shard")["counts"]
            .to_pylist()
        )
        indices = _get_request_order(level, is_shared if n > 2 else None)
        encoded_counts = np.zeros(len(level.hashes), np.int64)
        encoded_counts[indices] = np.concatenate(
            [np.empty(0, np.uint64), *map(unpack, packed_counts)]
        )
        is_shared = encoded_counts > 0
        corpus_counts.append(
            np.where(is_shared, encoded_counts - 1, level.training_counts)
        )
    return corpus_counts, is_shared
