"""Bin packing of tokenized documents into as few training sequences as possible, splitting only oversized documents.

Chunks of equal length are interchangeable, so packing is planned on the length histogram, which has at most
``capacity`` rows for any corpus. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bin_patterns import BinPattern, plan_bins
from skyledger.llm.columns import unpack_row, pack_row
from skyledger.llm.hashed_words import rebatch_by_size
from skyledger.llm.running_totals import (
    compute_bucket_offsets,
    with_hash_bucket,
    with_exclusive_prefix_sum,
)
from skyledger.llm.tokenizing import Encoder
from skyledger.runtime import checkpoint

CAPACITY = 1024
END_ID = 2
_BATCH_BYTES = 16 << 20


def default_tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and return ``doc_id, piece, start, length, ids`` for each chunk.

    A document longer than ``capacity`` is split into full-size chunks, with any remainder in the first. ``start`` is
    the chunk's token offset in the document, and ``ids`` holds its token IDs as little-endian unsigned 32-bit integers.

    A null or empty text yields only ``eos_token_id``. Duplicate rows are chunked independently. Other columns are
    ignored. The tokenizer file is read on the driver and broadcast; by default it is loaded from ``TOKENIZER_DIR``.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value)
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            chunks = []
            for row_index, token_ids in enumerate(encoder.encode(batch["text"])):
                token_ids = np.append(token_ids, np.uint32(eos_token_id)).astype(
                    "<u4", copy=False
                )
                for chunk_index, end in enumerate(
                    range(
                        (len(token_ids) - 1) % capacity + 1,
                        len(token_ids) + 1,
                        capacity,
                    )
                ):
                    start = max(0, end - capacity)
                    chunks.append(
                        (
                            row_index,
                            chunk_index,
                            start,
                            end - start,
                            token_ids[start:end].tobytes(),
                        )
                    )
            row_indices, *columns = zip(*chunks)
            columns = map(
                pa.array, columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            )
            column_names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(row_indices)), *columns], column_names
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack chunks contiguously by ``length``, adding a zero-based ``sequence_id`` and ``offset`` within the sequence.

    Provably optimal chunk combinations are assigned first, and the rest use best-fit packing. Ties between chunks of
    equal length are broken by a hash of ``key_columns``, which may contain nulls and duplicates. Raises ``ValueError``
    if a length is null, non-positive or greater than ``capacity``.
    """
    df = chunks.select(pack_row(), "length", F.xxhash64(*key_columns).alias("draw"))
    df = with_hash_bucket(checkpoint(df), "draw")
    bucket_offsets = checkpoint(compute_bucket_offsets(df, F.lit(1), "length"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(
        bucket_offsets.groupBy(valid_length).agg(F.sum("bucket_total")).collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    placements = _build_placement_table(
        chunks.sparkSession, plan_bins(histogram, capacity)
    )
    ranked = with_exclusive_prefix_sum(
        df, F.lit(1), F.col("draw"), "length", starts=bucket_offsets
    )
    packed_chunks = ranked.join(F.broadcast(placements), "length").filter(
        "before >= first_rank AND before < after_rank"
    )
    # Assign consecutive ranks round-robin to spread duplicates of a document across sequences.
    packed_chunks = packed_chunks.selectExpr(
        "row",
        "first_sequence + (before - first_rank) % n_sequences AS sequence_id",
        "first_offset + (before - first_rank) div n_sequences * length AS offset",
    )
    return unpack_row(packed_chunks, "sequence_id", "offset")


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | Path | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Return each chunk's sequence and offset, with its token IDs replaced by an ``ids_crc32`` checksum."""
    chunks = chunk_documents(docs, tokenizer_file, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id, ids, offsets``, where the offsets mark attention boundaries."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _build_placement_table(
    spark: SparkSession, patterns: list[BinPattern]
) -> DataFrame:
    """Map each bin pattern and chunk length to a rank range. Like the pattern count, table size is bounded by capacity."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, group in groupby(lengths):
            n_slots = len(list(group))
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_slots * n_sequences,
                    first_sequence,
                    n_sequences,
                    offset,
                )
            )
            next_rank[length] += n_slots * n_sequences
            offset += n_slots * length
        first_sequence += n_sequences
    column_names = [
        "length",
        "first_rank",
        "after_rank",
        "first_sequence",
        "n_sequences",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(
            list(np.array(placements, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )
    )
