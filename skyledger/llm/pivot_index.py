"""Near-duplicate vector detection using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points (pivots). Similar vectors have similar
signatures. Each vector is added to the posting lists of its first few pivots. Vectors that share a posting list and
enough pivots are candidate pairs, which are verified by cosine similarity
(Tellez, Chávez and Navarro, "Succinct nearest neighbor search", 2013).

Posting lists are processed in tiles of bounded size. Each tile emits node degrees and a spanning forest instead of all
matching pairs. Vectors within half the threshold angle of a pivot form its *core*: they all match by the triangle
inequality, so they only need counting. A large duplicate cluster reliably yields a pivot, which keeps its cost linear.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import find_local_components, with_components
from skyledger.runtime import checkpoint, repartition_by_key

_MAX_BATCH_ELEMENTS = 1 << 21
_PROBE_BATCH_ROWS = 128
# Exceeds the float32 rounding error in a pivot's norm.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexConfig:
    """Pivot index settings. The defaults give well over 90% recall at cosine similarity 0.9, and nearly 100% above it.

    The pivot sample size is ``pivots_per_root`` times the square root of the distinct vector count, capped at
    ``max_pivots`` to bound the broadcast size. A vector's signature holds its ``described`` nearest pivots, and it is
    indexed under the first ``posted`` of them. Candidate pairs share at least ``min_shared`` signature pivots.
    """

    pivots_per_root: float = 8.0
    max_pivots: int = 32_768
    described: int = 16
    posted: int = 8
    min_shared: int = 3
    block_rows: int = 1024


DEFAULT_INDEX_CONFIG = IndexConfig()


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    shape: IndexConfig = DEFAULT_INDEX_CONFIG,
) -> DataFrame:
    """Cluster near-duplicate ``vec_id, embedding`` rows and return ``vec_id, n_links, component_id, kept`` for each.

    Candidates match if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts the other
    rows that match directly. ``component_id`` is the minimum ``vec_id`` in the connected component, and that vector is
    marked ``kept``.

    Identical vectors, including duplicate rows, always match. Vectors of different dimensions never match, nor do
    vectors that are null, all zero, or contain a null or non-finite value. A row with a null ``vec_id`` is kept unless
    its component contains a row with an ID. Other columns are ignored.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    digest = F.struct(
        F.xxhash64(embedding).alias("high"),
        F.xxhash64(F.lit(1), embedding).alias("low"),
    )
    hashed_vectors = vectors.select(
        "vec_id",
        embedding,
        F.when(is_finite & F.exists(embedding, lambda x: x != 0), digest).alias(
            "digest"
        ),
    )
    agg_exprs = (
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first(embedding).alias("embedding"),
    )
    distinct_vectors = (
        hashed_vectors.filter("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs)
    )
    distinct_vectors = checkpoint(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )

    signatures = checkpoint(
        _assign_nearest_pivots(
            distinct_vectors,
            _choose_pivots(distinct_vectors, threshold, shape),
            threshold,
            shape.described,
        )
    )
    matches = checkpoint(
        _search_tiles(signatures, threshold, shape).union(_links_in_cores(signatures))
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct_vectors.drop("embedding").join(degrees, "node", "left")
    nodes = checkpoint(
        with_components(nodes, matches.select("node", "root").distinct())
    )
    canonical_ids = checkpoint(
        nodes.groupBy("component").agg(F.min("vec_id").alias("leader"))
    )
    degree_expr = "coalesce(n_links, 0) + copies - 1 AS n_links"
    results_by_digest = nodes.join(canonical_ids, "component").selectExpr(
        "digest", "leader", degree_expr
    )
    # Invalid vectors all have a null digest, so they bypass the join to avoid skew on the null key.
    valid_results = (
        hashed_vectors.select("vec_id", "digest")
        .join(results_by_digest, "digest")
        .select("vec_id", "n_links", "leader")
    )
    invalid_results = hashed_vectors.filter("digest IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return valid_results.union(invalid_results).selectExpr(
        "vec_id", "n_links", "leader AS component_id", "vec_id <=> leader AS kept"
    )


def _choose_pivots(
    vectors: DataFrame, threshold: float, shape: IndexConfig
) -> np.ndarray:
    """Sample pivots from the vectors, pruning them so that no two are within twice the threshold angle.

    Multiple pivots from one tight cluster would be ranked by noise, so its members would not share posting lists.
    """
    n_vectors = vectors.count()
    sample_size = min(
        shape.max_pivots, math.ceil(shape.pivots_per_root * math.sqrt(n_vectors))
    )
    hash_prefilter = F.col("digest.high") / 2.0**64 + 0.5 <= (
        2 * sample_size + 64
    ) / max(n_vectors, 1)
    sample = (
        vectors.filter(hash_prefilter)
        .orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not len(sample):
        return np.ones((1, 1), np.float32)
    [(dim, _)] = Counter(pc.list_value_length(sample).to_pylist()).most_common(1)
    sample = _normalize_vectors(sample.combine_chunks(), dim).astype(np.float32)
    batch_size = max(1, _MAX_BATCH_ELEMENTS // len(sample))
    redundant_masks = [
        np.tril(
            sample[start : start + batch_size] @ sample[: start + batch_size].T
            > 2 * threshold**2 - 1,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(sample), batch_size)
    ]
    return sample[~np.concatenate(redundant_masks)]


def _assign_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, threshold: float, signature_size: int
) -> DataFrame:
    """Add ``pivots`` (pivot indices, nearest first) and ``core`` (the nearest pivot, if the vector is in its core)."""
    dim = pivots.shape[1]
    core_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    top_k = min(signature_size, len(pivots))
    batch_size = max(1, _MAX_BATCH_ELEMENTS // len(pivots))

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, batch.num_rows, batch_size)
        ):
            unit_vectors = _normalize_vectors(chunk["embedding"], dim)
            distances = -unit_vectors.astype(np.float32) @ broadcast_pivots.value.T
            nearest = np.argpartition(distances, top_k - 1)[:, :top_k]
            nearest = np.take_along_axis(
                nearest, np.argsort(np.take_along_axis(distances, nearest, 1)), 1
            )
            in_core = (
                np.einsum(
                    "ij,ij->i", unit_vectors, broadcast_pivots.value[nearest[:, 0]]
                )
                >= core_threshold
            )
            in_core &= pc.list_value_length(chunk["embedding"]).to_numpy() == dim
            chunk = chunk.append_column(
                "pivots", pa.array(list(nearest.astype(np.int32)), pa.list_(pa.int32()))
            )
            yield chunk.append_column(
                "core", pa.array(nearest[:, 0], pa.int32(), mask=~in_core)
            )

    vectors = repartition_by_key(vectors.select("node", "copies", "embedding"), "node")
    return vectors.mapInArrow(
        assign_pivots, f"{vectors.schema.toDDL()}, pivots array<int>, core int"
    )


def _links_in_cores(signatures: DataFrame) -> DataFrame:
    members = signatures.filter("core IS NOT NULL").select("node", "copies", "core")
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(cores), "core").selectExpr(
        "node", "total - copies AS n_links", "root"
    )


def _search_tiles(
    signatures: DataFrame, threshold: float, shape: IndexConfig
) -> DataFrame:
    """Return each matched ``node`` per tile, with its tile-local degree (``n_links``) and spanning tree ``root``.

    If a posting list's largest core exceeds half a block, it gets dedicated blocks that are not compared to each other.
    """
    postings = signatures.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, shape.posted))
    )
    large_core_size = (
        f"IF(core IS NOT NULL AND 2 * count > {shape.block_rows}, count, NULL)"
    )
    block_counts = (
        postings.groupBy("pivot", "core")
        .count()
        .groupBy("pivot")
        .agg(
            F.expr(f"max_by(core, {large_core_size}) AS crowd"),
            F.expr(
                f"ceil(coalesce(max({large_core_size}), 0) / {shape.block_rows}) AS crowd_blocks"
            ),
            F.expr(
                f"ceil((sum(count) - coalesce(max({large_core_size}), 0)) / {shape.block_rows}) AS other_blocks"
            ),
        )
    )
    block_expr = "IF(core = crowd, other_blocks + pmod(xxhash64(node), crowd_blocks), pmod(xxhash64(node), other_blocks))"
    tiled_postings = (
        postings.join(F.broadcast(block_counts.filter("other_blocks > 0")), "pivot")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, other_blocks + IF(core = crowd, 0, crowd_blocks) - 1))"
            ),
        )
        .selectExpr(
            *signatures.columns,
            "pivot",
            "size(embedding) AS width",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
        )
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold, shape)

    tile_keys = "pivot", "width", "low", "high"
    return (
        repartition_by_key(tiled_postings, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search, "node bigint, n_links bigint, root bigint")
    )


def _search_tile(tile: pa.Table, threshold: float, shape: IndexConfig) -> pa.Table:
    pivot, dim, left_block, right_block = (
        tile[name][0].as_py() for name in ("pivot", "width", "low", "high")
    )
    node_ids, row_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    signatures = (
        tile["pivots"].combine_chunks().flatten().to_numpy().reshape(len(node_ids), -1)
    )
    a, b = _find_candidate_pairs(
        signatures,
        np.flatnonzero(block_ids == left_block),
        np.flatnonzero(block_ids == right_block),
        pivot,
        shape,
    )
    core_ids = tile["core"].fill_null(-1).to_numpy()
    needs_verification = ((a < b) | (left_block != right_block)) & (
        (core_ids[a] != core_ids[b]) | (core_ids[a] < 0)
    )
    a, b = a[needs_verification], b[needs_verification]

    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks(), dim)
    is_match = np.zeros(len(a), bool)
    batch_size = max(1, _MAX_BATCH_ELEMENTS // dim)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(a), batch_size)
    ):
        is_match[batch] = (
            np.einsum("ij,ij->i", unit_vectors[a[batch]], unit_vectors[b[batch]])
            >= threshold
        )
    a, b = a[is_match], b[is_match]

    degrees = np.bincount(a, row_counts[b], len(node_ids)) + np.bincount(
        b, row_counts[a], len(node_ids)
    )
    matched, roots = find_local_components(np.stack([a, b]))
    return pa.table(
        {
            "node": node_ids[matched],
            "n_links": degrees[matched].astype(np.int64),
            "root": node_ids[roots],
        }
    )


def _find_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pivot: int,
    shape: IndexConfig,
) -> np.ndarray:
    """Return left/right row pairs that share enough pivots, skipping those that share a posting list before ``pivot``."""
    signature_size = signatures.shape[1]
    in_earlier_list = (signatures < pivot) & (np.arange(signature_size) < shape.posted)
    order = np.argsort(signatures[right], axis=None)
    posting_pivots = signatures[right].ravel()[order]
    posting_rows = order // signature_size
    posting_is_earlier = in_earlier_list[right].ravel()[order]

    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(left), _PROBE_BATCH_ROWS):
        probes = left[start : start + _PROBE_BATCH_ROWS]
        lower, upper = (
            np.searchsorted(posting_pivots, signatures[probes].ravel(), side)
            for side in ("left", "right")
        )
        entry_indices = np.repeat(np.arange(len(lower)), upper - lower)
        posting_indices = (
            np.arange(len(entry_indices))
            + (upper - np.cumsum(upper - lower))[entry_indices]
        )
        pair_indices = (
            entry_indices // signature_size * len(right) + posting_rows[posting_indices]
        )
        overlap_counts = np.bincount(pair_indices, minlength=len(probes) * len(right))
        overlap_counts[
            pair_indices[
                in_earlier_list[probes].ravel()[entry_indices]
                & posting_is_earlier[posting_indices]
            ]
        ] = 0
        i, j = np.nonzero(
            overlap_counts.reshape(len(probes), len(right))
            >= min(shape.min_shared, signature_size)
        )
        pairs.append(np.stack([probes[i], right[j]]))
    return np.hstack(pairs)


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dim`` dimensions, then L2-normalize them."""
    values = (
        pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
        .flatten()
        .cast(pa.float64())
        .fill_null(0)
    )
    matrix = values.to_numpy().reshape(len(vectors), dim)
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )
