"""Near-duplicate document detection using min-max hashing and LSH, with every edge verified on the full shingle sets.

The cost stays linear in the size of a duplicate cluster:

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes in an LSH bucket are compared with a single hub node, and the verified edges form connected components.
3. Buckets whose non-hub nodes all belong to one component are skipped. Nodes in the remaining buckets go through an
   exact similarity join restricted to cross-component pairs, so no match among the LSH candidates is lost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import unpack_row, pack_row
from skyledger.llm.hashed_words import rebatch_by_size
from skyledger.llm.set_similarity import (
    verify_candidate_pairs,
    find_cross_component_candidates,
)
from skyledger.llm.shingles import MinMaxBands, shingle_sets
from skyledger.operators.components import with_components
from skyledger.runtime import (
    materialize_lookup,
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
)

# Small enough to keep a batch's shingles in the CPU cache across all permutations.
_BATCH_BYTES = 1 << 19
_IDENTITY_SCHEMA = (
    "identity struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    false_negative_rate: float = 1e-6,
    rows_per_band: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept, text_hash`` for each input row.

    Two documents match if the Jaccard similarity of their ASCII-lowercased shingles is at least ``threshold``. A pair
    exactly at the threshold is missed with probability at most ``false_negative_rate``, and more similar pairs far less
    often. ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is marked ``kept``.

    A text shorter than ``shingle_size`` words forms one shingle. Null texts and texts without words match nothing and
    are kept. A null ``doc_id`` sorts last. Duplicate rows get the same result, and different texts sharing a ``doc_id``
    are separate documents, distinguished by ``text_hash``. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = docs.select(_document_identity(F.xxhash64("text")), "text")
    signatures = checkpoint(
        _compute_signatures(
            texts,
            shingle_size,
            MinMaxBands.for_threshold(
                threshold, false_negative_rate, rows_per_band, seed
            ),
        )
    )
    agg_exprs = F.min(F.struct("identity", "buckets")).alias("first"), F.count(
        "*"
    ).alias("copies")
    nodes = signatures.filter("n_shingles > 0").groupBy("digest").agg(*agg_exprs)
    nodes = checkpoint(
        nodes.select(
            F.monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        )
    )

    candidates, n_candidates = checkpoint_and_count(_find_bucket_collisions(nodes))

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, n_candidates)

    candidate_nodes = checkpoint(
        nodes.drop("buckets").join(maybe_broadcast(candidates.select("node")), "node")
    )
    candidate_sets = checkpoint(
        _rebuild_shingle_sets(texts, maybe_broadcast(candidate_nodes), shingle_size)
    )
    labelled_nodes = checkpoint(
        _assign_components(candidates, n_candidates, candidate_sets, threshold).join(
            maybe_broadcast(candidate_nodes), "node"
        )
    )

    canonical_docs = materialize_lookup(
        labelled_nodes.groupBy("component").agg(F.min("identity").alias("keeper"))
    )
    near_duplicates = labelled_nodes.join(canonical_docs, "component").select(
        "digest", "keeper"
    )
    exact_duplicates = (
        nodes.filter("copies > 1")
        .join(maybe_broadcast(candidate_nodes), "node", "left_anti")
        .select("digest", "identity")
    )
    canonical_by_digest = materialize_lookup(near_duplicates.union(exact_duplicates))
    canonical_identity = F.coalesce("keeper", "identity")
    return signatures.join(canonical_by_digest, "digest", "left").select(
        "identity.doc_id",
        "n_shingles",
        canonical_identity["doc_id"].alias("component_id"),
        (canonical_identity == F.col("identity")).alias("kept"),
        "identity.text_hash",
    )


def deduplicate_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` kept by ``near_duplicates``, one per document, with columns unchanged."""
    identity = _document_identity(F.col("text_hash"))
    duplicate_counts = (
        dedup_results.groupBy(identity, "kept").count().filter("NOT kept OR count > 1")
    )
    duplicates, n_duplicates = checkpoint_and_count(duplicate_counts)
    keyed_docs = docs.select(_document_identity(F.xxhash64("text")), pack_row())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates, n_duplicates), "identity", "left_anti"
    )
    if n_repeated := (repeated_keys := duplicates.filter("kept")).count():
        repeated_docs = keyed_docs.join(
            broadcast_if_small(repeated_keys, n_repeated), "identity", "left_semi"
        )
        deduplicated = deduplicated.union(repeated_docs.dropDuplicates(["identity"]))
    return unpack_row(deduplicated)


def _document_identity(text_hash: Column) -> Column:
    """Build a composite key that distinguishes documents with null or reused IDs and sorts by retention priority."""
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    return F.struct(*fields).alias("identity")


def _compute_signatures(
    texts: DataFrame, shingle_size: int, bands: MinMaxBands
) -> DataFrame:
    """Compute the size, 128-bit ``digest`` and LSH ``buckets`` (one per band) of each text's shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            sets = shingle_sets(batch["text"], shingle_size)
            band_keys = iter(
                bands.keys([shingles for shingles in sets if len(shingles)])
            )
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "n_shingles": np.fromiter(map(len, sets), np.int64),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "buckets": pa.array(
                        [next(band_keys) if len(s) else None for s in sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        f"{_IDENTITY_SCHEMA}, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return nodes with an LSH collision, their shared ``buckets``, and those buckets' total size as ``company``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize_lookup(
        members.groupBy("bucket").count().filter("count > 1")
    )
    agg_exprs = F.collect_list("bucket").alias("buckets"), F.sum("count").alias(
        "company"
    )
    return members.join(shared_buckets, "bucket").groupBy("node").agg(*agg_exprs)


def _rebuild_shingle_sets(
    texts: DataFrame, candidate_nodes: DataFrame, shingle_size: int
) -> DataFrame:
    """Recompute shingle sets for the few candidate nodes, to avoid storing sets that are larger than their texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            sets = pa.array(
                shingle_sets(batch["text"], shingle_size), pa.list_(pa.int64())
            )
            yield pa.record_batch({"node": batch["node"], "shingles": sets})

    candidate_texts = texts.join(
        candidate_nodes.select("identity", "node"), "identity"
    ).dropDuplicates(["identity"])
    return candidate_texts.select("node", "text").mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def _assign_components(
    candidates: DataFrame,
    n_candidates: int,
    candidate_sets: DataFrame,
    threshold: float,
) -> DataFrame:
    """Label each candidate node with its connected ``component``."""
    members = candidates.select("node", "company", F.explode("buckets").alias("bucket"))
    # Use the node with the most collisions as the hub: it is the most central in its cluster and matches the most nodes.
    hubs = materialize_lookup(
        members.groupBy("bucket").agg(
            F.max_by("node", F.struct("company", "node")).alias("hub")
        )
    )
    hub_pairs = checkpoint(
        members.join(hubs, "bucket").filter("node != hub").drop("company")
    )
    hub_edges = verify_candidate_pairs(
        hub_pairs.selectExpr("node AS a", "hub AS b").distinct(),
        candidate_sets,
        threshold,
    )
    hub_components = checkpoint(with_components(candidates.select("node"), hub_edges))

    labels = broadcast_if_small(hub_components, n_candidates)
    hub_pairs = checkpoint(hub_pairs.join(labels, "node"))
    unresolved_buckets = (
        hub_pairs.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        hub_pairs.join(materialize_lookup(unresolved_buckets), "bucket")
        .select("node", "component")
        .distinct()
    )
    unresolved_nodes = checkpoint(
        candidate_sets.join(broadcast_if_small(unresolved_nodes, n_candidates), "node")
    )
    cross_edges = verify_candidate_pairs(
        find_cross_component_candidates(unresolved_nodes, threshold),
        unresolved_nodes,
        threshold,
    )

    for endpoint in "ab":
        cross_edges = cross_edges.join(
            labels.selectExpr(
                f"node AS {endpoint}", f"component AS {endpoint}_component"
            ),
            endpoint,
        ).drop(endpoint)
    merged = with_components(
        hub_components.selectExpr("node AS member", "component AS node"), cross_edges
    )
    return merged.selectExpr("member AS node", "component")
