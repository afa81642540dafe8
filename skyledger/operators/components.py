"""Connected components of a graph of any size and diameter.

Each task contracts the subgraph in its partition. The remaining cross-partition edges form a much smaller graph, which
is contracted in the same way until no edges remain. No component ever has to fit in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import over
from skyledger.runtime import broadcast_if_small, checkpoint, checkpoint_and_count

MAX_EDGES_IN_MEMORY = 4_000_000


def assign_node_ids(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Assign each row a stable ``node`` id that increases monotonically in ``order_cols`` order.

    A sort order that keeps neighbours close lets most components be contracted in the first pass.
    """
    return checkpoint(
        nodes.orderBy(*order_cols).withColumn("node", F.monotonically_increasing_id())
    )


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_held_at_once: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Add ``component``, the smallest ``node`` id in each node's component. ``edges`` has two columns of node ids."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_chunk in _iter_edge_chunks(batches, edges_held_at_once):
            yield pa.record_batch(
                list(find_local_components(edge_chunk)), names=["node", "root"]
            )

    parent_mappings = []
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
    )
    while True:
        edges, n_edges = checkpoint_and_count(edges)
        if not n_edges:
            break
        roots = edges.repartitionByRange("low", "high").mapInArrow(
            contract_partition, "node bigint, root bigint"
        )
        # A node has one root per chunk it appears in, so window partitions stay small even for high-degree nodes.
        node_window = over("node", order="root")
        roots = roots.selectExpr(
            "*",
            f"first(root) {node_window} AS parent",
            f"row_number() {node_window} = 1 AS is_first",
        )
        roots, n_nodes = checkpoint_and_count(roots, F.col("is_first"))
        parent_mappings.append(
            (
                roots.filter("is_first").selectExpr("node AS component", "parent"),
                n_nodes,
            )
        )
        edges = (
            roots.filter("root != parent")
            .selectExpr("parent AS low", "root AS high")
            .distinct()
        )

    # Later passes produce smaller mappings, so compose them in reverse order before joining to the nodes.
    resolved = None
    for parents, n_nodes in reversed(parent_mappings):
        resolved = broadcast_if_small(
            (
                parents
                if resolved is None
                else _replace_with_parent(parents, "parent", resolved)
            ),
            n_nodes,
        )
    labelled = nodes.withColumn("component", F.col("node"))
    return (
        labelled
        if resolved is None
        else _replace_with_parent(labelled, "component", resolved)
    )


def _replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its parent id, if it has one."""
    lookup = parents.selectExpr(f"component AS {column}", "parent AS next_step")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("next_step", column))
        .select(*df.columns)
    )


def _iter_edge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield a partition's edges as (2, n) arrays, flushing once at least ``chunk_size`` edges are buffered."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += batch.num_rows
        if n_edges >= chunk_size:
            yield np.hstack(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield np.hstack(buffer)


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in ``edges`` and the smallest node id in each node's local component."""
    nodes, inverse = np.unique(edges, return_inverse=True)
    src, dst = inverse.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[parent]
