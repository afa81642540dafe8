"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "Size",
    "kept",
    "bucket",
    "draw",
    "node",
    "spans",
    "shard",
    "length",
    "identity",
    "count",
    "block",
)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SYLLABLES = ["ta", "ne", "ri", "so", "ku", "mé", "lo", "pa", "vi", "do", "ße", "fu"]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def reference_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_dataframe(
            spark, DOCUMENT_SCHEMA, [(*row, "web")[:3] for row in rows]
        ).repartition(3)
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        df._jdf.queryExecution().sparkPlan().toString(),
    )
