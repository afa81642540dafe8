"""Flatten JSON documents into one typed row per entry, recording validation errors instead of raising them.

A *document* row has ``network_id``, ``data_date``, ``feed``, ``loaded_at``, ``file_name`` and its JSON as ``payload``.
An *entry* row replaces the payload with the extracted fields, its position in the document, and ``problem``:
the first validation error on the path to the entry, or null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values as js
from skyledger.functions.sql import quote_literals
from skyledger.runtime import repartition_if_needed

DOCUMENT_KEY = ["network_id", "data_date", "feed", "file_name"]
# An entry's indexes in the outer and inner arrays. The inner index is -1 if there is no inner array.
POSITION_COLUMNS = ["outer_index", "inner_index"]


def raw_as_documents(raw: DataFrame) -> DataFrame:
    """Map raw table rows to the document schema. There is one row per feed-day, so ``file_name`` is left empty."""
    return raw.selectExpr(
        "network_id",
        "data_date",
        "parameter AS feed",
        "ingestion_timestamp AS loaded_at",
        "'' AS file_name",
        "validated_data AS payload",
    )


def position_label() -> Column:
    """Format an entry's position as a human-readable label, such as ``[3][0]``."""
    return F.expr(
        "concat('[', outer_index, ']', IF(inner_index < 0, '', concat('[', inner_index, ']')))"
    )


@dataclass(frozen=True)
class Field:
    """A field at ``path`` relative to the node. ``convert`` parses its string and variant forms, or yields null."""

    path: str
    convert: Callable[[str, str], str]
    required: bool


def text(path: str, required: bool = True) -> Field:
    return Field(path, js.as_text, required)


def number(path: str) -> Field:
    return Field(path, lambda string_expr, _: js.as_number(string_expr), True)


def time(path: str, required: bool = True) -> Field:
    return Field(path, lambda string_expr, _: js.as_time(string_expr), required)


@dataclass(frozen=True)
class Walk:
    """A JSON traversal in which each row holds its current ``node``. Every step returns a new ``Walk``."""

    rows: DataFrame
    columns: tuple[str, ...]
    root: str = "$"

    @classmethod
    def over(cls, documents: DataFrame, feeds: Sequence[str]) -> "Walk":
        """Start a traversal at the root of each document in the given feeds."""
        columns = (*DOCUMENT_KEY, "loaded_at")
        filtered = repartition_if_needed(
            documents.filter(f"feed IN ({quote_literals(feeds)})"), *DOCUMENT_KEY
        )
        parsed = filtered.selectExpr(*columns, f"{js.parse('payload')} AS node")
        error_expr = f"IF({js.is_object('node', js.ROOT)}, NULL, 'the payload is no JSON object') AS problem"
        node_expr = f"IF({js.is_object('node', js.ROOT)}, node, NULL) AS node"
        return cls(parsed.selectExpr(*columns, error_expr, node_expr), columns, js.ROOT)

    def each(self, key: str) -> "Walk":
        """Explode the array under ``key`` into one row per element.

        A missing key or an empty array produces no rows. Any non-array value produces one invalid entry, which
        has a null node and remains a single entry through later steps.
        """
        path = f"{self.root}.{key}"
        index = next(name for name in POSITION_COLUMNS if name not in self.columns)
        is_missing = f"node IS NOT NULL AND {js.get('node', path)} IS NULL"
        elements = f"coalesce({js.get('node', path, 'array<variant>')}, IF({is_missing}, NULL, array(NULL::variant)))"
        exploded = self.rows.selectExpr(
            *self.columns, "problem", f"posexplode({elements}) AS ({index}, element)"
        )
        error_expr = f"coalesce(problem, IF(element IS NULL, '{key} is no list', NULL)) AS problem"
        return Walk(
            exploded.selectExpr(*self.columns, index, error_expr, "element AS node"),
            (*self.columns, index),
        )

    def members(self, key: str | None, names: Sequence[str], into: str) -> "Walk":
        """Unpivot the named members of the object under ``key``, or of the current node, including missing members.

        The member name is stored in the column ``into``. The resulting rows still belong to a single entry.
        """
        path = f"{self.root}.{key}" if key else self.root
        structs = ", ".join(
            f"named_struct('name', '{name}', 'node', {js.get('node', f'{path}.{name}')})"
            for name in names
        )
        unpivoted = self.rows.selectExpr(
            *self.columns, "problem", f"inline(array({structs})) AS ({into}, member)"
        )
        return Walk(
            unpivoted.withColumnRenamed("member", "node"), (*self.columns, into)
        )

    def read(self, **fields: Field) -> "Walk":
        """Extract fields of the current node into columns. Validation errors propagate to all nested entries."""
        paths = {
            name: f"{self.root}.{field.path}" if field.path else self.root
            for name, field in fields.items()
        }
        string_exprs = [
            f"{js.get('node', path, 'string')} AS found_{name}"
            for name, path in paths.items()
        ]
        value_exprs = [
            f"{field.convert(f'found_{name}', js.get('node', paths[name]))} AS {name}"
            for name, field in fields.items()
        ]
        error_exprs = [
            f"""CASE WHEN {name} IS NOT NULL THEN NULL
                WHEN try_cast(found_{name} AS STRING) IS NOT NULL THEN '{name} is unreadable'
                WHEN {field.required} THEN '{name} is missing' END"""
            for name, field in fields.items()
        ]
        # Use a generator (inline) so that the values are evaluated once here rather than for every nested entry.
        rows = (
            self.rows.selectExpr("*", *string_exprs)
            .selectExpr("*", f"inline(array(struct({', '.join(value_exprs)})))")
            .selectExpr(
                *self.columns,
                *fields,
                f"coalesce(problem, {', '.join(error_exprs)}) AS problem",
                "node",
            )
        )
        return replace(self, rows=rows, columns=(*self.columns, *fields))

    def entries(self, **derived: str) -> DataFrame:
        """Finish the traversal and return its entries, adding derived columns given as SQL expressions."""
        default_positions = [
            f"-1 AS {name}" for name in POSITION_COLUMNS if name not in self.columns
        ]
        derived_exprs = [
            f"{expression} AS {name}" for name, expression in derived.items()
        ]
        return self.rows.selectExpr(
            *self.columns, *default_positions, *derived_exprs, "problem"
        )
