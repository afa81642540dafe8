"""Helpers for building, reading and comparing small tables."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.snapshot import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a snapshot table name or a DDL string with primitive types."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_snapshot(directory: Path, **rows_by_table: Iterable[tuple]) -> Path:
    """Write all snapshot tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            directory / f"{name}.parquet",
        )
    return directory


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def local_path(location: object) -> Path:
    return Path(str(location).removeprefix("file:"))


def list_data_files(directory: object) -> set[Path]:
    """Return the Parquet files under a directory. Every write produces new file names."""
    return set(local_path(directory).rglob("*.parquet"))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def parse_last_column_as_json(df: DataFrame) -> list[tuple]:
    """Collect the rows and parse the last column as JSON, so that comparisons ignore its formatting."""
    return [(*row[:-1], row[-1] and json.loads(row[-1])) for row in collect_rows(df)]


def _order(row: tuple) -> tuple:
    """Return a sort key with the exact-valued columns first, so that floating-point error cannot misalign rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | dict)
    ]
    return exact_values, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = sorted(collect_rows(actual), key=_order)
    expected = sorted(collect_rows(expected), key=_order)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row and not all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(
                f"Of {len(actual)} rows against {len(expected)}:\n got    {actual_row}\n wanted {expected_row}"
            )
    if len(actual) != len(expected):
        raise AssertionError(f"Got {len(actual)} rows and wanted {len(expected)}")
