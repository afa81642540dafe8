"""Upserts to a relational database over JDBC.

Executors write the rows to a staging table, and the database merges them into the target one batch at a time. The
statements use standard SQL supported by Derby and PostgreSQL 15+.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from skyledger.functions.weather import finite_or_null
from skyledger.runtime import checkpoint, is_local_mode, new_temp_path

_SETTINGS = "spark.skyledger.database"
_BATCH, _COPY = '"batch_no"', '"copy_no"'
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. Writes use about ``batch_size`` rows per transaction and up to ``connections`` connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 5_000
    connections: int = 4

    @classmethod
    def from_settings(
        cls, spark: SparkSession, or_embedded: bool = False
    ) -> "Database":
        """The database that ``spark.skyledger.database.url`` names.

        ``user``, ``password``, ``batchSize`` and ``connections`` are read beside it. With ``or_embedded`` and no URL, a
        session on one machine gets a new Derby database inside its own JVM, which no other process can see.
        """

        def get_setting(name: str, default=None):
            return spark.conf.get(f"{_SETTINGS}.{name}", None) or default

        url = get_setting("url") or (or_embedded and _embedded_database_url(spark))
        if not url:
            raise RuntimeError(
                f"Set {_SETTINGS}.url to a database that all executors can reach."
            )
        return cls(
            url=url,
            properties={
                name: get_setting(name)
                for name in ("user", "password")
                if get_setting(name)
            },
            batch_size=int(get_setting("batchSize", cls.batch_size)),
            connections=int(get_setting("connections", cls.connections)),
        )

    def publish(self, df: DataFrame, table: str, key: Sequence[str]) -> None:
        """Upsert rows by key, creating the table if it does not exist.

        Each batch is applied atomically by a single MERGE, and publishing is idempotent.
        NaN and infinite values are written as null because standard SQL cannot represent them.
        """
        double_cols = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, DoubleType)
        ]
        df = checkpoint(
            df.withColumns({name: finite_or_null(name) for name in double_cols})
        )
        num_batches = math.ceil(df.count() / self.batch_size)
        column_defs = ", ".join(self._definition(column, key) for column in df.schema)
        with _Connection(df.sparkSession, self) as conn:
            if not conn.has_table(table):
                conn.execute(
                    f"CREATE TABLE {_quote_identifier(table)} ({column_defs}, UNIQUE ({_quote_identifiers(key)}))"
                )
            if not num_batches:
                return
            staging_table = conn.work_table(
                f"{column_defs}, {_BATCH} BIGINT, {_COPY} BIGINT GENERATED ALWAYS AS IDENTITY"
            )
            batched_df = _require_utc(df).withColumn(
                "batch_no", F.pmod(F.xxhash64(*key), F.lit(num_batches))
            )
            writer = batched_df.write.options(
                batchsize=self.batch_size, numPartitions=self.connections
            )
            writer.jdbc(self.url, staging_table, "append", dict(self.properties))
            conn.execute(
                f"CREATE INDEX {_new_staging_name()} ON {staging_table} ({_BATCH}, {_quote_identifiers(key)}, {_COPY})"
            )
            batch_table = conn.work_table(column_defs)
            for batch_no in range(num_batches):
                conn.execute(
                    f"INSERT INTO {batch_table} {_select_batch_sql(staging_table, df.columns, key, batch_no)}"
                )
                conn.execute(
                    _merge(_quote_identifier(table), batch_table, df.columns, key)
                )
                conn.execute(f"TRUNCATE TABLE {batch_table}")

    def read(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer or time column ``split_by``."""
        reader = spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ="true", **self.properties
        )
        column = _quote_identifier(split_by)
        bounds_query = f'(SELECT MIN({column}) AS "low", MAX({column}) AS "high" FROM {_quote_identifier(table)}) extremes'
        lower_bound, upper_bound = reader.load(dbtable=bounds_query).first()
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.connections,
            )
        return _require_utc(
            reader.load(dbtable=_quote_identifier(table), fetchsize=self.batch_size)
        )

    def _definition(self, column: StructField, key: Sequence[str]) -> str:
        spark_type = column.dataType.simpleString()
        if spark_type != "string":
            sql_type = _SQL_TYPES[spark_type]
        elif column.name in key:
            sql_type = "VARCHAR(1000)"
        else:
            sql_type = "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"
        return f"{_quote_identifier(column.name)} {sql_type}{' NOT NULL' if column.name in key else ''}"


class _Connection(ExitStack):
    """A driver-side JDBC connection that runs statements in autocommit mode. It does not transfer row data."""

    def __init__(self, spark: SparkSession, database: Database):
        super().__init__()
        properties = spark._jvm.java.util.Properties()
        for name, value in database.properties.items():
            properties.setProperty(name, value)
        self._jdbc = spark._jvm.java.sql.DriverManager.getConnection(
            database.url, properties
        )
        self.callback(self._jdbc.close)

    def execute(self, sql: str) -> None:
        with closing(self._jdbc.createStatement()) as statement:
            statement.executeUpdate(sql)

    def has_table(self, table: str) -> bool:
        metadata = self._jdbc.getMetaData()
        with closing(
            metadata.getTables(None, self._jdbc.getSchema(), table, None)
        ) as result_set:
            return any(
                result_set.getString("TABLE_NAME") == table
                for _ in iter(result_set.next, False)
            )

    def work_table(self, column_defs: str) -> str:
        """Create a table that is dropped when the connection closes, and return its quoted name."""
        name = _new_staging_name()
        self.execute(f"CREATE TABLE {name} ({column_defs})")
        self.callback(self.execute, f"DROP TABLE {name}")
        return name


def _require_utc(df: DataFrame) -> DataFrame:
    """Fail any task whose JVM time zone is not UTC, since JDBC would shift local timestamps."""
    jvm_timezone = F.java_method(F.lit("java.time.ZoneId"), F.lit("systemDefault"))
    error_message = F.lit(
        "JDBC would shift the times. Start every JVM with -Duser.timezone=UTC."
    )
    return df.filter(
        F.assert_true(
            jvm_timezone.rlike("^(Etc/)?(UTC|GMT|Z)$"), error_message
        ).isNull()
    )


def _embedded_database_url(spark: SparkSession) -> str | None:
    db_dir = new_temp_path(spark, "database")
    if not is_local_mode(spark) or not db_dir.uri.startswith("file:"):
        return None
    log_file = db_dir / "derby.log"
    log_file.write_text("")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", log_file.uri.removeprefix("file:")
    )
    return f"jdbc:derby:{db_dir.uri.removeprefix('file:')}/data;create=true"


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _quote_identifiers(identifiers: Sequence[str], prefix: str = "") -> str:
    return ", ".join(
        prefix + _quote_identifier(identifier) for identifier in identifiers
    )


def _join_condition(identifiers: Sequence[str], left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{_quote_identifier(identifier)} = {right}.{_quote_identifier(identifier)}"
        for identifier in identifiers
    )


def _new_staging_name() -> str:
    return _quote_identifier(f"staging_{uuid.uuid4().hex}")


def _select_batch_sql(
    staging_table: str, columns: Sequence[str], key: Sequence[str], batch_no: int
) -> str:
    """Build a query for a batch's deduplicated rows. A task retried after committing stages its rows twice."""
    key_match = _join_condition(["batch_no", *key], "earlier", "staged")
    return f"""SELECT {_quote_identifiers(columns)} FROM {staging_table} staged WHERE {_BATCH} = {batch_no} AND NOT EXISTS (
        SELECT 1 FROM {staging_table} earlier WHERE {key_match} AND earlier.{_COPY} < staged.{_COPY})"""


def _merge(target: str, source: str, columns: Sequence[str], key: Sequence[str]) -> str:
    assignments = ", ".join(
        f"{_quote_identifier(column)} = staged.{_quote_identifier(column)}"
        for column in columns
        if column not in key
    )
    return f"""MERGE INTO {target} stored USING {source} staged ON {_join_condition(key, "stored", "staged")}
        WHEN MATCHED THEN UPDATE SET {assignments}
        WHEN NOT MATCHED THEN INSERT ({_quote_identifiers(columns)}) VALUES ({_quote_identifiers(columns, "staged.")})"""
