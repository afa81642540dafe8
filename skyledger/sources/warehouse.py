"""The warehouse directory, containing the landing area, raw table, dimensions, facts, ledgers and reports."""

from pyspark.sql import SparkSession

from skyledger.runtime import new_temp_path
from skyledger.sources.filesystem import SharedPath
from skyledger.sources.table import Table, TableSpec


class Warehouse:
    """A collection of tables, accessed by spec as ``warehouse[SPEC]``. Tables are created on first write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | SharedPath,
        landing_root: str | SharedPath | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.landing_root = (
            SharedPath(spark, landing_root) if landing_root else self.root / "landing"
        )
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the session's shared directory."""
        return cls(spark, new_temp_path(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, self.root, spec)
        return self._tables[spec]
