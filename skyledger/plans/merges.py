"""Merge documents into the dimension and fact tables. Shared by the batch transform and the streaming job."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.operators import facts
from skyledger.operators.dimensions import DIMENSION_BUILDERS
from skyledger.operators.entries import POSITION_COLUMNS
from skyledger.operators.facts import ALL_TARGETS, NETWORK_DAY, FactTarget
from skyledger.operators.merge import union_all
from skyledger.runtime import Stage, broadcast_if_small, run_concurrently, scratch
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FactBatch:
    """A batch of flattened documents, with ``entries`` per target and the invalid entries in ``rejects``.

    An invalid entry excludes all entries with the same values in the ``fault_scope`` columns from the fact tables.
    ``barred`` holds those distinct excluded keys.
    """

    entries: dict[FactTarget, DataFrame]
    rejects: DataFrame
    barred: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        stage: Stage,
        fault_scope: list[str],
        targets: Sequence[FactTarget] = ALL_TARGETS,
        strict: bool = False,
    ) -> "FactBatch":
        """Flatten the documents once. With ``strict``, duplicate facts within a document are also invalid."""

        def flatten(target: FactTarget) -> DataFrame:
            entries = target.flatten(documents)
            return stage(
                facts.flag_duplicates(entries, target.table) if strict else entries
            )

        flattened = dict(
            zip(
                targets,
                run_concurrently(
                    documents.sparkSession, *(partial(flatten, t) for t in targets)
                ),
            )
        )
        rejects = stage(
            facts.get_invalid_entries(facts.select_validation_results(flattened))
        )
        excluded_keys = stage(rejects.select(*fault_scope).distinct())
        return cls(
            flattened, rejects, broadcast_if_small(excluded_keys, excluded_keys.count())
        )

    def accepted(self, *specs: TableSpec) -> DataFrame:
        """Return the non-excluded entries for the given fact tables, labelled with their ``target``."""
        labelled = (
            df.withColumn("target", F.lit(target.name))
            for target, df in self.entries.items()
            if target.table in specs
        )
        return union_all(labelled).join(self.barred, self.barred.columns, "left_anti")

    def write(self, warehouse: Warehouse) -> None:
        """Upsert the batch into the fact tables and the rejects table."""

        def upsert(spec: TableSpec) -> None:
            warehouse[spec].upsert_entries(
                facts.select_valid_entries(self.accepted(spec), spec), POSITION_COLUMNS
            )

        run_concurrently(
            warehouse.spark,
            *(
                partial(upsert, spec)
                for spec in dict.fromkeys(target.table for target in self.entries)
            ),
            lambda: warehouse[tables.REJECTED_ENTRIES].upsert(self.rejects),
        )

    def rows_per_day(self) -> DataFrame:
        """Count the distinct accepted measurements and forecasts per network and day."""
        key_cols = dict.fromkeys(
            name for target in self.entries for name in target.table.key
        )
        distinct_facts = (
            self.accepted(*tables.FACTS)
            .select("data_date", "target", *key_cols)
            .distinct()
        )
        is_forecast = F.col("target").isin(
            [t.name for t in self.entries if t.table in tables.FORECAST_FACTS]
        )
        return distinct_facts.groupBy(*NETWORK_DAY).agg(
            F.count_if(~is_forecast).alias("measurement_rows"),
            F.count_if(is_forecast).alias("forecast_rows"),
        )


def merge_facts(
    warehouse: Warehouse, documents: DataFrame, targets: Sequence[FactTarget]
) -> None:
    """Upsert facts for the given targets, bypassing the ledger.

    An invalid entry rejects its network and day for that target only.
    """
    with scratch(warehouse.spark) as stage:
        FactBatch.of(documents, stage, [*NETWORK_DAY, "target"], targets).write(
            warehouse
        )


def merge_dimensions(
    warehouse: Warehouse,
    documents: DataFrame,
    dimensions: Sequence[TableSpec] = tables.DIMENSIONS,
) -> None:
    """Upsert the locations listed in the documents into the dimension tables."""

    def upsert(spec: TableSpec) -> None:
        warehouse[spec].upsert(DIMENSION_BUILDERS[spec](documents))

    run_concurrently(warehouse.spark, *(partial(upsert, spec) for spec in dimensions))
