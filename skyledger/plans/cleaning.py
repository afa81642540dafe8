"""Split measurements into clean and quarantined readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.quality import temperature_spikes
from skyledger.functions.weather import in_range
from skyledger.plans.updates import READING_KEY
from skyledger.runtime import run_concurrently, scratch
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse

_READING_SCHEMA = """measurement_id bigint NOT NULL, network_id bigint NOT NULL, station_id string NOT NULL,
    parameter string NOT NULL, observed_at timestamp_ntz NOT NULL, value double NOT NULL, units string NOT NULL"""
CLEAN_MEASUREMENTS = TableSpec(
    "clean_measurements",
    _READING_SCHEMA,
    key=tuple(READING_KEY),
    dated_by="observed_at",
)
QUARANTINED_MEASUREMENTS = TableSpec(
    "quarantined_measurements",
    f"{_READING_SCHEMA}, reason string NOT NULL",
    key=tuple(READING_KEY),
    dated_by="observed_at",
)


def clean_measurements(warehouse: Warehouse, measurements: DataFrame) -> None:
    """Write out-of-range readings and spikes to the quarantine table, and all other readings to the clean table."""
    within_range = measurements.filter(in_range())
    out_of_range = measurements.filter(~in_range()).withColumn(
        "reason", F.lit("out_of_range")
    )
    with scratch(warehouse.spark) as stage:
        spikes = stage(
            temperature_spikes(measurements).withColumn("reason", F.lit("spike"))
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[CLEAN_MEASUREMENTS].replace_days(
                within_range.join(spikes, "measurement_id", "left_anti")
            ),
            lambda: warehouse[QUARANTINED_MEASUREMENTS].replace_days(
                out_of_range.unionByName(spikes)
            ),
        )
