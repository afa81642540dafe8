"""Heat alerts and dew points from a stream of measurement updates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.analytics.heat import heat_alerts, filter_dew_point_inputs
from skyledger.functions.clock import HOUR, floor_time, span
from skyledger.functions.weather import dew_point, is_usable_reading
from skyledger.operators.series import STATION_KEY
from skyledger.plans.updates import HAS_READING
from skyledger.runtime import checkpoint
from skyledger.sources.table import TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batches import for_each_batch
from skyledger.streaming.episodes import revise_episodes

_OBSERVATION_KEY = [*STATION_KEY, "observed_at"]
_OBSERVATION_KEY_SCHEMA = "network_id bigint NOT NULL, station_id string NOT NULL, observed_at timestamp_ntz NOT NULL"

# latest_source is set to the value itself, so upserts keep the maximum for each station and timestamp.
HIGHEST_TEMPERATURES = TableSpec(
    "highest_temperatures",
    f"{_OBSERVATION_KEY_SCHEMA}, value double NOT NULL, latest_source double",
    key=tuple(_OBSERVATION_KEY),
    dated_by="observed_at",
)
HEAT_ALERTS = TableSpec(
    "heat_alerts",
    """network_id bigint NOT NULL, station_id string NOT NULL, raised_at timestamp_ntz NOT NULL,
    cleared_at timestamp_ntz, readings bigint NOT NULL, peak_temperature double NOT NULL""",
    key=(*STATION_KEY, "raised_at"),
    dated_by="raised_at",
)
AIR_UPDATES = TableSpec(
    "air_updates",
    f"""update_id bigint NOT NULL, {_OBSERVATION_KEY_SCHEMA}, parameter string NOT NULL, value double NOT NULL,
    received_at timestamp_ntz NOT NULL""",
    key=("update_id",),
    dated_by="observed_at",
)
DEW_POINTS = TableSpec(
    "dew_points",
    f"""temperature_update_id bigint NOT NULL, humidity_update_id bigint NOT NULL, {_OBSERVATION_KEY_SCHEMA},
    temperature double NOT NULL, humidity double NOT NULL, dew_point double""",
    key=("temperature_update_id", "humidity_update_id"),
    dated_by="observed_at",
)


def track_heat_alerts(
    warehouse: Warehouse,
    updates: DataFrame,
    raise_from: float = 33,
    clear_below: float = 31,
) -> DataStreamWriter:
    """Maintain heat alerts per station. A late reading can raise an alert earlier, split it or clear it sooner."""
    temperatures_df = updates.filter(is_usable_reading("temperature")).filter(
        HAS_READING
    )

    def process_batch(batch_df: DataFrame) -> None:
        max_temperatures_df = batch_df.groupBy(*_OBSERVATION_KEY).agg(
            F.expr("max(value) AS value"), F.expr("max(value) AS latest_source")
        )
        warehouse[HIGHEST_TEMPERATURES].upsert(max_temperatures_df)
        revise_episodes(
            episodes=warehouse[HEAT_ALERTS],
            end="cleared_at",
            readings=warehouse[HIGHEST_TEMPERATURES],
            arrived=batch_df,
            find=lambda readings: heat_alerts(readings, raise_from, clear_below),
        )

    return for_each_batch(
        warehouse, "track_heat_alerts", temperatures_df, process_batch
    )


def emit_dew_points(
    warehouse: Warehouse, updates: DataFrame, max_delay: timedelta = HOUR
) -> DataStreamWriter:
    """Append a dew point exactly once for each matching pair of temperature and humidity updates.

    Updates match if they have the same station and observation time and were received at most ``max_delay`` apart.
    """
    air_updates_df = filter_dew_point_inputs(updates).filter(HAS_READING)

    def process_batch(batch_df: DataFrame) -> None:
        days = warehouse[AIR_UPDATES].insert_new(batch_df)
        affected_df = (
            warehouse[AIR_UPDATES]
            .read(days)
            .join(
                batch_df.select(*_OBSERVATION_KEY).distinct(),
                _OBSERVATION_KEY,
                "left_semi",
            )
        )
        warehouse[DEW_POINTS].insert_new(
            checkpoint(_join_air_updates(affected_df, max_delay))
        )

    return for_each_batch(warehouse, "emit_dew_points", air_updates_df, process_batch)


def _join_air_updates(updates: DataFrame, max_delay: timedelta) -> DataFrame:
    """Join temperature and humidity updates, binning by arrival time to avoid comparing every pair of corrections."""
    binned_df = updates.withColumn("slot", floor_time("received_at", max_delay))

    def select_parameter(name: str) -> DataFrame:
        columns = [
            f"update_id AS {name}_update_id",
            f"value AS {name}",
            f"received_at AS {name}_at",
        ]
        return binned_df.filter(f"parameter = '{name}'").selectExpr(
            *_OBSERVATION_KEY, "slot", *columns
        )

    time_bin, delay = F.col("slot"), span(max_delay)
    return (
        select_parameter("temperature")
        .join(
            select_parameter("humidity").withColumn(
                "slot", F.explode(F.array(time_bin - delay, time_bin, time_bin + delay))
            ),
            [*_OBSERVATION_KEY, "slot"],
        )
        .filter(F.expr("abs(temperature_at - humidity_at)") <= delay)
        .withColumn("dew_point", dew_point("temperature", "humidity"))
    )
