"""Anomaly detection that scores readings against their sensor's baseline, adjusted for neighbouring sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.functions.clock import HOUR, floor_time
from skyledger.functions.sql import over, quote_literals
from skyledger.functions.weather import VALID_RANGES, in_range
from skyledger.operators.merge import union_all
from skyledger.operators.series import SENSOR_KEY, STATION_KEY
from skyledger.operators.spatial import select_valid_locations
from skyledger.runtime import (
    materialize_lookup,
    parquet_checkpoint,
    rows_per_task,
    task_count_for_rows,
)

# Maps each parameter to its covariate at the same station. Unlisted parameters are regressed on neighbours only.
COMPANION_PARAMETERS = {
    "temperature": "humidity",
    "humidity": "temperature",
    "rainfall": "humidity",
    "wind-speed": "temperature",
    "pm25": "psi_24h",
    "psi_24h": "pm25",
}
# Lower bound on a sensor's spread, in its own unit, so that a constant series has finite scores.
_MIN_SPREAD = 0.05
# Lower bound on the -log10 probability of each repeat, so that a permanently stuck sensor is still detected.
_MIN_RARITY = 0.25
# Drift is averaged over at least this many hours, so that one anomalous hour after an outage is not flagged as drift.
_MIN_DRIFT_HOURS = 12
# Cap on the score one hour contributes to volatility, so that a single spike does not inflate the surrounding hours.
_MAX_VOLATILITY = 4
# A reading is flagged for drift or volatility only if its own score reaches this magnitude.
_SIGNIFICANT_SCORE = 2
# Rain at a gauge is isolated if at most this fraction of the network's other gauges report rain.
_ISOLATED_RAIN_SHARE = 0.25
# The standard deviation of a normal distribution in units of its median absolute deviation.
_MAD_TO_SIGMA = 1.4826
# A station with more than this fraction of a task's rows is a hot key: its readings are never shuffled to one task.
_BUSY_SHARE = 0.1
_SENSOR_HOUR_KEY = [*SENSOR_KEY, "hour_start"]
# Window over all of a sensor's hourly rows. Partition size is bounded by the time range of the data.
_SENSOR_WINDOW = over(*SENSOR_KEY)
_IS_ANGLE = "parameter = 'wind-direction'"
_IS_RAIN = "parameter = 'rainfall'"
_IS_POLLUTANT = f"parameter NOT IN ({quote_literals(VALID_RANGES)})"
# Haze has a multiplicative effect, so pollutants use a log scale on which differences approximate percentages.
_SCALED_VALUE = f"IF({_IS_POLLUTANT}, 100 * log1p(value), value)"


def _mean(value: str, window: str = "") -> str:
    """Return SQL for the arithmetic mean, or the circular mean for angles."""
    mean_sin, mean_cos = (
        f"avg(IF({_IS_ANGLE}, {func}(radians({value})), NULL)) {window}"
        for func in ("sin", "cos")
    )
    return f"coalesce(degrees(atan2({mean_sin}, {mean_cos})), avg({value}) {window})"


def _difference(a: str, b: str) -> str:
    """Return SQL for ``a - b``, or the shortest signed angular difference for angles."""
    return f"IF({_IS_ANGLE}, pmod({a} - ({b}) + 180, 360) - 180, {a} - ({b}))"


def _aggregate_hourly(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by sensor and hour. ``level`` is the mean, and ``sole_value`` is set if all readings are equal."""
    # Also compute the variance of angles rotated by 180 degrees, so that wraparound at north does not inflate it.
    variance = f"least(var_pop(scaled), var_pop(IF({_IS_ANGLE}, pmod(value + 180, 360), NULL)))"
    return (
        readings.selectExpr("*", f"{_SCALED_VALUE} AS scaled")
        .groupBy(*_SENSOR_HOUR_KEY)
        .agg(
            F.expr(f"{_mean('scaled')} AS level"),
            F.expr(f"{variance} AS variance_in_hour"),
            F.expr("count(value) AS readings"),
            F.expr("IF(min(value) = max(value), min(value), NULL) AS sole_value"),
            *extra_aggs,
        )
    )


def _with_baseline_deviations(hours: DataFrame) -> DataFrame:
    """Add ``usual``, the sensor's hour-of-day baseline, and ``departure``, the level's deviation from it."""
    baseline = _mean("level", over(*SENSOR_KEY, "hour(hour_start)"))
    return hours.selectExpr("*", f"{baseline} AS usual").selectExpr(
        "*", f"{_difference('level', 'usual')} AS departure"
    )


def _build_neighbourhoods(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return each located station's ``own_block`` (occupied grid cells around it) and the ``blocks`` covering its cell.

    Stations with the same surrounding cells share a block, which bounds the blocks per cell at any station density.
    """
    sites = (
        select_valid_locations(stations, "station_id")
        .groupBy(*STATION_KEY)
        .agg(F.min("site").alias("site"))
    )
    station_cells = sites.select(
        *STATION_KEY, F.xxhash64(geo.grid_cell("site", f"{radius_km}D")).alias("cell")
    )
    neighbour_cells = (
        sites.select(
            *STATION_KEY,
            F.explode(geo.neighbouring_grid_cells("site", f"{radius_km}D")).alias(
                "cell"
            ),
        )
        .withColumn("cell", F.xxhash64("cell"))
        .join(station_cells, ["network_id", "cell"], "left_semi")
        .groupBy(*STATION_KEY)
        .agg(F.expr("sort_array(collect_set(cell)) AS cells"))
    )
    return (
        neighbour_cells.selectExpr(
            "network_id", "xxhash64(cells) AS block", "explode(cells) AS cell"
        )
        .distinct()
        .join(station_cells, ["network_id", "cell"])
        .groupBy(*STATION_KEY)
        .agg(F.collect_list("block").alias("blocks"))
        .join(
            neighbour_cells.selectExpr(*STATION_KEY, "xxhash64(cells) AS own_block"),
            STATION_KEY,
        )
    )


def _compute_neighbour_deviations(
    deviations: DataFrame, stations: DataFrame, n_tasks: int, radius_km: float = 10
) -> DataFrame:
    """Compute ``nearby`` per sensor and hour: its neighbours' mean deviation, falling back to the rest of the network.

    Each sensor contributes to the totals of every block that contains it and reads those of its own block, so the cost
    is linear and needs one shuffle. ``lone_rain`` flags a gauge that reports rain while most of its network does not.
    """
    day_key = ["network_id", "parameter", "day"]
    network_window = over(*day_key, "hour_start")
    block_window = over(*day_key, "hour_start", "block")
    block_mean = f"IF(block IS NULL, NULL, try_divide(sum(departure) {block_window} - departure, count(*) {block_window} - 1))"
    neighbour_mean = f"coalesce(around, try_divide(sum(departure) {network_window} - departure, count(*) {network_window} - 1), 0D)"
    wet_fraction = (
        f"try_divide(count_if(wet) {network_window} - 1, count(*) {network_window} - 1)"
    )
    return (
        deviations.selectExpr(
            *_SENSOR_HOUR_KEY,
            "departure",
            f"{_IS_RAIN} AND level > 0 AS wet",
            "date(hour_start) AS day",
        )
        .join(
            materialize_lookup(_build_neighbourhoods(stations, radius_km)),
            STATION_KEY,
            "left",
        )
        .repartition(n_tasks, *day_key)
        .selectExpr("* EXCEPT (blocks)", "explode_outer(blocks) AS block")
        .selectExpr("*", f"{block_mean} AS around")
        .filter("block <=> own_block")
        .selectExpr(
            *_SENSOR_HOUR_KEY,
            f"{neighbour_mean} AS nearby",
            f"wet AND {wet_fraction} <= {_ISOLATED_RAIN_SHARE}D AS lone_rain",
        )
    )


def _with_companion_deviation(deviations: DataFrame) -> DataFrame:
    """Add ``companion``: the deviation of the station's companion sensor from its own neighbours in the same hour."""
    branches = " ".join(
        f"WHEN '{parameter}' THEN max(IF(parameter = '{companion}', departure - nearby, NULL)) {over(*STATION_KEY, 'hour_start')}"
        for parameter, companion in COMPANION_PARAMETERS.items()
    )
    return deviations.selectExpr(
        "*", f"coalesce(CASE parameter {branches} END, 0D) AS companion"
    )


def _with_residual(deviations: DataFrame) -> DataFrame:
    """Add the median-centred ``residual`` of a per-sensor ridge regression on ``nearby`` and ``companion``."""
    sums = [
        f"sum(nearby * nearby) {_SENSOR_WINDOW} + 1 AS nn",
        f"sum(companion * companion) {_SENSOR_WINDOW} + 1 AS cc",
        f"sum(nearby * companion) {_SENSOR_WINDOW} AS nc",
        f"sum(nearby * departure) {_SENSOR_WINDOW} AS nd",
        f"sum(companion * departure) {_SENSOR_WINDOW} AS cd",
    ]
    # Solve the two normal equations with Cramer's rule.
    fitted = "((cc * nd - nc * cd) * nearby + (nn * cd - nc * nd) * companion) / (nn * cc - nc * nc)"
    return (
        deviations.selectExpr("*", *sums)
        .selectExpr(
            *deviations.columns, f"{_difference('departure', fitted)} AS unexplained"
        )
        .selectExpr(
            *deviations.columns,
            f"unexplained - median(unexplained) {_SENSOR_WINDOW} AS residual",
        )
    )


def _with_flat_runs(hours: DataFrame) -> DataFrame:
    """Add ``flat_runs``: the ``value`` and ``score`` of the constant runs in the previous, current and next hour.

    The score is the run's -log10 probability, given how often the sensor repeats a value from one hour to the next.
    Adjacent hours are included because a run starts and ends within them. Zero rainfall does not count as stuck.
    """
    time_window = over(*SENSOR_KEY, order="hour_start")
    run_window = over(*SENSOR_KEY, "run")
    is_repeat = f"sole_value = lag(sole_value) {time_window} AND NOT ({_IS_RAIN} AND sole_value = 0)"
    rarity = f"-log10((count_if(holds) {_SENSOR_WINDOW} + 1) / (count(*) {_SENSOR_WINDOW} + 2))"
    score = f"IF(count(*) {run_window} > 1, (sum(readings) {run_window} - 1) * greatest({rarity}, {_MIN_RARITY}D), 0D)"
    return (
        hours.selectExpr("*", f"({is_repeat}) IS TRUE AS holds")
        .selectExpr("*", f"count_if(NOT holds) {time_window} AS run")
        .selectExpr("*", f"struct(sole_value AS value, {score} AS score) AS flat")
        .selectExpr(
            *hours.columns,
            f"array(lag(flat) {time_window}, flat, lead(flat) {time_window}) AS flat_runs",
        )
    )


def _centred_window(hours: int) -> str:
    interval = f"INTERVAL {hours} HOURS"
    return over(
        *SENSOR_KEY,
        order="hour_start",
        frame=f"RANGE BETWEEN {interval} PRECEDING AND {interval} FOLLOWING",
    )


def _compute_expected_levels(hours: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute the ``expected`` level, its typical ``spread`` and persistent fault indicators per sensor and hour.

    The spread is median-based, so it is robust to faults. Most hours are dry, so rainfall uses the root mean square
    (RMS) of readings in wet hours instead. Drift is the standardized mean residual over the last 24 hours. Volatility
    (``unrest_score``) is the RMS of the scores within two hours, and isolated rain is counted within five hours.
    """
    trailing_24h = over(
        *SENSOR_KEY,
        order="hour_start",
        frame="RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW",
    )
    squared_score = f"least((residual * residual + variance_in_hour) / (spread * spread), {_MAX_VOLATILITY**2})"
    rain_rms = f"sqrt(avg(IF({_IS_RAIN} AND level > 0, level * level + variance_in_hour, NULL)) {_SENSOR_WINDOW})"
    sigma = f"greatest({_MAD_TO_SIGMA}D * median(abs(residual)) {_SENSOR_WINDOW}, {rain_rms}, {_MIN_SPREAD}D)"
    return (
        _with_flat_runs(
            _with_residual(_with_companion_deviation(_with_baseline_deviations(hours)))
        )
        .selectExpr(
            "*", f"{sigma} AS sigma", "usual + departure - residual AS expected"
        )
        .selectExpr(
            "*",
            f"sqrt(sigma * sigma + median(variance_in_hour) {_SENSOR_WINDOW}) AS spread",
        )
        .selectExpr(
            *SENSOR_KEY,
            "hour_start",
            f"IF({_IS_ANGLE}, pmod(expected, 360), expected) AS expected",
            "spread",
            f"sum(residual) {trailing_24h} / greatest(count(*) {trailing_24h}, {_MIN_DRIFT_HOURS}) / sigma AS drift_score",
            f"sqrt(sum({squared_score}) {_centred_window(2)} / greatest(count(*) {_centred_window(2)}, 3)) AS unrest_score",
            f"count_if(lone_rain) {_centred_window(5)} AS lone_rain_hours",
            "flat_runs",
            *passthrough_columns,
        )
    )


def _with_expected_levels(
    measurements: DataFrame, stations: DataFrame, id_column: str, only: str
) -> DataFrame:
    """Return the in-range readings that match the predicate ``only``, each with the expected level for its hour.

    To avoid shuffling wide hourly rows, the neighbour step takes only deviations and returns only their mean. That
    result is co-partitioned with each station's readings, so one task models and scores them. To avoid skew, hot
    stations are modelled from hourly aggregates instead, and their readings are joined back by sensor and hour.
    """
    spark = measurements.sparkSession
    n_tasks = task_count_for_rows(spark, measurements.count())
    row_counts = measurements.groupBy(*STATION_KEY).count()
    hot_keys = materialize_lookup(
        row_counts.filter(F.col("count") > _BUSY_SHARE * rows_per_task(spark)).select(
            *STATION_KEY
        )
    )
    reading_columns = [id_column, "observed_at", "value"]
    readings = measurements.filter(in_range()).withColumn(
        "hour_start", floor_time("observed_at", HOUR)
    )
    regular_readings, hot_readings = (
        readings.join(hot_keys, STATION_KEY, how) for how in ("left_anti", "left_semi")
    )

    hot_hourly = parquet_checkpoint(_aggregate_hourly(hot_readings))
    deviations = union_all(
        map(
            _with_baseline_deviations,
            [
                _aggregate_hourly(regular_readings.repartition(n_tasks, *STATION_KEY)),
                hot_hourly,
            ],
        )
    )
    neighbours = parquet_checkpoint(
        _compute_neighbour_deviations(deviations, stations, n_tasks)
    )

    # Null the timestamp of training-only readings so that they feed the hourly aggregates but are not scored.
    masked = regular_readings.withColumn(
        "observed_at", F.expr(f"IF({only}, observed_at, NULL)")
    )
    combined = union_all(
        [
            masked.select(*_SENSOR_HOUR_KEY, *reading_columns),
            neighbours.join(hot_keys, STATION_KEY, "left_anti"),
        ]
    )
    regular_hourly = _aggregate_hourly(
        combined.dropna(subset=SENSOR_KEY).repartition(n_tasks, *STATION_KEY),
        F.expr("max(nearby) AS nearby"),
        F.expr("max(lone_rain) AS lone_rain"),
        F.collect_list(
            F.when(F.col("observed_at").isNotNull(), F.struct(*reading_columns))
        ).alias("held"),
    )
    return union_all(
        [
            _compute_expected_levels(regular_hourly, "held").selectExpr(
                "* EXCEPT (held)", "inline(held)"
            ),
            _compute_expected_levels(
                hot_hourly.join(
                    neighbours.join(hot_keys, STATION_KEY, "left_semi"),
                    _SENSOR_HOUR_KEY,
                )
            ).join(
                hot_readings.filter(only).select(*_SENSOR_HOUR_KEY, *reading_columns),
                _SENSOR_HOUR_KEY,
            ),
        ]
    )


def score_readings(
    measurements: DataFrame,
    stations: DataFrame,
    outlier_threshold: float = 5,
    drift_threshold: float = 2.5,
    stuck_threshold: float = 6,
    volatility_threshold: float = 3,
    min_isolated_rain_hours: int = 4,
    id_column: str = "measurement_id",
    only: str = "true",
) -> DataFrame:
    """Return in-range readings with their anomaly scores and a ``finding``. ``score`` and ``drift_score`` are signed.

    The model is fitted on all in-range readings, but scores just those that match the SQL predicate ``only``.
    The finding is the first that applies:

    - ``stuck``: the sensor has repeated this value for an improbably long time.
    - ``phantom_rain``: the gauge reports rain over several hours in which few other gauges do.
    - ``drift``: the sensor is biased over the last day, and this reading deviates in the same direction.
    - ``unrest``: the sensor is offset or noisy in the surrounding hours, and this reading also deviates.
    - ``outlier``: this individual reading is far from its expected value.
    - ``normal``.
    """
    stuck_score = (
        "coalesce(array_max(filter(flat_runs, run -> run.value = value).score), 0D)"
    )
    finding = f"""CASE
        WHEN stuck_score >= {stuck_threshold} THEN 'stuck'
        WHEN lone_rain_hours >= {min_isolated_rain_hours} AND value > 0 THEN 'phantom_rain'
        WHEN abs(drift_score) >= {drift_threshold} AND score * sign(drift_score) >= {_SIGNIFICANT_SCORE} THEN 'drift'
        WHEN unrest_score >= {volatility_threshold} AND abs(score) >= {_SIGNIFICANT_SCORE} THEN 'unrest'
        WHEN abs(score) >= {outlier_threshold} THEN 'outlier'
        ELSE 'normal' END AS finding"""
    score_columns = (
        "score",
        "drift_score",
        "stuck_score",
        "unrest_score",
        "lone_rain_hours",
    )
    return (
        _with_expected_levels(measurements, stations, id_column, only)
        .selectExpr(
            "*",
            f"{_difference(_SCALED_VALUE, 'expected')} / spread AS score",
            f"{stuck_score} AS stuck_score",
        )
        .withColumn(
            "expected", F.expr(f"IF({_IS_POLLUTANT}, expm1(expected / 100), expected)")
        )
        .selectExpr(
            id_column,
            *SENSOR_KEY,
            "observed_at",
            "value",
            "expected",
            *score_columns,
            finding,
        )
    )


def screen_readings(
    provisional: DataFrame, history: DataFrame, stations: DataFrame
) -> DataFrame:
    """Score provisional readings against a per-sensor model fitted on those readings and the stored ``history``.

    Readings outside the valid range get null scores and the finding ``out_of_range``.
    """
    readings = union_all([provisional, history])
    scored = score_readings(
        readings, stations, id_column="reading_id", only="reading_id IS NOT NULL"
    )
    out_of_range = (
        provisional.filter(~in_range())
        .drop("units")
        .withColumn("finding", F.lit("out_of_range"))
    )
    return union_all([scored, out_of_range])


def with_spot_checks(readings: DataFrame, checks: DataFrame) -> DataFrame:
    """Add ``check_failed``: whether a reading differs from its reference instrument by more than ``allowed_error``.

    The flag is null if there is no matching check or the reference value is out of range.
    """
    join_key = [*SENSOR_KEY, "observed_at"]
    valid_checks = (
        checks.withColumn("value", F.col("reference_value"))
        .filter(in_range())
        .drop("value")
    )
    check_failed = f"abs({_difference('value', 'reference_value')}) > allowed_error AS check_failed"
    return readings.join(valid_checks, join_key, "left").selectExpr(
        *readings.columns, check_failed
    )
