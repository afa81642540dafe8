"""Skew-resistant time series operators that never process a whole series in one task.

One sensor may account for a large share of all rows, so a window partitioned by sensor alone would not scale. These
operators split each series into time slices, process each slice, and resolve slice boundaries from a few summary rows
per slice. Slices are narrower where a series is dense, which affects load balancing but never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, floor_time, span
from skyledger.functions.sql import interval, over
from skyledger.runtime import materialize_lookup, task_count_for_rows

STATION_KEY = ["network_id", "station_id"]
SENSOR_KEY = [*STATION_KEY, "parameter"]
NETWORK_HOUR = ["network_id", "hour_start"]

SLICE_SETTING = "spark.skyledger.crowdedRows"
_DEFAULT_SLICE_ROW_THRESHOLD = 1000
_MAX_SLICE_WIDTH = 6 * HOUR
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def with_slices(rows: DataFrame, series: Sequence[str], time: str) -> DataFrame:
    """Add ``slice``, the start of a time bucket holding a small number of the series' rows. No row is duplicated.

    A six-hour bucket is one slice unless it exceeds the row threshold. Above it, the slice count and slice size both
    grow with the square root of the row count, so that each slice and each series' list of slices fits in one task.
    """
    return _assign_slices(rows, series, time)[0]


def _assign_slices(
    rows: DataFrame, series: Sequence[str], time: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sliced rows both as is (for aggregation) and repartitioned into bounded tasks (for sorting)."""
    observation = Observation()
    row_threshold = int(
        rows.sparkSession.conf.get(SLICE_SETTING, str(_DEFAULT_SLICE_ROW_THRESHOLD))
    )
    bucketed = rows.withColumn("slot", floor_time(time, _MAX_SLICE_WIDTH))
    width = f"(max({time}) - min({time})) / ceil(sqrt(10 * count(*) / {row_threshold})) + INTERVAL 1 MICROSECOND"
    skewed_buckets = (
        bucketed.groupBy(*series, "slot")
        .agg(
            F.expr("count(*) AS crowd"),
            F.expr(f"min({time}) AS opening"),
            F.expr(f"{width} AS width"),
        )
        .observe(observation, F.expr("coalesce(sum(crowd), 0) AS rows"))
        .filter(f"crowd > {row_threshold}")
    )
    sliced = bucketed.join(
        materialize_lookup(skewed_buckets), [*series, "slot"], "left"
    ).selectExpr(
        *rows.columns,
        f"coalesce(opening + (({time} - opening) DIV width) * width, slot) AS slice",
    )
    return sliced, sliced.repartition(
        task_count_for_rows(rows.sparkSession, observation.get["rows"]),
        *series,
        "slice",
    )


def _explode_time_buckets(
    rows: DataFrame, start: Column, end: Column, width: timedelta, bucket_col: str
) -> DataFrame:
    """Explode each row into one row per time bucket its interval overlaps, with the bucket start in ``bucket_col``."""
    return (
        rows.withColumn(bucket_col, floor_time(start, width))
        .filter(F.col(bucket_col) <= end)
        .withColumn(
            bucket_col, F.explode(F.sequence(F.col(bucket_col), end, span(width)))
        )
    )


def with_neighbours(
    readings: DataFrame, series: Sequence[str], among: str = "true"
) -> DataFrame:
    """Add the nearest ``earlier`` and ``later`` readings that satisfy ``among``, as ``(at, value)`` structs.

    A reading with the same timestamp may be returned as either neighbour.
    """
    sliced, repartitioned = _assign_slices(readings, series, "observed_at")
    ts = f"IF({among}, observed_at, NULL)"

    def get_boundary_reading(agg: str) -> Column:
        return F.expr(
            f"IF({agg}({ts}) IS NULL, NULL, struct({agg}({ts}) AS at, {agg}_by(value, {ts}) AS value))"
        )

    over_series = "IGNORE NULLS " + over(*series, order="slice")
    slice_neighbours = (
        sliced.groupBy(*series, "slice")
        .agg(
            get_boundary_reading("min").alias("opening"),
            get_boundary_reading("max").alias("closing"),
        )
        .selectExpr(
            *series,
            "slice",
            f"lag(closing) {over_series} AS behind",
            f"lead(opening) {over_series} AS ahead",
        )
    )
    candidate = f"IF({among}, struct(observed_at AS at, value), NULL)"
    over_slice = "IGNORE NULLS " + over(*series, "slice", order="observed_at")
    return repartitioned.join(
        slice_neighbours.hint("shuffle_hash"), [*series, "slice"]
    ).selectExpr(
        *readings.columns,
        f"coalesce(lag({candidate}) {over_slice}, behind) AS earlier",
        f"coalesce(lead({candidate}) {over_slice}, ahead) AS later",
    )


def interval_join(
    periods: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    start: str,
    end: str,
    time: str,
    closed: str = "both",
) -> DataFrame:
    """Range join each period to the events within it, for later aggregation by period.

    The join key is ``on`` plus the clock hour, so an event is only compared with periods that overlap its hour. Each
    hour without events yields a row with null event columns, so no period is dropped. ``closed`` sets which bounds
    are inclusive: ``both``, ``left``, ``right`` or ``neither``.
    """
    start_op = ">=" if closed in ("both", "left") else ">"
    end_op = "<=" if closed in ("both", "right") else "<"
    range_start = F.expr(f"coalesce({start}, TIMESTAMP_NTZ'1970-01-01')")
    range_end = F.when(F.expr(f"{start} <= {end}"), F.col(end)).otherwise(range_start)
    hourly_events = events.withColumn("hour", floor_time(time, HOUR))
    key_conditions = [f"{name} = event_{name}" for name in (*on, "hour")]
    condition = " AND ".join(
        [*key_conditions, f"{time} {start_op} {start}", f"{time} {end_op} {end}"]
    )
    renames = {name: f"event_{name}" for name in (*on, "hour")}
    return (
        _explode_time_buckets(periods, range_start, range_end, HOUR, "hour")
        .join(
            hourly_events.withColumnsRenamed(renames).hint("merge"),
            F.expr(condition),
            "left",
        )
        .drop("hour", *renames.values())
    )


def join_station_days(
    stations: DataFrame, daily_rows: DataFrame, date_col: str
) -> DataFrame:
    """Join each station to all of its network's ``daily_rows``.

    Stations are exploded over their network's date range and joined by date to spread large networks across tasks.
    """
    dates = daily_rows.groupBy("network_id").agg(
        F.expr(f"sequence(min({date_col}), max({date_col})) AS {date_col}")
    )
    return (
        stations.join(dates, "network_id")
        .withColumn(date_col, F.explode(date_col))
        .join(daily_rows.hint("merge"), ["network_id", date_col])
    )


@dataclass(frozen=True)
class Fold:
    """SQL builders for an associative aggregate: over a window, over a whole slice, and to combine partial results."""

    over_window: Callable[[str], str]
    over_slice: Callable[[str, str], str]
    combine: Callable[[str, str], str]


MIN_FOLD = Fold(
    lambda value: f"min({value})",
    lambda value, _: f"min({value})",
    lambda acc, x: f"least({acc}, {x})",
)
SUM_FOLD = Fold(
    lambda value: f"sum({value})",
    lambda value, _: f"sum({value})",
    lambda acc, x: f"coalesce({acc}, 0) + coalesce({x}, 0)",
)
LAST_FOLD = Fold(
    lambda value: f"last({value}, true)",
    lambda value, time: f"max_by({value}, IF({value} IS NULL, NULL, {time}))",
    lambda acc, x: f"coalesce({x}, {acc})",
)


def _apply_folds(
    rows: DataFrame,
    series: Sequence[str],
    time: str,
    folds: Mapping[str, tuple[Fold, str]],
    direction: str,
    frame: str,
) -> DataFrame:
    """Compute running aggregates within each slice and combine them with the aggregates of all preceding slices."""
    sliced, repartitioned = _assign_slices(rows, series, time)
    over_series = over(*series, order=f"slice {direction}", frame=_PRECEDING_FRAME)
    prefix_aggregates = (
        sliced.groupBy(*series, "slice")
        .agg(
            *(
                F.expr(f"{fold.over_slice(value, time)} AS {name}")
                for name, (fold, value) in folds.items()
            )
        )
        .selectExpr(
            *series,
            "slice",
            *(
                f"{fold.over_window(name)} {over_series} AS carried_{name}"
                for name, (fold, _) in folds.items()
            ),
        )
    )
    over_slice = over(*series, "slice", order=f"{time} {direction}", frame=frame)
    results = (
        f"{fold.combine(f'carried_{name}', f'{fold.over_window(value)} {over_slice}')} AS {name}"
        for name, (fold, value) in folds.items()
    )
    return repartitioned.join(
        prefix_aggregates.hint("merge"), [*series, "slice"]
    ).selectExpr(*rows.columns, *results)


def aggregate_preceding(
    rows: DataFrame, series: Sequence[str], time: str, **folds: tuple[Fold, str]
) -> DataFrame:
    """Add running aggregates over the preceding rows of the series. Timestamps must be unique within a series."""
    return _apply_folds(rows, series, time, folds, "ASC", _PRECEDING_FRAME)


def fold_so_far(
    rows: DataFrame, series: Sequence[str], time: str, **folds: tuple[Fold, str]
) -> DataFrame:
    """Add cumulative aggregates over the series, up to and including each row's timestamp."""
    return _apply_folds(rows, series, time, folds, "ASC", _CUMULATIVE_FRAME)


def min_following(
    rows: DataFrame, series: Sequence[str], time: str, **values: str
) -> DataFrame:
    """Add the minimum of each expression over the following rows of the series."""
    folds = {name: (MIN_FOLD, value) for name, value in values.items()}
    return _apply_folds(rows, series, time, folds, "DESC", _PRECEDING_FRAME)


def find_runs(
    readings: DataFrame,
    series: Sequence[str],
    label: str = "true",
    max_gap: timedelta | None = None,
    min_readings: int = 1,
    keep: str = "true",
) -> DataFrame:
    """Find maximal runs of consecutive readings with the same ``label``, at most ``max_gap`` apart if given.

    Each run has its ``label``, ``first_at``, ``last_at``, the number of ``readings``, their ``total``, and the
    ``peak`` value with its earliest timestamp ``peak_at``. ``keep`` is a SQL predicate on these columns. It and
    ``min_readings`` are also applied as soon as a run is known to be complete, to prune unwanted runs early.
    """
    run_filter = f"readings >= {min_readings} AND ({keep})"

    def is_run_start(window: str, start_col: str, end_col: str) -> str:
        is_same_run = f"label <=> lag(label) {window}"
        if max_gap is not None:
            is_same_run += (
                f" AND {start_col} - lag({end_col}) {window} <= {interval(max_gap)}"
            )
        return f"NOT coalesce({is_same_run}, false)"

    over_slice = over(*series, "slice", order="observed_at")
    _, repartitioned = _assign_slices(
        readings.selectExpr(*series, "observed_at", "value", f"{label} AS label"),
        series,
        "observed_at",
    )
    partial_runs = (
        repartitioned.selectExpr(
            "*",
            f"{is_run_start(over_slice, 'observed_at', 'observed_at')} AS starts",
            f"lead(observed_at) {over_slice} IS NULL AS ends_slice",
            f"label != lag(label) {over_slice} AND label != lead(label) {over_slice} AS alone",
        )
        .filter("alone IS NOT TRUE" if min_readings > 1 else "true")
        .selectExpr("*", f"count_if(starts) {over_slice} AS piece_no")
        .groupBy(*series, "slice", "piece_no", "label")
        .agg(
            F.expr("bool_or(ends_slice) AS ends_slice"),
            *_run_aggregates(
                "observed_at", "observed_at", "1L", "value", "value", "observed_at"
            ),
        )
    )
    # Only a slice's first and last partial runs can belong to a longer run. These (at most two per slice) share one
    # window partition per series, with a null lane; interior runs stay partitioned by slice.
    over_lane = over(*series, "lane", order="first_at")
    return (
        partial_runs.selectExpr(
            "*", "IF(piece_no = 1 OR ends_slice, NULL, slice) AS lane"
        )
        .filter(f"lane IS NULL OR ({run_filter})")
        .selectExpr(
            "*",
            f"piece_no > 1 OR {is_run_start(over_lane, 'first_at', 'last_at')} AS starts",
        )
        .selectExpr("*", f"count_if(starts) {over_lane} AS run_no")
        .groupBy(*series, "lane", "run_no", "label")
        .agg(
            *_run_aggregates(
                "first_at", "last_at", "readings", "total", "peak", "peak_at"
            )
        )
        .filter(run_filter)
        .drop("lane", "run_no")
    )


def _run_aggregates(
    first_at: str, last_at: str, count: str, total: str, peak: str, peak_at: str
) -> list[Column]:
    return [
        F.expr(f"min({first_at}) AS first_at"),
        F.expr(f"max({last_at}) AS last_at"),
        F.expr(f"sum({count}) AS readings"),
        F.expr(f"sum({total}) AS total"),
        F.expr(f"max({peak}) AS peak"),
        time_of_peak(peak, peak_at).alias("peak_at"),
    ]


def time_of_peak(value: str, time: str) -> Column:
    """Return an aggregate expression for the earliest timestamp of the maximum value, ignoring null values."""
    return F.expr(
        f"min_by({time}, IF({value} IS NULL, NULL, struct(-({value}), {time})))"
    )
