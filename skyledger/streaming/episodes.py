"""Incremental recomputation of stored episodes, such as alerts and sessions, when readings arrive out of order."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import DateRange, timestamp_literal, in_date_range, span
from skyledger.runtime import scratch
from skyledger.sources.table import Table


def revise_episodes(
    episodes: Table,
    end: str,
    readings: Table,
    arrived: DataFrame,
    find: Callable[[DataFrame], DataFrame],
    grace: timedelta = timedelta(0),
) -> None:
    """Recompute each series' episodes over the time range affected by the new readings in ``arrived``.

    The range starts at the series' earliest new reading, or at the start of the episode open at that time. It extends
    through the first episode that starts after the latest new reading, since earlier readings cannot change that
    episode's end. Only days with changed episodes are rewritten.

    A stored episode can accept readings until ``grace`` after its ``end``, or indefinitely if ``end`` is null. The scan
    skips episodes that closed before the batch's earliest reading. The key of ``episodes`` must be the series key
    followed by the episode's start column, and ``readings`` must already contain the new readings.
    """
    [min_observed_at] = arrived.agg(F.min("observed_at")).first()
    if min_observed_at is None:
        return
    candidates_df = episodes.read().filter(
        F.col(end).isNull()
        | (F.col(end) >= timestamp_literal(min_observed_at) - span(grace))
    )
    open_until = F.col(end) + span(grace)
    *series_key, start = episodes.spec.key
    bounds_df = arrived.groupBy(*series_key).agg(
        F.expr("min(observed_at) AS earliest"), F.expr("max(observed_at) AS latest")
    )
    reopened_start = F.when(
        open_until.isNull() | (open_until >= F.col("earliest")), F.col(start)
    )
    ranges_df = (
        bounds_df.join(candidates_df, series_key, "left")
        .groupBy(*series_key)
        .agg(
            F.least(F.min("earliest"), F.min(reopened_start)).alias("since"),
            F.min(F.when(F.col(start) > F.col("latest"), open_until)).alias("until"),
        )
    )
    with scratch(episodes.spark) as materialize:
        ranges_df = materialize(ranges_df)
        last_day_expr = "IF(count(until) = count(*), CAST(max(until) AS DATE), NULL)"
        days = DateRange(
            *ranges_df.selectExpr("CAST(min(since) AS DATE)", last_day_expr).first()
        )

        def read_affected_rows(table: Table, time_col: str) -> DataFrame:
            joined_df = table.read(days).join(ranges_df, series_key)
            return joined_df.filter(
                f"{time_col} >= since AND ({time_col} > until) IS NOT TRUE"
            ).select(*table.schema.names)

        recomputed_df = materialize(
            find(read_affected_rows(readings, "observed_at")).select(
                *episodes.schema.names
            )
        )
        stale_df = read_affected_rows(episodes, start)
        if changed_days := episodes.days_of(
            recomputed_df.union(stale_df)
            .groupBy(*recomputed_df.columns)
            .count()
            .filter("count = 1")
        ):
            unaffected_df = episodes.read(changed_days).join(
                stale_df, list(episodes.spec.key), "left_anti"
            )
            episodes.replace_days(
                unaffected_df.unionByName(
                    recomputed_df.filter(in_date_range(start, changed_days))
                ),
                changed_days,
            )
