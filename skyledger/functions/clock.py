"""Date and time helpers for the networks' local time.

Timestamps are ``timestamp_ntz`` values in local time. Unlike ``date_trunc`` and ``unix_timestamp``, these helpers do
not depend on the session time zone, so results are the same in every session.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.sql import interval

LOCAL_OFFSET = timedelta(hours=8)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def local_now() -> datetime:
    return datetime.now(timezone(LOCAL_OFFSET)).replace(tzinfo=None)


def timestamp_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight on that day."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def day_literal(value: date) -> Column:
    return F.expr(f"DATE'{value.isoformat()}'")


def span(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(interval(duration))


def to_date(time: str) -> Column:
    return F.expr(f"CAST({time} AS DATE)")


def floor_time(time: str | Column, window_duration: timedelta) -> Column:
    """Return the start of the tumbling window that contains ``time``.

    Spark allows one such expression per projection, and drops rows with a null timestamp.
    """
    return F.window(time, f"{int(window_duration.total_seconds())} seconds")["start"]


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return F.expr(f"(({end} - {start}) DIV INTERVAL 1 MICROSECOND) / 1e6")


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if they are reversed or either is null."""
    return F.when(start <= end, F.sequence(start, end))


@dataclass(frozen=True)
class DateRange:
    """A range of whole days from ``start`` to ``end`` inclusive. An omitted bound leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __contains__(self, day: date) -> bool:
        return (self.start is None or self.start <= day) and (
            self.end is None or day <= self.end
        )

    def holds(self, day: Column) -> Column:
        """Check whether a date column is within the range."""
        predicate = day.isNotNull()
        if self.start:
            predicate &= day >= day_literal(self.start)
        if self.end:
            predicate &= day <= day_literal(self.end)
        return predicate

    def covers(self, time: str) -> Column:
        """Check whether a timestamp column is within the range. Supports predicate pushdown."""
        predicate = F.col(time).isNotNull()
        if self.start:
            predicate &= F.col(time) >= timestamp_literal(self.start)
        if self.end:
            predicate &= F.col(time) <= timestamp_literal(
                datetime.combine(self.end, datetime.max.time())
            )
        return predicate

    def days(self) -> Column:
        """Return an array of all dates in the range. Requires both bounds."""
        if self.start is None or self.end is None:
            raise ValueError("An open date range cannot be enumerated.")
        return date_sequence(day_literal(self.start), day_literal(self.end))


ALL_TIME = DateRange()


def in_date_range(time: str, days: Collection[date]) -> Column:
    """Check whether a timestamp column falls on one of the given dates."""
    if not days:
        return F.lit(False)
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(days))
    return DateRange(min(days), max(days)).covers(time) & F.expr(
        f"CAST({time} AS DATE) IN ({date_literals})"
    )
