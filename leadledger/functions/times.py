"""Date and `timestamp_ntz` arithmetic, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit, month, pmod, trunc, when, year

from leadledger.functions.predicates import any_of

_EPOCH = date(1970, 1, 1)


def midnight(day: Column | date) -> Column:
    """Return the timestamp at 00:00 on the given date."""
    return (lit(day.isoformat()) if isinstance(day, date) else day).cast(
        "timestamp_ntz"
    )


def to_day(time: Column | str) -> Column:
    return (col(time) if isinstance(time, str) else time).cast("date")


def next_midnight(time: Column) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly 00:00 keeps its own date."""
    day = to_day(time)
    return when(time == midnight(day), day).otherwise(date_add(day, 1))


def month_start(time: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return trunc(to_day(time), "month")


def month_index(day: Column | str) -> Column:
    """Return months since year 0, so subtracting two indexes gives the difference in calendar months."""
    return year(day) * 12 + month(day) - 1


def in_period(time: Column, start: date, end: date) -> Column:
    """Check whether a date or timestamp is in the half-open interval [`start`, `end`).

    The bounds are string literals, which Spark casts to the column's type, allowing predicate pushdown.
    """
    return (time >= start.isoformat()) & (time < end.isoformat())


def on_days(time: Column, days: Collection[date | None]) -> Column:
    """Check whether a date or timestamp falls on one of `days`; None matches null. Supports predicate pushdown."""
    indexed_days = enumerate(sorted(set(days) - {None}))
    runs = [
        [day for _, day in run]
        for _, run in groupby(
            indexed_days, lambda entry: entry[1].toordinal() - entry[0]
        )
    ]
    conditions = [in_period(time, run[0], run[-1] + timedelta(days=1)) for run in runs]
    return any_of([*conditions, time.isNull()] if None in days else conditions)


def whole_seconds(duration: Column) -> Column:
    """Convert an interval to seconds, truncating any fraction."""
    return duration.cast("bigint")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch. Avoids `unix_micros`, which would apply the session time zone."""
    return ((time - midnight(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def time_bucket(time: Column, duration: timedelta) -> Column:
    """Return the tumbling window start in epoch microseconds. Times in one window are less than `duration` apart."""
    return epoch_micros(time) - pmod(epoch_micros(time), lit(to_micros(duration)))
