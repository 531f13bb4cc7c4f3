"""Run times and period boundaries, all in UTC.

A run time (``as_of``) is a Python ``datetime``; boundaries are computed on the
driver once per run so that every filter reaches the scan as a plain literal.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

PERIODS = ("hour", "day", "week", "month")


def utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, date or ISO text.

    Naive datetimes collected from Spark are in the Python process's local
    zone, so they are converted through their epoch value.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        if value.tzinfo is None:
            value = value.replace(tzinfo=UTC)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    if value.tzinfo is None:
        return dt.datetime.fromtimestamp(value.timestamp(), tz=UTC)
    return value.astimezone(UTC)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(utc(value)).cast("timestamp")


def stamp(df, as_of, column: str = "row_insertion_dttm"):
    """Stamp every row with the run time (landing or warehouse time)."""
    return df.withColumn(column, ts_lit(as_of))


def midnight(value: dt.datetime) -> dt.datetime:
    """The start of the UTC day holding ``value``."""
    v = utc(value)
    return dt.datetime(v.year, v.month, v.day, tzinfo=UTC)


def minus_one_month(day: dt.date) -> dt.date:
    """The same day one calendar month earlier, clamped to the shorter month's end."""
    year, month = (day.year, day.month - 1) if day.month > 1 else (day.year - 1, 12)
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def period_start(period: str, as_of: dt.datetime) -> dt.datetime:
    """Exclusive lower bound of a KPI period ending at ``as_of`` (inclusive).

    hour: ``as_of`` cut to whole seconds, minus one hour.
    day: midnight at the start of the day before ``as_of``'s date (24 to 48 hours).
    week: midnight seven days before ``as_of``'s date.
    month: midnight one calendar month before ``as_of``'s date.
    """
    a = utc(as_of)
    if period == "hour":
        return a.replace(microsecond=0) - dt.timedelta(hours=1)
    if period == "day":
        return midnight(a) - dt.timedelta(days=1)
    if period == "week":
        return midnight(a) - dt.timedelta(days=7)
    if period == "month":
        d = minus_one_month(a.date())
        return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def in_window(col: Column | str, lo: dt.datetime | None, hi: dt.datetime | None) -> Column:
    """``lo < col <= hi``; a missing bound is open."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c > ts_lit(lo))
    if hi is not None:
        cond = cond & (c <= ts_lit(hi))
    return cond


def next_midnight_at_or_after(col: Column | str) -> Column:
    """The first UTC midnight at or after a timestamp (a midnight maps to itself)."""
    c = F.col(col) if isinstance(col, str) else col
    day = F.date_trunc("day", c)
    return F.when(c == day, day).otherwise(day + F.expr("INTERVAL 1 DAY"))


def daily_runs(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Every midnight from ``first`` to ``last``, both included."""
    start, end = midnight(first), midnight(last)
    out, cur = [], start
    while cur <= end:
        out.append(cur)
        cur += dt.timedelta(days=1)
    return out
