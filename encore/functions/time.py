"""Epoch-millisecond conversion and calendar parts, all in UTC.

The lake keeps the milliseconds of an event; the warehouse keeps whole seconds,
dropping the fraction toward zero (``ts div 1000``).  Both are built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lake_start_time(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds to a timestamp keeping the milliseconds; NULL stays NULL."""
    return F.timestamp_millis(_col(ts).cast("long"))


def whole_seconds(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds divided by 1000, truncated toward zero."""
    ms = _col(ts).cast("long")
    return ((ms - ms % 1000) / 1000).cast("long")


def warehouse_start_time(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds to the whole UTC second, fraction dropped toward zero."""
    return F.timestamp_seconds(whole_seconds(ts))


def calendar_parts(t: str | Column) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and both weekday numberings.

    ``weekday_lake`` counts Sunday 1 .. Saturday 7; ``weekday_warehouse`` counts
    Sunday 0 .. Saturday 6.  The year is the calendar year, not the ISO year.
    """
    t = _col(t)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "weekday_lake": F.dayofweek(t).cast("int"),
        "weekday_warehouse": (F.dayofweek(t) - 1).cast("int"),
    }


def lake_calendar(t: str | Column = "start_time") -> dict[str, Column]:
    """The lake time dimension's parts: integers, weekday Sunday 1 .. Saturday 7."""
    p = calendar_parts(t)
    return {"hour": p["hour"], "day": p["day"], "week": p["week"], "month": p["month"],
            "year": p["year"], "weekday": p["weekday_lake"]}


def warehouse_calendar(t: str | Column = "start_time") -> dict[str, Column]:
    """The warehouse time dimension's parts: month and weekday (Sunday 0) stored as text."""
    p = calendar_parts(t)
    return {"hour": p["hour"], "day": p["day"], "week": p["week"],
            "month": p["month"].cast("string"), "year": p["year"],
            "weekday": p["weekday_warehouse"].cast("string")}
