"""Calendar helpers over zone-less timestamps (TIMESTAMP_NTZ) and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp, time of day dropped (23:59:59.9999 stays on its day)."""
    return _col(ts).cast("date")


def truncate_to_day_legacy(ts: Column | str) -> Column:
    """Date after rounding to the nearest 1/300 second, as the legacy datetime type stores times.

    Rounding only moves a time across midnight when it lies within half a tick
    (1/600 s) of it, so from 23:59:59.998334 on the day rolls over. Adding
    1,666 microseconds before taking the date gives exactly that boundary.
    """
    return (_col(ts) + F.expr("INTERVAL 1666 MICROSECONDS")).cast("date")


def day(ts: Column | str, rule: str = "exact") -> Column:
    """Day of a timestamp under a rule: 'exact' truncates, 'legacy' rounds to 1/300 s first."""
    if rule == "exact":
        return truncate_to_day(ts)
    if rule == "legacy":
        return truncate_to_day_legacy(ts)
    raise ValueError(f"unknown day rule: {rule!r}")


def period_start(d: Column | str, grain: str) -> Column:
    """First day of the period holding a date; weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain: {grain!r}")
    c = _col(d)
    if grain == "day":
        return c.cast("date")
    return F.date_trunc(grain, c.cast("timestamp_ntz")).cast("date")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d).cast("date"), "month")


def add_days(start: Column | str, n: Column | str) -> Column:
    return F.date_add(_col(start), _col(n).cast("int"))
