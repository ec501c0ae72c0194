"""Calendars: consecutive days generated by Spark, never collected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2000, 1, 1)
DEFAULT_DAYS = 3650


def number_series(spark: SparkSession, n: int) -> DataFrame:
    """0 .. n-1 as column `number`."""
    return spark.range(n).select(F.col("id").alias("number"))


def time_spine(spark: SparkSession, start: dt.date = DEFAULT_START, days: int = DEFAULT_DAYS) -> DataFrame:
    """One row per day from `start` for `days` days (defaults: 2000-01-01 to 2009-12-28)."""
    return number_series(spark, days).select(
        F.date_add(F.lit(start), F.col("number").cast("int")).alias("date_day"))


def days_between(first: Column, last: Column, name: str = "metric_time") -> Column:
    """Every day from first to last inclusive, as an exploded column (per row of bounds)."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias(name)


def calendar_from_bounds(bounds: DataFrame, first: str, last: str, keys: list[str] | None = None,
                         name: str = "metric_time") -> DataFrame:
    """Expand rows of (keys..., first, last) into one row per day in the range.

    The bounds are already aggregated (one row per key), so the calendar size is
    keys x days, independent of the number of fact rows.
    """
    keys = keys or []
    return bounds.where(F.col(first).isNotNull() & F.col(last).isNotNull()).select(
        *keys, days_between(F.col(first), F.col(last), name))
