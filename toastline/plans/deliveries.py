"""Reports over the order delivery log: how the feed behaves and how late records restate closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toastline.functions.flags import count_where_or_zero
from toastline.operators.calendar import calendar_from_bounds
from toastline.sources.raw import read_raw
from toastline.sources.tables import write_table

USUAL_DAYS = 28


def load_days(deliveries: DataFrame) -> DataFrame:
    """One row per calendar day of loading: volume, new orders, missing values, delay and volume alert.

    The alert compares a day's rows with the mean of the `USUAL_DAYS` calendar days before it, days
    without loads included. Its window runs over one row per day, not over the log.
    """
    day = F.to_date("loaded_at").alias("load_day")
    delay = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("loaded_at")) / 1_000_000
    daily = deliveries.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        *[count_where_or_zero(F.col(column).isNull()).alias(name) for column, name in (
            ("store_id", "missing_store"), ("ordered_at", "missing_time"), ("order_total", "missing_total"))],
        F.max(delay).alias("max_delay_seconds"))
    first = deliveries.groupBy("order_id").agg(F.min("loaded_at").alias("loaded_at"))
    new = first.groupBy(day).agg(F.count(F.lit(1)).alias("new_orders"))
    bounds = deliveries.agg(F.to_date(F.min("loaded_at")).alias("first"), F.to_date(F.max("loaded_at")).alias("last"))
    filled = (calendar_from_bounds(bounds, "first", "last", name="load_day")
              .join(daily, "load_day", "left").join(new, "load_day", "left"))
    counts = ["rows_loaded", "new_orders", "missing_store", "missing_time", "missing_total"]
    filled = filled.select("load_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "max_delay_seconds")
    before = Window.orderBy("load_day").rowsBetween(-USUAL_DAYS, -1)
    usual, rows = F.sum("rows_loaded").over(before), F.col("rows_loaded") * USUAL_DAYS
    known = F.count(F.lit(1)).over(before) == USUAL_DAYS
    return filled.withColumn("volume_alert", known & ((rows * 2 < usual) | (rows > usual * 2)))


def order_load_monitor(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Write and return the daily report on the order feed."""
    return write_table(load_days(read_raw(spark, root, "raw_order_deliveries")), "order_load_monitor", table_root)


def restated_months(deliveries: DataFrame) -> DataFrame:
    """Orders and cents per store and month, as known when the month closed and as known today.

    Each record describes its order from its arrival until the next one arrives. So one pass over the
    few records of each order tells whether a record was current when its own month closed, and
    whether it is current now.
    """
    arrivals = deliveries.groupBy("order_id", "loaded_at").agg(
        F.max(F.struct("order_total", "ordered_at", "store_id")).alias("state"))
    replaced = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    month = F.trunc("ordered_at", "month")
    closes = F.add_months(month, 1).cast("timestamp_ntz")
    known = (arrivals.select("loaded_at", "state.*", replaced.alias("replaced_at")).where("ordered_at is not null")
             .select("store_id", month.alias("metric_time"), F.coalesce("order_total", F.lit(0)).alias("cents"),
                     ((F.col("loaded_at") < closes) & F.coalesce(F.col("replaced_at") >= closes, F.lit(True))).alias("at_close"),
                     F.col("replaced_at").isNull().alias("final"))
             .where("at_close or final"))
    months = known.groupBy("store_id", "metric_time").agg(
        F.count_if("at_close").alias("orders_at_close"),
        F.sum(F.when(F.col("at_close"), F.col("cents")).otherwise(0)).alias("cents_at_close"),
        F.count_if("final").alias("orders_final"),
        F.sum(F.when(F.col("final"), F.col("cents")).otherwise(0)).alias("cents_final"))
    return months.withColumn("restated_cents", F.col("cents_final") - F.col("cents_at_close"))


def closed_month_restatement(spark: SparkSession, root: str) -> DataFrame:
    return restated_months(read_raw(spark, root, "raw_order_deliveries"))
