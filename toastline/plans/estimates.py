"""Approximate reports: distinct customers, medians, percentiles and heavy hitters from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.functions.dates import month_start
from toastline.operators import sketches as sk
from toastline.plans.models import Models
from toastline.sources.raw import RawTables


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    orders = RawTables.load(spark, root).orders.where(
        F.col("store_id").isNotNull() & F.col("customer").isNotNull() & F.col("ordered_at").isNotNull())
    return orders.groupBy("store_id", month_start("ordered_at").alias("metric_time")).agg(
        sk.approx_distinct("customer").cast("double").alias("customers_estimate"))


def approx_median_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    items = Models.load(spark, root).silver_order_items.where(
        F.col("ordered_at").isNotNull() & F.col("product_price").isNotNull())
    return items.groupBy(month_start("ordered_at").alias("metric_time")).agg(
        sk.approx_quantile("product_price", 0.5).cast("decimal(16,2)").alias("median_estimate"))


def approx_order_total_quantiles_by_store(spark: SparkSession, root: str) -> DataFrame:
    orders = RawTables.load(spark, root).orders.where(
        F.col("store_id").isNotNull() & F.col("order_total").isNotNull())
    q = orders.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"),
                                       sk.approx_quantiles("order_total", [0.5, 0.9, 0.99]).alias("_q"))
    return q.select("store_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_hitter_skus(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    items = RawTables.load(spark, root).items
    return sk.heavy_hitters(items, "sku", min_share)
