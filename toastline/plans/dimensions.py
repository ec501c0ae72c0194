"""Named metrics by every dimension that their facts reach through products, orders, customers and stores.

Facts are summed on a path's key before they meet the table that holds the dimensions. So a guest
account or a best-selling product is one row in each join, however many items it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.operators import metrics as mx
from toastline.operators.joins import attach
from toastline.plans.models import Models
from toastline.session import cut_lineage

PRODUCT = ("product_name", "product_type", "product_description", "product_price", "is_food_item", "is_drink_item")
ORDER = ("order_total_dim", "is_food_order", "is_drink_order", "customer_order_number")
CUSTOMER = ("customer_name", "customer_type", "first_ordered_at", "last_ordered_at")
LOCATION = ("location_name", "opened_date")

METRICS = {"items": ("revenue", "food_revenue"), "orders": ("orders", "order_total"),
           "customers": ("lifetime_spend_pretax",), "locations": ("average_tax_rate",)}
REACHED = {"items": PRODUCT + ORDER + CUSTOMER + LOCATION, "orders": ORDER + CUSTOMER + LOCATION,
           "customers": CUSTOMER, "locations": LOCATION}


def check_reachable(metric: str, dimension: str) -> None:
    """Raise a ValueError unless a path leads from the metric's fact to the dimension."""
    fact = next((fact for fact, names in METRICS.items() if metric in names), None)
    if fact is None:
        raise ValueError(f"unknown metric {metric!r}")
    if dimension not in REACHED[fact]:
        raise ValueError(f"{metric!r} can't be reported by {dimension!r}: no path leads there from {fact}")


def _sums(rows: DataFrame, key: str, metrics: Sequence[str]) -> DataFrame:
    return rows.groupBy(key).agg(*[F.sum(m).alias(m) for m in metrics])


def _by_value(rows: DataFrame, dimensions: Sequence[str], metrics: Sequence[str], measure=F.sum) -> DataFrame:
    """One row per metric, dimension and distinct value of the dimension, written as text."""
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value"))
                                 for d in dimensions]))
    grouped = (rows.select(values.alias("_at"), *metrics).groupBy("_at.dimension", "_at.dimension_value")
               .agg(*[measure(m).alias(m) for m in metrics]))
    named = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return grouped.withColumn("_of", named).select("_of.metric", "dimension", "dimension_value", "_of.value")


def _through_orders(models: Models, rows: DataFrame, metrics: Sequence[str]) -> Iterator[DataFrame]:
    """Order rows with metrics, by dimensions of the orders and of their customers and stores."""
    yield _by_value(rows, ORDER, metrics)
    yield _by_value(attach(_sums(rows, "customer_id", metrics), models.gold_customers, "customer_id", CUSTOMER), CUSTOMER, metrics)
    yield _by_value(attach(_sums(rows, "location_id", metrics), models.bronze_locations, "location_id", LOCATION), LOCATION, metrics)


def metrics_by_dimension(models: Models, metrics: Sequence[str] | None = None,
                         dimensions: Sequence[str] | None = None) -> DataFrame:
    """Named metrics by declared dimension: metric, dimension, dimension_value (text) and value.

    Without `dimensions`, each metric is reported by all that it reaches; a named one that a metric
    can't reach is an error. A fact row counts for every row with its key, or once for NULL.
    """
    for metric in metrics or ():
        for dimension in dimensions or ():
            check_reachable(metric, dimension)
    # The order mart feeds six groupings, so it is stored once.
    orders = cut_lineage(models.silver_orders.select("order_id", "customer_id", "location_id", "order_total",
                                                     F.col("order_total").alias("order_total_dim"), *ORDER[1:]), "orders")
    items, sold = models.silver_order_items, METRICS["items"]
    measures = [mx.revenue().alias("revenue"), mx.food_revenue().alias("food_revenue")]
    by_order = attach(items.groupBy("order_id").agg(*measures), orders, "order_id", ("customer_id", "location_id", *ORDER))
    by_product = attach(items.groupBy("product_id").agg(*measures), models.bronze_products, "product_id", PRODUCT)
    parts = [
        _by_value(by_product, PRODUCT, sold),
        *_through_orders(models, cut_lineage(by_order, "sold"), sold),
        *_through_orders(models, orders.withColumn("orders", F.lit(1)), METRICS["orders"]),
        _by_value(models.gold_customers, CUSTOMER, METRICS["customers"]),
        _by_value(models.bronze_locations.withColumnRenamed("tax_rate", "average_tax_rate"), LOCATION, METRICS["locations"], F.avg),
    ]
    found = reduce(DataFrame.unionByName, parts)
    for column, names in (("metric", metrics), ("dimension", dimensions)):
        found = found if names is None else found.where(F.col(column).isin(list(names)))
    return found


def metrics_by_declared_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every named metric by every declared dimension that it can reach."""
    return metrics_by_dimension(Models.load(spark, root))
