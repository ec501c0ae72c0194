"""Metrics by name, sliced by time grain or by dimensions reached through the entity paths.

Each named metric is a measure over one fact (order items, orders or
customers) or arithmetic over other metrics. `metric_frame` groups every
fact needed once, at the requested grain, then lines the facts up on the
grouping columns, so one fact's rows never repeat another's values.

Dimensions follow the many-to-one paths items -> orders -> customers and
orders -> locations; only the columns asked for are attached.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toastline.functions.dates import period_start
from toastline.operators import metrics as mx
from toastline.operators.joins import left_join_spread_nulls, salted_left_join
from toastline.plans.models import Models


@dataclass(frozen=True)
class Measure:
    fact: str                       # 'items', 'orders' or 'customers'
    expr: Callable[[], Column]
    time: str                       # the fact's own time column


# Simple metrics: one aggregate over one fact, named as the metric.
SIMPLE = {
    "revenue": Measure("items", mx.revenue, "ordered_at"),
    "food_revenue": Measure("items", mx.food_revenue, "ordered_at"),
    "drink_revenue": Measure("items", mx.drink_revenue, "ordered_at"),
    "median_revenue": Measure("items", mx.median_price, "ordered_at"),
    "order_cost": Measure("orders", mx.order_cost, "ordered_at"),
    "order_total": Measure("orders", mx.order_total, "ordered_at"),
    "orders": Measure("orders", mx.order_count, "ordered_at"),
    "new_customer_orders": Measure("orders", mx.new_customer_orders, "ordered_at"),
    "large_orders": Measure("orders", mx.large_orders, "ordered_at"),
    "food_orders": Measure("orders", mx.food_orders, "ordered_at"),
    "drink_orders": Measure("orders", mx.drink_orders, "ordered_at"),
    "tax_paid": Measure("orders", mx.tax_paid, "ordered_at"),
    "lifetime_spend_pretax": Measure("customers", mx.lifetime_spend_pretax, "first_ordered_at"),
    "count_lifetime_orders": Measure("customers", mx.lifetime_orders, "first_ordered_at"),
    "lifetime_spend": Measure("customers", mx.lifetime_spend, "first_ordered_at"),
    "customers": Measure("customers", mx.customers, "first_ordered_at"),
}

# Ratio and derived metrics: (inputs, expression over the aligned inputs).
DERIVED: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "food_revenue_pct": (("food_revenue", "revenue"), lambda: mx.ratio("food_revenue", "revenue")),
    "drink_revenue_pct": (("drink_revenue", "revenue"), lambda: mx.ratio("drink_revenue", "revenue")),
    "order_gross_profit": (("revenue", "order_cost"), lambda: F.col("revenue") - F.col("order_cost")),
    "average_order_value": (("lifetime_spend_pretax", "count_lifetime_orders"),
                            lambda: mx.ratio("lifetime_spend_pretax", "count_lifetime_orders")),
}

# Where each dimension lives: (table property on Models, its key, the fact column that reaches it).
DIMENSIONS = {
    "location_id": ("orders", None), "customer_id": ("orders", None),
    **dict.fromkeys(("location_name", "tax_rate", "opened_date"), ("bronze_locations", "location_id")),
    **dict.fromkeys(("customer_name", "customer_type", "first_ordered_at", "last_ordered_at"), ("gold_customers", "customer_id")),
    **dict.fromkeys(("product_name", "product_type", "product_description", "product_price", "is_food_item", "is_drink_item"),
                    ("bronze_products", "product_id")),
    **dict.fromkeys(("is_food_order", "is_drink_order", "customer_order_number"), ("silver_orders", "order_id")),
}


def _fact(models: Models, fact: str) -> DataFrame:
    return {"items": models.silver_order_items, "orders": models.silver_orders,
            "customers": models.gold_customers}[fact]


def attach_dimensions(models: Models, fact: str, df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Attach the requested dimension columns to a fact by following its many-to-one paths.

    A dimension that no path leads to is an error. Rows without an order and the rows of one busy
    customer, store or product are spread over many tasks.
    """
    have = set(df.columns)
    reached = have | ({"location_id", "customer_id"} if "order_id" in have else set())
    for d in dims:
        if d not in reached and DIMENSIONS.get(d, ("", None))[1] not in reached:
            raise ValueError(f"{fact} can't be sliced by {d!r}: no path leads there")
    need_order_keys = [d for d in ("location_id", "customer_id") if d not in have and (
        d in dims or any(DIMENSIONS.get(x, ("", None))[1] == d for x in dims))]
    if need_order_keys:
        # Distinct key values: an order delivered twice maps its items to its store and customer once.
        keys = models.bronze_orders.select("order_id", *need_order_keys).distinct()
        df = left_join_spread_nulls(df, keys, "order_id")
    for d in dims:
        if d in df.columns:
            continue
        table, key = DIMENSIONS[d]
        dim = getattr(models, table).select(key, d).where(F.col(key).isNotNull()).distinct()
        # Only orders are too many to be repeated for each salt, and no order holds many rows.
        df = left_join_spread_nulls(df, dim, key) if key == "order_id" else salted_left_join(df, dim, key)
    return df


def metric_frame(models: Models, names: Sequence[str], grain: str | None = None,
                 by: Sequence[str] = ()) -> DataFrame:
    """The named metrics grouped by `metric_time` at `grain` (if given) and by dimensions `by`."""
    simple = set()
    for n in names:
        simple.update(DERIVED[n][0] if n in DERIVED else (n,))
    keys = (["metric_time"] if grain else []) + list(by)
    per_fact: dict[str, DataFrame] = {}
    for fact in sorted({SIMPLE[n].fact for n in simple}):
        measures = {n: SIMPLE[n].expr() for n in simple if SIMPLE[n].fact == fact}
        time_col = next(SIMPLE[n].time for n in measures)
        src = attach_dimensions(models, fact, _fact(models, fact), by)
        group = ([period_start(time_col, grain).alias("metric_time")] if grain else []) + list(by)
        per_fact[fact] = mx.metrics_by(src, group, **measures)
    frames = list(per_fact.values())
    out = frames[0]
    for f in frames[1:]:
        out = mx.align_metrics(out, f, keys) if keys else out.join(f)
    return out.select(*keys, *[(DERIVED[n][1]() if n in DERIVED else F.col(n)).alias(n) for n in names])


def growth_frame(models: Models, metric: str = "revenue", grain: str = "month", by: Sequence[str] = (),
                 months: int = 1) -> DataFrame:
    """Percentage change of a metric against the same group `months` calendar months earlier.

    Works at day or month grain; each period looks back to its own earlier
    period, and a missing one gives NULL.
    """
    if grain not in ("day", "month"):
        raise ValueError("growth against earlier months is defined at day or month grain")
    series = metric_frame(models, [metric], grain, by).where(F.col("metric_time").isNotNull())
    prev = f"{metric}_prev"
    with_prev = mx.prior_period(series, metric, months, name=prev, by=by)
    growth = F.try_divide(((F.col(metric) - F.col(prev)) * 100).cast("double"),
                          F.when(F.col(prev) != 0, F.col(prev).cast("double")))
    return with_prev.select("metric_time", *by, metric, prev, growth.alias(f"{metric}_growth"))


STEPS = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def cumulative_frame(models: Models, metric: str = "revenue", grain: str = "day",
                     by: Sequence[str] = ()) -> DataFrame:
    """All-time running total of an additive metric per group, in each period from the group's first on.

    Periods without data carry the total over, up to the last period of any group, and have a NULL
    metric. The running sum runs over one row per (group, period), after aggregation.
    """
    series = metric_frame(models, [metric], grain, by).where(F.col("metric_time").isNotNull())
    last = series.agg(F.max("metric_time")).scalar()
    totals = mx.running_total(series, metric, "metric_time", by, name=f"cumulative_{metric}")
    following = F.lead("metric_time").over(Window.partitionBy(*by).orderBy("metric_time"))
    periods = F.explode(F.sequence("metric_time", F.coalesce("_next", "_last"), F.expr(f"interval {STEPS[grain]}")))
    carried = (totals.withColumn("_next", following).withColumn("_last", last).withColumn("_period", periods)
               .where("_next is null or _period < _next"))
    return carried.select(F.col("_period").alias("metric_time"), *by,
                          F.when(F.col("_period") == F.col("metric_time"), F.col(metric)).alias(metric), f"cumulative_{metric}")
