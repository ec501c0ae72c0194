"""Metric reports: saved exports, time series and dimensional slices over the marts.

Each job takes the folder of raw tables, builds the marts it needs lazily and
returns one DataFrame; export jobs also write their report as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toastline.functions.dates import GRAINS, period_start
from toastline.operators import metrics as mx
from toastline.operators.calendar import calendar_from_bounds
from toastline.operators.joins import left_join_spread_nulls, salted_left_join
from toastline.operators.marts import orders_beside_item_totals
from toastline.plans.models import Models
from toastline.sources.tables import write_table


def _cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


# ---- saved reports ----

def revenue_metrics(models: Models) -> DataFrame:
    """Per order day: revenue, food revenue and drink revenue (undated items as one NULL day)."""
    return mx.metrics_by_time(models.silver_order_items, "ordered_at", "day",
                              revenue=mx.revenue(), food_revenue=mx.food_revenue(),
                              drink_revenue=mx.drink_revenue())


def order_metrics(models: Models) -> DataFrame:
    """Per order day: orders, new-customer orders, order value, food orders and drink orders."""
    return mx.metrics_by_time(models.silver_orders, "ordered_at", "day",
                              orders=mx.order_count(), new_customer_orders=mx.new_customer_orders(),
                              order_total=mx.order_total(), food_orders=mx.food_orders(),
                              drink_orders=mx.drink_orders())


def customer_order_metrics(models: Models) -> DataFrame:
    """Per customer id: lifetime orders, lifetime spend before tax and average order value."""
    m = mx.metrics_by(models.gold_customers, ["customer_id"],
                      count_lifetime_orders=mx.lifetime_orders(),
                      lifetime_spend_pretax=mx.lifetime_spend_pretax())
    m = _cast(m, {"lifetime_spend_pretax": "decimal(26,2)"})
    return m.withColumn("average_order_value", mx.ratio("lifetime_spend_pretax", "count_lifetime_orders"))


def revenue_metrics_export(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    return write_table(revenue_metrics(Models.load(spark, root)), "revenue_metrics", table_root)


def order_metrics_export(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    return write_table(order_metrics(Models.load(spark, root)), "order_metrics", table_root)


def customer_order_metrics_export(spark: SparkSession, root: str,
                                  table_root: str | None = None) -> DataFrame:
    return write_table(customer_order_metrics(Models.load(spark, root)), "customer_order_metrics",
                       table_root)


# ---- single metrics ----

def order_cost_by_day(spark: SparkSession, root: str) -> DataFrame:
    return mx.metrics_by_time(Models.load(spark, root).orders_with_item_totals, "ordered_at", "day",
                              order_cost=mx.order_cost())


def median_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    return mx.metrics_by_time(Models.load(spark, root).silver_order_items, "ordered_at", "month",
                              dated_only=True, median_revenue=mx.median_price())


def revenue_mix_pct_by_day(spark: SparkSession, root: str) -> DataFrame:
    daily = revenue_metrics(Models.load(spark, root))
    return daily.select("metric_time",
                        mx.ratio("food_revenue", "revenue").alias("food_revenue_pct"),
                        mx.ratio("drink_revenue", "revenue").alias("drink_revenue_pct"))


def revenue_growth_mom(spark: SparkSession, root: str) -> DataFrame:
    monthly = mx.metrics_by_time(Models.load(spark, root).silver_order_items, "ordered_at", "month",
                                 dated_only=True, revenue=mx.revenue())
    with_prev = mx.prior_period(monthly, "revenue", months=1, name="revenue_prev_month")
    growth = F.try_divide(((F.col("revenue") - F.col("revenue_prev_month")) * 100).cast("double"),
                          F.when(F.col("revenue_prev_month") != 0, F.col("revenue_prev_month").cast("double")))
    return with_prev.select("metric_time", "revenue", "revenue_prev_month", growth.alias("revenue_growth_mom"))


def order_gross_profit_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue, order cost and their difference per month of the order day.

    Items are totalled once per order and both measures come from those totals. Each order row brings
    its items' revenue once; its cost counts once per delivered row of the order, as in the order mart.
    Items without an order fall into the undated group.
    """
    models = Models.load(spark, root)
    orders = orders_beside_item_totals(models.bronze_orders.select("order_id", "ordered_at"), models.priced_items, "full")
    both = orders.groupBy(period_start("ordered_at", "month").alias("metric_time")).agg(
        F.sum("order_items_subtotal").cast("decimal(26,2)").alias("revenue"),
        F.sum(F.col("order_cost") * F.col("delivered")).cast("decimal(38,2)").alias("order_cost"))
    return both.select("*", (F.col("revenue") - F.col("order_cost")).cast("decimal(38,2)").alias("order_gross_profit"))


def daily_dated_revenue(models: Models) -> DataFrame:
    return mx.metrics_by_time(models.silver_order_items, "ordered_at", "day", dated_only=True,
                              revenue=mx.revenue(), items=mx.order_count())


def _sales_calendar(daily: DataFrame) -> DataFrame:
    bounds = daily.agg(F.min("metric_time").alias("first"), F.max("metric_time").alias("last"))
    return calendar_from_bounds(bounds, "first", "last")


def cumulative_revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Revenue to date on every day from the first to the last sale day, carried over gaps.

    The running sum runs over one row per calendar day (already aggregated),
    so its single ordered partition is bounded by the calendar, not the data.
    """
    daily = daily_dated_revenue(Models.load(spark, root))
    filled = _sales_calendar(daily).join(daily, "metric_time", "left")
    run = mx.running_total(filled, "revenue", "metric_time", name="cumulative_revenue")
    return run.select("metric_time", F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"))


def cumulative_revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue to date per store, on every day from its first sale to the last sale of any store.

    Revenue is summed per order before orders meet their store, and per store and day before days are
    filled in, so the running sum sees calendar-bounded rows only.
    """
    models = Models.load(spark, root)
    per_order = (models.silver_order_items.where(F.col("ordered_at").isNotNull() & F.col("order_id").isNotNull())
                 .groupBy("order_id", "ordered_at").agg(F.sum("product_price").alias("revenue")))
    stores = models.bronze_orders.where(F.col("location_id").isNotNull()).select("order_id", "location_id")
    daily = (per_order.join(stores, "order_id").groupBy("location_id", F.col("ordered_at").alias("metric_time"))
             .agg(F.sum("revenue").alias("revenue")))
    last = daily.agg(F.max("metric_time")).scalar()
    bounds = daily.groupBy("location_id").agg(F.min("metric_time").alias("first")).withColumn("last", last)
    days = calendar_from_bounds(bounds, "first", "last", ["location_id"])
    to_date = Window.partitionBy("location_id").orderBy("metric_time")
    total = F.sum(F.coalesce("revenue", F.lit(0))).over(to_date).cast("decimal(38,2)")
    return days.join(daily, ["location_id", "metric_time"], "left").select(
        "location_id", "metric_time", total.alias("cumulative_revenue"))


def daily_revenue_calendar_filled(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_dated_revenue(Models.load(spark, root))
    filled = _sales_calendar(daily).join(daily, "metric_time", "left")
    return filled.select("metric_time", "revenue", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def large_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    # Order rows and totals of the order mart are those of bronze orders.
    return mx.metrics_by_time(Models.load(spark, root).bronze_orders, "ordered_at", "day",
                              large_orders=mx.large_orders())


def tax_paid_by_month(spark: SparkSession, root: str) -> DataFrame:
    orders = Models.load(spark, root).bronze_orders
    return mx.metrics_by(orders, [period_start("ordered_at", "month").alias("metric_time"), "location_id"],
                         tax_paid=mx.tax_paid())


def customers_by_type(spark: SparkSession, root: str) -> DataFrame:
    return mx.metrics_by(Models.load(spark, root).gold_customers, ["customer_type"],
                         customers=mx.customers(), count_lifetime_orders=mx.lifetime_orders(),
                         lifetime_spend=mx.lifetime_spend())


def average_tax_rate(spark: SparkSession, root: str) -> DataFrame:
    return mx.metrics_by(Models.load(spark, root).bronze_locations, [],
                         average_tax_rate=mx.average_tax_rate(), store_rows=mx.order_count(),
                         rated_rows=F.count("tax_rate"))


def lifetime_value_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    m = mx.metrics_by(Models.load(spark, root).gold_customers,
                      [period_start("first_ordered_at", "month").alias("metric_time")],
                      lifetime_spend_pretax=mx.lifetime_spend_pretax(),
                      count_lifetime_orders=mx.lifetime_orders())
    return m.withColumn("average_order_value", mx.ratio("lifetime_spend_pretax", "count_lifetime_orders"))


def order_metrics_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """Order metrics per week, month, quarter and year, rolled up from one daily aggregate.

    The orders are scanned and aggregated once to day grain; every coarser
    grain re-aggregates those daily rows, which are additive and few.
    """
    daily = mx.metrics_by_time(Models.load(spark, root).silver_orders, "ordered_at", "day",
                               dated_only=True, orders=mx.order_count(), order_total=mx.order_total(),
                               new_customer_orders=mx.new_customer_orders(), large_orders=mx.large_orders())
    grains = [g for g in GRAINS if g != "day"]
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"),
                                           period_start("metric_time", g).alias("period")) for g in grains]))
    rolled = daily.select("*", periods.alias("_p")).groupBy(F.col("_p.grain").alias("grain"),
                                                           F.col("_p.period").alias("metric_time")).agg(
        F.sum("orders").alias("orders"), F.sum("order_total").alias("order_total"),
        F.sum("new_customer_orders").alias("new_customer_orders"), F.sum("large_orders").alias("large_orders"))
    return _cast(rolled, {"order_total": "decimal(26,2)"})


def enrich_order_items(models: Models) -> DataFrame:
    """Each mart item with its order's customer, customer type, store name and tax rate.

    Order day, customer type and store are brought together at order grain
    first (orders are fewer than items), then items join that once on order_id,
    with NULL order ids spread; every match repeats the row, as the
    item-to-order-to-dimension chain does. The customer join salts hot customer
    ids, so one account's orders do not land in one task.
    """
    orders = models.bronze_orders.select("order_id", "customer_id", "location_id")
    ctype = models.gold_customers.select("customer_id", "customer_type")
    locs = models.bronze_locations.select(F.col("location_id").alias("_lid"), "location_name", "tax_rate")
    # A shared guest account can hold a large share of orders: its key is salted over many tasks.
    orders_ext = (salted_left_join(orders, ctype, "customer_id")
                  .join(locs, F.col("location_id") == locs._lid, "left").drop("_lid"))
    days = models.bronze_orders.where(F.col("order_id").isNotNull()).select("order_id", "ordered_at")
    joined = left_join_spread_nulls(models.priced_items, days.join(orders_ext, "order_id"), "order_id", "order_item_id")
    return joined.select("order_item_id", "order_id", "product_id", "ordered_at", "product_price",
                         "is_food_item", "is_drink_item", "customer_id", "location_id", "customer_type",
                         "location_name", "tax_rate")


def order_items_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich_order_items(Models.load(spark, root))


def revenue_by_location_month(spark: SparkSession, root: str) -> DataFrame:
    enriched = enrich_order_items(Models.load(spark, root))
    m = mx.metrics_by(enriched, ["location_id", "location_name",
                                 period_start("ordered_at", "month").alias("metric_time")],
                      revenue=mx.revenue(), food_revenue=mx.food_revenue(), items=mx.order_count())
    return m.withColumn("food_revenue_pct", mx.ratio("food_revenue", "revenue"))


def revenue_by_product_type_year(spark: SparkSession, root: str) -> DataFrame:
    models = Models.load(spark, root)
    types = models.bronze_products.select(F.col("product_id").alias("_pid"), "product_type")
    items = models.silver_order_items
    typed = items.join(types, items.product_id == types._pid, "left")
    return mx.metrics_by(typed, ["product_type", F.year("ordered_at").alias("year")],
                         units=mx.order_count(), revenue=mx.revenue(), median_price=mx.median_price())


def orders_by_customer_type_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, value and first orders per month and customer label (new or returning).

    Orders are summed per (customer, month) before the label is attached: the
    measures are additive, and a customer holding a large share of all orders
    becomes one row per month instead of a hot join key. Each matching customer
    row repeats the sums, as a row-level join would; no match gives a NULL label.
    """
    models = Models.load(spark, root)
    per = models.silver_orders.groupBy("customer_id", period_start("ordered_at", "month").alias("metric_time")).agg(
        mx.order_count().alias("orders"), mx.order_total().alias("order_total"),
        mx.new_customer_orders().alias("first_orders"))
    ctype = models.gold_customers.select(F.col("customer_id").alias("_cid"), "customer_type")
    paired = per.join(ctype, per.customer_id == ctype._cid, "left")
    out = paired.groupBy("customer_type", "metric_time").agg(
        F.sum("orders").alias("orders"), F.sum("order_total").alias("order_total"),
        F.sum("first_orders").alias("first_orders"))
    return _cast(out, {"orders": "bigint", "order_total": "decimal(26,2)", "first_orders": "bigint"})


def supply_cost_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each supply consumed by the items sold, per month of the order day.

    Items are counted per (product, month) first; only those counts meet the
    supply rows of each product, so the large side never repeats per supply.
    An item that was delivered several times, or whose order was, counts once. Repeated supply rows
    count each time, as in the product cost total.
    """
    models = Models.load(spark, root)
    items = (models.silver_order_items.where(F.col("ordered_at").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("order_item_id").agg(F.min("product_id").alias("product_id"), F.min("ordered_at").alias("ordered_at")))
    sold = items.groupBy("product_id", period_start("ordered_at", "month").alias("metric_time")).agg(
        F.count(F.lit(1)).alias("_units"))
    supplies = models.bronze_supplies.select(F.col("product_id").alias("_pid"), "supply_id", "supply_name",
                                             "supply_cost", "is_perishable_supply")
    used = sold.join(supplies, sold.product_id == supplies._pid, "inner")
    return used.groupBy("metric_time", "supply_id").agg(
        F.sum("_units").alias("units_used"),
        F.sum(F.col("supply_cost") * F.col("_units")).cast("decimal(38,2)").alias("supply_cost"))
