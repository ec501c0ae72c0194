"""Business analyses over the marts: store and product scorecards, cohorts, segments, baskets,
visit intervals, rolling windows and catalog cost structure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toastline.functions.dates import month_start
from toastline.functions.flags import count_where_or_zero, safe_ratio
from toastline.functions.money import cents_to_dollars
from toastline.functions.text import normalize_name
from toastline.operators import metrics as mx
from toastline.operators.calendar import calendar_from_bounds
from toastline.operators.ranking import with_ranks
from toastline.plans.models import Models
from toastline.session import cut_lineage
from toastline.sources.raw import RawTables, read_raw
from toastline.sources.tables import write_table


def store_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    orders = Models.load(spark, root).silver_orders.where(
        F.col("location_id").isNotNull() & F.col("ordered_at").isNotNull())
    m = mx.metrics_by(orders, ["location_id", month_start("ordered_at").alias("metric_time")],
                      orders=mx.order_count(), order_total=mx.order_total(),
                      item_revenue=F.sum("order_items_subtotal"), order_cost=mx.order_cost(),
                      new_customer_orders=count_where_or_zero(F.col("customer_order_number") == 1))
    return m.select("location_id", "metric_time", "orders", "order_total", "item_revenue", "order_cost",
                    (F.col("item_revenue") - F.col("order_cost")).cast("decimal(38,2)").alias("gross_profit"),
                    "new_customer_orders", mx.ratio("order_total", "orders").alias("average_order_value"))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per product sold: units, revenue, supply cost, margin and its competition rank by revenue.

    The whole-history rank uses the bucketed distributed rank, so no single
    task orders every product; products without revenue rank after all others.
    """
    items = Models.load(spark, root).silver_order_items.where(F.col("product_id").isNotNull())
    per = items.groupBy("product_id").agg(
        F.first("product_name", ignorenulls=True).alias("product_name"), F.count(F.lit(1)).alias("units"),
        mx.revenue().alias("revenue"), F.sum("supply_cost").alias("supply_cost"))
    # One row per product, read by the rank passes: store it once instead of recomputing the mart.
    per = cut_lineage(per)
    margin = (F.col("revenue") - F.col("supply_cost")).cast("decimal(37,2)")
    ranked = with_ranks(per, "product_id", {"_rank": (F.col("revenue"), True)})
    # Products without revenue share the rank after the last ranked one.
    rank = F.coalesce(F.col("_rank"), per.agg(F.count("revenue")).scalar() + 1).cast("int")
    return ranked.select("product_id", "product_name", "units", "revenue", "supply_cost", margin.alias("margin"),
                         safe_ratio(margin, F.col("revenue")).alias("margin_pct"), rank.alias("revenue_rank"))


def top_products_by_month(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The `top` products by units in each month, ties included (rank runs per month over products)."""
    items = Models.load(spark, root).silver_order_items.where(
        F.col("ordered_at").isNotNull() & F.col("product_id").isNotNull())
    per = items.groupBy(month_start("ordered_at").alias("metric_time"), "product_id").agg(
        F.count(F.lit(1)).alias("units"), mx.revenue().alias("revenue"))
    ranked = per.withColumn("rank", F.rank().over(
        Window.partitionBy("metric_time").orderBy(F.col("units").desc())).cast("int"))
    return ranked.where(F.col("rank") <= top)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of each first-order-month cohort, how many customers order in each later month.

    Orders collapse to distinct (customer, month) first, so a customer with a
    huge share of orders contributes one row per month it was active.
    """
    # Customer, day and rows of the order mart are those of bronze orders.
    orders = Models.load(spark, root).bronze_orders.where(
        F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    active = orders.select("customer_id", month_start("ordered_at").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(cohorts, "customer_id")
           .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
           .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers")))
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


DEFAULT_RFM_AS_OF = dt.date(2027, 1, 1)


def customer_rfm_segments(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_RFM_AS_OF) -> DataFrame:
    """Recency, frequency and money scores from 1 to 5 for every ordering customer.

    Scores come from competition ranks over all customers, computed by a
    bucketed distributed rank rather than one globally ordered partition.
    """
    orders = Models.load(spark, root).bronze_orders.where(
        F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    per = orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("ordered_at")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(26,2)").alias("monetary"))
    # One row per customer, read by three rank passes: store it once instead of recomputing the marts.
    per = cut_lineage(per)
    ranked = with_ranks(per, "customer_id", {"_r": (F.col("recency_days"), True),
                                              "_f": (F.col("frequency"), False),
                                              "_m": (F.col("monetary"), False)})

    def score(r: str) -> F.Column:
        return (F.floor(F.lit(5) * (F.col(r) - 1) / F.col("rank_n")) + 1).cast("int")

    return ranked.select("customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
                         "monetary", score("_r").alias("r_score"), score("_f").alias("f_score"),
                         score("_m").alias("m_score"))


def order_baskets(items: DataFrame) -> DataFrame:
    """Distinct (order_id, sku) pairs with both present: several units of a product count once."""
    return (items.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull())
            .select("order_id", "sku").distinct())


def frequent_pairs(baskets: DataFrame, min_orders: int) -> DataFrame:
    """(product_a, product_b, orders_together) held by at least `min_orders` orders, a < b.

    A pair can only reach `min_orders` if both products do, so baskets are
    first cut to products in that many orders. Pairs are formed per order
    from its distinct products, so an order contributes at most
    (distinct products in it)^2 / 2 pairs however many units it holds.
    """
    counts = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n_orders"))
    frequent = counts.where(F.col("n_orders") >= min_orders).select("sku")
    kept = baskets.join(frequent, "sku", "left_semi")
    a = kept.select("order_id", F.col("sku").alias("product_a"))
    b = kept.select(F.col("order_id").alias("_o"), F.col("sku").alias("product_b"))
    pairs = a.join(b, (a.order_id == b._o) & (a.product_a < b.product_b))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
            .where(F.col("orders_together") >= min_orders))


def basket_pair_affinity(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    baskets = order_baskets(RawTables.load(spark, root).items)
    n_total = baskets.agg(F.count_distinct("order_id")).scalar()
    per_sku = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    pairs = frequent_pairs(baskets, min_orders)
    na = per_sku.select(F.col("sku").alias("product_a"), F.col("n").alias("n_a"))
    nb = per_sku.select(F.col("sku").alias("product_b"), F.col("n").alias("n_b"))
    j = pairs.join(na, "product_a").join(nb, "product_b").withColumn("N", n_total)
    support = F.col("orders_together") / F.col("N")
    return j.select("product_a", "product_b", "orders_together", support.alias("support"),
                    (F.col("orders_together") / F.col("n_a")).alias("confidence_a_b"),
                    (F.col("orders_together") / F.col("n_b")).alias("confidence_b_a"),
                    (support / ((F.col("n_a") / F.col("N")) * (F.col("n_b") / F.col("N")))).alias("lift"))


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with two or more distinct order days: day count, mean and longest gap.

    Orders collapse to distinct (customer, day) first; the window then holds
    at most one row per calendar day for any customer.
    """
    orders = Models.load(spark, root).bronze_orders.where(
        F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    days = orders.select("customer_id", F.col("ordered_at").alias("d")).distinct()
    gaps = days.withColumn("_gap", F.datediff("d", F.lag("d").over(Window.partitionBy("customer_id").orderBy("d"))))
    per = gaps.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_days"), F.min("d").alias("_first"),
                                          F.max("d").alias("_last"), F.max("_gap").alias("max_gap_days"))
    return per.where(F.col("order_days") >= 2).select(
        "customer_id", "order_days",
        (F.datediff("_last", "_first") / (F.col("order_days") - 1)).cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"))


def store_rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per store and every day from its first to last order day: orders and value over 7 days.

    Orders aggregate to (store, day) first; the calendar and the window then
    hold one row per store-day, bounded by the calendar.
    """
    orders = Models.load(spark, root).bronze_orders.where(
        F.col("location_id").isNotNull() & F.col("ordered_at").isNotNull())
    daily = orders.groupBy("location_id", F.col("ordered_at").alias("metric_time")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("order_total").alias("_t"))
    bounds = daily.groupBy("location_id").agg(F.min("metric_time").alias("_f"), F.max("metric_time").alias("_l"))
    cal = calendar_from_bounds(bounds, "_f", "_l", ["location_id"])
    filled = cal.join(daily, ["location_id", "metric_time"], "left").withColumn(
        "_dn", F.datediff("metric_time", F.lit(dt.date(1970, 1, 1))))
    w = Window.partitionBy("location_id").orderBy("_dn").rangeBetween(-6, 0)
    return filled.select(
        "location_id", "metric_time",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint").alias("orders_7d"),
        F.coalesce(F.sum("_t").over(w), F.lit(0)).cast("decimal(26,2)").alias("order_total_7d"))


def customer_name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Normalized names held by two or more distinct customer ids, with spelling counts.

    Distinct (id, name) pairs are normalized (NFC, lower case, blanks) in
    Arrow batches; grouping is then done by Spark on the normal form.
    """
    cust = (RawTables.load(spark, root).customers.where(F.col("id").isNotNull() & F.col("name").isNotNull())
            .select("id", "name").distinct())
    normed = cust.withColumn("normalized_name", normalize_name("name")).where(
        F.col("normalized_name").isNotNull() & (F.col("normalized_name") != ""))
    return (normed.groupBy("normalized_name")
            .agg(F.count_distinct("id").alias("n_ids"), F.count_distinct("name").alias("n_spellings"))
            .where(F.col("n_ids") >= 2))


def store_first_90_days(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    models = Models.load(spark, root)
    stores = models.bronze_locations.distinct()
    orders = models.bronze_orders.where(F.col("location_id").isNotNull() & F.col("ordered_at").isNotNull()) \
        .select(F.col("location_id").alias("_lid"), F.col("ordered_at").alias("_d"), "order_total")
    opened = stores.select(F.col("location_id").alias("_sid"), F.col("opened_date").alias("_od")).distinct()
    early = (orders.join(opened, (orders._lid == opened._sid) & (orders._d >= opened._od)
                         & (orders._d <= F.date_add(opened._od, days - 1)))
             .groupBy("_sid", "_od").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("order_total")))
    j = stores.join(early, (stores.location_id == early._sid) & stores.opened_date.eqNullSafe(early._od), "left")
    return j.select("location_id", "location_name", "opened_date",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.col("order_total").cast("decimal(26,2)").alias("order_total"))


def perishable_cost_share(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.load(spark, root)
    per = raw.supplies.groupBy("sku").agg(
        F.sum("cost").alias("_c"), F.coalesce(F.sum(F.when(F.col("perishable"), F.col("cost"))), F.lit(0)).alias("_p"),
        F.coalesce(F.sum(F.when(F.col("perishable").isNull(), F.col("cost"))), F.lit(0)).alias("_u"))
    names = raw.products.select(F.col("sku").alias("_sku"), F.col("name").alias("product_name"))
    j = per.join(names, per.sku == names._sku, "left")
    return j.select("sku", "product_name", cents_to_dollars("_c").cast("decimal(26,2)").alias("supply_cost"),
                    cents_to_dollars("_p").cast("decimal(26,2)").alias("perishable_cost"),
                    cents_to_dollars("_u").cast("decimal(26,2)").alias("unknown_cost"),
                    safe_ratio(F.col("_p"), F.col("_c")).alias("perishable_share"))


def hourly_order_profile(spark: SparkSession, root: str) -> DataFrame:
    orders = RawTables.load(spark, root).orders.where(
        F.col("store_id").isNotNull() & F.col("ordered_at").isNotNull()).distinct()
    return orders.groupBy("store_id", ((F.dayofweek("ordered_at") + 5) % 7 + 1).alias("weekday"),
                          F.hour("ordered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_total").alias("avg_total_cents"))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal), with `copies`: how many input rows equal it."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def raw_orders_deduplicated(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    return write_table(deduplicate_rows(RawTables.load(spark, root).orders), "orders_deduplicated", table_root)


def customer_latest_record(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer id: its newest delivered name, and when it was last delivered.

    A later record without a name does not erase a known one. Of several names delivered at the same
    time the greatest as text counts.
    """
    records = read_raw(spark, root, "raw_customer_deliveries").where(F.col("id").isNotNull())
    newest = F.max(F.when(F.col("name").isNotNull(), F.struct("delivered_at", "name")))
    return records.groupBy("id").agg(newest["name"].alias("name"), F.max("delivered_at").alias("last_delivered_at"))


def name_versions(records: DataFrame) -> DataFrame:
    """Each id's names over time: version, name, valid_from, valid_to (null for the last), is_current.

    Consecutive deliveries of the same name are one version; a name that comes back is a new one.
    """
    # All steps work within an id, so records are sent to its task once.
    named = (records.where(F.col("id").isNotNull() & F.col("name").isNotNull()).repartition("id")
             .groupBy("id", "delivered_at").agg(F.max("name").alias("name")))
    in_time = Window.partitionBy("id").orderBy("delivered_at")
    changes = (named.withColumn("_before", F.lag("name").over(in_time))
               .where(F.col("_before").isNull() | (F.col("_before") != F.col("name"))))
    until = F.lead("delivered_at").over(in_time)
    return changes.select("id", F.row_number().over(in_time).alias("version"), "name",
                          F.col("delivered_at").alias("valid_from"), until.alias("valid_to"),
                          until.isNull().alias("is_current"))


def customer_name_history(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Write and return every customer's names with the period in which each was valid.

    The history follows from the delivery log alone, so loading a delivery again changes nothing, and
    a later one closes the current version and adds the next.
    """
    return write_table(name_versions(read_raw(spark, root, "raw_customer_deliveries")), "customer_name_history",
                       table_root)


def open_minutes(hours: DataFrame) -> DataFrame:
    """Minutes that each store is open per weekday and hour; overlapping periods count once."""
    minute = F.explode(F.sequence(F.greatest("opens_minute", F.lit(0)), F.least("closes_minute", F.lit(1440)) - 1))
    periods = hours.where("opens_minute < closes_minute and opens_minute < 1440 and closes_minute > 0")
    return (periods.select("store_id", F.col("weekday").cast("int").alias("weekday"), minute.alias("minute")).distinct()
            .groupBy("store_id", "weekday", F.floor(F.col("minute") / 60).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).cast("int").alias("open_minutes")))


def store_hourly_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Orders per store, weekday and hour beside the open minutes, for planning shifts and hours.

    `days` counts the dates of that weekday between the store's first and last order. Orders are counted
    per date and hour first, so everything after that is as small as the calendar.
    """
    orders = RawTables.load(spark, root).orders.where("store_id is not null and ordered_at is not null").distinct()
    hourly = orders.groupBy("store_id", F.to_date("ordered_at").alias("date"), F.hour("ordered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"))
    span = hourly.groupBy("store_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    taken = hourly.groupBy("store_id", (F.weekday("date") + 1).alias("weekday"), "hour").agg(F.sum("orders").alias("orders"))
    both = (open_minutes(read_raw(spark, root, "raw_store_hours")).join(taken, ["store_id", "weekday", "hour"], "full")
            .join(span, "store_id", "left"))
    until_first = F.pmod(F.col("weekday") - 1 - F.weekday("first"), F.lit(7))
    days = F.floor((F.date_diff("last", "first") - until_first + 7) / 7)
    return both.select("store_id", "weekday", "hour", F.coalesce("open_minutes", F.lit(0)).alias("open_minutes"),
                       F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                       F.coalesce(days, F.lit(0)).cast("bigint").alias("days")).withColumn(
        "orders_per_open_hour", F.try_divide(F.col("orders").cast("double"), F.col("days") * F.col("open_minutes") / 60))
