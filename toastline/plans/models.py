"""The model graph: raw tables -> bronze -> silver -> gold, built lazily as DataFrames.

`Models` composes the operators once per session; each property is a lazy
DataFrame, so reports that share a mart share its plan. `build_models` writes
every model as a table, which is what a scheduled run does.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.operators import bronze as b
from toastline.operators import marts as m
from toastline.operators.calendar import DEFAULT_DAYS, DEFAULT_START, time_spine
from toastline.sources.raw import RawTables
from toastline.sources.tables import write_table


class Models:
    def __init__(self, raw: RawTables, money_rule: str = "exact", day_rule: str = "exact"):
        self.raw = raw
        self.money_rule = money_rule
        self.day_rule = day_rule

    @classmethod
    def load(cls, spark: SparkSession, root: str, **rules: str) -> "Models":
        return cls(RawTables.load(spark, root), **rules)

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return b.bronze_customers(self.raw.customers)

    @cached_property
    def bronze_locations(self) -> DataFrame:
        return b.bronze_locations(self.raw.stores, self.day_rule)

    @cached_property
    def bronze_order_items(self) -> DataFrame:
        return b.bronze_order_items(self.raw.items)

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return b.bronze_orders(self.raw.orders, self.money_rule, self.day_rule)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return b.bronze_products(self.raw.products, self.money_rule)

    @cached_property
    def bronze_supplies(self) -> DataFrame:
        return b.bronze_supplies(self.raw.supplies, self.money_rule)

    @cached_property
    def silver_locations(self) -> DataFrame:
        return b.silver_locations(self.bronze_locations)

    @cached_property
    def silver_products(self) -> DataFrame:
        return b.silver_products(self.bronze_products)

    @cached_property
    def silver_supplies(self) -> DataFrame:
        return b.silver_supplies(self.bronze_supplies)

    @cached_property
    def product_supply_cost(self) -> DataFrame:
        return m.product_supply_cost(self.bronze_supplies)

    @cached_property
    def priced_items(self) -> DataFrame:
        # The silver product and supply dimensions are copies of these bronze tables.
        return m.priced_items(self.bronze_order_items, self.bronze_products, self.bronze_supplies)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return m.silver_order_items(self.bronze_order_items, self.bronze_orders, self.bronze_products,
                                    self.bronze_supplies)

    @cached_property
    def order_item_summary(self) -> DataFrame:
        return m.order_item_summary(self.silver_order_items)

    @cached_property
    def orders_with_item_totals(self) -> DataFrame:
        """The order mart without customer order numbers, for metrics that do not use them."""
        return m.orders_with_item_totals(self.bronze_orders, self.priced_items)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return m.silver_orders(self.bronze_orders, self.priced_items)

    @cached_property
    def customer_order_summary(self) -> DataFrame:
        # The order mart has exactly the bronze order rows and the summary reads only bronze
        # columns, so it is taken from bronze orders: no item join and no order numbering needed.
        return m.customer_order_summary(self.bronze_orders)

    @cached_property
    def gold_customers(self) -> DataFrame:
        return m.gold_customers(self.bronze_customers, self.customer_order_summary)


# Models in build order, in waves: the models of one wave depend only on earlier waves.
BUILD_WAVES = (
    ("bronze_customers", "bronze_locations", "bronze_order_items", "bronze_orders", "bronze_products",
     "bronze_supplies"),
    ("silver_locations", "silver_products", "silver_supplies", "silver_order_items", "gold_customers"),
    ("silver_orders",),
)
BUILD_ORDER = tuple(m for wave in BUILD_WAVES for m in wave)


def build_models(raw: RawTables, table_root: str | None = None, money_rule: str = "exact",
                 day_rule: str = "exact", spine_start: dt.date = DEFAULT_START,
                 spine_days: int = DEFAULT_DAYS) -> Models:
    """Write every model as a table in dependency order, replacing earlier contents.

    Each model is read back from its written table before later models use
    it, so they start from stored data instead of recomputing the lineage
    (and a lost executor only re-runs the current model). Independent models
    of one wave are written by concurrent Spark jobs.
    Returns a `Models` whose properties are the written tables.
    """
    built = Models(raw, money_rule, day_rule)
    spark = raw.orders.sparkSession

    def store(name: str) -> DataFrame:
        if name == "metricflow_time_spine":
            return write_table(time_spine(spark, spine_start, spine_days), name, table_root)
        return write_table(getattr(built, name), name, table_root)

    for i, wave in enumerate(BUILD_WAVES):
        names = list(wave) + (["metricflow_time_spine"] if i == 0 else [])
        # Build the lazy plans on this thread; only the writes run concurrently.
        for name in wave:
            getattr(built, name)
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            stored = dict(zip(names, pool.map(store, names)))
        # Properties are cached per instance: replacing an entry with its stored table makes
        # every later model read that table instead of its lineage.
        for name in wave:
            built.__dict__[name] = stored[name]
        if i == 0:
            built.__dict__["time_spine"] = stored["metricflow_time_spine"]
    return built


# ---- registered jobs: (spark, raw table folder) -> DataFrame ----

def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).bronze_customers


def bronze_locations(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).bronze_locations


def bronze_locations_legacy_day(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root, day_rule="legacy").bronze_locations


def bronze_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).bronze_order_items


def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).bronze_orders


def bronze_orders_whole_dollars(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root, money_rule="whole").bronze_orders


def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).bronze_products


def bronze_supplies(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).bronze_supplies


def product_supply_cost(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).product_supply_cost


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).silver_order_items


def order_item_summary(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).order_item_summary


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).silver_orders


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).customer_order_summary


def gold_customers(spark: SparkSession, root: str) -> DataFrame:
    return Models.load(spark, root).gold_customers


def time_spine_job(spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                   days: int = DEFAULT_DAYS, table_root: str | None = None) -> DataFrame:
    """Write the calendar table; alongside it, count dated raw orders falling outside it.

    The count is returned as the DataFrame attribute-free companion table
    `time_spine_orders_outside` (one row), written next to the calendar.
    """
    spine = write_table(time_spine(spark, start, days), "metricflow_time_spine", table_root)
    orders = RawTables.load(spark, root).orders
    last = start + dt.timedelta(days=days - 1)
    d = F.col("ordered_at").cast("date")
    outside = orders.where(F.col("ordered_at").isNotNull() & ((d < F.lit(start)) | (d > F.lit(last)))) \
        .agg(F.count(F.lit(1)).alias("orders_outside_calendar"))
    write_table(outside, "time_spine_orders_outside", table_root)
    return spine


def model_build_run(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Build and write all models plus the calendar; return the stored customer mart."""
    return build_models(RawTables.load(spark, root), table_root).gold_customers
