"""Upkeep of the item, order and customer marts from deliveries of new orders and items.

Every delivery changes the stored marts to what a full build over all deliveries would give, and
rewrites only what it affects:

- Items lie in a part per year of their order. New pairs of an item and an order row are added. Items
  without an order wait in a part of their own until one arrives.
- Orders lie in a part per month. A month is rewritten if one of its orders gets new totals or a new
  place among its customer's orders. New items are added to the totals that an order has.
- Customers lie in parts by their id. Their totals are kept, so a delivery only adds to them.

Rows are joined by packed ids, and each stored order is moved once per delivery. Orders that are
delivered again are few; they are found first, and what they need is looked up for them alone, in the
months that they lie in.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from toastline.functions.flags import positive_flag
from toastline.functions.keys import packed_id, unpacked_id
from toastline.operators import marts
from toastline.plans.models import Models
from toastline.session import cut_lineage
from toastline.sources.parts import PartedTables
from toastline.sources.raw import RawTables

ITEMS, ORDERS, CUSTOMERS, TOTALS = "silver_order_items", "silver_orders", "gold_customers", "customer_totals"
UNDATED = "0000-00"  # orders without a day come first
WAITING, NO_ORDER = "waiting", "no-order"  # items whose order may still come; items that name none
CUSTOMER_PARTS = 64
ROWS_PER_TASK = 1_000_000
ITEM_TOTALS = ("order_cost", "order_items_subtotal", "count_food_items", "count_drink_items", "count_order_items")
_MONEY = DecimalType(26, 2)
TOTALS_SCHEMA = StructType([
    StructField("customer_id", StringType()), StructField("order_rows", LongType()),
    StructField("count_lifetime_orders", LongType()), StructField("first_ordered_at", DateType()),
    StructField("last_ordered_at", DateType()), StructField("lifetime_spend_pretax", _MONEY),
    StructField("lifetime_tax_paid", _MONEY), StructField("lifetime_spend", _MONEY)])


def _month(day: str) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED))


def _year(day: str) -> Column:
    return F.substring(_month(day), 1, 4)


def _customer_part(customer: str) -> Column:
    return F.format_string("%02d", F.pmod(F.xxhash64(customer), F.lit(CUSTOMER_PARTS)))


def _values(rows: DataFrame, column: str) -> set[str]:
    """Distinct names of parts, of which there are few."""
    return {row[0] for row in rows.select(column).distinct().collect()}


def _sizes(orders: DataFrame) -> dict[str, int]:
    """Rows per month."""
    return dict(orders.groupBy(_month("ordered_at")).count().collect())


def apply_delivery(tables: PartedTables, raw: RawTables, delivery: str, customers_changed: bool = False) -> None:
    """Bring the stored marts up to date with one delivery, unless it was applied before.

    The orders and items of `raw` are those delivered now; its customers, products and supplies are
    whole tables. With `customers_changed` all customers are written anew, not only those who ordered.
    Items keep the price and cost they had when delivered. A delivery that failed can be applied again.
    """
    if delivery in tables.applied:
        return
    models = Models(raw)
    stored = tables.read(ORDERS, models.silver_orders.schema)
    repeated = _repeated_orders(tables, stored, models.bronze_orders)
    numbered = _number_orders(tables, stored, models.bronze_orders)
    added = _update_items(tables, models, stored, repeated)
    _update_orders(tables, models, numbered, repeated, added)
    _update_customers(tables, models, repeated, customers_changed)
    tables.commit(delivery)


def _month_number(part: str) -> int:
    """Months up to that of a part, 0 for orders without a day."""
    year, month = part.rsplit("-", 1)
    return int(year) * 12 + int(month)


def _repeated_orders(tables: PartedTables, stored: DataFrame, orders: DataFrame) -> DataFrame:
    """All rows, stored and new, of orders that have several and come again or lie in several months."""
    key = packed_id("order_id").alias("_key")
    month = F.coalesce(F.year("ordered_at") * 12 + F.month("ordered_at"), F.lit(0)).alias("_month")
    rows = stored.select(key, month, F.lit(0).alias("_new")).union(orders.select(key, month, F.lit(1)))
    several = cut_lineage(
        rows.where("_key is not null").groupBy("_key").agg(
            F.max("_new").alias("_new"), F.min("_new").alias("_unseen"), F.count("*").alias("_n"),
            F.min("_month").alias("_least"), F.max("_month").alias("_most"))
        .where("(_new = 1 and _n > 1) or _least != _most"), "repeated-orders")
    spans = several.where("_unseen = 0").select("_least", "_most").distinct().collect()
    months = {part for part in tables.parts(ORDERS) if any(least <= _month_number(part) <= most for least, most in spans)}
    several = several.select("_key")
    known = tables.read(ORDERS, stored.schema, months)
    both = known.select("order_id", "customer_id", "ordered_at", *ITEM_TOTALS, F.lit(False).alias("_new")).unionByName(
        orders.select("order_id", "customer_id", "ordered_at", F.lit(True).alias("_new")), allowMissingColumns=True)
    return cut_lineage(both.withColumn("_key", packed_id("order_id")).join(several, "_key", "left_semi"), "repeated-rows")


def _number_orders(tables: PartedTables, stored: DataFrame, orders: DataFrame) -> DataFrame:
    """The new orders with their place among their customers' orders, and the stored orders that come
    after a new one, with the place that they had in `_before`."""
    start = F.lit("0001-01-01").cast("date")  # sorts like a missing day
    first = orders.groupBy("customer_id").agg(F.min(F.coalesce("ordered_at", start)).alias("_first"))
    known = tables.read(TOTALS, TOTALS_SCHEMA).select(
        F.col("customer_id").alias("_known"), "order_rows", F.coalesce("last_ordered_at", start).alias("_last"))
    begun = cut_lineage(first.join(known, F.col("customer_id").eqNullSafe(F.col("_known"))).drop("_known"), "begun")
    late = cut_lineage(begun.where("_first <= _last").select(F.col("customer_id").alias("_who"), "_first"), "late")
    same = F.col("customer_id").eqNullSafe(F.col("_who"))
    moved = cut_lineage(stored.join(late, same & (F.coalesce("ordered_at", start) >= F.col("_first"))).select(
        *orders.columns, F.col("customer_order_number").alias("_before")), "later-orders")
    after = moved.groupBy(F.col("customer_id").alias("_who")).agg(F.count("*").alias("_after"))
    offsets = begun.join(after, same, "left").select(
        "customer_id", (F.col("order_rows") - F.coalesce("_after", F.lit(0))).alias("_offset"))
    rows = orders.withColumn("_before", F.lit(None).cast("int")).unionByName(moved)
    return cut_lineage(marts.customer_order_number(rows, offsets), "numbered-orders", "zstd")


def _with_days(items: DataFrame, days: DataFrame) -> DataFrame:
    """Items with the day of each row of their order; `_matched` is NULL where there is none.

    Items that name no order match nothing; their own ids spread them over all tasks.
    """
    item = packed_id("order_item_id")
    keyed = items.withColumns({"_named": F.col("order_id").isNotNull(), "_to": F.coalesce(packed_id("order_id"), item),
                               "_item": item}).drop("order_id", "order_item_id")
    return keyed.join(days, F.col("_named") & (F.col("_to") == F.col("_key")), "left").withColumns(
        {"order_id": F.when(F.col("_named"), unpacked_id("_to")), "order_item_id": unpacked_id("_item")}).drop(
        "_named", "_to", "_key", "_item")


def _update_items(tables: PartedTables, models: Models, stored: DataFrame, repeated: DataFrame) -> DataFrame:
    """Store the new pairs of an item and an order row, and return them."""
    schema = StructType(models.silver_order_items.schema.fields)
    day = [packed_id("order_id").alias("_key"), "ordered_at", F.lit(True).alias("_matched")]
    days = models.bronze_orders.select(*day)
    arrived = marts.priced_items(_with_days(models.bronze_order_items, stored.select(*day).union(days)),
                                 models.bronze_products, models.bronze_supplies)
    waited = _with_days(tables.read(ITEMS, schema, [WAITING]).drop("ordered_at"), days)
    # An order that came before and comes again: each of its items meets the new rows too. The items are
    # stored once for each row that the order had.
    came = repeated.where("_new").select("order_id", "ordered_at")
    again = repeated.where("not _new").join(came, "order_id", "left_semi")
    had = again.groupBy("order_id").agg(F.count("*").alias("_had"))
    names = [name for name in schema.names if name != "ordered_at"]
    years = _values(again.select(_year("ordered_at").alias("part")), "part")
    before = (tables.read(ITEMS, schema, years).join(had, "order_id").groupBy(*names, "_had").agg(F.count("*").alias("_n"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), (F.col("_n") / F.col("_had")).cast("int"))))
              .select(*names).join(came, "order_id").withColumn("_matched", F.lit(True)))
    rows = arrived.unionByName(waited, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
    part = F.when(F.col("_matched"), _year("ordered_at")).when(F.col("order_id").isNull(), NO_ORDER).otherwise(WAITING)
    written = tables.write(ITEMS, rows.select(*schema.names, part.alias("part")), replaced={WAITING})
    paths = [path for name, path in written.items() if name not in (WAITING, NO_ORDER)]
    for name in tables.crowded(ITEMS):
        tables.write(ITEMS, tables.read(ITEMS, schema, [name]).withColumn("part", F.lit(name)), replaced=[name])
    return tables.spark.read.schema(schema).parquet(*paths) if paths else tables.spark.createDataFrame([], schema)


def _update_orders(tables: PartedTables, models: Models, numbered: DataFrame, repeated: DataFrame, added: DataFrame) -> None:
    schema = models.silver_orders.schema
    orders = numbered.where("_before is null").drop("_before")
    sizes = Counter(_sizes(orders))
    moved = cut_lineage(numbered.where("_before != customer_order_number").select(
        F.col("customer_id").alias("_who"), "_before", F.col("customer_order_number").alias("_number"),
        _month("ordered_at").alias("part")), "moved-orders")
    months = repeated.select("_key", _month("ordered_at").alias("_month")).distinct()
    # New rows of an order start from the totals that its stored rows have.
    had = repeated.where("not _new").select("order_id", *ITEM_TOTALS).dropDuplicates(["order_id"])
    orders = orders.join(had, "order_id", "left")
    # What each new item adds to its order, in every month that has a row of it.
    gains = added.select(
        packed_id("order_id").alias("_key"), _month("ordered_at").alias("part"), F.col("supply_cost").alias("_order_cost"),
        F.col("product_price").alias("_order_items_subtotal"),
        *[F.when(condition, 1).otherwise(0).alias(f"_{name}") for name, condition in (
            ("count_food_items", F.col("is_food_item") == 1), ("count_drink_items", F.col("is_drink_item") == 1),
            ("count_order_items", F.col("order_item_id").isNotNull()))])
    gains = gains.join(months, "_key", "left").withColumn("part", F.coalesce("_month", "part")).drop("_month")

    changed = _values(gains.select("part").union(moved.select("part")), "part") | set(sizes)
    stored = tables.read(ORDERS, schema, changed)
    sizes.update(_sizes(stored))
    largest = max(sizes.values(), default=0)
    same = F.col("customer_id").eqNullSafe(F.col("_who")) & (F.col("customer_order_number") == F.col("_before"))
    stored = (stored.join(moved.drop("part"), same, "left")
              .withColumn("customer_order_number", F.coalesce("_number", "customer_order_number")).drop("_who", "_before", "_number"))
    rows = stored.unionByName(orders, allowMissingColumns=True).drop("is_food_order", "is_drink_order").withColumns(
        {"_key": packed_id("order_id"), "_customer": packed_id("customer_id"), "part": _month("ordered_at"), "_order": F.lit(True)})
    # Orders and gains of a month meet in as many tasks as its size asks for, which also write it.
    share = F.pmod(F.xxhash64("_key"), F.lit(1 + largest // ROWS_PER_TASK))
    together = (rows.drop("order_id", "customer_id").unionByName(gains, allowMissingColumns=True)
                .withColumn("_share", share).repartition("part", "_share"))
    own = Window.partitionBy("part", "_share", "_key")
    renewed = together.withColumns({f"_{name}": F.sum(f"_{name}").over(own) for name in ITEM_TOTALS}).where("_order").withColumns(
        {name: F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}").cast(schema[name].dataType) for name in ITEM_TOTALS}
        | {"order_id": unpacked_id("_key"), "customer_id": unpacked_id("_customer")})
    renewed = renewed.withColumns({"is_food_order": positive_flag("count_food_items"),
                                   "is_drink_order": positive_flag("count_drink_items")})
    tables.write(ORDERS, renewed.select(*schema.names, "part"), replaced=changed)


def _update_customers(tables: PartedTables, models: Models, repeated: DataFrame, everyone: bool) -> None:
    orders = models.bronze_orders
    everyone = everyone or not tables.parts(CUSTOMERS)
    changed = _values(orders.select(_customer_part("customer_id").alias("part")), "part")
    # An order counts once for a customer, however often it is delivered. Those that come several times
    # are counted apart.
    several = repeated.select(F.col("order_id").alias("_id")).distinct()
    added = orders.join(several, F.col("order_id") == F.col("_id"), "left").select(
        "customer_id", F.lit(1).alias("order_rows"),
        F.when(F.col("order_id").isNotNull() & F.col("_id").isNull(), 1).otherwise(0).alias("count_lifetime_orders"),
        F.col("ordered_at").alias("first_ordered_at"), F.col("ordered_at").alias("last_ordered_at"),
        F.col("subtotal").alias("lifetime_spend_pretax"), F.col("tax_paid").alias("lifetime_tax_paid"),
        F.col("order_total").alias("lifetime_spend"))
    first_seen = (repeated.groupBy("customer_id", "order_id").agg(F.min("_new").alias("_unseen")).where("_unseen")
                  .select("customer_id", F.lit(1).alias("count_lifetime_orders")))
    rows = (tables.read(TOTALS, TOTALS_SCHEMA, changed).unionByName(added)
            .unionByName(first_seen, allowMissingColumns=True))
    combine = {"first_ordered_at": F.min, "last_ordered_at": F.max}
    packed = {"customer_id": packed_id("customer_id")}
    whole = {"customer_id": unpacked_id("customer_id")}
    totals = rows.withColumns(packed).groupBy("customer_id").agg(*[
        combine.get(field.name, F.sum)(field.name).cast(field.dataType).alias(field.name) for field in TOTALS_SCHEMA[1:]])
    tables.write(TOTALS, totals.withColumns(whole).withColumn("part", _customer_part("customer_id")), replaced=changed)

    customers = models.bronze_customers.withColumn("part", _customer_part("customer_id"))
    if not everyone:
        customers = customers.where(F.col("part").isin(*changed))
    summary = tables.read(TOTALS, TOTALS_SCHEMA, None if everyone else changed)
    gold = marts.gold_customers(customers.withColumns(packed), summary.withColumns(packed)).withColumns(whole)
    tables.write(CUSTOMERS, gold.withColumn("part", _customer_part("customer_id")), replaced=tables.parts(CUSTOMERS) if everyone else changed)


def read_marts(tables: PartedTables, raw: RawTables) -> dict[str, DataFrame]:
    """The three marts as of the last applied delivery, with the columns of a full build."""
    models = Models(raw)
    return {name: tables.read(name, StructType(getattr(models, name).schema.fields)) for name in (ITEMS, ORDERS, CUSTOMERS)}


def refresh_marts(spark: SparkSession, table_root: str, raw: RawTables, delivery: str) -> dict[str, DataFrame]:
    """Apply one delivery to the marts stored under `table_root` and return them."""
    tables = PartedTables(spark, table_root)
    apply_delivery(tables, raw, delivery)
    return read_marts(tables, raw)
