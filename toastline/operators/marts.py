"""Silver and gold marts: the order-item fact, the order fact and the customer mart.

Aggregations happen before joins so that attaching a summary never multiplies
rows, and related aggregates are computed in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toastline.functions.flags import count_where_or_zero, customer_type, positive_flag
from toastline.operators.joins import left_join_spread_nulls
from toastline.operators.numbering import number_within_groups


def product_supply_cost(supplies: DataFrame) -> DataFrame:
    """Per product (sku, NULL included): total supply cost over all its supply rows."""
    return supplies.groupBy("product_id").agg(F.sum("supply_cost").alias("supply_cost"))


def priced_items(items: DataFrame, products: DataFrame, supplies: DataFrame) -> DataFrame:
    """Bronze items with product attributes and supply cost.

    Products and per-product costs are catalog-sized, so Spark broadcasts them when their measured
    size allows and the items stay in place.
    """
    prod = products.select(F.col("product_id").alias("_pid"), "product_name", "product_price",
                           "is_food_item", "is_drink_item")
    cost = product_supply_cost(supplies).where(F.col("product_id").isNotNull()) \
        .select(F.col("product_id").alias("_cid"), "supply_cost")
    return (items
            .join(prod, items.product_id == prod._pid, "left").drop("_pid")
            .join(cost, F.col("product_id") == cost._cid, "left").drop("_cid"))


def silver_order_items(items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame) -> DataFrame:
    """One row per item and matching order row, with order day, product attributes and supply cost.

    Bronze items shuffle once on order_id, with NULL order ids spread instead of piled into one task, and
    get their product's attributes afterwards, so these are not shuffled.
    """
    joined = left_join_spread_nulls(items, orders.select("order_id", "ordered_at"), "order_id", "order_item_id")
    return priced_items(joined, products, supplies).select(
        "order_item_id", "order_id", "product_id", "ordered_at", "product_name", "product_price", "is_food_item",
        "is_drink_item", "supply_cost")


def order_item_summary(order_items: DataFrame) -> DataFrame:
    """Per order id (NULL as one group): cost, item subtotal, item count, food and drink item counts."""
    return order_items.groupBy("order_id").agg(
        F.sum("supply_cost").alias("order_cost"),
        F.sum("product_price").alias("order_items_subtotal"),
        F.count("order_item_id").alias("count_order_items"),
        count_where_or_zero(F.col("is_food_item") == 1).alias("count_food_items"),
        count_where_or_zero(F.col("is_drink_item") == 1).alias("count_drink_items"),
    )


# Sort of a customer's orders: day, id and total decide; the remaining columns only make the
# numbering of otherwise tied rows repeatable.
ORDER_NUMBER_SORT = ("ordered_at", "order_id", "order_total_cents", "location_id", "subtotal_cents",
                     "tax_paid_cents")


def customer_order_number(orders: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Number each customer's orders from 1 by order day (NULL first), order id, then total.

    `offsets` names customers (`customer_id`) who have `_offset` orders before these.

    A customer's orders are numbered over buckets of the order day and the first two characters of the
    order id, which never decrease along that order. So even an account with most of the orders (a
    shared guest account, NULL) spreads across many tasks; the largest task holds one such bucket.
    """
    return number_within_groups(
        orders, ["customer_id"],
        order=[F.col(c).asc_nulls_first() for c in ORDER_NUMBER_SORT],
        buckets=[F.col("ordered_at"), F.substring("order_id", 1, 2)],
        name="customer_order_number", offsets=offsets)


def orders_beside_item_totals(orders: DataFrame, items: DataFrame, how: str = "left") -> DataFrame:
    """Order rows with the totals of their items, and `delivered`: the rows that share the order id.

    Priced items are totalled per order id before they meet orders, so no item is ever joined. With
    how='full', totals of items without an order row follow with NULL order columns. Orders without an
    id match nothing and are spread over all tasks.
    """
    totals = order_item_summary(items).withColumnRenamed("order_id", "_id")
    no_id = F.concat(F.lit("\u0000"), F.xxhash64(*orders.columns).cast("string"))
    keyed = orders.withColumn("_key", F.coalesce("order_id", no_id))
    counted = keyed.withColumn("delivered", F.count(F.lit(1)).over(Window.partitionBy("_key")))
    return counted.join(totals, F.col("_key") == F.col("_id"), how).drop("_key", "_id")


def orders_with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per bronze order row with item totals and food/drink flags (no order number).

    An order delivered several times has its items in the item mart once per delivered row, so each of
    its rows carries the totals that many times.
    """
    joined = orders_beside_item_totals(orders, items)
    totals = [(F.col(c) * F.col("delivered")).cast(joined.schema[c].dataType).alias(c) for c in (
        "order_cost", "order_items_subtotal", "count_food_items", "count_drink_items", "count_order_items")]
    return joined.select(*orders.columns, *totals).select(
        "*", positive_flag("count_food_items").alias("is_food_order"),
        positive_flag("count_drink_items").alias("is_drink_order"))


def silver_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per bronze order row with item totals, food/drink flags and customer order number.

    The narrow orders are numbered first and meet the item totals afterwards.
    """
    mart = orders_with_item_totals(customer_order_number(orders), items)
    return mart.select(*[c for c in mart.columns if c != "customer_order_number"], "customer_order_number")


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer id (NULL as one group) over the order mart: counts, span and lifetime sums."""
    return orders.groupBy("customer_id").agg(
        # Order ids are only told apart, and 128 bits are shorter than most.
        F.count_distinct(F.unhex(F.md5("order_id"))).alias("count_lifetime_orders"),
        F.min("ordered_at").alias("first_ordered_at"),
        F.max("ordered_at").alias("last_ordered_at"),
        F.sum("subtotal").alias("lifetime_spend_pretax"),
        F.sum("tax_paid").alias("lifetime_tax_paid"),
        F.sum("order_total").alias("lifetime_spend"),
    ).select("customer_id", "count_lifetime_orders",
             F.when(F.col("count_lifetime_orders") > 1, 1).otherwise(0).cast("int").alias("is_repeat_buyer"),
             "first_ordered_at", "last_ordered_at", "lifetime_spend_pretax", "lifetime_tax_paid",
             "lifetime_spend")


def gold_customers(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Every customer row with lifetime order count, first/last order day, spend and new/returning.

    `summary` is `customer_order_summary` of the orders; a NULL customer id never matches.
    """
    summary = summary.where(F.col("customer_id").isNotNull()) \
        .withColumnRenamed("customer_id", "_sid").drop("is_repeat_buyer")
    joined = customers.join(summary, customers.customer_id == summary._sid, "left").drop("_sid")
    return joined.select("customer_id", "customer_name", "count_lifetime_orders", "first_ordered_at",
                         "last_ordered_at", "lifetime_spend_pretax", "lifetime_tax_paid", "lifetime_spend",
                         customer_type("count_lifetime_orders").alias("customer_type"))
