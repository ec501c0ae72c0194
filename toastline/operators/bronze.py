"""Bronze layer: rename raw columns, convert money, reduce times to days and flag products.

Every function keeps every input row; these are projections that Spark fuses
into the scan's whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toastline.functions.dates import day
from toastline.functions.flags import DRINK_TYPE, FOOD_TYPE, type_flag
from toastline.functions.keys import surrogate_key
from toastline.functions.money import money


def bronze_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))


def bronze_locations(raw_stores: DataFrame, day_rule: str = "exact") -> DataFrame:
    """Stores as locations with an opening day; day_rule='legacy' rounds to 1/300 s first."""
    return raw_stores.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        F.col("tax_rate"),
        day("opened_at", day_rule).alias("opened_date"),
    )


def bronze_order_items(raw_items: DataFrame) -> DataFrame:
    return raw_items.select(
        F.col("id").alias("order_item_id"),
        F.col("order_id"),
        F.col("sku").alias("product_id"),
    )


def bronze_orders(raw_orders: DataFrame, money_rule: str = "exact", day_rule: str = "exact") -> DataFrame:
    """Orders with keys renamed, cents kept, dollar amounts added and the order time cut to a day.

    money_rule='whole' drops the cents before converting, as the warehouse's
    configured rule does; the default keeps them.
    """
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("store_id").alias("location_id"),
        F.col("customer").alias("customer_id"),
        F.col("subtotal").alias("subtotal_cents"),
        F.col("tax_paid").alias("tax_paid_cents"),
        F.col("order_total").alias("order_total_cents"),
        money("subtotal", money_rule).alias("subtotal"),
        money("tax_paid", money_rule).alias("tax_paid"),
        money("order_total", money_rule).alias("order_total"),
        day("ordered_at", day_rule).alias("ordered_at"),
    )


def bronze_products(raw_products: DataFrame, money_rule: str = "exact") -> DataFrame:
    return raw_products.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("description").alias("product_description"),
        money("price", money_rule).alias("product_price"),
        type_flag("type", FOOD_TYPE).alias("is_food_item"),
        type_flag("type", DRINK_TYPE).alias("is_drink_item"),
    )


def bronze_supplies(raw_supplies: DataFrame, money_rule: str = "exact") -> DataFrame:
    return raw_supplies.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        F.col("id").alias("supply_id"),
        F.col("sku").alias("product_id"),
        F.col("name").alias("supply_name"),
        money("cost", money_rule).alias("supply_cost"),
        F.col("perishable").alias("is_perishable_supply"),
    )


def silver_locations(locations: DataFrame) -> DataFrame:
    """The location dimension: bronze locations published unchanged."""
    return locations.select("*")


def silver_products(products: DataFrame) -> DataFrame:
    return products.select("*")


def silver_supplies(supplies: DataFrame) -> DataFrame:
    return supplies.select("*")
