"""Declared schemas of the raw tables, opening hours and delivery logs. Every field is nullable so bad rows reach the checks."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_CUSTOMERS = _schema(("id", StringType()), ("name", StringType()))
RAW_ORDERS = _schema(("id", StringType()), ("store_id", StringType()), ("customer", StringType()),
                     ("subtotal", LongType()), ("tax_paid", LongType()), ("order_total", LongType()),
                     ("ordered_at", TimestampNTZType()))
RAW_ITEMS = _schema(("id", StringType()), ("order_id", StringType()), ("sku", StringType()))
RAW_STORES = _schema(("id", StringType()), ("name", StringType()), ("opened_at", TimestampNTZType()),
                     ("tax_rate", DoubleType()))
RAW_PRODUCTS = _schema(("sku", StringType()), ("name", StringType()), ("type", StringType()),
                       ("price", LongType()), ("description", StringType()))
RAW_SUPPLIES = _schema(("id", StringType()), ("name", StringType()), ("cost", LongType()),
                       ("perishable", BooleanType()), ("sku", StringType()))
RAW_CUSTOMER_DELIVERIES = _schema(("id", StringType()), ("name", StringType()), ("delivered_at", TimestampNTZType()))
RAW_ORDER_DELIVERIES = _schema(("order_id", StringType()), ("store_id", StringType()), ("order_total", LongType()),
                               ("ordered_at", TimestampNTZType()), ("loaded_at", TimestampNTZType()))
RAW_STORE_HOURS = _schema(("store_id", StringType()), ("weekday", LongType()), ("opens_minute", LongType()),
                          ("closes_minute", LongType()))

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_items": RAW_ITEMS,
    "raw_stores": RAW_STORES,
    "raw_products": RAW_PRODUCTS,
    "raw_supplies": RAW_SUPPLIES,
}
TABLE_SCHEMAS = RAW_SCHEMAS | {"raw_customer_deliveries": RAW_CUSTOMER_DELIVERIES,
                               "raw_order_deliveries": RAW_ORDER_DELIVERIES,
                               "raw_store_hours": RAW_STORE_HOURS}

# The three catalogs that ship as CSV seed files.
CATALOG_TABLES = ("raw_stores", "raw_products", "raw_supplies")
