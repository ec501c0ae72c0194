"""Integer 0/1 flags and labels derived from product types and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOOD_TYPE = "jaffle"
DRINK_TYPE = "beverage"
# Product types the catalog is expected to carry.
ACCEPTED_PRODUCT_TYPES = ("jaffle", "beverage", "merch")
CUSTOMER_TYPES = ("new", "returning")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_flag(product_type: Column | str, value: str) -> Column:
    """1 when the type equals `value` exactly (case and blanks matter), else 0; NULL gives 0."""
    return F.when(_col(product_type) == F.lit(value), 1).otherwise(0).cast("int")


def positive_flag(count: Column | str) -> Column:
    """1 when the count is above 0; 0 otherwise, including NULL."""
    return F.when(_col(count) > 0, 1).otherwise(0).cast("int")


def customer_type(order_count: Column | str) -> Column:
    """'returning' above one order, 'new' otherwise (including no orders)."""
    return F.when(F.coalesce(_col(order_count), F.lit(0)) > 1, F.lit("returning")).otherwise(F.lit("new"))


def count_where(cond: Column) -> Column:
    """Count of rows meeting a condition, NULL (not 0) when none does."""
    return F.sum(F.when(cond, F.lit(1)))


def count_where_or_zero(cond: Column) -> Column:
    """Count of rows meeting a condition, 0 when none does."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as doubles, NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), F.when(den.cast("double") != 0, den.cast("double")))
