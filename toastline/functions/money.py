"""Money conversions. Raw amounts are integer cents; marts carry dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOLLARS = "decimal(16,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_dollars(cents: Column | str) -> Column:
    """Exact conversion: 199 -> 1.99, -199 -> -1.99, 7 -> 0.07, NULL -> NULL."""
    return (_col(cents).cast("decimal(18,0)") / F.lit(100)).cast(DOLLARS)


def cents_to_whole_dollars(cents: Column | str) -> Column:
    """Integer division by 100 before the cast, truncating toward zero.

    199 -> 1.00, -199 -> -1.00, 7 -> 0.00. Spark's `%` keeps the dividend's
    sign, so subtracting the remainder truncates toward zero as `int / int`
    does in the warehouse the rule comes from.
    """
    c = _col(cents).cast("bigint")
    return ((c - c % 100).cast("decimal(18,0)") / F.lit(100)).cast(DOLLARS)


def money(cents: Column | str, rule: str = "exact") -> Column:
    """Convert cents to dollars under a rule: 'exact' keeps the cents, 'whole' drops them."""
    if rule == "exact":
        return cents_to_dollars(cents)
    if rule == "whole":
        return cents_to_whole_dollars(cents)
    raise ValueError(f"unknown money rule: {rule!r}")
