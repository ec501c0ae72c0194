"""Measures, metrics and slicing over the marts.

A measure is an aggregate `Column`; a metric groups a mart by a list of
columns (possibly empty, giving one total row) and aggregates one or more
measures in a single pass. Metrics over different facts are aggregated on
their own fact first and then aligned, so one fact's rows never repeat the
other's values. Filtered counts stay NULL when no row qualifies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toastline.functions.dates import month_start, period_start
from toastline.functions.flags import count_where, safe_ratio

LARGE_ORDER_DOLLARS = 20

# ---- measures over the order-item mart ----


def revenue() -> Column:
    return F.sum("product_price")


def food_revenue() -> Column:
    return F.sum(F.when(F.col("is_food_item") == 1, F.col("product_price")).otherwise(F.lit(0)))


def drink_revenue() -> Column:
    return F.sum(F.when(F.col("is_drink_item") == 1, F.col("product_price")).otherwise(F.lit(0)))


def median_price() -> Column:
    """Exact, interpolated median of item prices, taken on integer cents and shown in dollars."""
    return F.median((F.col("product_price") * 100).cast("bigint")) / F.lit(100.0)


# ---- measures over the order mart ----


def order_total() -> Column:
    return F.sum("order_total")


def order_count() -> Column:
    return F.count(F.lit(1))


def tax_paid() -> Column:
    return F.sum("tax_paid")


def order_cost() -> Column:
    return F.sum("order_cost")


def new_customer_orders() -> Column:
    return count_where(F.col("customer_order_number") == 1)


def large_orders() -> Column:
    return count_where(F.col("order_total") >= F.lit(LARGE_ORDER_DOLLARS))


def food_orders() -> Column:
    return count_where(F.col("is_food_order") == 1)


def drink_orders() -> Column:
    return count_where(F.col("is_drink_order") == 1)


# ---- measures over the customer mart ----


def customers() -> Column:
    return F.count_distinct("customer_id")


def lifetime_orders() -> Column:
    return F.sum("count_lifetime_orders")


def lifetime_spend_pretax() -> Column:
    return F.sum("lifetime_spend_pretax")


def lifetime_spend() -> Column:
    return F.sum("lifetime_spend")


def average_tax_rate() -> Column:
    return F.avg("tax_rate")


# ---- slicing ----


def metrics_by(fact: DataFrame, by: Sequence[Column | str], **measures: Column) -> DataFrame:
    """Group `fact` by `by` (empty: one total row) and aggregate the named measures in one pass."""
    aggs = [m.alias(n) for n, m in measures.items()]
    if not by:
        return fact.agg(*aggs)
    return fact.groupBy(*by).agg(*aggs)


def metrics_by_time(fact: DataFrame, time_col: str, grain: str, dated_only: bool = False,
                    **measures: Column) -> DataFrame:
    """Group on the fact's own time column rolled up to `grain`, named metric_time."""
    src = fact.where(F.col(time_col).isNotNull()) if dated_only else fact
    return metrics_by(src, [period_start(time_col, grain).alias("metric_time")], **measures)


def ratio(num: str, den: str) -> Column:
    return safe_ratio(F.col(num), F.col(den))


def prior_period(series: DataFrame, value: str, months: int = 1, time_col: str = "metric_time",
                 name: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Attach the value of the period exactly `months` calendar months earlier (NULL when absent).

    Looks back from each period (per `by` group, NULLs matching NULLs): a
    missing earlier period gives NULL rather than carrying an older value over
    a gap. At day grain the 29th to 31st of a month look back to the last day
    of a shorter month, as calendar month arithmetic does.
    """
    name = name or f"{value}_prev"
    prev = series.select(F.col(time_col).alias("_pt"), *[F.col(b).alias(f"_pb_{b}") for b in by],
                         F.col(value).alias(name))
    cur = series.withColumn("_want", F.add_months(F.col(time_col), -months))
    cond = cur._want == prev._pt
    for b in by:
        cond = cond & cur[b].eqNullSafe(prev[f"_pb_{b}"])
    return cur.join(prev, cond, "left").drop("_want", "_pt", *[f"_pb_{b}" for b in by])


def align_metrics(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Line up metrics aggregated from different facts: full outer join with NULL-equal keys."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in by],
                     *[c for c in right.columns if c not in by])
    cond = None
    for c in by:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    joined = left.join(r, cond, "full")
    keys = [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in by]
    rest = [c for c in left.columns if c not in by] + [c for c in right.columns if c not in by]
    return joined.select(*keys, *rest)


def running_total(series: DataFrame, value: str, order_col: str, by: Sequence[str] = (),
                  name: str | None = None) -> DataFrame:
    """All-time running sum of `value` in `order_col` order, per `by` partition.

    Run it on rows already aggregated by period: the partitions then hold one
    row per period, however many fact rows the periods summarize.
    """
    w = Window.partitionBy(*by).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn(name or f"cumulative_{value}", F.sum(value).over(w))


def month_of(col: str) -> Column:
    return month_start(col)
