"""Whole-table invariants of the marts and metrics."""

from pyspark.sql import functions as F

from compare import rows_of
from data_folders import data_dir
from toastline.plans import reports
from toastline.plans.models import Models
from toastline.sources.raw import RawTables
from toastline.sources.tables import read_table


def test_marts_keep_their_left_rows(spark):
    raw = RawTables.load(spark, data_dir("odd"))
    m = Models(raw)
    assert m.silver_orders.count() == raw.orders.count()
    assert m.gold_customers.count() == raw.customers.count()
    assert m.silver_order_items.where(F.col("order_id").isNull()).count() == \
        raw.items.where(F.col("order_id").isNull()).count()


def test_first_orders_equal_ordering_customers(spark):
    m = Models.load(spark, data_dir("odd"))
    firsts = m.silver_orders.where(F.col("customer_order_number") == 1).count()
    groups = m.silver_orders.select("customer_id").distinct().count()
    assert firsts == groups
    numbers = m.silver_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                                         F.max("customer_order_number").alias("m"),
                                                         F.count_distinct("customer_order_number").alias("d"))
    assert numbers.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_last_cumulative_value_is_total_dated_revenue(spark):
    root = data_dir("sf0.01")
    cum = reports.cumulative_revenue_by_day(spark, root).orderBy(F.col("metric_time").desc()).first()
    total = Models.load(spark, root).silver_order_items.where(F.col("ordered_at").isNotNull()) \
        .agg(F.sum("product_price")).first()[0]
    assert cum.cumulative_revenue == total


def test_repartitioning_changes_nothing(spark):
    raw = RawTables.load(spark, data_dir("odd"))
    shuffled = RawTables(customers=raw.customers.repartition(7), orders=raw.orders.repartition(5, "customer"),
                         items=raw.items.repartition(11), stores=raw.stores, products=raw.products.repartition(3),
                         supplies=raw.supplies)
    a, b = Models(raw), Models(shuffled)
    for name in ("silver_order_items", "silver_orders", "gold_customers"):
        got_a = sorted(rows_of(getattr(a, name)), key=repr)
        got_b = sorted(rows_of(getattr(b, name)), key=repr)
        assert got_a == got_b, name


def test_time_spine_and_orders_outside_it(spark):
    import datetime as dt
    import tempfile

    from toastline.plans.models import time_spine_job
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="spine-")
    spine = time_spine_job(spark, root, table_root=out)
    days = [r.date_day for r in spine.orderBy("date_day").collect()]
    assert len(days) == 3650 and days[0] == dt.date(2000, 1, 1) and days[-1] == dt.date(2009, 12, 28)
    outside = read_table(spark, "time_spine_orders_outside", out).first()[0]
    dated = RawTables.load(spark, root).orders.where(F.col("ordered_at").isNotNull()).count()
    assert outside == dated  # every order of these tables falls after the default calendar
