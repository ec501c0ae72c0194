"""Named metrics agree with the dedicated reports built from the same marts."""

import pytest
from pyspark.sql import functions as F

from data_folders import data_dir
from toastline.plans import reports
from toastline.plans.dimensions import metrics_by_dimension
from toastline.plans.models import Models
from toastline.plans.semantic import attach_dimensions, cumulative_frame, growth_frame, metric_frame
from toastline.sources.raw import RawTables
from toastline.sources.schemas import RAW_CUSTOMERS, RAW_ITEMS, RAW_ORDERS, RAW_PRODUCTS, RAW_SUPPLIES


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_gross_profit_by_month_matches_report(spark):
    root = data_dir("odd")
    named = metric_frame(Models.load(spark, root), ["revenue", "order_cost", "order_gross_profit"], grain="month")
    cols = ["metric_time", "revenue", "order_cost", "order_gross_profit"]
    assert _rows(named, cols) == _rows(reports.order_gross_profit_by_month(spark, root), cols)


def test_daily_order_metrics_match_export_columns(spark):
    root = data_dir("sf0.001")
    names = ["orders", "new_customer_orders", "order_total", "food_orders", "drink_orders"]
    named = metric_frame(Models.load(spark, root), names, grain="day")
    expected = reports.order_metrics(Models.load(spark, root))
    assert _rows(named, ["metric_time", *names]) == _rows(expected, ["metric_time", *names])


def test_revenue_sliced_by_location_sums_to_total(spark):
    root = data_dir("sf0.001")
    models = Models.load(spark, root)
    by_store = metric_frame(models, ["revenue"], by=["location_id"])
    total = metric_frame(models, ["revenue"])
    assert sum(r.revenue or 0 for r in by_store.collect()) == total.first().revenue


def test_growth_matches_monthly_report(spark):
    root = data_dir("odd")
    named = growth_frame(Models.load(spark, root), "revenue", "month")
    got = _rows(named, ["metric_time", "revenue", "revenue_prev", "revenue_growth"])
    expected = _rows(reports.revenue_growth_mom(spark, root),
                     ["metric_time", "revenue", "revenue_prev_month", "revenue_growth_mom"])
    assert got == expected


def test_cumulative_per_store_ends_at_store_total(spark):
    root = data_dir("sf0.001")
    models = Models.load(spark, root)
    cum = cumulative_frame(models, "order_total", "month", ["location_id"]).collect()
    last = {}
    for r in sorted(cum, key=lambda r: r.metric_time):
        last[r.location_id] = r.cumulative_order_total
    totals = {r.location_id: r.order_total for r in
              metric_frame(models, ["order_total"], by=["location_id"]).collect()}
    dated = {r.location_id: r.order_total for r in models.silver_orders.where("ordered_at IS NOT NULL")
             .groupBy("location_id").agg({"order_total": "sum"}).withColumnRenamed("sum(order_total)", "order_total")
             .collect()}
    assert last == dated and set(last) <= set(totals)


@pytest.mark.parametrize("dimension", ["customer_name", "last_ordered_at", "opened_date", "product_description",
                                       "is_food_order", "customer_order_number"])
def test_revenue_is_sliced_by_dimensions_of_other_tables(spark, dimension):
    sliced = metric_frame(Models.load(spark, data_dir("sf0.001")), ["revenue"], by=[dimension])
    assert sliced.columns == [dimension, "revenue"] and sliced.count() > 1


def test_dimensions_without_a_path_are_refused(spark):
    models = Models.load(spark, data_dir("sf0.001"))
    for metric, dimension in (("orders", "product_name"), ("lifetime_spend", "location_name"), ("revenue", "nothing")):
        with pytest.raises(ValueError, match=dimension):
            metric_frame(models, [metric], by=[dimension])
    with pytest.raises(ValueError, match="product_name"):
        metrics_by_dimension(models, ["orders"], ["product_name"])


def test_cumulative_revenue_is_carried_over_days_without_sales(spark):
    root = data_dir("sf0.001")
    named = cumulative_frame(Models.load(spark, root), "revenue", "day")
    expected = reports.cumulative_revenue_by_day(spark, root)
    assert _rows(named, ["metric_time", "cumulative_revenue"]) == _rows(expected, ["metric_time", "cumulative_revenue"])


def test_every_store_has_a_total_up_to_the_last_quarter(spark):
    rows = cumulative_frame(Models.load(spark, data_dir("sf0.001")), "order_total", "quarter", ["location_id"]).collect()
    last = max(r.metric_time for r in rows)
    assert {r.location_id for r in rows if r.metric_time == last} == {r.location_id for r in rows}
    assert len({(r.location_id, r.metric_time) for r in rows}) == len(rows)


def test_busy_customers_and_missing_orders_spread_over_tasks(spark):
    orders = spark.createDataFrame([(f"o{i}", "s", "guest", 1, 0, 1, None) for i in range(400)], RAW_ORDERS)
    items = spark.createDataFrame([(f"i{i}", f"o{i}" if i < 400 else None, "A") for i in range(800)], RAW_ITEMS)
    raw = RawTables(orders=orders, items=items, customers=spark.createDataFrame([("guest", "Guest")], RAW_CUSTOMERS),
                    products=spark.createDataFrame([], RAW_PRODUCTS), supplies=spark.createDataFrame([], RAW_SUPPLIES))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        named = attach_dimensions(Models(raw), "items", Models(raw).bronze_order_items, ["customer_name"])
        tasks = named.groupBy("customer_name", F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for name in ("Guest", None):
        sizes = [row["count"] for row in tasks if row["customer_name"] == name]
        assert sum(sizes) == 400 and max(sizes) <= 200
