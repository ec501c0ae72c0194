"""Marts, metrics and checks on small hand-built tables with known answers."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from toastline.operators import metrics as mx, quality as q
from toastline.operators.bronze import bronze_locations
from toastline.operators.graph import connected_components
from toastline.operators.numbering import number_within_groups
from toastline.operators.ranking import value_ranks
from toastline.plans.analysis import name_versions
from toastline.plans.models import Models
from toastline.sources.raw import RawTables
from toastline.sources.schemas import RAW_SCHEMAS

D = Decimal


def raw(spark, **tables):
    dfs = {n: spark.createDataFrame(tables.get(n, []), RAW_SCHEMAS[n]) for n in RAW_SCHEMAS}
    return RawTables(customers=dfs["raw_customers"], orders=dfs["raw_orders"], items=dfs["raw_items"],
                     stores=dfs["raw_stores"], products=dfs["raw_products"], supplies=dfs["raw_supplies"])


def test_legacy_day_case(spark):
    stores = spark.createDataFrame([("1", "A", dt.datetime(2016, 9, 1), 0.2),
                                    ("2", "B", dt.datetime(2079, 10, 27, 23, 59, 59, 999900), 0.1)],
                                   RAW_SCHEMAS["raw_stores"])
    got = {r.location_id: r.opened_date for r in bronze_locations(stores, "legacy").collect()}
    assert got == {"1": dt.date(2016, 9, 1), "2": dt.date(2079, 10, 28)}


def test_supply_cost_attached_per_item(spark):
    t = raw(spark,
            raw_supplies=[("s1", "a", 450, True, "1"), ("s2", "b", 350, False, "2"), ("s3", "c", 500, False, "2")],
            raw_products=[("1", "p1", "jaffle", 100, None), ("2", "p2", "beverage", 200, None)],
            raw_items=[("i1", "1", "1"), ("i2", "2", "2"), ("i3", "2", "2"), ("i4", "2", "bad")],
            raw_orders=[("1", None, None, 1, 0, 1, None), ("2", None, None, 1, 0, 1, None)])
    m = Models(t)
    got = sorted((r.order_item_id, r.supply_cost) for r in m.silver_order_items.collect())
    assert got == [("i1", D("4.50")), ("i2", D("8.50")), ("i3", D("8.50")), ("i4", None)]
    summary = {r.order_id: r for r in m.order_item_summary.collect()}
    assert summary["2"].count_order_items == 3 and summary["2"].order_cost == D("17.00")


def test_orders_customers_and_numbering(spark):
    ts = dt.datetime(2024, 1, 2, 10)
    t = raw(spark,
            raw_customers=[("c0", "none"), ("c1", "one"), ("c2", "two")],
            raw_orders=[("9", "s", "c2", 100, 10, 110, ts), ("10", "s", "c2", 100, 10, 110, ts),
                        ("5", "s", "c1", 200, 0, 200, ts), ("7", "s", None, 1, 0, 1, None),
                        ("8", "s", "ghost", 1, 0, 1, ts)],
            raw_items=[("i1", "9", "p")], raw_products=[("p", "P", "jaffle", 500, None)])
    m = Models(t)
    nums = {r.order_id: r.customer_order_number for r in m.silver_orders.collect()}
    assert nums["10"] == 1 and nums["9"] == 2 and nums["5"] == 1
    flags = {r.order_id: (r.is_food_order, r.count_order_items) for r in m.silver_orders.collect()}
    assert flags["9"] == (1, 1) and flags["10"] == (0, None)
    gold = {r.customer_id: (r.count_lifetime_orders, r.customer_type) for r in m.gold_customers.collect()}
    assert gold == {"c0": (None, "new"), "c1": (1, "new"), "c2": (2, "returning")}
    bad = q.check_relationships(m.bronze_orders, "customer_id", m.bronze_customers, "customer_id")
    assert [r.order_id for r in bad.collect()] == ["8"]


def test_numbering_spreads_one_hot_group(spark):
    rows = [("hot", dt.date(2024, 1, 1 + i % 28), f"{i:05d}") for i in range(500)] + [(None, None, "x")]
    df = spark.createDataFrame(rows, "g string, d date, id string")
    out = number_within_groups(df, ["g"], [F.col("d").asc_nulls_first(), F.col("id")],
                               [F.col("d"), F.substring("id", 1, 2)], "n")
    got = sorted((r.d, r.id, r.n) for r in out.where(F.col("g") == "hot").collect())
    assert [n for _, _, n in got] == list(range(1, 501))
    assert out.where(F.col("g").isNull()).first().n == 1


def test_busy_and_small_groups_are_numbered_alike(spark):
    rows = [(g, dt.date(2024, 1, 1 + i % 9) if i % 5 else None, f"{i * 37 % 100:03d}") for g, n in
            (("busy", 60), ("small", 7), (None, 30)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, d date, id string")
    out = number_within_groups(df, ["g"], [F.col("d").asc_nulls_first(), F.col("id")],
                               [F.col("d"), F.substring("id", 1, 2)], "n", busy_rows=20)
    for group in ("busy", "small", None):
        own = sorted(((d or dt.date.min, i) for g, d, i in rows if g == group))
        got = sorted(((r.d or dt.date.min, r.id), r.n) for r in out.where(F.col("g").eqNullSafe(F.lit(group))).collect())
        assert got == [(row, number) for number, row in enumerate(own, 1)]


def _shuffles(df):
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_items_meet_orders_before_their_product(spark):
    plan = Models(raw(spark)).silver_order_items._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Join LeftOuter, .*?\b(_\w+)#", plan) == ["_cid", "_pid", "_jk"]


def test_name_records_are_shuffled_once(spark):
    records = spark.createDataFrame([("c", "Ann", dt.datetime(2024, 1, 1)), ("c", "Anna", dt.datetime(2024, 1, 2))],
                                    "id string, name string, delivered_at timestamp_ntz")
    versions = name_versions(records)
    assert [(r["version"], r["name"]) for r in versions.orderBy("version").collect()] == [(1, "Ann"), (2, "Anna")]
    assert len(_shuffles(versions)) == 1


def test_metric_examples(spark):
    series = spark.createDataFrame([(dt.date(2001, 1, 1), D("100")), (dt.date(2001, 2, 1), D("150")),
                                    (dt.date(2001, 4, 1), D("90"))], "metric_time date, revenue decimal(26,2)")
    prev = {r.metric_time: r.revenue_prev for r in mx.prior_period(series, "revenue").collect()}
    assert prev == {dt.date(2001, 1, 1): None, dt.date(2001, 2, 1): D("100"), dt.date(2001, 4, 1): None}
    run = mx.running_total(series, "revenue", "metric_time").orderBy("metric_time").collect()
    assert [r.cumulative_revenue for r in run] == [D("100"), D("250"), D("340")]


def test_filtered_counts_stay_null(spark):
    orders = spark.createDataFrame([(D("19.99"), 2), (D("20.00"), 2), (D("20.01"), 3)],
                                   "order_total decimal(16,2), customer_order_number int")
    r = orders.agg(mx.large_orders().alias("l"), mx.new_customer_orders().alias("n")).first()
    assert r.l == 2 and r.n is None


def test_quality_checks_on_damaged_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert q.check_not_null(df, "k").count() == 2
    assert [(r.k, r.n_records) for r in q.check_unique(df, "k").collect()] == [("a", 2)]
    both = q.column_checks(df, "k", unique=True).first()
    assert (both.nulls, both.repeats) == (2, 1)
    types = spark.createDataFrame([("jaffle",), ("Jaffle",), (None,), ("lapsed",)], "t string")
    assert sorted(r.value for r in q.check_accepted_values(types, "t", ["jaffle"]).collect()) == ["Jaffle", "lapsed"]


def test_value_ranks_match_competition_rank(spark):
    vals = [5, 1, 1, 3, 9, 9, 9, 2] * 40 + list(range(100, 400))
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r.v: r.rank for r in value_ranks(df, "v", buckets=8).collect()}
    expected = {v: 1 + sum(1 for x in vals if x < v) for v in set(vals)}
    assert got == expected


def test_connected_components_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("x", "y"), ("y", "z"), ("z", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "x": "x", "y": "x", "z": "x"}


def test_salted_left_join_equals_plain_left_join(spark):
    from toastline.operators.joins import salted_left_join
    left = spark.createDataFrame([("hot", i) for i in range(400)] + [("a", 1), ("b", 2), (None, 3), (None, 4)],
                                 "k string, v int")
    right = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("a", "A"), ("c", "C"), (None, "N")],
                                  "k string, label string")
    got = sorted(map(tuple, salted_left_join(left, right, "k", salts=8).collect()), key=repr)
    plain = left.join(right.where(F.col("k").isNotNull()).withColumnRenamed("k", "_k"),
                      F.col("k") == F.col("_k"), "left").drop("_k")
    assert got == sorted(map(tuple, plain.collect()), key=repr)
    assert len(got) == 800 + 1 + 1 + 2
