"""Column functions on hand-written edge cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from toastline.functions.dates import period_start, truncate_to_day, truncate_to_day_legacy
from toastline.functions.flags import customer_type, positive_flag, type_flag
from toastline.functions.keys import surrogate_key
from toastline.functions.money import cents_to_dollars, cents_to_whole_dollars
from toastline.functions.text import normalize_name_text


def test_money_rules(spark):
    df = spark.createDataFrame([(199,), (-199,), (7,), (None,)], "c bigint")
    got = df.select(cents_to_dollars("c").alias("x"), cents_to_whole_dollars("c").alias("w")).collect()
    assert [r.x for r in got] == [Decimal("1.99"), Decimal("-1.99"), Decimal("0.07"), None]
    assert [r.w for r in got] == [Decimal("1.00"), Decimal("-1.00"), Decimal("0.00"), None]
    assert df.select(cents_to_dollars("c")).schema[0].dataType.simpleString() == "decimal(16,2)"


def test_day_rules(spark):
    rows = [(dt.datetime(2016, 9, 1, 0, 0),), (dt.datetime(2079, 10, 27, 23, 59, 59, 999900),),
            (dt.datetime(2020, 1, 1, 23, 59, 59, 998333),), (dt.datetime(2020, 1, 1, 23, 59, 59, 998334),),
            (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(truncate_to_day("t").alias("d"), truncate_to_day_legacy("t").alias("l")).collect()
    assert [r.d for r in got] == [dt.date(2016, 9, 1), dt.date(2079, 10, 27), dt.date(2020, 1, 1),
                                  dt.date(2020, 1, 1), None]
    assert [r.l for r in got] == [dt.date(2016, 9, 1), dt.date(2079, 10, 28), dt.date(2020, 1, 1),
                                  dt.date(2020, 1, 2), None]


def test_period_starts(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 15),)], "d date")  # a Wednesday
    r = df.select(*[period_start("d", g).alias(g) for g in ("day", "week", "month", "quarter", "year")]).first()
    assert r == (dt.date(2024, 5, 15), dt.date(2024, 5, 13), dt.date(2024, 5, 1), dt.date(2024, 4, 1),
                 dt.date(2024, 1, 1))


def test_surrogate_key(spark):
    df = spark.createDataFrame([("SPL-001", "TST-001"), ("ab", "c"), ("a", "bc"), (None, "x")], "i string, s string")
    got = [r.k for r in df.select(surrogate_key("i", "s").alias("k")).collect()]
    assert got[0] == "5D02DE2D7454B1A8CEC8BBB7D3CE16B4"
    assert got[1] == got[2]
    assert got[3] is not None and len(got[3]) == 32


def test_flags_and_labels(spark):
    df = spark.createDataFrame([("jaffle", 2), ("Jaffle", 1), (" jaffle", 0), (None, None), ("beverage", 5)],
                               "t string, n bigint")
    got = df.select(type_flag("t", "jaffle").alias("f"), type_flag("t", "beverage").alias("b"),
                    positive_flag("n").alias("p"), customer_type("n").alias("c")).collect()
    assert [r.f for r in got] == [1, 0, 0, 0, 0]
    assert [r.b for r in got] == [0, 0, 0, 0, 1]
    assert [r.p for r in got] == [1, 1, 0, 0, 1]
    assert [r.c for r in got] == ["returning", "new", "new", "new", "returning"]


def test_name_normal_form():
    # Made-up names for the test.
    assert normalize_name_text("  Ana\tMaría ") == normalize_name_text("ana  maría")
    assert normalize_name_text("STRASSE") != normalize_name_text("Straße")
    assert normalize_name_text("Straße") == "straße"
    assert normalize_name_text("José") != normalize_name_text("Jose")
    assert normalize_name_text(" \t ") == ""


def test_shuffle_partition_sizing():
    from toastline.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600
