"""Marts kept up to date by deliveries equal a full build after each of them."""

import contextlib
import datetime as dt
import io
import re
import uuid

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from data_folders import data_dir
from toastline.functions.keys import packed_id, unpacked_id
from toastline.operators.numbering import number_within_groups
from toastline.plans import refresh
from toastline.plans.models import Models
from toastline.session import checkpoint_root
from toastline.sources import parts
from toastline.sources.raw import RawTables
from toastline.sources.schemas import RAW_CUSTOMERS, RAW_ITEMS, RAW_ORDERS, RAW_PRODUCTS, RAW_SUPPLIES

MARTS = ("silver_order_items", "silver_orders", "gold_customers")


def _raw(whole, orders, items):
    return RawTables(orders=orders, items=items, customers=whole.customers, products=whole.products,
                     supplies=whole.supplies, stores=whole.stores)


def _assert_full_build(stored, raw):
    full = Models(raw)
    for name in MARTS:
        expected = getattr(full, name)
        assert stored[name].dtypes == expected.dtypes, name
        assert sorted(rows_of(stored[name]), key=repr) == sorted(rows_of(expected), key=repr), name


def _fail(*args):
    raise OSError("storage is full")


@pytest.mark.parametrize("data, by", [("sf0.001", "time"), ("odd", "hash")])
def test_each_delivery_equals_a_full_build(spark, monkeypatch, data, by):
    whole = RawTables.load(spark, data_dir(data))
    root = f"{checkpoint_root(spark)}/refresh-{uuid.uuid4().hex}"
    # Items arrive with, before or after their orders.
    item_part = F.pmod(F.xxhash64("id"), F.lit(4))
    month = F.coalesce(F.year("ordered_at") * 12 + F.month("ordered_at"), F.lit(0))
    order_part = F.least(F.greatest((month - 2019 * 12) / 24, F.lit(0)), F.lit(3)).cast("int") if by == "time" \
        else F.pmod(F.xxhash64("id", "ordered_at", "order_total"), F.lit(4))
    for number in range(4):
        now = _raw(whole, whole.orders.where(order_part == number), whole.items.where(item_part == number))
        if number == 1:  # the run fails at its very end and is repeated
            with monkeypatch.context() as patched, pytest.raises(OSError):
                patched.setattr(parts, "write_table", _fail)
                refresh.refresh_marts(spark, root, now, f"delivery-{number}")
        stored = refresh.refresh_marts(spark, root, now, f"delivery-{number}")
        so_far = _raw(whole, whole.orders.where(order_part <= number), whole.items.where(item_part <= number))
        _assert_full_build(stored, so_far)
    before = parts.PartedTables(spark, root)
    refresh.refresh_marts(spark, root, now, "delivery-3")
    assert parts.PartedTables(spark, root).folders == before.folders


def test_untouched_months_and_customers_stay_as_they_are(spark):
    root = f"{checkpoint_root(spark)}/refresh-{uuid.uuid4().hex}"
    products = spark.createDataFrame([("T1", "Toast", "jaffle", 900, None)], RAW_PRODUCTS)
    supplies = spark.createDataFrame([("S1", "Bread", 50, True, "T1")], RAW_SUPPLIES)
    customers = spark.createDataFrame([(name, name) for name in "abcdefgh"], RAW_CUSTOMERS)

    def deliver(name, orders, items):
        rows = [(key, "shop", who, 100, 10, 110, at and dt.datetime.fromisoformat(at)) for key, who, at in orders]
        raw = RawTables(orders=spark.createDataFrame(rows, RAW_ORDERS), items=spark.createDataFrame(items, RAW_ITEMS),
                        customers=customers, products=products, supplies=supplies)
        marts = refresh.refresh_marts(spark, root, raw, name)
        return marts, parts.PartedTables(spark, root).folders

    _, first = deliver("1", [("o1", "a", "2020-01-05"), ("o2", "b", "2020-03-01"), ("o3", "a", "2020-02-01")],
                       [("i1", "o1", "T1"), ("i2", "o9", "T1")])
    # A late order of b moves b's order of March; the item that waited for o9 finds it.
    marts, second = deliver("2", [("o9", "b", "2020-02-07")], [])
    assert {part for (table, part), own in second.items() if own != first.get((table, part))} >= {"2020-02", "2020-03"}
    assert second["silver_orders", "2020-01"] == first["silver_orders", "2020-01"]
    changed = {part for (table, part), own in second.items() if table == "gold_customers" and own != first[table, part]}
    assert len(changed) == 1
    numbers = {r["order_id"]: (r["customer_order_number"], r["count_order_items"]) for r in marts["silver_orders"].collect()}
    assert numbers == {"o1": (1, 1), "o3": (2, None), "o9": (1, 1), "o2": (2, None)}
    assert {(r["order_item_id"], str(r["ordered_at"])) for r in marts["silver_order_items"].collect()} == {
        ("i1", "2020-01-05"), ("i2", "2020-02-07")}


def test_stored_orders_are_shuffled_once_per_delivery(spark, monkeypatch):
    whole = RawTables.load(spark, data_dir("sf0.001"))
    root = f"{checkpoint_root(spark)}/refresh-{uuid.uuid4().hex}"
    plans = []
    write = parts.PartedTables.write

    def watched(self, table, rows, replaced=()):
        if table == "silver_orders":
            with contextlib.redirect_stdout(io.StringIO()) as text:
                rows.explain("formatted")
            plans.append(text.getvalue())
        return write(self, table, rows, replaced)

    monkeypatch.setattr(parts.PartedTables, "write", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)  # smaller than the orders
    try:
        for number in range(2):
            refresh.refresh_marts(spark, root, _raw(whole, whole.orders.where(F.pmod(F.hash("id"), F.lit(2)) == number),
                                                    whole.items.where(F.pmod(F.hash("id"), F.lit(2)) == number)), str(number))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only order rows with totals know both columns; new orders alone have no totals yet.
    shuffles = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plans[-1])
    assert len([columns for columns in shuffles if "location_id" in columns and "order_cost" in columns]) == 1


def test_a_delivery_reads_old_months_once_and_its_items_once(spark, monkeypatch):
    root = f"{checkpoint_root(spark)}/refresh-{uuid.uuid4().hex}"
    catalog = {"products": spark.createDataFrame([("T1", "Toast", "jaffle", 900, None)], RAW_PRODUCTS),
               "supplies": spark.createDataFrame([("S1", "Bread", 50, True, "T1")], RAW_SUPPLIES),
               "customers": spark.createDataFrame([("a", "a"), ("b", None), (None, "c")], RAW_CUSTOMERS)}
    # Orders come again in the same month, in another one, without a day and within one delivery.
    orders = [[("o1", "a", "2020-01-05"), ("o2", "b", "2020-02-01"), ("o3", None, "2020-03-01"), ("o4", "a", None)],
              [("o2", "b", "2020-02-01"), ("o5", "a", "2020-04-02"), ("o5", "a", "2020-04-02"), (None, "b", "2020-04-03")],
              [("o2", "b", "2020-04-09"), ("o4", "a", "2020-04-09"), ("o6", "b", None)], []]
    items = [[("i1", "o1", "T1"), ("i2", None, "T1"), ("i3", "o6", "T1"), ("i4", "o4", None)],
             [("i5", "o2", "T1"), ("i5", "o2", "T1"), ("i6", None, "T9"), ("o1", None, "T1")],
             [("i7", "o5", "T1"), ("i8", "o3", "T1")], [("i9", "o2", "T1"), ("i0", "", "T1")]]
    whole_reads, item_scans, read, write = [], [], parts.PartedTables.read, parts.PartedTables.write

    def watched_read(self, table, schema, of=None):
        whole_reads[-1] += table == "silver_orders" and of is None
        return read(self, table, schema, of)

    def watched_write(self, table, rows, replaced=()):
        if table == "silver_order_items":
            item_scans.append(rows._jdf.queryExecution().executedPlan().toString().count("ReadSchema: struct<id:string,order_id:string,sku"))
        return write(self, table, rows, replaced)

    rows = [], []
    for number in range(4):
        at = f"{root}-raw/{number}"
        new = ([(key, "shop", who, 100, 10, 110, day and dt.datetime.fromisoformat(day)) for key, who, day in orders[number]], items[number])
        for name, kind, schema, so_far in zip(("orders", "items"), new, (RAW_ORDERS, RAW_ITEMS), rows):
            spark.createDataFrame(kind, schema).write.parquet(f"{at}/{name}")
            so_far.extend(kind)
        raw = RawTables(orders=spark.read.schema(RAW_ORDERS).parquet(f"{at}/orders"),
                        items=spark.read.schema(RAW_ITEMS).parquet(f"{at}/items"), **catalog)
        whole_reads.append(0)
        with monkeypatch.context() as patched:
            patched.setattr(parts.PartedTables, "read", watched_read)
            patched.setattr(parts.PartedTables, "write", watched_write)
            refresh.apply_delivery(parts.PartedTables(spark, root), raw, str(number))
        _assert_full_build(refresh.read_marts(parts.PartedTables(spark, root), raw), RawTables(
            orders=spark.createDataFrame(rows[0], RAW_ORDERS), items=spark.createDataFrame(rows[1], RAW_ITEMS), **catalog))
    assert whole_reads == [1] * 4 and item_scans == [1] * 4


def test_packed_ids_keep_every_text(spark):
    uuid_text = "403e211b-7caa-4e84-8089-ea1d9db2484b"
    texts = [None, "", "a", "x" * 15, "x" * 16, "x" * 17, "é" * 8, uuid_text, uuid_text.upper(), uuid_text + "\n",
             uuid_text.replace("-", ""), "@>!\x1b|\u00aaN", "\0", "x" * 15 + "\0"]
    rows = spark.createDataFrame([(text,) for text in texts], "id string").withColumn("packed", packed_id("id"))
    found = rows.select("id", "packed", unpacked_id("packed").alias("back")).collect()
    assert [row["back"] for row in found] == texts
    assert len({row["packed"] and bytes(row["packed"]) for row in found if row["id"] is not None}) == len(texts) - 1
    assert len(next(row["packed"] for row in found if row["id"] == uuid_text)) == 16


def test_numbering_goes_on_from_offsets(spark):
    rows = spark.createDataFrame([(who, n) for who, size in (("busy", 9), ("calm", 2), (None, 3), ("new", 1))
                                  for n in range(size)], "who string, n int")
    offsets = spark.createDataFrame([("busy", 10), ("calm", 20), (None, 30)], "who string, _offset long")
    numbered = number_within_groups(rows, ["who"], [F.col("n").asc()], [F.floor(F.col("n") / 4)], "place", busy_rows=5, offsets=offsets)
    begin = {"busy": 11, "calm": 21, None: 31, "new": 1}
    assert all(row["place"] == begin[row["who"]] + row["n"] for row in numbered.collect())
