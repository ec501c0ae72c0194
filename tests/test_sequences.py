"""Frequent purchase sequences against a direct search in every history."""

import collections
import random

import duckdb
import pytest
from toastline.operators import sequences
from toastline.operators.sequences import frequent_sequences

PURCHASES = """
SELECT DISTINCT o.customer, i.sku, o.ordered_at FROM read_parquet('{root}/raw_orders.parquet') o
JOIN read_parquet('{root}/raw_items.parquet') i ON i.order_id = o.id
WHERE o.customer IS NOT NULL AND o.ordered_at IS NOT NULL AND i.sku IS NOT NULL
"""


def _holds(days, items):
    wanted = 0
    for _, bought in days:
        wanted += wanted < len(items) and items[wanted] in bought
    return wanted == len(items)


def _expected(events, percent):
    times = collections.defaultdict(lambda: collections.defaultdict(set))
    for owner, item, at in events:
        times[owner][at].add(item)
    histories = [sorted(days.items(), key=lambda day: day[0]) for days in times.values()]
    single, found, longest = sorted({item for _, item, _ in events}), {}, [((), histories)]
    while longest:
        grown = []
        for items, holders in longest:
            for item in single:
                still = [days for days in holders if _holds(days, (*items, item))]
                if 100 * len(still) >= percent * len(histories):
                    found[(*items, item)] = len(still)
                    grown.append(((*items, item), still))
        longest = grown
    return found


@pytest.mark.parametrize("percent", [5, 12])
def test_sequences_equal_a_direct_search(spark, percent):
    draw = random.Random(percent)
    events = [(f"c{n}", draw.choice("aabcd"), draw.randrange(6)) for n in range(40) for _ in range(draw.randrange(1, 6))]
    events += [("busy", draw.choice("abcde"), draw.randrange(9)) for _ in range(100)]
    found = frequent_sequences(spark.createDataFrame(events, "owner string, item string, at int"), percent).collect()
    expected = _expected(events, percent)
    assert len(found) == len(expected) and {tuple(row["items"]): row["owners"] for row in found} == expected
    assert max(map(len, expected)) > 1


def test_no_events_give_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], "owner string, item string, at int")).collect() == []


def test_busy_owners_change_no_sequences(spark):
    draw = random.Random(3)
    events = [(f"c{n}", draw.choice("aabcd"), draw.randrange(6)) for n in range(30) for _ in range(draw.randrange(1, 9))]
    found = frequent_sequences(spark.createDataFrame(events, "owner string, item string, at int"), 10, busy_times=3).collect()
    assert {tuple(row["items"]): row["owners"] for row in found} == _expected(events, 10)


def test_events_go_to_their_owner_once_a_round(spark, monkeypatch):
    moves, store = [], sequences.cut_lineage

    def stored(rows, name, *more):
        if name == "held":
            moves.append(rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(owner"))
        return store(rows, name, *more)

    monkeypatch.setattr(sequences, "cut_lineage", stored)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = spark.createDataFrame([("c", "a", 1), ("c", "b", 2), ("d", "a", 1)], "owner string, item string, at int")
        assert len(frequent_sequences(events, 50).collect()) == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(moves) == 3 and moves[0] == 1
    assert max(moves) <= 3  # the events, and twice the same sequences


def test_longer_sequences_are_not_gathered_in_memory(spark, monkeypatch):
    plans, store = [], sequences.cut_lineage

    def stored(rows, name, *more):
        if name == "held":
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return store(rows, name, *more)

    monkeypatch.setattr(sequences, "cut_lineage", stored)
    events = [("c", item, at) for at, item in enumerate("abacabbc")] + [("d", "a", 1), ("d", "a", 1), ("d", "b", 1)]
    found = frequent_sequences(spark.createDataFrame(events, "owner string, item string, at int"), 60).collect()
    assert {tuple(row["items"]): row["owners"] for row in found} == _expected(events, 60) == {("a",): 2, ("b",): 2}
    # Above the join that makes them longer, sequences are only filtered.
    above = [plan.partition("Generate inline(sequences")[0] for plan in plans if "Generate inline(sequences" in plan]
    assert above and not any("Aggregate" in operators for operators in above)
