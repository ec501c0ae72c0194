"""Columns that determine others, against a count over all sets of columns."""

import collections
import random
from itertools import combinations

import duckdb
import pytest

from data_folders import data_dir
from toastline.operators.dependencies import _hashed, _in_repeated_groups, column_rules
from toastline.plans.keys import column_dependencies
from toastline.sources.raw import RawTables


def _rules(names, rows, percent=1):
    found = {}
    for size in range(3):
        for columns in combinations(sorted(names), size):
            at = [names.index(name) for name in columns]
            for dependent in set(names) - set(columns):
                if any((part, dependent) in found for less in range(size) for part in combinations(columns, less)):
                    continue
                groups = collections.defaultdict(collections.Counter)
                for row in rows:
                    groups[tuple(row[i] for i in at)][row[names.index(dependent)]] += 1
                broken = sum(values.total() - max(values.values()) for values in groups.values())
                if 100 * broken <= percent * len(rows):
                    found[columns, dependent] = broken
    return sorted((columns, dependent, n) for (columns, dependent), n in found.items())


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_rules_of_the_raw_tables_equal_a_full_count(spark, data):
    expected = []
    for name in RawTables.NAMES.values():
        table = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir(data)}/{name}.parquet')")
        expected += [(name, ",".join(columns), *rest) for columns, *rest in _rules(table.columns, table.fetchall())]
    found = [tuple(row) for row in column_dependencies(spark, data_dir(data)).collect()]
    assert sorted(found) == sorted(expected)


def test_pairs_nulls_and_exceptions(spark):
    draw, rows = random.Random(3), []
    for n in range(1000):
        a, b = draw.choice([None, "", "x", "y"]), draw.choice([None, "", "x", "z"])
        rows.append((a, b, f"{a!r}{b!r}" if n % 100 else "broken", None if n % 200 else "rare"))
    names = ["a", "b", "both of them", "rare.ly"]
    found = column_rules(spark.createDataFrame(rows, "a string, b string, `both of them` string, `rare.ly` string"))
    assert sorted(found) == _rules(names, rows)
    assert (("a", "b"), "both of them", 10) in found and ((), "rare.ly", 5) in found


def test_in_an_empty_table_every_column_is_constant(spark):
    assert column_rules(spark.createDataFrame([], "a int, b int")) == [((), "a", 0), ((), "b", 0)]


def test_only_rows_that_agree_with_another_are_counted_for_near_keys(spark):
    rows = [(n, n % 7, n % 3) for n in range(1000)] + [(5, 5, 9), (6, 6, 0), (6, 6, 0), (None, 1, 1), (None, 2, 1)]
    table = spark.createDataFrame(rows, "id int, a int, b int")
    left = _in_repeated_groups(_hashed(table), [(0,), (0, 1)]).groupBy("set").count().collect()
    assert sorted(map(tuple, left)) == [(0, 7), (1, 5)]
    assert sorted(column_rules(table)) == _rules(["id", "a", "b"], rows)
