"""Comparison of builds by exact and by configured rules."""

from collections import Counter
from decimal import Decimal

from data_folders import data_dir
from toastline.plans.build_rules import _changed_columns, build_rules_comparison, column_changes
from toastline.plans.models import BUILD_ORDER
from toastline.sources.tables import read_table


def test_changes_equal_a_count_over_both_builds(spark, tmp_path):
    found = {(r.model, r.column_name): tuple(r)[2:] for r in build_rules_comparison(spark, data_dir("odd"), str(tmp_path)).collect()}
    expected = {}
    for model in BUILD_ORDER:
        exact, configured = (read_table(spark, model, f"{tmp_path}/{rules}_rules") for rules in ("exact", "configured"))
        types, rows, others = dict(exact.dtypes), exact.collect(), configured.collect()
        for c in exact.columns:
            left = Counter(r[c] for r in rows) - Counter(r[c] for r in others)
            change = sum(r[c] or 0 for r in others) - sum(r[c] or 0 for r in rows) if types[c].startswith("decimal") else None
            expected[model, c] = (len(rows), left.total(), change)
    assert found == expected
    assert found["bronze_orders", "order_total"][1] > 0 and found["bronze_orders", "order_id"][1] == 0


def test_empty_tables_keep_a_row_per_column(spark):
    empty = spark.createDataFrame([], "id string, amount decimal(16,2)")
    assert sorted(map(tuple, column_changes(empty, empty).collect())) == [("amount", 0, 0, Decimal(0)), ("id", 0, 0, None)]


def test_only_columns_with_other_values_are_compared_by_value(spark):
    kind = "id string, twice string, amount decimal(16,2)"
    before = spark.createDataFrame([("a", "x", Decimal(1)), ("b", "x", Decimal(2)), (None, "y", None)], kind)
    after = spark.createDataFrame([(None, "x", Decimal(2)), ("b", "y", None), ("a", "y", Decimal(1))], kind)
    assert _changed_columns(before, after) == (3, ["twice"])
    assert sorted(map(tuple, column_changes(before, after).collect())) == [
        ("amount", 3, 0, Decimal(0)), ("id", 3, 0, None), ("twice", 3, 1, None)]
