"""Forecasts of the next order day against the naive forecast, and the days that they rest on."""

import datetime as dt

import duckdb
import pytest

from data_folders import data_dir
from toastline.plans.order_gaps import CUTOFF, customer_order_gaps_forecast, order_gap_forecast
from toastline.sources.schemas import RAW_ORDERS

ORDER_DAYS_SQL = """
WITH days AS (SELECT DISTINCT customer, CAST(ordered_at AS DATE) AS day FROM read_parquet('{root}/raw_orders.parquet')
              WHERE customer IS NOT NULL AND ordered_at IS NOT NULL)
SELECT customer, max(day) FILTER (day < DATE '2026-01-01') AS last_day, min(day) FILTER (day >= DATE '2026-01-01') AS next_day,
       (max(day) FILTER (day < DATE '2026-01-01') - min(day)) / (count(*) FILTER (day < DATE '2026-01-01') - 1) AS mean_gap
FROM days GROUP BY customer HAVING count(*) FILTER (day < DATE '2026-01-01') > 1
"""


def _wait(day):
    return 365 if day is None else min((day - CUTOFF).days, 365)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_gap_and_ranks_customers(spark, data):
    found = {row["customer"]: row for row in customer_order_gaps_forecast(spark, data_dir(data)).collect()}
    known = duckdb.sql(ORDER_DAYS_SQL.format(root=data_dir(data))).fetchall()
    assert {who: (last, following) for who, last, following, _ in known} == {
        who: (row["last_order_day"], row["actual_next_day"]) for who, row in found.items()}
    error = naive_error = 0
    for who, last, following, mean_gap in known:
        assert found[who]["expected_next_day"] >= CUTOFF
        naive = max(last + dt.timedelta(days=mean_gap), CUTOFF)
        error += abs(_wait(found[who]["expected_next_day"]) - _wait(following))
        naive_error += abs(_wait(naive) - _wait(following))
    print(data, "error against naive", error / naive_error)
    assert error <= 0.9 * naive_error
    ranked = sorted(found.values(), key=lambda row: (row["expected_next_day"], row["customer"]))
    quarter = len(ranked) // 4
    soonest, last = (sum(_wait(row["actual_next_day"]) for row in part) for part in (ranked[:quarter], ranked[-quarter:]))
    print(data, "soonest against last quarter", soonest / last)
    assert soonest <= 0.65 * last


def test_orders_after_the_cutoff_change_no_forecast(spark):
    rows = [(f"{who}-{n}", "s", who, 1, 0, 1, dt.datetime(2023, 1, 1) + dt.timedelta(days=n * gap))
            for who, gap in (("weekly", 7), ("monthly", 30), ("yearly", 200), ("other", 60)) for n in range(1 + 1060 // gap)]
    later = [("new", "s", "monthly", 1, 0, 1, dt.datetime(2026, 3, 1)), ("once", "s", "once", 1, 0, 1, dt.datetime(2025, 1, 1)),
             ("none", "s", None, 1, 0, 1, dt.datetime(2025, 1, 1)), ("open", "s", "weekly", 1, 0, 1, None)]
    before, after = ({row["customer"]: row for row in order_gap_forecast(spark.createDataFrame(data, RAW_ORDERS)).collect()}
                     for data in (rows, rows + later))
    assert set(before) == set(after) == {"weekly", "monthly", "yearly", "other"}
    assert all(before[who]["expected_next_day"] == after[who]["expected_next_day"] for who in before)
    assert after["monthly"]["actual_next_day"] == dt.date(2026, 3, 1)
    assert before["weekly"]["expected_next_day"] < before["yearly"]["expected_next_day"]
