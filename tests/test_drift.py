"""Drift between months of the order feed, against SQL and on planted changes."""

import datetime as dt
import random

import pytest

from compare import assert_same
from data_folders import data_dir
from toastline.plans import drift
from toastline.plans.drift_sql import ORDER_LOAD_DRIFT_SQL
from toastline.sources.schemas import RAW_ORDER_DELIVERIES


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, data):
    root = data_dir(data)
    assert_same(drift.order_load_drift(spark, root), ORDER_LOAD_DRIFT_SQL, root)


def test_a_planted_shift_is_found_and_a_random_split_is_not(spark):
    draw, rows = random.Random(1), []
    for month, total, delay in ((1, 1000, 60), (2, 1000, 60), (4, 1100, 60), (5, 1100, 7200)):
        for n in range(800):
            placed = dt.datetime(2025, month, 2 + n % 20, draw.randrange(8, 18), draw.randrange(60))
            rows.append((f"{month}-{n}", draw.choice("abc"), total + draw.randrange(300), placed,
                         placed + dt.timedelta(seconds=delay + draw.randrange(60))))
    found = drift.distribution_drift(drift.measures(spark.createDataFrame(rows, RAW_ORDER_DELIVERIES))).collect()
    assert {(r.measure, r.load_month.month, r.earlier_month.month) for r in found if r.drifted} == {("order_total", 4, 2), ("delay", 5, 4)}
    assert len(found) == 12
