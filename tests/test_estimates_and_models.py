"""Approximate reports against exact answers, and learned models against held-out outcomes."""

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from data_folders import data_dir
from toastline.plans import estimates

SF = "sf0.01"


def duck(sql, root):
    con = duckdb.connect()
    for t in ("raw_orders", "raw_items", "raw_products"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).fetchall()


def test_distinct_customers_within_bounds(spark):
    root = data_dir(SF)
    got = {(r.store_id, r.metric_time): r.customers_estimate
           for r in estimates.approx_distinct_customers_by_month(spark, root).collect()}
    exact = {(s, m): n for s, m, n in duck(
        "SELECT store_id, CAST(date_trunc('month', ordered_at) AS DATE), count(DISTINCT customer) FROM raw_orders "
        "WHERE store_id IS NOT NULL AND customer IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL", root)}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 5 if n < 100 else 0), (k, got[k], n)


def test_order_total_quantiles_rank_error(spark):
    root = data_dir(SF)
    rows = duck("SELECT store_id, order_total FROM raw_orders WHERE store_id IS NOT NULL AND order_total IS NOT NULL",
                root)
    per = pd.DataFrame(rows, columns=["s", "t"]).groupby("s")["t"].apply(lambda x: np.sort(x.values))
    for r in estimates.approx_order_total_quantiles_by_store(spark, root).collect():
        vals = per[r.store_id]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)


def test_heavy_hitters_exact_set(spark):
    root = data_dir(SF)
    counts = dict(duck("SELECT sku, count(*) FROM raw_items WHERE sku IS NOT NULL GROUP BY 1", root))
    n = sum(counts.values())
    got = {r.sku: r.units_estimate for r in estimates.heavy_hitter_skus(spark, root).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(v - counts[s]) <= 0.001 * n for s, v in got.items())
    assert "DRK-001" in got


def test_approx_median_rank(spark):
    from decimal import Decimal

    from toastline.plans.models import Models
    root = data_dir(SF)
    prices = (Models.load(spark, root).silver_order_items
              .where(F.col("ordered_at").isNotNull() & F.col("product_price").isNotNull())
              .select(F.trunc("ordered_at", "month").alias("m"), "product_price").toPandas())
    by_month = prices.groupby("m")["product_price"].apply(lambda s: np.sort(np.array([Decimal(x) for x in s])))
    got = {r.metric_time: r.median_estimate for r in estimates.approx_median_revenue_by_month(spark, root).collect()}
    assert set(got) == set(by_month.index)
    for m, vals in by_month.items():
        n = len(vals)
        lo, hi = np.searchsorted(vals, got[m], "left") + 1, np.searchsorted(vals, got[m], "right")
        assert vals[0] <= got[m] <= vals[-1]
        assert lo - 0.01 * n - 1 <= (n + 1) / 2 <= hi + 0.01 * n + 1, (m, n, lo, hi)


def _auc(y, s):
    ranks = pd.Series(s).rank().values
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
