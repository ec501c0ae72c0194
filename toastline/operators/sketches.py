"""Approximate aggregates that stay cheap at any size: mergeable sketches computed map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation for distinct counts (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of quantile sketches: rank error about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of values whose ranks lie within n / accuracy of q * n for each q."""
    return F.percentile_approx(F.col(col), list(probs), accuracy)


def approx_quantile(col: str, prob: float, accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(F.col(col), prob, accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least `min_share` of the non-NULL rows, with their counts and shares.

    One scan: counts are combined map-side per key (a hot key becomes one row
    per task before the shuffle); the total is summed from those counts, and
    the reused aggregate exchange means the table is not read twice.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # The total is a scalar subquery over the per-key counts (the exchange is reused).
    j = counts.withColumn("_total", counts.agg(F.sum("_n")).scalar())
    return j.where(F.col("_n") >= F.lit(min_share) * F.col("_total")).select(
        key, F.col("_n").cast("double").alias("units_estimate"),
        (F.col("_n") / F.col("_total")).alias("share"))
