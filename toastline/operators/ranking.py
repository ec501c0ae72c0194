"""Competition rank ("1, 2, 2, 4") over a whole table without one ordered partition.

A global `rank().over(Window.orderBy(v))` sorts every row in one task. Here:

1. Rows collapse to distinct values with their counts (ties cost nothing,
   and a value shared by a third of the rows is one row).
2. Approximate quantiles of the distinct values cut them into contiguous
   buckets, computed as an aggregate inside the plan (no driver round trip).
3. Bucket totals (one row per bucket) give each bucket's offset; within a
   bucket a window over its distinct values gives the rows before each value.
4. rank = offset + rows before + 1, joined back to the rows on the value.

Several rankings of one table run as one pass over a long (key, value) form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64
RANK_VALUE = "decimal(38,6)"


def value_ranks(values: DataFrame, value: str, by: Sequence[str] = (), buckets: int = BUCKETS) -> DataFrame:
    """(by..., value, rank, n): ascending competition rank of each distinct non-NULL value per `by`.

    n is the number of ranked rows in the `by` group.
    """
    by = list(by)
    vc = values.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / buckets for i in range(1, buckets)]
    aggs = [F.percentile_approx(F.col(value), probs, 10000).alias("_cuts"), F.sum("_c").alias("n")]
    if by:
        cuts = vc.groupBy(*by).agg(*aggs)
        keyed = vc.join(cuts, by)
    else:
        # One row of cut points and count, read as a scalar subquery (computed once, no join).
        cuts = vc.agg(F.struct(*aggs)).scalar()
        keyed = vc.select("*", cuts.getField("_cuts").alias("_cuts"), cuts.getField("n").alias("n"))
    bucketed = keyed.withColumn("_b", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(value))))
    totals = bucketed.groupBy(*by, "_b").agg(F.sum("_c").alias("_bt"))
    offsets = totals.select(*by, "_b", F.coalesce(F.sum("_bt").over(
        Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.select(*by, value, "n", "_b",
                            F.coalesce(F.sum("_c").over(within), F.lit(0)).alias("_before"))
    return local.join(offsets, [*by, "_b"]).select(
        *by, value, (F.col("_off") + F.col("_before") + 1).cast("bigint").alias("rank"), "n")


def with_ranks(df: DataFrame, key: str, rankings: Mapping[str, tuple[Column, bool]]) -> DataFrame:
    """Add one rank column per entry {name: (value, descending)} and `rank_n` (rows ranked).

    `key` must identify rows. All rankings share one pass: values are
    unpivoted to (key, ranking, value), ranked per ranking, and pivoted back.
    """
    entries = [F.struct(F.lit(name).alias("_m"),
                        (-col if desc else col).cast(RANK_VALUE).alias("_v"))
               for name, (col, desc) in rankings.items()]
    long = df.select(key, F.explode(F.array(*entries)).alias("_e")).select(key, "_e._m", "_e._v")
    ranks = value_ranks(long, "_v", ["_m"])
    ranked = long.join(ranks, ["_m", "_v"], "left")
    wide = ranked.groupBy(key).agg(
        *[F.max(F.when(F.col("_m") == name, F.col("rank"))).alias(name) for name in rankings],
        F.max("n").alias("rank_n"))
    return df.join(wide, key, "left")
