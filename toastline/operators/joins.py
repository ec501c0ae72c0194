"""Join helpers that keep outer joins exact and skew-free."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spread_nulls(left: DataFrame, right: DataFrame, key: str, spread_by: str | None = None) -> DataFrame:
    """Left outer equi-join on `key` whose NULL keys are spread over all shuffle partitions.

    A NULL key never matches, but a plain join still hashes every NULL-key row
    to one partition. Here the shuffle key of such a row is replaced by a
    per-row value (from `spread_by`, or from the whole row), and the join condition still requires the
    original key to be non-NULL, so the result is exactly the plain left join.
    Output: all left columns, then the right columns other than `key`.
    """
    r_cols = [c for c in right.columns if c != key]
    own = F.col(spread_by) if spread_by else F.xxhash64(*left.columns)
    shuffle_key = F.coalesce(F.col(key), F.concat(F.lit("\u0000"), own.cast("string")))
    lhs = left.withColumn("_jk", shuffle_key).alias("_l")
    rhs = right.where(F.col(key).isNotNull()).withColumnRenamed(key, "_rk").alias("_r")
    cond = (F.col("_l._jk") == F.col("_r._rk")) & F.col(f"_l.{key}").isNotNull()
    joined = lhs.join(rhs, cond, "left")
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in r_cols])


def attach(fact: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str],
           dim_key: str | None = None) -> DataFrame:
    """Left-join selected dimension columns to a fact on one key (exact text, NULL never matches).

    Each matching dimension row repeats the fact row; no match gives NULLs.
    """
    dk = dim_key or key
    dim = dimension.select(F.col(dk).alias("_dk"), *[F.col(c) for c in columns])
    return (fact.join(dim.where(F.col("_dk").isNotNull()), F.col(key) == F.col("_dk"), "left")
            .drop("_dk"))


def salted_left_join(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None,
                     salts: int = 16, busy_rows: int = 100_000) -> DataFrame:
    """Left outer equi-join that spreads the left rows of every busy key over `salts` tasks.

    For a large left side and a narrow right side that has few rows per key. Keys with over `busy_rows`
    left rows, or over one in `salts` of them all, are busy, so there are few: their right rows are repeated
    once per salt, and each of their left rows gets one salt from its own hash. All other right rows are sent
    once. NULL keys, which never match, are spread too. The result equals the plain left join.
    """
    rk = right_key or key
    columns = [c for c in right.columns if c != rk]
    # A hash is enough to find busy keys: one that another key shares is spread without need.
    sizes = (left.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("_busy"))
             .agg(F.count(F.lit(1)).alias("_n")))
    share = sizes.agg(F.sum("_n") / salts).scalar()
    busy = F.broadcast(sizes.where((F.col("_n") > busy_rows) | (F.col("_n") > share)).select("_busy"))
    spread = F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int")
    lhs = left.join(busy, F.xxhash64(key) == F.col("_busy"), "left").withColumn(
        "_salt", F.when(F.col("_busy").isNotNull() | F.col(key).isNull(), spread).otherwise(0))
    last = F.when(F.col("_busy").isNotNull(), salts - 1).otherwise(0)
    rhs = right.where(F.col(rk).isNotNull()).join(busy, F.xxhash64(rk) == F.col("_busy"), "left").select(
        F.col(rk).alias("_rk"), F.explode(F.sequence(F.lit(0), last)).alias("_rsalt"), *columns)
    joined = lhs.join(rhs, (F.col(key) == F.col("_rk")) & (F.col("_salt") == F.col("_rsalt")), "left")
    return joined.select(*left.columns, *columns)
