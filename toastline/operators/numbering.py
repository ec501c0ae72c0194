"""Numbering rows within groups without putting a whole group in one task.

`row_number().over(Window.partitionBy(group))` sends every row of a group to
one task. One shared key (a guest account, NULL) can hold a large share of all
rows, so the rows of such a busy group are numbered in two passes over ranges of the sort order:

1. Cut each group's sort order into contiguous buckets (`bucket` expressions
   that never decrease along the order, e.g. the day and a short prefix of the
   id). Count rows per bucket; a bucket count is a partial aggregate.
2. A running sum over the buckets of each group gives each bucket's offset.
   Its size is bounded by the number of distinct buckets, not by rows.
3. Number rows inside each bucket and add the offset.

All other groups are one bucket each, which needs no counts. Both the join back and the inner window
use the same hash partitioning, so all rows shuffle once, and only busy groups have bucket counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                         buckets: Sequence[Column], name: str, busy_rows: int = 100_000,
                         offsets: DataFrame | None = None) -> DataFrame:
    """Add `name`: 1, 2, ... per group (NULL keys form one group) in `order`.

    `buckets` must be monotone in `order` (ascending, NULLs first): if row a
    sorts before row b within a group then a's bucket tuple is <= b's. They divide groups of over
    `busy_rows` rows, of which there are few.
    Rows that tie on `order` get consecutive numbers in either order.
    `offsets` has the columns of `group` and `_offset`, at most one row per group: the number that the
    group's first row follows, 0 where none is given.
    """
    cols = list(df.columns)
    # A hash is enough to find busy groups: one that another group shares is divided without need.
    busy = F.broadcast(df.groupBy(F.xxhash64(*group).alias("_busy")).agg(F.count(F.lit(1)).alias("_n"))
                       .where(F.col("_n") > busy_rows).select("_busy"))
    df = df.join(busy, F.xxhash64(*group) == F.col("_busy"), "left")
    key_cols: list[str] = []
    extra = []
    # Keys are (is-NULL flag, value as non-NULL text) so plain equality groups NULLs together and
    # the join and the inner window share one hash partitioning.
    for i, g in enumerate(group):
        extra += [F.col(g).isNull().alias(f"_g{i}_n"), F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"_g{i}_k")]
        key_cols += [f"_g{i}_n", f"_g{i}_k"]
    bucket_cols: list[str] = []
    value_cols: list[str] = []
    bucket_order = []
    for i, b in enumerate(buckets):
        b = F.when(F.col("_busy").isNotNull(), b)
        extra += [b.isNull().alias(f"_b{i}_n"), F.coalesce(b.cast("string"), F.lit("")).alias(f"_b{i}_k"),
                  b.alias(f"_b{i}_v")]
        bucket_cols += [f"_b{i}_n", f"_b{i}_k"]
        value_cols.append(f"_b{i}_v")
        # NULL buckets first, as NULLs sort first in `order`; then by the bucket's own value.
        bucket_order += [F.col(f"_b{i}_n").desc(), F.col(f"_b{i}_v").asc()]
    keyed = df.select("*", *extra)

    # The bucket values join the grouping keys (they do not split groups: the text keys derive from
    # them) so the offsets window can order by them; fixed-width keys keep the aggregate hash-based.
    counts = keyed.where("_busy is not null").groupBy(*key_cols, *bucket_cols, *value_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*key_cols).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*key_cols, *bucket_cols,
                           F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    if offsets is not None:
        own = offsets.join(busy, F.xxhash64(*group) == F.col("_busy"), "left").select("_busy", "_offset", *[
            c for i, g in enumerate(group) for c in (
                F.col(g).isNull().alias(f"_g{i}_n"), F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"_g{i}_k"))])
        # Groups that aren't busy are one bucket without a value.
        single = own.where("_busy is null").select(*key_cols, *[
            c for i in range(len(buckets)) for c in (F.lit(True).alias(f"_b{i}_n"), F.lit("").alias(f"_b{i}_k"))], "_offset")
        begun = own.where("_busy is not null").select(*key_cols, F.col("_offset").alias("_begun"))
        starts = starts.join(F.broadcast(begun), key_cols, "left").select(
            *key_cols, *bucket_cols, (F.col("_offset") + F.coalesce("_begun", F.lit(0))).alias("_offset")).unionByName(single)
    joined = keyed.join(starts, on=key_cols + bucket_cols, how="left")
    inner = Window.partitionBy(*key_cols, *bucket_cols).orderBy(*order)
    return joined.select(*[F.col(c) for c in cols],
                         (F.row_number().over(inner) + F.coalesce("_offset", F.lit(0))).cast("int").alias(name))
