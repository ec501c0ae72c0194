"""Which columns of a table determine others, up to a tolerated share of rows that break the rule."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_SET = 2
# Distinct counts of sketches with 2**SKETCH_SIZE places err by 0.8%; MARGIN is over six times that.
SKETCH_SIZE, MARGIN = 14, 0.055
# A set with more distinct values than this share of the rows leaves few rows that agree in it.
NEARLY_KEY = 0.8


def _hashed(table: DataFrame) -> DataFrame:
    """Each column as two 64-bit hashes, c<i>_0 and c<i>_1, that differ between NULL and every value."""
    return table.select([F.xxhash64(F.lit(seed), F.col(f"`{name}`").isNull(), F.col(f"`{name}`")).alias(f"c{i}_{seed}")
                         for i, name in enumerate(table.columns) for seed in (0, 1)])


def _digest(columns: tuple[int, ...]) -> Column:
    return F.struct(*[F.xxhash64(F.lit(seed), *[f"c{i}_{seed}" for i in columns]).alias(f"h{seed}") for seed in (0, 1)])


def _in_repeated_groups(hashed: DataFrame, sets: list[tuple[int, ...]]) -> DataFrame:
    """For each set, the rows that agree in it with another row: set, group and one hash per column.

    Meant for sets that nearly tell all rows apart, where few rows are left.
    """
    def key(columns: tuple[int, ...]) -> Column:
        return F.xxhash64(*[f"c{i}_0" for i in columns]).alias("key")

    # A key shared by chance only keeps a row too many.
    repeated = (hashed.select(F.inline(F.array(*[F.struct(F.lit(n).alias("set"), key(columns)) for n, columns in enumerate(sets)])))
                .groupBy("set", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("set", "key"))
    cells = F.array(*[F.struct(F.lit(n).alias("set"), key(columns), _digest(columns).alias("group"))
                      for n, columns in enumerate(sets)])
    values = [name for name in hashed.columns if name.endswith("_0")]
    return hashed.select(*values, F.inline(cells)).join(repeated, ["set", "key"], "left_semi")


def _exceptions(hashed: DataFrame, rules: list[tuple[tuple[int, ...], int]], nearly_keys: set[tuple[int, ...]]) -> list[int]:
    """For each rule (set, dependent), the fewest rows to leave out so that the set determines the dependent.

    In each group of rows that agree in the set, all rows stay that hold the group's most frequent value.
    A row that agrees with no other is never left out, so for `nearly_keys` only the others are counted.
    """
    def cell(n: int, group: Column, dependent: int) -> Column:
        # Values are only told apart within a group, for which one hash is enough.
        return F.struct(F.lit(n).alias("rule"), group.alias("group"), F.col(f"c{dependent}_0").alias("value"))

    cells = [cell(n, _digest(columns), dependent) for n, (columns, dependent) in enumerate(rules) if columns not in nearly_keys]
    parts = [hashed.select(F.inline(F.array(*cells)))] if cells else []
    sets = sorted({columns for columns, _ in rules if columns in nearly_keys})
    if sets:
        of_set = [F.when(F.col("set") == sets.index(columns), cell(n, F.col("group"), dependent))
                  for n, (columns, dependent) in enumerate(rules) if columns in nearly_keys]
        parts.append(_in_repeated_groups(hashed, sets).select(F.inline(F.array_compact(F.array(*of_set)))))
    if not parts:
        return []
    broken = (reduce(DataFrame.union, parts).groupBy("rule", "group", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("rule", "group").agg((F.sum("n") - F.max("n")).alias("n"))
              .groupBy("rule").agg(F.sum("n").alias("n")))
    found = {row["rule"]: row["n"] for row in broken.collect()}  # one row per rule
    return [found.get(n, 0) for n in range(len(rules))]


def column_rules(table: DataFrame, percent: float = 1) -> list[tuple[tuple[str, ...], str, int]]:
    """All minimal sets of up to two columns that determine another column: (set, dependent, exceptions).

    A set determines a column if at most `percent` of the rows must be left out so that no two others
    agree in the set and differ in the column. NULL agrees with NULL only; repeated rows count each
    time. The empty set determines a column that is nearly constant. In an empty table it determines all.

    One scan first estimates the distinct values of every set. If a set determines a column, adding
    that column to the set adds at most one distinct value per exception, so most rules are ruled
    out without a shuffle. The others are counted exactly, from small sets to large ones. The number of
    sets grows with the cube of the number of columns, so this is for tables of up to some twenty.
    """
    names, hashed = table.columns, _hashed(table)
    numbers = range(len(names))
    sets = [chosen for size in range(1, LARGEST_SET + 2) for chosen in combinations(numbers, size)]
    counted = hashed.agg(F.count(F.lit(1)), *[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*[f"c{i}_0" for i in chosen]), F.lit(SKETCH_SIZE))) for chosen in sets]).first()
    tolerated, distinct = counted[0] * percent / 100, dict(zip(sets, counted[1:])) | {(): 1}

    def possible(columns: tuple[int, ...], dependent: int) -> bool:
        more = distinct[tuple(sorted((*columns, dependent)))] * (1 - MARGIN) - distinct[columns] * (1 + MARGIN)
        return more <= tolerated

    nearly_keys = {columns for columns in sets if distinct[columns] > counted[0] * NEARLY_KEY}
    found: dict[tuple[tuple[int, ...], int], int] = {}
    for size in range(LARGEST_SET + 1):
        rules = [(columns, dependent) for columns in combinations(numbers, size) for dependent in numbers
                 if dependent not in columns and possible(columns, dependent)
                 and not any((part, dependent) in found for less in range(size) for part in combinations(columns, less))]
        found |= {rule: n for rule, n in zip(rules, _exceptions(hashed, rules, nearly_keys)) if n <= tolerated}
    return [(tuple(sorted(names[i] for i in columns)), names[dependent], n) for (columns, dependent), n in found.items()]
