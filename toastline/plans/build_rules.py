"""What the warehouse's configured money and day rules change in the models, compared with exact ones."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from toastline.plans.models import BUILD_ORDER, build_models
from toastline.session import default_table_root
from toastline.sources.raw import RawTables
from toastline.sources.tables import write_table


def _changed_columns(before: DataFrame, after: DataFrame) -> tuple[int, list[str]]:
    """Rows of `before`, and the columns whose values, in any order, differ between both tables.

    Each column is summed up in two 64-bit hashes of every value, so no value leaves its task.
    """
    def total(column: str, seed: int, half: int) -> Column:
        text = F.col(column).cast("string")
        hashed = F.xxhash64(F.lit(seed), text.isNull(), text)
        # Sums of halves stay far below the limit of a long.
        return F.sum(F.col("_side") * F.shiftrightunsigned(hashed, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF)))

    both = before.withColumn("_side", F.lit(1)).union(after.select(before.columns).withColumn("_side", F.lit(-1)))
    rows, *totals = both.agg(F.count_if(F.col("_side") > 0), *[
        F.array(*[total(c, seed, half) for seed in (0, 1) for half in (0, 1)]) for c in before.columns]).first()
    return rows, [c for c, sums in zip(before.columns, totals) if any(sums)]


def column_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per column: rows, values of `before` without an equal partner in `after`, and change of the sum.

    Each value pairs off once and NULL equals NULL, so the order of rows doesn't matter. Only decimal
    columns have a sum. Every column has a row, also where the tables are empty. Values are only
    counted in columns that differ.
    """
    decimals = [f.name for f in before.schema if isinstance(f.dataType, DecimalType)]
    rows, changed = _changed_columns(before, after)
    same = before.sparkSession.createDataFrame(
        [(c, rows, 0, Decimal(0) if c in decimals else None) for c in before.columns if c not in changed],
        "column_name string, row_count long, changed_values long, total_change decimal(38,2)")
    if not changed:
        return same

    def values(rows: DataFrame, side: int) -> DataFrame:
        amount = {c: F.coalesce(F.col(c).cast("decimal(38,2)"), F.lit(0)) * side for c in decimals}
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"),
                                             amount.get(c, F.lit(None)).cast("decimal(38,2)").alias("amount"))
                                    for c in changed]))
        return rows.select(cells.alias("_c")).select("_c.*", F.lit(side).alias("side"))

    counted = values(before, -1).union(values(after, 1)).groupBy("column_name", "text").agg(
        F.count_if(F.col("side") < 0).alias("rows"), F.sum("side").alias("more"), F.sum("amount").alias("amount"))
    return same.union(counted.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("changed_values"),
        F.sum("amount").cast("decimal(38,2)").alias("total_change")))


def build_rules_comparison(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Build all models by exact and by configured rules, side by side, and write what differs per column."""
    target = table_root or default_table_root(spark)
    raw = RawTables.load(spark, root)
    exact = build_models(raw, f"{target}/exact_rules")
    configured = build_models(raw, f"{target}/configured_rules", money_rule="whole", day_rule="legacy")
    changes = [column_changes(getattr(exact, model), getattr(configured, model)).select(F.lit(model).alias("model"), "*")
               for model in BUILD_ORDER]
    return write_table(reduce(DataFrame.union, changes), "build_rules_comparison", table_root)
