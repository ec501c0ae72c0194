"""Data-quality checks. Q-style checks return the violating rows or values; an empty result passes.

Counting checks for a report are folded into one grouped pass per column
where possible, so a report over many assertions does not scan a table once
per assertion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL, unchanged (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count as n_records."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def unmatched_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent value (exact text), with their child row counts.

    Child rows are counted per key before the anti join, so a key held by a
    large share of the rows is one row when it meets the parent keys.
    """
    keys = parent.select(F.col(field).alias("_pk")).where(F.col("_pk").isNotNull())
    counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ck")).agg(
        F.count(F.lit(1)).alias("_rows"))
    return counts.join(keys, F.col("_ck") == F.col("_pk"), "left_anti")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value (exact text).

    The few failing keys are found on distinct keys first and then pick their
    rows with a semi join; Spark broadcasts that key set when it has measured
    it small, so the child rows need not be shuffled.
    """
    bad = unmatched_keys(child, column, parent, field).select("_ck")
    return child.join(bad, F.col(column) == F.col("_ck"), "left_semi")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value outside `values` (case and blanks matter), with n_records."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records")))


def not_null_failures(df: DataFrame, column: str) -> Column:
    """Aggregate: number of rows whose column is NULL."""
    return F.count_if(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row frame: distinct non-NULL values occurring more than once."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))


def column_checks(df: DataFrame, column: str, unique: bool) -> DataFrame:
    """One grouped pass over `column` giving (nulls, repeated values) as a single row.

    Grouping by the column gives each value's count; the NULL group's count is
    the not-null failures and values counted twice or more are the unique
    failures. Partial aggregation keeps a hot value from piling into one task.
    """
    per_value = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    out = per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count_if(F.col("_v").isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("repeats"))
    return out if unique else out.withColumn("repeats", F.lit(None).cast("bigint"))


def source_freshness(df: DataFrame, source_name: str, loaded_at: str, as_of) -> DataFrame:
    """Newest non-NULL load time, its age at `as_of` in whole seconds (toward zero), and the row count.

    `as_of` is explicit so results never depend on the clock.
    """
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"), F.count(F.lit(1)).alias("row_count"))
    micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), F.lit(as_of).cast("timestamp_ntz"))
    return newest.select(F.lit(source_name).alias("source_name"), "max_loaded_at",
                         ((micros - micros % 1_000_000) / 1_000_000).cast("bigint").alias("age_seconds"),
                         "row_count")
