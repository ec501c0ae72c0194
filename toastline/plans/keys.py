"""Search of the raw tables for keys and for columns that follow from others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toastline.operators.dependencies import column_rules
from toastline.sources.raw import RawTables


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each raw table that one or two others determine in at least 99% of the rows.

    A column that determines all others is a key. Rules with a few exceptions point to faulty rows.
    Returns table_name, determinants (joined by commas; empty for a nearly constant column), dependent
    and exceptions, the number of rows that break the rule.
    """
    rows = [(name, ",".join(columns), dependent, exceptions)
            for name, table in RawTables.load(spark, root).by_name().items()
            for columns, dependent, exceptions in column_rules(table)]
    return spark.createDataFrame(rows, "table_name string, determinants string, dependent string, exceptions long")
