"""Sinks: named views and tables written as Parquet folders."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from toastline.session import default_table_root


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a DataFrame queryable by name for the rest of the session."""
    df.createOrReplaceTempView(name)
    return df


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder that holds a table's runs, one folder each."""
    return f"{(root or default_table_root(spark)).rstrip('/')}/{name}"


def write_table(df: DataFrame, name: str, root: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as the newest run of table `name` under `root` and return it read back.

    Every run has a folder of its own, so runs that overlap don't disturb each other and results
    read from an earlier run stay readable. A run becomes the table when its write has succeeded.
    Reading the written files back cuts the lineage, so downstream jobs start from the stored table.
    The table is also published as a view of the same name.
    """
    spark = df.sparkSession
    path = f"{table_location(spark, name, root)}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # Ids of random digits shrink by a third or more, which faster codecs leave as they are.
    writer = df.write.mode("errorifexists").format("parquet").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    out = spark.read.parquet(path).select(*df.columns)
    return publish_view(out, re.sub(r"\W", "_", name))


def _finished_runs(spark: SparkSession, name: str, root: str | None) -> list[str]:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(table_location(spark, name, root), "run-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(status.getPath().getParent()) for status in found or [])


def table_exists(spark: SparkSession, name: str, root: str | None = None) -> bool:
    return bool(_finished_runs(spark, name, root))


def read_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest finished run of a table."""
    return spark.read.parquet(_finished_runs(spark, name, root)[-1])
