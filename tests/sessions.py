"""A local Spark session for tests, with scratch warehouse and checkpoint folders."""

import os
import tempfile

from pyspark.sql import SparkSession


def local_session() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="toastline-tests-")
    session = (SparkSession.builder.master("local[8]").appName("toastline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    return session
