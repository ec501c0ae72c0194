"""Session settings and shared storage locations.

Jobs write their tables under one storage root. It is read from the session:
`spark.checkpoint.dir` names the cluster's shared folder for checkpoints and
cut lineage; tables go to the session's warehouse directory. Neither is ever a
machine-local temporary folder chosen by the library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; applied only where the session leaves them unset (the adaptive
# execution settings are on by default in current Spark and are listed to state the dependency).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to keys the session has not set (static keys are skipped)."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        except Exception:  # a static setting fixed at session start; keep the session's value
            pass
    return spark


def shuffle_partitions_for(input_bytes: int, bytes_per_partition: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """Shuffle partitions for an input of `input_bytes`: about `bytes_per_partition` each.

    Adaptive execution coalesces partitions that turn out small, so erring
    high costs little while erring low makes tasks spill.
    """
    return max(minimum, -(-input_bytes // bytes_per_partition))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (`spark.checkpoint.dir`).

    When the session names none, one is derived from the warehouse directory
    (shared storage on a cluster) and registered with the SparkContext.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:  # Spark Connect sessions have no SparkContext
        pass
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def default_table_root(spark: SparkSession) -> str:
    """Folder that holds the tables the jobs write, unless a caller passes its own."""
    return warehouse_root(spark) + "/toastline"


def cut_lineage(df, name: str = "stored", compression: str = "snappy"):
    """Write `df` once under the shared checkpoint folder and return a DataFrame reading it.

    Used where an intermediate result feeds several later branches or rounds,
    so the upstream plan runs once and a lost executor does not recompute it.
    Unlike an RDD checkpoint, the write computes the rows a single time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/_stored/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    return spark.read.parquet(path)
