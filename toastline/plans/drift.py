"""Drift of the order feed: do this month's delivered records look like those of the month before?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toastline.sources.raw import read_raw

# Kolmogorov-Smirnov: equal distributions exceed this limit, scaled by the sizes, once in a hundred months.
LIMIT = 1.628
RANGES = 64
EPOCH = dt.datetime(1970, 1, 1)


def measures(deliveries: DataFrame) -> DataFrame:
    """The measured values of each record: measure, load_month, and the value as number or text."""
    def micros(column: str):
        return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(column))

    day = 86_400_000_000
    values = {"order_total": F.col("order_total"), "time_of_day": F.pmod(micros("ordered_at"), F.lit(day)),
              "delay": micros("loaded_at") - micros("ordered_at"), "store_id": F.lit(None).cast("long")}
    rows = [F.struct(F.lit(name).alias("measure"), value.alias("number"),
                     (F.col("store_id") if name == "store_id" else F.lit(None).cast("string")).alias("label"))
            for name, value in values.items()]
    return (deliveries.select(F.trunc("loaded_at", "month").alias("load_month"), F.inline(F.array(*rows)))
            .where("number is not null or label is not null"))


def distribution_drift(values: DataFrame) -> DataFrame:
    """Compare each month's values of a measure with those of the latest month before it.

    The statistic is the greatest difference between the two months' shares of values up to any value.
    Equal values are counted before they are shuffled. The running counts behind the shares are taken
    per range of values; ranges before it add one number each, so no task holds a whole month.
    """
    keys = ["measure", "load_month"]
    counted = values.groupBy(*keys, "number", "label").agg(F.count(F.lit(1)).alias("n"))
    months = counted.groupBy(*keys).agg(F.sum("n").alias("total"))
    before = Window.partitionBy("measure").orderBy("load_month")
    pairs = (months.withColumn("earlier_month", F.lag("load_month").over(before))
             .withColumn("values_earlier", F.lag("total").over(before)).where("earlier_month is not null")
             .withColumnRenamed("total", "values_now"))
    # Each count weighs for its own month and against the month that follows.
    pair = ["measure", "month"]
    now = counted.join(pairs, keys).select("measure", F.col("load_month").alias("month"), "number", "label",
                                           F.col("n").alias("now"), F.lit(0).cast("long").alias("earlier"))
    following = pairs.select("measure", F.col("load_month").alias("month"), F.col("earlier_month").alias("load_month"))
    earlier = counted.join(following, keys).select(*pair, "number", "label", F.lit(0).cast("long").alias("now"),
                                                   F.col("n").alias("earlier"))
    steps = now.unionByName(earlier).groupBy(*pair, "number", "label").agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"))
    cuts = counted.groupBy("measure").agg(
        F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)]).alias("_cuts"))
    ranged = steps.join(F.broadcast(cuts), "measure").withColumn(
        "_range", F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col("number"))), F.lit(0))).drop("_cuts")
    sums = ranged.groupBy(*pair, "_range").agg(F.sum("now").alias("_now"), F.sum("earlier").alias("_earlier"))
    past = Window.partitionBy(*pair).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*pair, "_range", *[F.coalesce(F.sum(name).over(past), F.lit(0)).alias(name) for name in ("_now", "_earlier")])
    within = Window.partitionBy(*pair, "_range").orderBy("number", "label").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.join(offsets, [*pair, "_range"]).select(
        F.col("measure"), F.col("month").alias("load_month"),
        *[(F.sum(name).over(within) + F.col(f"_{name}")).alias(name) for name in ("now", "earlier")])
    gap = F.abs(F.col("now") / F.col("values_now") - F.col("earlier") / F.col("values_earlier"))
    found = (running.join(F.broadcast(pairs), keys)
             .groupBy(*keys, "earlier_month", "values_now", "values_earlier").agg(F.max(gap).alias("statistic")))
    size = F.col("values_now").cast("double") * F.col("values_earlier")
    limit = LIMIT * F.sqrt((F.col("values_now") + F.col("values_earlier")) / size)
    return found.select(*keys, "earlier_month", "values_now", "values_earlier", "statistic",
                        (F.col("statistic") > limit).alias("drifted"))


def order_load_drift(spark: SparkSession, root: str) -> DataFrame:
    """Months in which store, total, time of day or delay of the delivered orders changed unannounced."""
    return distribution_drift(measures(read_raw(spark, root, "raw_order_deliveries")))
