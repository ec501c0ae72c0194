"""When each returning customer will order next, from a survival model of the gaps between orders.

The history is looked at from several earlier days. Each look gives what was known of a customer then
and how long the next order took; a gap that hasn't ended by the cutoff counts as "longer than this",
so customers who stay away are learned from as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, AFTSurvivalRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toastline.sources.raw import RawTables

CUTOFF = dt.date(2026, 1, 1)
LOOKS = 8
LOOK_EVERY = 91  # days between looks
FEATURES = ("order_days", "mean_gap", "since_last", "tenure")
LONGEST = 100_000  # days; keeps dates valid for customers who are all but lost


def order_looks(orders: DataFrame, looks: list[dt.date]) -> DataFrame:
    """What each look knows of each customer with two or more order days before it.

    One pass over the orders, whatever the number of looks: customer, look, first_day, last_day,
    order_days and next_day, the first order day from the look on.
    """
    day = F.col("ordered_at").cast("date")
    days = orders.where(F.col("customer").isNotNull() & day.isNotNull()).select("customer", day.alias("day")).distinct()

    def known(look: dt.date) -> Column:
        before = F.when(F.col("day") < F.lit(look), F.col("day"))
        return F.struct(F.lit(look).alias("look"), F.min(before).alias("first_day"), F.max(before).alias("last_day"),
                        F.count(before).alias("order_days"),
                        F.min(F.when(F.col("day") >= F.lit(look), F.col("day"))).alias("next_day"))

    return (days.groupBy("customer").agg(F.array(*[known(look) for look in looks]).alias("_looks"))
            .select("customer", F.inline("_looks")).where("order_days > 1"))


def _features(looks: DataFrame) -> DataFrame:
    values = {"order_days": F.col("order_days"),
              "mean_gap": F.datediff("last_day", "first_day") / (F.col("order_days") - 1),
              "since_last": F.datediff("look", "last_day"), "tenure": F.datediff("look", "first_day")}
    logged = looks.withColumns({f"_{name}": F.log1p(values[name].cast("double")) for name in FEATURES})
    return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="features").transform(logged)


def fit_waits(looks: DataFrame, cutoff: dt.date) -> AFTSurvivalRegressionModel:
    """Weibull survival model of the days from a look to the next order; open gaps are censored."""
    wait = F.datediff(F.coalesce("next_day", F.lit(cutoff)), "look") + 0.5  # a wait must be above zero
    known = _features(looks).withColumns({"wait": wait.cast("double"), "ended": F.col("next_day").isNotNull().cast("double")})
    return AFTSurvivalRegression(labelCol="wait", censorCol="ended", quantileProbabilities=[0.5],
                                 quantilesCol="median").fit(known.select("features", "wait", "ended"))


def order_gap_forecast(orders: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Expected next order day of every customer with two or more order days before the cutoff.

    Only earlier orders are learned from. Returns customer, last_order_day, expected_next_day and
    actual_next_day, which is NULL if the customer hasn't ordered since.
    """
    before = [cutoff - dt.timedelta(days=LOOK_EVERY * number) for number in range(1, LOOKS + 1)]
    model = fit_waits(order_looks(orders.where(F.col("ordered_at") < F.lit(cutoff)), before), cutoff)
    now = model.transform(_features(order_looks(orders, [cutoff])))
    wait = F.least(F.floor(F.element_at(vector_to_array("median"), 1)), F.lit(LONGEST)).cast("int")
    return now.select("customer", F.col("last_day").alias("last_order_day"),
                      F.date_add(F.lit(cutoff), wait).alias("expected_next_day"), F.col("next_day").alias("actual_next_day"))


def customer_order_gaps_forecast(spark: SparkSession, root: str) -> DataFrame:
    return order_gap_forecast(RawTables.load(spark, root).orders)
