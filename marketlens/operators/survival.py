"""Product-limit estimates: how long something lasts when part of it is still going on.

A device that still runs, or an offer that sold out, shows only that its life or its
demand reached some value. Such cases count as at risk up to that value, and don't
count as an end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_limit(cases: DataFrame, key: str, value: str, ended: str) -> DataFrame:
    """Estimated share that outlasts each value, for each key.

    ``cases`` has a value and whether it ended there; a null ``ended`` adds a row for the
    value without a case. Returns key, value, at_risk (cases that reach the value), ends
    (cases that end there), survival and spread, the running sum of
    ends / (at_risk * (at_risk - ends)), null once survival is 0. A null key is one, too.
    """
    # The windows run over distinct values, however many cases a key has.
    counts = cases.groupBy(key, value).agg(F.count(ended).alias("leaving"), F.count_if(ended).alias("ends"))
    down = Window.partitionBy(key).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    risks = counts.withColumn("at_risk", F.sum("leaving").over(down))
    n, d = F.col("at_risk"), F.col("ends")
    all_ended = F.max((n == d) & (d > 0)).over(up)
    outlasted = F.exp(F.sum(F.when(d < n, F.log1p(-d / n)).otherwise(0.0)).over(up))
    spread = F.sum(F.when(d < n, d / (n.cast("double") * (n - d))).otherwise(0.0)).over(up)
    return risks.select(key, value, "at_risk", "ends", F.when(all_ended, 0.0).otherwise(outlasted).alias("survival"),
                        F.when(~all_ended, spread).alias("spread"))


def device_survival(readings: DataFrame) -> DataFrame:
    """Share of each hardware family's devices that outlast each age in days without a failure.

    The family is the first three characters of the device. A device that never fails
    counts up to its last reading. One row for each age at which a device first failed, and for age 0.
    """
    failed = F.min(F.when(F.col("failure") == 1, F.col("date")))
    lives = readings.groupBy("device").agg(F.min("date").alias("first"), F.max("date").alias("last"), failed.alias("failed")).select(
        F.substring("device", 1, 3).alias("prefix"), F.datediff(F.coalesce("failed", "last"), "first").alias("age"),
        F.col("failed").isNotNull().alias("ended"))
    births = lives.select("prefix").distinct().select("prefix", F.lit(0).alias("age"), F.lit(None).cast("boolean").alias("ended"))
    return product_limit(lives.unionAll(births), "prefix", "age", "ended").filter("ends > 0 or age = 0").select(
        "prefix", "age", "at_risk", F.col("ends").alias("failures"), "survival", (F.col("survival") * F.sqrt("spread")).alias("std_error"))


def stock_plan(offers: DataFrame, level: float = 0.9) -> DataFrame:
    """Stock for each category that covers the demand of a share ``level`` of its offers.

    An offer with stock left shows its demand; a sold-out one shows only that demand
    reached the units sold. Offers without stock take no part. Where too many offers sold
    out to tell, recommended_stock and covered are null.
    """
    demand = offers.filter("stock > 0").select(
        "category", F.greatest("units", F.lit(0)).cast("long").alias("units"), (F.col("remaining") > 0).alias("ended"))
    enough = (F.col("ends") > 0) & (F.col("survival") <= 1 - level + 1e-9)
    plan = product_limit(demand, "category", "units", "ended").groupBy("category").agg(
        F.max("at_risk").alias("offers"), F.sum("ends").alias("shown"),
        F.min(F.when(enough, F.struct("units", "survival"))).alias("least"))
    return plan.select("category", "offers", (F.col("offers") - F.col("shown")).alias("sold_out"),
                       F.col("least.units").alias("recommended_stock"), (1 - F.col("least.survival")).alias("covered"))
