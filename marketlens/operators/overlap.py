"""Offers of one category that are live at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import is_true


def overlapping_offers(offers: DataFrame) -> DataFrame:
    """Per offer with a category: how many other offers of the category were live at some moment of its run.

    ``offers`` holds one row per valid offer with offer_id, category, start_ts,
    finish_ts and quantity. Two offers overlap when each starts strictly before
    the other finishes.

    No pair is formed. An offer's rivals are the offers that started before it
    finished, less those that finished by the time it started. Both are running
    counts over the category's distinct moments, added up by day first, so that
    a category with very many offers is spread over as many tasks as it has days.
    """
    start, finish = F.col("start_ts"), F.col("finish_ts")
    live = offers.filter(F.col("category").isNotNull()).select(
        "offer_id", "category", "start_ts", "finish_ts", is_true(F.col("quantity") > 0).alias("has_sales"))
    turns = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"), F.lit(0).alias("instants")),
        F.struct(finish.alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"),
                 (start == finish).cast("int").alias("instants")))
    counts = ["starts", "ends", "instants"]
    moments = (live.select("category", F.inline(turns)).groupBy("category", "at")
               .agg(*[F.sum(c).alias(c) for c in counts]).withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("category", "day").agg(F.sum("starts").alias("s"), F.sum("ends").alias("e")).select(
        "category", "day", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("starts_before_day"),
        F.coalesce(F.sum("e").over(earlier), F.lit(0)).alias("ends_before_day"))
    within = Window.partitionBy("category", "day").orderBy("at")
    running = moments.join(days, ["category", "day"]).select(
        "category", "at", "instants",
        (F.col("starts_before_day") + F.sum("starts").over(within) - F.col("starts")).alias("started_before"),
        (F.col("ends_before_day") + F.sum("ends").over(within)).alias("ended_by")).checkpoint(eager=True)

    at_finish = running.select("category", F.col("at").alias("finish_ts"), "started_before")
    at_start = running.select("category", F.col("at").alias("start_ts"), "ended_by", "instants")
    # An offer without duration is among those ended by its own start but not among those started before its finish.
    itself = F.when(start == finish, -F.col("instants")).otherwise(1)
    return (live.join(at_finish, ["category", "finish_ts"]).join(at_start, ["category", "start_ts"])
            .select("offer_id", "category", "start_ts",
                    (F.col("started_before") - F.col("ended_by") - itself).alias("rivals"), "has_sales"))
