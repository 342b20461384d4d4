"""How far device counters have moved from the period that a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import safe_div
from marketlens.sources.schemas import ATTRIBUTES


def counter_drift(rows: DataFrame, cut: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per counter and week from the cut on: the largest gap between its value distribution and that of the training rows.

    ``rows`` holds date and the counters, ``cut`` one row with ``cut_date``;
    earlier rows are the training rows. ``n`` counts the week's non-null values.
    ``drift`` is the two-sample Kolmogorov-Smirnov distance, from 0 to 1, and null
    when either side has no values.

    Equal values are counted first. The counts are then range-partitioned by
    counter and value, and running totals inside a partition start from the
    totals of the partitions before it, so no counter is sorted in one task.
    """
    week = F.when(F.col("date") >= F.col("cut_date"), F.trunc("date", "week"))
    long = (rows.crossJoin(F.broadcast(cut)).select(week.alias("week"), *attributes)
            .unpivot(["week"], list(attributes), "attribute", "value"))
    weeks = long.filter("week is not null").groupBy("attribute", "week").agg(F.count("value").alias("n"))
    # Written once, so that each row keeps its partition number for the steps below.
    parts = (long.filter("value is not null").groupBy("attribute", "week", "value").agg(F.count(F.lit(1)).alias("c"))
             .repartitionByRange("attribute", "value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True))

    trained = F.when(F.col("week").isNull(), F.col("c")).otherwise(0)
    attribute, one_week = Window.partitionBy("attribute"), Window.partitionBy("attribute", "week")
    train_sums = parts.groupBy("attribute", "part").agg(F.sum(trained).alias("s")).select(
        "attribute", "part", (F.sum("s").over(attribute.orderBy("part")) - F.col("s")).alias("train_before"),
        F.sum("s").over(attribute).alias("train_n"))
    week_sums = (parts.filter("week is not null").groupBy("attribute", "week", "part").agg(F.sum("c").alias("s")).select(
        "attribute", "week", "part", (F.sum("s").over(one_week.orderBy("part")) - F.col("s")).alias("week_before"),
        F.sum("s").over(one_week).alias("week_n")))

    stretch = Window.partitionBy("attribute", "part")
    running = parts.select(
        "attribute", "week", "part", "c",
        F.sum(trained).over(stretch.orderBy("value")).alias("train_upto"),
        F.sum(trained).over(Window.partitionBy("attribute", "part", "value")).alias("train_at"),
        F.sum("c").over(Window.partitionBy("attribute", "part", "week").orderBy("value")).alias("week_upto"))
    both = (running.filter("week is not null").join(train_sums, ["attribute", "part"])
            .join(week_sums, ["attribute", "week", "part"]))
    train_upto, week_upto = F.col("train_before") + F.col("train_upto"), F.col("week_before") + F.col("week_upto")

    def gap(train, own):
        return F.abs(safe_div(train, F.col("train_n")) - safe_div(own, F.col("week_n")))

    # The week's share only steps at its own values, so the largest gap lies at one of them or just below it.
    widest = F.greatest(gap(train_upto, week_upto), gap(train_upto - F.col("train_at"), week_upto - F.col("c")))
    drift = both.groupBy("attribute", "week").agg(F.max(widest).alias("drift"))
    return weeks.join(drift, ["attribute", "week"], "left").select("attribute", "week", "n", "drift")
