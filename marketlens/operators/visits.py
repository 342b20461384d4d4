"""Maintenance visits planned from daily risk alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def maintenance_visits(readings: DataFrame, scored: DataFrame, threshold: float = 0.85, n: int = 30) -> DataFrame:
    """One row per device and visit: its alerts, their highest score, and the first failure within ``n`` days.

    A device's first alert opens a visit on its date. Alerts up to ``n`` days
    after that date belong to the visit, and the next later one opens another.
    ``scored`` holds one row per device and day with a score, ``readings`` all
    device-days with their failure flag.

    Where a visit begins depends on the one before it, so a device's alerts are
    walked in order inside one array. It has at most one entry per calendar day.
    """
    alerts = scored.filter(F.col("score") >= F.lit(threshold))

    def with_next(opened, alert):
        days_since = F.datediff(alert["date"], F.try_element_at(opened, F.lit(-1)))
        return F.when(F.coalesce(days_since > n, F.lit(True)), F.concat(opened, F.array(alert["date"]))).otherwise(opened)

    per_device = alerts.groupBy("device").agg(F.sort_array(F.collect_list(F.struct("date", "score"))).alias("alerts"))
    opened = per_device.withColumn("opened", F.aggregate("alerts", F.array().cast("array<date>"), with_next))
    visit_date = F.array_max(F.filter("opened", lambda day: day <= F.col("date")))
    visits = (opened.select("device", "opened", F.inline("alerts")).withColumn("visit_date", visit_date)
              .groupBy("device", "visit_date")
              .agg(F.count(F.lit(1)).alias("alerts"), F.max("date").alias("last_alert"), F.max("score").alias("max_score")))
    failures = readings.filter("failure = 1").groupBy("device").agg(F.collect_set("date").alias("failed"))
    followed = F.filter("failed", lambda day: day.between(F.col("visit_date"), F.date_add("visit_date", n)))
    return visits.join(failures, "device", "left").select(
        "device", "visit_date", "alerts", "last_alert", "max_score", F.array_min(followed).alias("failure_date"))
