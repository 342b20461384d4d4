"""How certain the figures of the failure alerts are, by resampling devices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.evaluation import window_marks

MEASURES = ("savings_pct", "recall", "precision")
_BLOCK = 500


def alert_measures(tp: np.ndarray, fp: np.ndarray, fn: np.ndarray) -> np.ndarray:
    """Savings in percent (a visit costs half a failure), recall and precision; 0 where undefined."""
    failures = tp + fn
    savings = 100 * (failures - 0.5 * (tp + fp) - fn)
    return np.stack([np.divide(a, b, out=np.zeros(len(tp)), where=b > 0)
                     for a, b in ((savings, failures), (tp, failures), (tp, tp + fp))], axis=1)


def savings_confidence(scored: DataFrame, threshold: float = 0.85, days: int = 30, resamples: int = 20_000, seed: int = 42) -> DataFrame:
    """Savings, recall and precision of the alerts, each with the range that holds 95 % of its resampled values.

    ``scored`` has device, date, failure and score (null: no alert) of every reading. A
    resample draws as many devices as there are, with replacement. Devices with equal
    counts are interchangeable, so it is enough to draw how often each kind of device
    occurs. There are few kinds, as most devices have no failure and no alert.
    """
    at = F.lit(float(threshold))
    devices = window_marks(scored, days).groupBy("device").agg(
        F.count_if((F.col("failure") == 1) & (F.col("window_max_score") >= at)).alias("tp"),
        F.count_if((F.coalesce("covered", F.lit(0)) == 0) & (F.col("score") >= at)).alias("fp"),
        F.count_if(F.col("failure") == 1).alias("failures"))
    kinds = devices.groupBy("tp", "fp", (F.col("failures") - F.col("tp")).alias("fn")).count().orderBy("tp", "fp", "fn").toPandas()
    spark = scored.sparkSession
    schema = "measure string, value double, low double, high double"
    if kinds.empty:
        return spark.createDataFrame([], schema)
    counts, times = kinds[["tp", "fp", "fn"]].to_numpy(np.float64), kinds["count"].to_numpy(np.int64)
    whole = alert_measures(*(times @ counts)[:, None])[0].tolist()

    def resample(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            for number in block["id"]:
                drawn = np.random.default_rng([seed, number]).multinomial(times.sum(), times / times.sum(), _BLOCK)
                yield pd.DataFrame(alert_measures(*(drawn @ counts).T), columns=list(MEASURES))

    drawn = spark.range(-(-resamples // _BLOCK)).mapInPandas(resample, ", ".join(f"{m} double" for m in MEASURES))
    ends = drawn.agg(*[F.expr(f"percentile_disc({q}) within group (order by {m})").alias(f"{m}_{name}")
                       for m in MEASURES for name, q in (("low", 0.025), ("high", 0.975))])
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(v).alias("value"), F.col(f"{m}_low").alias("low"), F.col(f"{m}_high").alias("high"))
                     for m, v in zip(MEASURES, whole)])
    return ends.select(F.inline(rows))
