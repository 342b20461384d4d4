"""Failure labels, device timelines and the readings that precede failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import safe_div
from marketlens.operators.features import device_window
from marketlens.operators.quantiles import exact_quantiles
from marketlens.sources.schemas import ATTRIBUTES


def forward_failure_label(readings: DataFrame, n: int = 30) -> DataFrame:
    """1 if this reading or one of the next n - 1 readings of the device is a failure.

    ``rows_to_failure`` counts readings to the nearest such failure.
    """
    w = device_window()
    ahead = w.rowsBetween(0, n - 1)
    rn = F.row_number().over(w)
    step = readings.select("*", rn.alias("_rn"))
    nxt = F.min(F.when(F.col("failure") == 1, F.col("_rn"))).over(ahead)
    labelled = step.select("*", nxt.alias("_next"))
    return labelled.select(
        *[c for c in readings.columns],
        F.when(F.col("_next").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("label"),
        (F.col("_next") - F.col("_rn")).cast("int").alias("rows_to_failure"),
    )


def device_timeline(readings: DataFrame) -> DataFrame:
    """One row per device: span, readings, failures and their dates."""
    per = readings.groupBy("device").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("failure") == 1).alias("failures"),
        F.sort_array(F.collect_list(F.when(F.col("failure") == 1, F.col("date")))).alias("failure_dates"),
    )
    return per.select(
        "device", F.substring("device", 1, 3).alias("prefix"), "first_date", "last_date", "rows", "failures",
        "failure_dates", (F.datediff("last_date", "first_date") + 1).alias("span_days"),
        (F.col("failures") > 0).alias("has_failure"),
    )


def label_summary(readings: DataFrame, n: int = 30) -> DataFrame:
    """Class balance of the daily failure flag and of the forward label."""
    labelled = forward_failure_label(readings, n)
    per_device = labelled.groupBy("device").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("failure").alias("pos_failure"), F.sum("label").alias("pos_label"))
    a = per_device.agg(
        F.sum("rows").alias("rows"),
        F.sum("pos_failure").alias("pf"), F.sum("pos_label").alias("pl"),
        F.count_if(F.col("pos_failure") > 0).alias("df"), F.count_if(F.col("pos_label") > 0).alias("dl"),
    )

    def row(name, pos, devs):
        imbalance = F.when(pos > 0, F.floor((F.col("rows") - pos) / pos)).cast("bigint")
        return F.struct(F.lit(name).alias("target"), F.col("rows").cast("bigint").alias("rows"),
                        pos.cast("bigint").alias("positives"), safe_div(pos, F.col("rows")).alias("rate"),
                        imbalance.alias("imbalance"), devs.cast("bigint").alias("devices_pos"))

    return a.select(F.inline(F.array(row("failure", F.col("pf"), F.col("df")),
                                     row("label", F.col("pl"), F.col("dl")))))


def failure_windows(readings: DataFrame, n: int = 30) -> DataFrame:
    """Each failure's device readings dated in [f - n, f], with days to failure.

    Each failure is expanded to its n + 1 calendar days and equi-joined on
    (device, date), so the join is an ordinary hash join on the reading key
    with a fixed expansion factor, never a range or cross join. A reading that
    precedes several failures appears once per failure.
    """
    failures = readings.filter(F.col("failure") == 1).select("device", F.col("date").alias("failure_date"))
    days = failures.select("device", "failure_date", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("days_to_failure"))
    days = days.withColumn("date", F.date_sub("failure_date", F.col("days_to_failure")))
    return days.join(readings, ["device", "date"], "inner")


def pre_failure_profile(readings: DataFrame, n: int = 30, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Mean and spread of each counter by days before a failure."""
    win = failure_windows(readings, n)
    long = win.select("days_to_failure", *[F.col(a).cast("double").alias(a) for a in attributes]).unpivot(
        ["days_to_failure"], list(attributes), "attribute", "value")
    return long.groupBy("attribute", "days_to_failure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))


def pre_failure_contrast(readings: DataFrame, n: int = 30, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Each counter on readings labelled pre-failure against normal readings."""
    labelled = forward_failure_label(readings, n)
    long = labelled.select("label", *[F.col(a).cast("double").alias(a) for a in attributes]).unpivot(
        ["label"], list(attributes), "attribute", "value")
    pre, normal = F.col("label") == 1, F.col("label") == 0
    per = long.groupBy("attribute").agg(
        F.avg(F.when(pre, F.col("value"))).alias("pre_mean"), F.avg(F.when(normal, F.col("value"))).alias("normal_mean"),
        F.stddev_samp(F.when(pre, F.col("value"))).alias("pre_std"),
        F.stddev_samp(F.when(normal, F.col("value"))).alias("normal_std"))
    diff = F.lit(100.0) * (F.col("pre_mean") - F.col("normal_mean")) / (F.col("normal_mean") + F.lit(1e-10))
    return per.select("attribute", "pre_mean", "normal_mean", "pre_std", "normal_std", diff.alias("diff_pct"),
                      F.coalesce(F.abs(diff) > 5, F.lit(False)).alias("flagged"))


def device_failure_ranking(readings: DataFrame) -> DataFrame:
    per = readings.groupBy("device").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(F.col("failure") == 1).alias("failures"))
    return per.withColumn("rate_pct", F.lit(100.0) * F.col("failures") / F.col("rows"))


def history_before_failure(readings: DataFrame, n: int = 30) -> DataFrame:
    """Days from a device's first reading to its first failure, summarised over devices."""
    per = readings.groupBy("device").agg(
        F.min("date").alias("first"), F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("first_fail"))
    days = per.filter(F.col("first_fail").isNotNull()).select(F.datediff("first_fail", "first").alias("days"))
    return days.agg(
        F.count(F.lit(1)).alias("devices"), F.min("days").alias("min"), F.median("days").cast("double").alias("median"),
        F.avg("days").alias("mean"), F.max("days").alias("max"),
        F.avg((F.col("days") >= n).cast("int")).alias("share_ge_n"))


def split_date(readings: DataFrame, ratio: float = 0.8) -> DataFrame:
    """One row with ``cut_date``, the date of the first reading after the share ``ratio`` of them; null if none follows.

    Only per-date counts (one row per day) are ordered, so no global sort of
    the readings is needed.
    """
    per_date = readings.groupBy("date").agg(F.count(F.lit(1)).alias("c"))
    running = per_date.select("date", F.sum("c").over(Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0)).alias("cum"), F.sum("c").over(Window.partitionBy()).alias("total"))
    return running.agg(F.min(F.when(F.col("cum") > F.floor(F.col("total") * F.lit(ratio)), F.col("date")))
                       .alias("cut_date"))


def temporal_split(readings: DataFrame, ratio: float = 0.8, source: DataFrame | None = None) -> DataFrame:
    """Train and test by time without cutting a day.

    Ordered by (date, device), the first floor(n * ratio) readings would train;
    the cut date is that of the first test reading, and every reading dated
    before it trains. The dates come from ``source`` when given, so that what was
    computed from the readings isn't computed again only to count them.
    """
    joined = readings.crossJoin(F.broadcast(split_date(readings if source is None else source, ratio)))  # one row
    split = F.when(F.col("cut_date").isNull() | (F.col("date") < F.col("cut_date")), F.lit("train")) \
        .otherwise(F.lit("test"))
    return joined.select(*readings.columns, split.alias("split"))


def train_scaling_stats(readings: DataFrame, ratio: float = 0.8, attributes: Sequence[str] = ATTRIBUTES,
                        approx: bool = False) -> DataFrame:
    """Per counter: training median, quartiles and interquartile range used for robust scaling."""
    train = temporal_split(readings, ratio).filter(F.col("split") == "train")
    long = train.select(*[F.col(a).cast("double").alias(a) for a in attributes]).unpivot(
        [], list(attributes), "attribute", "value")
    if approx:
        q = F.percentile_approx("value", F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)), 10000)
        per = long.groupBy("attribute").agg(q.alias("q"))
    else:
        # Exact quantiles that never gather one counter's values in one task.
        names = readings.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
        found = exact_quantiles(long, "value", [0.5, 0.25, 0.75], ["attribute"]).drop("n")
        per = names.join(F.broadcast(found), "attribute", "left")  # one row per counter
    iqr = F.col("q")[2] - F.col("q")[1]
    return per.select("attribute", F.coalesce(F.col("q")[0], F.lit(0.0)).cast("double").alias("median"),
                      F.col("q")[1].cast("double").alias("q25"), F.col("q")[2].cast("double").alias("q75"),
                      iqr.cast("double").alias("iqr"),
                      F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).cast("double").alias("scale"))


def warning_coverage(readings: DataFrame, n: int = 30) -> DataFrame:
    """Per failed device, how many positive-label readings precede its failure."""
    labelled = forward_failure_label(readings, n)
    failed = readings.filter(F.col("failure") == 1).select("device").distinct()
    pos = labelled.join(failed, "device", "left_semi").groupBy("device").agg(
        F.sum("label").alias("warning_rows"))
    return pos


def warning_summary(readings: DataFrame, n: int = 30) -> DataFrame:
    """For i = 1..n, how many failed devices have at least i positive-label readings."""
    per = warning_coverage(readings, n)
    counts = per.select(F.explode(F.sequence(F.lit(1), F.lit(n))).alias("at_least"), "warning_rows")
    return counts.groupBy("at_least").agg(F.count_if(F.col("warning_rows") >= F.col("at_least")).alias("devices"),
                                          F.count(F.lit(1)).alias("failed_devices"))


def first_failure_trend(readings: DataFrame, before: int = 7, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Mean of each counter at reading offsets -before..0 from each device's first failure."""
    w = device_window()
    rn = F.row_number().over(w)
    step = readings.select("*", rn.alias("_rn"))
    first = F.min(F.when(F.col("failure") == 1, F.col("_rn"))).over(Window.partitionBy("device"))
    off = step.select("*", (F.col("_rn") - first).alias("offset")).filter(
        F.col("offset").between(-before, 0))
    long = off.select("offset", *[F.col(a).cast("double").alias(a) for a in attributes]).unpivot(
        ["offset"], list(attributes), "attribute", "value")
    return long.groupBy("attribute", "offset").agg(F.avg("value").alias("mean"), F.count("value").alias("n"))


def split_by_date(readings: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Cut at the row-weighted date quantile: train before the cut date, test from it on."""
    cut = readings.agg(F.percentile(F.unix_date("date").cast("double"), ratio).alias("q")).select(
        F.date_from_unix_date(F.ceil("q").cast("int")).alias("cut_date"))
    joined = readings.crossJoin(F.broadcast(cut))  # one row
    return joined.select(*readings.columns, F.when(F.col("date") < F.col("cut_date"), "train").otherwise("test")
                         .alias("split"))


def stratified_split(df: DataFrame, label: str, key: Sequence[str], test_share: float = 0.15,
                     seed: int = 42) -> DataFrame:
    """Seeded hold-out keeping each class's share: per class, the rows whose seeded rank falls in
    the last ``test_share`` of that class go to the hold-out."""
    from marketlens.operators.sampling import dense_index
    keyed = df.withColumn("_key", F.concat_ws("|", *[F.col(k).cast("string") for k in key]))
    parts = []
    for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect():
        # Null-safe, so that rows with a null label form a class of their own and are kept.
        ranked = dense_index(keyed.filter(F.col(label).eqNullSafe(F.lit(r[label]))), "_key", seed)
        cut = r["c"] - round(r["c"] * test_share)
        parts.append(ranked.withColumn("split", F.when(F.col("idx") < cut, "train").otherwise("holdout"))
                     .drop("idx"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("_key")
