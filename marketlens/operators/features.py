"""Per-device window features over daily telemetry readings.

All windows partition by device and order by date, so every feature layer runs
after a single shuffle by device: Spark's planner keeps the same partitioning
and sort for every window expression that shares the spec. Frames count rows
(readings), not calendar days, unless a function says otherwise. After the
merge in ``marketlens.sources.telemetry`` a device holds at most one reading per
day, so a device's window partition is bounded by the number of days covered,
however skewed the fleet is.

Fleet-wide statistics per date are computed as a grouped aggregate (one row per
date) and joined back on ``date``; that table grows with the number of days,
not with the number of devices, so it is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.schemas import ATTRIBUTES

EPS = 1e-6


def device_window(device: str = "device", order: str = "date") -> Window:
    return Window.partitionBy(device).orderBy(order)


def _w() -> Window:
    return device_window()


def lagged(w: int) -> Window:
    """The w readings before the current one."""
    return _w().rowsBetween(-w, -1)


def trailing(w: int) -> Window:
    """The last w readings, the current one included."""
    return _w().rowsBetween(-(w - 1), 0)


def past() -> Window:
    """Every earlier reading of the device."""
    return _w().rowsBetween(Window.unboundedPreceding, -1)


def whole_device() -> Window:
    return Window.partitionBy("device")


def device_lag_features(readings: DataFrame, attribute: str = "attribute7", w: int = 7) -> DataFrame:
    """Statistics of one counter over the w previous readings, its change and spike ratio."""
    x = F.col(attribute)
    first = readings.select(
        "device", "date", x.alias("x"),
        F.avg(x).over(lagged(w)).alias("lag_mean_w"),
        F.stddev_samp(x).over(lagged(w)).alias("lag_std_w"),
        F.max(x).over(lagged(w)).alias("lag_max_w"),
        (x - F.lag(x, 1).over(_w())).alias("diff"),
    )
    return first.select(
        "device", "date", "x", "lag_mean_w", "lag_std_w", "lag_max_w", "diff",
        (F.col("diff") - F.lag("diff", 1).over(_w())).alias("accel"),
        (F.col("x") / (F.col("lag_mean_w") + 1)).alias("spike_w"),
    )


def device_rolling_features(readings: DataFrame, w: int = 7,
                            attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Mean and max of each counter over the last w readings including the current one."""
    cols = []
    for a in attributes:
        cols += [F.avg(a).over(trailing(w)).alias(f"{a}_mean"), F.max(a).over(trailing(w)).alias(f"{a}_max")]
    return readings.select("device", "date", *cols)


def _device_z(attribute: str, eps: float) -> Column:
    x = F.col(attribute)
    m = F.avg(x).over(whole_device())
    s = F.coalesce(F.stddev_samp(x).over(whole_device()), F.lit(0.0))
    return (x - m) / (s + F.lit(eps))


def fleet_stats(readings: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Per date mean and sample std of each counter across the fleet (one row per date)."""
    aggs = []
    for a in attributes:
        aggs += [F.avg(a).alias(f"_{a}_fleet_mean"), F.stddev_samp(a).alias(f"_{a}_fleet_std")]
    return readings.groupBy("date").agg(*aggs)


def _with_fleet_z(df: DataFrame, attributes: Sequence[str], eps: float, suffix: str = "_fleet_z",
                  std_null_as_zero: bool = True, source: DataFrame | None = None) -> DataFrame:
    """Add same-day fleet z-scores; statistics come from ``source`` (the readings) when given,
    so the per-date aggregate shares the readings' exchange instead of re-running windows."""
    stats = fleet_stats(df if source is None else source, attributes)
    # One row per calendar day whatever the fleet size (a decade is under 4,000
    # rows of 2 doubles per counter): broadcast, so a busy date never skews a
    # shuffle. Without table statistics Spark would size the aggregate like
    # its input and plan a sort-merge join.
    joined = df.join(F.broadcast(stats), "date", "left")
    out = []
    for a in attributes:
        s = F.col(f"_{a}_fleet_std")
        if std_null_as_zero:
            s = F.coalesce(s, F.lit(0.0))
        out.append(((F.col(a) - F.col(f"_{a}_fleet_mean")) / (s + F.lit(eps))).alias(f"{a}{suffix}"))
    keep = [c for c in df.columns]
    return joined.select(*keep, *out)


def device_history_features(readings: DataFrame, attribute: str = "attribute7") -> DataFrame:
    """Age, earlier readings and failures, and whole-history and fleet z-scores.

    Earlier failures are counted within the device only, so a device's first
    reading always starts from zero.
    """
    prior_rows = (F.row_number().over(_w()) - 1).cast("bigint")
    prior_failures = F.coalesce(F.sum("failure").over(past()), F.lit(0)).cast("bigint")
    base = readings.select(
        "device", "date", F.col(attribute),
        F.datediff("date", F.min("date").over(whole_device())).alias("age_days"),
        prior_rows.alias("prior_rows"),
        prior_failures.alias("prior_failures"),
        _device_z(attribute, 1e-8).alias("z7"),
    )
    base = base.withColumn("failure_rate", F.col("prior_failures") / (F.col("prior_rows") + 1)) \
               .withColumn("failed_before", F.col("prior_failures") > 0)
    with_fleet = _with_fleet_z(base, [attribute], 1e-8, suffix="_fz", source=readings)
    return with_fleet.select("device", "date", "age_days", "prior_rows", "prior_failures", "failure_rate",
                             "failed_before", "z7", F.col(f"{attribute}_fz").alias("fleet_z7"))


def spike(attribute: str, w: int, c: float) -> Column:
    """x / (mean of the w previous readings + c)."""
    return F.col(attribute) / (F.avg(attribute).over(lagged(w)) + F.lit(c))


def alert_rule_flags(readings: DataFrame) -> DataFrame:
    """Rule-based alert flags from 7-reading spikes and device z-scores of counters 7, 4 and 2."""
    keys = ["attribute7", "attribute4", "attribute2"]
    zeroed = readings.select("device", "date", *[F.coalesce(F.col(a), F.lit(0)).alias(a) for a in keys])
    s = {a: F.coalesce(spike(a, 7, 1.0), F.lit(0.0)) for a in keys}
    z = {a: _device_z(a, 1e-8) for a in keys}
    layer = zeroed.select("device", "date", *[s[a].alias(f"s_{a}") for a in keys],
                          *[z[a].alias(f"z_{a}") for a in keys])
    s7, s4, s2 = F.col("s_attribute7"), F.col("s_attribute4"), F.col("s_attribute2")
    spike_sum = s7 + s4 + s2
    z_max = F.greatest(F.col("z_attribute7"), F.col("z_attribute4"), F.col("z_attribute2"))
    flags = layer.select(
        "device", "date", spike_sum.alias("spike_sum"), z_max.alias("z_max"),
        F.coalesce((s7 >= 5) & (s4 >= 3) & (s2 >= 2), F.lit(False)).alias("high"),
        F.coalesce((s7 >= 3) & (s4 >= 2), F.lit(False)).alias("medium"),
        F.coalesce(spike_sum >= 8, F.lit(False)).alias("spike"),
        F.coalesce(z_max >= 3, F.lit(False)).alias("zscore"),
        F.coalesce((spike_sum >= 6) & (z_max >= 2), F.lit(False)).alias("combined"),
    )
    n_rules = sum(F.col(c).cast("int") for c in ["high", "medium", "spike", "zscore", "combined"])
    return flags.withColumn("n_rules", n_rules).withColumn("any_rule", F.col("n_rules") > 0)


# Counters the final failure model builds its features on.
FINAL_KEY_ATTRIBUTES = ["attribute2", "attribute4", "attribute7"]


def failure_features_final(readings: DataFrame, key_attributes: Sequence[str] = FINAL_KEY_ATTRIBUTES,
                           eps: float = EPS, causal: bool = False) -> DataFrame:
    """The 61 engineered inputs of the final failure model, plus the 9 raw counters.

    Per key counter: lagged mean and sample std over 3, 7, 14 and 30 readings,
    spike ratios x / (lagged mean + 1) over 7, 14 and 30, change and
    acceleration, whole-history device z-score and same-day fleet z-score.
    Across counters: sum, product and max of the 7-reading spikes, sum and max
    of z-scores, max fleet z-score, five alert rules with their count and an
    any-rule flag; then weekday, day of month and device age. Missing values
    become 0 at the end. The device z-score uses the device's whole history,
    so it sees later readings; with ``causal`` it uses the history so far.
    """
    w = _w()
    history = w.rowsBetween(Window.unboundedPreceding, 0) if causal else whole_device()
    layer1 = []
    for a in key_attributes:
        x = F.col(a)
        for n in (3, 7, 14, 30):
            layer1.append(F.avg(x).over(lagged(n)).alias(f"{a}_roll_mean_{n}d"))
            layer1.append(F.stddev_samp(x).over(lagged(n)).alias(f"{a}_roll_std_{n}d"))
        layer1.append((x - F.lag(x, 1).over(w)).alias(f"{a}_diff"))
        m = F.avg(x).over(history)
        s = F.stddev_samp(x).over(history)
        layer1.append(((x - m) / (s + F.lit(eps))).alias(f"{a}_zscore"))
    base = readings.select("device", "date", "failure", *ATTRIBUTES, *layer1)
    layer2 = []
    for a in key_attributes:
        for n in (7, 14, 30):
            layer2.append((F.col(a) / (F.col(f"{a}_roll_mean_{n}d") + 1)).alias(f"{a}_spike_{n}d"))
        layer2.append((F.col(f"{a}_diff") - F.lag(f"{a}_diff", 1).over(w)).alias(f"{a}_accel"))
    base = base.select("*", *layer2)
    base = _with_fleet_z(base, key_attributes, eps, suffix="_fleet_zscore", std_null_as_zero=False,
                         source=readings)
    spikes = [F.col(f"{a}_spike_7d") for a in key_attributes]
    zs = [F.col(f"{a}_zscore") for a in key_attributes]
    fzs = [F.col(f"{a}_fleet_zscore") for a in key_attributes]
    # Row-wise sum and product skip missing terms (all missing gives 0 and 1); max skips them too.
    spike_sum = sum(F.coalesce(c, F.lit(0.0)) for c in spikes)
    spike_product = F.lit(1.0)
    for c in spikes:
        spike_product = spike_product * F.coalesce(c, F.lit(1.0))
    combos = base.select(
        "*", spike_sum.alias("spike_sum"), spike_product.alias("spike_product"),
        F.greatest(*spikes).alias("spike_max"),
        sum(F.coalesce(c, F.lit(0.0)) for c in zs).alias("zscore_sum"),
        F.greatest(*zs).alias("zscore_max"), F.greatest(*fzs).alias("fleet_zscore_max"),
    )
    s7, s4, s2 = (F.col(f"{a}_spike_7d") for a in ("attribute7", "attribute4", "attribute2"))

    def flag(p: Column) -> Column:
        return F.coalesce(p, F.lit(False)).cast("int")

    rules = {
        "rule_spike_high": flag((s7 >= 5) & (s4 >= 3) & (s2 >= 2)),
        "rule_spike_medium": flag((s7 >= 3) & (s4 >= 2)),
        "rule_spike_sum": flag(F.col("spike_sum") >= 8),
        "rule_zscore": flag(F.col("zscore_max") >= 3),
        "rule_combined": flag((F.col("spike_sum") >= 6) & (F.col("zscore_max") >= 2)),
    }
    with_rules = combos.select("*", *[v.alias(k) for k, v in rules.items()])
    count = sum(F.col(k) for k in rules)
    final = with_rules.select(
        "*", count.alias("rules_count"), (count > 0).cast("int").alias("any_rule"),
        F.weekday("date").alias("day_of_week"), F.dayofmonth("date").alias("day_of_month"),
        F.datediff("date", F.min("date").over(whole_device())).alias("device_age_days"),
    )
    feature_cols = [c for c in final.columns if c not in ("device", "date", "failure")]
    return final.select("device", "date", "failure",
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feature_cols])


def spread_by_device(readings: DataFrame) -> DataFrame:
    """The readings in as many partitions as the session shuffles into, each device in one.

    Device windows need no further shuffle then. Without a fixed number, adaptive
    execution would merge the narrow readings into a few tasks, which then had to
    build and score all the wide inputs.
    """
    return readings.repartition(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), "device")


def final_feature_columns(features: DataFrame) -> list[str]:
    """Model inputs of a feature table: every column but the key and the label."""
    return [c for c in features.columns if c not in ("device", "date", "failure", "label", "split")]


#: Groups of the final model's inputs, by what their names contain. An input belongs to the first group that fits.
FINAL_GROUPS = {
    "alert_rules": ("rule",), "fleet_zscore": ("fleet_zscore",), "device_zscore": ("zscore",), "spikes": ("spike",),
    "rolling_mean": ("roll_mean",), "rolling_std": ("roll_std",), "changes": ("diff", "accel"),
    "calendar": ("day_of_",), "device_age": ("device_age",), "raw_counters": ("attribute",),
}


def final_feature_groups(columns: Sequence[str]) -> dict[str, list[str]]:
    """The given inputs of the final model by group; every input is in exactly one."""
    groups: dict[str, list[str]] = {name: [] for name in FINAL_GROUPS}
    for column in columns:
        groups[next(name for name, parts in FINAL_GROUPS.items() if any(part in column for part in parts))].append(column)
    return {name: own for name, own in groups.items() if own}


def calendar_features(readings: DataFrame) -> DataFrame:
    """Weekday, day of month, ISO week, weekend flag and cyclic weekday encoding."""
    wd = F.weekday("date")
    angle = F.lit(2 * 3.141592653589793) * wd / 7
    return readings.select("*", wd.alias("day_of_week"), F.dayofmonth("date").alias("day_of_month"),
                           F.weekofyear("date").alias("week"), (wd >= 5).cast("int").alias("is_weekend"),
                           F.sin(angle).alias("dow_sin"), F.cos(angle).alias("dow_cos"))


def _percentile_rank(attribute: str) -> Column:
    x = F.col(attribute)
    by_value = Window.partitionBy("device").orderBy(x)
    ties = by_value.rangeBetween(Window.currentRow, Window.currentRow)
    r = F.rank().over(by_value) + (F.count(F.lit(1)).over(ties) - 1) / 2
    n = F.count(x).over(whole_device())
    return F.when(x.isNotNull(), r / n)


def percentile_rank(readings: DataFrame, attribute: str) -> DataFrame:
    """Average rank of a counter within its device divided by the non-null count."""
    return readings.select("device", "date", _percentile_rank(attribute).alias(f"{attribute}_pct_rank"))


def _peak_row(attribute: str) -> Column:
    """The reading's number in its device if it equals or beats the running max."""
    run_max = F.max(attribute).over(_w().rowsBetween(Window.unboundedPreceding, 0))
    return F.when(F.col(attribute) >= run_max, F.row_number().over(_w()))


def _rows_since(peak_row: str) -> Column:
    return F.coalesce(F.row_number().over(_w()) - F.max(peak_row).over(past()), F.lit(0))


def rows_since_peak(readings: DataFrame, attribute: str) -> DataFrame:
    """Readings since the latest earlier reading that equalled or beat the running max; 0 first."""
    step = readings.select("device", "date", _peak_row(attribute).alias("_peak"))
    return step.select("device", "date", _rows_since("_peak").alias(f"{attribute}_rows_since_peak"))


def features_base(readings: DataFrame, windows: Sequence[int] = (3, 7, 14),
                  attributes: Sequence[str] = ATTRIBUTES, prefixes: Sequence[str] | None = None) -> DataFrame:
    """The base feature preset: calendar, rolling, change, anomaly, expanding, age, history,
    hardware-family flags and cross-counter aggregates (138 columns plus one flag per family).

    Missing values stay missing. ``prefixes`` is the fitted, sorted family
    vocabulary; when omitted it is read from the data (a distinct over a
    3-character key, a handful of rows).
    """
    w = _w()
    wd = F.weekday("date")
    angle = F.lit(2 * math.pi) * wd / 7
    cols = [wd.alias("day_of_week"), F.dayofmonth("date").alias("day_of_month"), F.weekofyear("date").alias("week"),
            (wd >= 5).cast("int").alias("is_weekend"), F.sin(angle).alias("dow_sin"), F.cos(angle).alias("dow_cos")]
    for a in attributes:
        x = F.col(a)
        for n in windows:
            cols += [F.avg(x).over(trailing(n)).alias(f"{a}_roll_mean_{n}"),
                     F.max(x).over(trailing(n)).alias(f"{a}_roll_max_{n}")]
        prev = F.lag(x, 1).over(w)
        cols += [(x - prev).alias(f"{a}_diff"), ((x - prev) / (F.abs(prev) + 1)).alias(f"{a}_pct_change")]
        m7, s7 = F.avg(x).over(trailing(7)), F.stddev_samp(x).over(trailing(7))
        cols.append(((x - m7) / (s7 + F.lit(1e-8))).alias(f"{a}_zscore_7"))
        cols += [F.avg(x).over(past()).alias(f"{a}_exp_mean"), F.stddev_samp(x).over(past()).alias(f"{a}_exp_std"),
                 F.max(x).over(past()).alias(f"{a}_exp_max"), F.min(x).over(past()).alias(f"{a}_exp_min")]
    prior_rows = F.row_number().over(w) - 1
    prior_failures = F.coalesce(F.sum("failure").over(past()), F.lit(0))
    cols += [F.datediff("date", F.min("date").over(whole_device())).alias("device_age_days"),
             prior_failures.alias("prior_failures"), prior_rows.alias("prior_rows"),
             (prior_failures / (prior_rows + 1)).alias("failure_rate"),
             (prior_failures > 0).cast("int").alias("failed_before")]
    vocab = sorted(prefixes) if prefixes is not None else sorted(
        r.p for r in readings.select(F.substring("device", 1, 3).alias("p")).distinct().collect() if r.p)
    cols += [(F.substring("device", 1, 3) == F.lit(p)).cast("int").alias(f"prefix_{p}") for p in vocab]
    arr = F.array(*[F.col(a).cast("double") for a in attributes])
    present = F.filter(arr, lambda v: v.isNotNull())
    n = F.size(present)
    total = F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v)
    mean = F.when(n > 0, total / n)
    var = F.when(n > 1, F.aggregate(present, F.lit(0.0), lambda acc, v: acc + (v - total / n) * (v - total / n)) / (n - 1))
    cols += [total.alias("attr_sum"), mean.alias("attr_mean"), F.sqrt(var).alias("attr_std"),
             F.array_max(present).alias("attr_max"), F.array_min(present).alias("attr_min"),
             (F.array_max(present) - F.array_min(present)).alias("attr_range"),
             F.size(F.filter(present, lambda v: v > 0)).alias("attr_nonzero"),
             F.coalesce(F.col("attribute7") == F.col("attribute8"), F.lit(False)).cast("int").alias("a7_equals_a8"),
             F.coalesce(F.col("attribute7") > 0, F.lit(False)).cast("int").alias("a7_positive"),
             F.coalesce(F.col("attribute8") > 0, F.lit(False)).cast("int").alias("a8_positive")]
    return readings.select("device", "date", "failure", *attributes, *cols)


V5_KEY_ATTRIBUTES = ["attribute7", "attribute4", "attribute2"]


def features_v5(readings: DataFrame, key_attributes: Sequence[str] = V5_KEY_ATTRIBUTES,
                eps: float = EPS) -> DataFrame:
    """The v5 preset on counters 7, 4 and 2, in named groups; missing and infinite values become 0 last.

    Per counter: lagged means (2, 3, 5, 7, 10, 14 readings) and sample stds (3,
    7, 14); change and acceleration; spikes x / (lagged mean + eps) over 3, 5,
    7, 14; ratios to the earlier max and min and the position between them;
    z-score against all earlier readings; percentile rank within the device
    (it sees later readings); readings since the last running peak; momentum
    against 3, 7 and 14 readings back; Bollinger bands over the 14 earlier
    readings with the position inside them and a breakout flag. Across
    counters: the 7 x 4 product, products of their spikes and z-scores, sum and
    max of the z-scores and the number of bands exceeded; device age.
    """
    w = _w()
    cols = []
    for a in key_attributes:
        x = F.col(a).cast("double")
        for n in (2, 3, 5, 7, 10, 14):
            cols.append(F.avg(x).over(lagged(n)).alias(f"{a}_lag_mean_{n}"))
        for n in (3, 7, 14):
            cols.append(F.stddev_samp(x).over(lagged(n)).alias(f"{a}_lag_std_{n}"))
        cols.append((x - F.lag(x, 1).over(w)).alias(f"{a}_diff"))
        cols.append((x - 2 * F.lag(x, 1).over(w) + F.lag(x, 2).over(w)).alias(f"{a}_accel"))
        for n in (3, 5, 7, 14):
            cols.append((x / (F.avg(x).over(lagged(n)) + F.lit(eps))).alias(f"{a}_spike_{n}"))
        mx, mn = F.max(x).over(past()), F.min(x).over(past())
        cols += [(x / (mx + F.lit(eps))).alias(f"{a}_ratio_max"), (x / (mn + F.lit(eps))).alias(f"{a}_ratio_min"),
                 ((x - mn) / (mx - mn + F.lit(eps))).alias(f"{a}_range_pos")]
        cols.append(((x - F.avg(x).over(past())) / (F.stddev_samp(x).over(past()) + F.lit(eps))).alias(f"{a}_exp_z"))
        for n in (3, 7, 14):
            back = F.lag(x, n).over(w)
            cols.append(((x - back) / (back + F.lit(eps))).alias(f"{a}_momentum_{n}"))
        m14, s14 = F.avg(x).over(lagged(14)), F.stddev_samp(x).over(lagged(14))
        hi, lo = m14 + 2 * s14, m14 - 2 * s14
        cols += [hi.alias(f"{a}_band_hi"), lo.alias(f"{a}_band_lo"),
                 ((x - lo) / (hi - lo + F.lit(eps))).alias(f"{a}_band_pos"),
                 F.coalesce(x > hi, F.lit(False)).cast("int").alias(f"{a}_band_out")]
    cols.append(F.datediff("date", F.min("date").over(whole_device())).alias("device_age_days"))
    # All windows are by device, so the readings are shuffled once and joined with nothing.
    base = readings.select("device", "date", "failure", *key_attributes, *cols, *[_peak_row(a).alias(f"_{a}_peak") for a in key_attributes])
    ranks = [column for a in key_attributes for column in (
        _percentile_rank(a).alias(f"{a}_pct_rank"), _rows_since(f"_{a}_peak").alias(f"{a}_rows_since_peak"))]
    base = base.select("*", *ranks).drop(*[f"_{a}_peak" for a in key_attributes])
    a7, a4 = key_attributes[0], key_attributes[1]
    zs = [F.col(f"{a}_exp_z") for a in key_attributes]
    combos = base.select(
        "*", (F.col(a7) * F.col(a4)).alias("a7_x_a4"),
        (F.col(f"{a7}_spike_7") * F.col(f"{a4}_spike_7")).alias("spike7_product"),
        (F.col(f"{a7}_exp_z") * F.col(f"{a4}_exp_z")).alias("z_product"),
        sum(zs).alias("z_sum"), F.greatest(*zs).alias("z_max"),
        sum(F.col(f"{a}_band_out") for a in key_attributes).alias("bands_exceeded"))
    feats = [c for c in combos.columns if c not in ("device", "date", "failure")]

    def finite0(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v).alias(c)

    return combos.select("device", "date", "failure", *[finite0(c) for c in feats])


#: Groups of the v5 inputs, by what their names contain. An input belongs to the first group that fits.
V5_GROUPS = {
    "interaction": ("a7_x_a4", "spike7_product", "z_product", "z_sum", "z_max", "bands_exceeded"), "rolling_mean": ("lag_mean",),
    "rolling_std": ("lag_std",), "diff": ("diff", "accel"), "spike": ("spike",), "max": ("ratio_max", "range_pos"), "min_ratio": ("ratio_min",),
    "zscore": ("exp_z",), "pct": ("pct_rank",), "days_since": ("rows_since_peak",), "momentum": ("momentum",), "bollinger": ("band",),
    "always": ("",),
}
#: The tuned v5 model uses every group but this one.
V5_LEFT_OUT = {"spike"}


def select_v5_features(columns: Sequence[str], left_out: set[str] = V5_LEFT_OUT) -> list[str]:
    """The given v5 inputs without those of the groups left out."""
    group = lambda column: next(name for name, parts in V5_GROUPS.items() if any(part in column for part in parts))
    return [column for column in columns if group(column) not in left_out]


def causal_device_features(readings: DataFrame, attributes: Sequence[str] = ("attribute2", "attribute4", "attribute7")) -> DataFrame:
    """Z-score and percentile rank of each counter among the device's values up to and including the reading.

    Later readings have no influence. Equal values share the mean of their ranks.
    """
    so_far = _w().rowsBetween(Window.unboundedPreceding, 0)
    # A device has at most one value per calendar day, which bounds the list of its values.
    seen = readings.select("device", "date", *attributes, *[F.collect_list(a).over(so_far).alias(f"_{a}_seen") for a in attributes],
                           *[F.avg(a).over(so_far).alias(f"_{a}_mean") for a in attributes],
                           *[F.coalesce(F.stddev_samp(a).over(so_far), F.lit(0.0)).alias(f"_{a}_std") for a in attributes])
    cols = []
    for a in attributes:
        x, values, n = F.col(a), F.col(f"_{a}_seen"), a.removeprefix("attribute")
        lower, equal = F.size(F.filter(values, lambda v: v < x)), F.size(F.filter(values, lambda v: v == x))
        rank = (lower + (equal + 1) / 2) / F.size(values)
        cols += [((x - F.col(f"_{a}_mean")) / (F.col(f"_{a}_std") + F.lit(0.000001))).alias(f"z{n}"),
                 F.when(x.isNotNull(), rank).alias(f"rank{n}")]
    return seen.select("device", "date", *cols)
