"""Cost-aware evaluation of daily failure-risk scores and alerts.

Inputs are keyed tables, never aligned arrays:

* scored readings ``(device, date, failure, score)`` for threshold analyses, and
* all readings with an optional score for window-based evaluation.

Threshold sweeps never replicate rows per threshold. Each reading is reduced to
the index of the highest grid threshold its score reaches, counts are
aggregated per index (at most a few hundred rows), and the per-threshold
confusion counts are running sums over that small table. Curves over distinct
scores use a prefix sum that runs per value-range bucket with broadcast bucket
offsets, so no step sorts all scores in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import grid, safe_div

COST_MAINTENANCE = 1.0
COST_FAILURE = 5.0


def _ratio0(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def hundredth_index(score: str | Column) -> Column:
    """Largest integer k with k / 100 <= score, exact for thresholds written as k / 100."""
    s = F.col(score) if isinstance(score, str) else score
    k0 = F.floor(s * 100).cast("int")
    up = F.when(s >= (k0 + 1) / F.lit(100.0), F.lit(1)).otherwise(F.lit(0))
    down = F.when(s < k0 / F.lit(100.0), F.lit(1)).otherwise(F.lit(0))
    return k0 + up - down


def _metrics(df: DataFrame, cm: float, cf: float) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, tp + fn)
    return df.select(
        "*", precision.alias("precision"), recall.alias("recall"),
        _ratio0(2 * precision * recall, precision + recall).alias("f1"),
        _ratio0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio0(tn, tn + fp).alias("specificity"),
        ((tp + fp) * F.lit(cm) + fn * F.lit(cf)).cast("double").alias("cost"),
    )


def confusion_by_threshold(scored: DataFrame, thresholds_hundredths: Sequence[int]) -> DataFrame:
    """tp, fp, fn, tn of ``alert = score >= k / 100`` for each k, from one aggregation."""
    spark = scored.sparkSession
    idx = scored.select(hundredth_index("score").alias("k"), (F.col("failure") == 1).alias("pos"))
    counts = idx.groupBy("k").agg(F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("q"))
    ks = spark.createDataFrame([(int(k),) for k in thresholds_hundredths], "h int")
    # Both sides are small: at most one row per hundredth of score and per threshold.
    pairs = ks.crossJoin(F.broadcast(counts))
    per = pairs.groupBy("h").agg(
        F.sum(F.when(F.col("k") >= F.col("h"), F.col("p")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("k") >= F.col("h"), F.col("q")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("k") < F.col("h"), F.col("p")).otherwise(0)).alias("fn"),
        F.sum(F.when(F.col("k") < F.col("h"), F.col("q")).otherwise(0)).alias("tn"),
    )
    full = ks.join(per, "h", "left").select(
        (F.col("h") / F.lit(100.0)).alias("threshold"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")])
    return full


def threshold_sweep(scored: DataFrame, start: int = 5, stop: int = 94, step: int = 1,
                    cm: float = COST_MAINTENANCE, cf: float = COST_FAILURE) -> DataFrame:
    """Confusion counts, quality and cost of alerting at each threshold of a grid of hundredths."""
    conf = confusion_by_threshold(scored, range(start, stop + 1, step))
    m = _metrics(conf, cm, cf)
    return m.select(
        "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy", "specificity",
        ((F.col("recall") + F.col("specificity")) / 2).alias("balanced_accuracy"), "cost",
        ((F.col("tp") + F.col("fn")) * F.lit(cf) - F.col("cost")).alias("savings"),
    )


def best_threshold(sweep: DataFrame, metric: str = "cost") -> DataFrame:
    """The grid threshold with the lowest cost (or highest f1, recall or precision); lowest wins ties."""
    if metric not in ("cost", "f1", "recall", "precision"):
        raise ValueError(f"unknown metric {metric!r}")
    value = F.col(metric)
    order = [value.asc() if metric == "cost" else value.desc(), F.col("threshold").asc()]
    best = sweep.orderBy(*order).limit(1)
    return best.select(F.lit(metric).alias("metric"), "threshold", value.cast("double").alias("value"))


def prefix_sums_desc(df: DataFrame, value: str, cols: Sequence[str], buckets: int = 64, by: Sequence[str] = ()) -> DataFrame:
    """Running totals of ``cols`` over rows ordered by ``value`` descending (one row per value), for each group of ``by``.

    Rows are assigned to value-range buckets by approximate quantile bounds
    (a deterministic function of the value), each bucket's totals are offset by
    the totals of all higher buckets (a broadcast table of ``buckets`` rows
    for each group), and the running sum runs inside each bucket. The work is
    spread over ``buckets`` tasks instead of one global sort.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = F.broadcast(df.groupBy(*by).agg(F.percentile_approx(value, probs, 10000).alias("b")))
    with_b = (df.join(bounds, list(by)) if by else df.crossJoin(bounds)).withColumn(
        "_bucket", F.size(F.filter(F.col("b"), lambda x: x > F.col(value)))).drop("b")
    totals = with_b.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    higher = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(higher), F.lit(0)).alias(f"_o_{c}")
                                              for c in cols])
    joined = with_b.join(F.broadcast(offsets), [*by, "_bucket"])
    inside = Window.partitionBy(*by, "_bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(*df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(inside)).alias(f"cum_{c}")
                                        for c in cols])


def _score_counts(scored: DataFrame) -> DataFrame:
    """Positive and negative readings per distinct score, checkpointed once.

    The curve plans read these counts in several branches (bounds, bucket
    totals, running sums, totals); the checkpoint keeps the scan, merge and
    join of the scored readings from running once per branch.
    """
    counts = scored.groupBy("score").agg(F.count_if(F.col("failure") == 1).alias("pos"),
                                         F.count_if(F.col("failure") != 1).alias("neg"))
    return counts.checkpoint(eager=True)


def roc_curve(scored: DataFrame) -> DataFrame:
    """TPR and FPR of alerting at each distinct score, AUC, Youden index and the best point."""
    counts = _score_counts(scored)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = prefix_sums_desc(counts, "score", ["pos", "neg"]).crossJoin(F.broadcast(totals))
    tpr = safe_div(F.col("cum_pos"), F.col("P"))
    fpr = safe_div(F.col("cum_neg"), F.col("N"))
    prev_tpr = safe_div(F.col("cum_pos") - F.col("pos"), F.col("P"))
    prev_fpr = safe_div(F.col("cum_neg") - F.col("neg"), F.col("N"))
    points = cum.select(F.col("score").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"),
                        ((fpr - prev_fpr) * (tpr + prev_tpr) / 2).alias("_area"), "P", "N")
    never = totals.select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("tpr"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("_area"), "P", "N")
    pts = points.unionByName(never).withColumn("youden", F.col("tpr") - F.col("fpr"))
    summary = pts.agg(
        F.when((F.max("P") > 0) & (F.max("N") > 0), F.sum("_area")).alias("auc"),
        F.max_by(F.coalesce(F.col("threshold"), F.lit(float("inf"))),
                 F.struct(F.col("youden"), F.coalesce(F.col("threshold"), F.lit(float("inf"))))).alias("_best"))
    out = pts.crossJoin(F.broadcast(summary))
    best = F.coalesce(F.col("threshold"), F.lit(float("inf"))) == F.col("_best")
    return out.select("threshold", "tpr", "fpr", "youden", best.alias("best"), "auc")


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall of alerting at each distinct score, average precision and prevalence."""
    counts = _score_counts(scored)
    totals = counts.agg(F.sum("pos").alias("P"), (F.sum("pos") + F.sum("neg")).alias("R"))
    cum = prefix_sums_desc(counts, "score", ["pos", "neg"]).crossJoin(F.broadcast(totals))
    precision = safe_div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    recall = safe_div(F.col("cum_pos"), F.col("P"))
    pts = cum.select(F.col("score").alias("threshold"), precision.alias("precision"), recall.alias("recall"),
                     (safe_div(F.col("pos"), F.col("P")) * precision).alias("_ap"), "P", "R")
    summary = pts.agg(F.when(F.max("P") > 0, F.sum("_ap")).alias("average_precision"),
                      F.when(F.max("P") > 0, safe_div(F.max("P"), F.max("R"))).alias("prevalence"))
    return pts.crossJoin(F.broadcast(summary)).select("threshold", "precision", "recall", "average_precision",
                                                      "prevalence")


def score_calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score against failure rate in uniform right-closed bins, and the Brier score."""
    s = F.col("score")
    k0 = (F.ceil(s * bins) - 1).cast("int")
    lower_ok = F.when((k0 >= 1) & (s <= k0 / F.lit(float(bins))), k0 - 1).otherwise(k0)
    k = F.when(s > (lower_ok + 1) / F.lit(float(bins)), lower_ok + 1).otherwise(lower_ok)
    k = F.least(F.greatest(k, F.lit(0)), F.lit(bins - 1))
    binned = scored.select(k.alias("bin"), "score", F.col("failure").cast("double").alias("y"))
    brier = scored.agg(F.avg(F.pow(F.col("score") - F.col("failure"), 2)).alias("brier"))
    per = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                                    F.avg("y").alias("failure_rate"))
    return per.crossJoin(F.broadcast(brier))


def daily_scores(scored: DataFrame) -> DataFrame:
    per = scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean"), F.stddev_samp("score").alias("std"),
        F.min("score").alias("min"), F.max("score").alias("max"),
        F.count_if(F.col("failure") == 1).alias("failures"))
    return per.withColumn("failure_pct", F.lit(100.0) * F.col("failures") / F.col("rows"))


def _daily_alert_counts(scored: DataFrame, h: float) -> DataFrame:
    alert = F.col("score") >= F.lit(h)
    fail = F.col("failure") == 1
    return scored.groupBy("date").agg(
        F.count_if(alert).alias("alerts"), F.count_if(fail).alias("failures"),
        F.count_if(alert & fail).alias("tp"), F.count_if(fail & ~alert).alias("fn"),
        F.count_if(alert & ~fail).alias("fp"))


def daily_alert_status(scored: DataFrame, h: float = 0.85) -> DataFrame:
    per = _daily_alert_counts(scored, h)
    status = (F.when(F.col("fn") > 0, "missed").when(F.col("tp") > 0, "caught")
              .when(F.col("fp") > 0, "false_alarm").otherwise("normal"))
    return per.withColumn("status", status)


def cumulative_cost(scored: DataFrame, h: float = 0.85, cm: float = COST_MAINTENANCE,
                    cf: float = COST_FAILURE) -> DataFrame:
    """Running cost of doing nothing, of perfect foresight and of the alert model, by date."""
    per = _daily_alert_counts(scored, h)
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row per date
    run = per.select(
        "date",
        F.sum(F.col("failures") * F.lit(cf)).over(upto).cast("double").alias("do_nothing"),
        F.sum(F.col("failures") * F.lit(cm)).over(upto).cast("double").alias("perfect"),
        F.sum((F.col("tp") + F.col("fp")) * F.lit(cm) + F.col("fn") * F.lit(cf)).over(upto).cast("double")
        .alias("model"))
    savings = F.col("do_nothing") - F.col("model")
    return run.select("date", "do_nothing", "perfect", "model", savings.alias("savings"),
                      safe_div(savings, F.col("do_nothing") - F.col("perfect")).alias("efficiency"))


def _day_number(c: str = "date") -> Column:
    return F.unix_date(F.col(c))


def window_marks(readings: DataFrame, n: int = 30) -> DataFrame:
    """Per reading: the best score among its device's readings in the last n days (for failures)
    and whether a failure of the device lies in the next n days (for alerts).

    Both are RANGE frames over the day number within one device partition, so
    a failure's window and an alert's coverage need no join.
    """
    w = Window.partitionBy("device").orderBy(_day_number())
    back, ahead = w.rangeBetween(-n, 0), w.rangeBetween(0, n)
    return readings.select(
        "device", "date", "failure", "score",
        F.max("score").over(back).alias("window_max_score"),
        F.max(F.col("failure")).over(ahead).alias("covered"),
    )


def failure_window_evaluation(readings_scores: DataFrame, h: float = 0.85, n: int = 30,
                              cm: float = COST_MAINTENANCE, cf: float = COST_FAILURE) -> DataFrame:
    """Window-based detection quality at exactly the threshold ``h`` (one row)."""
    fail, at = F.col("failure") == 1, F.lit(float(h))
    counts = window_marks(readings_scores, n).agg(
        F.count_if(fail & (F.col("window_max_score") >= at)).alias("tp"),
        F.count_if((F.coalesce("covered", F.lit(0)) == 0) & (F.col("score") >= at)).alias("fp"),
        F.count_if(fail).alias("failures"), F.count(F.lit(1)).alias("readings"))
    return _detection_quality(counts, cm, cf)


def window_threshold_sweep(readings_scores: DataFrame, thresholds_hundredths: Sequence[int] | None = None,
                           n: int = 30, cm: float = COST_MAINTENANCE, cf: float = COST_FAILURE) -> DataFrame:
    """Window-based TP, FP, FN, TN and cost at each threshold, from one device pass.

    A failure is detected at threshold h when the best score among its device's
    readings dated in [f - n, f] reaches h. An alert is a false positive when no
    failure of its device lies in [d, d + n].
    """
    hs = list(thresholds_hundredths if thresholds_hundredths is not None else range(5, 96, 5))
    spark = readings_scores.sparkSession
    marks = window_marks(readings_scores, n)
    fail = F.col("failure") == 1
    # One device pass; the three aggregates below read its checkpoint.
    keyed = marks.select(
        F.when(fail & F.col("window_max_score").isNotNull(), hundredth_index("window_max_score")).alias("kf"),
        fail.alias("is_failure"),
        F.when((F.coalesce(F.col("covered"), F.lit(0)) == 0) & F.col("score").isNotNull(),
               hundredth_index("score")).alias("ka"),
    ).checkpoint(eager=True)
    fails = keyed.filter("is_failure").groupBy("kf").agg(F.count(F.lit(1)).alias("c"))
    alerts = keyed.filter(F.col("ka").isNotNull()).groupBy("ka").agg(F.count(F.lit(1)).alias("c"))
    total = keyed.agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("is_failure")).alias("failures"))
    ks = spark.createDataFrame([(int(k),) for k in hs], "h int")
    tp = ks.crossJoin(F.broadcast(fails)).groupBy("h").agg(
        F.sum(F.when(F.col("kf").isNotNull() & (F.col("kf") >= F.col("h")), F.col("c")).otherwise(0)).alias("tp"))
    fp = ks.crossJoin(F.broadcast(alerts)).groupBy("h").agg(
        F.sum(F.when(F.col("ka") >= F.col("h"), F.col("c")).otherwise(0)).alias("fp"))
    per = (ks.join(tp, "h", "left").join(fp, "h", "left").crossJoin(F.broadcast(total))
           .select("h", F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
                   F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"), "readings", "failures"))
    return _detection_quality(per, cm, cf, (F.col("h") / F.lit(100.0)).alias("threshold"))


def _detection_quality(counts: DataFrame, cm: float, cf: float, *first: Column) -> DataFrame:
    """Confusion counts, precision, recall, F1, cost and savings from tp, fp, failures and readings."""
    per = counts.select("*", (F.col("failures") - F.col("tp")).cast("bigint").alias("fn"),
                        (F.col("readings") - F.col("failures") - F.col("fp")).cast("bigint").alias("tn"))
    tp_, fp_, fn_ = F.col("tp"), F.col("fp"), F.col("fn")
    precision = _ratio0(tp_, tp_ + fp_)
    recall = _ratio0(tp_, tp_ + fn_)
    cost = ((tp_ + fp_) * F.lit(cm) + fn_ * F.lit(cf)).cast("double")
    return per.select(
        *first, "tp", "fp", "fn", "tn",
        precision.alias("precision"), recall.alias("recall"),
        _ratio0(2 * precision * recall, precision + recall).alias("f1"), cost.alias("cost"),
        (F.col("failures") * F.lit(cf) - cost).cast("double").alias("savings"))


def alert_lead_time(readings_scores: DataFrame, h: float = 0.85, n: int = 30) -> DataFrame:
    """For each failure: alerts of its device in [f - n, f], the first one, its score and lead in days."""
    alert = F.coalesce(F.col("score") >= F.lit(h), F.lit(False))
    w = Window.partitionBy("device").orderBy(_day_number()).rangeBetween(-n, 0)
    marked = readings_scores.select(
        "device", "date", "failure",
        F.count_if(alert).over(w).alias("alerts"),
        F.min(F.when(alert, F.struct(F.col("date").alias("d"), F.col("score").alias("s")))).over(w).alias("first"))
    fails = marked.filter(F.col("failure") == 1)
    return fails.select(
        "device", F.col("date").alias("failure_date"), F.col("alerts").cast("bigint").alias("alerts"),
        (F.col("alerts") > 0).alias("detected"), F.col("first.d").alias("first_alert"),
        F.datediff("date", F.col("first.d")).alias("lead_days"), F.col("first.s").alias("first_score"))


def confusion_cost(labelled: DataFrame, label: str = "failure", alert: str = "alert",
                   cm: float = COST_MAINTENANCE, cf: float = COST_FAILURE) -> DataFrame:
    """TP, FP, FN, TN of alert flags against labels, with the cost of each and the total."""
    y, a = F.col(label) == 1, F.coalesce(F.col(alert), F.lit(False))
    agg = labelled.agg(F.count_if(y & a).alias("tp"), F.count_if(~y & a).alias("fp"),
                       F.count_if(y & ~a).alias("fn"), F.count_if(~y & ~a).alias("tn"))
    return _with_savings(agg, cm, cf)


def _with_savings(counts: DataFrame, cm: float, cf: float) -> DataFrame:
    """Quality and cost of confusion counts, and what the alerts save against doing nothing."""
    m = _metrics(counts, cm, cf)
    return m.select("*", ((F.col("tp") + F.col("fn")) * F.lit(cf) - F.col("cost")).alias("savings"),
                    _ratio0((F.col("tp") + F.col("fn")) * F.lit(cf) - F.col("cost"),
                            (F.col("tp") + F.col("fn")) * F.lit(cf)).alias("savings_pct"))


def judge_models(scored: DataFrame, thresholds: Mapping[str, float | None], hundredths: Sequence[int] = range(5, 70, 2),
                 cm: float = COST_MAINTENANCE, cf: float = COST_FAILURE) -> DataFrame:
    """Confusion counts, quality, cost, savings and AUC of several models, from one pass over their scores.

    ``scored`` holds model, failure and score. ``thresholds`` names the models and their
    alert thresholds; without one, a model gets the cheapest of ``hundredths`` (the lowest
    wins ties). One row for each named model, also if it scored nothing.
    """
    counts = scored.groupBy("model", "score").agg(F.count_if(F.col("failure") == 1).alias("pos"),
                                                  F.count_if(F.col("failure") != 1).alias("neg")).checkpoint(eager=True)
    # At most one row for each model, hundredth of score and threshold.
    steps = counts.groupBy("model", hundredth_index("score").alias("k")).agg(F.sum("pos").alias("p"), F.sum("neg").alias("q"))
    tried = steps.withColumn("h", F.explode(F.lit(list(hundredths)))).groupBy("model", "h").agg(
        F.sum(F.when(F.col("k") >= F.col("h"), (F.col("p") + F.col("q")) * F.lit(cm)).otherwise(F.col("p") * F.lit(cf))).alias("cost"))
    cheapest = tried.groupBy("model").agg(F.min_by("h", F.struct("cost", "h")).alias("h"))
    named = scored.sparkSession.createDataFrame(list(thresholds.items()), "model string, given double")
    chosen = named.join(F.broadcast(cheapest), "model", "left").select(
        "model", F.coalesce("given", F.col("h") / F.lit(100.0), F.lit(hundredths[0] / 100)).alias("threshold"))
    alert = F.col("score") >= F.col("threshold")
    cum = prefix_sums_desc(counts, "score", ["pos", "neg"], by=["model"])
    sums = cum.join(F.broadcast(chosen), "model").groupBy("model").agg(
        F.sum(F.when(alert, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(alert, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(alert, 0).otherwise(F.col("pos"))).alias("fn"), F.sum(F.when(alert, 0).otherwise(F.col("neg"))).alias("tn"),
        # Twice the area under the curve, in pairs of a failure and another reading.
        F.sum(F.col("neg") * (2.0 * F.col("cum_pos") - F.col("pos"))).alias("area"))
    found = chosen.join(F.broadcast(sums), "model", "left").select(
        "model", "threshold", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")], "area")
    auc = safe_div(F.col("area"), 2.0 * (F.col("tp") + F.col("fn")) * (F.col("fp") + F.col("tn")))
    return _with_savings(found, cm, cf).withColumn("auc", auc).drop("area")


def cost_scenarios(labelled: DataFrame, label: str = "failure", cm: float = COST_MAINTENANCE,
                   cf: float = COST_FAILURE) -> DataFrame:
    """Cost of doing nothing, of perfect foresight and of maintaining everything."""
    a = labelled.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("failures"))
    return a.select("rows", "failures", (F.col("failures") * F.lit(cf)).alias("do_nothing"),
                    (F.col("failures") * F.lit(cm)).alias("perfect"),
                    (F.col("rows") * F.lit(cm)).alias("maintain_all"))


def grid_hundredths(start: float, stop: float, step: float) -> list[int]:
    """A threshold grid as integer hundredths, e.g. (0.05, 0.95, 0.05) -> [5, 10, ..., 95]."""
    return [round(g * 100) for g in grid(round(start * 100), round(stop * 100), round(step * 100))]


def classification_report(labelled: DataFrame, label: str = "failure", alert: str = "alert",
                          cf: float = COST_FAILURE, cm: float = COST_MAINTENANCE) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted averages, accuracy and savings."""
    c = confusion_cost(labelled, label, alert, cm, cf)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1, f1_0 = _ratio0(2 * p1 * r1, p1 + r1), _ratio0(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("double").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
        row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted", _ratio0(p0 * s0 + p1 * s1, n), _ratio0(r0 * s0 + r1 * s1, n),
            _ratio0(f1_0 * s0 + f1_1 * s1, n), n))
    return c.select(F.inline(rows), "accuracy", "savings", "savings_pct")


def class_separation(scored: DataFrame, by: str | None = None) -> DataFrame:
    """Mean and population std of scores per class (and split)."""
    keys = ([by] if by else []) + ["failure"]
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"),
                                     F.stddev_pop("score").alias("std"), F.min("score").alias("min"),
                                     F.max("score").alias("max"))


def generalization_gap(scored: DataFrame, threshold: float, split: str = "split") -> DataFrame:
    """Train minus test AUC, precision, recall, F1 and savings share, each gap graded."""
    def metrics(name):
        part = scored.filter(F.col(split) == name).withColumn("alert", F.col("score") >= F.lit(threshold))
        c = confusion_cost(part)
        auc = roc_curve(part.select("failure", "score")).agg(F.max("auc").alias("auc"))
        return c.crossJoin(auc).select(*[F.col(m).alias(f"{name}_{m}") for m in
                                         ("auc", "precision", "recall", "f1", "savings_pct")])
    both = metrics("train").crossJoin(metrics("test"))
    names = ["auc", "precision", "recall", "f1", "savings_pct"]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"train_{m}").alias("train"),
                              F.col(f"test_{m}").alias("test")) for m in names])
    out = both.select(F.inline(rows)).withColumn("gap", F.col("train") - F.col("test"))
    g = F.abs(F.col("gap"))
    savings = F.col("metric") == "savings_pct"
    grade = (F.when(savings, F.when(g <= 0.05, "good").otherwise("large"))
             .otherwise(F.when(g <= 0.02, "good").when(g <= 0.05, "moderate").otherwise("large")))
    return out.withColumn("grade", grade)


def cost_by_threshold(scored: DataFrame, thresholds: Sequence[float] = (0.85, 0.90),
                      cm: float = COST_MAINTENANCE, cf: float = COST_FAILURE) -> DataFrame:
    """Running cost by date at several thresholds, missed failures included, beside doing nothing."""
    out = None
    for h in thresholds:
        part = cumulative_cost(scored, h, cm, cf).select("date", F.lit(float(h)).alias("threshold"),
                                                        "model", "do_nothing")
        out = part if out is None else out.unionByName(part)
    return out
