"""The failure model replayed over time, and what each group of its inputs is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import evaluation as ev
from marketlens.operators.bagged_trees import FEATURES, LABEL, train_bagged_trees
from marketlens.operators.features import failure_features_final, final_feature_columns, final_feature_groups, spread_by_device
from marketlens.session import written

VISIT_COST, FAILURE_COST = 0.5, 1.0


def grouped_auc(scored: DataFrame, *keys: str) -> DataFrame:
    """Area under the ROC curve for each group of (keys, failure, score); null where a group has one class or no scores."""
    ties = scored.groupBy(*keys, "score").agg(F.sum("failure").alias("p"), F.sum(1 - F.col("failure")).alias("n"))
    lower = F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.sum(F.col("p") * (F.col("lower") + F.col("n") / 2))
    pairs = F.sum("p").cast("double") * F.sum("n")
    return ties.withColumn("lower", lower).groupBy(*keys).agg(F.when((pairs > 0) & (F.count("score") > 0), won / pairs).alias("auc"))


def walk_forward_backtest(readings: DataFrame, n_trees: int = 93, threshold: float = 0.85, days: int = 30) -> DataFrame:
    """For each month but the first, train on all earlier readings and judge the alerts of the month.

    All months' models are trained together: a reading is dealt to the models of
    later months only. Its inputs come from readings up to its own day. Returns month,
    train_rows, test_rows, failures, tp, fp, fn, cost, savings_pct and auc. If the
    earlier readings hold one class, nothing alerts and auc is null.
    """
    months = readings.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("failure").alias("failures")).orderBy("month").collect()
    features = failure_features_final(spread_by_device(readings), causal=True)
    inputs = final_feature_columns(features)
    number = F.create_map(*[F.lit(v) for i, row in enumerate(months) for v in (row.month, i)])[F.trunc("date", "month")] if months else F.lit(0)
    frame = written(features.select("device", "date", "failure", F.col("failure").alias(LABEL), number.alias("month_number"),
                                    F.array(*inputs).alias(FEATURES)), "backtest-inputs")
    every = list(range(len(inputs)))
    model = train_bagged_trees(frame.withColumn("first_model", F.col("month_number") + 1), [every] * len(months), n_trees)
    before, failed, judged = 0, 0, []
    for i, row in enumerate(months):
        if i:
            judged.append((row.month, before, row.n, row.failures, 0 < failed < before))
        before, failed = before + row.n, failed + row.failures
    sizes = readings.sparkSession.createDataFrame(judged, "month date, train_rows long, test_rows long, failures long, trained boolean")
    scored = written(model.score(frame.filter("month_number > 0"), "score", F.col("month_number")).select(
        "device", "date", "failure", "score", F.trunc("date", "month").alias("month")), "backtest-scores")
    scored = scored.join(F.broadcast(sizes.select("month", "trained")), "month").withColumn("score", F.when(F.col("trained"), F.col("score")))  # one row a month
    alone = scored.withColumn("device", F.concat_ws("|", "device", "month"))
    counts = ev.window_marks(alone, days).groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count_if((F.col("failure") == 1) & (F.col("window_max_score") >= threshold)).alias("tp"),
        F.count_if((F.coalesce("covered", F.lit(0)) == 0) & (F.col("score") >= threshold)).alias("fp"))
    fn = F.col("failures") - F.col("tp")
    cost = (F.lit(VISIT_COST) * (F.col("tp") + F.col("fp")) + F.lit(FAILURE_COST) * fn).cast("double")
    return (sizes.join(counts, "month").join(grouped_auc(scored, "month"), "month").withColumn("fn", fn).withColumn("cost", cost)
            .select("month", "train_rows", "test_rows", "failures", "tp", "fp", "fn", "cost",
                    F.when(F.col("failures") > 0, 100 * (F.col("failures") - F.col("cost")) / F.col("failures")).otherwise(0.0).alias("savings_pct"),
                    "auc"))


def feature_group_ablation(frame: DataFrame, n_trees: int = 93) -> DataFrame:
    """What each group of inputs adds: the full model's test figures less those of a model trained without the group.

    ``frame`` holds the inputs, a label and the split (train, valid, test). All
    models are trained together on the same rows. Each alerts at the hundredth that
    costs least on the validation rows. The first row, without a group, is the full model.
    """
    inputs = final_feature_columns(frame.drop(LABEL))
    groups = final_feature_groups(inputs)
    places = [list(range(len(inputs))), *([i for i, c in enumerate(inputs) if c not in own] for own in groups.values())]
    prepared = written(frame.select("device", "date", LABEL, "split", F.array(*inputs).alias(FEATURES)), "ablation-inputs")
    model = train_bagged_trees(prepared.filter("split = 'train'"), places, n_trees)
    each = prepared.filter("split != 'train'").withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(len(groups)))))
    tallies = (model.score(each, "score", F.col("model")).groupBy("model", "split", F.floor(F.col("score") * 100 + 1e-9).cast("int").alias("h"))
               .agg(F.sum(LABEL).alias("p"), F.count("*").alias("n")).collect())

    def figures(number: int, split: str, at: int) -> tuple[float, float, float, float]:
        own = [r for r in tallies if r.model == number and r.split == split]
        failures, alerts = sum(r.p for r in own), sum(r.n for r in own if (r.h or 0) >= at)
        hits = sum(r.p for r in own if (r.h or 0) >= at)
        cost = alerts * ev.COST_MAINTENANCE + (failures - hits) * ev.COST_FAILURE
        return float(cost), float(failures * ev.COST_FAILURE - cost), hits / failures if failures else 0.0, hits / alerts if alerts else 0.0

    rows, full = [], None
    for number, (name, own) in enumerate([(None, inputs), *groups.items()]):
        at = min(range(1, 101), key=lambda h: (figures(number, "valid", h)[0], -h))
        _, *test = figures(number, "test", at)
        full = full or test
        rows.append((name, len(own), at / 100, *test, *(None if name is None else a - b for a, b in zip(full, test))))
    return frame.sparkSession.createDataFrame(
        rows, "feature_group string, features int, threshold double, savings double, recall double, precision double, "
              "savings_gain double, recall_gain double, precision_gain double")
