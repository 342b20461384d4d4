"""Failure-model training, scoring and model analysis on MLlib.

Training data are the final-preset features of ``marketlens.operators.features``
with a time-based split. Preprocessing is fitted on training rows only: missing
values take the training median and each input is robustly scaled,
``(x - median) / IQR`` with a zero IQR counting as 1. The fitted statistics are
plain numbers kept in the model bundle's JSON and applied as column
expressions, so scoring stays inside whole-stage code generation.

MLlib has no balanced ensembles; they are composed here:

* balanced bagging: each tree trains on a bootstrap of the positive rows plus an
  equally sized random draw of negatives (a different draw per tree), and the
  trees' probabilities are averaged;
* the easy ensemble: the same draws, each with a series of boosted stumps.

``marketlens.operators.bagged_trees`` trains all members in one job.

Thresholds are chosen on a validation slice cut from the end of the training
period, never on the test rows.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel,
    RandomForestClassifier, GBTClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import evaluation as ev
from marketlens.operators.bagged_trees import BaggedTrees, train_bagged_trees
from marketlens.operators.features import failure_features_final, final_feature_columns, spread_by_device
from marketlens.operators.labels import forward_failure_label, split_date, temporal_split, train_scaling_stats
from marketlens.operators.neighbors import neighbor_marks
from marketlens.operators.quantiles import exact_quantiles
from marketlens.session import written
from marketlens.sources.schemas import ATTRIBUTES

LABEL = "label"
FEATURES = "features"
MAX_PARALLEL_FITS = 4
ROWS_PER_SHUFFLING_TASK = 50_000


# ---------------------------------------------------------------------------
# Data preparation
# ---------------------------------------------------------------------------

def training_frame(readings: DataFrame, label: str = "failure", ratio: float = 0.8,
                   validation_ratio: float = 0.8, n: int = 30) -> DataFrame:
    """Final-preset features with a label and a split: train, valid (end of the training period) or test.

    ``label`` is ``failure`` (same-day failure) or ``forward`` (failure within
    the next ``n`` readings).
    """
    feats = failure_features_final(spread_by_device(readings))
    if label == "forward":
        labelled = forward_failure_label(feats, n).drop("rows_to_failure")
    else:
        labelled = feats.withColumn(LABEL, F.col("failure"))
    test_from = split_date(readings, ratio).withColumnRenamed("cut_date", "_test_from")
    early = readings.crossJoin(F.broadcast(test_from)).filter(
        F.col("_test_from").isNull() | (F.col("date") < F.col("_test_from")))
    valid_from = split_date(early, validation_ratio).withColumnRenamed("cut_date", "_valid_from")
    split = (F.when(F.col("date") >= F.col("_test_from"), "test").when(F.col("date") >= F.col("_valid_from"), "valid")
             .otherwise("train"))
    # Both cut dates are one row, so the features keep their partitioning by device.
    return (labelled.crossJoin(F.broadcast(test_from.crossJoin(valid_from)))
            .select(*labelled.columns, split.alias("split")))


@dataclass
class Preprocessor:
    """Fitted median imputation and robust scaling of the model inputs."""

    features: list[str]
    medians: dict[str, float]
    scales: dict[str, float]

    @staticmethod
    def fit(train: DataFrame, features: list[str], approx: bool = False, accuracy: int = 10000) -> Preprocessor:
        """Training quartiles of each input, with +-inf treated as missing as at scoring time.

        Exact quartiles by default (one distributed search over all inputs at
        once); ``approx`` uses ``percentile_approx`` in one pass.
        """
        finite = [F.when(F.abs(F.col(c).cast("double")) != float("inf"), F.col(c).cast("double")).alias(c)
                  for c in features]
        vals = train.select(*finite)
        if approx:
            qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
            row = vals.agg(*[F.percentile_approx(c, qs, accuracy).alias(c) for c in features]).first()
            found = {c: row[c] for c in features}
        else:
            long = vals.unpivot([], list(features), "feature", "v")
            found = {r.feature: r.q for r in exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["feature"]).collect()}
        medians, scales = {}, {}
        for c in features:
            q = found.get(c)
            if q is None or q[1] is None:
                medians[c], scales[c] = 0.0, 1.0
                continue
            q25, q50, q75 = (float(x) for x in q)
            medians[c] = q50
            iqr = q75 - q25
            scales[c] = iqr if iqr != 0 and math.isfinite(iqr) else 1.0
        return Preprocessor(list(features), medians, scales)

    def columns(self) -> list[Column]:
        out = []
        for c in self.features:
            x = F.col(c).cast("double")
            x = F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(self.medians[c])).otherwise(x)
            out.append(((x - F.lit(self.medians[c])) / F.lit(self.scales[c])).alias(c))
        return out

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        scaled = df.select(*keep, *self.columns())
        return VectorAssembler(inputCols=self.features, outputCol=FEATURES).transform(scaled).select(*keep, FEATURES)

    def to_json(self) -> dict:
        return {"features": self.features, "medians": self.medians, "scales": self.scales}

    @staticmethod
    def from_json(d: dict) -> Preprocessor:
        return Preprocessor(d["features"], d["medians"], d["scales"])


def class_weights(df: DataFrame) -> DataFrame:
    """Add ``weight = n / (2 * n_class)`` so both classes weigh the same in total.

    The classes are counted once, here, and not again by every pass of a fit over the rows.
    """
    counts = {r[LABEL]: r["count"] for r in df.filter(F.col(LABEL).isNotNull()).groupBy(LABEL).count().collect()}  # at most two
    weight = F.lit(None).cast("double")
    for label, count in counts.items():
        weight = F.when(F.col(LABEL) == label, F.lit(sum(counts.values()) / (2.0 * count))).otherwise(weight)
    return df.filter(F.col(LABEL).isNotNull()).withColumn("weight", weight)


def positive_share(prob: str | Column) -> Column:
    """Positive-class probability; 0 when the model only ever saw negatives."""
    return F.coalesce(F.get(vector_to_array(prob), 1), F.lit(0.0))


def positive_probability(model: Model, df: DataFrame, out: str) -> DataFrame:
    scored = model.transform(df)
    return scored.select(*df.columns, positive_share("probability").alias(out))


def _fit_all(fits):
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_FITS) as pool:
        return list(pool.map(lambda f: f(), fits))


# ---------------------------------------------------------------------------
# Balanced bagging
# ---------------------------------------------------------------------------

def train_balanced_bagging(train: DataFrame, n_estimators: int = 93, max_depth: int = 30, seed: int = 42) -> BaggedTrees:
    """Balanced bagging: ``n_estimators`` trees, each over a 1:1 draw of its own, all grown in one job."""
    return train_bagged_trees(train, [range(_n_inputs(train))], n_estimators, max_depth, seed)


def easy_ensemble(train: DataFrame, subsets: int = 24, rounds: int = 52, step: float = 0.056, seed: int = 42) -> BaggedTrees:
    """Boosted stumps on ``subsets`` balanced draws, all trained in one job; their probabilities are averaged."""
    return train_bagged_trees(train, [range(_n_inputs(train))], subsets, seed=seed, rounds=rounds, step=step)


def _n_inputs(prepared: DataFrame) -> int:
    row = prepared.select(vector_to_array(FEATURES).alias("x")).first()
    return len(row.x) if row else 0


# ---------------------------------------------------------------------------
# Thresholds and metrics
# ---------------------------------------------------------------------------

def choose_threshold(scored: DataFrame, start: int = 5, stop: int = 69, step: int = 2,
                     metric: str = "cost") -> float:
    """The grid threshold with the lowest alert cost (lowest threshold wins ties)."""
    sweep = ev.threshold_sweep(scored.select("device", "date", F.col(LABEL).alias("failure"), "score"),
                               start, stop, step)
    return float(ev.best_threshold(sweep, metric).first().threshold)


def evaluate(scored: DataFrame, threshold: float, model_name: str) -> DataFrame:
    """One row of test metrics: confusion counts, precision, recall, F1, AUC, cost and savings."""
    base = scored.select(F.col(LABEL).alias("failure"), "score",
                         (F.col("score") >= F.lit(threshold)).alias("alert"))
    conf = ev.confusion_cost(base)
    auc = ev.roc_curve(base.select("failure", "score")).agg(F.max("auc").alias("auc"))
    return conf.crossJoin(auc).select(F.lit(model_name).alias("model"), F.lit(threshold).alias("threshold"), "*")


# ---------------------------------------------------------------------------
# Bundle
# ---------------------------------------------------------------------------

@dataclass
class FailureModel:
    """Preprocessing, an ensemble, its threshold and metrics: everything scoring needs."""

    pre: Preprocessor
    model: BaggedTrees
    threshold: float
    metrics: dict

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        prepared = self.pre.transform(df, keep)
        scored = self.model.score(prepared)
        return scored.select(*keep, "score", (F.col("score") >= F.lit(self.threshold)).alias("alert"))

    def save(self, path: str) -> None:
        self.model.save(f"{path}/ensemble")
        meta = {"preprocessing": self.pre.to_json(), "threshold": self.threshold, "metrics": self.metrics,
                "member_trees": self.model.weights}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/bundle.json")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FailureModel:
        meta = json.loads(spark.read.text(f"{path}/bundle.json").first()[0])
        model = BaggedTrees.load(f"{path}/ensemble", len(meta["preprocessing"]["features"]))
        return FailureModel(Preprocessor.from_json(meta["preprocessing"]), model, meta["threshold"], meta["metrics"])


def fit_failure_model(frame: DataFrame, n_estimators: int = 93, max_depth: int = 30, seed: int = 42) -> tuple[FailureModel, DataFrame]:
    """Fit preprocessing and balanced bagging on train, pick the threshold on valid, score test.

    Returns the model and the test rows with scores and alerts.
    """
    features = final_feature_columns(frame.drop(LABEL))
    train = frame.filter(F.col("split") == "train")
    pre = Preprocessor.fit(train, features)
    keep = ["device", "date", LABEL, "split"]
    prepared = pre.transform(frame, keep).checkpoint(eager=True)
    model = train_balanced_bagging(prepared.filter(F.col("split") == "train"), n_estimators, max_depth, seed)
    valid = model.score(prepared.filter(F.col("split") == "valid"))
    threshold = choose_threshold(valid)
    test = model.score(prepared.filter(F.col("split") == "test"))
    metrics = evaluate(test, threshold, "balanced_bagging").first().asDict()
    fm = FailureModel(pre, model, threshold, {k: (float(v) if isinstance(v, (int, float)) else v)
                                              for k, v in metrics.items()})
    return fm, test.withColumn("alert", F.col("score") >= F.lit(threshold))


# ---------------------------------------------------------------------------
# Classifier comparison and tuning
# ---------------------------------------------------------------------------

def baseline_classifiers(seed: int = 42) -> dict:
    """Balanced logistic regression, a forest and boosted trees, each weighting classes equally.

    The forest remembers each row's node in every tree, so that a pass need not walk down its deep trees again.
    """
    return {
        "logistic": LogisticRegression(labelCol=LABEL, featuresCol=FEATURES, weightCol="weight", maxIter=50,
                                       regParam=0.01),
        "random_forest": RandomForestClassifier(labelCol=LABEL, featuresCol=FEATURES, weightCol="weight",
                                                numTrees=100, maxDepth=15, cacheNodeIds=True, seed=seed),
        "gbt": GBTClassifier(labelCol=LABEL, featuresCol=FEATURES, weightCol="weight", maxIter=100, maxDepth=5,
                             stepSize=0.1, seed=seed),
    }


def compare_classifiers(prepared: DataFrame, seed: int = 42) -> tuple[dict, DataFrame]:
    """Fit each baseline classifier on weighted train rows; threshold on valid; metrics on test."""
    train = class_weights(prepared.filter(F.col("split") == "train"))
    specs = baseline_classifiers(seed)
    models = dict(zip(specs, _fit_all([(lambda est=est: est.fit(train)) for est in specs.values()])))
    valid = judge_classifiers(models, prepared.filter(F.col("split") == "valid")).collect()
    return models, judge_classifiers(models, prepared.filter(F.col("split") == "test"), {r.model: r.threshold for r in valid})


def judge_classifiers(models: Mapping[str, Model], rows: DataFrame, thresholds: Mapping[str, float] | None = None) -> DataFrame:
    """Metrics of every model on ``rows``, all in one pass, at its given threshold or at the cheapest one."""
    scored = reduce(DataFrame.unionByName, [
        positive_probability(model, rows.select(F.lit(name).alias("model"), F.col(LABEL).alias("failure"), FEATURES), "score").drop(FEATURES)
        for name, model in models.items()])
    return ev.judge_models(scored, thresholds or dict.fromkeys(models))


def random_search(prepared: DataFrame, trials: int = 50, seed: int = 42) -> DataFrame:
    """Seeded random search over boosting settings for the lowest validation alert cost.

    Each trial fits ``GBTClassifier`` with early stopping on the validation
    rows (``validationIndicatorCol``); trials run concurrently. Then one pass over
    the validation rows scores them by every trial's model, finds each trial's
    cost-optimal threshold and gives its validation cost.
    """
    rng = np.random.default_rng(seed)
    space = [{"maxIter": int(rng.integers(20, 101)), "maxDepth": int(rng.integers(3, 9)),
              "stepSize": float(np.exp(rng.uniform(np.log(0.01), np.log(0.3)))),
              "subsamplingRate": float(rng.uniform(0.6, 1.0)),
              "featureSubsetStrategy": f"{rng.uniform(0.6, 1.0):.2f}"} for _ in range(trials)]
    data = class_weights(prepared.filter(F.col("split").isin("train", "valid"))).withColumn(
        "is_valid", F.col("split") == "valid")
    valid = prepared.filter(F.col("split") == "valid")

    def trial(params):
        est = GBTClassifier(labelCol=LABEL, featuresCol=FEATURES, weightCol="weight", seed=seed,
                            validationIndicatorCol="is_valid", validationTol=0.01, **params)
        return lambda: est.fit(data)

    models = {str(i): model for i, model in enumerate(_fit_all([trial(p) for p in space]))}
    judged = {r.model: r for r in judge_classifiers(models, valid).collect()} if models else {}
    rows = []
    best = None
    for i, params in enumerate(space):
        m = judged[str(i)]
        best = m.cost if best is None else min(best, m.cost)
        rows.append((i, params["maxIter"], models[str(i)].getNumTrees, params["maxDepth"], params["stepSize"], params["subsamplingRate"],
                     float(params["featureSubsetStrategy"]), m.threshold, float(m.cost), float(m.recall),
                     float(m.precision), float(m.f1), float(m.auc) if m.auc is not None else None, float(best)))
    schema = ("trial int, max_rounds int, rounds_used int, max_depth int, step_size double, subsample double, "
              "feature_fraction double, threshold double, valid_cost double, valid_recall double, "
              "valid_precision double, valid_f1 double, valid_auc double, best_cost_so_far double")
    return prepared.sparkSession.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# Resampling
# ---------------------------------------------------------------------------

def _interpolate(minority: DataFrame, quotas: DataFrame, k: int, seed: int, block_size: int) -> DataFrame:
    """``q`` synthetic rows per minority row on segments to its k nearest minority neighbours.

    ``quotas`` holds (row_id, q). Copy ``j`` of a row picks neighbour rank
    ``hash(seed, row, j) mod kk + 1`` and the point ``x + u * (neighbour - x)``
    with ``u`` from a second seeded hash, so re-running a task gives equal rows.
    """
    from marketlens.operators.similarity import euclidean_neighbors

    nbrs = euclidean_neighbors(minority.select("row_id", "x"), k, block_size)
    copies = minority.join(quotas.filter(F.col("q") > 0), "row_id").select(
        "row_id", "x", F.explode(F.sequence(F.lit(1), F.col("q"))).alias("j"))
    kk = nbrs.groupBy("row_id").agg(F.max("rank").alias("kk"))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("row_id"), F.col("j")), F.col("kk")) + 1
    u = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("row_id"), F.col("j")), F.lit(1_000_000)) / 1_000_000.0
    chosen = copies.join(kk, "row_id").withColumn("rank", pick.cast("int")).withColumn("u", u)
    nb = nbrs.join(minority.select(F.col("row_id").alias("neighbor_id"), F.col("x").alias("nx")), "neighbor_id")
    return chosen.join(nb, ["row_id", "rank"]).select(
        F.concat(F.lit("syn-"), F.col("row_id"), F.lit("-"), F.col("j")).alias("row_id"), F.lit(1).alias("label"),
        F.zip_with("x", "nx", lambda a, b: a + F.col("u") * (b - a)).alias("x"),
        F.lit(True).alias("synthetic"))


def smote(rows: DataFrame, ratio: float = 0.3, k: int = 5, seed: int = 42, cleaning: str | None = None,
          block_size: int = 2000) -> DataFrame:
    """Synthetic minority rows on segments to minority neighbours until minority/majority = ratio.

    ``rows`` holds ``row_id``, ``label`` (1 is the minority) and ``x``
    (array<double>). Neighbours are found with the tiled Euclidean k-nearest
    join, quotas are spread evenly over minority rows by a seeded index, and a
    synthetic row is ``x + u * (neighbour - x)`` with ``u`` from a seeded hash.
    ``cleaning`` may be ``enn`` (drop rows whose 3 nearest neighbours do not all
    share their class) or ``tomek`` (drop both ends of opposite-class mutual
    nearest neighbours). Further columns of ``rows`` are kept, null in synthetic rows.
    """
    from marketlens.operators.sampling import dense_index

    if cleaning not in (None, "enn", "tomek"):
        raise ValueError("cleaning must be None, 'enn' or 'tomek'")

    counts = {r["label"]: r["c"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    n_min, n_maj = counts.get(1, 0), counts.get(0, 0)
    need = max(0, math.floor(ratio * n_maj) - n_min)
    out = rows.withColumn("synthetic", F.lit(False))
    if need > 0 and n_min >= 2:
        minority = rows.filter(F.col("label") == 1)
        idx = dense_index(minority.select("row_id"), "row_id", seed)
        base, extra = divmod(need, n_min)
        quotas = idx.select("row_id", (F.lit(base) + F.when(F.col("idx") < extra, 1).otherwise(0)).alias("q"))
        out = out.unionByName(_interpolate(minority, quotas, k, seed, block_size), allowMissingColumns=True)
    if cleaning is not None:
        out = written(out, "oversampled")
        wrong = {"enn": ~F.col("keep"), "tomek": F.col("tomek")}[cleaning]
        out = out.join(neighbor_marks(out).filter(wrong).select("row_id"), "row_id", "left_anti")
    return out


def cleaned_training_set(readings: DataFrame, ratio: float = 0.3, seed: int = 42) -> DataFrame:
    """The training readings with synthetic failures, and marks for the rows that lie among the other class.

    Counters are scaled by the training median and interquartile range, and a
    missing one counts as the median. No row is removed: ``keep`` is false where not
    all of the 3 nearest rows share the row's class, and ``tomek`` is true for both
    ends of a link between the classes. Synthetic rows have no device and date.
    """
    scales = {r.attribute: r for r in train_scaling_stats(readings).collect()}
    train = temporal_split(readings).filter("split = 'train'")
    x = [F.coalesce((F.col(a) - F.lit(scales[a].median)) / F.lit(scales[a].scale or 1.0), F.lit(0.0)) for a in ATTRIBUTES]
    rows = train.select(F.concat_ws("|", "device", F.col("date").cast("string")).alias("row_id"), F.col("failure").cast("int").alias("label"),
                        F.array(*x).alias("x"), "device", "date")
    full = written(smote(written(rows, "training-rows"), ratio, seed=seed), "balanced-rows")
    return full.join(neighbor_marks(full), "row_id").select(
        "device", "date", F.col("label").alias("failure"), "synthetic", *[F.col("x")[i].alias(f"x{i + 1}") for i in range(len(ATTRIBUTES))],
        "keep", "tomek")


def adasyn(rows: DataFrame, ratio: float = 0.3, k: int = 5, seed: int = 42, block_size: int = 2000) -> DataFrame:
    """Adaptive synthetic oversampling: more synthetic rows where the minority is hardest to learn.

    Same input as ``smote``. Each minority row's difficulty ``r`` is the share
    of majority rows among its k nearest rows of either class (a query-block
    search, minority rows against all rows). The ``need`` new rows are shared
    out as ``round(need * r / sum(r))`` and placed between the row and its k
    nearest minority neighbours as in ``smote``. When no minority row has a
    majority neighbour, nothing is hard and no rows are added.
    """
    from marketlens.operators.similarity import euclidean_query_neighbors

    counts = {r["label"]: r["c"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    n_min, n_maj = counts.get(1, 0), counts.get(0, 0)
    need = max(0, math.ceil(ratio * n_maj) - n_min)
    out = rows.withColumn("synthetic", F.lit(False))
    if need == 0 or n_min < 2:
        return out
    minority = rows.filter(F.col("label") == 1)
    around = euclidean_query_neighbors(rows.select("row_id", "x"), minority.select("row_id"), k, block_size)
    labels = rows.select(F.col("row_id").alias("neighbor_id"), F.col("label").alias("nl"))
    hard = around.join(labels, "neighbor_id").groupBy("row_id").agg(
        F.avg((F.col("nl") != 1).cast("double")).alias("r"))
    total = hard.agg(F.sum("r").alias("rs"))
    # One-row total attached by a broadcast cross join.
    quotas = hard.crossJoin(F.broadcast(total)).filter(F.col("rs") > 0).select(
        "row_id", F.rint(F.lit(float(need)) * F.col("r") / F.col("rs")).cast("int").alias("q"))
    return out.unionByName(_interpolate(minority, quotas, k, seed, block_size))


# ---------------------------------------------------------------------------
# Importance
# ---------------------------------------------------------------------------

def tree_importance(model: BaggedTrees, features: list[str]) -> DataFrame:
    spark = SparkSession.getActiveSession()
    imp = model.feature_importances()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")


def permutation_importance(model: BaggedTrees, prepared: DataFrame, features: list[str], threshold: float,
                           repeats: int = 10, seed: int = 42, partitions: int = 8) -> DataFrame:
    """Mean and population std of the accuracy drop when one input is shuffled.

    Rows are spread randomly over partitions, at least ``partitions`` and more for many
    rows. Each input is shuffled within the Arrow batches of a partition, and the rows
    judged right are counted where they are; one grouped sum gives every drop.
    """
    partitions = max(partitions, math.ceil(prepared.count() / ROWS_PER_SHUFFLING_TASK))
    rows = prepared.select(LABEL, vector_to_array(FEATURES).alias("x")).repartition(
        partitions, F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
    acc = model.right_with_shuffled_inputs(rows, threshold, repeats, seed).groupBy("feature", "repeat").agg(
        (F.sum("right") / F.sum("rows")).alias("acc"))
    base = acc.filter("feature = -1").select(F.col("acc").alias("base"))
    drops = acc.filter("feature >= 0").crossJoin(base).withColumn("drop", F.col("base") - F.col("acc"))
    names = SparkSession.getActiveSession().createDataFrame(list(enumerate(features)), "feature int, name string")
    return (drops.groupBy("feature").agg(F.avg("drop").alias("perm_mean"), F.stddev_pop("drop").alias("perm_std"))
            .join(names, "feature").select(F.col("name").alias("feature"), "perm_mean", "perm_std"))


def load_classifier(path: str, kind: str):
    return {"logistic": LogisticRegressionModel, "random_forest": RandomForestClassificationModel,
            "gbt": GBTClassificationModel}[kind].load(path)


def bundle_path(base: str, name: str = "failure_model") -> str:
    return os.path.join(base, name)


def standard_scale(train: DataFrame, df: DataFrame, features: list[str]) -> DataFrame:
    """(x - mean) / population std fitted on ``train``; a zero std counts as 1."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    cols = []
    for c in features:
        s = row[f"s_{c}"] or 0.0
        cols.append(((F.col(c) - F.lit(row[f"m_{c}"] or 0.0)) / F.lit(s if s else 1.0)).alias(c))
    return df.select(*[c for c in df.columns if c not in features], *cols)


def variance_filter(df: DataFrame, features: list[str], threshold: float = 0.01, standardize: bool = True) -> list[str]:
    """Inputs whose population variance exceeds ``threshold``.

    With ``standardize`` the variance is taken after scaling to unit variance,
    which leaves only constant inputs below any threshold under 1.
    """
    row = df.agg(*[F.var_pop(c).alias(c) for c in features]).first()
    keep = []
    for c in features:
        v = row[c] or 0.0
        scaled = (1.0 if v > 0 else 0.0) if standardize else v
        if scaled > threshold:
            keep.append(c)
    return keep


def complete_rows(df: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every feature present, and a one-row count of the rows dropped."""
    cond = None
    for c in features:
        term = F.col(c).isNull()
        cond = term if cond is None else (cond | term)
    counts = df.agg(F.count_if(cond).alias("dropped"), F.count(F.lit(1)).alias("rows"))
    return df.dropna(subset=features), counts


def importance_filter(prepared: DataFrame, features: list[str], threshold: float = 0.001, top_k: int | None = None,
                      seed: int = 42) -> DataFrame:
    """Forest importances of the inputs (100 trees, depth 10) and whether each is kept."""
    train = class_weights(prepared.filter(F.col("split") == "train"))
    rf = RandomForestClassifier(labelCol=LABEL, featuresCol=FEATURES, weightCol="weight", numTrees=100, maxDepth=10,
                                seed=seed).fit(train)
    imp = rf.featureImportances.toArray()
    order = np.argsort(-imp, kind="stable")
    rank = {int(i): r + 1 for r, i in enumerate(order)}
    rows = [(f, float(imp[i]), rank[i], bool(rank[i] <= top_k) if top_k else bool(imp[i] >= threshold))
            for i, f in enumerate(features)]
    return prepared.sparkSession.createDataFrame(rows, "feature string, importance double, rank int, kept boolean")
