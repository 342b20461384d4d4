"""Failure-model jobs: train, save, reload, score and analyse models on device telemetry.

Every job builds the final-preset features from ``telemetry.parquet``, splits
readings by time (train, a validation slice at the end of the training period,
test) and checkpoints the prepared rows once into the shared checkpoint folder,
so the many fits and scoring passes that follow reuse them instead of repeating
the feature windows, and a lost executor does not recompute the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import backtest, cross_validation, ml
from marketlens.operators.features import final_feature_columns
from marketlens.session import work_dir
from marketlens.sources.telemetry import readings_from_dir

KEEP = ["device", "date", ml.LABEL, "split"]


def _frame(spark: SparkSession, data_dir: str, label: str = "failure") -> DataFrame:
    return ml.training_frame(readings_from_dir(spark, data_dir), label).checkpoint(eager=True)


def _prepared(spark: SparkSession, data_dir: str, label: str = "failure"):
    frame = _frame(spark, data_dir, label)
    features = final_feature_columns(frame.drop(ml.LABEL))
    pre = ml.Preprocessor.fit(frame.filter(F.col("split") == "train"), features)
    return pre, pre.transform(frame, KEEP).checkpoint(eager=True), features


def failure_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           n_estimators: int = 93, label: str = "failure") -> DataFrame:
    """Split by date, build features, balance classes, fit the ensemble, pick a threshold, save the bundle.

    Returns one row: where the bundle is, its threshold and its test metrics.
    """
    frame = _frame(spark, data_dir, label)
    model, _ = ml.fit_failure_model(frame, n_estimators=n_estimators)
    path = ml.bundle_path(out_dir or work_dir(spark, "failure_model"))
    model.save(path)
    m = model.metrics
    return spark.createDataFrame(
        [(path, len(model.pre.features), sum(model.model.weights), model.threshold, int(m["tp"]), int(m["fp"]),
          int(m["fn"]), int(m["tn"]), m["precision"], m["recall"], m["f1"], m.get("auc"), m["cost"], m["savings"])],
        "bundle string, features int, trees int, threshold double, tp long, fp long, fn long, tn long, "
        "precision double, recall double, f1 double, auc double, cost double, savings double")


def failure_alert_scoring(spark: SparkSession, data_dir: str, bundle: str | None = None) -> DataFrame:
    """Score every device-day with a saved bundle and flag alerts at its threshold.

    Without a bundle path, one is trained and saved first.
    """
    if bundle is None:
        bundle = failure_model_training(spark, data_dir).first().bundle
    model = ml.FailureModel.load(spark, bundle)
    frame = ml.training_frame(readings_from_dir(spark, data_dir))
    return model.score(frame, ["device", "date"])


def failure_model_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save a model with its preprocessing, feature order, threshold and metrics; reload it and
    check that it gives the same scores."""
    frame = _frame(spark, data_dir)
    model, test = ml.fit_failure_model(frame)
    path = ml.bundle_path(out_dir or work_dir(spark, "failure_model_bundle"))
    model.save(path)
    again = ml.FailureModel.load(spark, path)
    before = model.score(frame.filter("split = 'test'"), ["device", "date"]).select(
        "device", "date", F.col("score").alias("s1"))
    after = again.score(frame.filter("split = 'test'"), ["device", "date"]).select(
        "device", "date", F.col("score").alias("s2"))
    diff = before.join(after, ["device", "date"], "full").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("s1") - F.col("s2"))).alias("max_abs_diff"),
        F.count_if(F.col("s1").isNull() | F.col("s2").isNull()).alias("unmatched"))
    return diff.select(F.lit(path).alias("bundle"), F.lit(len(again.pre.features)).alias("features"),
                       F.lit(again.threshold).alias("threshold"), "rows", "max_abs_diff", "unmatched",
                       ((F.coalesce(F.col("max_abs_diff"), F.lit(0.0)) == 0) & (F.col("unmatched") == 0))
                       .alias("equal_scores"))


def train_failure_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic, forest and boosted classifiers on class-weighted data, with test metrics each."""
    _, prepared, _ = _prepared(spark, data_dir)
    _, metrics = ml.compare_classifiers(prepared)
    return metrics


def tune_failure_model(spark: SparkSession, data_dir: str, trials: int = 50, seed: int = 42) -> DataFrame:
    """Random search of boosting settings for the lowest validation alert cost; one row per trial."""
    _, prepared, _ = _prepared(spark, data_dir)
    return ml.random_search(prepared, trials, seed)


def balanced_bagging_model(spark: SparkSession, data_dir: str, n_estimators: int = 93) -> DataFrame:
    """Bagged trees over 1:1 undersampled bootstraps, averaging probabilities; test metrics."""
    frame = _frame(spark, data_dir)
    model, _ = ml.fit_failure_model(frame, n_estimators=n_estimators)
    m = model.metrics
    return spark.createDataFrame(
        [(sum(model.model.weights), sum(model.model.weights), model.threshold, int(m["tp"]), int(m["fp"]),
          int(m["fn"]), int(m["tn"]), m["precision"], m["recall"], m["f1"], m.get("auc"), m["cost"], m["savings"])],
        "members int, trees int, threshold double, tp long, fp long, fn long, tn long, precision double, "
        "recall double, f1 double, auc double, cost double, savings double")


def smote_oversample(spark: SparkSession, data_dir: str, ratio: float = 0.3, cleaning: str | None = None) -> DataFrame:
    """Training rows after adding synthetic failures between minority neighbours (scaled inputs)."""
    _, prepared, _ = _prepared(spark, data_dir)
    train = prepared.filter("split = 'train'").select(
        F.concat_ws("|", "device", F.col("date").cast("string")).alias("row_id"),
        F.col(ml.LABEL).alias("label"), ml.vector_to_array(ml.FEATURES).alias("x"))
    return ml.smote(train, ratio=ratio, cleaning=cleaning)


def cleaned_training_set(spark: SparkSession, data_dir: str, ratio: float = 0.3) -> DataFrame:
    """Training readings balanced with synthetic failures, with marks for the rows that lie among the other class."""
    return ml.cleaned_training_set(readings_from_dir(spark, data_dir), ratio)


def adasyn_oversample(spark: SparkSession, data_dir: str, ratio: float = 0.3) -> DataFrame:
    """Training rows after adaptive oversampling: failures surrounded by healthy readings get more synthetic rows."""
    _, prepared, _ = _prepared(spark, data_dir)
    train = prepared.filter("split = 'train'").select(
        F.concat_ws("|", "device", F.col("date").cast("string")).alias("row_id"),
        F.col(ml.LABEL).alias("label"), ml.vector_to_array(ml.FEATURES).alias("x"))
    return ml.adasyn(train, ratio=ratio)


def feature_importance(spark: SparkSession, data_dir: str, repeats: int = 10) -> DataFrame:
    """Inputs ranked by tree importance averaged over members, beside the permutation accuracy drop."""
    frame = _frame(spark, data_dir)
    model, _ = ml.fit_failure_model(frame)
    prepared = model.pre.transform(frame.filter("split = 'valid'"), KEEP)
    tree = ml.tree_importance(model.model, model.pre.features)
    perm = ml.permutation_importance(model.model, prepared, model.pre.features, model.threshold, repeats)
    return tree.join(perm, "feature", "left").orderBy(F.desc("importance"), "feature")


def learning_curve(spark: SparkSession, data_dir: str, n_estimators: int = 93) -> DataFrame:
    """Train and validation AUC at ten nested training sizes, over five folds of devices, with the gap graded."""
    return cross_validation.learning_curve(ml.training_frame(readings_from_dir(spark, data_dir)), n_trees=n_estimators)


def out_of_fold_scores(spark: SparkSession, data_dir: str, folds: int = 5, n_estimators: int = 93) -> DataFrame:
    """Score every reading with a failure model that never saw its device, to judge the model on new devices."""
    return cross_validation.out_of_fold_scores(readings_from_dir(spark, data_dir), folds, n_estimators)


def model_leaderboard(spark: SparkSession, data_dir: str, trials: int = 50) -> DataFrame:
    """Failure models side by side on savings, AUC, precision, recall and F1, before and after tuning."""
    pre, prepared, _ = _prepared(spark, data_dir)
    _, baseline = ml.compare_classifiers(prepared)
    trials_df = ml.random_search(prepared, trials)
    best = trials_df.orderBy("valid_cost", "trial").first()
    from pyspark.ml.classification import GBTClassifier
    train = ml.class_weights(prepared.filter(F.col("split").isin("train", "valid")))
    tuned = GBTClassifier(labelCol=ml.LABEL, featuresCol=ml.FEATURES, weightCol="weight", seed=42,
                          maxIter=int(best.rounds_used), maxDepth=int(best.max_depth), stepSize=float(best.step_size),
                          subsamplingRate=float(best.subsample),
                          featureSubsetStrategy=f"{best.feature_fraction:.2f}").fit(train)
    test = ml.positive_probability(tuned, prepared.filter("split = 'test'"), "score")
    tuned_row = ml.evaluate(test, float(best.threshold), "gbt_tuned")
    for name, train_ensemble in (("balanced_bagging", ml.train_balanced_bagging), ("easy_ensemble", ml.easy_ensemble)):
        ensemble = train_ensemble(prepared.filter("split = 'train'"))
        threshold = ml.choose_threshold(ensemble.score(prepared.filter("split = 'valid'")))
        baseline = baseline.unionByName(ml.evaluate(ensemble.score(prepared.filter("split = 'test'")), threshold, name))
    rows = baseline.withColumn("stage", F.lit("baseline")).unionByName(tuned_row.withColumn("stage", F.lit("tuned")))
    return rows.select("model", "stage", "threshold", "savings", "auc", "precision", "recall", "f1", "cost") \
        .orderBy(F.desc("savings"), "model")


def easy_ensemble_model(spark: SparkSession, data_dir: str, subsets: int = 24, rounds: int = 52) -> DataFrame:
    """Boosted stumps over balanced subsets, probabilities averaged; test metrics."""
    _, prepared, _ = _prepared(spark, data_dir)
    model = ml.easy_ensemble(prepared.filter("split = 'train'"), subsets, rounds)
    threshold = ml.choose_threshold(model.score(prepared.filter("split = 'valid'")))
    test = model.score(prepared.filter("split = 'test'"))
    return ml.evaluate(test, threshold, "easy_ensemble")


def importance_filter(spark: SparkSession, data_dir: str, threshold: float = 0.001) -> DataFrame:
    _, prepared, features = _prepared(spark, data_dir)
    return ml.importance_filter(prepared, features, threshold)


def variance_filter(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Model inputs and whether each survives the near-constant filter (scaled and unscaled)."""
    frame = _frame(spark, data_dir)
    features = final_feature_columns(frame.drop(ml.LABEL))
    train = frame.filter("split = 'train'")
    kept_scaled = set(ml.variance_filter(train, features, threshold, True))
    kept_raw = set(ml.variance_filter(train, features, threshold, False))
    return spark.createDataFrame([(f, f in kept_scaled, f in kept_raw) for f in features],
                                 "feature string, kept_standardized boolean, kept_raw boolean")


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counters, standard scaling fitted on train, then logistic, forest and boosting; best by F1 first."""
    from marketlens.sources.schemas import ATTRIBUTES
    frame = _frame(spark, data_dir).select("device", "date", ml.LABEL, "split", *ATTRIBUTES)
    complete, _ = ml.complete_rows(frame, ATTRIBUTES)
    scaled = ml.standard_scale(complete.filter("split = 'train'"), complete, ATTRIBUTES)
    prepared = ml.VectorAssembler(inputCols=ATTRIBUTES, outputCol=ml.FEATURES).transform(scaled) \
        .select(*KEEP, ml.FEATURES).checkpoint(eager=True)
    _, metrics = ml.compare_classifiers(prepared)
    return metrics.orderBy(F.desc("f1"), "model")


def failure_pipeline_v5(spark: SparkSession, data_dir: str, subsets: int = 24, rounds: int = 52,
                        threshold: float = 0.87) -> DataFrame:
    """The v5 pipeline: the selected v5 features, time split, robust scaling fitted on train, boosted-stump
    ensemble over balanced subsets, alerts at a fixed threshold; test confusion, cost and report."""
    from marketlens.operators.features import features_v5, select_v5_features, spread_by_device
    from marketlens.operators.labels import temporal_split
    readings = readings_from_dir(spark, data_dir)
    feats = features_v5(spread_by_device(readings)).withColumnRenamed("failure", ml.LABEL)
    frame = temporal_split(feats, source=readings).checkpoint(eager=True)
    features = select_v5_features([c for c in frame.columns if c not in ("device", "date", ml.LABEL, "split")])
    pre = ml.Preprocessor.fit(frame.filter("split = 'train'"), features)
    prepared = pre.transform(frame, KEEP).checkpoint(eager=True)
    test = ml.easy_ensemble(prepared.filter("split = 'train'"), subsets, rounds).score(prepared.filter("split = 'test'"))
    return ml.evaluate(test, threshold, "easy_ensemble_v5")


def walk_forward_backtest(spark: SparkSession, data_dir: str, n_estimators: int = 93, threshold: float = 0.85) -> DataFrame:
    """Replay the failure model month by month: train on the past, alert during the month, total the cost of its alerts."""
    return backtest.walk_forward_backtest(readings_from_dir(spark, data_dir), n_estimators, threshold)


def feature_group_ablation(spark: SparkSession, data_dir: str, n_estimators: int = 93) -> DataFrame:
    """What each group of inputs adds to the failure model in savings, recall and precision."""
    return backtest.feature_group_ablation(ml.training_frame(readings_from_dir(spark, data_dir)), n_estimators)
