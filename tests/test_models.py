"""Invariants of resampling, neighbour search and the model bundle."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import ml
from marketlens.operators.evaluation import judge_models
from marketlens.plans import models as jobs


def _rows(spark, n_major=200, n_minor=12, seed=1):
    # Made-up points for the test: a majority cloud and a shifted minority cloud.
    rng = np.random.default_rng(seed)
    data = [(f"a{i}", 0, rng.normal(0, 1, 3).tolist()) for i in range(n_major)]
    data += [(f"b{i}", 1, (rng.normal(0, 1, 3) + 4).tolist()) for i in range(n_minor)]
    return spark.createDataFrame(data, "row_id string, label int, x array<double>")


def test_smote_reaches_ratio_and_stays_between_parents(spark):
    df = _rows(spark)
    out = ml.smote(df, ratio=0.3, k=5)
    counts = {r.label: r.c for r in out.groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts[1] == int(np.ceil(0.3 * 200))
    minority = np.array([r.x for r in df.filter("label = 1").collect()])
    lo, hi = minority.min(axis=0) - 1e-9, minority.max(axis=0) + 1e-9
    for r in out.filter("synthetic").collect():
        assert np.all(np.array(r.x) >= lo) and np.all(np.array(r.x) <= hi)


@pytest.mark.parametrize("cleaning", ["enn", "tomek"])
def test_cleaning_removes_the_marked_rows_only(spark, cleaning):
    df = _rows(spark).withColumn("x", F.when(F.col("label") == 1, F.transform("x", lambda v: v - 3)).otherwise(F.col("x")))
    plain = ml.smote(df, ratio=0.3, k=5)
    cleaned = ml.smote(df, ratio=0.3, k=5, cleaning=cleaning)
    rows = {r.row_id: (r.label, np.array(r.x)) for r in plain.collect()}
    near = {a: sorted((b for b in rows if b != a), key=lambda b: np.sum((rows[a][1] - rows[b][1]) ** 2))[:3] for a in rows}
    other = lambda a, b: rows[a][0] != rows[b][0]
    gone = {a for a in rows if (any(other(a, b) for b in near[a]) if cleaning == "enn" else near[near[a][0]][0] == a and other(a, near[a][0]))}
    assert gone and {r.row_id for r in cleaned.collect()} == set(rows) - gone


def test_bundle_reload_gives_equal_scores(spark, data_dir):
    row = jobs.failure_model_bundle(spark, data_dir).first()
    assert row.equal_scores and row.features == 70 and row.rows > 0


def test_every_member_has_a_draw_of_its_own_however_small(spark):
    # Made-up readings for the test: the two devices with the smallest first input failed.
    rows = [(f"d{i}", dt.date(2024, 1, 1), int(i < 2), [float(i), float(i % 3)]) for i in range(40)]
    train = spark.createDataFrame(rows, "device string, date date, label int, x array<double>").select(
        "device", "date", "label", ml.array_to_vector("x").alias("features"))
    for model, least in ((ml.train_balanced_bagging(train, 60), 30), (ml.easy_ensemble(train, 60, 20, 0.3), 30)):
        assert least <= sum(model.weights) <= 60  # draws without a failure have no member
        thresholds = {float(tree["threshold"][0]) for tree in model.models[0]}
        assert len(thresholds) > 5
        scores = {r.device: r.score for r in model.score(train).collect()}
        assert len(scores) == 40 and scores["d0"] > 0.5 > scores["d39"]
        assert np.isclose(model.feature_importances().sum(), 1.0)


def test_models_are_judged_together_as_each_alone(spark):
    # Made-up scores for the test: two models of different skill, and one that scored nothing.
    rng = np.random.default_rng(5)
    failed = rng.random(400) < 0.1
    rows = [(model, "d", dt.date(2024, 1, 1), int(f), float(s)) for model, skill in (("good", 0.5), ("poor", 0.1))
            for f, s in zip(failed, np.round(0.5 * rng.random(400) + skill * failed, 3))]
    scored = spark.createDataFrame(rows, "model string, device string, date date, label int, score double")
    judged = {r.model: r.asDict() for r in judge_models(scored.withColumnRenamed("label", "failure"), dict.fromkeys(["good", "poor", "none"])).collect()}
    assert len(judged) == 3 and judged["good"]["cost"] < judged["poor"]["cost"]
    for model, found in judged.items():
        own = scored.filter(F.col("model") == model).drop("model")
        alone = ml.evaluate(own, ml.choose_threshold(own), model).first().asDict()
        assert list(found) == list(alone) and found == pytest.approx(alone)
    fixed = judge_models(scored.withColumnRenamed("label", "failure"), {"good": 0.5}).collect()
    assert [(r.model, r.threshold) for r in fixed] == [("good", 0.5)] and fixed[0].tp + fixed[0].fn == failed.sum()


def test_class_weights_are_counted_once(spark):
    rows = spark.createDataFrame([(0,), (0,), (0,), (1,), (None,)], "label int")  # made up for the test
    weighted = ml.class_weights(rows)
    assert sorted((r.label, r.weight) for r in weighted.collect()) == [(0, 4 / 6)] * 3 + [(1, 2.0)]
    # A fit reads the rows many times; none of these passes may count the classes again.
    assert "Aggregate" not in weighted._jdf.queryExecution().optimizedPlan().toString()


def test_the_deep_forest_does_not_walk_its_trees_again_in_every_pass(spark):
    assert ml.baseline_classifiers()["random_forest"].getCacheNodeIds()


def test_preprocessor_scales_with_zero_iqr_as_one(spark):
    # Made-up values for the test: a sparse counter with zero interquartile range.
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (9.0,)], "a double")
    pre = ml.Preprocessor.fit(df, ["a"])
    assert pre.scales["a"] == 1.0 and pre.medians["a"] == 0.0
    vals = sorted(r.a for r in df.select(*pre.columns()).collect())
    assert vals[-1] == 9.0


def test_adasyn_puts_synthetic_rows_only_where_the_minority_is_hard(spark):
    # Made-up points for the test: majority on a line, one minority pair inside it
    # and one minority cluster far away that no majority row is near.
    data = [(f"a{i:02d}", 0, [float(i), 0.0]) for i in range(40)]
    data += [("h1", 1, [10.5, 0.2]), ("h2", 1, [11.5, 0.2])]
    data += [(f"e{i}", 1, [500.0 + 0.1 * i, 0.0]) for i in range(6)]
    df = spark.createDataFrame(data, "row_id string, label int, x array<double>")
    out = ml.adasyn(df, ratio=0.5, k=5)
    synth = out.filter("synthetic").collect()
    need = 20 - 8
    assert abs(len(synth) - need) <= 1
    assert all(r.row_id.startswith(("syn-h1-", "syn-h2-")) for r in synth)
    easy = {r.row_id for r in df.filter("row_id LIKE 'e%'").collect()}
    assert not any(r.row_id.split("-")[1] in easy for r in synth)
    pts = np.array([x for _, lab, x in data if lab == 1])
    lo, hi = pts.min(axis=0) - 1e-9, pts.max(axis=0) + 1e-9
    assert all(np.all(np.array(r.x) >= lo) and np.all(np.array(r.x) <= hi) for r in synth)
    assert out.filter("NOT synthetic").count() == df.count()


def test_adasyn_adds_nothing_when_no_minority_row_has_a_majority_neighbour(spark):
    # Made-up points for the test: two clusters far apart.
    data = [(f"a{i}", 0, [float(i) * 0.01, 0.0]) for i in range(30)]
    data += [(f"b{i}", 1, [900.0 + i * 0.01, 0.0]) for i in range(6)]
    df = spark.createDataFrame(data, "row_id string, label int, x array<double>")
    out = ml.adasyn(df, ratio=0.5, k=5)
    assert out.count() == df.count()


def test_preprocessor_fits_exact_quartiles_without_infinities(spark):
    # Made-up values for the test: an infinite and a missing reading among ordinary ones.
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v, 5.0) for v in vals], "a double, b double")
    pre = ml.Preprocessor.fit(df, ["a", "b"])
    finite = np.array([1.0, 2.0, 3.0, 4.0, 100.0])
    assert pre.medians["a"] == pytest.approx(float(np.quantile(finite, 0.5)))
    assert pre.scales["a"] == pytest.approx(float(np.quantile(finite, 0.75) - np.quantile(finite, 0.25)))
    assert pre.medians["b"] == 5.0 and pre.scales["b"] == 1.0
    approx = ml.Preprocessor.fit(df, ["a", "b"], approx=True)
    assert np.isfinite(approx.medians["a"])


def test_training_frame_cuts_whole_days_into_train_valid_and_test(spark):
    # Made-up readings for the test: two devices over ten days, one of which fails on day 9.
    first = dt.date(2026, 1, 1)
    data = [(first + dt.timedelta(days=i), d, int(d == "W1K2" and i == 8), *[i] * 9) for i in range(10) for d in ("W1K1", "W1K2")]
    readings = spark.createDataFrame(data, "date date, device string, failure int, "
                                     + ", ".join(f"attribute{k} long" for k in range(1, 10)))
    daily = {(r.device, (r.date - first).days): (r.split, r.label) for r in ml.training_frame(readings).collect()}
    ahead = {(r.device, (r.date - first).days): r.label for r in ml.training_frame(readings, "forward", n=3).collect()}
    assert len(daily) == len(ahead) == 20
    for (device, day), (split, label) in daily.items():
        # 16 of 20 readings come before day 8; 12 of these 16 (0.8 of them, cut at a whole day) before day 6.
        assert split == ("test" if day >= 8 else "valid" if day >= 6 else "train")
        assert label == int(device == "W1K2" and day == 8)
        assert ahead[device, day] == int(device == "W1K2" and 6 <= day <= 8)
