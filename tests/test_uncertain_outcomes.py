"""Survival, stock plans, resampled certainty, sale drivers and models for unseen devices, against plain computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import confidence, cross_validation, drivers, survival
from marketlens.operators.offers import duration_bucket, stock_bucket
from marketlens.plans import models, offers, telemetry
from marketlens.sources.offers import offers_from_dir
from marketlens.sources.telemetry import readings_from_dir
from tests.conftest import sf_dir


def survived(cases, at):
    """Share that outlasts ``at`` by the product over the ends up to it, from (value, ended) pairs."""
    share = 1.0
    for v in sorted({v for v, ended in cases if ended and v <= at}):
        share *= 1 - sum(ended and w == v for w, ended in cases) / sum(w >= v for w, _ in cases)
    return share


def test_device_survival_counts_running_devices_fairly(spark, data_dir):
    lives = {}
    for r in sorted(readings_from_dir(spark, data_dir).collect(), key=lambda r: r.date):
        first, _, failed = lives.get(r.device, (r.date, None, None))
        lives[r.device] = first, r.date, failed or (r.date if r.failure == 1 else None)
    families = {}
    for device, (first, last, failed) in lives.items():
        families.setdefault(device[:3], []).append((((failed or last) - first).days, failed is not None))
    found = telemetry.device_survival(spark, data_dir).collect()
    assert {(r.prefix, r.age) for r in found} == {(p, a) for p, own in families.items() for a in {0} | {v for v, e in own if e}}
    for r in found:
        own = families[r.prefix]
        assert r.at_risk == sum(v >= r.age for v, _ in own) and r.failures == sum(e and v == r.age for v, e in own)
        assert math.isclose(r.survival, survived(own, r.age), abs_tol=1e-12) and (r.std_error is None) == (r.survival == 0)


def test_survival_error_and_its_end(spark):
    # Made-up devices for the test: one fails on its first day, one after two days, and the last after four.
    day = lambda n: dt.date(2024, 1, 1 + n)
    rows = [("abc1", day(0), 1), ("abc2", day(0), 0), ("abc2", day(2), 1), ("abc2", day(9), 1), ("abc3", day(0), 0), ("abc3", day(3), 0),
            ("abc4", day(1), 0), ("abc4", day(5), 1)]
    found = survival.device_survival(spark.createDataFrame(rows, "device string, date date, failure int")).orderBy("age").collect()
    assert [(r.age, r.at_risk, r.failures) for r in found] == [(0, 4, 1), (2, 3, 1), (4, 1, 1)]
    assert np.allclose([r.survival for r in found], [0.75, 0.5, 0])
    assert np.allclose([r.std_error for r in found[:2]], [0.75 * math.sqrt(1 / 12), 0.5 * math.sqrt(1 / 12 + 1 / 6)]) and found[2].std_error is None


@pytest.mark.parametrize("level", [0.5, 0.9])
def test_stock_plan_equals_a_plain_product(spark, data_dir, level):
    groups = {}
    for r in offers_from_dir(spark, data_dir).filter("stock > 0").collect():
        groups.setdefault(r.category, []).append((max(r.units, 0), r.remaining > 0))
    found = {r.category: r for r in offers.stock_plan(spark, data_dir, level).collect()}
    assert set(found) == set(groups)
    for category, own in groups.items():
        r = found[category]
        best = next((v for v in sorted({v for v, e in own if e}) if survived(own, v) <= 1 - level + 1e-9), None)
        assert (r.offers, r.sold_out, r.recommended_stock) == (len(own), sum(not e for _, e in own), best)
        assert (r.covered is None) if best is None else math.isclose(r.covered, 1 - survived(own, best), abs_tol=1e-12)


def test_certainty_of_the_alerts(spark, data_dir):
    found = {r.measure: r for r in telemetry.savings_confidence(spark, data_dir).collect()}
    whole = telemetry.failure_window_evaluation(spark, data_dir).first()
    assert math.isclose(found["recall"].value, whole.recall) and math.isclose(found["precision"].value, whole.precision)
    assert all(r.low <= r.value <= r.high for r in found.values()) and len(found) == 3
    assert {r.measure: r for r in telemetry.savings_confidence(spark, data_dir).collect()} == found


def test_certainty_follows_the_binomial_law(spark):
    # Made-up devices for the test: 50 fail once, and 30 of them alerted. A single device leaves no doubt.
    rows = [(f"d{i}", dt.date(2024, 1, 1), 1, 0.9 if i < 30 else None) for i in range(50)]
    scored = spark.createDataFrame(rows, "device string, date date, failure int, score double")
    recall = next(r for r in confidence.savings_confidence(scored).collect() if r.measure == "recall")
    assert recall.value == 0.6 and recall.low in (0.46, 0.48) and recall.high in (0.72, 0.74)
    assert all(r.low == r.value == r.high for r in confidence.savings_confidence(scored.limit(1)).collect())
    assert confidence.savings_confidence(scored.limit(0)).collect() == []


def test_sale_drivers_equal_newtons_method(spark, data_dir):
    table = offers_from_dir(spark, data_dir)
    rows = table.select(*[{"stock_bucket": stock_bucket()[0], "duration_bucket": duration_bucket()[0]}.get(f, F.col(f)).cast("string").alias(f)
                          for f in drivers.FACTORS], F.col("has_sales").cast("int").alias("y")).toPandas().astype(object)
    names = sorted({(f, None if v is None or v != v else v) for f in drivers.FACTORS for v in rows[f]}, key=str)
    place = {name: i + 1 for i, name in enumerate(names)}
    x, y = np.zeros((len(rows), len(names) + 1)), rows["y"].to_numpy(float)
    x[:, 0] = 1
    for f in drivers.FACTORS:
        x[np.arange(len(rows)), [place[f, None if v is None or v != v else v] for v in rows[f]]] = 1
    w, penalty = np.zeros(x.shape[1]), np.r_[0, np.ones(len(names))]
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    found = {(r.factor, r.level): r for r in offers.sale_drivers(spark, data_dir).collect()}
    assert set(found) == set(names)
    for name, i in place.items():
        own = x[:, i] == 1
        assert found[name].offers == own.sum() and math.isclose(found[name].conv, y[own].mean())
        assert math.isclose(found[name].odds_ratio, math.exp(w[i]), rel_tol=1e-9), name
    assert {r.odds_ratio for r in drivers.sale_drivers(table.filter("has_sales")).collect()} == {1.0}
    assert drivers.sale_drivers(table.limit(0)).collect() == []


def test_folds_hold_whole_devices_and_spread_failures(spark):
    readings = readings_from_dir(spark, sf_dir("0.01"))
    folds = cross_validation.device_folds(readings, 4)
    assert folds.count() == readings.select("device").distinct().count() == folds.select("device").distinct().count()
    fails = readings.groupBy("device").agg(F.max("failure").alias("fails"))
    for kind in (0, 1):
        sizes = [r["count"] for r in folds.join(fails, "device").filter(F.col("fails") == kind).groupBy("fold").count().collect()]
        assert max(sizes) - (min(sizes) if len(sizes) == 4 else 0) <= 1
    assert sorted(cross_validation.device_folds(readings, 4).collect()) == sorted(folds.collect())


def test_unseen_devices_are_scored_and_the_curve_grows(spark):
    readings = readings_from_dir(spark, sf_dir("0.01"))
    scores = models.out_of_fold_scores(spark, sf_dir("0.01"), folds=3, n_estimators=9)
    assert scores.count() == readings.count() and scores.filter("score is null or score < 0 or score > 1").count() == 0
    healthy = cross_validation.out_of_fold_scores(readings.withColumn("failure", F.lit(0)), 3, 5)
    assert [r.score for r in healthy.select("score").distinct().collect()] == [0.0]
    curve = models.learning_curve(spark, sf_dir("0.01"), n_estimators=5).orderBy("share").collect()
    assert [round(r.share, 9) for r in curve] == [i / 10 for i in range(1, 11)]
    assert all(a.train_rows < b.train_rows for a, b in zip(curve, curve[1:])) and all(r.judged_folds <= 5 for r in curve)
