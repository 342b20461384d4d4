"""Jobs that learn from the past only, and the neighbour index, against brute force and their laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import backtest, forecast
from marketlens.operators.features import failure_features_final, final_feature_columns, final_feature_groups, select_v5_features
from marketlens.sources.offers import offers_from_dir
from marketlens.sources.telemetry import readings_from_dir
from tests.conftest import sf_dir



def test_backtest_of_a_month_knows_nothing_later(spark):
    readings = readings_from_dir(spark, sf_dir("0.01"))
    early = readings.filter("date < '2026-06-01'")
    full, part = ({r.month: r for r in backtest.walk_forward_backtest(one, n_trees=15).collect()} for one in (readings, early))
    assert sorted(part) == [dt.date(2026, m, 1) for m in range(2, 6)] and len(full) == 9
    for month, row in part.items():
        assert row == full[month]
    for row in full.values():
        assert row.tp + row.fn == row.failures and row.cost == 0.5 * (row.tp + row.fp) + row.fn


def test_grouped_auc_counts_won_pairs(spark):
    # Made-up scores for the test; a tie counts half.
    rows = [(1, 1, 0.9), (1, 0, 0.9), (1, 0, 0.1), (2, 0, 0.5), (3, 1, None), (3, 0, None)]
    found = {r.month: r.auc for r in backtest.grouped_auc(spark.createDataFrame(rows, "month int, failure int, score double"), "month").collect()}
    assert found == {1: 0.75, 2: None, 3: None}


def test_feature_groups_hold_every_input_once(spark):
    features = final_feature_columns(failure_features_final(readings_from_dir(spark, sf_dir("0.001"))))
    groups = final_feature_groups(features)
    assert sorted(c for own in groups.values() for c in own) == sorted(features) and len(features) == 70
    assert groups["raw_counters"] == [f"attribute{i}" for i in range(1, 10)] and len(groups["rolling_mean"]) == 12
    assert select_v5_features(["attribute7", "attribute7_spike_3", "spike7_product", "attribute7_band_out"]) == [
        "attribute7", "spike7_product", "attribute7_band_out"]


def test_ablation_compares_each_group_with_the_full_model(spark):
    # Made-up inputs for the test: only the spike tells failures apart.
    rows = [(f"d{i}", dt.date(2024, 1, 1), int(i % 10 == 0), ("train", "valid", "test")[i % 3], float(i % 10 == 0), float(i % 7)) for i in range(600)]
    frame = spark.createDataFrame(rows, "device string, date date, label int, split string, attribute7_spike_7d double, day_of_week double")
    full, *others = backtest.feature_group_ablation(frame, n_trees=9).collect()
    assert (full.feature_group, full.features, full.recall, full.precision) == (None, 2, 1.0, 1.0)
    gains = {r.feature_group: r.savings_gain for r in others}
    assert gains["spikes"] > 0 == gains["calendar"]


def test_rates_come_from_earlier_days_only(spark):
    # Made-up offers for the test: (day, category, sold, known).
    rows = [(1, "a", True, True), (1, "a", False, True), (2, "a", True, True), (2, None, True, True), (3, "a", False, True), (4, "a", True, False),
            (5, "a", True, False), (5, "new", True, False)]
    offers = spark.createDataFrame([(i, dt.date(2026, 1, d), c, s, k) for i, (d, c, s, k) in enumerate(rows)],
                                   "offer_id int, start_date date, category string, has_sales boolean, known boolean")
    found = {r.offer_id: (r.overall_rate, r.category_rate) for r in forecast.earlier_rates(offers, ["category"], prior=2).collect()}
    overall = {1: 0.5, 2: 2 / 4, 3: 4 / 6, 4: 4 / 7, 5: 4 / 7}
    own = {1: (0, 0), 2: (1, 2), 3: (2, 3), 4: (2, 4), 5: (2, 4)}
    for i, (day, category, *_) in enumerate(rows):
        sold, seen = own[day] if category == "a" else (0, 0)
        assert found[i] == pytest.approx((overall[day], (sold + 2 * overall[day]) / (seen + 2)))


def test_forecast_ignores_the_sales_of_predicted_offers(spark):
    offers = offers_from_dir(spark, sf_dir("0.01"))
    rows = forecast.sale_forecast(offers).toPandas().set_index("offer_id").sort_index()
    cut = rows.start_date.min()
    unsold = offers.withColumn("has_sales", F.col("has_sales") & (F.col("start_date") < F.lit(cut)))
    again = forecast.sale_forecast(unsold).toPandas().set_index("offer_id").sort_index()
    assert not again.has_sales.any() and np.allclose(rows.p_sale, again.p_sale)
    assert rows.p_sale.between(0, 1).all()
    ranks, sold = rows.p_sale.rank(), rows.has_sales.sum()
    auc = (ranks[rows.has_sales].sum() - sold * (sold + 1) / 2) / (sold * (len(rows) - sold))
    assert auc > 0.6 and abs(rows.p_sale.mean() - rows.has_sales.mean()) < 0.05
    assert forecast.sale_forecast(offers.limit(0)).collect() == []
