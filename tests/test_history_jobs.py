"""Overlaps, visits, drift, causal features and item groups against plain computations over the same tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.offers import TICKET_LABELS
from marketlens.operators.overlap import overlapping_offers
from marketlens.operators.visits import maintenance_visits
from marketlens.plans import offers, offers_sql, similarity, telemetry
from marketlens.session import table_path
from marketlens.sources.telemetry import readings_from_dir
from tests.conftest import spark_vs_sql


def test_overlapping_offers_match_a_join_of_all_pairs(spark, data_dir, duck):
    spark_vs_sql(offers.overlapping_offers(spark, data_dir), duck, offers_sql.OVERLAPPING_OFFERS_SQL, ["offer_id"])


def test_offers_that_touch_or_last_no_time(spark):
    # Made-up offers for the test; numbers are minutes after noon.
    spans = {1: (0, 10), 2: (10, 20), 3: (5, 5), 4: (5, 5), 5: (10, 10), 6: (0, 10)}
    noon = dt.datetime(2026, 1, 1, 12)
    rows = [(i, "c", noon + dt.timedelta(minutes=a), noon + dt.timedelta(minutes=b), 1) for i, (a, b) in spans.items()]
    df = spark.createDataFrame(rows, "offer_id long, category string, start_ts timestamp_ntz, finish_ts timestamp_ntz, quantity int")
    assert {r.offer_id: r.rivals for r in overlapping_offers(df).collect()} == {1: 3, 2: 0, 3: 2, 4: 2, 5: 0, 6: 3}


def test_ticket_curve_is_the_least_squares_parabola(spark, data_dir):
    points = offers.ticket_performance(spark, data_dir).toPandas()
    points["x"] = points.ticket_bucket.map(TICKET_LABELS.index)
    for r in offers.ticket_trend_curve(spark, data_dir).collect():
        own = points[["x", r.measure]].dropna().astype(float)
        assert r.points == len(own)
        if len(own) >= 3:
            assert [r.a, r.b, r.c] == pytest.approx(np.polyfit(own.x, own[r.measure], 2).tolist(), abs=1e-9)


def test_visits_start_anew_after_their_window(spark):
    # Made-up alerts for the test, by day of the year; day 31 still belongs to the visit of day 1, day 40 to that of day 32.
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n - 1)
    scored = spark.createDataFrame([("d", day(n), s) for n, s in [(1, .9), (20, .95), (31, .86), (32, .9), (40, .99), (50, .1)]],
                                   "device string, date date, score double")
    readings = spark.createDataFrame([("d", day(n), int(n in (31, 62, 63))) for n in range(1, 70)],
                                     "device string, date date, failure int")
    got = sorted(tuple(r) for r in maintenance_visits(readings, scored).collect())
    assert got == [("d", day(1), 3, day(31), .95, day(31)), ("d", day(32), 2, day(40), .99, day(62))]


def test_drift_is_the_largest_gap_between_distributions(spark, data_dir):
    rows = pd.read_parquet(table_path(data_dir, "telemetry")).drop_duplicates()
    rows["date"] = pd.to_datetime(rows["date"])
    split = telemetry.temporal_split(spark, data_dir).toPandas()
    cut = pd.to_datetime(split[split.split == "test"].date).min()
    train, later = rows[rows.date < cut], rows[rows.date >= cut]
    got = {(r.attribute, pd.Timestamp(r.week)): r for r in telemetry.counter_drift(spark, data_dir).collect()}
    monday = later.date - pd.to_timedelta(later.date.dt.weekday, unit="D")
    assert len(got) == 9 * monday.nunique()
    for (attribute, week), r in got.items():
        old, new = (np.sort(part[attribute].dropna()) for part in (train, later[monday == week]))
        assert r.n == len(new)
        if len(new) and len(old):
            at = np.union1d(old, new)
            gaps = np.searchsorted(old, at, "right") / len(old) - np.searchsorted(new, at, "right") / len(new)
            assert r.drift == pytest.approx(np.abs(gaps).max(), abs=1e-12)


def test_causal_features_match_expanding_statistics(spark, data_dir):
    readings = readings_from_dir(spark, data_dir)
    readings = readings.select("device", "date", "attribute2", "attribute7").toPandas().sort_values(["device", "date"])
    got = telemetry.causal_device_features(spark, data_dir).toPandas().sort_values(["device", "date"])
    assert len(got) == len(readings)
    for n in (2, 7):
        values = readings.groupby("device")[f"attribute{n}"]
        rank = values.expanding().rank(pct=True).to_numpy()
        z = (readings[f"attribute{n}"].to_numpy() - values.expanding().mean().to_numpy()) / (
            values.expanding().std().fillna(0).to_numpy() + 0.000001)
        assert np.allclose(got[f"rank{n}"], rank)
        assert np.allclose(got[f"z{n}"], z, rtol=1e-5, atol=1e-5)


def test_item_groups_join_every_link(spark, data_dir):
    pairs = [(r.id_a, r.id_b) for r in similarity.similar_title_pairs(spark, data_dir).collect()]
    rows = {r.item_id: r for r in similarity.duplicate_item_groups(spark, data_dir).collect()}
    group = {i: i for p in pairs for i in p}
    while any(group[a] != group[b] for a, b in pairs):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    assert {i: r.group_id for i, r in rows.items()} == group
    for i, r in rows.items():
        assert r.links == sum(i in p for p in pairs) and r.group_size == sum(g == r.group_id for g in group.values())
