"""Small hand-worked cases: offers, title cleaning, one device's series, window evaluation, ranking metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import evaluation as ev
from marketlens.operators import features as feat
from marketlens.operators import labels as lab
from marketlens.operators import offers as ops
from marketlens.sources.offers import clean_offers
from marketlens.sources.schemas import OFFERS
from marketlens.sources.titles import clean_title


@pytest.fixture(scope="module")
def five_offers(spark):
    # Made-up offers for the test: categories X, X, X, Y, Z with known outcomes.
    t0 = dt.datetime(2026, 3, 2, 10, 0)

    def row(i, cat, hours, stock, remaining, qty, amount):
        return (i, t0.date(), t0, t0 + dt.timedelta(hours=hours), "lightning_deal", stock, remaining, amount, qty,
                None, "none", cat, "V", "D")

    rows = [row(1, "X", 6, 5, 5, None, None), row(2, "X", 8, 10, 6, 4.0, 40.0), row(3, "X", 2, 15, 0, 15.0, 300.0),
            row(4, "Y", 0, 5, -2, 7.0, 35.0), row(5, "Z", 4, 20, 20, None, None)]
    return clean_offers(spark.createDataFrame(rows, OFFERS))


def test_offer_fields_and_buckets(five_offers):
    got = {r.offer_id: r for r in five_offers.collect()}
    assert [got[i].sell_through for i in (1, 2, 3, 4, 5)] == [0, 0.4, 1, 1.4, 0]
    assert got[2].avg_ticket == 10 and got[3].avg_ticket == 20 and got[4].avg_ticket == 5 and got[1].avg_ticket is None
    assert got[4].gmv_per_hour is None
    b = {r.offer_id: r for r in ops.offer_buckets(five_offers).collect()}
    assert [b[i].stock_bucket for i in (1, 2, 3, 4, 5)] == ["1-5", "6-10", "11-15", "1-5", "16-20"]
    assert [b[i].duration_bucket for i in (1, 2, 3, 4, 5)] == ["4-6h", "6-8h", "0-2h", None, "2-4h"]


def test_rates_mix_lost_gmv_and_slots(five_offers):
    s = ops.success_rates(five_offers).first()
    assert (s.sold_pct, s.sold_out_pct, s.oversold_pct) == (60.0, 40.0, 20.0)
    m = ops.outcome_mix(five_offers).first()
    assert (m.partial, m.exact, m.oversold) == (1, 1, 1)
    cats = {r.category: r for r in ops.category_performance(five_offers).collect()}
    assert cats["Z"].gmv == 0.0 and sum(r.gmv for r in cats.values()) == 375.0
    lost = {r.category: r for r in ops.lost_gmv(five_offers).collect()}
    assert lost["X"].lost == 75.0 and lost["Z"].lost == 0.0
    assert lost[None].lost == 75.0 and lost[None].alt_lost == 250.0
    slots = {r.outcome: r for r in ops.slot_efficiency(five_offers).collect()}
    assert slots["zombie"].hours == 10.0 and slots["all"].hours == 20.0
    assert slots["all"].recoverable == 187.5


def test_title_cleaning_examples(spark):
    # Made-up titles for the test, including a null and a blank one.
    df = spark.createDataFrame([("Tênis Nike Air Max - Masculino!",), ("Niño 10,5 cm",), (None,), ("   ",)], "t string")
    got = [r.c for r in df.select(clean_title("t").alias("c")).collect()]
    assert got == ["tênis nike air max masculino", "ni o 10 5 cm", "", ""]
    again = df.select(clean_title(clean_title("t")).alias("c")).collect()
    assert [r.c for r in again] == got


@pytest.fixture(scope="module")
def one_device(spark):
    # Made-up readings for the test: one device over five days, then a second device.
    d0 = dt.date(2026, 1, 1)
    xs, fs = [2, 6, 4, 6, 1], [0, 0, 0, 1, 0]
    rows = [("A", d0 + dt.timedelta(days=i), fs[i], xs[i]) for i in range(5)]
    rows += [("B", d0 + dt.timedelta(days=i), 0, 1) for i in range(2)]
    return spark.createDataFrame(rows, "device string, date date, failure int, x bigint")


def test_device_series(one_device):
    w = feat.device_window()
    df = one_device.select(
        "device", "date",
        F.avg("x").over(feat.trailing(3)).alias("roll"), F.avg("x").over(feat.lagged(3)).alias("lagged"),
        (F.col("x") - 2 * F.lag("x", 1).over(w) + F.lag("x", 2).over(w)).alias("accel"),
        F.coalesce(F.sum("failure").over(feat.past()), F.lit(0)).alias("earlier"))
    a = df.filter("device = 'A'").orderBy("date").collect()
    assert [round(r.roll, 6) for r in a] == [2, 4, 4, round(16 / 3, 6), round(11 / 3, 6)]
    assert [r.lagged for r in a][0] is None and [round(r.lagged, 6) for r in a[1:]] == [2, 4, 4, round(16 / 3, 6)]
    assert [r.accel for r in a] == [None, None, -6, 4, -7]
    assert [r.earlier for r in a] == [0, 0, 0, 0, 1]
    b = df.filter("device = 'B'").orderBy("date").collect()
    assert b[0].earlier == 0
    pr = {r.date: r.x_pct_rank for r in feat.percentile_rank(one_device, "x").filter("device = 'A'").collect()}
    assert [round(pr[d], 6) for d in sorted(pr)] == [0.4, 0.9, 0.6, 0.9, 0.2]
    peak = feat.rows_since_peak(one_device, "x").filter("device = 'A'").orderBy("date").collect()
    assert [r.x_rows_since_peak for r in peak] == [0, 1, 1, 2, 1]
    lbl = lab.forward_failure_label(one_device, 2).filter("device = 'A'").orderBy("date").collect()
    assert [r.label for r in lbl] == [0, 0, 1, 1, 0]


def test_window_evaluation_case(spark):
    # Made-up alerts for the test: device A fails on day 40 with alerts on days 9, 10, 40, 41;
    # B fails on day 20 without alerts; C never fails and alerts on day 5.
    d0 = dt.date(2026, 1, 1)
    def day(n):
        return d0 + dt.timedelta(days=n)

    rows = []
    for n in range(1, 61):
        rows.append(("A", day(n), 1 if n == 40 else 0, 0.9 if n in (9, 10, 40, 41) else 0.1))
        rows.append(("B", day(n), 1 if n == 20 else 0, 0.1))
        rows.append(("C", day(n), 0, 0.9 if n == 5 else 0.1))
    df = spark.createDataFrame(rows, "device string, date date, failure int, score double")
    r = ev.failure_window_evaluation(df, 0.85, 30).first()
    assert (r.tp, r.fp, r.fn) == (1, 3, 1)
    assert r.precision == 0.25 and r.recall == 0.5 and abs(r.f1 - 1 / 3) < 1e-12
    assert r.cost == (1 + 3) * 1 + 1 * 5
    lead = {x.device: x for x in ev.alert_lead_time(df, 0.85, 30).collect()}
    assert lead["A"].first_alert == day(10) and lead["A"].lead_days == 30 and lead["A"].alerts == 2
    assert not lead["B"].detected


def test_ranking_metrics(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "failure int, score double")
    assert ev.roc_curve(df).first().auc == pytest.approx(0.75)
    assert ev.pr_curve(df).first().average_precision == pytest.approx(5 / 6)
    assert ev.score_calibration(df).first().brier == pytest.approx(0.158125)
