"""Offer jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from marketlens.plans import offers as jobs
from marketlens.plans import offers_sql as sql
from tests.conftest import spark_vs_sql

CASES = [
    ("offer_buckets", sql.OFFER_BUCKETS_SQL, ["offer_id"]),
    ("success_rates", sql.SUCCESS_RATES_SQL, None),
    ("outcome_mix", sql.OUTCOME_MIX_SQL, None),
    ("hourly_performance", sql.HOURLY_PERFORMANCE_SQL, ["start_hour"]),
    ("weekday_performance", sql.WEEKDAY_PERFORMANCE_SQL, ["weekday"]),
    ("duration_performance", sql.DURATION_PERFORMANCE_SQL, ["duration_bucket"]),
    ("date_trends", sql.DATE_TRENDS_SQL, ["start_date"]),
    ("day_hour_conversion", sql.DAY_HOUR_CONVERSION_SQL, ["weekday", "start_hour"]),
    ("opportunity_score", sql.OPPORTUNITY_SCORE_SQL, ["start_hour"]),
    ("vertical_performance", sql.VERTICAL_PERFORMANCE_SQL, ["vertical"]),
    ("category_performance", sql.CATEGORY_PERFORMANCE_SQL, ["category"]),
    ("top_categories", sql.TOP_CATEGORIES_SQL, ["category"]),
    ("gmv_pareto", sql.GMV_PARETO_SQL, None),
    ("problem_categories", sql.PROBLEM_CATEGORIES_SQL, ["category"]),
    ("category_quadrants", sql.CATEGORY_QUADRANTS_SQL, ["category"]),
    ("ticket_by_vertical", sql.TICKET_BY_VERTICAL_SQL, ["vertical"]),
    ("ticket_performance", sql.TICKET_PERFORMANCE_SQL, ["ticket_bucket"]),
    ("shipping_performance", sql.SHIPPING_PERFORMANCE_SQL, ["free_shipping"]),
    ("shipping_gap_by_vertical", sql.SHIPPING_GAP_BY_VERTICAL_SQL, ["vertical"]),
    ("shipping_gap_by_category", sql.SHIPPING_GAP_BY_CATEGORY_SQL, ["category"]),
    ("low_ticket_subsidy", sql.LOW_TICKET_SUBSIDY_SQL, None),
    ("stock_performance", sql.STOCK_PERFORMANCE_SQL, ["stock_bucket"]),
    ("oversell_risk", sql.OVERSELL_RISK_SQL, ["scope", "category"]),
    ("stock_efficiency", sql.STOCK_EFFICIENCY_SQL, ["stock_bucket"]),
    ("origin_performance", sql.ORIGIN_PERFORMANCE_SQL, ["origin"]),
    ("zombies_by_category", sql.ZOMBIES_BY_CATEGORY_SQL, ["category"]),
    ("zombies_by_hour", sql.ZOMBIES_BY_HOUR_SQL, ["start_hour"]),
    ("lost_gmv", sql.LOST_GMV_SQL, ["category"]),
    ("velocity_stats", sql.VELOCITY_STATS_SQL, None),
    ("velocity_tails", sql.VELOCITY_TAILS_SQL, ["offer_id"]),
    ("slot_efficiency", sql.SLOT_EFFICIENCY_SQL, ["outcome"]),
    ("concurrent_offers", sql.CONCURRENT_OFFERS_SQL, ["start_date", "category"]),
    ("solo_vs_competition", sql.SOLO_VS_COMPETITION_SQL, ["arm"]),
    ("competition_bands", sql.COMPETITION_BANDS_SQL, ["band"]),
    ("competition_sensitivity", sql.COMPETITION_SENSITIVITY_SQL, ["category"]),
    ("competition_curve", sql.COMPETITION_CURVE_SQL, ["k"]),
    ("cohort_comparison", sql.COHORT_COMPARISON_SQL, ["group"]),
    ("keyword_cohort", sql.KEYWORD_COHORT_SQL, ["category"]),
    ("productivity", sql.PRODUCTIVITY_SQL, None),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_offer_job_matches_sql(spark, duck, data_dir, name, query, key):
    spark_vs_sql(getattr(jobs, name)(spark, data_dir), duck, query, key)


def test_offers_ingest_writes_clean_table(spark, duck, data_dir, tmp_path):
    df = jobs.offers_ingest(spark, data_dir, str(tmp_path / "out"))
    spark_vs_sql(df, duck, sql.OFFERS_INGEST_SQL, ["offer_id"])
    quarantine = spark.read.parquet(str(tmp_path / "out" / "offers_quarantine"))
    assert quarantine.filter("reason IS NULL").count() == 0


MORE = [
    ("zombie_summary", sql.ZOMBIE_SUMMARY_SQL, None),
    ("origin_distribution", sql.ORIGIN_DISTRIBUTION_SQL, ["origin"]),
    ("sellout_vs_gmv", sql.SELLOUT_VS_GMV_SQL, ["category"]),
    ("ticket_split", sql.TICKET_SPLIT_SQL, ["vertical"]),
    ("competition_trend", sql.COMPETITION_TREND_SQL, None),
    ("segment_extremes", sql.SEGMENT_EXTREMES_SQL, None),
    ("scarcity_effect", sql.SCARCITY_EFFECT_SQL, ["stock_bucket"]),
    ("time_to_sellout", sql.TIME_TO_SELLOUT_SQL, ["column_name"]),
    ("offer_target_correlation", sql.OFFER_TARGET_CORRELATION_SQL, ["feature"]),
    ("ticket_box_stats", sql.TICKET_BOX_STATS_SQL, ["vertical"]),
    ("shipping_effect_summary", sql.SHIPPING_EFFECT_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("name,query,key", MORE, ids=[c[0] for c in MORE])
def test_offer_summary_matches_sql(spark, duck, data_dir, name, query, key):
    spark_vs_sql(getattr(jobs, name)(spark, data_dir), duck, query, key)


def test_offers_csv_round_trip(spark, duck, data_dir):
    spark_vs_sql(jobs.read_offers(spark, data_dir), duck, "SELECT * FROM offers",
                 ["offer_id", "start_ts", "stock", "remaining", "amount", "quantity", "category"])


def test_approx_velocity_quantiles_are_within_rank_error(spark, duck, data_dir):
    got = jobs.velocity_quantiles_approx(spark, data_dir).toPandas()
    exact = duck.execute(sql.CLEAN_OFFERS_CTE + """
        SELECT category, list(gmv_per_hour ORDER BY gmv_per_hour) AS v FROM o
        WHERE has_sales AND duration_h > 0 AND gmv_per_hour IS NOT NULL AND category IS NOT NULL
        GROUP BY category""").df()
    values = {r.category: list(r.v) for r in exact.itertuples()}
    assert set(got["category"]) == set(values)
    for r in got.itertuples():
        v = values[r.category]
        assert r.n == len(v)
        slack = len(v) / 10000 + 1
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            below = sum(x < p for x in v)
            at_most = sum(x <= p for x in v)
            assert p in v
            assert below <= q * len(v) + slack and at_most >= q * len(v) - slack


def test_offer_report_sections_equal_their_queries(spark, data_dir):
    report = jobs.offer_report(spark, data_dir).cache()
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert len(sections) == 14
    for name, key in (("hourly_performance", "start_hour"), ("vertical_performance", "vertical"),
                      ("stock_performance", "stock_bucket")):
        want = getattr(jobs, name)(spark, data_dir).toPandas()
        got = {(r.key, r.metric): r.value for r in report.filter(report.section == name).collect()}
        for row in want.itertuples(index=False):
            for metric in ("n", "conv", "gmv"):
                value = getattr(row, metric)
                k = str(getattr(row, key))
                assert (k, metric) in got
                assert got[(k, metric)] == pytest.approx(float(value), rel=1e-9, nan_ok=True)
    report.unpersist()
