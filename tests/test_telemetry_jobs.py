"""Telemetry and evaluation jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.operators.profile import density_curve
from marketlens.plans import telemetry as jobs
from marketlens.plans import telemetry_sql as sql
from tests.conftest import spark_vs_sql

DEVICE_DAY = ["device", "date"]

CASES = [
    ("device_lag_features", sql.DEVICE_LAG_FEATURES_SQL, DEVICE_DAY),
    ("device_rolling_features", sql.DEVICE_ROLLING_FEATURES_SQL, DEVICE_DAY),
    ("device_history_features", sql.DEVICE_HISTORY_FEATURES_SQL, DEVICE_DAY),
    ("alert_rule_flags", sql.ALERT_RULE_FLAGS_SQL, DEVICE_DAY),
    ("forward_failure_label", sql.FORWARD_FAILURE_LABEL_SQL, DEVICE_DAY),
    ("device_timeline", sql.DEVICE_TIMELINE_SQL, ["device"]),
    ("label_summary", sql.LABEL_SUMMARY_SQL, ["target"]),
    ("pre_failure_profile", sql.PRE_FAILURE_PROFILE_SQL, ["attribute", "days_to_failure"]),
    ("pre_failure_contrast", sql.PRE_FAILURE_CONTRAST_SQL, ["attribute"]),
    ("temporal_split", sql.TEMPORAL_SPLIT_SQL, DEVICE_DAY),
    ("train_scaling_stats", sql.TRAIN_SCALING_STATS_SQL, ["attribute"]),
    ("device_failure_ranking", sql.DEVICE_FAILURE_RANKING_SQL, ["device"]),
    ("history_before_failure", sql.HISTORY_BEFORE_FAILURE_SQL, None),
    ("null_profile", sql.NULL_PROFILE_SQL, ["table_name", "column_name"]),
    ("describe_columns", sql.DESCRIBE_COLUMNS_SQL, ["table_name", "column_name"]),
    ("duplicate_columns", sql.DUPLICATE_COLUMNS_SQL, ["column_a", "column_b"]),
    ("correlation_matrix", sql.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    ("value_histogram", sql.VALUE_HISTOGRAM_SQL, ["failure", "bin"]),
    ("class_means", sql.CLASS_MEANS_SQL, ["attribute"]),
    ("threshold_sweep", sql.THRESHOLD_SWEEP_SQL, ["threshold"]),
    ("best_threshold", sql.BEST_THRESHOLD_SQL, None),
    ("roc_curve", sql.ROC_CURVE_SQL, ["threshold"]),
    ("pr_curve", sql.PR_CURVE_SQL, ["threshold"]),
    ("score_calibration", sql.SCORE_CALIBRATION_SQL, ["bin"]),
    ("daily_scores", sql.DAILY_SCORES_SQL, ["date"]),
    ("daily_alert_status", sql.DAILY_ALERT_STATUS_SQL, ["date"]),
    ("cumulative_cost", sql.CUMULATIVE_COST_SQL, ["date"]),
    ("failure_window_evaluation", sql.FAILURE_WINDOW_EVALUATION_SQL, None),
    ("window_threshold_sweep", sql.WINDOW_THRESHOLD_SWEEP_SQL, ["threshold"]),
    ("alert_lead_time", sql.ALERT_LEAD_TIME_SQL, ["device", "failure_date"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_telemetry_job_matches_sql(spark, duck, data_dir, name, query, key):
    spark_vs_sql(getattr(jobs, name)(spark, data_dir), duck, query, key, rel=1e-6)


def test_telemetry_ingest_writes_device_day_table(spark, duck, data_dir, tmp_path):
    df = jobs.telemetry_ingest(spark, data_dir, str(tmp_path / "out"))
    spark_vs_sql(df, duck, sql.TELEMETRY_INGEST_SQL, DEVICE_DAY)


def test_risk_scores_current_keeps_latest(spark, duck, data_dir, tmp_path):
    df = jobs.risk_scores_current(spark, data_dir, str(tmp_path / "out"))
    spark_vs_sql(df, duck, sql.RISK_SCORES_CURRENT_SQL, DEVICE_DAY)


MORE = [
    ("split_by_date", sql.SPLIT_BY_DATE_SQL, DEVICE_DAY),
    ("class_balance", sql.CLASS_BALANCE_SQL, ["split", "failure"]),
    ("pre_failure_evolution", sql.PRE_FAILURE_EVOLUTION_SQL, ["attribute", "days_to_failure"]),
    ("first_failure_trend", sql.FIRST_FAILURE_TREND_SQL, ["attribute", "offset"]),
    ("warning_coverage", sql.WARNING_COVERAGE_SQL, ["at_least"]),
    ("classification_report", sql.CLASSIFICATION_REPORT_SQL, ["class"]),
    ("cost_by_threshold", sql.COST_BY_THRESHOLD_SQL, ["date", "threshold"]),
    ("dataset_overview", sql.DATASET_OVERVIEW_SQL, None),
    ("cost_scenarios", sql.COST_SCENARIOS_SQL, None),
    ("calendar_features", sql.CALENDAR_FEATURES_SQL, DEVICE_DAY),
    ("confusion_cost", sql.CONFUSION_COST_SQL, None),
    ("class_separation", sql.CLASS_SEPARATION_SQL, ["split", "failure"]),
    ("generalization_gap", sql.GENERALIZATION_GAP_SQL, ["metric"]),
    ("density_curve", sql.DENSITY_CURVE_SQL, ["failure", "point"]),
]


@pytest.mark.parametrize("name,query,key", MORE, ids=[c[0] for c in MORE])
def test_more_telemetry_jobs_match_sql(spark, duck, data_dir, name, query, key):
    spark_vs_sql(getattr(jobs, name)(spark, data_dir), duck, query, key, rel=1e-6)


def test_telemetry_csv_round_trip(spark, duck, data_dir):
    spark_vs_sql(jobs.read_telemetry(spark, data_dir), duck, "SELECT * FROM telemetry",
                 ["date", "device", "failure", "attribute1", "attribute2", "attribute3", "attribute5"])


def test_v5_and_base_presets_have_no_missing_values_where_promised(spark, data_dir):
    from pyspark.sql import functions as F
    v5 = jobs.features_v5(spark, data_dir)
    nulls = v5.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in v5.columns if c not in ("device", "date")]).first()
    assert all(v == 0 for v in nulls)
    base = jobs.features_base(spark, data_dir)
    assert len(base.columns) - 12 >= 138


def test_stratified_split_keeps_every_row_and_each_class_share(spark):
    from marketlens.operators.labels import stratified_split
    # Made-up readings for the test: 40 healthy, 10 failing and one with no label.
    rows = [(f"d{i}", i % 7, 0) for i in range(40)] + [(f"f{i}", i, 1) for i in range(10)] + [("x", 0, None)]
    df = spark.createDataFrame(rows, "device string, day int, failure int")
    out = stratified_split(df, "failure", ["device", "day"], 0.2, seed=7)
    assert out.count() == df.count()
    assert out.select("device", "day").distinct().count() == df.count()
    held = {r.failure: r.c for r in out.filter("split = 'holdout'").groupBy("failure").count()
            .withColumnRenamed("count", "c").collect()}
    assert held[0] == 8 and held[1] == 2 and held.get(None, 0) == 0
    again = stratified_split(df, "failure", ["device", "day"], 0.2, seed=7)
    assert sorted(out.collect()) == sorted(again.collect())


def test_density_of_one_large_group_is_spread_over_tasks(spark):
    # Made-up values for the test: one group, and a size at which Spark no longer broadcasts by itself.
    df = spark.range(0, 400, 1, 4).selectExpr("0 AS failure", "id % 50 AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        curve = density_curve(df, "v", by="failure")
        plan = curve._jdf.queryExecution().executedPlan().toString()
        rows = curve.orderBy("point").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    values = np.arange(400) % 50
    h = values.std(ddof=1) * 400 ** -0.2
    want = np.exp(-0.5 * ((rows[80].x - values) / h) ** 2).sum() / (400 * h * np.sqrt(2 * np.pi))
    assert len(rows) == 200 and np.isclose(rows[80].density, want)


def test_v5_features_are_joined_with_nothing(spark, data_dir):
    # Each join would read, clean and shuffle the readings once more.
    assert "Join" not in jobs.features_v5(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
