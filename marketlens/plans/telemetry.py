"""Device telemetry jobs: ingest, features, labels, profiles and alert evaluation.

Each job reads a data folder holding ``telemetry.parquet`` (and
``risk_scores.parquet`` for evaluation) and returns a lazy result built on the
merged device-day readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import confidence, drift, survival, visits
from marketlens.operators import evaluation as ev
from marketlens.operators import features as feat
from marketlens.operators import labels as lab
from marketlens.operators import profile as prof
from marketlens.session import table_path, work_dir
from marketlens.sources.offers import KEEP_BLANKS
from marketlens.sources.offers import read_raw_offers
from marketlens.sources.schemas import ATTRIBUTES
from marketlens.sources.scores import (
    current_scores, readings_with_alerts, scored_from_dir, scores_from_dir,
)
from marketlens.sources.telemetry import ingest_telemetry, read_raw_telemetry, readings_from_dir


def telemetry_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge re-sent and late readings and write the device-day table partitioned by date."""
    out = out_dir or work_dir(spark, "telemetry_ingest")
    return ingest_telemetry(spark, read_raw_telemetry(spark, table_path(data_dir, "telemetry")), out)


def risk_scores_current(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current score per device and day (latest scored_at wins) and return it."""
    out = out_dir or work_dir(spark, "risk_scores_current")
    current_scores(scores_from_dir(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/risk_scores")
    return spark.read.parquet(f"{out}/risk_scores").select("device", "date", "score", "model_version", "scored_at")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_from_dir(spark, data_dir)


def device_lag_features(spark: SparkSession, data_dir: str, attribute: str = "attribute7", w: int = 7) -> DataFrame:
    return feat.device_lag_features(_readings(spark, data_dir), attribute, w)


def device_rolling_features(spark: SparkSession, data_dir: str, w: int = 7) -> DataFrame:
    return feat.device_rolling_features(_readings(spark, data_dir), w)


def device_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.device_history_features(_readings(spark, data_dir))


def alert_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.alert_rule_flags(_readings(spark, data_dir))


def failure_features_final(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.failure_features_final(_readings(spark, data_dir))


def forward_failure_label(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return lab.forward_failure_label(_readings(spark, data_dir), n).select(
        "device", "date", "failure", "label", "rows_to_failure")


def device_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.device_timeline(_readings(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return lab.label_summary(_readings(spark, data_dir), n)


def pre_failure_profile(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return lab.pre_failure_profile(_readings(spark, data_dir), n)


def pre_failure_contrast(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return lab.pre_failure_contrast(_readings(spark, data_dir), n)


def temporal_split(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    return lab.temporal_split(_readings(spark, data_dir), ratio).select("device", "date", "split")


def train_scaling_stats(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    return lab.train_scaling_stats(_readings(spark, data_dir), ratio)


def device_failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.device_failure_ranking(_readings(spark, data_dir))


def history_before_failure(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return lab.history_before_failure(_readings(spark, data_dir), n)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the telemetry and offer tables as stored."""
    tel = spark.read.parquet(table_path(data_dir, "telemetry"))
    off = spark.read.parquet(table_path(data_dir, "offers"))
    return prof.null_profile(tel, "telemetry").unionByName(prof.null_profile(off, "offers"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric columns of the telemetry and offer tables as stored."""
    tel = read_raw_telemetry(spark, table_path(data_dir, "telemetry"))
    off = read_raw_offers(spark, table_path(data_dir, "offers"))
    return prof.describe_columns(tel, "telemetry").unionByName(prof.describe_columns(off, "offers"))


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.duplicate_columns(spark.read.parquet(table_path(data_dir, "telemetry")))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(_readings(spark, data_dir), ["failure"] + ATTRIBUTES)


def value_histogram(spark: SparkSession, data_dir: str, column: str = "attribute1", bins: int = 30) -> DataFrame:
    return prof.value_histogram(_readings(spark, data_dir), column, bins, by="failure")


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_means(_readings(spark, data_dir), "failure", ATTRIBUTES)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.dataset_overview(_readings(spark, data_dir))


# --- evaluation of risk scores --------------------------------------------

def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(scored_from_dir(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str, metric: str = "cost") -> DataFrame:
    return ev.best_threshold(ev.threshold_sweep(scored_from_dir(spark, data_dir)), metric)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(scored_from_dir(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(scored_from_dir(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return ev.score_calibration(scored_from_dir(spark, data_dir), bins)


def daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_scores(scored_from_dir(spark, data_dir))


def daily_alert_status(spark: SparkSession, data_dir: str, h: float = 0.85) -> DataFrame:
    return ev.daily_alert_status(scored_from_dir(spark, data_dir), h)


def cumulative_cost(spark: SparkSession, data_dir: str, h: float = 0.85) -> DataFrame:
    return ev.cumulative_cost(scored_from_dir(spark, data_dir), h)


def _readings_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_with_alerts(_readings(spark, data_dir), scores_from_dir(spark, data_dir), 0.0)


def failure_window_evaluation(spark: SparkSession, data_dir: str, h: float = 0.85, n: int = 30) -> DataFrame:
    return ev.failure_window_evaluation(_readings_scores(spark, data_dir), h, n)


def window_threshold_sweep(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return ev.window_threshold_sweep(_readings_scores(spark, data_dir), None, n)


def alert_lead_time(spark: SparkSession, data_dir: str, h: float = 0.85, n: int = 30) -> DataFrame:
    return ev.alert_lead_time(_readings_scores(spark, data_dir), h, n)


def cost_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.cost_scenarios(_readings(spark, data_dir))


def features_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.features_base(_readings(spark, data_dir))


def pre_failure_evolution(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Mean and spread of each counter by days before a failure, over the last week."""
    return lab.pre_failure_profile(_readings(spark, data_dir), n)


def first_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.first_failure_trend(_readings(spark, data_dir))


def warning_coverage(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return lab.warning_summary(_readings(spark, data_dir), n)


def split_by_date(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    return lab.split_by_date(_readings(spark, data_dir), ratio).select("device", "date", "split")


def stratified_split(spark: SparkSession, data_dir: str, share: float = 0.15) -> DataFrame:
    return lab.stratified_split(_readings(spark, data_dir), "failure", ["device", "date"], share).select(
        "device", "date", "failure", "split")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure class counts and shares in the train and test periods."""
    return prof.class_balance(lab.temporal_split(_readings(spark, data_dir)), "failure", by="split")


def density_curve(spark: SparkSession, data_dir: str, column: str = "attribute4") -> DataFrame:
    return prof.density_curve(_readings(spark, data_dir), column, by="failure")


def classification_report(spark: SparkSession, data_dir: str, h: float = 0.85) -> DataFrame:
    scored = scored_from_dir(spark, data_dir).withColumn("alert", F.col("score") >= F.lit(h))
    return ev.classification_report(scored)


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_from_dir(spark, data_dir)
    split = lab.temporal_split(_readings(spark, data_dir)).select("device", "date", "split")
    return ev.class_separation(scored.join(split, ["device", "date"]), by="split")


def generalization_gap(spark: SparkSession, data_dir: str, h: float = 0.85) -> DataFrame:
    scored = scored_from_dir(spark, data_dir)
    split = lab.temporal_split(_readings(spark, data_dir)).select("device", "date", "split")
    return ev.generalization_gap(scored.join(split, ["device", "date"]), h)


def cost_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.cost_by_threshold(scored_from_dir(spark, data_dir))


def features_v5(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.features_v5(_readings(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.calendar_features(_readings(spark, data_dir).select("device", "date")).select(
        "device", "date", "day_of_week", "day_of_month", "week", "is_weekend", "dow_sin", "dow_cos")


def confusion_cost(spark: SparkSession, data_dir: str, h: float = 0.85) -> DataFrame:
    scored = scored_from_dir(spark, data_dir).withColumn("alert", F.col("score") >= F.lit(h))
    return ev.confusion_cost(scored)


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the readings through CSV in a fresh folder, read back with the typed CSV reader."""
    from marketlens.sources.telemetry import read_raw_telemetry_csv
    out = work_dir(spark, "read_telemetry")
    read_raw_telemetry(spark, table_path(data_dir, "telemetry")).write.option("header", True).options(**KEEP_BLANKS).csv(out)
    return read_raw_telemetry_csv(spark, out)


def maintenance_visits(spark: SparkSession, data_dir: str, threshold: float = 0.85, n: int = 30) -> DataFrame:
    """Work list of maintenance visits from daily alerts, with the failure that followed, if any."""
    return visits.maintenance_visits(_readings(spark, data_dir), scored_from_dir(spark, data_dir), threshold, n)


def counter_drift(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Weekly distance of each counter from the training period, over the distinct raw readings."""
    rows = read_raw_telemetry(spark, table_path(data_dir, "telemetry")).distinct()
    return drift.counter_drift(rows, lab.split_date(_readings(spark, data_dir), ratio))


def causal_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.causal_device_features(_readings(spark, data_dir))


def device_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long devices of each hardware family run before they fail."""
    return survival.device_survival(_readings(spark, data_dir))


def savings_confidence(spark: SparkSession, data_dir: str, h: float = 0.85, n: int = 30) -> DataFrame:
    """How certain savings, recall and precision of the alerts are, given that few devices fail."""
    return confidence.savings_confidence(_readings_scores(spark, data_dir), h, n)
