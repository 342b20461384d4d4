"""Risk scores: the current score per device and day, and scored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import table_path
from marketlens.sources import schemas
from marketlens.sources.telemetry import readings_from_dir

SCORE_COLUMNS = ["device", "date", "score", "model_version", "scored_at"]


def read_risk_scores(spark: SparkSession, path: str) -> DataFrame:
    return schemas.validate(spark.read.parquet(path), schemas.RISK_SCORES, "risk_scores")


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest ``scored_at`` row per (device, date); a null score is kept.

    ``max_by`` has a map-side partial step (a sort aggregate, since the kept
    value is a struct), so a key that was re-scored many times sends at most one
    row per map task into the shuffle and never materialises as a group.
    """
    latest = scores.groupBy("device", "date").agg(
        F.max_by(F.struct("score", "model_version", "scored_at"), F.col("scored_at")).alias("r"))
    return latest.select("device", "date", "r.score", "r.model_version", "r.scored_at")


def upsert_scores(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new score rows into a current-score table: the latest scored_at wins."""
    return current_scores(current.select(*SCORE_COLUMNS).unionByName(updates.select(*SCORE_COLUMNS)))


def scored_readings(readings: DataFrame, scores: DataFrame) -> DataFrame:
    """Readings with the current non-null score: (device, date, failure, score)."""
    cur = current_scores(scores).filter(F.col("score").isNotNull()).select("device", "date", "score")
    return readings.select("device", "date", "failure").join(cur, ["device", "date"], "inner")


def readings_with_alerts(readings: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """All readings with their current score and alert flag (false when unscored)."""
    cur = current_scores(scores).select("device", "date", "score")
    joined = readings.select("device", "date", "failure").join(cur, ["device", "date"], "left")
    return joined.withColumn("alert", F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False)))


def scored_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_readings(readings_from_dir(spark, data_dir),
                           read_risk_scores(spark, table_path(data_dir, "risk_scores")))


def scores_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_risk_scores(spark, table_path(data_dir, "risk_scores"))


def cohort_domains_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return schemas.validate(spark.read.parquet(table_path(data_dir, "cohort_domains")),
                            schemas.COHORT_DOMAINS, "cohort_domains")
