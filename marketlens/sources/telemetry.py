"""Telemetry ingest: one reading per device and day, re-sent readings merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import table_path
from marketlens.sources import schemas
from marketlens.sources.offers import KEEP_BLANKS
from marketlens.sources.schemas import ATTRIBUTES

READING_COLUMNS = ["device", "date", "prefix", "failure"] + ATTRIBUTES


def read_raw_telemetry(spark: SparkSession, path: str) -> DataFrame:
    return schemas.validate(spark.read.parquet(path), schemas.TELEMETRY, "telemetry")


def read_raw_telemetry_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TELEMETRY).option("header", True).options(**KEEP_BLANKS).csv(path)


def merge_readings(raw: DataFrame) -> DataFrame:
    """Collapse readings to one row per (device, date).

    Re-sent readings are mostly exact copies; a few carry a corrected counter.
    One whole reading is kept per key: the largest by (failure, attribute1, ...,
    attribute9), so the choice is deterministic and a retried task gives the
    same row. ``max`` of a struct runs as a sort aggregate with a map-side
    partial step: however many copies one key has, each map task sends at most
    one row per key into the shuffle, and no group is ever materialised.
    Windows that follow shuffle again by device alone; that second shuffle
    carries merged rows only, at most one per device and day.
    """
    fields = ["failure"] + ATTRIBUTES
    row = F.struct(*[F.col(c) for c in fields])
    merged = raw.groupBy("device", "date").agg(F.max(row).alias("r"))
    return merged.select(
        "device", "date", F.substring("device", 1, 3).alias("prefix"),
        *[F.col(f"r.{c}").alias(c) for c in fields],
    ).select(*READING_COLUMNS)


def readings_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged device-day readings from ``telemetry.parquet`` in a data folder."""
    return merge_readings(read_raw_telemetry(spark, table_path(data_dir, "telemetry")))


def ingest_telemetry(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the device-day table partitioned by date and return it as read back."""
    # Rebalanced on the partition column, as for offers: few files per date, none oversized.
    (merge_readings(raw).hint("rebalance", "date")
        .write.mode("errorifexists").partitionBy("date").parquet(f"{out_dir}/telemetry"))
    return spark.read.parquet(f"{out_dir}/telemetry").select(*READING_COLUMNS)
