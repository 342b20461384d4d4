"""Keep the device-day telemetry table current from a stream of reading files.

Readings arrive as files in a folder, in any order, late or re-sent. The stream
reads them with Structured Streaming and, per micro-batch, reduces the batch to
one reading per (device, date) with the same whole-row rule as batch ingest
(``marketlens.sources.telemetry.merge_readings``). Each batch's rows are written
under ``changes/batch_id=<id>``, replacing that folder if the batch is replayed,
so a restart after a failure neither loses nor repeats a reading; the
checkpoint makes the next start resume after the last committed batch.

The table is read by merging all change folders with the same rule, which is
associative and idempotent, so the result does not depend on batch order. A
compaction rewrites the merged rows as a snapshot partitioned by date and
records which batches it covers, so readers merge only the snapshot and newer
changes.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources import schemas
from marketlens.sources.telemetry import READING_COLUMNS, merge_readings


def _changes(table_dir: str) -> str:
    return f"{table_dir}/changes"


def start_merge(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start merging reading files from ``source_dir`` into the table at ``table_dir``.

    With ``available_now`` the stream processes every file present, in batches
    of ``max_files_per_trigger`` files, and stops; otherwise it keeps running.
    """
    stream = (spark.readStream.schema(schemas.TELEMETRY)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = merge_readings(schemas.validate(batch, schemas.TELEMETRY, "telemetry"))
        merged.write.mode("overwrite").parquet(f"{_changes(table_dir)}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshot_meta(spark: SparkSession, table_dir: str) -> dict | None:
    try:
        return json.loads(spark.read.text(f"{table_dir}/snapshot_meta").first()[0])
    except Exception:
        return None


def current_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The device-day table: the snapshot (if any) merged with newer change batches."""
    meta = _snapshot_meta(spark, table_dir)
    parts = []
    try:
        changes = spark.read.parquet(_changes(table_dir))
        if meta is not None:
            changes = changes.filter(F.col("batch_id") > meta["last_batch"])
        parts.append(changes.drop("batch_id"))
    except AnalysisException as error:  # only a folder that no batch has written yet may be missing
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    if meta is not None:
        parts.append(spark.read.parquet(meta["path"]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in
                                                   schemas.TELEMETRY.fields)).transform(merge_readings)
    union = parts[0].select(*READING_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*READING_COLUMNS))
    return merge_readings(union.drop("prefix"))


def compact(spark: SparkSession, table_dir: str) -> str:
    """Write the merged table as a new snapshot partitioned by date and point readers at it."""
    changes = spark.read.parquet(_changes(table_dir))
    last = changes.agg(F.max("batch_id")).first()[0]
    merged = current_readings(spark, table_dir)
    path = f"{table_dir}/snapshots/upto={last}-{uuid.uuid4().hex}"
    merged.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)
    spark.createDataFrame([(json.dumps({"path": path, "last_batch": int(last)}),)], "v string") \
        .coalesce(1).write.mode("overwrite").text(f"{table_dir}/snapshot_meta")
    return path
