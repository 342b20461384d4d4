"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import pickle
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting), and no UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Only used when this process starts the JVM itself (local runs and tests).
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marketlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, pass the master of the cluster and a shuffle partition count
    sized for the data (for example two to three times the executor cores).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf.setdefault("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always respected. Only a local session without it (a test or a laptop run)
    gets a fresh local folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach (for example on HDFS "
                         "or object storage); a machine-local folder cannot hold checkpoints on a cluster")
    local = tempfile.mkdtemp(prefix="marketlens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one job's tables."""
    base = ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    return f"{base}/marketlens/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` as a table in the shared checkpoint folder.

    Later steps read files that every executor can reach, so a lost executor
    costs a re-read and not the whole lineage. Joins with such a table also read
    it through a plain shuffle, which adaptive execution can split where a key is hot.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` once to each executor; tasks get it by calling the result.

    A plain broadcast names the classes of its objects, which a worker would have
    to import. Here the classes of this library travel with the value, so workers
    need no installed copy.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
