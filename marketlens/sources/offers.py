"""Offer ingest: typed read, de-duplication, quarantine and derived sales fields.

The marketplace export re-sends some offers as exact copies and carries a few
rows that cannot be analysed (no start or end time, an end before the start, or
negative stock). Ingest keeps one row per ``offer_id`` among valid rows, routes
invalid rows to a quarantine table with a reason, and adds the derived fields
every offer analysis uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import hours_between, is_true, safe_div
from marketlens.session import table_path
from marketlens.sources import schemas

# Columns of the clean offer table, in order.
OFFER_COLUMNS = [
    "offer_id", "start_date", "start_ts", "stock", "remaining", "amount", "quantity",
    "origin", "shipping", "category", "vertical", "domain_id", "duration_h",
    "start_hour", "weekday", "units", "sell_through", "has_sales", "is_sold_out",
    "has_oversell", "avg_ticket", "gmv_per_hour", "free_shipping",
]


def read_raw_offers(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw offer export (Parquet) and check its schema."""
    return schemas.validate(spark.read.parquet(path), schemas.OFFERS, "offers")


# Leading and trailing blanks are data (a shipping code with a trailing blank is
# not free shipping), so CSV readers and writers must keep them.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_raw_offers_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Read the raw offer export from CSV with the declared schema.

    ``null_tokens`` lists the texts read as NULL. The text ``NA`` is a valid
    origin code in some exports, so it is not a null token unless asked for.
    """
    reader = (spark.read.schema(schemas.OFFERS).option("header", True).option("escape", '"')
              .options(**KEEP_BLANKS))
    df = reader.csv(path)
    for token in null_tokens:
        if token:
            df = df.select(*[F.when(F.col(c) == token, None).otherwise(F.col(c)).alias(c)
                             if t == "string" else F.col(c) for c, t in df.dtypes])
    return df


def invalid_reason() -> F.Column:
    """Why a raw offer row cannot be analysed, or NULL when it is valid."""
    return (F.when(F.col("start_ts").isNull(), F.lit("missing_start_ts"))
            .when(F.col("finish_ts").isNull(), F.lit("missing_finish_ts"))
            .when(F.col("finish_ts") < F.col("start_ts"), F.lit("finish_before_start"))
            .when(F.col("stock") < 0, F.lit("negative_stock")))


def _dedupe(raw: DataFrame) -> DataFrame:
    # Re-sent rows are exact copies of the same offer_id, so any one stands for
    # all. dropDuplicates on the key keeps column pruning (only the columns a
    # query uses are read and shuffled), with a map-side partial aggregate; when
    # a kept column is a string, Spark runs it as a spill-safe sort aggregate.
    return raw.dropDuplicates(["offer_id"])


def with_offer_fields(valid: DataFrame) -> DataFrame:
    """Add the derived sales fields to valid offer rows."""
    duration = hours_between("start_ts", "finish_ts")
    units = F.col("stock") - F.col("remaining")
    return (
        valid.select(
            "offer_id", "start_date", "start_ts", "stock", "remaining", "amount", "quantity",
            "origin", "shipping", "category", "vertical", "domain_id",
            duration.alias("duration_h"),
            F.hour("start_ts").alias("start_hour"),
            F.weekday("start_ts").alias("weekday"),
            units.alias("units"),
            safe_div(units, F.col("stock")).alias("sell_through"),
            is_true(F.col("quantity") > 0).alias("has_sales"),
            (F.col("remaining") <= 0).alias("is_sold_out"),
            (F.col("remaining") < 0).alias("has_oversell"),
            F.when(F.col("quantity") > 0, F.col("amount") / F.col("quantity")).alias("avg_ticket"),
            F.when(duration > 0, F.col("amount") / duration).alias("gmv_per_hour"),
            is_true(F.col("shipping") == F.lit("free_shipping")).alias("free_shipping"),
        )
    )


def valid_condition() -> F.Column:
    """Rows that can be analysed: both times present, end not before start, stock not negative."""
    return (F.col("start_ts").isNotNull() & F.col("finish_ts").isNotNull()
            & (F.col("finish_ts") >= F.col("start_ts")) & (F.col("stock") >= 0))


def clean_offers(raw: DataFrame) -> DataFrame:
    """One typed row per valid offer with its derived fields (lazy).

    Re-sent rows are exact copies, so validity is decided before the
    de-duplication: the filters reach the Parquet scan and invalid rows never
    enter the shuffle.
    """
    return with_offer_fields(_dedupe(raw.filter(valid_condition())))


def quarantined_offers(raw: DataFrame) -> DataFrame:
    """Invalid raw rows (after de-duplication) with the reason they were held back."""
    deduped = _dedupe(raw)
    return deduped.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())


def offers_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean offer table derived from ``offers.parquet`` in a data folder."""
    return clean_offers(read_raw_offers(spark, table_path(data_dir, "offers")))


def ingest_offers(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean offer table and its quarantine under ``out_dir``.

    The clean table is partitioned by ``start_date`` so that date-bounded
    analyses prune partitions. Returns the clean table as read back from disk.
    """
    deduped = _dedupe(raw).withColumn("reason", invalid_reason())
    deduped = deduped.checkpoint(eager=True)
    (deduped.filter(F.col("reason").isNotNull())
        .write.mode("errorifexists").parquet(f"{out_dir}/offers_quarantine"))
    clean = with_offer_fields(deduped.filter(F.col("reason").isNull()).drop("reason"))
    # Rebalance on the partition column: adaptive execution merges small dates
    # and splits a busy one across tasks, so each date gets a few files of the
    # advisory size instead of one file per task and date.
    (clean.hint("rebalance", "start_date")
        .write.mode("errorifexists").partitionBy("start_date").parquet(f"{out_dir}/offers"))
    back = spark.read.parquet(f"{out_dir}/offers")
    return back.select(*OFFER_COLUMNS)
