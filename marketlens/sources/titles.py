"""Title ingest: typed read and normalisation of product titles for matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import table_path
from marketlens.sources import schemas
from marketlens.sources.offers import KEEP_BLANKS

# Letters kept by title cleaning besides a-z, digits and white space: the
# accented vowels and the cedilla of Spanish and Portuguese titles. The letter
# ñ is deliberately not in the list, so it becomes a space.
KEPT_ACCENTS = "áàâãéèêíïóôõúüç"


def clean_title(title: str | Column, kept: str = KEPT_ACCENTS) -> Column:
    """Lower-case, replace characters outside the alphabet by spaces, collapse and trim.

    A NULL title becomes the empty string. The result is stable under a second
    application.
    """
    t = F.col(title) if isinstance(title, str) else title
    lowered = F.lower(F.coalesce(t, F.lit("")))
    spaced = F.regexp_replace(lowered, f"(?U)[^a-z0-9\\s{kept}]", " ")
    return F.trim(F.regexp_replace(spaced, r"(?U)\s+", " "))


def word_count(text: str | Column) -> Column:
    """Number of space-separated words; 0 for the empty string."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(F.length(t) == 0, F.lit(0)).otherwise(F.size(F.split(t, " ")))


def read_raw_titles(spark: SparkSession, path: str) -> DataFrame:
    return schemas.validate(spark.read.parquet(path), schemas.TITLES, "titles")


def read_raw_titles_csv(spark: SparkSession, path: str, title_column: str = "title") -> DataFrame:
    """Read titles from CSV; quoted titles may hold commas, doubled quotes and line breaks.

    CSV cannot tell an empty title from a missing one, so both read as NULL;
    title cleaning treats them alike.

    Without an ``item_id`` column, ids are assigned once with
    ``monotonically_increasing_id`` and should be written out with the table so
    that later runs agree on them.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .options(**KEEP_BLANKS).csv(path))
    if title_column != "title":
        df = df.withColumnRenamed(title_column, "title")
    if "item_id" not in df.columns:
        df = df.withColumn("item_id", F.monotonically_increasing_id())
    if "split" not in df.columns:
        df = df.withColumn("split", F.lit(None).cast("string"))
    return df.select(F.col("item_id").cast("bigint"), "title", "split")


def clean_titles(raw: DataFrame) -> DataFrame:
    """One row per title row with its clean form and word count."""
    cleaned = clean_title("title")
    return raw.select("item_id", "title", cleaned.alias("title_clean"), "split").withColumn(
        "n_words", word_count("title_clean"))


def titles_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_titles(read_raw_titles(spark, table_path(data_dir, "titles")))


def ingest_titles(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean title table and return it as read back."""
    clean_titles(raw).write.mode("errorifexists").parquet(f"{out_dir}/titles")
    return spark.read.parquet(f"{out_dir}/titles")


def read_title_vectors(spark: SparkSession, path: str) -> DataFrame:
    return schemas.validate(spark.read.parquet(path), schemas.TITLE_VECTORS, "title_vectors")


def read_title_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The item pairs that a reviewer wants compared, as given: repeats and either order included."""
    return schemas.validate(spark.read.parquet(path), schemas.TITLE_PAIRS, "title_pairs")


def unique_vectors(vectors: DataFrame) -> DataFrame:
    """One vector per (model, item_id); repeated rows are equal copies."""
    return vectors.dropDuplicates(["model", "item_id"])


def vectors_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_vectors(read_title_vectors(spark, table_path(data_dir, "title_vectors")))
