"""Removal of boilerplate lines, found by the number of distinct sites that carry them.

Every line has a HyperLogLog sketch of the sites on which it stands; sketches
merge as Spark aggregates, so a line of any frequency costs one small sketch per
task. Lines whose estimate lies near the threshold get an exact distinct count.
A line on enough sites is boilerplate and goes from every document except the
first that holds it, so the corpus keeps one copy. Short lines also recur by
chance, so they need ten times as many sites. Only a text without any line of its
own stays whole: it is a copy, for near-duplicate removal to decide on.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table
from marketlens.session import written

MIN_SITES = 5
#: Lines with fewer characters than this need SHORT_FACTOR times as many sites.
SHORT_CHARS = 15
SHORT_FACTOR = 10
SKETCH_BITS = 12
#: Six standard errors of a sketch of 2^12 registers.
NEAR_SHARE = 0.1


def plain_line(line: Column) -> Column:
    """The line without blanks at its ends, and with other white space as blanks."""
    return F.trim(F.regexp_replace(line, r"[\t\r\x0B\f]+", " "))


def line_key(line: Column) -> Column:
    """Hash by which lines are equal: case, and blanks at the ends, don't count."""
    return F.xxhash64(F.lower(plain_line(line)))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of lines on at least ``min_sites`` distinct sites, the first document that holds each, and whether it is boilerplate.

    ``lines`` has the columns line, short, site and doc_id. A short line is boilerplate
    from ten times ``min_sites`` on. A null site doesn't count as a site.
    """
    def near(sites: int) -> Column:
        return F.col("estimate").between(sites * (1 - NEAR_SHARE) - 1, sites * (1 + NEAR_SHARE) + 1)

    spread = written(lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.max("short").alias("short"),
                                               F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
                     .filter(F.col("n") >= min_sites)
                     .select("line", "short", "first_doc", F.hll_sketch_estimate("sites").alias("estimate"))
                     .filter(F.col("estimate") >= min_sites * (1 - NEAR_SHARE) - 1), "line-spread")
    unsure = near(min_sites) | (F.col("short") & near(SHORT_FACTOR * min_sites))
    exact = (lines.select("line", "site").join(spread.filter(unsure), "line").groupBy("line")
             .agg(F.first("short").alias("short"), F.first("first_doc").alias("first_doc"), F.count_distinct("site").alias("n_sites"))
             .filter(F.col("n_sites") >= min_sites))
    sure = spread.filter(~unsure).select("line", "short", "first_doc", F.col("estimate").alias("n_sites"))
    return sure.unionByName(exact).select(
        "line", "first_doc", (~F.col("short") | (F.col("n_sites") >= SHORT_FACTOR * min_sites)).alias("boilerplate"))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; all rows and columns stay.

    ``docs`` needs doc_id, text and source (the site). Null, empty and blank texts
    stay as they are, and so do texts whose lines all stand on ``min_sites`` sites or
    more. Repeated rows of a document are all treated alike.
    """
    lines = (docs.select("doc_id", F.col("source").alias("site"), F.explode(F.split("text", "\n", -1)).alias("line"))
             .select("doc_id", "site", plain_line(F.col("line")).alias("line")).filter("line <> ''")
             .select("doc_id", "site", (F.length("line") < SHORT_CHARS).alias("short"), F.xxhash64(F.lower("line")).alias("line")))
    spread = written(widespread_lines(lines, min_sites), "widespread-lines")
    affected = (lines.join(spread, "line").filter("doc_id <> first_doc").groupBy("doc_id")
                .agg(F.collect_set(F.when(F.col("boilerplate"), F.col("line"))).alias("remove"),
                     F.collect_set(F.when(~F.col("boilerplate"), F.col("line"))).alias("shared"))
                .filter(F.size("remove") > 0))
    # The affected documents grow with the corpus, so they are joined by a shuffle at every size.
    rows = docs.select(F.struct("*").alias("row")).hint("merge")
    joined = rows.join(written(affected, "affected-documents"), F.col("row.doc_id") == F.col("doc_id"), "left")
    kept = F.filter(F.split("row.text", "\n", -1), lambda line: (plain_line(line) == "") | ~F.array_contains("remove", line_key(line)))
    own = F.exists("kept", lambda line: (plain_line(line) != "") & ~F.array_contains("shared", line_key(line)))
    text = F.when(F.col("remove").isNotNull() & own, F.array_join("kept", "\n")).otherwise(F.col("row.text"))
    return (joined.select("row", "remove", "shared", F.when(F.col("remove").isNotNull(), kept).alias("kept"))
            .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines that many sites carry."""
    return without_boilerplate(read_table(spark, data_dir, "documents"))
