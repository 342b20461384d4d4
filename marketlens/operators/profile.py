"""Column profiling: nulls, summary statistics, equal columns, correlations, histograms.

Each profile is one pass over the table: per-column statistics are computed
either as one wide aggregate or, for quantiles, after ``unpivot`` so that
columns are aggregated in parallel across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.exprs import safe_corr, safe_div
from marketlens.operators.quantiles import exact_quantiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _is_missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and share per column, and a '*' row over all cells (NaN counts as null)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_is_missing(df, c)).alias(c) for c in cols])
    long = agg.unpivot(["_rows"], cols, "column_name", "nulls")
    per_col = long.select(F.lit(table_name).alias("table_name"), "column_name", "nulls",
                          (F.lit(100.0) * safe_div(F.col("nulls"), F.col("_rows"))).alias("pct"))
    total = long.groupBy().agg(F.sum("nulls").alias("nulls"), F.max("_rows").alias("_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit("*").alias("column_name"), F.col("nulls").cast("bigint"),
        (F.lit(100.0) * safe_div(F.col("nulls"), F.col("_rows") * F.lit(len(cols)))).alias("pct"))
    return per_col.unionByName(total)


def describe_columns(df: DataFrame, table_name: str, columns: Sequence[str] | None = None,
                     approx: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max and zero share of numeric columns."""
    cols = list(columns or numeric_columns(df))
    vals = [F.when(~_is_missing(df, c), F.col(f"`{c}`").cast("double")).alias(c) for c in cols]
    long = df.select(*vals).unpivot([], cols, "column_name", "v")
    per = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.count_if(F.col("v") == 0).alias("zeros"))
    if approx:
        quart = long.groupBy("column_name").agg(
            F.percentile_approx("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000).alias("q"))
    else:
        # Each column is one group holding all its values: exact quantiles are
        # found without gathering a column in one task.
        quart = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"]).drop("n")
    # One row per column on each side.
    per = per.join(F.broadcast(quart), "column_name", "left")
    zero_pct = F.lit(100.0) * safe_div(F.col("zeros"), F.col("count"))
    return per.select(F.lit(table_name).alias("table_name"), "column_name", "count", "mean", "std", "min",
                      F.col("q")[0].cast("double").alias("q25"), F.col("q")[1].cast("double").alias("median"),
                      F.col("q")[2].cast("double").alias("q75"), "max", zero_pct.alias("zero_pct"),
                      F.coalesce(zero_pct > 50, F.lit(False)).alias("sparse"))


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Unordered pairs of same-typed columns equal on every row (two nulls are equal)."""
    fields = df.schema.fields
    pairs = [(a.name, b.name) for i, a in enumerate(fields) for b in fields[i + 1:]
             if a.dataType == b.dataType]
    pairs = [(min(a, b), max(a, b)) for a, b in pairs]
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string")
    agg = df.agg(*[F.coalesce(F.bool_and(F.col(f"`{a}`").eqNullSafe(F.col(f"`{b}`"))), F.lit(True))
                   .alias(f"{i}") for i, (a, b) in enumerate(pairs)])
    rows = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"{i}").alias("eq"))
                     for i, (a, b) in enumerate(pairs)])
    return agg.select(F.inline(rows)).filter("eq").select("column_a", "column_b")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (a, b) on rows where both are non-null."""
    cols = list(columns)
    keys = {}
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"c{len(aggs)}"
            keys[(a, b)] = keys[(b, a)] = name
            aggs.append(safe_corr(a, b).alias(name))
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                              F.col(keys[(a, b)]).alias("corr")) for a in cols for b in cols])
    return agg.select(F.inline(rows))


def value_histogram(df: DataFrame, column: str, bins: int = 30, by: str | None = None) -> DataFrame:
    """Equal-width histogram between the column's min and max, optionally per group.

    Bin edges come from a one-row aggregate; every (group, bin) appears, empty
    bins with count 0. The maximum falls in the last bin.
    """
    x = F.col(column).cast("double")
    bounds = df.agg(F.min(x).alias("lo_all"), F.max(x).alias("hi_all"))
    nb = F.when(F.col("hi_all") > F.col("lo_all"), F.lit(bins)).otherwise(F.lit(1))
    width = (F.col("hi_all") - F.col("lo_all")) / nb
    group = F.col(by) if by else F.lit(0)
    vals = df.select(group.alias("_g"), x.alias("_x")).filter(F.col("_x").isNotNull())
    binned = vals.crossJoin(F.broadcast(bounds)).select(
        "_g", F.when(F.col("hi_all") > F.col("lo_all"),
                     F.least(F.floor((F.col("_x") - F.col("lo_all")) / width) + 1, F.lit(bins)))
        .otherwise(F.lit(1)).cast("int").alias("bin"))
    counts = binned.groupBy("_g", "bin").agg(F.count(F.lit(1)).alias("count"))
    groups = df.select(group.alias("_g")).distinct()
    spine = groups.crossJoin(F.broadcast(bounds)).select(
        "_g", "lo_all", "hi_all", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    spine = spine.filter(F.col("lo_all").isNotNull())
    w = (F.col("hi_all") - F.col("lo_all")) / F.when(F.col("hi_all") > F.col("lo_all"), F.lit(bins)).otherwise(F.lit(1))
    out = spine.join(counts, ["_g", "bin"], "left").select(
        F.col("_g").alias(by or "group"), "bin",
        (F.col("lo_all") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("hi_all") > F.col("lo_all"), F.col("lo_all") + F.col("bin") * w)
        .otherwise(F.col("hi_all")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    return out


def class_means(df: DataFrame, label: str, attributes: Sequence[str]) -> DataFrame:
    """Mean of each attribute in the positive and negative class, their difference and ratio."""
    long = df.select(F.col(label).alias("_y"), *[F.col(a).cast("double").alias(a) for a in attributes]).unpivot(
        ["_y"], list(attributes), "attribute", "v")
    per = long.groupBy("attribute").agg(F.avg(F.when(F.col("_y") == 1, F.col("v"))).alias("mean_fail"),
                                        F.avg(F.when(F.col("_y") == 0, F.col("v"))).alias("mean_ok"))
    diff = F.col("mean_fail") - F.col("mean_ok")
    return per.select("attribute", "mean_fail", "mean_ok", diff.alias("diff"),
                      (F.lit(100.0) * safe_div(diff, F.col("mean_ok"))).alias("diff_pct"),
                      safe_div(F.col("mean_fail"), F.col("mean_ok")).alias("ratio"))


def dataset_overview(df: DataFrame, date_col: str = "date", key_col: str = "device") -> DataFrame:
    """Rows, columns, date range and span, and distinct keys of a table."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"),
                  F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
                  (F.datediff(F.max(date_col), F.min(date_col)) + 1).alias("span_days"),
                  F.count_distinct(key_col).alias("distinct_keys"))


def class_balance(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Count and share of each class, optionally per split, and floor(negatives / positives)."""
    keys = [by] if by else []
    per = df.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()  # one row per class (and split)
    pos = F.sum(F.when(F.col(label) == 1, F.col("n"))).over(w)
    neg = F.sum(F.when(F.col(label) == 0, F.col("n"))).over(w)
    return per.select(*keys, label, "n", (F.lit(100.0) * F.col("n") / F.sum("n").over(w)).alias("pct"),
                      F.when(pos > 0, F.floor(neg / pos)).cast("bigint").alias("imbalance"))


def density_curve(df: DataFrame, column: str, points: int = 200, by: str | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid between the column's min and max.

    Bandwidth is std * n^(-1/5) per group. Each distinct value adds its kernel
    values at all grid points, times its count, as one vector, summed by MLlib's
    ``Summarizer``. Values are spread over all tasks, also those of one large group,
    and each task keeps a fixed-size accumulator per group.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    x = F.col(column).cast("double")
    g = F.col(by) if by else F.lit(0)
    vals = df.select(g.alias("_g"), x.alias("_x")).filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
    bounds = vals.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    stats = vals.groupBy("_g").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("_x").alias("sd"))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                       lambda i: F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    # One row per group: joined by broadcast, so that a group isn't gathered in one task.
    rows = (vals.groupBy("_g", "_x").agg(F.count(F.lit(1)).alias("_c"))
            .join(F.broadcast(stats), "_g").crossJoin(F.broadcast(bounds)).filter(F.col("h") > 0))
    kern = F.transform(grid, lambda p: F.col("_c") * F.exp(-0.5 * F.pow((p - F.col("_x")) / F.col("h"), 2)))
    summed = rows.select("_g", "n", "h", "lo", "hi", array_to_vector(kern).alias("k")).groupBy("_g", "n", "h", "lo", "hi") \
        .agg(Summarizer.sum(F.col("k")).alias("s"))
    out = summed.select("_g", "n", "h", "lo", "hi", F.posexplode(vector_to_array("s")).alias("i", "s"))
    return out.select(F.col("_g").alias(by or "group"), F.col("i").alias("point"),
                      (F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("x"),
                      (F.col("s") / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))).alias("density"))


def box_stats(df: DataFrame, column: str, by: str, approx: bool = False) -> DataFrame:
    """Quartiles and 1.5 IQR whiskers per group: whiskers are the most extreme values inside the fences."""
    x = F.col(column).cast("double")
    vals = df.select(F.col(by).alias("_g"), x.alias("_x")).filter(F.col("_x").isNotNull() & F.col("_g").isNotNull())
    if approx:
        qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        stats = vals.groupBy("_g").agg(F.percentile_approx("_x", qs, 10000).alias("q"), F.count(F.lit(1)).alias("n"))
    else:
        stats = exact_quantiles(vals, "_x", [0.25, 0.5, 0.75], ["_g"])
    stats = stats.select("_g", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One stats row per group is joined back; the optimizer broadcasts it while it is small.
    fenced = vals.join(stats.select("_g", "q1", "q3", "iqr"), "_g")
    lo_f, hi_f = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    whiskers = fenced.groupBy("_g").agg(F.min(F.when(F.col("_x") >= lo_f, F.col("_x"))).alias("whisker_lo"),
                                        F.max(F.when(F.col("_x") <= hi_f, F.col("_x"))).alias("whisker_hi"),
                                        F.count_if((F.col("_x") < lo_f) | (F.col("_x") > hi_f)).alias("outliers"))
    return stats.join(whiskers, "_g").withColumnRenamed("_g", by)
