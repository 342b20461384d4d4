"""Flash-offer analytics over the clean offer table.

Every function takes the clean offer table (see ``marketlens.sources.offers``)
and returns a lazy DataFrame. Grouped analyses share one measure registry, so a
measure such as ``conv`` means the same thing everywhere. A zombie is an offer
that sold nothing.

Plans are built to scale: each grouped analysis is a partial (map-side)
aggregate, one shuffle on the grouping key and a final aggregate. Global
statistics needed by a later step (a total, a median, a quantile) are computed
as a one-row aggregate and attached with a broadcast cross join, whose size is
one row by construction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import (
    INF, bucket, count_true, is_true, rate, safe_corr, safe_div, sum0, sum0_double,
)
from marketlens.operators.quantiles import exact_quantiles

# ---------------------------------------------------------------------------
# Measure registry
# ---------------------------------------------------------------------------

MEASURES: dict[str, Callable[[], Column]] = {
    "n": lambda: F.count(F.lit(1)),
    "n_sold": lambda: count_true("has_sales"),
    "conv": lambda: rate("has_sales"),
    "sellout": lambda: rate("is_sold_out"),
    "oversell": lambda: rate("has_oversell"),
    "gmv": lambda: sum0_double("amount"),
    "gmv_avg": lambda: F.avg("amount"),
    "str": lambda: F.avg("sell_through"),
    "ticket": lambda: F.avg("avg_ticket"),
    "gph": lambda: F.avg("gmv_per_hour"),
    "gmv_per_sold": lambda: safe_div(sum0_double("amount"), count_true("has_sales")),
}


def measures(*names: str) -> list[Column]:
    """Aggregate expressions for the named measures, aliased by name."""
    return [MEASURES[n]().alias(n) for n in names]


def performance_by(offers: DataFrame, keys: Sequence[str | Column], names: Sequence[str],
                   drop_null_keys: bool = True) -> DataFrame:
    """Group offers by ``keys`` and compute the named measures.

    Null keys are dropped unless ``drop_null_keys`` is false.
    """
    df = offers
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if drop_null_keys:
        for k in key_cols:
            df = df.filter(k.isNotNull())
    return df.groupBy(*key_cols).agg(*measures(*names))


# ---------------------------------------------------------------------------
# Buckets
# ---------------------------------------------------------------------------

# Right-closed (lo, hi] stock edges and their labels.
STOCK_EDGES = [0, 5, 10, 15, 20, 30, 50, 100, INF]
STOCK_LABELS = ["1-5", "6-10", "11-15", "16-20", "21-30", "31-50", "51-100", "100+"]
# Right-closed duration edges in hours; a duration of 0 has no bucket.
DURATION_EDGES = [0, 2, 4, 6, 8, 12, 24, INF]
DURATION_LABELS = ["0-2h", "2-4h", "4-6h", "6-8h", "8-12h", "12-24h", "24h+"]
# Right-closed sell-through edges; the first bucket also holds 0.
STR_EDGES = [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1, INF]
STR_LABELS = ["0-1%", "1-25%", "25-50%", "50-75%", "75-99%", "99-100%", "100%+"]
# Right-closed average-ticket edges.
TICKET_EDGES = [0, 2, 5, 10, 20, 50, 100, INF]
TICKET_LABELS = ["0-2", "2-5", "5-10", "10-20", "20-50", "50-100", "100+"]
# Left-closed [lo, hi) bands of same-day competing offer counts.
BAND_EDGES = [1, 2, 5, 10, 20, 50, INF]
BAND_LABELS = ["1", "2-4", "5-9", "10-19", "20-49", "50+"]

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def stock_bucket() -> tuple[Column, Column]:
    return bucket("stock", STOCK_EDGES, STOCK_LABELS)


def duration_bucket() -> tuple[Column, Column]:
    return bucket("duration_h", DURATION_EDGES, DURATION_LABELS)


def str_bucket() -> tuple[Column, Column]:
    return bucket("sell_through", STR_EDGES, STR_LABELS, include_lowest=True)


def offer_buckets(offers: DataFrame) -> DataFrame:
    """Each offer with its stock, duration and sell-through bucket and ordinal."""
    s_label, s_ord = stock_bucket()
    d_label, d_ord = duration_bucket()
    t_label, t_ord = str_bucket()
    return offers.select(
        "offer_id",
        s_label.alias("stock_bucket"), s_ord.alias("stock_ord"),
        d_label.alias("duration_bucket"), d_ord.alias("duration_ord"),
        t_label.alias("str_bucket"), t_ord.alias("str_ord"),
    )


# ---------------------------------------------------------------------------
# Headline rates
# ---------------------------------------------------------------------------

def success_rates(offers: DataFrame) -> DataFrame:
    """Counts and shares of sold, zombie, sold-out and oversold offers."""
    agg = offers.agg(
        F.count(F.lit(1)).alias("total"),
        count_true("has_sales").alias("sold"),
        count_true("is_sold_out").alias("sold_out"),
        count_true("has_oversell").alias("oversold"),
    )
    def pct(c: Column) -> Column:
        return F.lit(100.0) * safe_div(c, F.col("total"))

    return agg.select(
        "total", "sold", (F.col("total") - F.col("sold")).alias("zombies"), "sold_out", "oversold",
        pct(F.col("sold")).alias("sold_pct"),
        pct(F.col("total") - F.col("sold")).alias("zombie_pct"),
        pct(F.col("sold_out")).alias("sold_out_pct"),
        pct(F.col("oversold")).alias("oversold_pct"),
    )


def outcome_mix(offers: DataFrame) -> DataFrame:
    """Offers with sales split into partial sell, exact sell-out and oversell."""
    agg = offers.agg(
        count_true("has_sales").alias("sold"),
        count_true("is_sold_out").alias("sold_out"),
        count_true("has_oversell").alias("oversold"),
    )
    partial = F.col("sold") - F.col("sold_out")
    exact = F.col("sold_out") - F.col("oversold")
    def pct(c: Column) -> Column:
        return F.lit(100.0) * safe_div(c, F.col("sold"))

    return agg.select(
        "sold", partial.alias("partial"), exact.alias("exact"), "oversold",
        pct(partial).alias("partial_pct"), pct(exact).alias("exact_pct"),
        pct(F.col("oversold")).alias("oversold_pct"),
    )


# ---------------------------------------------------------------------------
# Time of day, weekday, duration, date
# ---------------------------------------------------------------------------

def hourly_performance(offers: DataFrame) -> DataFrame:
    return performance_by(offers, ["start_hour"],
                          ["n", "n_sold", "conv", "sellout", "gmv", "str", "gmv_per_sold"])


def weekday_performance(offers: DataFrame) -> DataFrame:
    """Always seven rows, Monday (0) to Sunday (6); an empty day has n = 0."""
    spark = offers.sparkSession
    spine = spark.createDataFrame([(i, name) for i, name in enumerate(WEEKDAY_NAMES)],
                                  "weekday int, day_name string")
    agg = performance_by(offers, ["weekday"], ["n", "n_sold", "conv", "sellout", "gmv", "str"])
    # Both sides hold at most seven rows.
    joined = spine.join(F.broadcast(agg), "weekday", "left")
    return joined.select(
        "weekday", "day_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "n_sold", "conv", "sellout", "gmv", "str",
    )


def duration_performance(offers: DataFrame) -> DataFrame:
    label, ordinal = duration_bucket()
    df = offers.select("*", label.alias("duration_bucket"), ordinal.alias("duration_ord"))
    return performance_by(df, ["duration_bucket", "duration_ord"], ["n", "conv", "sellout", "str", "gph"])


def date_trends(offers: DataFrame) -> DataFrame:
    return (offers.filter(F.col("start_date").isNotNull())
            .groupBy("start_date")
            .agg(F.count("start_ts").alias("n"), *measures("conv", "gmv", "sellout")))


def day_hour_conversion(offers: DataFrame) -> DataFrame:
    """Conversion per (weekday, hour) cell with unweighted day and hour means."""
    cells = performance_by(offers, ["weekday", "start_hour"], ["n", "conv"])
    # At most 7 x 24 aggregated cells reach these windows.
    return cells.select(
        "weekday", "start_hour", "n", "conv",
        F.avg("conv").over(Window.partitionBy("weekday")).alias("day_mean"),
        F.avg("conv").over(Window.partitionBy("start_hour")).alias("hour_mean"),
    )


def opportunity_score(offers: DataFrame, w: float = 0.5) -> DataFrame:
    """Start hours ranked by ``w * minmax(conv) + (1 - w) * minmax(n)``."""
    hours = performance_by(offers, ["start_hour"], ["n", "conv"])
    everything = Window.partitionBy()  # at most 24 aggregated rows

    def minmax(c: str) -> Column:
        lo, hi = F.min(c).over(everything), F.max(c).over(everything)
        return F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))

    scored = hours.select("start_hour", "n", "conv", minmax("conv").alias("conv_norm"),
                          minmax("n").alias("n_norm"))
    scored = scored.withColumn("score", F.lit(w) * F.col("conv_norm") + F.lit(1 - w) * F.col("n_norm"))
    order = Window.orderBy(F.desc("score"), F.asc("start_hour"))
    return scored.withColumn("rank", F.row_number().over(order))


# ---------------------------------------------------------------------------
# Verticals and categories
# ---------------------------------------------------------------------------

GROUP_MEASURES = ["n", "n_sold", "conv", "sellout", "gmv", "str", "ticket", "gmv_per_sold"]


def vertical_performance(offers: DataFrame) -> DataFrame:
    return performance_by(offers, ["vertical"], GROUP_MEASURES)


def category_performance(offers: DataFrame) -> DataFrame:
    return performance_by(offers, ["category"], GROUP_MEASURES)


def top_categories(offers: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most GMV and their share of all GMV."""
    per_cat = (offers.groupBy("category")
               .agg(*measures("n", "conv", "sellout", "gmv", "str"),
                    sum0_double("quantity").alias("units_sold")))
    # The window sees one row per category (including the null category).
    total = F.sum("gmv").over(Window.partitionBy())
    ranked = per_cat.select("*", safe_div(F.col("gmv"), total).alias("gmv_share"))
    return (ranked.filter(F.col("category").isNotNull())
            .withColumn("high_conv", is_true(F.col("conv") >= 0.5))
            .orderBy(F.desc("gmv"), F.asc("category"))
            .limit(k)
            .select("category", "n", "conv", "sellout", "gmv", "str", "units_sold", "gmv_share", "high_conv"))


def gmv_pareto(offers: DataFrame) -> DataFrame:
    """How many categories make 80 % and 90 % of GMV, and the top-10 share."""
    per_cat = performance_by(offers, ["category"], ["gmv"])
    order = Window.orderBy(F.desc("gmv"), F.asc("category"))
    running = Window.orderBy(F.desc("gmv"), F.asc("category")).rowsBetween(Window.unboundedPreceding, 0)
    # Aggregated categories only: one row per category.
    ranked = per_cat.select(
        "gmv", F.row_number().over(order).alias("pos"),
        safe_div(F.sum("gmv").over(running), F.sum("gmv").over(Window.partitionBy())).alias("cum_share"),
    )
    agg = ranked.agg(
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("cum_share") < 0.8).alias("below80"),
        F.count_if(F.col("cum_share") < 0.9).alias("below90"),
        F.max_by("cum_share", F.when(F.col("pos") <= 10, F.col("pos"))).alias("top10_share"),
    )
    n80 = F.least(F.col("below80") + 1, F.col("categories"))
    n90 = F.least(F.col("below90") + 1, F.col("categories"))
    return agg.select(
        "categories", n80.alias("n80"), n90.alias("n90"),
        (F.lit(100.0) * safe_div(n80, F.col("categories"))).alias("n80_pct"),
        (F.lit(100.0) * safe_div(n90, F.col("categories"))).alias("n90_pct"),
        "top10_share",
    )


def problem_categories(offers: DataFrame, min_offers: int = 50, max_conv: float = 0.3) -> DataFrame:
    """Categories with at least ``min_offers`` offers and conversion below ``max_conv``."""
    per_cat = (offers.filter(F.col("category").isNotNull()).groupBy("category")
               .agg(*measures("n", "n_sold", "conv"), sum0("stock").alias("total_stock")))
    return per_cat.filter((F.col("n") >= min_offers) & (F.col("conv") < max_conv))


def one_row_quantiles(df: DataFrame, value: Column, probs: Sequence[float], approx: bool = False) -> DataFrame:
    """One row with ``q``, the quantiles of ``value`` at ``probs`` (nulls when there is no value).

    Exact quantiles come from ``exact_quantiles``, which never holds the whole
    column in one task; ``approx`` uses ``percentile_approx`` in one pass.
    """
    vals = df.select(value.cast("double").alias("_x"))
    if approx:
        q = F.percentile_approx("_x", F.array(*[F.lit(float(p)) for p in probs]), 10000)
        return vals.agg(q.cast("array<double>").alias("q"))
    spine = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    found = exact_quantiles(vals, "_x", probs).select(F.lit(1).alias("_one"), "q")
    return spine.join(found, "_one", "left").select("q")


def _attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row (broadcast, one row by construction)."""
    return df.crossJoin(F.broadcast(one_row))


def category_quadrants(offers: DataFrame) -> DataFrame:
    """Split categories at the medians of sell-out and GMV into four quadrants."""
    per_cat = performance_by(offers, ["category"], ["sellout", "gmv", "gmv_avg", "conv"])
    meds = per_cat.agg(F.median("sellout").alias("med_sellout"), F.median("gmv").alias("med_gmv"))
    both = _attach_one_row(per_cat, meds)
    hi_s = is_true(F.col("sellout") >= F.col("med_sellout"))
    hi_g = is_true(F.col("gmv") >= F.col("med_gmv"))
    quadrant = (F.when(hi_s & hi_g, "star").when(hi_g, "cash_cow").when(hi_s, "question")
                .otherwise("dog"))
    return both.select("category", "sellout", "gmv", "gmv_avg", "conv", quadrant.alias("quadrant"))


# ---------------------------------------------------------------------------
# Pricing
# ---------------------------------------------------------------------------

def _sold_ticket() -> Column:
    return F.when(F.col("has_sales") & F.col("avg_ticket").isNotNull(), F.col("avg_ticket"))


def _ticket_statistics(offers: DataFrame, totals: bool) -> DataFrame:
    """Sold-offer ticket statistics and zombie counts per vertical; ``totals`` adds a row of all verticals (null key).

    The medians come from ``exact_quantiles``, so that no task holds all tickets of a vertical.
    """
    t = _sold_ticket()
    known = offers.filter(F.col("vertical").isNotNull())
    stats = ((known.rollup("vertical") if totals else known.groupBy("vertical"))
             .agg(F.avg(t).alias("ticket_mean"), F.stddev_samp(t).alias("ticket_std"), F.count(t).alias("ticket_count"),
                  F.count_if(~F.col("has_sales")).alias("zombies")))
    counted_in = F.array(F.col("vertical"), F.lit(None).cast("string")) if totals else F.array("vertical")
    tickets = known.select(F.explode(counted_in).alias("of"), t.alias("ticket"))
    medians = exact_quantiles(tickets, "ticket", [0.5], ["of"]).select("of", F.col("q")[0].alias("ticket_median"))
    return (stats.join(medians, F.col("vertical").eqNullSafe(F.col("of")), "left")
            .select("vertical", "ticket_mean", "ticket_median", "ticket_std", "ticket_count", "zombies"))


def ticket_by_vertical(offers: DataFrame) -> DataFrame:
    return _ticket_statistics(offers, totals=False)


def ticket_performance(offers: DataFrame) -> DataFrame:
    label, _ = bucket("avg_ticket", TICKET_EDGES, TICKET_LABELS)
    sold = offers.filter(F.col("has_sales") & F.col("avg_ticket").isNotNull())
    return performance_by(sold.withColumn("ticket_bucket", label), ["ticket_bucket"],
                          ["n", "sellout", "str", "gph", "gmv"])


# ---------------------------------------------------------------------------
# Shipping
# ---------------------------------------------------------------------------

def shipping_performance(offers: DataFrame) -> DataFrame:
    """Free against paid shipping, always two rows, with the conversion and sell-out gaps."""
    spark = offers.sparkSession
    spine = spark.createDataFrame([(True,), (False,)], "free_shipping boolean")
    agg = performance_by(offers, ["free_shipping"], ["n", "conv", "sellout", "gmv", "gmv_avg", "str", "ticket"])
    rows = spine.join(F.broadcast(agg), "free_shipping", "left")  # two rows each side
    both = Window.partitionBy()

    def gap(c: str) -> Column:
        free = F.max(F.when(F.col("free_shipping"), F.col(c))).over(both)
        paid = F.max(F.when(~F.col("free_shipping"), F.col(c))).over(both)
        return F.lit(100.0) * (free - paid)

    return rows.select(
        "free_shipping", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "conv", "sellout", "gmv", "gmv_avg", "str", "ticket",
        gap("conv").alias("conv_gap_pp"), gap("sellout").alias("sellout_gap_pp"),
    )


def _arm_conv(free: bool) -> Column:
    arm = F.col("free_shipping") if free else ~F.col("free_shipping")
    return F.avg(F.when(arm, F.col("has_sales").cast("int")))


def shipping_gap_by_vertical(offers: DataFrame) -> DataFrame:
    per = (offers.filter(F.col("vertical").isNotNull()).groupBy("vertical")
           .agg(_arm_conv(True).alias("conv_free"), _arm_conv(False).alias("conv_paid")))
    per = per.filter(F.col("conv_free").isNotNull() & F.col("conv_paid").isNotNull())
    gap = F.lit(100.0) * (F.col("conv_free") - F.col("conv_paid"))
    return per.select("vertical", "conv_free", "conv_paid", gap.alias("gap_pp"), (gap > 0).alias("better"))


def shipping_gap_by_category(offers: DataFrame, min_n: int = 20) -> DataFrame:
    per = (offers.filter(F.col("category").isNotNull()).groupBy("category")
           .agg(F.count_if(F.col("free_shipping")).alias("n_free"), _arm_conv(True).alias("conv_free"),
                F.count_if(~F.col("free_shipping")).alias("n_paid"), _arm_conv(False).alias("conv_paid")))
    per = per.filter((F.col("n_free") >= min_n) & (F.col("n_paid") >= min_n))
    return per.select("category", "n_free", "conv_free", "n_paid", "conv_paid",
                      (F.col("conv_free") - F.col("conv_paid")).alias("gap"))


def low_ticket_subsidy(offers: DataFrame, q: float = 0.25, approx: bool = False) -> DataFrame:
    """Free shipping given to sold offers whose ticket is at or below the q-quantile."""
    cutoff = one_row_quantiles(offers, _sold_ticket(), [q], approx).select(F.col("q")[0].alias("cutoff"))
    with_cut = _attach_one_row(offers, cutoff)
    chosen = F.col("has_sales") & F.col("free_shipping") & is_true(F.col("avg_ticket") <= F.col("cutoff"))
    agg = with_cut.agg(
        F.max("cutoff").alias("cutoff"),
        F.count_if(chosen).alias("n"),
        sum0_double(F.when(chosen, F.col("amount"))).alias("gmv"),
        count_true("has_sales").alias("sold"),
    )
    return agg.select("cutoff", "n", "gmv", (F.lit(100.0) * safe_div(F.col("n"), F.col("sold"))).alias("pct_of_sold"))


# ---------------------------------------------------------------------------
# Stock
# ---------------------------------------------------------------------------

def stock_performance(offers: DataFrame) -> DataFrame:
    label, ordinal = stock_bucket()
    df = offers.select("*", label.alias("stock_bucket"), ordinal.alias("stock_ord"),
                       safe_div(F.col("amount"), F.col("stock")).alias("_gpu"))
    return (df.filter(F.col("stock_bucket").isNotNull()).groupBy("stock_bucket", "stock_ord")
            .agg(*measures("n", "conv", "sellout", "str", "oversell", "gmv"),
                 F.avg("_gpu").alias("gmv_per_unit")))


def oversell_risk(offers: DataFrame, k: int = 10) -> DataFrame:
    """Overselling overall and the k categories with the most excess units."""
    over = F.col("has_oversell")
    base = offers.select("category", "has_oversell", "amount", "avg_ticket",
                         F.when(over, -F.col("remaining")).alias("excess"))
    total_offers = offers.agg(F.count(F.lit(1)).alias("all_offers"))
    stats = [F.count_if(over).alias("n"), sum0(F.col("excess")).alias("excess_units"),
             sum0_double(F.when(over, F.col("amount"))).alias("gmv"),
             F.avg(F.when(over, F.col("avg_ticket"))).alias("ticket")]
    overall = base.agg(*stats).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("category"),
                                      "n", "excess_units", "gmv", "ticket")
    per_cat = (base.filter(over & F.col("category").isNotNull()).groupBy("category").agg(*stats)
               .orderBy(F.desc("excess_units"), F.asc("category")).limit(k)
               .select(F.lit("category").alias("scope"), "category", "n", "excess_units", "gmv", "ticket"))
    rows = _attach_one_row(overall.unionByName(per_cat), total_offers)
    return rows.select("scope", "category", "n",
                       (F.lit(100.0) * safe_div(F.col("n"), F.col("all_offers"))).alias("pct"),
                       F.col("excess_units").cast("bigint").alias("excess_units"), "gmv", "ticket")


def stock_efficiency(offers: DataFrame) -> DataFrame:
    label, _ = stock_bucket()
    sold = offers.filter(F.col("has_sales")).withColumn("stock_bucket", label)
    return (sold.filter(F.col("stock_bucket").isNotNull()).groupBy("stock_bucket")
            .agg(F.count(F.lit(1)).alias("n"),
                 safe_div(F.sum("amount"), F.sum("stock")).alias("gmv_per_stock"),
                 safe_div(F.sum("amount"), F.sum("quantity")).alias("gmv_per_unit_sold"),
                 safe_div(F.sum("quantity"), F.sum("stock")).alias("units_per_stock")))


def scarcity_effect(offers: DataFrame) -> DataFrame:
    """By stock bucket: conversion, sell-out, GMV, count and mean hours of sold-out offers."""
    label, ordinal = stock_bucket()
    df = offers.select("*", label.alias("stock_bucket"), ordinal.alias("stock_ord"))
    return (df.filter(F.col("stock_bucket").isNotNull()).groupBy("stock_bucket", "stock_ord")
            .agg(*measures("conv", "sellout", "gmv", "n"),
                 F.avg(F.when(F.col("is_sold_out") & (F.col("duration_h") > 0), F.col("duration_h")))
                 .alias("sellout_hours_mean")))


# ---------------------------------------------------------------------------
# Origin
# ---------------------------------------------------------------------------

def origin_performance(offers: DataFrame) -> DataFrame:
    df = offers.withColumn("origin", F.coalesce(F.col("origin"), F.lit("NULL")))
    per = performance_by(df, ["origin"], ["n", "conv", "sellout", "oversell", "gmv", "gmv_avg", "str"])
    share = F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())  # one row per origin value
    return per.select("origin", "n", share.alias("share_pct"), "conv", "sellout", "oversell",
                      "gmv", "gmv_avg", "str")


# ---------------------------------------------------------------------------
# Zombies
# ---------------------------------------------------------------------------

def zombies_by_category(offers: DataFrame) -> DataFrame:
    zombie = ~F.col("has_sales")
    return (offers.filter(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count_if(zombie).alias("zombies"), F.count(F.lit(1)).alias("n"),
                 sum0(F.when(zombie, F.col("stock"))).alias("zombie_stock"))
            .withColumn("zombie_rate", F.col("zombies") / F.col("n")))


def zombies_by_hour(offers: DataFrame) -> DataFrame:
    return (offers.groupBy("start_hour")
            .agg(F.count_if(~F.col("has_sales")).alias("zombies"), F.count(F.lit(1)).alias("n"))
            .withColumn("zombie_rate", F.col("zombies") / F.col("n")))


def lost_gmv(offers: DataFrame) -> DataFrame:
    """GMV lost to zombies at each category's mean sold ticket, with totals.

    One aggregate per category (null category included for the totals), then a
    second aggregate over those few rows; no join back to the offers.
    """
    zombie = ~F.col("has_sales")
    sold_amount = F.when(F.col("has_sales"), F.col("amount"))
    per = offers.groupBy("category").agg(
        F.count_if(zombie).alias("zombies"),
        F.sum(F.when(zombie, F.col("stock"))).alias("zombie_stock"),
        F.avg(F.when(F.col("has_sales"), F.col("avg_ticket"))).alias("mean_ticket"),
        F.sum(sold_amount).alias("sold_amount_sum"),
        F.count(sold_amount).alias("sold_amount_n"),
    ).withColumn("lost", F.coalesce(F.col("zombie_stock") * F.col("mean_ticket"), F.lit(0.0)))
    cats = per.filter(F.col("category").isNotNull() & (F.col("zombies") > 0))
    cat_rows = cats.select("category", "zombies", "mean_ticket", "lost",
                           F.lit(None).cast("double").alias("alt_lost"))
    total = per.agg(
        F.sum(F.when(F.col("category").isNotNull(), F.col("zombies"))).alias("zombies_cat"),
        F.sum(F.when(F.col("category").isNotNull(), F.col("lost"))).alias("lost"),
        F.sum("zombies").alias("zombies_all"),
        safe_div(F.sum("sold_amount_sum"), F.sum("sold_amount_n")).alias("mean_amount"),
    ).select(
        F.lit(None).cast("string").alias("category"),
        F.coalesce(F.col("zombies_cat"), F.lit(0)).cast("bigint").alias("zombies"),
        F.lit(None).cast("double").alias("mean_ticket"),
        F.coalesce(F.col("lost"), F.lit(0.0)).alias("lost"),
        (F.col("zombies_all") * F.col("mean_amount")).alias("alt_lost"),
    )
    return cat_rows.unionByName(total)


# ---------------------------------------------------------------------------
# Velocity
# ---------------------------------------------------------------------------

def _velocity_base(offers: DataFrame) -> DataFrame:
    return offers.filter(F.col("has_sales") & (F.col("duration_h") > 0))


def velocity_stats(offers: DataFrame, approx: bool = False) -> DataFrame:
    base = _velocity_base(offers).select(
        (F.col("amount") / F.col("duration_h")).alias("gph"),
        (F.col("units") / F.col("duration_h")).alias("uph"))
    means = base.agg(F.count(F.lit(1)).alias("n"), F.avg("gph").alias("gph_mean"), F.avg("uph").alias("uph_mean"))
    probs = [0.5, 0.1, 0.9]
    if approx:
        arr = F.array(*[F.lit(p) for p in probs])
        qs = base.agg(F.percentile_approx("gph", arr, 10000).cast("array<double>").alias("gq"),
                      F.percentile_approx("uph", arr, 10000).cast("array<double>").alias("uq"))
    else:
        # Both columns in one pass: each becomes a group of the exact quantile search.
        long = base.unpivot([], ["gph", "uph"], "metric", "v")
        found = exact_quantiles(long, "v", probs, ["metric"])
        qs = found.agg(F.max(F.when(F.col("metric") == "gph", F.col("q"))).alias("gq"),
                       F.max(F.when(F.col("metric") == "uph", F.col("q"))).alias("uq"))
    both = _attach_one_row(means, qs)
    return both.select("n", "gph_mean", F.col("gq")[0].alias("gph_median"), F.col("gq")[1].alias("gph_p10"),
                       F.col("gq")[2].alias("gph_p90"), "uph_mean", F.col("uq")[0].alias("uph_median"))


def velocity_tails(offers: DataFrame, p: float = 0.1, side: str = "top", approx: bool = False) -> DataFrame:
    """Sold offers in the fastest (``top``) or slowest (``bottom``) tail of GMV per hour."""
    if side not in ("top", "bottom"):
        raise ValueError("side must be 'top' or 'bottom'")
    base = _velocity_base(offers).filter(F.col("gmv_per_hour").isNotNull())
    level = 1 - p if side == "top" else p
    cutoff = one_row_quantiles(base, F.col("gmv_per_hour"), [level], approx).select(F.col("q")[0].alias("cut"))
    both = _attach_one_row(base, cutoff)
    keep = F.col("gmv_per_hour") >= F.col("cut") if side == "top" else F.col("gmv_per_hour") <= F.col("cut")
    return both.filter(keep).select("offer_id", "category", "gmv_per_hour", "amount", "duration_h")


def velocity_quantiles_approx(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category p10, p50 and p90 of GMV per hour in one pass (rank error <= 1/accuracy)."""
    base = _velocity_base(offers).filter(F.col("gmv_per_hour").isNotNull() & F.col("category").isNotNull())
    qs = F.percentile_approx("gmv_per_hour", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), accuracy)
    per = base.groupBy("category").agg(F.count(F.lit(1)).alias("n"), qs.alias("qs"))
    return per.select("category", "n", F.col("qs")[0].alias("p10"), F.col("qs")[1].alias("p50"),
                      F.col("qs")[2].alias("p90"))


def slot_efficiency(offers: DataFrame) -> DataFrame:
    """Slot hours spent on sold and zombie offers and what zombie hours could yield."""
    hours = F.when(F.col("duration_h") > 0, F.col("duration_h")).otherwise(F.lit(0.0))
    sold, zombie = F.col("has_sales"), ~F.col("has_sales")
    a = offers.agg(
        F.count_if(sold).alias("n_sold"), F.count_if(zombie).alias("n_zombie"),
        sum0_double(F.when(sold, hours)).alias("h_sold"), sum0_double(F.when(zombie, hours)).alias("h_zombie"),
        F.avg(F.when(sold, F.col("duration_h"))).alias("m_sold"),
        F.avg(F.when(zombie, F.col("duration_h"))).alias("m_zombie"),
        sum0_double(F.when(sold, F.col("amount"))).alias("g_sold"),
        sum0_double(F.when(zombie, F.col("amount"))).alias("g_zombie"),
    )
    h_all = F.col("h_sold") + F.col("h_zombie")
    zshare = safe_div(F.col("h_zombie"), h_all)
    null_d = F.lit(None).cast("double")

    def row(outcome, n, h, m, g, zs, gps, gpsold, rec):
        return F.struct(F.lit(outcome).alias("outcome"), n.cast("bigint").alias("n"), h.alias("hours"),
                        m.alias("mean_hours"), g.alias("gmv"), zs.alias("zombie_share"),
                        gps.alias("gmv_per_slot_hour"), gpsold.alias("gmv_per_sold"), rec.alias("recoverable"))

    rows = F.array(
        row("sold", F.col("n_sold"), F.col("h_sold"), F.col("m_sold"), F.col("g_sold"),
            null_d, null_d, null_d, null_d),
        row("zombie", F.col("n_zombie"), F.col("h_zombie"), F.col("m_zombie"), F.col("g_zombie"),
            null_d, null_d, null_d, null_d),
        row("all", F.col("n_sold") + F.col("n_zombie"), h_all, null_d, F.col("g_sold") + F.col("g_zombie"),
            zshare, safe_div(F.col("g_sold"), h_all), safe_div(F.col("g_sold"), F.col("n_sold")),
            zshare * F.col("g_sold")),
    )
    return a.select(F.inline(rows))


# ---------------------------------------------------------------------------
# Same-day competition
# ---------------------------------------------------------------------------

def concurrent_cells(offers: DataFrame) -> DataFrame:
    """One cell per (start_date, category): offer count k, conversion, sell-through, GMV."""
    cells = performance_by(offers, ["start_date", "category"], ["n", "conv", "str", "gmv"])
    return cells.withColumnRenamed("n", "k")


def solo_vs_competition(offers: DataFrame) -> DataFrame:
    cells = concurrent_cells(offers)
    solo, comp = F.col("k") == 1, F.col("k") > 1
    a = cells.agg(
        F.count_if(solo).alias("solo_cells"), F.count_if(comp).alias("comp_cells"),
        F.coalesce(F.avg(F.when(solo, F.col("conv"))), F.lit(0.0)).alias("solo_conv"),
        F.coalesce(F.avg(F.when(comp, F.col("conv"))), F.lit(0.0)).alias("comp_conv"),
        F.max("k").alias("max_k"), safe_corr("k", "conv").alias("corr"),
    )
    diff = F.lit(100.0) * (F.col("solo_conv") - F.col("comp_conv"))
    verdict = F.when(diff > 2, "solo_better").when(diff < -2, "competing_better").otherwise("neutral")
    arms = F.array(
        F.struct(F.lit("solo").alias("arm"), F.col("solo_cells").alias("cells"), F.col("solo_conv").alias("mean_conv")),
        F.struct(F.lit("competing").alias("arm"), F.col("comp_cells").alias("cells"), F.col("comp_conv").alias("mean_conv")),
    )
    return (a.select(F.explode(arms).alias("a"), diff.alias("diff_pp"), verdict.alias("verdict"), "max_k", "corr")
            .select("a.arm", "a.cells", "a.mean_conv", "diff_pp", "verdict", "max_k", "corr"))


def competition_bands(offers: DataFrame) -> DataFrame:
    label, _ = bucket("k", BAND_EDGES, BAND_LABELS, right=False)
    cells = concurrent_cells(offers).withColumn("band", label)
    return (cells.filter(F.col("band").isNotNull()).groupBy("band")
            .agg(F.count(F.lit(1)).alias("cells"), F.avg("conv").alias("conv_mean"),
                 F.stddev_samp("conv").alias("conv_std"), F.avg("str").alias("str_mean"),
                 F.avg("gmv").alias("gmv_mean"), F.sum("gmv").alias("gmv_sum")))


def competition_sensitivity(offers: DataFrame) -> DataFrame:
    return (concurrent_cells(offers).groupBy("category")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("k").alias("k_mean"),
                 F.avg("conv").alias("conv_mean"), safe_corr("k", "conv").alias("corr")))


def competition_curve(offers: DataFrame) -> DataFrame:
    return (concurrent_cells(offers).groupBy("k")
            .agg(F.count(F.lit(1)).alias("cells"), F.avg("conv").alias("conv_mean"),
                 F.avg("str").alias("str_mean"), F.avg("gmv").alias("gmv_mean")))


# ---------------------------------------------------------------------------
# Cohorts and productivity
# ---------------------------------------------------------------------------

def cohort_comparison(offers: DataFrame, cohort_domains: DataFrame, cohort: str = "health_emergency") -> DataFrame:
    """Offers whose domain is listed for ``cohort`` against all other offers.

    The member list is de-duplicated before the join; the optimizer broadcasts
    it when its measured size is under the broadcast threshold and falls back
    to a shuffle join otherwise.
    """
    members = (cohort_domains.filter(F.col("cohort") == cohort).select("domain_id").distinct()
               .withColumn("_member", F.lit(True)))
    labelled = offers.join(members, "domain_id", "left").withColumn(
        "group", F.when(F.col("_member"), F.lit("cohort")).otherwise(F.lit("rest")))
    per = labelled.groupBy("group").agg(*measures("n", "gmv", "conv"))
    spine = offers.sparkSession.createDataFrame([("cohort",), ("rest",)], "group string")
    rows = spine.join(F.broadcast(per), "group", "left")  # two rows each side
    total = F.sum("gmv").over(Window.partitionBy())
    return rows.select("group", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                       F.coalesce("gmv", F.lit(0.0)).alias("gmv"),
                       safe_div(F.coalesce("gmv", F.lit(0.0)), total).alias("gmv_share"), "conv")


def keyword_cohort(offers: DataFrame, pattern: str = "BABY") -> DataFrame:
    """Categories containing ``pattern`` (case-sensitive), each and all together.

    The row for all of them has a null category and is there, with n = 0, also when nothing matches.
    """
    matched = offers.filter(F.col("category").contains(pattern))
    found = [F.count(F.lit(1)).alias("n"), F.avg((~F.col("has_sales")).cast("int")).alias("zombie_rate"),
             *measures("conv", "gmv", "ticket")]
    together = matched.agg(*found).select(F.lit(None).cast("string").alias("category"), "*")
    return matched.groupBy("category").agg(*found).unionByName(together)


def productivity(offers: DataFrame, approx: bool = False) -> DataFrame:
    sold_amount = F.when(F.col("has_sales"), F.col("amount"))
    med = one_row_quantiles(offers, sold_amount, [0.5], approx).select(F.col("q")[0].alias("median_gmv"))
    a = _attach_one_row(offers.agg(
        sum0_double(sold_amount).alias("sold_gmv"), F.avg(sold_amount).alias("mean_gmv"),
        F.count_if(~F.col("has_sales")).alias("zombies"),
    ), med)
    potential = F.col("zombies") * F.col("mean_gmv")
    uplift = F.lit(100.0) * safe_div(potential, F.col("sold_gmv"))
    level = F.when(uplift > 50, "high").when(uplift > 20, "moderate").otherwise("low")
    return a.select("sold_gmv", "mean_gmv", "median_gmv", potential.alias("potential"),
                    uplift.alias("uplift_pct"), level.alias("level"))


# ---------------------------------------------------------------------------
# Summaries over grouped tables and single-row digests
# ---------------------------------------------------------------------------

def segment_extremes(grouped: DataFrame, key: str, value: str, volume: str = "n") -> DataFrame:
    """Best, worst, busiest and quietest group of a grouped table, the unweighted mean of ``value``
    and the groups above it. Ties go to the smallest key."""
    k = F.col(key)
    v = F.col(value)
    scored = grouped.filter(v.isNotNull())
    a = scored.agg(
        F.min_by(k, F.struct(-v, k)).alias("best"), F.max(v).alias("best_value"),
        F.min_by(k, F.struct(v, k)).alias("worst"), F.min(v).alias("worst_value"),
        F.min_by(k, F.struct(-F.col(volume), k)).alias("busiest"),
        F.min_by(k, F.struct(F.col(volume), k)).alias("quietest"),
        F.avg(v).alias("mean"),
    )
    # The grouped table holds one row per group; the mean is one row.
    above = scored.crossJoin(F.broadcast(a.select("mean"))).filter(v > F.col("mean")) \
        .agg(F.sort_array(F.collect_list(k)).alias("above_mean"))
    return a.crossJoin(above)


def zombie_summary(offers: DataFrame) -> DataFrame:
    """Zombie count and share, and the stock and slot hours they hold."""
    z = ~F.col("has_sales")
    hours = F.when(F.col("duration_h") > 0, F.col("duration_h")).otherwise(F.lit(0.0))
    a = offers.agg(F.count(F.lit(1)).alias("total"), F.count_if(z).alias("zombies"),
                   sum0(F.when(z, F.col("stock"))).alias("zombie_stock"),
                   sum0_double(F.when(z, hours)).alias("zombie_hours"))
    return a.select("zombies", (F.lit(100.0) * safe_div(F.col("zombies"), F.col("total"))).alias("zombie_pct"),
                    "zombie_stock", "zombie_hours")


def origin_distribution(offers: DataFrame) -> DataFrame:
    """Counts of each origin value with null as its own row, shares, and the number of distinct values."""
    per = offers.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()  # one row per origin value
    return per.select("origin", "n", (F.lit(100.0) * F.col("n") / F.sum("n").over(everything)).alias("pct"),
                      F.count("origin").over(everything).alias("distinct_values"))


def shipping_effect_summary(gaps: DataFrame, key: str, gap: str = "gap_pp", k: int = 10) -> DataFrame:
    """Over per-group shipping gaps: groups helped and hurt, share hurt, mean gap, top and bottom k."""
    g = F.col(gap)
    a = gaps.agg(F.count_if(g > 0).alias("helped"), F.count_if(g < 0).alias("hurt"),
                 F.count(g).alias("groups"), F.avg(g).alias("mean_gap"),
                 F.slice(F.sort_array(F.collect_list(F.struct((-g).alias("o"), F.col(key).alias("k")))), 1, k)
                 .alias("_top"),
                 F.slice(F.sort_array(F.collect_list(F.struct(g.alias("o"), F.col(key).alias("k")))), 1, k)
                 .alias("_bottom"))
    return a.select("helped", "hurt", (F.lit(100.0) * safe_div(F.col("hurt"), F.col("groups"))).alias("hurt_pct"),
                    "mean_gap", F.col("_top.k").alias("top"), F.col("_bottom.k").alias("bottom"))


def sellout_vs_gmv(offers: DataFrame) -> DataFrame:
    return performance_by(offers, ["category"], ["sellout", "gmv", "gmv_avg", "conv"])


def ticket_split(offers: DataFrame) -> DataFrame:
    """Sold-offer ticket statistics and zombie counts per vertical, plus an all-verticals row (null key)."""
    return _ticket_statistics(offers, totals=True)


def time_to_sellout(offers: DataFrame) -> DataFrame:
    """Summary statistics of duration, amount, quantity and GMV per hour of sold-out offers."""
    from marketlens.operators.profile import describe_columns
    sold_out = offers.filter(F.col("is_sold_out")).select("duration_h", "amount", "quantity", "gmv_per_hour")
    return describe_columns(sold_out, "sold_out_offers").drop("table_name")


def target_correlation(offers: DataFrame) -> DataFrame:
    """Correlation of stock, start hour, weekday, free shipping and duration with having sales."""
    y = F.col("has_sales").cast("double")
    feats = {"stock": F.col("stock"), "start_hour": F.col("start_hour"), "weekday": F.col("weekday"),
             "free_shipping": F.col("free_shipping").cast("double"), "duration_h": F.col("duration_h")}
    df = offers.select(y.alias("y"), *[v.cast("double").alias(k) for k, v in feats.items()])
    a = df.agg(*[safe_corr(k, "y").alias(k) for k in feats])
    return a.unpivot([], list(feats), "feature", "corr").orderBy(F.desc_nulls_last("corr"), "feature")


def competition_trend(offers: DataFrame) -> DataFrame:
    """Least-squares line of cell conversion on same-day offer count."""
    cells = concurrent_cells(offers)
    return cells.agg(F.regr_slope("conv", "k").alias("slope"), F.regr_intercept("conv", "k").alias("intercept"),
                     F.regr_r2("conv", "k").alias("r2"), F.regr_count("conv", "k").alias("cells"))


def ticket_trend_curve(offers: DataFrame) -> DataFrame:
    """Least-squares parabola of sell-out and of sell-through over the ticket ranges, numbered 0 to 6 by price.

    Each range with offers is one point. The coefficients are null with fewer
    than three points.
    """
    x = (F.array_position(F.array(*[F.lit(label) for label in TICKET_LABELS]), F.col("ticket_bucket")) - 1).cast("double")
    ranges = ticket_performance(offers).select(x.alias("x"), "sellout", "str")

    def curve(measure: str) -> Column:
        y = F.col(measure)
        s0, s1, s2, s3, s4 = (F.sum(F.when(y.isNotNull(), F.pow("x", F.lit(p)))) for p in range(5))
        t0, t1, t2 = (F.sum(y * F.pow("x", F.lit(p))) for p in range(3))
        # Cofactors of the symmetric normal equations; the powers are small whole numbers, so these are exact.
        aa, ab, ac = s2 * s0 - s1 * s1, s1 * s2 - s3 * s0, s3 * s1 - s2 * s2
        bb, bc, cc = s4 * s0 - s2 * s2, s2 * s3 - s4 * s1, s4 * s2 - s3 * s3
        det = s4 * aa + s3 * ab + s2 * ac
        return F.struct(F.lit(measure).alias("measure"), F.count(y).alias("points"),
                        safe_div(aa * t2 + ab * t1 + ac * t0, det).alias("a"),
                        safe_div(ab * t2 + bb * t1 + bc * t0, det).alias("b"),
                        safe_div(ac * t2 + bc * t1 + cc * t0, det).alias("c"))

    return ranges.agg(F.array(curve("sellout"), curve("str")).alias("curves")).select(F.inline("curves"))
