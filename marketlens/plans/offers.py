"""Offer analytics jobs: each reads a data folder and returns a lazy result.

Every job derives the clean offer table from ``offers.parquet`` (one row per
valid offer, re-sent copies removed) and runs one operator on it. On a
production cluster, run :func:`offers_ingest` once and point the operators in
``marketlens.operators.offers`` at the written table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import offers as ops
from marketlens.operators import drivers, forecast, overlap, survival
from marketlens.session import table_path, work_dir
from marketlens.sources.offers import KEEP_BLANKS
from marketlens.sources.offers import ingest_offers, offers_from_dir, read_raw_offers, valid_condition
from marketlens.sources.scores import cohort_domains_from_dir


def offers_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, de-duplicate and quarantine raw offers; write and return the clean table."""
    out = out_dir or work_dir(spark, "offers_ingest")
    return ingest_offers(spark, read_raw_offers(spark, table_path(data_dir, "offers")), out)


def offer_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.offer_buckets(offers_from_dir(spark, data_dir))


def success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.success_rates(offers_from_dir(spark, data_dir))


def outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.outcome_mix(offers_from_dir(spark, data_dir))


def hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_performance(offers_from_dir(spark, data_dir))


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekday_performance(offers_from_dir(spark, data_dir))


def duration_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duration_performance(offers_from_dir(spark, data_dir))


def date_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.date_trends(offers_from_dir(spark, data_dir))


def day_hour_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.day_hour_conversion(offers_from_dir(spark, data_dir))


def opportunity_score(spark: SparkSession, data_dir: str, w: float = 0.5) -> DataFrame:
    return ops.opportunity_score(offers_from_dir(spark, data_dir), w)


def vertical_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vertical_performance(offers_from_dir(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_performance(offers_from_dir(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_categories(offers_from_dir(spark, data_dir), k)


def gmv_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gmv_pareto(offers_from_dir(spark, data_dir))


def problem_categories(spark: SparkSession, data_dir: str, min_offers: int = 50,
                       max_conv: float = 0.3) -> DataFrame:
    return ops.problem_categories(offers_from_dir(spark, data_dir), min_offers, max_conv)


def category_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_quadrants(offers_from_dir(spark, data_dir))


def ticket_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ticket_by_vertical(offers_from_dir(spark, data_dir))


def ticket_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ticket_performance(offers_from_dir(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.shipping_performance(offers_from_dir(spark, data_dir))


def shipping_gap_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.shipping_gap_by_vertical(offers_from_dir(spark, data_dir))


def shipping_gap_by_category(spark: SparkSession, data_dir: str, min_n: int = 20) -> DataFrame:
    return ops.shipping_gap_by_category(offers_from_dir(spark, data_dir), min_n)


def low_ticket_subsidy(spark: SparkSession, data_dir: str, q: float = 0.25) -> DataFrame:
    return ops.low_ticket_subsidy(offers_from_dir(spark, data_dir), q)


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stock_performance(offers_from_dir(spark, data_dir))


def oversell_risk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.oversell_risk(offers_from_dir(spark, data_dir), k)


def stock_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stock_efficiency(offers_from_dir(spark, data_dir))


def scarcity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scarcity_effect(offers_from_dir(spark, data_dir))


def origin_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.origin_performance(offers_from_dir(spark, data_dir))


def zombies_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zombies_by_category(offers_from_dir(spark, data_dir))


def zombies_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zombies_by_hour(offers_from_dir(spark, data_dir))


def lost_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lost_gmv(offers_from_dir(spark, data_dir))


def velocity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.velocity_stats(offers_from_dir(spark, data_dir))


def velocity_tails(spark: SparkSession, data_dir: str, p: float = 0.1, side: str = "top") -> DataFrame:
    return ops.velocity_tails(offers_from_dir(spark, data_dir), p, side)


def velocity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.velocity_quantiles_approx(offers_from_dir(spark, data_dir))


def slot_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.slot_efficiency(offers_from_dir(spark, data_dir))


def concurrent_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.concurrent_cells(offers_from_dir(spark, data_dir))


def solo_vs_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.solo_vs_competition(offers_from_dir(spark, data_dir))


def competition_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.competition_bands(offers_from_dir(spark, data_dir))


def competition_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.competition_sensitivity(offers_from_dir(spark, data_dir))


def competition_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.competition_curve(offers_from_dir(spark, data_dir))


def cohort_comparison(spark: SparkSession, data_dir: str, cohort: str = "health_emergency") -> DataFrame:
    return ops.cohort_comparison(offers_from_dir(spark, data_dir), cohort_domains_from_dir(spark, data_dir), cohort)


def keyword_cohort(spark: SparkSession, data_dir: str, pattern: str = "BABY") -> DataFrame:
    return ops.keyword_cohort(offers_from_dir(spark, data_dir), pattern)


def productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.productivity(offers_from_dir(spark, data_dir))


def _long(section: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """A section as long rows (section, key, metric, value) with numeric values in double."""
    numeric = [c for c, t in df.dtypes if c not in key_cols and t in ("double", "bigint", "int", "boolean")]
    key = (F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key_cols])
           if key_cols else F.lit(""))
    df = df.select(key.alias("key"), *[F.col(c).cast("double").alias(c) for c in numeric])
    return df.unpivot(["key"], numeric, "metric", "value").select(
        F.lit(section).alias("section"), "key", "metric", "value")


def offer_report(spark: SparkSession, data_dir: str, cohort: str = "health_emergency") -> DataFrame:
    """The main offer analyses bundled into one long table.

    The clean offer table is checkpointed once into the shared checkpoint
    folder, so each section scans the materialised table rather than repeating
    the de-duplication shuffle, and a lost executor does not recompute the
    lineage.
    """
    clean = offers_from_dir(spark, data_dir).checkpoint(eager=True)
    cohorts = cohort_domains_from_dir(spark, data_dir)
    sections = [
        ("success_rates", ops.success_rates(clean), []),
        ("hourly_performance", ops.hourly_performance(clean), ["start_hour"]),
        ("weekday_performance", ops.weekday_performance(clean), ["weekday"]),
        ("vertical_performance", ops.vertical_performance(clean), ["vertical"]),
        ("gmv_pareto", ops.gmv_pareto(clean), []),
        ("shipping_performance", ops.shipping_performance(clean), ["free_shipping"]),
        ("stock_performance", ops.stock_performance(clean), ["stock_bucket"]),
        ("zombies_by_category", ops.zombies_by_category(clean), ["category"]),
        ("velocity_stats", ops.velocity_stats(clean), []),
        ("solo_vs_competition", ops.solo_vs_competition(clean), ["arm"]),
        ("competition_bands", ops.competition_bands(clean), ["band"]),
        ("competition_sensitivity", ops.competition_sensitivity(clean), ["category"]),
        ("productivity", ops.productivity(clean), []),
        ("cohort_comparison", ops.cohort_comparison(clean, cohorts, cohort), ["group"]),
    ]
    out = None
    for name, df, keys in sections:
        part = _long(name, df, keys)
        out = part if out is None else out.unionByName(part)
    return out


def segment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst start hour by conversion, busiest and quietest by volume, and hours above the mean."""
    hourly = ops.hourly_performance(offers_from_dir(spark, data_dir))
    return ops.segment_extremes(hourly, "start_hour", "conv", "n")


def zombie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zombie_summary(offers_from_dir(spark, data_dir))


def origin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.origin_distribution(offers_from_dir(spark, data_dir))


def shipping_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verticals helped and hurt by free shipping, from the per-vertical conversion gaps."""
    gaps = ops.shipping_gap_by_vertical(offers_from_dir(spark, data_dir))
    return ops.shipping_effect_summary(gaps, "vertical", "gap_pp")


def sellout_vs_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sellout_vs_gmv(offers_from_dir(spark, data_dir))


def ticket_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ticket_split(offers_from_dir(spark, data_dir))


def time_to_sellout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.time_to_sellout(offers_from_dir(spark, data_dir))


def offer_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.target_correlation(offers_from_dir(spark, data_dir))


def competition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.competition_trend(offers_from_dir(spark, data_dir))


def ticket_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of the average ticket of sold offers per vertical, trimmed at the 99th percentile."""
    from marketlens.operators.profile import box_stats
    clean = offers_from_dir(spark, data_dir).filter(F.col("has_sales") & F.col("avg_ticket").isNotNull())
    p99 = ops.one_row_quantiles(clean, F.col("avg_ticket"), [0.99]).select(F.col("q")[0].alias("p99"))
    trimmed = clean.crossJoin(F.broadcast(p99)).filter(F.col("avg_ticket") <= F.col("p99"))
    return box_stats(trimmed, "avg_ticket", "vertical")


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the offer export through CSV in a fresh folder, read back with the typed CSV reader."""
    from marketlens.sources.offers import read_raw_offers_csv
    out = work_dir(spark, "read_offers")
    read_raw_offers(spark, table_path(data_dir, "offers")).write.option("header", True).options(**KEEP_BLANKS).csv(out)
    return read_raw_offers_csv(spark, out)


def overlapping_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, the other offers of its category that were live at the same time."""
    raw = read_raw_offers(spark, table_path(data_dir, "offers"))
    return overlap.overlapping_offers(raw.filter(valid_condition()).dropDuplicates(["offer_id"]))


def ticket_trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ticket_trend_curve(offers_from_dir(spark, data_dir))


def offer_sale_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict for each recent offer, from what is known before it starts, the chance that it sells anything."""
    return forecast.sale_forecast(offers_from_dir(spark, data_dir))


def stock_plan(spark: SparkSession, data_dir: str, level: float = 0.9) -> DataFrame:
    """Stock to commit to an offer in each category, with the hidden demand of sold-out offers allowed for."""
    return survival.stock_plan(offers_from_dir(spark, data_dir), level)


def sale_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each setting of an offer raises or lowers its odds of selling."""
    return drivers.sale_drivers(offers_from_dir(spark, data_dir))
