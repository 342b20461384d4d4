"""Chance that an offer will sell anything, predicted before it starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.labels import split_date
from marketlens.session import written

#: A rate counts as if so many offers with the overall rate had been seen before.
PRIOR_OFFERS = 50
TRAIN_SHARE = FIT_SHARE = 0.8
RATED = ("category", "domain_id")


def earlier_rates(offers: DataFrame, keys: Sequence[str] = RATED, prior: float = PRIOR_OFFERS) -> DataFrame:
    """Add ``<key>_rate``: the smoothed share of offers of the same key that sold, among known offers of earlier days.

    ``offers`` holds start_date, has_sales, known (whether its sales may be learned
    from) and the keys. A null or new key has the overall rate of earlier days, and the
    first day has one half.
    """
    sold, seen = F.sum((F.col("known") & F.col("has_sales")).cast("int")), F.sum(F.col("known").cast("int"))
    before = lambda w: w.orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each day, or for each day and key: the running totals are over days only.
    days = offers.groupBy("start_date").agg(sold.alias("s"), seen.alias("n"))
    overall = before(Window.partitionBy())
    out = offers.join(days.select("start_date", F.coalesce((F.sum("s").over(overall) + 1) / (F.sum("n").over(overall) + 2), F.lit(0.5))
                                  .alias("overall_rate")), "start_date")
    for key in keys:
        own = before(Window.partitionBy(key))
        daily = offers.filter(F.col(key).isNotNull()).groupBy(key, "start_date").agg(sold.alias("s"), seen.alias("n"))
        totals = daily.select(key, "start_date", F.sum("s").over(own).alias("_s"), F.sum("n").over(own).alias("_n"))
        rate = (F.coalesce("_s", F.lit(0)) + prior * F.col("overall_rate")) / (F.coalesce("_n", F.lit(0)) + prior)
        out = out.join(totals, [key, "start_date"], "left").withColumn(f"{key}_rate", rate).drop("_s", "_n")
    return out


def _inputs() -> Column:
    """Indicators of hour, weekday, stock and duration ranges and free shipping, and log-odds of the rates."""
    one_of = lambda value, n: [(F.coalesce(value, F.lit(-1)) == i).cast("double") for i in range(n)]
    doubled = lambda value: F.least(F.floor(F.log2(F.greatest(value, F.lit(0.0)) + 1)), F.lit(11))
    odds = [F.log(F.greatest(F.col(c), F.lit(1e-6)) / F.greatest(1 - F.col(c), F.lit(1e-6))) for c in ("overall_rate", *(f"{k}_rate" for k in RATED))]
    stock = F.log(F.greatest(F.col("stock"), F.lit(0)) + 1.0)
    return array_to_vector(F.array(*one_of(F.col("start_hour"), 24), *one_of(F.col("weekday"), 7), *one_of(doubled(F.col("stock")), 12),
                                   *one_of(doubled(F.col("duration_h")), 12), F.col("free_shipping").cast("double"), stock, *odds))


def sale_forecast(offers: DataFrame) -> DataFrame:
    """Predicted chance of any sale for the last fifth of the offers, learned from the offers before them.

    ``offers`` are clean offers. Training offers start before the day of the first
    offer after ``TRAIN_SHARE`` of them, and all others are predicted. The model is
    fitted on the earlier training offers and its probabilities are calibrated on the
    later ones. Sales of predicted offers are used nowhere but in has_sales. Returns
    offer_id, start_date, has_sales and p_sale, which is one half without training offers.
    """
    by_day = offers.select(F.col("start_date").alias("date"))
    cut = split_date(by_day, TRAIN_SHARE).first().cut_date
    if cut is None:
        return offers.select("offer_id", "start_date", "has_sales", F.lit(0.5).alias("p_sale")).limit(0)
    fit_until = split_date(by_day.filter(F.col("date") < cut), FIT_SHARE).first().cut_date or cut
    known = offers.withColumn("known", F.col("start_date") < F.lit(cut))
    stage = F.when(~F.col("known"), "tested").when(F.col("start_date") < F.lit(fit_until), "fitted").otherwise("calibrated")
    rows = written(earlier_rates(known).select("offer_id", "start_date", "has_sales", F.col("has_sales").cast("double").alias("label"),
                                               stage.alias("stage"), _inputs().alias("features")), "forecast-inputs")
    classes = {r.stage: r.n for r in rows.groupBy("stage").agg(F.count_distinct("label").alias("n")).collect()}
    if "fitted" not in classes:
        return rows.filter("stage = 'tested'").select("offer_id", "start_date", "has_sales", F.lit(0.5).alias("p_sale"))
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(rows.filter("stage = 'fitted'"))
    chance = F.get(vector_to_array("probability"), 1)
    scored = model.transform(rows).withColumn("p", F.coalesce(chance, F.lit(0.0)))
    if classes.get("calibrated") == 2:
        clipped = F.least(F.greatest("p", F.lit(1e-6)), F.lit(1 - 1e-6))
        odds = scored.select("offer_id", "start_date", "has_sales", "label", "stage", array_to_vector(F.array(F.log(clipped / (1 - clipped)))).alias("features"))
        fitted = LogisticRegression(maxIter=50).fit(odds.filter("stage = 'calibrated'"))
        scored = fitted.transform(odds).withColumn("p", chance)
    return scored.filter("stage = 'tested'").select("offer_id", "start_date", "has_sales", F.col("p").alias("p_sale"))
