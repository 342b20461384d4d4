"""What each setting of an offer does to its odds of selling, with the other settings held equal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.offers import duration_bucket, stock_bucket
from marketlens.session import written

FACTORS = ("category", "stock_bucket", "duration_bucket", "start_hour", "weekday", "free_shipping")
#: MLlib's solver gives about six digits; each Newton step doubles them.
NEWTON_STEPS = 2


def sale_drivers(offers: DataFrame) -> DataFrame:
    """Each level of six factors with its offers, conversion and odds ratio.

    The log-odds of a sale are an intercept plus one effect for each factor. The effects
    minimise the log-loss summed over all offers plus half the sum of their squares, which
    makes those of a factor add up to 0. Null is a level of its own. If all offers
    sold, or none did, every odds ratio is 1.
    """
    levels = {"stock_bucket": stock_bucket()[0], "duration_bucket": duration_bucket()[0]}
    # A level starts with "=", so that null can't be taken for a text.
    texts = [F.coalesce(F.concat(F.lit("="), levels.get(f, F.col(f)).cast("string")), F.lit("null")).alias(f) for f in FACTORS]
    # Offers with equal levels count as one weighted row.
    cells = written(offers.select(*texts, "has_sales").groupBy(*FACTORS).agg(
        F.count("*").alias("n"), F.count_if("has_sales").alias("sold")), "offer-settings")
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("key")) for f in FACTORS])
    totals = cells.select("n", "sold", F.inline(pairs)).groupBy("factor", "key").agg(F.sum("n").alias("offers"), F.sum("sold").alias("sold"))
    n, sold = cells.agg(F.sum("n"), F.sum("sold")).first()
    effect = F.lit(0.0)
    if n and 0 < sold < n:
        effects = offers.sparkSession.createDataFrame(_effects(cells, n), "factor string, key string, effect double")
        totals, effect = totals.join(effects, ["factor", "key"]), F.col("effect")
    return totals.select("factor", F.when(F.col("key") != "null", F.substring("key", 2, 2**31 - 1)).alias("level"), "offers",
                         (F.col("sold") / F.col("offers")).alias("conv"), F.exp(effect).alias("odds_ratio"))


def _effects(cells: DataFrame, n: int) -> list[tuple[str, str, float]]:
    """Factor, level and effect of the penalised logistic regression over weighted cells with sold and unsold offers."""
    outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("sold").cast("double").alias("weight")),
                       F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("sold")).cast("double").alias("weight")))
    rows = cells.select(*FACTORS, F.inline(outcomes)).filter("weight > 0")
    places, vectors = [f"{f}_place" for f in FACTORS], [f"{f}_vector" for f in FACTORS]
    encoder = Pipeline(stages=[StringIndexer(inputCols=list(FACTORS), outputCols=places),
                               OneHotEncoder(inputCols=places, outputCols=vectors, dropLast=False),
                               VectorAssembler(inputCols=vectors, outputCol="features")]).fit(rows)
    levels = encoder.stages[0].labelsArray
    firsts = [sum(map(len, levels[:i])) for i in range(len(FACTORS))]
    at = F.array(*[(F.col(p) + first).cast("int") for p, first in zip(places, firsts)])
    encoded = written(encoder.transform(rows).select("label", "weight", "features", at.alias("at")), "encoded-settings")
    # The solver's loss is a mean over the offers, so the penalty is divided by their number as well.
    model = LogisticRegression(weightCol="weight", regParam=1 / n, standardization=False, tol=1e-9, maxIter=500).fit(encoded)
    effects = np.append(model.coefficients.toArray(), model.intercept)
    for _ in range(NEWTON_STEPS):
        effects = _newton_step(encoded, effects)
    return [(f, level, float(effect)) for (f, level), effect in zip(((f, x) for f, own in zip(FACTORS, levels) for x in own), effects)]


def _newton_step(encoded: DataFrame, effects: np.ndarray) -> np.ndarray:
    """The effects, the intercept last, after one Newton step on the penalised loss.

    Spark sums the second derivatives for each pair of levels that occur together. The step
    solves for them by conjugate gradients, so no matrix of all levels is built.
    """
    size = len(effects)

    def derivatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            label, weight = (batch.column(i).to_numpy() for i in range(2))
            at = np.column_stack([batch.column(2).flatten().to_numpy().reshape(len(label), -1), np.full(len(label), size - 1)]).astype(np.int64)
            p = 1 / (1 + np.exp(-effects[at].sum(1)))
            pairs = (at[:, :, None] * size + at[:, None, :]).reshape(len(at), -1)
            keys, place = np.unique(np.hstack([pairs, size * size + at]), return_inverse=True)
            each = np.hstack([np.repeat((weight * p * (1 - p))[:, None], pairs.shape[1], 1), np.repeat((weight * (p - label))[:, None], at.shape[1], 1)])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(place.ravel(), each.ravel()))], names=["key", "part"])

    sums = encoded.select("label", "weight", "at").mapInArrow(derivatives, "key long, part double").groupBy("key").agg(F.sum("part").alias("part")).toPandas()
    key, part = sums["key"].to_numpy(), sums["part"].to_numpy()
    second = key < size * size
    i, j, bend = key[second] // size, key[second] % size, part[second]
    penalty = np.append(np.ones(size - 1), 0.0)
    slope = np.bincount(key[~second] - size * size, part[~second], size) + penalty * effects
    scale = penalty + np.bincount(i[i == j], bend[i == j], size)
    step, rest = np.zeros(size), slope.copy()
    ahead = rest / scale
    left = start = rest @ ahead
    for _ in range(20 * size):
        if left <= 1e-24 * start:
            break
        product = np.bincount(i, bend * ahead[j], size) + penalty * ahead
        length = left / (ahead @ product)
        step, rest = step + length * ahead, rest - length * product
        before, left = left, rest @ (rest / scale)
        ahead = rest / scale + left / before * ahead
    return effects - step
