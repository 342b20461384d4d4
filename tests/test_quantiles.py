"""Exact distributed quantiles against Spark's own exact percentile."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]


def _expected(df, keys):
    q = F.percentile("x", F.array(*[F.lit(p) for p in PROBS]))
    return {tuple(r[k] for k in keys): (r.n, list(r.q)) for r in
            df.filter(F.col("x").isNotNull()).groupBy(*keys).agg(F.count("x").alias("n"), q.alias("q")).collect()}


def _got(df, keys, **kw):
    return {tuple(r[k] for k in keys): (r.n, list(r.q)) for r in exact_quantiles(df, "x", PROBS, keys, **kw).collect()}


def _frame(spark):
    # Made-up values for the test: skewed groups, heavy ties, a null group key,
    # null values, a one-value group and a group of equal values.
    rng = np.random.default_rng(3)
    rows = [("big", float(v)) for v in np.round(rng.lognormal(0, 2, 6000), 2)]
    rows += [("big", 0.0)] * 3000
    rows += [("small", float(v)) for v in rng.normal(5, 1, 40)]
    rows += [("one", 7.5), ("same", 2.0), ("same", 2.0), ("same", 2.0), ("nulls", None)]
    rows += [(None, float(v)) for v in range(11)]
    return spark.createDataFrame(rows, "g string, x double")


def test_grouped_quantiles_equal_spark_percentile(spark):
    df = _frame(spark)
    want = _expected(df, ["g"])
    got = _got(df, ["g"])
    assert set(got) == set(want)
    for k, (n, q) in want.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(q, rel=1e-12, abs=1e-12)


def test_global_quantiles_equal_spark_percentile(spark):
    df = _frame(spark)
    want = _expected(df, [])
    got = _got(df, [])
    assert got[()][0] == want[()][0]
    assert got[()][1] == pytest.approx(want[()][1], rel=1e-12, abs=1e-12)


def test_no_values_gives_no_rows(spark):
    df = spark.createDataFrame([("a", None)], "g string, x double")
    assert exact_quantiles(df, "x", [0.5], ["g"]).count() == 0


def test_infinite_values_are_the_lowest_and_highest(spark):
    df = spark.createDataFrame([(x,) for x in (float("-inf"), 1.0, 2.0, 3.0, float("inf"), float("nan"), None)], "x double")
    row = exact_quantiles(df, "x", [0.0, 0.5, 1.0]).first()
    assert (row.n, row.q) == (5, [float("-inf"), 2.0, float("inf")])
