"""Edge cases worked out by hand: constant columns, thresholds met or missed by a hair, sample sizes, quoted titles."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.exprs import safe_corr
from marketlens.operators import evaluation, offers, vector_models


@pytest.mark.parametrize("partitions", [1, 4, 8, 32])
def test_correlation_with_a_constant_is_null_however_rows_are_dealt(spark, partitions):
    df = (spark.range(6000).select((F.col("id") % 300).alias("g"), F.rand(1).alias("x"), (F.col("id") % 300 / 7.0).alias("y"))
          .repartition(partitions))
    assert df.groupBy("g").agg(safe_corr("x", "y").alias("r")).filter("r is not null").count() == 0


def test_window_evaluation_uses_the_exact_threshold(spark):
    rows = [("d", dt.date(2026, 1, 1), 0, 0.876), ("d", dt.date(2026, 1, 5), 1, 0.1), ("e", dt.date(2026, 1, 1), 0, 0.874)]
    scores = spark.createDataFrame(rows, "device string, date date, failure int, score double")
    row = evaluation.failure_window_evaluation(scores, 0.875).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (1, 0, 0, 2)


def test_a_plugged_in_encoder_gets_prefixed_passages(spark):
    titles = spark.createDataFrame([(1, "red mug"), (2, None)], "item_id long, title_clean string")
    lengths = lambda: lambda texts: np.array([[len(t), t.startswith("passage: ")] for t in texts])
    rows = vector_models.encode_titles(titles, "small-e5", encoder_factory=lengths).orderBy("item_id").collect()
    assert [r.embedding for r in rows] == [[16.0, 1.0], [9.0, 1.0]]


def test_keyword_without_a_match_still_has_its_total_row(spark):
    table = spark.createDataFrame([("TOYS", True, 1.0, 1.0, 1.0)], "category string, has_sales boolean, amount double, "
                                  "quantity double, avg_ticket double")
    rows = offers.keyword_cohort(table, "BABY").collect()
    assert [(r.category, r.n) for r in rows] == [(None, 0)]
