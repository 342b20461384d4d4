"""Title similarity jobs against brute-force SQL, plus properties of sampling and LSH."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketlens.plans import similarity as jobs
from marketlens.plans import similarity_sql as sql
from marketlens.sources.titles import vectors_from_dir
from tests.conftest import spark_vs_sql

CASES = [
    ("title_length_stats", sql.TITLE_LENGTH_STATS_SQL, ["form"]),
    ("similar_title_pairs", sql.SIMILAR_TITLE_PAIRS_SQL, ["id_a", "id_b"]),
    ("top_title_pairs", sql.TOP_TITLE_PAIRS_SQL, ["id_a", "id_b"]),
    ("nearest_titles", sql.NEAREST_TITLES_SQL, ["item_id", "rank"]),
    ("similarity_stats", sql.SIMILARITY_STATS_SQL, ["model"]),
    ("embedding_stats", sql.EMBEDDING_STATS_SQL, ["model"]),
    ("neighbor_overlap", sql.NEIGHBOR_OVERLAP_SQL, ["item_id"]),
    ("pair_scores_by_model", sql.PAIR_SCORES_BY_MODEL_SQL, ["id_a", "id_b"]),
    ("model_disagreements", sql.MODEL_DISAGREEMENTS_SQL, ["id_a", "id_b"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_similarity_job_matches_sql(spark, duck, data_dir, name, query, key):
    spark_vs_sql(getattr(jobs, name)(spark, data_dir), duck, query, key, rel=1e-9)


def test_titles_ingest(spark, duck, data_dir, tmp_path):
    df = jobs.titles_ingest(spark, data_dir, str(tmp_path / "t"))
    spark_vs_sql(df, duck, sql.TITLES_INGEST_SQL, ["item_id"])


def test_approx_pairs_recall_and_exact_scores(spark, data_dir):
    exact = {(r.id_a, r.id_b) for r in jobs.similar_title_pairs(spark, data_dir).collect()}
    approx = jobs.title_pairs_approx(spark, data_dir).collect()
    found = {(r.id_a, r.id_b) for r in approx}
    assert all(r.score >= 0.9 for r in approx)
    assert found <= exact
    assert len(found & exact) >= 0.95 * len(exact)


def test_seeded_sample_is_exact_distinct_and_reproducible(spark, data_dir):
    a = jobs.seeded_item_sample(spark, data_dir, n=500, seed=7).collect()
    b = jobs.seeded_item_sample(spark, data_dir, n=500, seed=7).collect()
    c = jobs.seeded_item_sample(spark, data_dir, n=500, seed=8).collect()
    ids = [r.item_id for r in a]
    assert len(ids) == 500 == len(set(ids))
    assert sorted(ids) == sorted(r.item_id for r in b)
    assert sorted(ids) != sorted(r.item_id for r in c)
    everything = jobs.seeded_item_sample(spark, data_dir, n=10 ** 9).count()
    assert everything == spark.read.parquet(f"{data_dir}/titles.parquet").count()


def test_model_correlation_close_to_all_pairs(spark, data_dir, duck):
    got = jobs.model_correlation(spark, data_dir).first()
    assert got.pairs == 10000
    full = duck.execute("""
        WITH v AS (SELECT DISTINCT model, item_id, embedding::DOUBLE[] AS e FROM title_vectors),
        a AS (SELECT item_id, e, sqrt(list_dot_product(e, e)) n FROM v WHERE model = 'enc_base_v2'),
        b AS (SELECT item_id, e, sqrt(list_dot_product(e, e)) n FROM v WHERE model = 'enc_small_v1'),
        ab AS (SELECT a.item_id, a.e ae, a.n an, b.e be, b.n bn FROM a JOIN b USING (item_id))
        SELECT corr(CASE WHEN x.an > 0 AND y.an > 0 THEN list_dot_product(x.ae, y.ae) / (x.an * y.an) ELSE 0 END,
                    CASE WHEN x.bn > 0 AND y.bn > 0 THEN list_dot_product(x.be, y.be) / (x.bn * y.bn) ELSE 0 END)
        FROM ab x JOIN ab y ON x.item_id < y.item_id""").fetchone()[0]
    assert abs(got.pearson - full) <= 0.05


def test_projection_and_clusters_shapes(spark, data_dir):
    proj = jobs.title_projection_3d(spark, data_dir)
    row = proj.filter(F.col("model") == "enc_base_v2").first()
    assert row.explained_1 >= row.explained_2 >= row.explained_3 > 0
    clusters = jobs.title_clusters(spark, data_dir).collect()
    assert len(clusters) == 5
    assert sum(r.size for r in clusters) == vectors_from_dir(spark, data_dir).filter("model = 'enc_base_v2'").count()
    assert all(len(r.examples) == 3 for r in clusters)


def test_encoders_give_one_vector_per_title(spark, data_dir):
    n = spark.read.parquet(f"{data_dir}/titles.parquet").count()
    enc = jobs.encode_titles(spark, data_dir)
    assert enc.count() == n and enc.select(F.size("embedding").alias("d")).distinct().first().d == 256
    w2v = jobs.word2vec_title_vectors(spark, data_dir)
    assert w2v.count() == n and w2v.select(F.size("embedding").alias("d")).distinct().first().d == 100


def test_titles_csv_round_trip(spark, duck, data_dir):
    # An empty title and a missing one are the same thing in CSV.
    spark_vs_sql(jobs.read_titles(spark, data_dir), duck,
                 "SELECT item_id, NULLIF(title, '') AS title, split FROM titles", ["item_id"])


def test_own_encoder_gets_whole_titles_with_the_prefix_of_its_model_family(spark):
    from marketlens.operators.vector_models import encode_titles

    # A stand-in encoder made up for the test: text length, and whether the text carries the passage prefix.
    def factory():
        return lambda texts: [[len(t), t.startswith("passage: ")] for t in texts]

    titles = spark.createDataFrame([(1, "red shoe"), (2, None)], "item_id long, title_clean string")
    for model, extra in (("small-e5", 9), ("plain", 0)):
        rows = encode_titles(titles, model, encoder_factory=factory).collect()
        assert {r.item_id: r.embedding for r in rows} == {1: [8 + extra, extra > 0], 2: [extra, extra > 0]}
        assert {r.model for r in rows} == {model}
