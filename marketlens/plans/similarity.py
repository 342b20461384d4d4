"""Title similarity jobs: each reads a data folder and returns a lazy result.

Inputs are ``titles.parquet``, ``title_vectors.parquet`` (vectors from upstream
encoders, one or more models) and ``title_pairs.parquet`` (pairs to compare). The two encoders compared by default
are ``enc_base_v2`` and ``enc_small_v1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import safe_corr
from marketlens.operators import retrieval, sampling
from marketlens.operators.components import connected_components
from marketlens.operators import similarity as sim
from marketlens.operators import vector_models as vm
from marketlens.session import table_path, work_dir, written
from marketlens.sources.offers import KEEP_BLANKS
from marketlens.sources.titles import (
    clean_title, ingest_titles, read_raw_titles, read_title_pairs, titles_from_dir, vectors_from_dir,
)

BASE_MODEL = "enc_base_v2"
SMALL_MODEL = "enc_small_v1"
MODELS = [BASE_MODEL, SMALL_MODEL]


def titles_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise titles for matching and write one row per item with its clean title."""
    out = out_dir or work_dir(spark, "titles_ingest")
    return ingest_titles(spark, read_raw_titles(spark, table_path(data_dir, "titles")), out)


def title_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of titles in characters and words, raw and clean."""
    raw = read_raw_titles(spark, table_path(data_dir, "titles"))
    forms = raw.select(F.coalesce("title", F.lit("")).alias("raw"), clean_title("title").alias("clean"))
    long = forms.unpivot([], ["raw", "clean"], "form", "text").select(
        "form", F.length("text").cast("bigint").alias("chars"),
        F.regexp_count("text", F.lit(r"(?U)\S+")).cast("bigint").alias("words"))
    aggs = []
    for c in ("chars", "words"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"), F.min(c).alias(f"{c}_min"),
                 F.max(c).alias(f"{c}_max"), F.median(c).cast("double").alias(f"{c}_median")]
    return long.groupBy("form").agg(*aggs)


def similar_title_pairs(spark: SparkSession, data_dir: str, model: str = BASE_MODEL, threshold: float = 0.9,
                        out_dir: str | None = None) -> DataFrame:
    """All pairs of items whose vectors are near-duplicates, with both raw titles, best first.

    The pairs are checkpointed once, written as a CSV folder with a header
    (score shown to 4 places, best first) and returned at full precision.
    """
    vectors = vectors_from_dir(spark, data_dir)
    titles = read_raw_titles(spark, table_path(data_dir, "titles")).select("item_id", "title")
    pairs = sim.similar_pairs(vectors, model, threshold)
    ta = titles.select(F.col("item_id").alias("id_a"), F.col("title").alias("title_a"))
    tb = titles.select(F.col("item_id").alias("id_b"), F.col("title").alias("title_b"))
    named = pairs.join(ta, "id_a").join(tb, "id_b").select("id_a", "id_b", "title_a", "title_b", "score")
    named = named.checkpoint(eager=True)
    out = out_dir or work_dir(spark, "similar_title_pairs")
    best_first = [F.desc(F.round("score", sim.SCORE_DECIMALS)), "id_a", "id_b"]
    (named.orderBy(*best_first)
     .select("id_a", "id_b", "title_a", "title_b", F.round("score", 4).alias("score"))
     .write.mode("errorifexists").option("header", True).option("escape", '"').options(**KEEP_BLANKS).csv(f"{out}/pairs"))
    return named.orderBy(*best_first)


def top_title_pairs(spark: SparkSession, data_dir: str, model: str = BASE_MODEL, k: int = 100) -> DataFrame:
    return sim.top_pairs(vectors_from_dir(spark, data_dir), model, k)


def nearest_titles(spark: SparkSession, data_dir: str, model: str = BASE_MODEL, k: int = 5) -> DataFrame:
    return sim.nearest_neighbors(vectors_from_dir(spark, data_dir), model, k)


def similarity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.similarity_stats(vectors_from_dir(spark, data_dir), MODELS)


def embedding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.embedding_stats(vectors_from_dir(spark, data_dir))


def pair_scores_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requested item pairs under every encoder side by side; null where an item lacks a vector."""
    pairs = read_title_pairs(spark, table_path(data_dir, "title_pairs"))
    return sim.pair_scores_by_model(vectors_from_dir(spark, data_dir), pairs, MODELS)


def model_disagreements(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The requested item pairs on which the encoders disagree most, each pair once."""
    pairs = read_title_pairs(spark, table_path(data_dir, "title_pairs")).distinct()
    return sim.model_disagreements(vectors_from_dir(spark, data_dir), pairs, MODELS, k)


def _both_models(vectors: DataFrame) -> DataFrame:
    a = vectors.filter(F.col("model") == BASE_MODEL).select("item_id")
    b = vectors.filter(F.col("model") == SMALL_MODEL).select("item_id")
    return a.join(b, "item_id", "left_semi")


def model_correlation(spark: SparkSession, data_dir: str, n_pairs: int = 10000, seed: int = 42) -> DataFrame:
    """Pearson correlation of the two encoders' cosines on random item pairs."""
    vectors = vectors_from_dir(spark, data_dir)
    pairs = sampling.random_pairs(_both_models(vectors), n_pairs, seed)
    scored = sim.pair_scores_by_model(vectors, pairs, MODELS)
    return scored.agg(F.count(F.lit(1)).alias("pairs"), safe_corr(BASE_MODEL, SMALL_MODEL).alias("pearson"))


def neighbor_overlap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return sim.neighbor_overlap(vectors_from_dir(spark, data_dir), BASE_MODEL, SMALL_MODEL, k)


def title_pairs_approx(spark: SparkSession, data_dir: str, model: str = BASE_MODEL,
                       threshold: float = 0.9) -> DataFrame:
    return sim.approx_similar_pairs(vectors_from_dir(spark, data_dir), model, threshold)


def ranking_consistency(spark: SparkSession, data_dir: str, n_queries: int = 100, k: int = 10,
                        seed: int = 42) -> DataFrame:
    """Overlap@k and Spearman's rho between the encoders for sampled query items."""
    vectors = vectors_from_dir(spark, data_dir)
    queries = sampling.seeded_sample(_both_models(vectors), n_queries, seed)
    return sim.ranking_consistency(vectors, BASE_MODEL, SMALL_MODEL, queries, k)


def title_projection_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = vectors_from_dir(spark, data_dir)
    return vm.pca_projection(vectors, BASE_MODEL).unionByName(vm.pca_projection(vectors, SMALL_MODEL))


def title_clusters(spark: SparkSession, data_dir: str, model: str = BASE_MODEL, k: int = 5) -> DataFrame:
    titles = read_raw_titles(spark, table_path(data_dir, "titles"))
    return vm.kmeans_clusters(vectors_from_dir(spark, data_dir), titles, model, k)


def encode_titles(spark: SparkSession, data_dir: str, model_name: str = "char3-hash-256") -> DataFrame:
    return vm.encode_titles(titles_from_dir(spark, data_dir), model_name)


def word2vec_title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vm.word2vec_vectors(titles_from_dir(spark, data_dir))


def seeded_item_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    titles = read_raw_titles(spark, table_path(data_dir, "titles")).select("item_id", "title")
    return sampling.seeded_sample(titles, n, seed)


def encoder_report(spark: SparkSession, data_dir: str, n_pairs: int = 10000, seed: int = 42) -> DataFrame:
    """Similarity, vector and agreement statistics of every encoder, as one long table."""
    vectors = vectors_from_dir(spark, data_dir).checkpoint(eager=True)
    models = sorted(r.model for r in vectors.select("model").distinct().collect())
    stats = sim.similarity_stats(vectors, models)
    emb = sim.embedding_stats(vectors)

    def long(section: str, df: DataFrame) -> DataFrame:
        cols = [c for c, t in df.dtypes if c != "model" and t in ("double", "bigint", "int")]
        df = df.select("model", *[F.col(c).cast("double").alias(c) for c in cols])
        return df.unpivot(["model"], cols, "metric", "value").select(F.lit(section).alias("section"), "model",
                                                                     "metric", "value")

    out = long("similarity", stats).unionByName(long("vectors", emb))
    for i, a in enumerate(models):
        for b in models[i + 1:]:
            items = (vectors.filter(F.col("model") == a).select("item_id")
                     .join(vectors.filter(F.col("model") == b).select("item_id"), "item_id", "left_semi"))
            pairs = sampling.random_pairs(items, n_pairs, seed)
            scored = sim.pair_scores_by_model(vectors, pairs, [a, b])
            corr = scored.agg(safe_corr(a, b).alias("value")).select(
                F.lit("agreement").alias("section"), F.lit(f"{a}|{b}").alias("model"),
                F.lit("pearson").alias("metric"), "value")
            out = out.unionByName(corr)
    return out


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the titles through CSV (quotes, commas and line breaks kept) and back."""
    from marketlens.sources.titles import read_raw_titles_csv
    out = work_dir(spark, "read_titles")
    (read_raw_titles(spark, table_path(data_dir, "titles"))
     .write.option("header", True).option("escape", '"').option("quoteAll", True).options(**KEEP_BLANKS).csv(out))
    return read_raw_titles_csv(spark, out)


def duplicate_item_groups(spark: SparkSession, data_dir: str, model: str = BASE_MODEL, threshold: float = 0.9) -> DataFrame:
    """Items that are near-duplicates of one another, directly or through others; the smallest item names the group."""
    titles = read_raw_titles(spark, table_path(data_dir, "titles")).select("item_id", "title")
    titled = vectors_from_dir(spark, data_dir).join(titles.select("item_id"), "item_id", "left_semi")
    linked = written(sim.linked_items(titled, model, threshold), "linked-items")
    groups = connected_components(linked.select(F.col("item_id").alias("a"), F.col("other").alias("b"))).toDF("item_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    own = linked.groupBy("item_id").agg(F.sum("links").alias("links"))
    return (groups.join(sizes, "group_id").join(own, "item_id").join(titles, "item_id")
            .select("item_id", "group_id", "group_size", "links", "title"))


def encoder_retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which encoder is better at finding a product that was listed again under a differently written title."""
    return retrieval.encoder_retrieval_quality(titles_from_dir(spark, data_dir), vectors_from_dir(spark, data_dir))
