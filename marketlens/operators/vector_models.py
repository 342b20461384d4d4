"""Vector models over titles: encoders, Word2Vec, PCA projection and k-means clusters (MLlib)."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, HashingTF, Normalizer, NGram, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Model names containing this marker expect passages to carry a prefix.
PASSAGE_MODEL_MARKER = "e5"
PASSAGE_PREFIX = "passage: "


def with_passage_prefix(text: F.Column, model_name: str) -> F.Column:
    return F.concat(F.lit(PASSAGE_PREFIX), text) if PASSAGE_MODEL_MARKER in model_name.lower() else text


def encode_titles(titles: DataFrame, model_name: str = "char3-hash-256", dim: int = 256,
                  encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]] | None = None,
                  text_col: str = "title_clean") -> DataFrame:
    """Vectors for clean titles: (model, item_id, embedding).

    With no ``encoder_factory`` the encoder is a JVM pipeline: character
    trigrams hashed into ``dim`` features and scaled to unit length. A factory
    returning ``texts -> matrix`` plugs in any pretrained encoder; it is called
    once per Python worker and applied to Arrow batches.
    """
    text = with_passage_prefix(F.coalesce(F.col(text_col), F.lit("")), model_name)
    base = titles.select("item_id", text.alias("_text"))
    if encoder_factory is None:
        chars = base.withColumn("_chars", F.split("_text", ""))
        grams = NGram(n=3, inputCol="_chars", outputCol="_grams").transform(chars)
        tf = HashingTF(numFeatures=dim, inputCol="_grams", outputCol="_tf").transform(grams)
        unit = Normalizer(p=2.0, inputCol="_tf", outputCol="_vec").transform(tf)
        return unit.select(F.lit(model_name).alias("model"), "item_id",
                           vector_to_array("_vec", "float32").alias("embedding"))

    cache: dict[str, Callable] = {}

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if "encoder" not in cache:
                cache["encoder"] = encoder_factory()
            mat = np.asarray(cache["encoder"](texts.tolist()), dtype=np.float32)
            yield pd.Series(list(mat))

    return base.select(F.lit(model_name).alias("model"), "item_id", encode("_text").alias("embedding"))


def word2vec_vectors(titles: DataFrame, size: int = 100, seed: int = 42, min_count: int = 1,
                     partitions: int | None = None, text_col: str = "title_clean") -> DataFrame:
    """Train a skip-gram Word2Vec on clean titles; a title's vector is the mean of its words."""
    tokens = titles.select("item_id", F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), " "),
                                               lambda t: t != "").alias("_tokens"))
    parts = partitions or max(1, tokens.sparkSession.sparkContext.defaultParallelism)
    w2v = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, numPartitions=parts,
                   inputCol="_tokens", outputCol="_vec")
    model = w2v.fit(tokens)
    return model.transform(tokens).select(F.lit("word2vec").alias("model"), "item_id",
                                          vector_to_array("_vec", "float32").alias("embedding"))


def pca_projection(vectors: DataFrame, model: str, k: int = 3) -> DataFrame:
    """Centre a model's vectors, project them on k principal components, report explained variance.

    Component signs are fixed so that each component's largest loading is
    positive, which makes runs comparable.
    """
    v = vectors.filter(F.col("model") == model).select("item_id", "embedding")
    dim_row = v.select(F.size("embedding").alias("d")).limit(1).collect()
    if not dim_row:
        return vectors.sparkSession.createDataFrame(
            [], "model string, item_id long, " + ", ".join(f"pc{i + 1} double" for i in range(k))
            + ", " + ", ".join(f"explained_{i + 1} double" for i in range(k)))
    dim = dim_row[0].d
    means = v.select(*[F.avg(F.col("embedding")[i].cast("double")).alias(f"m{i}") for i in range(dim)]).first()
    mean_arr = F.array(*[F.lit(float(means[f"m{i}"] or 0.0)) for i in range(dim)])
    centred = v.select("item_id", array_to_vector(F.zip_with(F.col("embedding"), mean_arr,
                                                             lambda x, m: x.cast("double") - m)).alias("features"))
    fitted = PCA(k=k, inputCol="features", outputCol="pcs").fit(centred)
    pc = fitted.pc.toArray()
    flips = [1.0 if pc[np.argmax(np.abs(pc[:, j])), j] >= 0 else -1.0 for j in range(k)]
    ev = [float(x) for x in fitted.explainedVariance.toArray()]
    proj = fitted.transform(centred).select("item_id", vector_to_array("pcs").alias("p"))
    return proj.select(F.lit(model).alias("model"), "item_id",
                       *[(F.col("p")[j] * F.lit(flips[j])).alias(f"pc{j + 1}") for j in range(k)],
                       *[F.lit(ev[j]).alias(f"explained_{j + 1}") for j in range(k)])


def kmeans_clusters(vectors: DataFrame, titles: DataFrame, model: str, k: int = 5, starts: int = 10,
                    seed: int = 42, examples: int = 3) -> DataFrame:
    """K-means on a model's raw vectors, best of ``starts`` seeds by training cost.

    One row per cluster: size, share, and the titles of the items nearest its
    centre as examples.
    """
    v = vectors.filter(F.col("model") == model).select("item_id", array_to_vector(
        F.transform("embedding", lambda x: x.cast("double"))).alias("features")).cache()
    best, best_cost = None, None
    for i in range(starts):
        fitted = KMeans(k=k, seed=seed + i, featuresCol="features", predictionCol="cluster").fit(v)
        cost = fitted.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = fitted, cost
    centres = [c.tolist() for c in best.clusterCenters()]
    assigned = best.transform(v).select("item_id", "cluster", vector_to_array("features").alias("x"))
    centre_col = F.element_at(F.array(*[F.array(*[F.lit(float(c)) for c in cen]) for cen in centres]),
                              F.col("cluster") + 1)
    dist = F.aggregate(F.zip_with("x", centre_col, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, y: s + y)
    scored = assigned.withColumn("d", dist)
    near = Window.partitionBy("cluster").orderBy("d", "item_id")
    ex = (scored.withColumn("r", F.row_number().over(near)).filter(F.col("r") <= examples)
          .join(titles.select("item_id", "title"), "item_id", "left")
          .groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("r", "title"))).alias("e")))
    sizes = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    total = F.sum("size").over(Window.partitionBy())  # one row per cluster
    v.unpersist()
    return (sizes.join(ex, "cluster", "left")
            .select(F.lit(model).alias("model"), F.col("cluster").cast("int"), "size",
                    (F.col("size") / total).alias("share"), F.col("e.title").alias("examples"),
                    F.lit(float(best_cost)).alias("training_cost")))
