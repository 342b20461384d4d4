"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the table that the one before it wrote, works on all of it, and
returns it with its decisions applied. ``run`` chains the stages over a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import chunked_bpe, decontaminate, line_spread, odd_sketches, weak_quality
from marketlens.llm.tables import read_table
from marketlens.session import written


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the scorer trained on heuristic labellers rejects."""
    return weak_quality.good_documents(docs, weak_quality.train_weak_model(docs))


def line_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many sites carry out of the texts, and recount the characters of changed texts."""
    cleaned = line_spread.without_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = odd_sketches.near_duplicate_groups(docs).filter("not kept").select("doc_id")
    return docs.join(written(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def benchmark_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(written(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def token_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    encoded = chunked_bpe.encode_documents(docs, chunked_bpe.default_tokenizer())
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "decoded_text")


STAGES = [
    ("quality classifier", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("token encoding", token_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
