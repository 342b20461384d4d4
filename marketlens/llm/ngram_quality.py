"""Document quality rules: fixed text measures, then a calibrated n-gram classifier.

Every text is measured (words, symbols, repeated lines, repeated word windows).
Texts that are too short or mostly repetition fail outright. The others are
judged by a logistic regression over hashed words, word pairs and character
4-grams, fitted on rows labelled good or bad and calibrated on labelled rows
left out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.hashed_linear import FeatureGroup, LinearModel, hashed, train_on_sample
from marketlens.llm.tables import read_table
from marketlens.llm.words import TextBlock, Words, repeated_window_words, sliding_pairs, split_words, text_blocks
from marketlens.session import shared

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_PROBABILITY = 0.5
SAMPLE_ROWS = 2000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def ngram_features(block: TextBlock, words: Words | None = None) -> list[FeatureGroup]:
    """Words, pairs of neighbouring words and character 4-grams (by bytes, case kept) of each text."""
    words = words or split_words(block)
    pairs, text = sliding_pairs(words)
    pair_bounds = np.searchsorted(text, np.arange(block.n_texts + 1))
    data = block.data.astype(np.uint64)
    grams = data[:0] if len(data) < 4 else (data[:-3] | data[1:-2] << np.uint64(8) | data[2:-1] << np.uint64(16)
                                            | data[3:] << np.uint64(24))
    starts = np.minimum(block.offsets[:-1], len(grams))
    return [FeatureGroup(hashed(words.hashes), words.bounds[:-1], words.bounds[1:]),
            FeatureGroup(hashed(pairs), pair_bounds[:-1], pair_bounds[1:]),
            FeatureGroup(hashed(grams + np.uint64(1 << 40)), starts, np.maximum(starts, block.offsets[1:] - 3))]


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_measures(block: TextBlock, words: Words) -> dict[str, np.ndarray]:
    data = block.data
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(in_word, words.starts, 1)
    np.subtract.at(in_word, words.ends, 1)
    first_byte = (data & 0xC0) != 0x80
    return {
        "n_words": words.counts,
        "word_chars": block.per_text((np.cumsum(in_word[:-1], dtype=np.int8) > 0) & first_byte),
        "n_symbols": block.per_text(_SYMBOL[data]),
        "n_dup_lines": np.array([repeated_lines(block.text(i)) for i in range(block.n_texts)], dtype=np.int64),
        "n_repeat_words": repeated_window_words(words),
    }


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LinearModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds doc_id and quality (1 good, 0 bad); null qualities are left
    out, and of repeated ids the best quality counts.
    """
    chosen = (labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return train_on_sample(sample.select(F.col("text").alias("sample_text"),
                                         F.col("quality").cast("double").alias("sample_target")), ngram_features)


def judge_documents(docs: DataFrame, model: LinearModel, keep_probability: float = KEEP_PROBABILITY,
                    min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """Measures and verdict of every document; a null text counts as empty and so fails for its length.

    ``docs`` needs doc_id and text; other columns are left out. Returns doc_id,
    the measures, base_failed, kept and the calibrated probability of good quality.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shared_model = shared(docs.sparkSession, model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = shared_model()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = split_words(block)
                found = text_measures(block, words)
                n, repeats = found["n_words"], found["n_repeat_words"]
                failed = (n < min_words) | (100 * repeats > max_repeat_percent * n)
                good = classifier.probabilities(ngram_features(block, words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n_texts), *(pa.array(found[m], pa.int64()) for m in measures),
                     pa.array(failed), pa.array(~failed & (good >= keep_probability)), pa.array(good)],
                    names=["doc_id", *measures, "base_failed", "kept", "quality_probability"])

    schema = T.StructType([docs.select("doc_id").schema[0], *(T.StructField(m, T.LongType()) for m in measures),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
                           T.StructField("quality_probability", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with a classifier fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))
