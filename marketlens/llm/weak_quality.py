"""Document quality without hand labels: heuristic labellers, their estimated accuracies, and a scorer trained on them.

Each labeller looks at one trait of a text and votes good, bad or nothing. No
labeller is right everywhere, and they overlap. Expectation-maximisation over
the vote patterns of all documents estimates how often each labeller votes what
on good and on bad texts, and from that how probably each pattern belongs to a
good text. These posterior labels train a hashed linear scorer on word forms and
their neighbours, which then judges every document, also those on which no
labeller had a firm view.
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
from marketlens.llm.words import TextBlock, Words, mix, repeated_window_words, split_words, text_blocks
from marketlens.session import shared

KEEP_PROBABILITY = 0.5
SAMPLE_ROWS = 2000

#: Each labeller: the share that it measures, and the limits between which it abstains; at or beyond the bad limit it
#: votes bad, at or beyond the good limit good.
LABELLERS = {
    "symbols_per_word": (0.30, 0.05),
    "exclamations_per_word": (0.30, 0.05),
    "wordless_tokens": (0.25, 0.05),
    "upper_case_letters": (0.60, 0.25),
    "words_repeating_the_last": (0.30, 0.05),
    "words_in_repeated_windows": (0.50, 0.20),
    "long_words": (0.95, 0.75),
}

_LOWER, _UPPER, _DIGIT, _OTHER_LETTER = 1, 2, 3, 4
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[list(range(33, 127))] = np.arange(33, 127)
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A], _CLASS[0x80:] = _LOWER, _UPPER, _DIGIT, _OTHER_LETTER
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>=_~^{}[]\\")] = True
_IS_LETTER = np.isin(_CLASS, (_LOWER, _UPPER, _DIGIT, _OTHER_LETTER)) & (np.arange(256) > 32)


def _repeats(words: Words) -> np.ndarray:
    """Whether each word equals the word before it in its text."""
    same = np.zeros(len(words.hashes), dtype=bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1])
    same[words.bounds[:-1][words.counts > 0]] = False
    return same


def labeller_votes(block: TextBlock, words: Words) -> np.ndarray:
    """Votes of all labellers on each text (columns in the order of LABELLERS): 0 nothing, 1 bad, 2 good."""
    data, text, n = block.data, words.text_of, np.maximum(words.counts, 1)
    letters = np.concatenate(([0], np.cumsum(_IS_LETTER[data], dtype=np.int64)))
    upper = block.per_text(_CLASS[data] == _UPPER)
    lower = block.per_text(_CLASS[data] == _LOWER)
    per_word = lambda flags: np.bincount(text[flags], minlength=block.n_texts) / n
    shares = np.stack([
        block.per_text(_IS_SYMBOL[data]) / n,
        block.per_text(data == ord("!")) / n,
        per_word(letters[words.ends] == letters[words.starts]),
        upper / np.maximum(upper + lower, 1),
        per_word(_repeats(words)),
        repeated_window_words(words) / n,
        per_word(words.ends - words.starts > 3),
    ], axis=1)
    limits = np.array(list(LABELLERS.values()))
    votes = np.where(shares >= limits[:, 0], 1, np.where(shares <= limits[:, 1], 2, 0))
    votes[words.counts == 0] = 0
    votes[words.counts < 10, -1] = 0  # a few words say little about the mix of long and short ones
    return votes


def word_form_features(block: TextBlock, words: Words | None = None) -> list[FeatureGroup]:
    """Words, word forms, and pairs of neighbouring forms.

    A form is the kind of the first, second and last character, the length in
    steps, and whether the word repeats the one before it.
    """
    words = words or split_words(block)
    starts, ends = words.starts, words.ends
    kinds = _CLASS[block.data].astype(np.uint64)
    size = np.minimum(ends - starts, 15).astype(np.uint64) // np.uint64(3)
    form = (kinds[starts] | kinds[np.minimum(starts + 1, ends - 1)] << np.uint64(8) | kinds[ends - 1] << np.uint64(16)
            | size << np.uint64(24) | _repeats(words).astype(np.uint64) << np.uint64(32))
    before = np.concatenate((form[:1], form[:-1]))
    pair = mix(form * np.uint64(31) + before + np.uint64(1 << 50))
    lo, hi = words.bounds[:-1], words.bounds[1:]
    return [FeatureGroup(hashed(words.hashes), lo, hi), FeatureGroup(hashed(mix(form)), lo, hi),
            FeatureGroup(hashed(pair), np.minimum(lo + 1, hi), hi)]


def vote_patterns(docs: DataFrame) -> DataFrame:
    """doc_id and the labellers' votes as one number in base 3, first labeller lowest."""
    places = 3 ** np.arange(len(LABELLERS))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [labeller_votes(block, split_words(block)) @ places for block in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [places[:0]]), pa.int32())],
                                             names=["doc_id", "pattern"])

    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("pattern", T.IntegerType())])
    return docs.select("doc_id", "text").mapInArrow(vote, schema)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the probability that each pattern belongs to a good text, and the
    labellers' vote probabilities (labeller, class bad or good, vote). It starts
    from a majority in which any bad vote outweighs the good ones.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.where((votes == 1).any(axis=1), 0.1, np.where((votes == 2).any(axis=1), 0.95, 0.5))
    table = np.full((len(LABELLERS), 2, 3), 1 / 3)
    for _ in range(steps):
        share = np.stack([(1 - good) * counts, good * counts])
        for vote in range(3):
            table[:, :, vote] = ((votes == vote).T.astype(float) @ share.T) + 0.01
        table /= table.sum(axis=2, keepdims=True)
        prior = (share.sum(axis=1) + 0.5) / (share.sum() + 1)
        logs = np.log(prior)[:, None] + sum(np.log(table[j][:, votes[:, j]]) for j in range(len(LABELLERS)))
        updated = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -60, 60)))
        if np.abs(updated - good).max(initial=0) < 1e-7:
            break
        good = updated
    return good, table


def train_weak_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LinearModel:
    """Estimate labeller accuracies on all documents and fit the scorer on at most ``sample_rows`` of them.

    The sample is chosen by a hash of the ids. Vote patterns are counted by
    Spark; at most 3 to the number of labellers of them come to the driver.
    """
    votes = vote_patterns(docs)
    found = votes.groupBy("pattern").count().toPandas().sort_values("pattern")
    patterns, counts = found["pattern"].to_numpy(np.int64), found["count"].to_numpy(np.float64)
    good, _ = estimate_accuracies(patterns, counts)
    spark = docs.sparkSession
    posterior = spark.createDataFrame([(int(p), float(g)) for p, g in zip(patterns, good)],
                                      "pattern int, sample_target double")
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    patterns_of = vote_patterns(texts).distinct()
    sample = texts.join(F.broadcast(patterns_of), "doc_id").join(F.broadcast(posterior), "pattern")
    return train_on_sample(sample.select(F.col("text").alias("sample_text"), "sample_target"), word_form_features)


def score_documents(docs: DataFrame, model: LinearModel, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """doc_id, probability of good quality, and whether the document is kept.

    A text without a word (null, empty or blank) has a null probability and is
    not kept. Columns of ``docs`` other than doc_id and text are left out.
    """
    shared_model = shared(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared_model()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = split_words(block)
                good = scorer.probabilities(word_form_features(block, words))
                empty = words.counts == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n_texts), pa.array(good, mask=empty),
                     pa.array(~empty & (good >= keep_probability))], names=["doc_id", "quality_probability", "kept"])

    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("quality_probability", T.DoubleType()),
                           T.StructField("kept", T.BooleanType())])
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def good_documents(docs: DataFrame, model: LinearModel, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` keeps, with all their columns."""
    shared_model, at = shared(docs.sparkSession, model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared_model()
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                words = split_words(block)
                good = scorer.probabilities(word_form_features(block, words)) >= keep_probability
                yield batch.slice(block.first, block.n_texts).filter(pa.array(good & (words.counts > 0)))

    return docs.mapInArrow(keep, docs.schema)


def weak_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with a scorer trained on the heuristic labellers' combined view."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_weak_model(docs))
