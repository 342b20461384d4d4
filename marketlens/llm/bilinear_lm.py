"""Text scores from a log-bilinear neural language model.

The model predicts each token from the two before it. Words have vectors of
their own, the more of them the more text there is to learn from. The rarest
words share one class, within which a word's probability follows its count in
the training texts. Words of like frequency form groups, and a word's
probability is that of its group times its own within the group. Both are
normalised over a few hundred entries at most, so a text's score is the log
probability of the whole text however many words the model knows.

Training is noise-contrastive: the model learns to tell real successors from
words drawn at random, which avoids summing over the vocabulary. Each task
trains on its texts from common starting values, and the tasks' values are
averaged, weighted by tokens.

Exact counts of rare words, too many to hand to every task, reach the texts by a
join on the word's hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tables import read_table
from marketlens.llm.words import TextBlock, lower_ascii, split_words, text_blocks
from marketlens.session import shared, written

#: Words with vectors of their own: this many times the square root of the training tokens, up to what a task can hold
#: (and 16 bits can number).
OWN_WORDS_RATE, MOST_OWN_WORDS = 2, 65_000
COMMON_WORDS = 1 << 18
DIMENSIONS = 24
NOISE_WORDS, NOISE_GROUPS = 64, 32
BATCH_TOKENS = 2048
RATE, FIRST_SQUARE = 0.05, 1.0
ROUNDS = 2
CHUNK_TOKENS = 2_000_000
SMOOTHING = 0.1
AVERAGING_TASKS = 16

#: Stands for the end of a text among the words' 64-bit hashes.
END = np.uint64(1)


def text_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end token, and where each text's tokens begin."""
    words = split_words(lower_ascii(block))
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = np.empty(bounds[-1], dtype=np.uint64)
    is_end = np.zeros(len(tokens), dtype=bool)
    is_end[bounds[1:] - 1] = True
    tokens[is_end], tokens[~is_end] = END, words.hashes
    return tokens, bounds


def word_counts(texts: DataFrame) -> DataFrame:
    """word (hash) and n, its count over all texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                held.append(text_tokens(block)[0])
                if sum(map(len, held)) >= CHUNK_TOKENS:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words (sorted hashes), their counts and classes, and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    n_classes: int
    n_tokens: int
    n_words: int
    noise: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each token; a token that isn't held has count 0 and the class of rare words."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), np.full(len(tokens), self.n_classes)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        held = self.words[at] == tokens
        return np.where(held, self.counts[at], 0), np.where(held, self.classes[at], self.n_classes)


def common_vocabulary(counts: DataFrame, classes: int | None = None, common: int = COMMON_WORDS) -> Vocabulary:
    """At most ``common`` words with the highest counts, the first ``classes`` of them with a class of their own.

    By default, their number grows with the square root of the tokens.
    """
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    sizes = counts.groupBy("n").count().filter("n > 1 or count > 0").orderBy(F.desc("n")).toPandas()
    fits = sizes[sizes["count"].cumsum() <= common]
    held = counts.filter(F.col("n") >= int(fits["n"].min()) if len(fits) else F.lit(False)).toPandas()
    words, n = held["word"].to_numpy(np.int64).view(np.uint64), held["n"].to_numpy(np.int64)
    order = np.argsort(words)
    words, n = words[order], n[order]
    n_tokens = int(total.n or 0)
    if classes is None:
        classes = min(MOST_OWN_WORDS, OWN_WORDS_RATE * math.isqrt(n_tokens))
    first = np.lexsort((words, -n))[:classes]
    number = np.full(len(words), len(first))
    number[first] = np.arange(len(first))
    noise = np.append(n[first], n_tokens - n[first].sum()) + SMOOTHING
    return Vocabulary(words, n, number, len(first), n_tokens, int(total.v), noise / noise.sum())


@dataclass
class BilinearModel:
    """Vectors of context words, a scale for each context position, and vectors of predicted classes and groups.

    The last entry of a predicted vector is its bias. Classes are numbered by
    falling frequency. Each run of ``group_size`` of them is a group.
    """

    context: np.ndarray
    position: np.ndarray
    target: np.ndarray
    group: np.ndarray

    @classmethod
    def start(cls, noise: np.ndarray, dimensions: int = DIMENSIONS) -> BilinearModel:
        """Random context vectors, and predictions equal to the word frequencies."""
        rng, n = np.random.default_rng(5), len(noise)
        groups = np.add.reduceat(noise, np.arange(0, n, _group_size(n)))
        biased = lambda shares: np.column_stack((np.zeros((len(shares), dimensions)), np.log(shares))).astype(np.float32)
        return cls(rng.normal(0, 0.3, (n + 1, dimensions)).astype(np.float32), np.ones((2, dimensions), np.float32),
                   biased(noise), biased(groups))

    @property
    def group_size(self) -> int:
        return _group_size(len(self.target))

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.position, self.target, self.group]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def with_values(self, flat: np.ndarray) -> BilinearModel:
        cuts = np.cumsum([p.size for p in self.parts()])[:-1]
        return BilinearModel(*(v.reshape(p.shape).astype(np.float32) for v, p in zip(np.split(flat, cuts), self.parts())))

    def hidden(self, last: np.ndarray, older: np.ndarray) -> np.ndarray:
        out = np.ones((len(last), self.target.shape[1]), np.float32)
        np.add(self.context.take(last, 0) * self.position[0], self.context.take(older, 0) * self.position[1], out=out[:, :-1])
        return out

    def log_probabilities(self, last: np.ndarray, older: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log of each target's probability after its context: that of its group times its own within the group."""
        size, out = self.group_size, np.empty(len(target), dtype=np.float64)
        group = (target // size).astype(np.uint16)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(len(self.group) + 1))
        for g in np.flatnonzero(np.diff(bounds)).tolist():
            own = slice(g * size, (g + 1) * size)
            for at in range(bounds[g], bounds[g + 1], 4096):
                rows = order[at:min(at + 4096, bounds[g + 1])]
                hidden = self.hidden(last[rows], older[rows])
                out[rows] = (_log_share(hidden @ self.group.T, np.full(len(rows), g))
                             + _log_share(hidden @ self.target[own].T, target[rows] - g * size))
        return out


def _group_size(n: int) -> int:
    """As many words in a group as there are groups, which keeps both levels short."""
    return math.isqrt(max(n - 1, 0)) + 1


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen column's share of the exponentials of each row; ``scores`` is overwritten."""
    scores -= scores.max(axis=1, keepdims=True)
    own = scores[np.arange(len(scores)), chosen]
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


def contexts_of(classes: np.ndarray, bounds: np.ndarray, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """The last and the second last class before each token; ``outside`` before a text begins."""
    last, older = np.empty_like(classes), np.empty_like(classes)
    last[1:], older[2:] = classes[:-1], classes[:-2]
    starts = bounds[:-1]
    last[starts] = older[starts] = outside
    seconds = starts[np.diff(bounds) > 1] + 1
    older[seconds] = outside
    return last, older


class ContrastiveTrainer:
    """Noise-contrastive training with a step size for each value (Adagrad)."""

    def __init__(self, model: BilinearModel, noise: np.ndarray, rate: float) -> None:
        self.model, self.rate = replace(model, **{k: v.copy() for k, v in vars(model).items()}), rate
        self.squares = [np.full(p.shape, FIRST_SQUARE, np.float32) for p in self.model.parts()]
        self.rng = np.random.default_rng(9)
        self.word_noise = _Noise(noise, NOISE_WORDS)
        self.group_noise = _Noise(np.add.reduceat(noise, np.arange(0, len(noise), model.group_size)), NOISE_GROUPS)

    def learn(self, last: np.ndarray, older: np.ndarray, target: np.ndarray) -> None:
        """Train once on every token with its context, in random order."""
        order = self.rng.permutation(len(target))
        for at in range(0, len(order), BATCH_TOKENS):
            own = order[at:at + BATCH_TOKENS]
            self._step(last[own], older[own], target[own])

    def _step(self, last: np.ndarray, older: np.ndarray, target: np.ndarray) -> None:
        m = self.model
        hidden = m.hidden(last, older)
        to_hidden = self._tell_apart(hidden, target, self.word_noise, 2) + self._tell_apart(hidden, target // m.group_size, self.group_noise, 3)
        to_hidden = to_hidden[:, :-1]
        to_position = np.stack([np.einsum("ij,ij->j", to_hidden, m.context.take(x, 0)) for x in (last, older)])
        self._move(0, np.concatenate((last, older)), np.concatenate((to_hidden * m.position[0], to_hidden * m.position[1])))
        self._move(1, np.arange(2), to_position)

    def _tell_apart(self, hidden: np.ndarray, target: np.ndarray, noise: _Noise, part: int) -> np.ndarray:
        """Move a part's vectors towards telling targets from noise; returns the gradient of ``hidden``."""
        vectors, drawn = self.model.parts()[part], noise.draw(self.rng)
        own, others = vectors.take(target, 0), vectors.take(drawn, 0)
        real = np.einsum("ij,ij->i", hidden, own) - noise.offset[target]
        false = noise.offset[drawn] - hidden @ others.T
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        np.exp(np.clip(false, -30, 30, out=false), out=false)
        down = np.divide(-1, np.add(false, 1, out=false), out=false)
        own *= up[:, None]
        self._move(part, np.concatenate((target, drawn)), np.concatenate((up[:, None] * hidden, down.T @ hidden)))
        return down @ others + own

    def _move(self, part: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        """One Adagrad step for the given rows of a part; gradients of equal rows are added up."""
        order = np.argsort(rows.astype(np.uint16), kind="stable")  # 16-bit numbers are sorted by radix
        ordered = rows[order]
        firsts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        rows, total = ordered[firsts], np.add.reduceat(gradient.take(order, 0), firsts, axis=0)
        squares = self.squares[part].take(rows, 0) + total * total
        self.squares[part][rows] = squares
        self.model.parts()[part][rows] += np.float32(self.rate) * total / np.sqrt(squares)


class _Noise:
    """Draws classes by their frequency; ``offset`` is the log of how often each is expected in a draw."""

    def __init__(self, shares: np.ndarray, size: int) -> None:
        self.upto, self.size = np.cumsum(shares) / shares.sum(), size
        self.offset = np.log(size * shares).astype(np.float32)

    def draw(self, rng: np.random.Generator) -> np.ndarray:
        return np.minimum(np.searchsorted(self.upto, rng.random(self.size), "right"), len(self.upto) - 1)


def train_model(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> BilinearModel:
    """Train once on every text, a share of them in each round; a round starts all tasks from the last round's average."""
    spark = texts.sparkSession
    model, shared_words = BilinearModel.start(vocabulary.noise), shared(spark, vocabulary)
    for number in range(rounds):
        shared_model, rate = shared(spark, model), RATE / (1 + number)

        def train(batches: Iterator[pa.RecordBatch], shared_model=shared_model, rate=rate) -> Iterator[pa.RecordBatch]:
            known = shared_words()
            trainer, held, total = ContrastiveTrainer(shared_model(), known.noise, rate), [], 0
            for batch in batches:
                for block in text_blocks(batch.column(0)):
                    tokens, bounds = text_tokens(block)
                    classes = known.look_up(tokens)[1]
                    held.append((*contexts_of(classes, bounds, known.n_classes + 1), classes))
                    total += len(tokens)
                    if sum(len(x[0]) for x in held) >= CHUNK_TOKENS:
                        trainer.learn(*map(np.concatenate, zip(*held)))
                        held = []
            if held:
                trainer.learn(*map(np.concatenate, zip(*held)))
            if total:
                yield as_row(trainer.model.flat(), total)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values, total = 0.0, 0
            for batch in batches:
                for row in batch.to_pylist():
                    values, total = values + np.frombuffer(row["mean"], np.float32) * float(row["n"]), total + row["n"]
            if total:
                yield as_row((values / total).astype(np.float32), total)

        def as_row(values: np.ndarray, total: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"mean": [values.tobytes()], "n": [total]})

        schema = "mean binary, n long"
        own = texts.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number)
        means = own.select("text").mapInArrow(train, schema)
        for tasks in (AVERAGING_TASKS, 1):
            means = means.repartition(tasks).mapInArrow(add, schema)
        mean = means.first()
        if mean:
            model = model.with_values(np.frombuffer(mean["mean"], np.float32))
    return model


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: BilinearModel) -> DataFrame:
    """Token counts, frequency score and model score (both log10) of every row of ``docs`` (doc_id, text, held_out)."""
    shared_model = shared(docs.sparkSession, (vocabulary, model))
    v = vocabulary
    every = v.n_tokens + SMOOTHING * (v.n_words + 1)
    frequent = v.counts[v.classes < v.n_classes]
    rare = every - frequent.sum() - SMOOTHING * len(frequent)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lm = shared_model()
        for batch in batches:
            for block in text_blocks(batch.column(3), 4 << 20):
                tokens, bounds = text_tokens(block)
                n, classes = words.look_up(tokens)
                from_model = lm.log_probabilities(*contexts_of(classes, bounds, words.n_classes + 1), classes) / math.log(10)
                held = n > 0
                own = np.where(held, np.log10(n + SMOOTHING), 0.0)
                in_class = np.where(classes == words.n_classes, own - math.log10(rare), 0.0)
                rest = np.concatenate(([0], np.cumsum(~held)))[bounds].astype(np.int32)
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(block.first, block.n_texts) for i in range(3)), pa.array(np.diff(bounds)),
                     pa.array(add(held.astype(np.int64))), pa.array(add(own - math.log10(every))),
                     pa.array(add(from_model + in_class)),
                     pa.ListArray.from_arrays(pa.array(rest), pa.array(tokens[~held].view(np.int64)))], names=names)

    schema = T.StructType([T.StructField("row", T.LongType()), docs.select("doc_id").schema[0],
                           T.StructField("held_out", T.BooleanType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("known", T.LongType()), T.StructField("base", T.DoubleType()),
                           T.StructField("model", T.DoubleType()), T.StructField("rare_words", T.ArrayType(T.LongType()))])
    names = schema.names
    scored = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
                     .mapInArrow(score, schema), "scored-texts")
    rare_part = (scored.select("row", F.explode("rare_words").alias("word")).join(counts, "word", "left").groupBy("row")
                 .agg(F.count("n").alias("rare_known"),
                      F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_score")))
    more = F.coalesce("rare_score", F.lit(0.0))
    return (scored.drop("rare_words").join(rare_part, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(v.n_tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"),
                    (F.col("model") + more).alias("score")))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text with a model trained on nine tenths of the documents.

    A document is held out if the CRC-32 of its id, written in decimal, is a
    multiple of 10. ``docs`` needs doc_id and text; other columns are left out.
    A null, empty or blank text has one token, its end. Returns doc_id, held_out,
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score
    (from smoothed word frequencies) and score (from the model), both log10.
    """
    docs = docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).alias("held_out"))
    training = docs.filter("not held_out")
    counts = written(word_counts(training), "word-counts")
    vocabulary = common_vocabulary(counts)
    return score_texts(docs, counts, vocabulary, train_model(training, vocabulary))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents."""
    return score_documents(read_table(spark, data_dir, "documents"))
