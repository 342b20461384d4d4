"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Each text becomes the set of its word shingles. Texts with equal sets form one
class, of which only the first document goes on. Bands of MinHash values put
similar classes into common buckets; with the default 40 bands of 5, a pair at
similarity 0.8 shares no bucket once in some seven million cases. The MinHash
values are also folded into an odd sketch, a bitmap that keeps for each position
the parity of the values that fall there. The number of positions in which two
sketches differ estimates a high similarity closely, so most chance candidates
go before any set is read. A second bitmap holds the parities of the whole set:
it differs in at most as many positions as the sets differ in shingles, so it
rules out pairs without error. Links are confirmed on the full sets.

A bucket of m similar texts doesn't yield all its pairs. First every member is
compared with the bucket's smallest id only. Then just those pairs of a bucket
are compared that are still in different components, so no link that could join
two components is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tables import read_table
from marketlens.llm.words import TextBlock, Words, lower_ascii, mix, split_words, text_blocks
from marketlens.operators.components import connected_components
from marketlens.session import written

BANDS, BAND_ROWS = 40, 5
SKETCH_WORDS, PARITY_WORDS = 8, 16  # of 64 bits

_RANDOM = np.random.Generator(np.random.PCG64(11))
_FACTORS = _RANDOM.integers(0, 2 ** 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2 ** 32, BANDS * BAND_ROWS, dtype=np.uint32)

BITMAPS = [*(f"odd{i}" for i in range(SKETCH_WORDS)), *(f"parity{i}" for i in range(PARITY_WORDS))]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size``-word windows, by text and value, and where each text's hashes begin.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    h, text, counts = words.hashes, words.text_of, words.counts
    n, salt = len(h), np.uint64(0x9FB21C651E98DF25)
    windows, owners = [], []
    for k in range(1, size + 1):
        whole = counts == k if k < size else counts >= k
        starts = words.bounds[:-1][whole] if k < size else np.flatnonzero(
            np.arange(n) + k <= np.repeat(words.bounds[1:], counts))
        value = h[starts]
        for step in range(1, k):
            value = mix(value * salt + h[starts + step])
        windows.append(value)
        owners.append(text[starts])
    window, owner = np.concatenate(windows), np.concatenate(owners)
    order = np.lexsort((window, owner))
    window, owner = window[order], owner[order]
    new = np.ones(len(window), dtype=bool)
    new[1:] = (window[1:] != window[:-1]) | (owner[1:] != owner[:-1])
    return window[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def minhash(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each text; all ones for a text without shingles."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(bounds) - 1, len(_FACTORS)), 2 ** 32 - 1, dtype=np.uint32)
    for i, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        for at in range(lo, hi, 1024):
            part = short[at:min(at + 1024, hi)]
            np.minimum(out[i], (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(axis=1), out=out[i])
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of each row of MinHash values, as 64-bit integers."""
    n, k = samples.shape
    each = samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))
    return parities(each.ravel(), np.arange(0, n * k + 1, k), SKETCH_WORDS)


def parities(values: np.ndarray, bounds: np.ndarray, words: int) -> np.ndarray:
    """For each text, the parity of the number of its values that fall on each of ``64 * words`` positions."""
    n, bits = len(bounds) - 1, 64 * words
    place = (mix(values) % np.uint64(bits)).astype(np.int64) + np.repeat(np.arange(n) * bits, np.diff(bounds))
    odd = np.bincount(place, minlength=n * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, bits), axis=1).view(np.int64)


def most_odd_bits(similarity: float) -> int:
    """Differing sketch bits that a pair at ``similarity`` exceeds about once in a million cases."""
    samples, bits = BANDS * BAND_ROWS, 64 * SKETCH_WORDS
    differ = samples * (1 - similarity)
    unequal = 2 * (differ + 5 * math.sqrt(differ * similarity))  # elements by which the two sample sets differ
    expected = bits / 2 * (1 - math.exp(-2 * unequal / bits))
    return math.ceil(expected + 2 * math.sqrt(expected * (1 - expected / bits)))


def document_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set, its band buckets, its odd sketch and its parities."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                values, bounds = shingles(split_words(lower_ascii(block)), shingle_words)
                samples = minhash(values, bounds)
                bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (block.n_texts, 1))
                for row in range(BAND_ROWS):
                    bucket = mix(bucket * np.uint64(0xC2B2AE3D27D4EB4F) + samples[:, row::BAND_ROWS])
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(s)), dtype=np.uint64)))
                        for s in (1, 2)]
                offsets = np.arange(0, BANDS * block.n_texts + 1, BANDS, dtype=np.int32)
                bitmaps = np.concatenate((odd_sketch(samples), parities(values, bounds, PARITY_WORDS)), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n_texts), pa.array(np.diff(bounds)),
                     *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(bucket.ravel().view(np.int64))),
                     *(pa.array(np.ascontiguousarray(column)) for column in bitmaps.T)],
                    names=names)

    schema = T.StructType([docs.select("doc_id").schema[0],
                           *(T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")),
                           T.StructField("buckets", T.ArrayType(T.LongType())),
                           *(T.StructField(c, T.LongType()) for c in BITMAPS)])
    names = schema.names
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """id and the document's whole shingle set, each shingle as 32 bits of its hash."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                values, bounds = shingles(split_words(lower_ascii(block)), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n_texts),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                              pa.array((values >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
                    names=["id", "shingles"])

    return docs.mapInArrow(collect, "id long, shingles array<int>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the bitmaps of two joined rows allow a similarity of ``percent``."""
    differing = [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in BITMAPS]
    sketch, sets = (sum(part[1:], part[0]) for part in (differing[:SKETCH_WORDS], differing[SKETCH_WORDS:]))
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return (sketch <= most_odd_bits(percent / 100)) & (sets * (100 + percent) <= both * (100 - percent))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b"))
    both = F.size(F.array_intersect("set_of_a", "set_of_b"))
    union = F.size("set_of_a") + F.size("set_of_b") - both
    return pairs.join(b, "b").join(a, "a").filter(100 * both >= percent * union).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked, directly or through others, by a Jaccard similarity of at least ``percent``.

    ``docs`` needs doc_id (long, unique) and text; other columns are left out.
    Words are compared with A-Z in lower case. A null, empty or blank text has no
    shingles and is linked with nothing. Returns doc_id, n_shingles, component_id
    (the smallest doc_id in the group) and kept (true for that document).
    """
    signed = written(document_signatures(docs, shingle_words), "signatures")
    fingerprint = ["set_a", "set_b", "n_shingles"]
    classes = written(signed.filter("n_shingles > 0").groupBy(*fingerprint).agg(F.min("doc_id").alias("first")), "set-classes")
    firsts = written(signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id")
                     .select(F.col("doc_id").alias("id"), "n_shingles", "buckets", *BITMAPS), "class-signatures")
    sketches = firsts.select("id", "n_shingles", *BITMAPS)

    member = firsts.select("id", F.explode("buckets").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    members = written(member.join(written(shared, "shared-buckets"), "bucket"), "bucket-members")

    def close(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketches.alias("y"), F.col("b") == F.col("y.id")).join(
            sketches.alias("x"), (F.col("a") == F.col("x.id")) & _may_link("x", "y", percent)).select("a", "b"))

    needed = members.select(F.col("id").alias("doc_id")).distinct()
    sets = written(shingle_sets(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), shingle_words), "sets")
    stars = members.filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = written(_confirmed(close(stars), sets, percent), "star-links")
    groups = connected_components(links)

    placed = (members.filter("n > 2").join(groups, "id", "left")
              .select("bucket", "id", "hub", F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_members = written(placed.join(mixed.select("bucket"), "bucket").join(sketches, "id"), "open-members")
    x, y = open_members.filter("id <> hub").alias("x"), open_members.filter("id <> hub").alias("y")
    across = (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.id") < F.col("y.id"))
                     & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent))
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    more = written(_confirmed(across, sets, percent), "cross-links")
    if not more.isEmpty():
        groups = connected_components(links.unionAll(more))

    of_class = written(classes.join(groups.withColumnRenamed("id", "first"), "first", "left")
                       .select(*fingerprint, F.coalesce("component", "first").alias("component")), "class-components")
    return (signed.select("doc_id", *fingerprint).join(of_class, fingerprint, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents by their two-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2)
