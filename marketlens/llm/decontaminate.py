"""Benchmark passages inside documents, found by q-gram counts in diagonal bands and confirmed by alignment.

Texts are compared in a plain form: letters and digits in lower case, everything
between them as one blank. A passage of m characters that occurs with at most k
edits shares at least m - q + 1 - q * k of its q-grams with the text, and all of
them lie on at most k + 1 neighbouring diagonals (text position minus passage
position). So q-gram matches are counted in bands of k + 1 diagonals, two
neighbouring bands at a time, and only regions that reach the bound are aligned,
within the band. No occurrence within the edit budget is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tables import read_table
from marketlens.llm.words import TextBlock, text_blocks
from marketlens.session import shared

GRAM = 12
EDIT_RATE = 0.07
#: Shorter passages also occur inside other words or with an edit by chance, so they must match exactly and as whole words.
EDITED_CHARS = 40
PASSAGE_BLOCK_BYTES = 4 << 20
_FILTER_BITS = 20

_KEPT = np.zeros(256, dtype=bool)
_KEPT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def plain_form(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the plain form, and the position in ``data`` of each.

    Upper case is folded for A-Z and for the accented letters of Western Europe.
    """
    kept = _KEPT[data]
    use = kept.copy()
    use[1:] |= kept[:-1]
    place = np.flatnonzero(use)
    plain = np.where(kept, _LOWER[data], 0x20).astype(np.uint8)
    accented = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    plain[1:][accented] += 0x20
    return plain[place], place


def gram_hashes(plain: np.ndarray) -> np.ndarray:
    """A 64-bit value for the q-gram at each position that has one."""
    if len(plain) < GRAM:
        return np.zeros(0, dtype=np.uint64)
    two = plain[:-1].astype(np.uint64) | plain[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return eight[:len(plain) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) ^ four[8:] * np.uint64(0xC2B2AE3D27D4EB4F)


def banded_edits(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into some part of ``text``, and where that part ends.

    Only alignments on the ``width`` diagonals from ``first`` on are considered.
    """
    far = len(passage) + 1
    padded = np.full(len(passage) + width, 0, dtype=np.uint8)
    lo, hi = max(0, first), min(len(text), first + len(padded))
    padded[lo - first:max(lo, hi) - first] = text[lo:hi]
    inside = np.zeros(len(padded) + 1, dtype=bool)
    inside[lo - first:max(lo, hi) - first + 1] = True
    step = np.arange(width)
    cost = np.where(inside[:width], 0, far)
    for i, letter in enumerate(passage):
        best = cost + (padded[i:i + width] != letter)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        best[~inside[i + 1:i + 1 + width]] = far
        cost = np.minimum.accumulate(best - step) + step
    end = int(np.argmin(cost))
    return int(cost[end]), first + len(passage) + end


@dataclass
class PassageIndex:
    """Plain forms of the passages and a sorted table of all their q-grams."""

    ids: list[int]
    passages: list[np.ndarray]
    budgets: np.ndarray = field(init=False)
    grams: np.ndarray = field(init=False)
    bounds: np.ndarray = field(init=False)
    owner: np.ndarray = field(init=False)
    place: np.ndarray = field(init=False)
    maybe: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        sizes = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.budgets = np.minimum(sizes * EDIT_RATE, (sizes - GRAM) // GRAM).astype(np.int64)
        self.budgets[sizes < EDITED_CHARS] = 0
        hashes = [gram_hashes(p) for p in self.passages]
        every = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams, starts = np.unique(every[order], return_index=True)
        self.bounds = np.append(starts, len(every))
        self.owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)])[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def regions(self, plain: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, passage and lowest diagonal of each pair of bands that reaches the passage's bound."""
        hashes = gram_hashes(plain)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        found = np.minimum(np.searchsorted(self.grams, hashes[at]), max(len(self.grams) - 1, 0))
        right = self.grams[found] == hashes[at] if len(self.grams) else np.zeros(len(at), bool)
        right &= text_of[at] == text_of[at + GRAM - 1]
        at, found = at[right], found[right]
        times = self.bounds[found + 1] - self.bounds[found]
        entry = np.repeat(self.bounds[found] - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        at, owner = np.repeat(at, times), self.owner[entry]
        band = (at - self.place[entry]) // (self.budgets[owner] + 1)
        rows, counts = np.unique(np.stack([text_of[at], owner, band], axis=1), axis=0, return_counts=True)
        if not len(rows):
            return
        joined = counts.copy()
        next_to = (rows[1:, :2] == rows[:-1, :2]).all(axis=1) & (rows[1:, 2] == rows[:-1, 2] + 1)
        joined[:-1][next_to] += counts[1:][next_to]
        sizes = np.array([len(p) for p in self.passages])[rows[:, 1]]
        budget = self.budgets[rows[:, 1]]
        alone = np.ones(len(rows), dtype=bool)
        alone[1:] = ~next_to  # the band before it already covers this one with its neighbour below
        reach = joined >= np.maximum(1, sizes - GRAM + 1 - GRAM * budget)
        for text, passage, b in rows[reach | (alone & (counts >= sizes))].tolist():
            yield text, passage, b * (int(self.budgets[passage]) + 1)

    def find(self, block: TextBlock) -> list[tuple[int, int, int, int, int]]:
        """Occurrences within the edit budget: text, passage, first and end byte in the text, edits."""
        plain, place = plain_form(block.data)
        text_of = np.searchsorted(block.offsets, place, "right") - 1
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for text, number, diagonal in self.regions(plain, text_of):
            passage, budget = self.passages[number], int(self.budgets[number])
            lo, hi = np.searchsorted(text_of, [text, text + 1]).tolist()
            own, width = plain[lo:hi], 2 * (budget + 1)
            first = diagonal - lo
            start = own[max(0, first):first + width + len(passage)].tobytes().find(passage.tobytes())
            if start >= 0:
                start, edits = start + max(0, first), 0
                end = start + len(passage)
                if len(passage) < EDITED_CHARS and (own[max(start - 1, 0):start] != 0x20).any() | (own[end:end + 1] != 0x20).any():
                    continue
            else:
                edits, end = banded_edits(passage, own, first - budget, width + 2 * budget)
                if edits > budget:
                    continue
                back = len(own) - end
                _, reach = banded_edits(passage[::-1], own[::-1], back - budget, 2 * budget + 1)
                start = len(own) - reach
            found.setdefault((text, number), []).append((edits, start + lo, end + lo))
        matches = []
        for (text, number), spans in found.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(spans):
                if all(end <= a or start >= b for a, b in taken):  # overlapping bands report one occurrence twice
                    taken.append((start, end))
                    matches.append((text, number, int(place[start]), int(place[min(end, len(place)) - 1]) + 1, edits))
        return matches


def build_index(rows: list[tuple[int, str]]) -> PassageIndex:
    ids, passages = [], []
    for item_id, text in rows:
        plain, _ = plain_form(np.frombuffer((text or "").encode(), dtype=np.uint8))
        plain = np.frombuffer(plain.tobytes().strip(), dtype=np.uint8)
        if len(plain) >= GRAM:
            ids.append(item_id)
            passages.append(plain)
    return PassageIndex(ids, passages)


def passage_indexes(benchmark: DataFrame, block_bytes: int = PASSAGE_BLOCK_BYTES) -> Iterator[PassageIndex]:
    """Indexes over blocks of the benchmark of about ``block_bytes`` each, so that none outgrows a task."""
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield build_index(sorted((r.item_id, r.text) for r in own.collect()))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark passage in a document, within an edit for about each 14 characters.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are left out. Null and empty texts match nothing. Passages of fewer than 40
    characters in plain form are found only without edits and as whole words.
    Those shorter than one q-gram (12) aren't searched, as such strings are
    everyday phrases. Returns doc_id, item_id, start and n_chars (the place in the text,
    in characters) and edits.
    """
    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("item_id", T.LongType()),
                           T.StructField("start", T.LongType()), T.StructField("n_chars", T.LongType()),
                           T.StructField("edits", T.LongType())])
    texts, found = docs.select("doc_id", "text"), None
    for index in passage_indexes(benchmark):
        shared_index = shared(docs.sparkSession, index)

        def search(batches: Iterator[pa.RecordBatch], shared_index=shared_index) -> Iterator[pa.RecordBatch]:
            index = shared_index()
            for batch in batches:
                for block in text_blocks(batch.column(1)):
                    matches = index.find(block)
                    if not matches:
                        continue
                    text, number, start, end, edits = (np.array(x) for x in zip(*matches))
                    chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + block.first)),
                         pa.array([index.ids[n] for n in number], pa.int64()),
                         pa.array(chars[start] - chars[block.offsets[text]]), pa.array(chars[end] - chars[start]),
                         pa.array(edits)], names=schema.names)

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.unionAll(part)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark passage in every document."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
