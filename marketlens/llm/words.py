"""Vectorised words and hashes over Arrow string columns.

Python workers receive documents as Arrow batches. These helpers split the texts
of a batch into words (runs of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return) and hash every word with array operations,
so that no Python loop runs per word. Texts are handled in blocks of a few
megabytes, which bounds memory however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2 ** 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling, so that all bits of a hash are usable."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = pow(_BASE, -1, 2 ** 64)
            self.down = np.multiply.accumulate(steps)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class TextBlock:
    """Some consecutive texts of a batch: their bytes end to end, and where each one starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one for each byte) in each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


@dataclass
class Words:
    """The words of a block: byte ranges, a 64-bit hash each, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of whole texts, each of about ``block_bytes`` or a single longer text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, side="right")) - 1)
        hi = min(hi, n)
        yield TextBlock(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def lower_ascii(block: TextBlock) -> TextBlock:
    """The block with A-Z in lower case and every other byte as it is."""
    return TextBlock(block.first, np.frombuffer(block.data.tobytes().lower(), dtype=np.uint8), block.offsets)


def split_words(block: TextBlock) -> Words:
    data, offsets = block.data, block.offsets
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = ~_BLANK[data]
    text_start = np.zeros(n + 1, dtype=bool)
    text_start[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | text_start))
    ends = np.flatnonzero(before & (~after | text_start))
    up, down = _POWERS.get(n + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:n], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def sliding_pairs(words: Words, salt: int = 0x632BE59BD9B4E019) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all two-word windows inside texts, and the text of each."""
    text = words.text_of
    inside = text[1:] == text[:-1]
    pairs = mix(words.hashes[:-1] * np.uint64(salt | 1) + words.hashes[1:])
    return pairs[inside], text[:-1][inside]


def repeated_window_words(words: Words) -> np.ndarray:
    """For each text, how many words lie in a window of three words that the text holds twice or more."""
    h, text = words.hashes, words.text_of
    if len(h) < 3:
        return np.zeros(len(words.bounds) - 1, dtype=np.int64)
    inside = text[2:] == text[:-2]
    window = mix(mix(h[:-2] * np.uint64(3) + h[1:-1]) * np.uint64(5) + h[2:] + text[2:].astype(np.uint64))[inside]
    place = np.flatnonzero(inside)
    _, number, count = np.unique(window, return_inverse=True, return_counts=True)
    place = place[count[number] > 1]
    marked = np.zeros(len(h), dtype=bool)
    for k in range(3):
        marked[place + k] = True
    return np.bincount(text[marked], minlength=len(words.bounds) - 1)
