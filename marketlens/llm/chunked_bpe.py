"""Byte-pair encoding that reuses the encodings of content-defined chunks.

A rolling hash over the last 32 bytes cuts each text into chunks, so equal
passages are cut alike wherever they stand in a document. A task encodes each
distinct chunk once and keeps its token ids for later documents. Tokens beside a
cut can depend on the text across it, so every join is repaired: the text from a
word start before the cut to a word start after it is encoded again, and the
span widens word by word until both neighbours have a token boundary at its
ends. A blank followed by an ASCII letter or digit always begins a new piece of
the pre-tokeniser, whatever stands before it, so tokens beyond such a boundary
are those of the whole text and the joined ids equal an encoding of the text in
one go.
"""

from __future__ import annotations

import os
from collections import OrderedDict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.pieces import PieceEncoder
from marketlens.llm.tables import read_table
from marketlens.llm.words import TextBlock, text_blocks

MEAN_CHUNK_BYTES = 1024
CACHE_BYTES = 48 << 20

_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 2 ** 32, 256, dtype=np.uint32)
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

#: Byte-level vocabularies write each byte as one character: printable Latin-1 as itself, the rest from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE}
_BYTE_OF |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def chunk_cuts(data: np.ndarray, mean_bytes: int = MEAN_CHUNK_BYTES) -> np.ndarray:
    """Positions before which a chunk ends: where the rolling hash of the 32 bytes up to there has all marked bits clear.

    No cut falls inside a UTF-8 character.
    """
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        older = rolling[:-width] << np.uint32(width)
        rolling = rolling.copy()
        rolling[width:] += older
    marked = np.uint32((mean_bytes - 1) << (32 - mean_bytes.bit_length()))
    hit = (rolling & marked) == 0
    hit[1:] &= (data[1:] & 0xC0) != 0x80
    hit[:1] = False
    return np.flatnonzero(hit)


class ChunkEncoder:
    """Encodes texts chunk by chunk with a bounded memory of earlier chunks, and of the words in new ones."""

    def __init__(self, tokenizer_json: str, mean_bytes: int = MEAN_CHUNK_BYTES, cache_bytes: int = CACHE_BYTES,
                 known_pieces: dict[str, bytes] | None = None) -> None:
        self.pieces = PieceEncoder(tokenizer_json, known_pieces)
        from tokenizers import pre_tokenizers

        self.tokenizer = self.pieces.whole
        self.mean_bytes, self.cache_bytes = mean_bytes, cache_bytes
        self.known: OrderedDict[bytes, tuple[np.ndarray, np.ndarray]] = OrderedDict()
        self.held = self.encoded = self.reused = 0
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        if not set(pre_tokenizers.ByteLevel.alphabet()) <= set(self.tokenizer.get_vocab()):
            raise ValueError("chunks can be joined only for a byte-level vocabulary")
        vocabulary = self.tokenizer.get_vocab()
        self.token_text = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.token_text[i] = added[i] if i in added else bytes(map(_BYTE_OF.__getitem__, token))
        self.token_bytes = np.array([len(t) for t in self.token_text], dtype=np.int64)

    def encode_block(self, block: TextBlock) -> list[np.ndarray]:
        """Token ids of each text of a block, equal to those of the tokeniser for the whole text."""
        data = block.data
        cuts = chunk_cuts(data, self.mean_bytes) if len(data) else np.zeros(0, np.int64)
        follows = np.zeros(len(data), dtype=bool)
        follows[:-1] = _WORD_BYTE[data[1:]]
        safe = np.flatnonzero((data == 0x20) & follows)
        raw = data.tobytes()
        edges, chunks = [], []
        for lo, hi in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            own = [lo, *cuts[np.searchsorted(cuts, lo, "right"):np.searchsorted(cuts, hi)].tolist(), hi]
            edges.append(own)
            chunks.append([raw[a:b] for a, b in zip(own[:-1], own[1:])])
        entries = self._chunk_entries([c for own in chunks for c in own])
        spans, plans = [], []
        for own, parts in zip(edges, chunks):
            plans.append(self._repair(own, parts, entries, safe, raw, spans))
        repaired = self._encode(spans)
        return [np.concatenate([repaired[x] if isinstance(x, int) else x for x in plan] or [np.zeros(0, np.int32)])
                for plan in plans]

    def _repair(self, edges: list[int], parts: list[bytes], entries: dict, safe: np.ndarray, raw: bytes,
                spans: list[bytes]) -> list:
        """What a text's ids are joined from: arrays kept from chunks, and numbers of spans to encode again."""
        plan: list = []
        start, begun = edges[0], True  # where the text that no kept token covers yet begins
        for k, part in enumerate(parts):
            ids, ends = entries[part]
            at, last = edges[k], k == len(parts) - 1
            marks = safe[np.searchsorted(safe, at):np.searchsorted(safe, edges[k + 1])] - at
            # Both are in order, and the last token ends behind every mark.
            agreed = marks[ends[np.searchsorted(ends, marks)] == marks] if k or not last else marks[:0]
            first = 0 if k == 0 else (int(agreed[0]) if len(agreed) else None)
            final = len(part) if last else (int(agreed[-1]) if len(agreed) else None)
            if first is None or final is None or (final <= first and not last):
                continue  # no agreement within this chunk: the span goes on into the next one
            if k or not begun:
                spans.append(raw[start:at + first])
                plan.append(len(spans) - 1)
            lo = int(np.searchsorted(ends, first, "right")) if first else 0
            hi = int(np.searchsorted(ends, final, "right"))
            plan.append(ids[lo:hi])
            start, begun = at + final, False
        if start < edges[-1]:
            spans.append(raw[start:edges[-1]])
            plan.append(len(spans) - 1)
        return plan

    def _chunk_entries(self, parts: list[bytes]) -> dict[bytes, tuple[np.ndarray, np.ndarray]]:
        """Ids of each distinct chunk and the byte at which each of its tokens ends."""
        entries, new = {}, []
        for part in parts:
            if part in entries:
                self.reused += 1
            elif part in self.known:
                self.reused += 1
                self.known.move_to_end(part)
                entries[part] = self.known[part]
            else:
                entries[part] = None
                new.append(part)
        self.encoded += len(new)
        for part, ids in zip(new, self._encode(new)):
            entries[part] = self.known[part] = (ids, np.cumsum(self.token_bytes[ids]))
            self.held += 6 * len(part)
        while self.held > self.cache_bytes and self.known:
            part, _ = self.known.popitem(last=False)
            self.held -= 6 * len(part)
        return entries

    def _encode(self, parts: list[bytes]) -> list[np.ndarray]:
        found = self.pieces.encode([p.decode() for p in parts])
        return [np.frombuffer(x, self.pieces.kind).astype(np.int32) for x in found]

    def decode(self, ids: Iterable[np.ndarray]) -> list[str]:
        """The text of each list of ids, special tokens included."""
        text_of = self.token_text.__getitem__
        return [b"".join(map(text_of, x.tolist())).decode("utf-8", "replace") for x in ids]


def encode_documents(docs: DataFrame, tokenizer_path: str, mean_bytes: int = MEAN_CHUNK_BYTES,
                     cache_bytes: int = CACHE_BYTES) -> DataFrame:
    """Each document's token ids and the text that they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. A null
    text counts as empty and has no tokens. Repeated rows give repeated results.
    Returns doc_id, token_ids (array of int) and decoded_text.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        # A worker process keeps a broadcast value from task to task, and with it the ids of the pieces it has seen.
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), {}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, known_pieces = shared.value
        encoder = ChunkEncoder(tokenizer_json, mean_bytes, cache_bytes, known_pieces)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids = encoder.encode_block(block)
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n_texts),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(encoder.decode(ids), pa.string())],
                    names=["doc_id", "token_ids", "decoded_text"])

    schema = T.StructType([docs.select("doc_id").schema[0], T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded_text", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, joined by commas) and of the decoded text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every whole text of ``documents`` and return a digest of both for each document."""
    return token_digests(encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer()))
