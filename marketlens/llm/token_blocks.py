"""Token ids on disk: one zstandard frame for each document, a dictionary shared by all, and an index of the frames.

Short documents compress badly on their own. A dictionary trained on the id
arrays of a sample gives every frame the common id sequences from its first byte
on, so a document can be unpacked without its neighbours. Frames stand in
ascending order of doc_id in blocks of about a megabyte. A block also carries
the hash of the dictionary that its frames need and an index of where each frame
ends, so that a reader touches only the blocks and frames it wants.

A folder holds two Parquet tables, which Spark can keep in any store:

* ``dictionary``: one row with the dictionary, its hash and the bytes of an id;
* ``blocks``: part and first_token (ids before the block within its part),
  first_doc_id and last_doc_id, doc_ids, n_tokens and frame_ends (one entry for
  each document), dictionary_hash and frames (the frames end to end).
"""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.pieces import PieceEncoder
from marketlens.llm.tables import read_table
from marketlens.llm.words import text_blocks
from marketlens.session import work_dir, written

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
#: The dictionary is trained on about so many documents, none longer than so many bytes: it serves short texts.
SAMPLE_DOCUMENTS, SAMPLE_TEXT_BYTES = 4000, 1 << 14
LEVEL = 3
TEXT_BYTES_AT_ONCE = 1 << 20


def train_dictionary(samples: Sequence[bytes], n_bytes: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for such id arrays; where they are too few to train one, the arrays themselves."""
    try:
        return zstandard.train_dictionary(n_bytes, list(samples), k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:n_bytes]


def _codec(kind: type, dictionary: bytes, **options):
    """A compressor or decompressor with the dictionary, which may be empty."""
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary), **options) if dictionary else kind(**options)


def _dictionary_sample(docs: DataFrame) -> list[str]:
    """About ``SAMPLE_DOCUMENTS`` short texts, picked by a hash of the id; never more than twice as many."""
    short = docs.filter(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES))
    every = max(1, docs.count() // SAMPLE_DOCUMENTS)
    return [row.text for row in short.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text").limit(2 * SAMPLE_DOCUMENTS).collect()]


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, block_bytes: int = BLOCK_BYTES) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. A null
    text counts as empty and has the end id alone. Repeated rows are written as
    often as they occur, and a null doc_id comes before all others. An empty
    table gives a folder without blocks. The dictionary comes from about
    ``SAMPLE_DOCUMENTS`` texts; all texts are compressed with it.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    encoder = PieceEncoder(tokenizer_json)
    end = array(encoder.kind, [end_id]).tobytes()
    dictionary = train_dictionary([ids + end for ids in encoder.encode(_dictionary_sample(docs))])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), len(end))],
                          "dictionary_hash string, dictionary binary, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")
    # A worker process keeps a broadcast value from task to task, and with it the ids of the pieces it has seen.
    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary, {}))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, trained, known = shared.value
        pieces, packer = PieceEncoder(tokenizer, known), _codec(zstandard.ZstdCompressor, trained, level=LEVEL, write_checksum=True)
        for batch in batches:
            for block in text_blocks(batch.column(1), TEXT_BYTES_AT_ONCE):
                ids = [x + end for x in pieces.encode([block.text(i).decode() for i in range(block.n_texts)])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.n_texts), pa.array([len(x) // len(end) for x in ids], pa.int64()),
                     pa.array([packer.compress(x) for x in ids], pa.binary())], names=["doc_id", "n_tokens", "frame"])

    doc_id = docs.select("doc_id").schema[0]
    frames = docs.select("doc_id", "text").mapInArrow(
        compress, T.StructType([doc_id, T.StructField("n_tokens", T.LongType()), T.StructField("frame", T.BinaryType())]))
    # Written first, because the sampling that finds the ranges would encode all texts a second time.
    ordered = (written(frames, "token-frames").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame")
               .select(F.spark_partition_id().alias("part"), "doc_id", "n_tokens", "frame"))
    each = lambda name, kind: T.StructField(name, T.ArrayType(kind))
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first_token", T.LongType()),
        T.StructField("first_doc_id", doc_id.dataType), T.StructField("last_doc_id", doc_id.dataType),
        each("doc_ids", doc_id.dataType), each("n_tokens", T.LongType()), each("frame_ends", T.LongType()),
        T.StructField("dictionary_hash", T.StringType()), T.StructField("frames", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = np.array([len(x.as_buffer()) for x in batch.column(3)], dtype=np.int64)
            number = (np.cumsum(sizes) - sizes) // block_bytes
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(sizes)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if lo == hi:
                    continue
                rows = batch.slice(lo, hi - lo)
                ids, counts = rows.column(1), rows.column(2)
                listed = lambda values: pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(0, 1), pa.array([before], pa.int64()), ids.slice(0, 1), ids.slice(hi - lo - 1, 1), listed(ids),
                     listed(counts), listed(pa.array(np.cumsum(sizes[lo:hi]))), pa.array([digest]),
                     pa.array([b"".join(rows.column(3).to_pylist())], pa.binary())], names=schema.names)
                before += int(counts.to_numpy().sum())

    ordered.mapInArrow(pack, schema).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_blocks(spark: SparkSession, path: str, doc_ids: Sequence | None = None, with_ids: bool = True) -> DataFrame:
    """The documents of a folder of token blocks, or only those with the given ids.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    (of the ids as little-endian 32-bit integers) and, unless ``with_ids`` is
    false, token_ids. Only blocks that can hold a wanted document are read, and only
    its frame is unpacked. Fails on blocks written with another dictionary.
    """
    digest, dictionary, id_bytes = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((bytes(dictionary), None if doc_ids is None else set(doc_ids)))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each written part, so the running total is over a short table.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).collect()
    before, total = {}, 0
    for part, n in sorted(sizes):
        before[part], total = total, total + n
    if doc_ids is not None:
        wanted = F.lit(False)
        for one in set(doc_ids):
            wanted |= (F.col("first_doc_id") <= one) & (F.col("last_doc_id") >= one)
        blocks = blocks.filter(wanted)
    schema = T.StructType([T.StructField("doc_id", blocks.schema["first_doc_id"].dataType), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType()),
                           *([T.StructField("token_ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, only = shared.value
        unpacker = _codec(zstandard.ZstdDecompressor, trained)
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, ids, counts, ends, used, frames = (batch.column(c)[row] for c in range(7))
                if used.as_py() != digest:
                    raise ValueError(f"a block of part {part} needs dictionary {used}, but the folder has {digest}")
                counts, ends = counts.values.to_numpy(), ends.values.to_numpy()
                starts = before[part.as_py()] + first.as_py() + np.cumsum(counts) - counts
                places = [i for i, x in enumerate(ids.values.to_pylist()) if only is None or x in only]
                data = memoryview(frames.as_buffer())
                found = [np.frombuffer(unpacker.decompress(data[ends[i - 1] if i else 0:ends[i]]), f"<u{id_bytes}") for i in places]
                columns = [ids.values.take(pa.array(places, pa.int64())), pa.array(starts[places]),
                           pa.array([len(x) for x in found], pa.int64()), pa.array([zlib.crc32(x.astype("<u4")) for x in found], pa.int64())]
                if with_ids:
                    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found]).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return blocks.select("part", "first_token", "doc_ids", "n_tokens", "frame_ends", "dictionary_hash", "frames").mapInArrow(unpack, schema)


def document_token_blocks(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of every document to compressed blocks and return what a reader finds there for each."""
    path = work_dir(spark, "token-blocks")
    write_token_blocks(read_table(spark, data_dir, "documents"), path,
                       tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_blocks(spark, path, with_ids=False)
