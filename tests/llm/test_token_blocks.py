"""Token blocks against the tokeniser itself, on texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import token_blocks
from marketlens.session import work_dir
from tests.llm.rows import ODD_TEXTS, documents, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [*ODD_TEXTS, "It's THE cat's <|endoftext|>tail, isn't it? 3½ x² 42", "İstanbul ΟΔΟΣ été \x1c\x85 a b­c", "“Quoted” — dash… naïve",
         *(prose(i, 80) for i in range(40)), prose(3, 80)]


def whole_text_ids(texts, path=TOKENIZER):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.fixture(scope="module")
def folder(spark):
    path = work_dir(spark, "token-blocks-test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several parts, each of several blocks
    token_blocks.write_token_blocks(documents(spark, TEXTS).repartition(5), path, TOKENIZER, block_bytes=500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return path


def test_ids_read_back_equal_an_encoding_of_the_whole_texts(spark, folder):
    rows = token_blocks.read_token_blocks(spark, folder).orderBy("doc_id").collect()
    start = 0
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for row, ids in zip(rows, whole_text_ids(TEXTS)):
        assert row.token_ids == ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert row.ids_crc32 == zlib.crc32(np.array(ids + [1], "<u4").tobytes())
        start += len(ids) + 1


def test_single_documents_are_found_by_the_index(spark, folder):
    every = {r.doc_id: r for r in token_blocks.read_token_blocks(spark, folder).collect()}
    found = {r.doc_id: r for r in token_blocks.read_token_blocks(spark, folder, doc_ids=[5, 17, 9999]).collect()}
    assert found == {i: every[i] for i in (5, 17)}
    blocks = spark.read.parquet(f"{folder}/blocks")
    assert blocks.count() > blocks.select("part").distinct().count() > 3


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_small_memory_of_pieces_gives_the_same_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as f:
        encoder = token_blocks.PieceEncoder(f.read(), most_pieces=10)
    rng = random.Random(5)
    mixed = ["".join(rng.choice("ab Z9'_ß·½é…\t\n  .,-'sT€ªñÅİ") for _ in range(40)) for _ in range(2000)]  # made up
    texts = [t or "" for t in TEXTS] + mixed
    found = [np.frombuffer(x, np.uint16).tolist() for one in texts for x in encoder.encode([one])]
    assert found == whole_text_ids(texts, path)


def test_another_dictionary_is_refused(spark, folder):
    other = work_dir(spark, "other-blocks")
    token_blocks.write_token_blocks(documents(spark, ["one text only"]), other, TOKENIZER)
    spark.read.parquet(f"{folder}/blocks").write.mode("append").parquet(f"{other}/blocks")
    with pytest.raises(Exception, match="needs dictionary"):
        token_blocks.read_token_blocks(spark, other).collect()


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["Two words", "more"])
    empty, twice = work_dir(spark, "no-blocks"), work_dir(spark, "twice-blocks")
    token_blocks.write_token_blocks(docs.limit(0), empty, TOKENIZER)
    assert token_blocks.read_token_blocks(spark, empty).collect() == []
    token_blocks.write_token_blocks(docs.union(docs), twice, TOKENIZER)
    rows = token_blocks.read_token_blocks(spark, twice).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(0, 0), (0, 3), (1, 6), (1, 8)]
