"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (balanced_shards, bilinear_lm, capture_archive, chunked_bpe, decontaminate, line_spread, main_text,
                            ngram_quality, odd_sketches, weak_quality)
from marketlens.llm.hashed_linear import LinearModel
from marketlens.llm.words import text_blocks
from marketlens.session import work_dir
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def tokens_of(text):
    return WORD.findall((text or "").encode().lower())


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_chunked_encoding_equals_encoding_whole_texts(spark):
    rng = random.Random(4)
    parts = ["a", "b c", " ", "  ", "\n", "'re", "é", "<|endoftext|>", " <|endoftext|>", "12", "!!", "日本", " "]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=80)) for _ in range(200)] + [prose(2), prose(2)]
    got = by_id(chunked_bpe.encode_documents(documents(spark, texts), chunked_bpe.default_tokenizer(), mean_bytes=16))
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(chunked_bpe.default_tokenizer())
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].decoded_text == tokenizer.decode(ids, skip_special_tokens=False) == (text or "")


def test_equal_chunks_are_encoded_once():
    import pyarrow as pa
    with open(chunked_bpe.default_tokenizer(), encoding="utf-8") as f:
        encoder = chunked_bpe.ChunkEncoder(f.read(), mean_bytes=64)
    for text in (prose(3), "Another start. " + prose(3)):
        for block in text_blocks(pa.array([text])):
            encoder.encode_block(block)
    assert encoder.reused > encoder.encoded / 2


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        w = tokens_of(text)
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(spark, size):
    rng, texts = random.Random(5), list(ODD_TEXTS)
    for seed in range(12):
        words = prose(seed + 50, 90).split(" ")
        texts.append(" ".join(words))
        for _ in range(12):
            changed = list(words)
            for _ in range(rng.randrange(9)):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(1000)}"
            texts.append(" ".join(changed).upper() if rng.random() < 0.2 else " ".join(changed))
    sizes, group = brute_groups(texts, size, 80)
    got = by_id(odd_sketches.near_duplicate_groups(documents(spark, texts), size))
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [
        (n, g, g == i) for i, (n, g) in enumerate(zip(sizes, group))]


def test_benchmark_passages_are_found_with_edits_and_clean_texts_left_alone(spark):
    passages = [prose(900 + i, 40) for i in range(6)]
    garbled = passages[1].replace("e", "3", 4)
    texts = ODD_TEXTS + [prose(1), "Start. " + passages[0].upper() + " End.", garbled, re.sub(r"\s+", "\n- ", passages[2]),
                         passages[3] + "\n" + prose(8) + "\n" + passages[3], passages[4][:60]]
    first = len(ODD_TEXTS)
    benchmark = spark.createDataFrame([*enumerate(passages), (6, None), (7, ""), (8, "too short"), (0, passages[0])],
                                      "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {
        (first + 1, 0): 1, (first + 2, 1): 1, (first + 3, 2): 1, (first + 4, 3): 2}
    exact = next(r for r in found if r.item_id == 0)
    assert texts[exact.doc_id][exact.start:exact.start + exact.n_chars].lower() == passages[0].lower().rstrip(".")
    assert next(r.edits for r in found if r.item_id == 1) == 4


def test_short_benchmark_items_match_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "Is it so?"), (3, "art of the sea")], "item_id long, text string")
    texts = ["who wrote EMMA", "Quiz: who wrote Emma? Is it so?", "who wrote Emmas", "who wrote Emme", "Part of the sea, art of the sea.", "art of the seaside", None]
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.edits) for r in found) == [(0, 1, 0, 0), (1, 1, 6, 0), (4, 3, 17, 0)]


def test_cross_site_lines_go_but_one_copy_and_copied_documents_stay(spark):
    banner = "Subscribe to our newsletter for more"
    own = [prose(i + 200, 60) for i in range(12)]
    texts = [f"{t}\n{banner}" for t in own] + [own[0]] * 8 + ODD_TEXTS
    sites = [f"site{i % 9}" for i in range(len(texts))]
    sites[-1] = None
    docs = documents(spark, texts, sites)
    cleaned = line_spread.without_boilerplate(docs)
    got = by_id(cleaned)
    assert cleaned.columns == docs.columns and len(got) == len(texts)
    assert got[0].text == texts[0]
    assert [got[i].text for i in range(1, 12)] == own[1:]
    assert [got[i].text for i in range(12, len(texts))] == texts[12:]


def test_pages_of_mostly_boilerplate_keep_only_their_own_lines(spark):
    menu = ["All of our articles by subject", "Subscribe to our newsletter for more", "Terms of use and privacy policy"]
    own = [f"Notice {i}: closed on day {i}." for i in range(8)]
    poem = "\n".join(["A line of verse that is long enough to count", "short one", "so is this", "and this too", "the end"])
    texts = ["\n".join([*menu, x]) for x in own] + [poem] * 6
    got = by_id(line_spread.without_boilerplate(documents(spark, texts, [f"site{i}" for i in range(len(texts))])))
    assert [got[i].text for i in range(len(texts))] == [texts[0], *own[1:], *[poem] * 6]


def test_line_removal_equals_a_plain_count_of_sites(spark):
    rng = random.Random(8)
    lines = [f"Line number {i} of the shared lines" for i in range(40)] + [f"Short {i}" for i in range(6)] + ["", "\t"]
    texts = ["\n".join([*rng.choices(lines, k=rng.randrange(1, 16)), *[f"Own line of page {i}"] * rng.randrange(2)]) for i in range(150)]
    sites = [f"site{rng.randrange(60)}" for _ in texts]
    where, first = {}, {}
    for i, (text, site) in enumerate(zip(texts, sites)):
        for line in filter(None, (x.strip() for x in text.split("\n"))):
            where.setdefault(line, set()).add(site)
            first.setdefault(line, i)
    expected = []
    for i, text in enumerate(texts):
        shared = {x for x in where if len(where[x]) >= 12 and first[x] != i}
        gone = {x for x in shared if len(x) >= 15 or len(where[x]) >= 120}
        kept = [x for x in text.split("\n") if x.strip() not in gone]
        expected.append("\n".join(kept) if any(x.strip() and x.strip() not in shared for x in kept) else text)
    assert expected != texts
    # Every row comes twice, and the extra columns have names that the operator uses itself.
    docs = documents(spark, texts, sites).withColumn("line", F.lit(1)).withColumn("row", F.lit(2)).withColumn("remove", F.lit(3))
    cleaned = line_spread.without_boilerplate(docs.unionAll(docs), min_sites=12)
    assert cleaned.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in cleaned.collect()) == sorted([*enumerate(expected)] * 2)


def test_short_lines_go_from_ten_times_as_many_sites(spark):
    texts = [f"Read more\nSomething of its own, page {i}" for i in range(60)] + [f"The end.\nAnother text of its own, page {i}" for i in range(20)]
    got = by_id(line_spread.without_boilerplate(documents(spark, texts, [f"site{i}" for i in range(80)])))
    assert [got[i].text for i in range(80)] == [texts[0], *(t.split("\n")[1] for t in texts[1:60]), *texts[60:]]


def test_quality_measures_equal_plain_counts(spark):
    texts = ODD_TEXTS + ["a b c a b c\nx#\nx#\n\n\n" + prose(3, 60), "| $5 & <b> |", "same same same same same"]
    got = by_id(ngram_quality.judge_documents(documents(spark, texts), LinearModel(np.zeros(1 << 18, np.float32), bias=1.0)))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) for d in range(3) if windows[tuple(words[k:k + 3])] > 1}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and r.kept == (not r.base_failed)


def junk(seed):
    """Texts of bad quality, made up for the test."""
    words = prose(seed).split()
    return [" ".join(w + "$$$" for w in words), " | ".join(w for w in words if len(w) > 5), " ".join(w.upper() + "!!" for w in words),
            " ".join(w for w in words[:12] for _ in range(9))][seed % 4]


def test_both_quality_models_separate_held_out_texts(spark):
    texts = [junk(i) if i % 5 == 0 else prose(i, 60 + i % 90) for i in range(400)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(200)] + [(3, None), (4, 1)], "doc_id long, quality int")
    trained = by_id(ngram_quality.judge_documents(docs, ngram_quality.train_quality_model(docs, labels)))
    weak = by_id(weak_quality.score_documents(docs, weak_quality.train_weak_model(docs)))
    for found in (trained, weak):
        right = sum(found[i].kept == (i % 5 != 0) for i in range(200, 400))
        assert right >= 194
    assert [weak[400 + i].kept for i in range(3)] == [False] * 3 and weak[400].quality_probability is None


def test_scores_are_normalised_and_frequency_scores_exact(spark):
    texts = ODD_TEXTS + [prose(i, 80) for i in range(150)]
    got = by_id(bilinear_lm.score_documents(documents(spark, texts)))
    held = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(w for i, t in enumerate(texts) if i not in held for w in [*tokens_of(t), None])
    total, every = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, text in enumerate(texts):
        words = [*tokens_of(text), None]
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            i in held, len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.1) / every) for w in words), rel_tol=1e-9)
    model = bilinear_lm.BilinearModel.start(np.array([0.5, 0.3, 0.2]))
    model.target[:] = np.random.default_rng(1).normal(size=model.target.shape)
    each = [model.log_probabilities(np.array([1]), np.array([3]), np.array([w]))[0] for w in range(3)]
    assert math.isclose(sum(map(math.exp, each)), 1, rel_tol=1e-6)


def test_probabilities_add_up_over_all_groups_of_words():
    noise = 1 / np.arange(1, 1001)
    model = bilinear_lm.BilinearModel.start(noise / noise.sum())
    every, context = np.arange(1000), np.full(1000, 7)
    assert np.allclose(np.exp(model.log_probabilities(context, context, every)), noise / noise.sum(), rtol=1e-4)
    for part in (model.target, model.group):
        part[:] = np.random.default_rng(1).normal(size=part.shape)
    assert math.isclose(np.exp(model.log_probabilities(context, context + 1, every)).sum(), 1, rel_tol=1e-5)


def test_held_out_texts_are_likelier_under_the_model_than_by_word_frequency(spark):
    # Made-up texts in which every word names the one that follows it, from several hundred words.
    texts = [" ".join(f"w{(i * 37 + k) % 400}" for k in range(200)) for i in range(1500)]
    held = [r for r in bilinear_lm.score_documents(documents(spark, texts)).collect() if r.held_out]
    assert len(held) > 100 and sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_model_learns_what_follows_what():
    last = np.tile([0, 1, 2, 3], 3000)
    trainer = bilinear_lm.ContrastiveTrainer(bilinear_lm.BilinearModel.start(np.full(4, 0.25)), np.full(4, 0.25), 0.15)
    for _ in range(30):
        trainer.learn(last, np.roll(last, 1), np.roll(last, -1))
    right = trainer.model.log_probabilities(np.array([0, 1, 2]), np.array([3, 0, 1]), np.array([1, 2, 3]))
    assert np.exp(right).min() > 0.7


def test_shards_are_even_whole_and_gapless(spark):
    texts = ODD_TEXTS[:5] + [prose(i, 20 + i % 70) for i in range(300)] + [prose(1, 40)] * 9 + ["copy of a large group " * 9] * 400
    rows = balanced_shards.balanced_shards(documents(spark, texts), 8).collect()
    size = Counter()
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        size[r.shard] += r.size
    assert len(rows) == len(texts) and len(size) == 8 and max(size.values()) - min(size.values()) <= 0.02 * sum(size.values()) / 8
    for shard in size:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if texts[r.doc_id] == prose(1, 40)}) == 1


def test_archives_round_trip_and_merge_in_order(spark):
    html = [None, "", "<p>one</p>", "<p>one</p>", "a\r\n\r\nWARC/1.1\r\nb", "é" * 5000, "<p>one</p>"]
    urls = ["http://www.b.org/x", None, "https://a.org/2", "https://a.org/1?q", "http://b.org/x", "no url", "https://a.org/2"]
    pages = spark.createDataFrame([(i, u, h, 1000 - i) for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id long, url string, html string, t long").selectExpr("*", "timestamp_seconds(t) captured_at")
    path = work_dir(spark, "test-archives")
    capture_archive.write_archives(pages.repartition(3), path)
    rows = capture_archive.merged_index(capture_archive.read_archives(spark, path, with_payload=True)).collect()
    assert [(r.url_key, r.captured_at, r.page_id) for r in rows] == sorted((r.url_key, r.captured_at, r.page_id) for r in rows)
    holder = {h or "": i for i, h in enumerate(html)}
    for r in rows:
        payload = html[r.page_id] or ""
        assert r.url == urls[r.page_id] and r.payload_bytes == len(payload.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        if holder[payload] == r.page_id:
            assert (r.record_type, r.refers_to, r.html) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.html) == ("revisit", holder[payload], None)
    assert len(rows) == len(html)


def test_loser_tree_merges_any_runs():
    rng = random.Random(6)
    for k in range(12):
        runs = [sorted((rng.randrange(40), n) for n in range(rng.randrange(15))) for _ in range(k)]
        assert list(capture_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_main_text_with_and_without_marked_part(spark):
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a>Home</a></li></ul></nav>
    <div class="cookie-notice">Please accept all of our cookies now.</div><%s><h1>Title &amp; more</h1><p>First  <b>pa</b>ragraph
    here.</p><script>if (a < b) "</p>"</script><form>Your name</form><p>In.</p></%s><div id="comments"><p>Nice post, thanks a lot!</p></div>
    <div class="ad">Buy these shoes today for less</div><footer>All rights</footer></body></html>"""
    pages = spark.createDataFrame([(0, "u", page % ("article", "article")), (1, "u", page % ("div", "div")), (2, None, None), (3, "u", "")],
                                  "page_id long, url string, html string")
    got = by_id(main_text.extract_main_text(pages, main_text.learn_weights(pages)), "page_id")
    expected = "Title & more\nFirst paragraph here.\nIn."
    assert [got[i].text for i in range(4)] == [expected, expected, "", ""] and got[0].n_chars == len(expected)


@pytest.mark.parametrize("page, expected", [
    ('<div class="content with-sidebar no-ads"><p>Own text.</p><div class="site_footer">Imprint</div></div>', "Own text."),
    ('<article><div class="post-header"><h1>Title</h1></div><p>Own text.</p></article>', "Title\nOwn text."),
    ('<article><div class="header"><h1>Title</h1></div><p>Own text.</p><div class="related-posts">More</div></article>',
     "Title\nOwn text."),
    ('<div class="header">Site name</div><div id="main-nav">Home</div><p>Own text.</p>', "Own text."),
    ('<article><section id="search">How to search.</section><div id="comments">Nice post</div></article>', "How to search."),
])
def test_only_whole_class_names_mark_what_to_leave_out(page, expected):
    assert main_text.extract_text(page, {}) == expected


def test_text_around_a_marked_article_stays_out():
    teaser = "<div>" + "read this other story too " * 6 + "</div>"
    assert main_text.extract_text(f"{teaser}<article><p>Short article.</p></article>{teaser}", {"div": -8.0, "/div": -8.0}) == "Short article."


def test_empty_elements_do_not_part_a_short_first_block_from_the_rest():
    page = "<p>First words.</p>" + "<div><div> </div></div>" * 6 + "<p>" + "more words " * 20 + "</p>"
    assert main_text.extract_text(page, {"div": -3.0, "/div": -3.0}).startswith("First words.\n")


def test_archives_of_an_empty_table_and_of_large_page_ids(spark, tmp_path):
    schema = "page_id long, url string, html string"
    for name, rows in (("none", []), ("large", [(10 ** 13, "http://a.b/c", "x"), (3 * 10 ** 11, None, None)])):
        (tmp_path / name).mkdir()
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "pages.parquet"))
        found = capture_archive.archived_pages(spark, str(tmp_path / name)).collect()
        assert sorted(r.page_id for r in found) == sorted(r[0] for r in rows)


def test_archives_are_limited_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(capture_archive, "FILE_BYTES", 10_000)
    pages = spark.createDataFrame([(i, "http://a.b/", str(i) * 1000) for i in range(30)], "page_id long, url string, html string")
    path = work_dir(spark, "small-archives")
    capture_archive.write_archives(pages.withColumn("captured_at", F.timestamp_seconds("page_id")).coalesce(1), path)
    records = capture_archive.read_archives(spark, path)
    assert records.count() == 30 and records.select("run").distinct().count() >= 5


def test_empty_tables_give_empty_results(spark):
    docs, none = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (chunked_bpe.encode_documents(docs, chunked_bpe.default_tokenizer()), odd_sketches.near_duplicate_groups(docs),
                   decontaminate.find_leaks(docs, none), line_spread.without_boilerplate(docs), bilinear_lm.score_documents(docs),
                   weak_quality.score_documents(docs, weak_quality.train_weak_model(docs)), balanced_shards.balanced_shards(docs),
                   ngram_quality.judge_documents(docs, ngram_quality.train_quality_model(docs, labels))):
        assert result.count() == 0
