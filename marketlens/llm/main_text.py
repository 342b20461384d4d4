"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as one sequence in which words score positive and tags negative.
The contiguous run with the highest total, found in one linear scan, is the main
region. How much each tag costs is learned from labelled pages: those that mark
their main part with ``<article>`` or ``<main>``. Tags common within such parts
cost next to nothing, tags that only stand outside them cost much.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are known by element name, role, class or id. Their words score
nothing and are left out, also inside the region. Classes and ids count as whole
names: ``with-sidebar`` describes a layout and ``post-header`` holds a title, so
neither marks an element to leave out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.tables import read_table

TAG_KINDS = 1000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|role|(id))\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: In the main part, ids of these elements are made from headings and say nothing of their kind.
HEADED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}

LANDMARKS = {"article", "main"}
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr "
             "ul".split())
SPACES = {"br", "td", "th", "img", "wbr"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = {"aside", "dialog", "fieldset", "footer", "form", "head", "header", "menu", "nav"}
LEFT_OUT_NAMES = set("ad ads adbox advert adverts advertisement advertising alert announcement banner breadcrumb breadcrumbs "
                     "comment comments consent contentinfo cookie cookies disqus footer header menu modal nav navbar navigation "
                     "newsletter notice notices notification popup promo promoted promotion recommended related replies reply "
                     "respond search share sharing sidebar sidebars signup social sponsor sponsored subscribe toolbar "
                     "widget".split())
COMMENT_NAMES = set("comment comments replies reply comment-body comment-form comment-list comment-respond comment-section "
                    "comment-thread comments-area comments-list comments-section disqus-thread post-comments user-comments".split())
#: Names of page headers; in the main part, a header holds the title.
HEADER_NAMES = set("header global-header main-header site-header top-header".split())
LEFT_OUT_NAMES |= COMMENT_NAMES | HEADER_NAMES | set(
    "ad-banner ad-block ad-box ad-container ad-slot ad-unit ad-wrapper banner-ad google-ad sponsored-content sponsored-links "
    "cookie-bar cookie-banner cookie-consent cookie-message cookie-notice cookie-policy consent-banner gdpr-banner "
    "footer-links footer-menu footer-nav footer-widgets global-footer main-footer page-footer site-footer "
    "header-menu header-nav main-menu main-nav main-navigation mobile-menu mobile-nav nav-bar nav-links nav-menu page-nav "
    "post-navigation primary-menu primary-nav secondary-nav side-nav site-nav site-navigation top-bar top-menu top-nav "
    "newsletter-form newsletter-signup email-signup sign-up subscribe-form popup-overlay search-box search-form "
    "recommended-articles recommended-posts related-articles related-content related-links related-posts related-stories "
    "share-bar share-buttons share-links sharing-buttons social-icons social-links social-media social-share "
    "side-bar sidebar-primary sidebar-secondary sidebar-widget widget-area".split())


def _is_left_out(tag: str, attributes: str, within_landmark: bool) -> bool:
    if tag in ("html", "body", "main") or tag in VOID:
        return False
    named = [found[1:] for found in _NAMES.findall(attributes) if not (found[0] and within_landmark and tag in HEADED)]
    names = {re.sub("[_-]+", "-", name) for found in named for name in "".join(found).lower().split()}
    if tag == "article" or (tag in LEFT_OUT and tag == "header" and within_landmark):
        return bool(names & COMMENT_NAMES)
    return tag in LEFT_OUT or bool((names - HEADER_NAMES if within_landmark else names) & LEFT_OUT_NAMES)


def page_tokens(page: str) -> Iterator[tuple[str, str]]:
    """The page as (kind, text) in order.

    Kinds are "marked" (text in an article or main element), "plain" (other
    text) and "out" (text to leave out), and for tags their name, with a slash
    if they close.
    """
    at, landmarks, left_out, depth = 0, 0, "", 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield ("out" if left_out else "marked" if landmarks else "plain"), page[at:found.start()]
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closing, attributes = found[2] == "/", found[4] or ""
        if left_out and not closing and tag in LANDMARKS and not _is_left_out(tag, attributes, False) and not landmarks:
            left_out = ""  # an element that was never closed ends where the main part begins
        within = bool(left_out)
        if left_out:
            if tag == left_out:
                depth += -1 if closing else 1
                left_out = left_out if depth else ""
        elif not closing and not attributes.endswith("/") and _is_left_out(tag, attributes, landmarks > 0):
            left_out, depth = tag, 1
        elif tag in LANDMARKS:
            landmarks = max(0, landmarks - 1) if closing else landmarks + 1
        yield "~" * (within or bool(left_out)) + "/" * closing + tag, ""
    if at < len(page):
        yield ("out" if left_out else "marked" if landmarks else "plain"), page[at:]


def tag_counts(page: str) -> Counter:
    """(tag, inside or not) with its count, on a page that marks its main part; nothing for other pages."""
    counts: Counter = Counter()
    inside = 0
    for kind, text in page_tokens(page):
        name = kind.lstrip("/")
        if text or name[0] == "~":
            continue
        if name in LANDMARKS:
            inside = max(0, inside + (-1 if kind[0] == "/" else 1))
            counts[kind, False] += 1
        else:
            counts[kind, inside > 0] += 1
    return counts if any((mark, False) in counts for mark in LANDMARKS) else Counter()


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Score of each of the 1000 most frequent tags, from the pages that mark their main part.

    A tag's score is the log of how much more often it stands inside than outside, held between -8 and -0.001.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter = Counter()
            for page in batch.column(0).to_pylist():
                total.update(tag_counts(page or ""))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in total], pa.string()), pa.array([k[1] for k in total], pa.bool_()),
                                              pa.array(list(total.values()), pa.int64())], names=["tag", "inside", "n"])

    found = (pages.select("html").mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag")
             .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "tag").limit(TAG_KINDS).collect())
    return {r.tag: float(np.clip(np.log((r.inside + 0.5) / (r.n - r.inside + 0.5)), -8.0, -0.001)) for r in found}


#: Scores of a word in a marked main part, elsewhere, and in an element to leave out.
WORD_SCORES = {"marked": 10.0, "plain": 1.0, "out": 0.0}
UNSEEN_TAG, LEFT_OUT_TAG = -0.5, -0.001


def _empty_elements(tokens: list[tuple[str, str]]) -> set[int]:
    """Places of the tags of elements without words, which say nothing about the text around them."""
    empty, open_ = set(), []
    for i, (kind, text) in enumerate(tokens):
        if text:
            if text.strip():
                open_ = []
        elif kind[0] != "/":
            open_.append((kind, i))
        elif open_ and open_[-1][0] == kind[1:]:
            empty |= {open_.pop()[1], i}
    return empty


def extract_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best region: its blocks in page order, one to a line. Where a main part is marked, only its text counts."""
    tokens = list(page_tokens(page))
    if any(kind == "marked" and text.strip() for kind, text in tokens):
        tokens = [("out" if kind == "plain" else kind, text) for kind, text in tokens]
    empty = _empty_elements(tokens)
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, text) in enumerate(tokens):
        if i in empty:
            continue
        total += WORD_SCORES[kind] * len(text.split()) if text else (LEFT_OUT_TAG if kind[0] == "~" else weights.get(kind, UNSEEN_TAG))
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_range = total, (start, i + 1)
    blocks, open_ = [], []
    for kind, text in tokens[slice(*best_range)]:
        if text:
            if kind != "out":
                open_.append(text)
        elif (name := kind.lstrip("~/")) in BLOCKS:
            blocks.append("".join(open_))
            open_ = []
        elif name in SPACES:
            open_.append(" ")
    blocks.append("".join(open_))
    lines = (" ".join(html.unescape(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url, main text and its length in characters for every row of ``pages`` (page_id, url, html).

    A null or empty html, or a page without text, gives an empty text. Other columns are left out.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [extract_text(page or "", weights) for page in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    schema = T.StructType([*pages.select("page_id", "url").schema, T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with tag weights learned from the pages that mark their main part."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_weights(pages))
