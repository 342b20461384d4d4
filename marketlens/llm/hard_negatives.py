"""Hard negatives: for each anchor and positive, the best-scoring rows of other labels just below the positive.

The last step is a secondary sort. Scored pairs carry one packed key, whose byte
order is anchor, falling score, positives before negatives, id. A shuffle brings
each anchor's pairs together in that order, and a task reads them as a stream: a
positive opens a window, and the negatives that follow fall into the open windows
until a window is full or the scores have dropped too far. Nothing of an anchor is
held but its few open windows.

Scoring comes before that, in tiles of rows by anchors. A tile passes on only pairs
that can be in the result: first the best rows of the anchor's own label, which give
its positives; then, for every positive, the best rows of other labels at or below it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table
from marketlens.llm.vectors import integer_matrix, usable
from marketlens.session import written

POSITIVES = NEGATIVES = 5
#: A negative scores from 80 to 100 percent of its positive.
LOW_PERCENT, HIGH_PERCENT = 80, 100
#: Tiles grow with the square root of the table up to these sizes, which bound a task's memory.
MOST_TILE_ROWS, MOST_TILE_ANCHORS = 131_072, 65_536
SCORES_AT_ONCE = 1 << 21

KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
_SIGN = np.uint64(1 << 63)


def pack_keys(anchor: np.ndarray, score: np.ndarray, negative: bool, ids: np.ndarray) -> pa.Array:
    """Binary keys that sort by anchor, falling score, positives first, id."""
    keys = np.empty(len(ids), KEY)
    unsigned = lambda values: values.astype(np.int64).view(np.uint64) ^ _SIGN
    keys["anchor"], keys["score"], keys["negative"], keys["id"] = unsigned(anchor), ~unsigned(score), negative, unsigned(ids)
    ends = pa.py_buffer(np.arange(len(ids) + 1, dtype=np.int32) * np.int32(KEY.itemsize))
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, ends, pa.py_buffer(keys.tobytes())])


def unpack_keys(keys: pa.Array) -> list[list]:
    """Anchor, score, negative flag and id of each key."""
    _, _, data = keys.buffers()
    found = np.frombuffer(data, KEY, len(keys), keys.offset * KEY.itemsize) if len(keys) else np.empty(0, KEY)
    signed = lambda values: (values.astype(np.uint64) ^ _SIGN).view(np.int64).tolist()
    return [signed(found["anchor"]), signed(~found["score"].astype(np.uint64)), found["negative"].tolist(), signed(found["id"])]


class _Side:
    """Rows of a tile in the order of their ids; of rows with one id, the first by label and components."""

    def __init__(self, table: pa.Table) -> None:
        ids, labels, x = table["vec_id"].to_numpy(), table["label"].to_numpy(), integer_matrix(table["vector"])
        order = np.argsort(ids, kind="stable")
        if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
            order = np.array(sorted(order, key=lambda i: (ids[i], labels[i], tuple(x[i]))))
            order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
        self.order, self.ids, self.labels, self.x = order, ids[order], labels[order], x[order]


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in single precision where every partial sum fits into it, in double precision otherwise."""
    bound = anchors.shape[1] * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0)
    if bound >= 2 ** 48:
        raise ValueError("the components are too large for exact scores")
    kind = np.float32 if bound < 2 ** 24 else np.float64
    return anchors.astype(kind) @ rows.astype(kind).T


def _slices(n_anchors: int, n_rows: int) -> Iterator[slice]:
    step = max(1, SCORES_AT_ONCE // max(1, n_rows))
    return (slice(at, at + step) for at in range(0, n_anchors, step))


def _best_positives(anchors: _Side, rows: _Side, _: pa.Table) -> tuple[np.ndarray, ...]:
    """Anchor, row and score of each anchor's best other rows of its own label in the tile."""
    found = []
    for label in np.unique(anchors.labels):
        a, r = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        for part in _slices(len(a), len(r)):
            own = a[part]
            scores = _scores(anchors.x[own], rows.x[r]).astype(np.int64)
            # One number for score and place, so that ties go to the smaller id.
            rank = scores * len(r) + np.arange(len(r))[::-1]
            rank[anchors.ids[own][:, None] == rows.ids[r][None, :]] = np.iinfo(np.int64).min
            top = np.argpartition(rank, -POSITIVES, axis=1)[:, -POSITIVES:] if len(r) > POSITIVES else np.tile(np.arange(len(r)), (len(own), 1))
            at = np.repeat(np.arange(len(own)), top.shape[1]), top.ravel()
            fine = rank[at] != np.iinfo(np.int64).min
            found.append((anchors.ids[own[at[0][fine]]], rows.ids[r[at[1][fine]]], scores[at][fine]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _best_negatives(anchors: _Side, rows: _Side, table: pa.Table) -> tuple[np.ndarray, ...]:
    """Anchor, row and score of the tile's best rows of other labels for each positive."""
    listed = table["positive_scores"].to_pylist()
    limits = np.array([(listed[i] + listed[i][-1:] * POSITIVES)[:POSITIVES] for i in anchors.order], dtype=np.int64)
    found = []
    for part in _slices(len(anchors.ids), len(rows.ids)):
        high = limits[part]
        scores = _scores(anchors.x[part], rows.x)
        near = (scores <= high.max(1)[:, None]) & (HIGH_PERCENT * scores.astype(np.float64) >= LOW_PERCENT * high.min(1)[:, None])
        a, r = np.nonzero(near & (anchors.labels[part][:, None] != rows.labels[None, :]))
        s = scores[a, r].astype(np.int64)
        order = np.lexsort((-s, a))  # stable, so ties stay in the order of ids
        a, r, s = a[order], r[order], s[order]
        span = int(max(np.abs(s).max(initial=0), np.abs(high).max(initial=0))) + 1
        place = a * (2 * span) + (span - s)
        picked = []
        for positive in high.T:
            first = np.searchsorted(place, np.arange(len(high)) * (2 * span) + (span - positive))
            at = (first[:, None] + np.arange(NEGATIVES)).ravel()
            owner, limit = np.repeat(np.arange(len(high)), NEGATIVES), np.repeat(positive, NEGATIVES)
            inside = at < len(s)
            at, owner, limit = at[inside], owner[inside], limit[inside]
            picked.append(at[(a[at] == owner) & (HIGH_PERCENT * s[at] >= LOW_PERCENT * limit)])
        at = np.unique(np.concatenate(picked))
        found.append((anchors.ids[part][a[at]], rows.ids[r[at]], s[at]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _scored_tiles(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, best: Callable, negative: bool) -> DataFrame:
    """Packed keys of the pairs that ``best`` picks in each tile of rows by anchors."""
    edge = math.isqrt(max(1, n_rows)) * 16
    row_tiles = math.ceil(max(1, n_rows) / min(MOST_TILE_ROWS, max(2048, edge)))
    anchor_tiles = math.ceil(max(1, n_anchors) / min(MOST_TILE_ANCHORS, max(2048, edge)))
    tile = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", tile(anchor_tiles).alias("anchor_tile"), every(row_tiles).alias("row_tile"))
    right = rows.select("*", tile(row_tiles).alias("row_tile"), every(anchor_tiles).alias("anchor_tile"))

    def score(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        if not len(anchor_table) or not len(row_table):
            return pa.table({"anchor_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64()), "key": pa.array([], pa.binary())})
        anchor, row, value = best(_Side(anchor_table), _Side(row_table), anchor_table)
        value = value.astype(np.int64)
        return pa.table({"anchor_id": anchor, "score": value, "key": pack_keys(anchor, value, negative, row)})

    by = ["row_tile", "anchor_tile"]
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(score, "anchor_id long, score long, key binary")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted keys: positives open windows, later negatives fill them."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    current, opened = None, []
    for batch in batches:
        out = []
        for anchor, score, negative, row in zip(*unpack_keys(batch.column(0))):
            if anchor != current:
                current, opened = anchor, []
            if not negative:
                opened.append([row, score, 0])
                continue
            for window in opened:
                positive_id, positive_score, _ = window
                if HIGH_PERCENT * score < LOW_PERCENT * positive_score:
                    window[2] = NEGATIVES  # scores only fall from here on
                elif score <= positive_score:
                    window[2] += 1
                    out.append((anchor, positive_id, window[2], row, positive_score, score))
            opened = [window for window in opened if window[2] < NEGATIVES]
        columns = zip(*out) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)], names=names)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds.

    ``rows`` needs ``vec_id``, ``label`` and ``vector``; other columns are left out.
    Rows without an id, a label or a usable vector take no part, and of rows with
    one id only one does. Components become whole numbers (256 times the component,
    rounded down), scores are their inner products, and ties go to the smaller id. An
    anchor's positives are its best rows of the same label. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; an anchor
    without positives, or a positive without negatives near it, has no rows.
    """
    fine = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    fine = fine.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    n_rows, n_anchors = fine.agg(F.count("*"), F.count_if("anchor")).first()
    rows, anchors = fine.drop("anchor"), written(fine.filter("anchor").drop("anchor"), "anchors")
    scored = _scored_tiles(rows, anchors, n_rows, n_anchors, _best_positives, negative=False)
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy("key"))
    positives = written(scored.withColumn("place", best).filter(F.col("place") <= POSITIVES).drop("place"), "positives")
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positive_scores"))
    negatives = _scored_tiles(rows, anchors.join(limits, "vec_id"), n_rows, n_anchors, _best_negatives, negative=True)
    return (positives.unionByName(negatives).repartition("anchor_id").sortWithinPartitions("key").select("key")
            .mapInArrow(_windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``.

    A seventh of the labels is shifted by one, so that close rows of another label exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
