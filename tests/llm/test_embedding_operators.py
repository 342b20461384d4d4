"""Hard negatives against a search of all rows, whitening against a direct eigensolver, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives, whitening

SCHEMA = "vec_id long, label int, vector array<float>, anchor_id string, component string"


def table(spark, ids, labels, vectors):
    rows = [(i, l, None if v is None else [None if c is None else float(c) for c in v], "x", "y") for i, l, v in zip(ids, labels, vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def clustered(seed=0, n=400, dims=6):
    """Vectors near their label's centre; every fourth is a copy of an earlier one, so that scores tie."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 4, n)
    labels[: n // 3] = 1
    vectors = (rng.standard_normal((4, dims))[labels] + rng.standard_normal((n, dims)) * 0.8).astype(np.float32)
    vectors[3::4] = vectors[::4][: len(vectors[3::4])]
    return np.arange(n) * 3 - 50, labels, vectors


def all_pairs(ids, labels, vectors, anchors):
    x = np.floor(np.asarray(vectors, np.float64) * 256).astype(np.int64)
    found = set()
    for a in np.flatnonzero(anchors):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("tile_rows, scale", [(None, 1.0), (64, 1.0), (64, 400.0)])
def test_hard_negatives_equal_a_search_of_all_rows(spark, monkeypatch, tile_rows, scale):
    ids, labels, vectors = clustered()
    vectors = vectors * np.float32(scale)  # large components need double precision
    if tile_rows:
        monkeypatch.setattr(hard_negatives, "MOST_TILE_ROWS", tile_rows)
        monkeypatch.setattr(hard_negatives, "MOST_TILE_ANCHORS", tile_rows // 4)
        monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 500)
    found = hard_negatives.mine_hard_negatives(table(spark, ids.tolist(), labels.tolist(), vectors), F.col("vec_id") % 5 == 0).collect()
    expected = all_pairs(ids, labels, vectors, ids % 5 == 0)
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_hard_negatives_leave_unusable_rows_out_and_count_repeated_rows_once(spark):
    ids, labels, vectors = clustered(1, 60)
    good = table(spark, ids.tolist(), labels.tolist(), vectors)
    bad = table(spark, [1000, 1005, 1010, 1015, None], [1, None, 1, 1, 1], [None, [1.0] * 6, [None] * 6, [float("nan")] * 6, [1.0] * 6])
    everyone = F.lit(True)
    expected = {tuple(r) for r in hard_negatives.mine_hard_negatives(good, everyone).collect()}
    found = hard_negatives.mine_hard_negatives(good.union(good).union(bad), everyone).collect()
    assert len(found) == len(expected) > 0 and {tuple(r) for r in found} == expected
    assert hard_negatives.mine_hard_negatives(good.limit(0), everyone).collect() == []
    assert hard_negatives.mine_hard_negatives(good.limit(1), everyone).collect() == []


def test_packed_keys_sort_like_their_parts():
    rng = np.random.default_rng(2)
    anchor, score, row = (rng.integers(-3, 3, 300) * rng.choice([1, 2 ** 40], 300) for _ in range(3))
    keys = hard_negatives.pack_keys(anchor, score, True, row)
    back = list(zip(*hard_negatives.unpack_keys(keys.slice(10))))
    assert back == [(a, s, 1, r) for a, s, r in zip(anchor.tolist(), score.tolist(), row.tolist())][10:]
    by_key = sorted(range(300), key=lambda i: keys[i].as_py())
    assert by_key == sorted(range(300), key=lambda i: (anchor[i], -score[i], row[i]))


@pytest.mark.parametrize("values", [np.ones(12), 10.0 ** -np.arange(12), np.repeat([3.0, 2.0, 1.0], 4), np.eye(12)[0], np.zeros(12)],
                         ids=["equal", "decaying", "repeated", "one", "zero"])
def test_components_are_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((12, 12)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.spectral_components(matrix)
    scale = max(values.max(), 1e-300)
    assert np.allclose(found / scale, np.sort(values)[::-1] / scale, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-13)
    assert np.allclose(matrix @ vectors / scale, vectors * found / scale, atol=1e-13)


def test_whitening_equals_a_direct_eigensolver(spark):
    ids, labels, vectors = clustered(4, 300)
    rows = table(spark, [*ids.tolist(), 5000, 5001, None], [*labels.tolist(), 1, None, None], [*vectors, None, [float("inf")] * 6, vectors[0]])
    found = whitening.whiten(rows).toPandas()
    x = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * 301 and found.vec_id.isna().sum() == 4 and (found.n == n).all() and n < 300
    found = found[found.vec_id.notna()].sort_values(["vec_id", "component"])
    ours = found.whitened.to_numpy().reshape(-1, 4)
    signs = np.sign((ours * expected).sum(0))
    assert np.allclose(ours * signs, expected, atol=1e-9)
    assert (found.deviation.to_numpy()[::4] == ((n * x - sums) ** 2).sum(1)).all()
    assert np.allclose(found.explained.to_numpy()[:4], values[::-1][:4] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_without_rows_or_variance(spark):
    one = table(spark, [1, 2], [0, 0], [[0.5, 0.25]] * 2)
    assert whitening.whiten(one.limit(0)).collect() == []
    rows = whitening.whiten(one).collect()
    assert len(rows) == 4 and all(r.whitened is None and r.deviation == 0 and r.n == 1 for r in rows)
