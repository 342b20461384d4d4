"""Whitening of embeddings by spectral divide and conquer.

The covariance is gathered on Spark; it has one entry for each pair of dimensions,
however many rows there are. Its eigenvectors come from polar decompositions: the
polar factor of a symmetric matrix shifted by s is 1 on the eigenvectors above s and
-1 on those below, so it gives a projector on either side. An orthonormal basis of
both sides turns the matrix into two independent blocks, which are split again until
single components are left. The polar factor itself comes from QDWH, the QR-based
Halley iteration with dynamical weights, which needs at most about seven steps.

The matrix of scaled components is then sent to all tasks, which project their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table
from marketlens.llm.vectors import SCALE, integer_matrix, usable
from marketlens.session import written

COMPONENTS = 4
EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray, most_steps: int = 30) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QDWH."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = max(np.linalg.svd(x, compute_uv=False)[-1] * 0.9, EPS)  # a lower bound of all singular values
    for _ in range(most_steps):
        d = (4 * (1 - low ** 2) / low ** 4) ** (1 / 3) if low < 1 else 0.0
        a = math.sqrt(1 + d) + math.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * math.sqrt(1 + d)))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack((math.sqrt(c) * x, np.eye(n))))
        new = b / c * x + (a - b / c) / math.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (a + b * low ** 2) / (1 + c * low ** 2))
        moved, x = np.linalg.norm(new - x), new
        if moved < 10 * n * EPS and 1 - low < 10 * EPS:
            break
    return x


def _halves(matrix: np.ndarray, negligible: float) -> tuple[np.ndarray, int] | None:
    """An orthonormal basis whose first k columns span the eigenvectors above some shift; none if all eigenvalues are equal."""
    n = len(matrix)
    diagonal = np.diag(matrix)
    mean = diagonal.mean()
    spread = np.linalg.norm(matrix - mean * np.eye(n))
    if spread <= negligible:
        return None
    draws = np.random.default_rng(n).standard_normal((n, n))
    # Both sides of the mean are occupied; the other shifts serve where an eigenvalue lies on it or the median halves better.
    for shift in (np.median(diagonal), mean, *(mean + spread / n * f for f in (0.1, -0.1, 0.01, -0.01, 0.001, -0.001))):
        above = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(float(np.trace(above)))
        if 0 < k < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
            upper = np.linalg.qr(above @ np.linalg.qr(above @ draws[:, :k])[0])[0]
            lower = draws[:, k:] - upper @ (upper.T @ draws[:, k:])
            lower = np.linalg.qr(lower)[0]
            return np.hstack((upper, np.linalg.qr(lower - upper @ (upper.T @ lower))[0])), k
    return None


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix."""
    n = len(matrix)
    negligible = n * EPS * np.linalg.norm(matrix)
    vectors, blocks = np.eye(n), [(0, n)]
    current = (matrix + matrix.T) / 2
    while blocks:
        lo, hi = blocks.pop()
        found = _halves(current[lo:hi, lo:hi], negligible) if hi - lo > 1 else None
        if found is None:
            continue
        basis, k = found
        vectors[:, lo:hi] = vectors[:, lo:hi] @ basis
        turned = basis.T @ current[lo:hi, lo:hi] @ basis
        current[lo:hi, lo:hi] = (turned + turned.T) / 2
        blocks += [(lo, lo + k), (lo + k, hi)]
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _summed(vectors: DataFrame, measure, n_values: int) -> np.ndarray:
    """Sums over all vectors of the whole numbers that ``measure`` makes of a matrix of them, as exact integers."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_values, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += measure(integer_matrix(batch.column(0))).ravel().astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_values)), pa.array(total)], names=["place", "value"])

    sums = vectors.mapInArrow(partial, "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    return np.array([int(row.value) for row in sums.orderBy("place").collect()], dtype=object)


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row's first principal components, scaled to unit variance.

    ``rows`` needs ``vec_id`` and ``vector``; other columns are left out. Rows
    without a usable vector are dropped, all others need vectors of one length.
    Components of a vector become whole numbers (256 times the component, rounded
    down). Means and covariance are over the distinct vectors, so copies don't weigh
    more. Returns one row for each row and component (fewer where a vector is
    shorter): vec_id, component from 1, n (distinct vectors), deviation (sum of
    squares of n * x - sums, exact; null beyond a long), whitened, explained (share of the
    variance) and identity_error (how far the whitened covariance is from the
    identity). Without variance along a component, whitened is null.
    """
    spark = rows.sparkSession
    fine = rows.filter(usable(F.col("vector"))).select("vec_id", "vector")
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * SCALE))
    # Whole numbers over SCALE are exact, so the table of distinct vectors reads like the others.
    distinct = written(fine.select(whole.alias("vector")).distinct().select(F.transform("vector", lambda c: c / SCALE).alias("vector")), "distinct-vectors")
    first = distinct.first()
    schema = f"vec_id {fine.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if first is None:
        return spark.createDataFrame([], schema)
    d = len(first.vector)
    n, *sums = _summed(distinct, lambda x: np.append(len(x), x.sum(0)), d + 1)
    centre = np.array([s // n for s in sums], dtype=np.float64)  # whole, so that products stay exact
    rest = np.array([float(s % n) / n for s in sums])
    products = _summed(distinct, lambda x: (x - centre).T @ (x - centre), d * d)
    covariance = (products / n).astype(np.float64).reshape(d, d) - np.outer(rest, rest)
    values, vectors = spectral_components(covariance)
    total = float(np.trace(covariance))
    kept = min(components, d)
    varied = values[:kept] > d * EPS * total
    scaled = vectors[:, :kept][:, varied] / np.sqrt(values[:kept][varied])
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(varied.sum())).max(initial=0))
    shares = values[:kept] / total if total else np.zeros(kept)
    shared = spark.sparkContext.broadcast((centre, rest, scaled))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, rest, scaled = shared.value
        names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        remainder = np.array([int(s % n) for s in sums], dtype=object)
        for batch in batches:
            x = integer_matrix(batch.column(1)) - centre
            whitened = np.full((len(x), kept), np.nan)
            whitened[:, varied] = (x - rest) @ scaled
            # n*x - sums = n*(x - centre) - remainder, squared and summed in unbounded integers.
            squares, crossed = ((x * x).sum(1).astype(np.int64).astype(object), x.astype(np.int64).astype(object) @ remainder)
            deviation = n * n * squares - 2 * n * crossed + int((remainder * remainder).sum())
            deviation = [int(v) if v < 2 ** 63 else None for v in deviation]
            every = lambda values: pa.array(np.tile(values, len(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), kept))), every(np.arange(1, kept + 1, dtype=np.int32)),
                 every(np.full(kept, n, np.int64)), pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), kept))),
                 pa.array(whitened.ravel(), from_pandas=True), every(shares), every(np.full(kept, error))], names=names)

    return fine.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened principal components of every row of ``embeddings``."""
    return whiten(read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
