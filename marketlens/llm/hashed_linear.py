"""Logistic regression on hashed features, fitted on a bounded sample and applied to Arrow batches.

A feature extractor turns a block of texts into groups of hashed features. A
text's score is a bias plus, for each group, the mean weight of its features, so
long and short texts are on one scale and scoring needs no per-text Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.words import TextBlock, text_blocks

HASH_BITS = 18


@dataclass
class FeatureGroup:
    """Hashed features in text order; those of text i stand from ``starts[i]`` to before ``ends[i]``."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


Extractor = Callable[[TextBlock], list[FeatureGroup]]


@dataclass
class LinearModel:
    """Weights of the hashed features, the bias, and the slope and shift that calibrate the probability."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, groups: list[FeatureGroup]) -> np.ndarray:
        total = np.full(len(groups[0].starts), self.bias)
        for g in groups:
            sums = np.concatenate(([0.0], np.cumsum(self.weights[g.ids], dtype=np.float64)))
            total += (sums[g.ends] - sums[g.starts]) / np.maximum(g.ends - g.starts, 1)
        return _sigmoid(self.slope * total + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60.0, 60.0)))


def hashed(values: np.ndarray, bits: int = HASH_BITS) -> np.ndarray:
    """The top bits of scrambled 64-bit values."""
    return ((values * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int32)


def fit_linear(groups_of_blocks: list[list[FeatureGroup]], targets: np.ndarray, bits: int = HASH_BITS,
               steps: int = 80, rate: float = 0.5, penalty: float = 1e-5) -> LinearModel:
    """Fit by full-batch Adam on four fifths of the rows, then calibrate on the fifth left out (Platt scaling).

    ``targets`` are probabilities in [0, 1]. With no rows, or one class only, the
    model gives the mean target to every text.
    """
    model = LinearModel(np.zeros(1 << bits, dtype=np.float32))
    n = len(targets)
    mean = float(targets.mean()) if n else 0.5
    model.bias = float(np.log((mean * n + 0.5) / ((1 - mean) * n + 0.5)))
    if n < 10 or mean * n < 1 or (1 - mean) * n < 1:
        return model
    rows, ids, values, first = [], [], [], 0
    for groups in groups_of_blocks:
        for g in groups:
            sizes = g.ends - g.starts
            row = np.repeat(np.arange(len(sizes)), sizes)
            taken = np.repeat(g.starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(len(row))
            keys, counts = np.unique((row.astype(np.int64) << bits) | g.ids[taken], return_counts=True)
            rows.append((first + (keys >> bits)).astype(np.int32))
            ids.append((keys & ((1 << bits) - 1)).astype(np.int32))
            values.append((counts / sizes[keys >> bits]).astype(np.float32))
        first += len(groups[0].starts)
    row, col, value = np.concatenate(rows), np.concatenate(ids), np.concatenate(values)
    held_out = np.random.default_rng(3).permutation(n) % 5 == 4
    use = np.where(held_out, 0.0, 1.0 / max(1, (~held_out).sum()))
    w, m, v = np.zeros(1 << bits), np.zeros(1 << bits), np.zeros(1 << bits)
    b, bm, bv = model.bias, 0.0, 0.0
    for t in range(1, steps + 1):
        z = np.bincount(row, w[col] * value, n) + b
        error = (_sigmoid(z) - targets) * use
        g = np.bincount(col, error[row] * value, 1 << bits) + penalty * w
        gb = error.sum()
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        bm, bv = 0.9 * bm + 0.1 * gb, 0.99 * bv + 0.01 * gb * gb
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
        b -= 0.1 * rate * (bm / (1 - 0.9 ** t)) / (np.sqrt(bv / (1 - 0.99 ** t)) + 1e-8)
    z = np.bincount(row, w[col] * value, n) + b
    model.weights, model.bias = w.astype(np.float32), float(b)
    model.slope, model.shift = _platt(z[held_out], targets[held_out])
    return model


def _platt(z: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Slope and shift that best map scores to probabilities, with targets drawn in a little as Platt does."""
    up, down = targets.sum(), (1 - targets).sum()
    y = targets * (up + 1) / (up + 2) + (1 - targets) / (down + 2)
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(slope * z + shift)
        w = np.maximum(p * (1 - p), 1e-9)
        grad = np.array([((p - y) * z).sum() + 1e-3 * (slope - 1), (p - y).sum() + 1e-3 * shift])
        hessian = np.array([[(w * z * z).sum() + 1e-3, (w * z).sum()], [(w * z).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, grad)
        slope, shift = slope - np.clip(step[0], -1, 1), shift - np.clip(step[1], -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(slope, 1e-3)), float(shift)


def train_on_sample(sample: DataFrame, extract: Extractor, **options) -> LinearModel:
    """Fit a model on a bounded sample with columns ``sample_text`` and ``sample_target``, in one task of an executor."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, targets = [], []
        for batch in batches:
            groups += [extract(block) for block in text_blocks(batch.column(0))]
            targets.append(batch.column(1).to_numpy(zero_copy_only=False))
        fitted = fit_linear(groups, np.concatenate(targets or [np.zeros(0)]), **options)
        yield pa.RecordBatch.from_pydict({"weights": [fitted.weights.tobytes()], "bias": [fitted.bias],
                                          "slope": [fitted.slope], "shift": [fitted.shift]})

    rows = (sample.select("sample_text", "sample_target").coalesce(1)
            .mapInArrow(train, "weights binary, bias double, slope double, shift double").collect())
    if not rows:
        return fit_linear([], np.zeros(0), **options)
    return LinearModel(np.frombuffer(rows[0].weights, dtype=np.float32), rows[0].bias, rows[0].slope, rows[0].shift)
