"""Embedding vectors as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down, so that sums and products of them are exact.
SCALE = 256


def usable(vector: Column) -> Column:
    """Whether a vector is present, not empty, and has no null or non-finite component."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def integer_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of whole numbers, held as doubles, for each vector. All vectors need the same length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(lengths) > 1:
        raise ValueError(f"vectors of {lengths[0]} and of {lengths[-1]} components can't be compared")
    parts = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(parts * SCALE).reshape(len(vectors), -1) + 0.0
