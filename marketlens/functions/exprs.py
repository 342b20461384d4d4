"""Column expressions that fix the library's null, division and bucketing rules.

* Division never raises: a zero or null divisor gives NULL (``safe_div``).
* A predicate on a missing value is false (``is_true``).
* Sums of empty or all-null groups are 0 where a measure says so (``sum0``).
* Buckets are ``when`` chains, so right- or left-closed edges are explicit.
* Correlation of a constant column is NULL instead of an error (``safe_corr``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = math.inf


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den in double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def is_true(pred: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(pred, F.lit(False))


def rate(flag: str | Column) -> Column:
    """Share of rows where a boolean is true (NULL flags count as false)."""
    return F.avg(is_true(col(flag)).cast("int"))


def count_true(flag: str | Column) -> Column:
    return F.count_if(is_true(col(flag)))


def sum0(c: str | Column) -> Column:
    """Sum that is 0 for an empty or all-null group."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def sum0_double(c: str | Column) -> Column:
    return F.coalesce(F.sum(col(c)).cast("double"), F.lit(0.0))


def nan_to_null(c: str | Column) -> Column:
    """NaN as NULL, so that comparisons on missing values stay false."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    NULL when either side is constant there or fewer than two rows remain,
    instead of raising on a constant column.
    """
    x, y = col(x).cast("double"), col(y).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    # Minimum and maximum tell a constant side exactly; a deviation merged from parts can be a little over 0.
    varied = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varied, F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)))


def bucket(value: str | Column, edges: Sequence[float], labels: Sequence[str],
           right: bool = True, include_lowest: bool = False) -> tuple[Column, Column]:
    """Label and 1-based ordinal of the bucket holding ``value``.

    ``right=True`` gives (lo, hi] intervals, ``right=False`` gives [lo, hi).
    ``include_lowest`` also closes the first interval at its low edge. A value
    outside every interval, or NULL, gets NULL label and ordinal.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    v = col(value)
    label, ordinal = None, None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        if right:
            low_ok = (v >= lo) if (include_lowest and i == 0) else (v > lo)
            cond = low_ok if hi == INF else (low_ok & (v <= hi))
        else:
            high_ok = (v < hi) if hi != INF else F.lit(True)
            low_ok = v >= lo if lo != -INF else F.lit(True)
            cond = low_ok & high_ok
        if label is None:
            label = F.when(cond, F.lit(labels[i]))
            ordinal = F.when(cond, F.lit(i + 1))
        else:
            label = label.when(cond, F.lit(labels[i]))
            ordinal = ordinal.when(cond, F.lit(i + 1))
    return label, ordinal


def grid(start_hundredths: int, stop_hundredths: int, step_hundredths: int) -> list[float]:
    """Thresholds as integer hundredths divided by 100, so 0.85 is exactly 0.85."""
    return [h / 100 for h in range(start_hundredths, stop_hundredths + 1, step_hundredths)]


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from start to end as a double (negative when end precedes start)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return micros.cast("double") / 3.6e9


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two float arrays, accumulated in double."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def norm(a: str | Column) -> Column:
    """Euclidean norm of a float array, in double."""
    return F.sqrt(F.aggregate(col(a), F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def cosine(a: str | Column, b: str | Column, norm_a: str | Column | None = None,
           norm_b: str | Column | None = None) -> Column:
    """Cosine of two vectors; 0 when either has zero length; never clipped; 12 decimals."""
    na = norm(a) if norm_a is None else col(norm_a)
    nb = norm(b) if norm_b is None else col(norm_b)
    return F.round(F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb)).otherwise(F.lit(0.0)), 12)
