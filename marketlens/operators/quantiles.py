"""Exact quantiles without holding a group in one task.

Spark's exact ``percentile`` merges a map of every distinct value of a group in
one task, which does not hold when a group (or the whole table, for a global
median) has billions of distinct values. ``exact_quantiles`` returns the same
numbers in one way at every size:

1. Ties are collapsed to (group, value, count) by a combining aggregate, so a
   hot value is one row.
2. These rows are range-partitioned by group and value, so a large group spans
   many partitions and a partition holds a bounded stretch of values in order.
3. Counts per group and partition, summed in order, say how many values lie
   before each partition. Within a partition, a running count then finds the
   values at the wanted ranks.

The result interpolates linearly between the two closest ranks, as
``percentile`` does: position ``p * (n - 1)``, 0-based. NULL and NaN values are
ignored, infinities count as the lowest and highest values; a group with no
values has no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and ``q``, the exact quantiles at ``probs`` in order."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # Written once, so that each row keeps its partition number for the steps below.
    parts = (vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).repartitionByRange(*keys, "_v")
             .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    group = Window.partitionBy(*keys)
    sums = (parts.groupBy(*keys, "_part").agg(F.sum("_c").alias("_s"))
            .withColumn("n", F.sum("_s").over(group))
            .withColumn("_before", F.sum("_s").over(group.orderBy("_part")) - F.col("_s")).drop("_s"))

    pos = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[f(p).cast("long") for p in pos for f in (F.floor, F.ceil)]))
    stretch = Window.partitionBy(*keys, "_part").orderBy("_v")
    ranked = _join_on(parts.withColumn("_upto", F.sum("_c").over(stretch)), sums, [*keys, "_part"])
    last = F.col("_before") + F.col("_upto")
    hits = F.filter(ranks, lambda r: (last - F.col("_c") <= r) & (r < last))
    found = ranked.select(*keys, "n", F.col("_v").alias("_val"), F.explode(hits).alias("_r"))
    # At most 2 * len(probs) ranks per group, so the map per group is small.
    values = found.groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("_r", "_val"))).alias("_m"))
    qs = []
    for p in pos:
        lo, hi = F.floor(p).cast("long"), F.ceil(p).cast("long")
        v0, v1 = F.element_at("_m", lo), F.element_at("_m", hi)
        qs.append(F.when((lo == hi) | (v0 == v1), v0).otherwise((hi - p) * v0 + (p - lo) * v1))
    return values.select(*keys, "n", F.array(*qs).alias("q"))


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL, as a null group is a group."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    return (left.join(renamed, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
            .drop(*[f"_rk_{k}" for k in keys]))
