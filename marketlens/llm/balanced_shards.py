"""Shards of near-equal size by Karmarkar-Karp differencing, with equal texts kept together.

Documents with equal texts form one group, and groups aren't divided. The
differencing method holds a set of partial partitions, at first one for each
group, and keeps combining the two whose largest and smallest parts differ most,
largest part with smallest, until one is left. Groups are dealt to tasks, each of
which combines its own into one partial partition; the few that remain are
combined in the same way.

A group larger than an even share of all bytes can't lie in one shard of even
size. Only such groups are divided, by document id.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read_table
from marketlens.session import written

SHARDS = 40
ROW_BYTES = 16
GROUPS_PER_TASK = 50_000
MOST_TASKS = 10_000


def combine(partitions: list[list[tuple[int, object]]], shards: int) -> list[tuple[int, object]]:
    """One partition from many. Each is a list of (size, members) in descending order of size, empty parts left out.

    Members are leaves or nested pairs of members.
    """
    spread = lambda parts: parts[0][0] - (parts[-1][0] if len(parts) == shards else 0)
    heap = [(-spread(p), n, p) for n, p in enumerate(partitions)]
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        alone = shards - len(b)  # this many of a's largest parts meet an empty part of b
        merged = a[:alone] + b[:shards - len(a)]
        merged += [(x[0] + y[0], (x[1], y[1])) for x, y in zip(a[alone:], reversed(b[shards - len(a):]))]
        merged.sort(key=lambda part: -part[0])
        count += 1
        heapq.heappush(heap, (-spread(merged), count, merged))
    return heap[0][2] if heap else []


def leaves(members: object) -> list:
    found, open_ = [], [members]
    while open_:
        top = open_.pop()
        if isinstance(top, tuple):
            open_ += top
        else:
            found.append(top)
    return found


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards with near-equal total sizes.

    A document's size is its text's bytes in UTF-8 plus 16; a null text counts as
    empty. ``docs`` needs doc_id and text; other columns are left out. Returns
    doc_id, size, text_crc32, shard (from 0) and slot, the place within the
    shard, from 0 without gaps. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    facts = written(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("text_key")),
                    "document-sizes")
    total = facts.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    share = max(1, (total.bytes or 0) / shards)
    large = (facts.groupBy("text_key").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > share)
             .select("text_key", F.ceil(F.col("bytes") * 16 / share).alias("parts")))  # fewer groups than shards
    parted = (facts.join(F.broadcast(large), "text_key", "left")
              .withColumn("part", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), "parts"))).drop("parts"))
    groups = written(parted.groupBy("text_key", "part").agg(F.sum("size").alias("bytes")), "text-groups")
    tasks = min(MOST_TASKS, math.ceil(groups.count() / GROUPS_PER_TASK)) or 1

    def difference(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bytes", "descending"), ("text_key", "ascending"), ("part", "ascending")])
        local = [0] * len(table)
        for number, (_, members) in enumerate(combine([[(b, i)] for i, b in enumerate(table["bytes"].to_pylist())], shards)):
            for i in leaves(members):
                local[i] = number
        return table.append_column("local", pa.array(local, pa.int32()))

    placed = written(groups.withColumn("task", F.pmod(F.xxhash64("text_key", "part"), F.lit(tasks)).cast("int")).groupBy("task")
                     .applyInArrow(difference, "text_key binary, part long, bytes long, task int, local int"), "placed-groups")
    partial: dict[int, list] = {}
    for r in placed.groupBy("task", "local").agg(F.sum("bytes").alias("bytes")).orderBy("task", F.desc("bytes"), "local").collect():
        partial.setdefault(r.task, []).append((r.bytes, f"{r.task} {r.local}"))
    final = [(*map(int, name.split()), shard) for shard, (_, members) in enumerate(combine(list(partial.values()), shards))
             for name in leaves(members)]
    shard_of = facts.sparkSession.createDataFrame(final, "task int, local int, shard int")  # tasks times shards rows
    group_shards = written(placed.join(F.broadcast(shard_of), ["task", "local"]).select("text_key", "part", "shard"), "group-shards")

    blocks = max(16, math.ceil(total.n / 1_000_000))
    rows = written(parted.join(group_shards, ["text_key", "part"])
                   .select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")), "sharded")
    before = Window.partitionBy("shard").orderBy("block")
    offsets = (rows.groupBy("shard", "block").count()
               .select("shard", "block", (F.sum("count").over(before) - F.col("count")).alias("before")))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return (rows.withColumn("within", within).join(F.broadcast(offsets), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return (balanced_shards(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
