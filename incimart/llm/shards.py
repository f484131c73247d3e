"""Dealing documents out to shards of nearly equal bytes.

Documents with equal text form a group that stays in one shard.  Groups are
dealt by Karmarkar-Karp differencing.  A partial partition holds a sum for
every shard; at first each group is one, with all its bytes in one place.  The
two partitions whose sums differ most are combined again and again, the largest
part of one with the smallest of the other, until one is left.

With n groups, the groups are dealt in about sqrt(n) blocks at the same time, and
the blocks' partitions are combined in the same way.  So no task, and not the
driver either, ever holds more than about sqrt(n) partitions.

A null text counts as empty; so both belong to one group.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incimart.session import materialize
from incimart.sources.tables import read_table

SHARDS = 16
# Rows that one task numbers inside its shard.
ROWS_PER_CELL = 100_000


def difference(partitions: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions, each a list of k sums.  Returns for each of
    them which final part every one of its parts went to; the final parts are
    numbered by falling sum."""
    # A combined partition remembers its two sources and where their parts went.
    heap = []
    sources: list[tuple | None] = []
    for sums in partitions:
        order = sorted(range(len(sums)), key=lambda p: -sums[p])
        ranked = [sums[p] for p in order]
        heap.append((ranked[-1] - ranked[0], len(sources), ranked))
        sources.append((order,))
    leaves = len(sources)
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, first = heapq.heappop(heap)
        _, b, second = heapq.heappop(heap)
        sums = [x + y for x, y in zip(first, reversed(second))]
        order = sorted(range(len(sums)), key=lambda p: -sums[p])
        ranked = [sums[p] for p in order]
        heapq.heappush(heap, (ranked[-1] - ranked[0], len(sources), ranked))
        sources.append((a, b, order))
    final: list[list[int] | None] = [None] * len(sources)
    if heap:
        final[-1] = list(range(len(heap[0][2])))
    for node in range(len(sources) - 1, leaves - 1, -1):
        a, b, order = sources[node]
        went = [0] * len(order)
        for place, part in enumerate(order):
            went[part] = final[node][place]
        final[a], final[b] = went, went[::-1]
        final[node] = None
    out = []
    for (order,), places in zip(sources[:leaves], final):
        went = [0] * len(order)
        for place, part in enumerate(order):
            went[part] = places[place]
        out.append(went)
    return out


def assign_shards(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length of the text plus 1.  Slots number the rows of
    a shard from 0 without gaps."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("bigint").alias("size"),
                                   F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("text_hash")), "shards/rows")
    same_text = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*same_text).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes"))
    groups = materialize(groups, "shards/groups")
    n_blocks = max(1, math.isqrt(groups.count()))

    def deal(block: pd.DataFrame) -> pd.DataFrame:
        # The hashes put groups of equal size in the same order on every run.
        block = block.sort_values(["bytes", "text_hash", "text_crc32"], ascending=False, ignore_index=True)
        went = difference([[b] + [0] * (shards - 1) for b in block["bytes"].tolist()])
        return block.assign(part=[w[0] for w in went])

    dealt = (groups.withColumn("block", F.pmod(F.xxhash64("text_hash", "text_crc32"), F.lit(n_blocks)))
             .groupBy("block").applyInPandas(deal, "text_hash long, text_crc32 long, size long, bytes long, block long, part int"))
    dealt = materialize(dealt, "shards/dealt")

    sums: dict[int, list[int]] = {}
    for r in dealt.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")).orderBy("block").collect():  # sqrt(n) blocks
        sums.setdefault(r.block, [0] * shards)[r.part] = r.bytes
    went = difference(list(sums.values()))
    places = docs.sparkSession.createDataFrame([(b, p, s) for b, w in zip(sums, went) for p, s in enumerate(w)],
                                               "block long, part int, shard int")
    placed = rows.join(dealt.join(places, ["block", "part"]).select(*same_text, "shard"), same_text)
    return _number(materialize(placed.select("doc_id", "size", "text_crc32", "shard"), "shards/placed"))


def _number(placed: DataFrame) -> DataFrame:
    """Add ``slot``: rows are numbered inside small cells of a shard, starting
    from the number of rows in the cells before."""
    cells = placed.count() // ROWS_PER_CELL + 1
    # Rows that share an id differ in their other values or are interchangeable.
    celled = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (celled.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return (celled.withColumn("inside", F.row_number().over(inside))
            .join(starts, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of nearly equal bytes and a slot for every document."""
    return (assign_shards(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
