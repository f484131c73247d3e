"""Near-duplicate documents by BagMinHash.

A document is a bag of shingles: runs of five words, each as often as it occurs.
Every shingle has a Poisson process of points in time for each doubling of its
count, and every point falls on one of ``SLOTS`` slots.  A bag takes part up to its
own count: in its last doubling, a point counts only if its level lies below.  The
earliest time in each slot is the signature.  Two bags agree in a slot with the
probability of their weighted Jaccard similarity.

Bags that agree in a whole band of slots are candidates.  They count as linked if the
exact overlap of their bags is at least ``SIMILARITY``.  Linked documents and those
linked through others form a class.

A band's group may be very large, so its pairs are not all built.  First each member is
compared with the group's hub, the one that shares most groups with others, and with one
member of the smaller group that also shares the next band.  This settles most classes.
Then all members of a group that are still in different classes are compared, block by
block.  Only the links found leave the task.

Words are runs of characters other than ASCII white space, A-Z lower-cased.  A text
of one to four words is one shingle.  A text without words is in a class of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from incimart.llm.textbytes import (LOWER, SPACE, blocks, by_blocks, factors, hash_runs, hash_windows, mix, release_memory, runs,
                                    utf8_bytes, window_starts)
from incimart.operators.graph import connected_components
from incimart.session import materialize
from incimart.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 24, 5
SLOTS = BANDS * BAND_SLOTS
# Text bytes in a block of a group's members.
GROUP_BYTES = 1 << 20


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, by row: row, shingle hash and count."""
    data, offsets = utf8_bytes(texts)
    data = LOWER[data]
    words = runs(~SPACE[data], offsets)
    hashes, counts = hash_runs(data, words.starts, words.ends), np.diff(words.first)
    starts = window_starts(words.first, SHINGLE_WORDS)
    found, rows = [hash_windows(hashes, starts, SHINGLE_WORDS)], [words.rows()[starts]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        found.append(hash_windows(hashes, words.first[short], size))
        rows.append(short)
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])])[:len(found)])
    return rows[new], found[new], np.diff(np.append(new, len(found)))


def signatures(rows: np.ndarray, found: np.ndarray, counts: np.ndarray, n_rows: int) -> np.ndarray:
    """Earliest time in every slot, a line for each row; infinite for an empty bag."""
    earliest = np.full(n_rows * SLOTS, np.inf)
    if not len(rows):
        return earliest.reshape(n_rows, SLOTS)
    total = np.bincount(rows, counts, n_rows)
    # One process for levels [0, 1), then for [1, 2), [2, 4), [4, 8) ... below the count.
    parts = [(np.arange(len(rows)), 0, 1)]
    low = 1
    while (higher := np.flatnonzero(counts > low)).size:
        parts.append((higher, low, low))
        low *= 2
    element = np.concatenate([p[0] for p in parts])
    level = np.repeat([p[1] for p in parts], [len(p[0]) for p in parts])
    width = np.repeat([p[2] for p in parts], [len(p[0]) for p in parts])
    seed = mix(found[element] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    row, count = rows[element], counts[element]
    time, step = np.zeros(len(element)), 0
    # Most slots are filled by this time; rows with an empty slot go on for longer.
    until = SLOTS / np.maximum(total, 1) * np.log(SLOTS)
    live = np.arange(len(element))
    waiting = []
    while True:
        while len(live):
            step_seed = mix(seed[live] + np.uint64(1))
            seed[live] = step_seed
            chance = ((step_seed >> np.uint64(11)).astype(np.float64) + 1) / 2.0 ** 53
            time[live] -= np.log(chance) / width[live]
            other = mix(step_seed ^ np.uint64(0xD6E8FEB86659FD93))
            slot = (other & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
            at = level[live] + ((other >> np.uint64(32)) % width[live].astype(np.uint64)).astype(np.int64)
            counted = at < count[live]
            # A point past the end is still a valid one, so it may count already.
            np.minimum.at(earliest, (row[live] * SLOTS + slot.astype(np.int64))[counted], time[live][counted])
            late = time[live] > until[row[live]]
            waiting.append(live[late])
            live = live[~late]
        # A slot is final once every process has passed its time.
        worst = earliest.reshape(n_rows, SLOTS).max(1)
        open_rows = (total > 0) & (worst > until)
        if not open_rows.any():
            return earliest.reshape(n_rows, SLOTS)
        until = np.where(open_rows, np.where(np.isinf(worst), until * 1.5, worst), until)
        paused = np.concatenate(waiting)
        again = open_rows[row[paused]] & (time[paused] <= until[row[paused]])
        live, waiting = paused[again], [paused[~again]]


_SIGNED = StructType().add("bag", LongType()).add("bands", ArrayType(LongType()))


def _sign_block(texts: pa.Array) -> pa.Array:
    rows, found, counts = shingles(texts)
    n = len(texts)
    lines = signatures(rows, found, counts, n).view(np.uint64)
    starts = np.arange(0, n * SLOTS, BAND_SLOTS)
    bands = hash_windows(lines.reshape(-1), starts, BAND_SLOTS) + np.tile(factors(BANDS, seed=2), n)
    bag = np.zeros(n, np.uint64)
    np.add.at(bag, rows, mix(found) * counts.astype(np.uint64))
    empty = np.bincount(rows, minlength=n) == 0
    bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(mix(bands).view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(mix(bag).view(np.int64), mask=empty), bands], names=["bag", "bands"])


@F.arrow_udf(_SIGNED)
def _sign(texts: pa.Array) -> pa.Array:
    return by_blocks(texts, _sign_block)


@F.arrow_udf(DoubleType())
def bag_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column function: weighted Jaccard similarity of two texts' shingles."""
    out = np.zeros(len(a))
    for start, end in blocks(a):
        bags = []
        for side in (a, b):
            for s, e in blocks(side.slice(start, end - start)):
                rows, found, counts = shingles(side.slice(start + s, e - s))
                bags.append((rows + start + s, found, counts))
        rows, found, counts = (np.concatenate(x) for x in zip(*bags))
        order = np.lexsort((found, rows))
        rows, found, counts = rows[order], found[order], counts[order]
        both = np.flatnonzero((rows[1:] == rows[:-1]) & (found[1:] == found[:-1]))
        common = np.bincount(rows[both], np.minimum(counts[both], counts[both + 1]), len(a))
        total = np.bincount(rows, counts, len(a))
        out[start:end] = (common / np.maximum(total - common, 1))[start:end]
    release_memory()
    return pa.array(out)


def _band_members(bags: DataFrame) -> DataFrame:
    """``bag, size, key, next`` and the group's size ``n`` for every band that a bag shares with others."""
    keys = bags.select("bag", "size", F.posexplode("bands").alias("band", "key"),
                       F.concat(F.slice("bands", 2, BANDS - 1), F.slice("bands", 1, 1)).alias("next"))
    keys = keys.select("bag", "size", "key", F.element_at("next", F.col("band") + 1).alias("next"))
    return keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of bags worth comparing first: a few for each bag."""
    weight = members.groupBy("bag").agg(F.sum("n").alias("weight"))
    hubs = members.join(weight, "bag").groupBy("key").agg(F.max(F.struct("weight", "bag"))["bag"].alias("hub"))
    closer = members.groupBy("key", "next").agg(F.min("bag").alias("hub"))
    pairs = (members.join(hubs, "key").select("bag", "hub")
             .unionByName(members.join(closer, ["key", "next"]).select("bag", "hub")))
    return pairs.where("bag != hub").select(F.least("bag", "hub").alias("a"), F.greatest("bag", "hub").alias("b")).distinct()


def _cell_links(cell: pa.Table) -> pa.Table:
    """Similar pairs (a, b) that join different classes, among rows of ``bag, class, text``."""
    cell = cell.combine_chunks()
    bag, of, texts = np.asarray(cell["bag"]), np.asarray(cell["class"]), cell["text"].combine_chunks()
    names, sizes = np.unique(of, return_counts=True)
    largest = of == names[sizes.argmax()]
    # Members of the largest class come last; they need no comparison with each other.
    order = np.argsort(largest, kind="stable")
    bag, of, texts = bag[order], of[order], texts.take(pa.array(order))
    parts = [(start, shingles(texts.slice(start, end - start))) for start, end in blocks(texts)]
    rows = np.concatenate([start + part[0] for start, part in parts])
    counts = np.concatenate([part[2] for _, part in parts]).astype(np.int32)
    names, codes = np.unique(np.concatenate([part[1] for _, part in parts]), return_inverse=True)
    first = np.searchsorted(rows, np.arange(len(of) + 1))
    total = np.add.reduceat(counts, first[:-1])
    own, found = np.zeros(len(names), np.int32), []
    for i in range(min(len(of) - largest.sum(), len(of) - 1)):
        mine, later = slice(first[i], first[i + 1]), slice(first[i + 1], None)
        if (of[i + 1:] == of[i]).all():
            continue
        own[codes[mine]] = counts[mine]
        common = np.add.reduceat(np.minimum(own[codes[later]], counts[later]), first[i + 1:-1] - first[i + 1])
        own[codes[mine]] = 0
        near = common >= SIMILARITY * (total[i] + total[i + 1:] - common)
        near = i + 1 + np.flatnonzero(near & (of[i + 1:] != of[i]))
        joined, one = np.unique(of[near], return_index=True)
        found += [(bag[i], b) for b in bag[near[one]]]
        of[np.isin(of, joined)] = of[i]
    links = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _texts_of(bags: DataFrame, texts: DataFrame) -> DataFrame:
    """One text for each of the given bags; ``texts`` holds ``bag, row, text`` of all rows."""
    one = texts.groupBy("bag").agg(F.min("row").alias("row")).join(bags.select("bag").distinct(), "bag")
    # Stored first, so that Spark knows its size and can spare the texts a shuffle if it is small.
    one = materialize(one.select("row"), "nearcopies/chosen")
    return materialize(texts.join(one, "row").select("bag", "text"), "nearcopies/texts")


def _hub_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between members of a group and its hubs."""
    pairs = materialize(_hub_pairs(members), "nearcopies/pairs")
    texts = _texts_of(pairs.select(F.col("a").alias("bag")).union(pairs.select("b")), texts)
    return (pairs.join(texts.select(F.col("bag").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("bag").alias("b"), F.col("text").alias("text_b")), "b")
            .where(bag_similarity.asNondeterministic()("text_a", "text_b") >= SIMILARITY).select("a", "b"))


def _other_links(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between members of a group that are in different classes.

    A group is cut into blocks: those of its largest class, and those of all others.
    Each of the others meets every block, so a group with few others stays cheap."""
    placed = (members.select("bag", "size", "key").join(classes.withColumnRenamed("node", "bag"), "bag", "left")
              .select("key", "bag", "size", F.coalesce("component", "bag").alias("class")))
    sizes = placed.groupBy("key", "class").agg(F.sum("size").alias("size"))
    mixed = (sizes.groupBy("key").agg(F.sum("size").alias("size"), F.max(F.struct("size", "class")).alias("main")).where("size > main.size")
             .select("key", F.col("main.class").alias("main"), F.ceil((F.col("size") - F.col("main.size")) / GROUP_BYTES).alias("others"),
                     F.ceil(F.col("main.size") / GROUP_BYTES).alias("mains")))
    placed = materialize(placed.join(mixed, "key"), "nearcopies/mixed")
    is_main, spread = F.col("class") == F.col("main"), F.xxhash64("bag")
    # One cell after the other reaches a task, so its memory is that of two blocks.
    return (placed.withColumn("block", F.when(is_main, F.col("others") + F.pmod(spread, "mains")).otherwise(F.pmod(spread, "others")))
            .withColumn("meets", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains")))))
            .where("block != meets").join(_texts_of(placed, texts), "bag")
            .select("key", F.least("block", "meets").alias("low"), F.greatest("block", "meets").alias("high"), "bag", "class", "text")
            .groupBy("key", "low", "high").applyInArrow(_cell_links, "a long, b long"))


def with_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", out: str = "copies") -> DataFrame:
    """Add the struct column ``out``: ``class_id``, the smallest document id of the
    row's class, and ``first``, true for exactly one row of each class (one with the
    smallest id; ids that are null come last).  A column already called ``out`` is replaced."""
    rows = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"),
                                   _sign.asNondeterministic()(F.col(text)).alias("signed"))
                       .select("doc", "row", "signed.*"), "nearcopies/rows")
    bags = rows.where("bag IS NOT NULL").groupBy("bag").agg(F.min("bands").alias("bands"), F.max(F.octet_length(F.col("doc")[text])).alias("size"))
    texts = rows.select("bag", "row", F.col("doc")[text].alias("text"))
    members = materialize(_band_members(bags), "nearcopies/members")
    classes = connected_components(_hub_links(members, texts))
    others = _other_links(members, classes, texts)
    classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(others))
    # A row without words has no bag; its own number keeps it apart.
    placed = (rows.withColumn("id", F.col("doc")[doc_id]).join(classes.withColumnRenamed("node", "bag"), "bag", "left")
              .withColumn("class", F.struct(F.coalesce("component", "bag").alias("bag"), F.when(F.col("bag").isNull(), F.col("row")).alias("row"))))
    firsts = (placed.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"))
              .select(F.to_json("class").alias("class"), "first"))
    return (placed.withColumn("class", F.to_json("class")).join(firsts, "class")
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != out],
                    F.struct(F.col("first.id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("first")).alias(out)))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return with_near_copies(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "copies.class_id", "copies.first")
