"""How filters that run one after another take work from each other.

A document that several filters would reject counts only for the first of them, so each
filter's yield depends on the order.  The audit gives the yields for every order.

A document's failed filters form a bitmask, and only the number of documents for each mask
matters.  The orders of n filters have lexicographic ranks from 0 to n! - 1.  All orders
with the same first filters follow each other there.  So the orders in which a mask is
removed at a given step are a few intervals of ranks.  Its count is added where an interval
starts and subtracted where it ends, and a running sum over the ranks gives the totals.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from incimart.session import materialize
from incimart.sources.tables import read_table

MEASURES = ("n", "good", "toxic")
TOTALS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
# Parts handled at once inside a task.
PARTS = 200

# Filters of a document's text, in the order of their bits: the condition under which it fails.
TEXT_FILTERS = {
    "A": lambda m: m["n_words"] < 200,
    "B": lambda m: 100 * m["n_distinct"] < 50 * m["n_words"],
    "C": lambda m: 100 * m["n_capitals"] > 2 * m["n_chars"],
    "D": lambda m: m["has_symbol"],
}
COPY_FILTER = "E"
_SPACES = "\t\n\x0b\x0c\r "


def removal_intervals(n_filters: int) -> np.ndarray:
    """Rows (mask, step, first rank, end rank): the orders that remove a mask at a step from 0."""
    found = []
    for step in range(n_filters):
        width = factorial(n_filters - step - 1)
        for place, (*before, last) in enumerate(permutations(range(n_filters), step + 1)):
            passed = sum(1 << f for f in before)
            for mask in range(1 << n_filters):
                if mask >> last & 1 and not mask & passed:
                    found.append((mask, step, place * width, (place + 1) * width))
    return np.array(found, np.int64).reshape(-1, 4)


def order_totals(part: np.ndarray, mask: np.ndarray, values: np.ndarray, n_parts: int, n_filters: int) -> np.ndarray:
    """``TOTALS`` by part, rank of the order and step.  Row i says that ``part[i]`` has
    ``values[i]`` (a number for each of ``MEASURES``) documents with failure mask ``mask[i]``."""
    orders = np.array(list(permutations(range(n_filters))))
    changes = np.zeros((n_parts, len(orders) + 1, n_filters, len(MEASURES)), np.int64)
    intervals = removal_intervals(n_filters)
    for m in np.unique(mask):
        rows, (_, step, first, end) = np.flatnonzero(mask == m), intervals[intervals[:, 0] == m].T
        np.add.at(changes, (part[rows, None], first, step), values[rows, None])
        np.subtract.at(changes, (part[rows, None], end, step), values[rows, None])
    removed = changes.cumsum(1)[:, :-1]

    fails, only = np.zeros((2, n_parts, n_filters), np.int64)
    for f in range(n_filters):
        np.add.at(fails[:, f], part, np.where(mask >> f & 1, values[:, 0], 0))
        np.add.at(only[:, f], part, np.where(mask == 1 << f, values[:, 0], 0))
    all_orders = np.stack([removed[:, orders == f, 0].sum(1) for f in range(n_filters)], 1)
    total = np.bincount(part, values[:, 0], n_parts).astype(np.int64)
    here = removed[..., 0]
    return np.stack([total[:, None, None] - here.cumsum(2), here, fails[:, orders] - here, only[:, orders],
                     removed[..., 1], removed[..., 2], all_orders[:, orders]], -1)


def interaction_audit(masks: DataFrame, filters: str, part: str = "part") -> DataFrame:
    """Per part, order and step: ``part, filter_order, step`` and ``TOTALS``.

    ``masks`` holds ``part, mask`` and ``MEASURES``, one row for each part and failure mask; bit i
    is the i-th letter of ``filters``."""
    orders = np.array(["".join(p) for p in permutations(filters)], object)
    kind = StructType().add("filter_order", StringType()).add("step", IntegerType())
    for name in TOTALS:
        kind.add(name, LongType())

    @F.arrow_udf(ArrayType(kind))
    def audit(lists: pa.Array) -> pa.Array:
        out = []
        for a in range(0, max(1, len(lists)), PARTS):
            some = lists.slice(a, PARTS)
            mask, *values = (np.asarray(x) for x in some.flatten().flatten())
            of = np.repeat(np.arange(len(some)), np.asarray(some.value_lengths()))
            totals = order_totals(of, mask, np.stack(values, 1), len(some), len(filters)).reshape(-1, len(TOTALS))
            lines = len(orders) * len(filters)
            columns = [pa.array(np.tile(np.repeat(orders, len(filters)), len(some)), pa.string()),
                       pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(some) * len(orders))), *map(pa.array, totals.T.copy())]
            out.append(pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * lines),
                                                pa.StructArray.from_arrays(columns, names=kind.names)))
        return pa.concat_arrays(out)

    lists = masks.groupBy(F.col(part).alias("part")).agg(F.collect_list(F.struct("mask", *MEASURES)).alias("masks"))
    return lists.select(F.col("part").alias(part), F.inline(audit.asNondeterministic()("masks")))


def text_failures(text: Column) -> Column:
    """A struct of the measurements that ``TEXT_FILTERS`` read.  Words are runs of characters
    other than ASCII white space."""
    body = F.coalesce(text, F.lit(""))
    words = F.split(F.btrim(body, F.lit(_SPACES)), r"[\x20\x09-\x0D]+")
    return F.struct(words.alias("words"), F.char_length(body).alias("n_chars"),
                    F.char_length(F.regexp_replace(body, "[^A-Z]+", "")).alias("n_capitals"), body.rlike("[#$%&*|]").alias("has_symbol"))


def failure_masks(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Documents by ``part`` and failure ``mask``: their number ``n`` and how many of them
    ``labels`` calls ``good`` and ``toxic``.

    A null text counts as empty and a null part as an empty string.  A copy fails if a smaller
    id has the same text; rows without an id never do."""
    ways = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(text), F.lit(""))
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.unhex(F.sha2(body, 256)).alias("same"),
                        text_failures(F.col(text)).alias("m"))
            .select("doc_id", "part", "same", "m.n_chars", "m.n_capitals", "m.has_symbol", F.size(F.array_distinct("m.words")).alias("n_distinct"),
                    F.when(F.col("m.words")[0] == "", 0).otherwise(F.size("m.words")).alias("n_words")))
    m = {c: F.col(c) for c in rows.columns}
    mask = sum((F.when(fails(m), 1 << bit).otherwise(0) for bit, fails in enumerate(TEXT_FILTERS.values())), F.lit(0))
    # One text may fill much of the table, so its rows are dealt to many groups.
    rows = materialize(rows.select("doc_id", "part", "same", mask.alias("mask"), F.pmod(F.xxhash64("doc_id"), F.lit(ways)).alias("way")), "interactions/rows")
    same = Window.partitionBy("same")
    copied = (rows.groupBy("same", "way").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("same", "way", F.min("first").over(same).alias("first"), F.sum("n").over(same).alias("n")).where("n > 1").drop("n"))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    is_copy = F.when(F.col("doc_id") > F.col("first"), 1 << len(TEXT_FILTERS)).otherwise(0)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return (rows.join(copied, ["same", "way"], "left").join(judged, "doc_id", "left")
            .groupBy("part", (F.col("mask") + is_copy).alias("mask")).agg(F.count(F.lit(1)).alias("n"), count("good"), count("toxic")))


def document_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from each source of documents, in every order."""
    masks = failure_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return interaction_audit(masks, "".join(TEXT_FILTERS) + COPY_FILTER)
