"""Reading large CSV files whose quoted values hold line breaks, with many tasks.

A task that starts in the middle of such a file can't tell whether a line break ends a
record or lies inside a quoted value.  The number of quotes before it tells: it is odd
inside a value.  So one pass counts the quotes of each split of a file, their running sum
gives the state at each split's start, and a second pass cuts every split into records.  A
record that crosses splits is put together from its pieces.

A quote inside a value must be doubled and the value quoted, as CSV writers do; a file
with an odd number of quotes fails the read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECE = "file long, start long, place int, text string"


def _cutter(open_splits: set[tuple[int, int]], header: list[str], pieces: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the lines of each split into records, the header left out.

    Gives whole records, or with ``pieces`` those that cross a split's bounds: place 0 is
    the rest of an earlier split's record, place 1 begins one."""
    names = ("file", "start", "place", "text")

    def rows(file: int, start: int, place: int, texts: pa.Array) -> pa.RecordBatch:
        n = len(texts)
        return pa.record_batch([pa.array(np.full(n, file)), pa.array(np.full(n, start)), pa.array(np.full(n, place, np.int32)), texts], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, is_rest, at_header, held = None, 0, False, False, []
        for batch in batches:
            keys = np.stack([np.asarray(batch["file"]), np.asarray(batch["start"])], 1)
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a == b:
                    continue
                if split != (here := tuple(keys[a].tolist())):
                    if held and pieces:
                        yield rows(*split, 0 if is_rest else 1, pa.array(["\n".join(held)]))
                    split, held, at_header = here, [], here[1] == 0
                    inside = int(here in open_splits)
                    is_rest = bool(inside)
                lines = batch["line"].slice(a, b - a)
                after = (inside + np.cumsum(np.asarray(pc.count_substring(lines, '"')))) % 2
                before = np.concatenate([[inside], after[:-1]])
                begins = np.union1d([0], np.flatnonzero(before == 0)).astype(np.int32)
                found = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(begins, b - a).astype(np.int32)), lines), "\n")
                first, last, inside = 0, len(found), int(after[-1])
                if before[0]:
                    held.append(found[0].as_py())
                    first = 1
                    if last > 1 or not inside:
                        whole = pa.array(["\n".join(held)])
                        if is_rest == pieces:
                            yield rows(*split, 0, whole)
                        held, is_rest = [], False
                if inside and last > first:
                    last -= 1
                    held = [found[last].as_py()]
                if at_header and last > first:
                    import csv
                    if next(csv.reader([found[first].as_py().lstrip("﻿").rstrip("\r")]), []) != header:
                        raise ValueError(f"CSV header does not conform to that of the other files: {header}")
                    first, at_header = first + 1, False
                if not pieces and last > first:
                    yield rows(*split, 0, found.slice(first, last - first))
        if held and pieces:
            yield rows(*split, 0 if is_rest else 1, pa.array(["\n".join(held)]))

    return cut


def read_csv_records(spark: SparkSession, path: str | Sequence[str], header: list[str]) -> DataFrame:
    """The records of UTF-8 CSV files as text, column ``text``, without their headers,
    which must equal ``header``."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line")))
    quotes = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"'), F.lit("")))
    splits = lines.groupBy("file", "start").agg(F.sum(quotes).alias("n"))
    # One row for each split, of which Spark's driver keeps a list as well.
    so_far: dict[int, int] = {}
    open_splits = set()
    for r in splits.orderBy("file", "start").collect():
        if so_far.get(r.file, 0) % 2:
            open_splits.add((r.file, r.start))
        so_far[r.file] = so_far.get(r.file, 0) + r.n
    if any(n % 2 for n in so_far.values()):
        raise ValueError("a CSV file has an odd number of quotes")
    records = lines.mapInArrow(_cutter(open_splits, header, False), _PIECE).select("text")
    if open_splits:
        in_order = Window.partitionBy("file").orderBy("start", "place")
        parts = (lines.mapInArrow(_cutter(open_splits, header, True), _PIECE)
                 .withColumn("record", F.sum("place").over(in_order)))
        joined = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "place", "text"))).alias("parts"))
        records = records.union(joined.select(F.array_join("parts.text", "\n")))
    return records.select(F.rtrim("text", F.lit("\r")).alias("text")).where("text != ''")
