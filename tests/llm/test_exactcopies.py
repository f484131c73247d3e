"""Copies equal a plain grouping of the normalised texts; buckets split until they fit."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from incimart.llm.exactcopies import bucket_directory, copies_index, document_copies, exact_copies
from llm.helpers import ODD_TEXTS, documents, table_texts


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_match_plain_grouping(spark, odd):
    texts = ODD_TEXTS + ["one  two", "one\ttwo", " one two", "é ü x y z ."] + ["hot\ncopy"] * 200 + table_texts(spark, odd)
    groups = {}
    for i, t in enumerate([*texts, texts[-1]]):
        groups.setdefault(_plain(t), []).append(min(i, len(texts) - 1))
    rows = exact_copies(documents(spark, texts, key="taken", part=1, body="taken"), capacity=20).collect()
    assert len(rows) == len(texts) + 1
    kept = {}
    for r in rows:
        same = groups[_plain(texts[r.doc_id])]
        assert (r.keep_id, r.group_size) == (same[0], len(same))
        assert r.text_sha256 == hashlib.sha256(_plain(texts[r.doc_id]).encode()).hexdigest()
        if r.kept:
            assert r.doc_id == r.keep_id and r.text_sha256 not in kept
            kept[r.text_sha256] = r.doc_id
    assert len(kept) == len(groups)


def test_directory_splits_overfull_buckets(spark):
    # Made-up keys: half of them share their first three bits.
    keys = spark.range(4000).select(F.when(F.col("id") < 2000, F.shiftrightunsigned(F.xxhash64("id"), 3)).otherwise(F.xxhash64("id")).alias("key"))
    directory, depth = bucket_directory(keys, 300)
    slots = {r.slot: r.bucket for r in directory.collect()}
    sizes, members = {}, {}
    for r in keys.collect():
        slot = (r.key % 2**64) >> (64 - depth)
        bucket = slots[slot]
        assert (slot + 2**depth) >> (depth + 1 - bucket.bit_length()) == bucket
        sizes[bucket] = sizes.get(bucket, 0) + 1
    assert max(sizes.values()) <= 300 and len({b.bit_length() for b in sizes}) > 1
    for bucket, n in sizes.items():  # no bucket was split without need
        members[bucket // 2] = members.get(bucket // 2, 0) + n
    assert all(n > 300 for parent, n in members.items() if 2 * parent in sizes and 2 * parent + 1 in sizes)


def test_equal_keys_are_told_apart_by_their_bytes(spark):
    texts = spark.createDataFrame([(3, 7, "a"), (1, 7, "b"), (2, 7, "a"), (9, 8, "c")], "doc_id long, key long, body string")
    got = copies_index(texts).orderBy("key", "chain").collect()
    assert [(r.key, r.chain, r.keep_id, r.group_size) for r in got] == [(7, 1, 1, 1), (7, 2, 2, 2), (8, 1, 9, 1)]


def test_null_ids_and_empty_table(spark, odd):
    df = spark.createDataFrame([(None, "x"), (5, "x"), (None, "y"), (None, "y")], "doc_id long, text string")
    got = sorted((r.group_size, r.keep_id, r.kept) for r in exact_copies(df).where("keep_id IS NOT NULL").collect())
    assert got == [(2, 5, False), (2, 5, True)]
    assert exact_copies(df).where("kept").count() == 2
    assert exact_copies(df.limit(0)).count() == 0
    assert document_copies(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
