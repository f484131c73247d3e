"""Shards are balanced, groups stay whole and slots have no gaps."""

from __future__ import annotations

import random
import zlib

from incimart.llm.shards import SHARDS, assign_shards, difference, document_shards
from llm.helpers import ODD_TEXTS, documents


def test_differencing_beats_largest_first():
    rng = random.Random(5)
    sizes = [int(rng.paretovariate(1.2) * 100) for _ in range(400)]
    went = difference([[s, 0, 0, 0] for s in sizes])
    sums = [0] * 4
    for s, w in zip(sizes, went):
        assert sorted(w) == [0, 1, 2, 3]
        sums[w[0]] += s
    greedy = [0] * 4
    for s in sorted(sizes, reverse=True):
        greedy[greedy.index(min(greedy))] += s
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= max(greedy) - min(greedy)


def test_combined_partitions_keep_their_parts_apart():
    went = difference([[5, 9, 1], [4, 4, 4], [0, 0, 7]])
    assert all(sorted(w) == [0, 1, 2] for w in went)
    assert difference([]) == [] and difference([[3, 1]]) == [[0, 1]]


def _check(rows, n_docs):
    assert len(rows) == n_docs
    by_text, slots, sums = {}, {}, [0] * SHARDS
    for r in rows:
        by_text.setdefault((r.text_crc32, r["size"]), set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
        sums[r.shard] += r["size"]
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sums


def test_query_balances_bytes(spark, odd):
    sums = _check(document_shards(spark, odd).collect(), spark.read.parquet(f"{odd}/documents.parquet").count())
    assert max(sums) - min(sums) < 0.002 * sum(sums)


def test_odd_rows_and_empty_table(spark):
    df = documents(spark, ODD_TEXTS, shard="taken", size=1)
    rows = assign_shards(df).collect()
    _check(rows, len(ODD_TEXTS) + 1)
    want = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == want
    assert assign_shards(df.limit(0)).count() == 0
