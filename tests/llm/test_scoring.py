"""Counts equal plain ones; the model beats single words on held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from incimart.llm.scoring import document_scores, score_texts
from llm.helpers import ODD_TEXTS, documents


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_counts_and_base_score(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    fold = lambda i: zlib.crc32(str(i).encode() if i is not None else b"") % 7
    known = Counter(t for i, text in docs if fold(i) != 2 for t in _tokens(text))
    total = sum(known.values())
    want = Counter()
    for i, text in docs:
        own = _tokens(text)
        base = sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in own)
        want[i, fold(i) == 2, len(own), sum(known[t] > 0 for t in own), total, round(base, 4)] += 1
    rows = document_scores(spark, odd).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want


def test_model_beats_single_words_on_held_out_texts(spark, sf001):
    held = document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.98 * held[1] and held[0] > held[1]


def test_odd_rows_and_empty_table(spark):
    df = documents(spark, ODD_TEXTS + ["to be or not to be"] * 5, part=9, block=1)
    rows = score_texts(df, F.col("doc_id") % 3).collect()
    assert len(rows) == len(ODD_TEXTS) + 6 and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_texts(df.limit(0), F.lit(1)).count() == 0


def test_seen_pairs_score_higher(spark):
    train = ["a b", "a c", "a b", "c a", "b"] * 4
    df = documents(spark, train + ["a b", "a a", "a zz", "end"])
    part = F.when(F.col("doc_id") >= len(train), 0).when(F.col("doc_id") % 4 == 0, 2).otherwise(1)
    score = {r.id: r.score for r in score_texts(df, part).collect()}
    assert score[len(train)] > score[len(train) + 1] > score[len(train) + 2]
