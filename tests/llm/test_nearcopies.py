"""Signatures estimate the weighted similarity; classes equal those of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from incimart.llm import nearcopies
from incimart.llm.nearcopies import bag_similarity, document_classes, shingles, signatures, with_near_copies
from llm.helpers import ODD_TEXTS, documents


def _bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4) if words else 0))


def _similarity(a, b):
    a, b = _bag(a), _bag(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def _classes(texts):
    """Smallest member of each text's class, from all pairs."""
    parent = list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if _similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: find(i) for i in range(len(texts))}


def _texts(rng, copies):
    words = [f"w{rng.randrange(400)}" for _ in range(200)]
    out = [" ".join(words)]
    for _ in range(copies):
        own = list(words)
        for _ in range(rng.randrange(0, 9)):
            own[rng.randrange(len(own))] = f"v{rng.randrange(10 ** 6)}"
        out.append(" ".join(own))
    return out


def test_slots_agree_as_often_as_the_bags_overlap():
    rng = random.Random(3)
    errors = []
    for repeats in (1, 3, 7):
        base = " ".join(f"a{rng.randrange(50)}" for _ in range(60))
        for _ in range(12):
            a = " ".join([base] * repeats)
            b = " ".join([base] * rng.randrange(1, 8) + [f"b{rng.randrange(99)}" for _ in range(rng.randrange(60))])
            lines = signatures(*shingles(pa.array([a, b])), 2)
            assert np.isfinite(lines).all()
            errors.append((lines[0] == lines[1]).mean() - _similarity(a, b))
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.2


def test_exact_similarity(spark):
    rng = random.Random(4)
    pairs = [(a, b) for a in _texts(rng, 4) for b in _texts(rng, 1) + [a, None, a + " " + a, "x y"]]
    df = spark.createDataFrame(pairs, "a string, b string").withColumn("s", bag_similarity("a", "b"))
    for r in df.collect():
        assert abs(r.s - _similarity(r.a, r.b)) < 1e-9


def test_classes_match_all_pairs(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS + [t for n in (0, 1, 2, 30) for t in _texts(rng, n)] + ["Same text here", "same  TEXT here"]
    df = documents(spark, texts, copies="taken", row=1, bag=2)
    rows = with_near_copies(df).select("doc_id", "copies.*").collect()
    assert len(rows) == len(texts) + 1
    classes = _classes(texts)
    assert {r.doc_id: r.class_id for r in rows} == classes
    assert Counter(r.class_id for r in rows if r.first) == Counter(set(classes.values()))


def test_links_far_from_every_hub_count(spark, monkeypatch):
    """Texts around the least similarity, some of whose links join no hub; small blocks meet each other."""
    monkeypatch.setattr(nearcopies, "GROUP_BYTES", 3000)
    rng = random.Random(11)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for _ in range(150):
        own = list(base)
        for k in rng.sample(range(40), 5):
            own[k * 5] = f"v{rng.randrange(3)}"
        texts.append(" ".join(own))
    rows = with_near_copies(documents(spark, texts)).select("doc_id", "copies.class_id").collect()
    assert {r.doc_id: r.class_id for r in rows if r.doc_id < len(texts)} == _classes(texts)


def test_query_and_empty_table(spark, odd):
    assert document_classes(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert with_near_copies(documents(spark, ["x"]).limit(0)).count() == 0
