"""Totals equal those of running the filters in every order, one document at a time."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from incimart.llm.interactions import TOTALS, document_interactions, failure_masks, interaction_audit, removal_intervals
from llm.helpers import ODD_TEXTS, documents


def _failed(text, first_id, doc_id):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": first_id < doc_id}.items() if fails)


def _plain(docs, labels):
    """docs: (doc_id, text, source); labels: doc_id -> (quality, toxic)."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, source in docs:
        parts[source or ""].append((_failed(text, first[text or ""], i), *labels.get(i, (0, 0))))
    out = {}
    for part, rows in parts.items():
        shapley, lines = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                lines.append((order, step, f, len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == f for r in rows),
                              sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)))
        out |= {(part, order, step): (*rest, shapley[f]) for order, step, f, *rest in lines}
    return out


def _got(df):
    rows = df.collect()
    got = {(r.part, r.filter_order, r.step): tuple(r[t] for t in TOTALS) for r in rows}
    assert len(got) == len(rows)
    return got


def test_every_mask_leaves_once_in_every_order():
    for n in (1, 3, 5):
        intervals = removal_intervals(n)
        orders = list(permutations(range(n)))
        seen = Counter((m, rank) for m, _, a, b in intervals.tolist() for rank in range(a, b))
        assert seen == Counter((m, rank) for m in range(1, 1 << n) for rank in range(len(orders)))


def test_audit_matches_running_the_filters(spark):
    # Made-up texts of which many fail several filters at once.
    rng = random.Random(3)
    texts = ODD_TEXTS + ["A # b", None, "", "hot copy"] + ["hot copy"] * 40
    for _ in range(60):
        words = [rng.choice(["w%d" % rng.randrange(rng.choice([5, 900])), "CAPS"] + ["#"] * rng.randrange(2)) for _ in range(rng.choice([20, 199, 200, 300]))]
        texts.append("\t".join(words) + " \n")
    sources = [rng.choice([None, "", "web", "books"]) for _ in texts]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, len(texts), 2)}
    rows = [(i, t, s) for i, (t, s) in enumerate(zip(texts, sources))]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string").withColumn("part", F.lit("taken")).withColumn("mask", F.lit(1))
    labelled = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2 + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert _got(interaction_audit(failure_masks(docs, labelled), "ABCDE")) == _plain(rows + rows[-1:], labels)


def test_query_on_stored_tables(spark, odd):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{odd}/documents.parquet").collect() if r.doc_id is not None]
    if len(docs) == spark.read.parquet(f"{odd}/documents.parquet").count():
        labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
        assert _got(document_interactions(spark, odd)) == _plain(docs, labels)


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interaction_audit(failure_masks(docs, labels), "ABCDE").count() == 0
