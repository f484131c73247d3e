"""Measurements equal a plain Python count; policies and ablations follow from the bits."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from incimart.llm.quality import POLICIES, RULES, ablation, document_quality, passes, with_ledger
from llm.helpers import ODD_TEXTS, documents, table_texts


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measurements_match_plain_count(spark, odd):
    texts = ODD_TEXTS + table_texts(spark, odd)[:300]
    rows = with_ledger(documents(spark, texts, quality="taken", failed=1)).select("text", "quality.*").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == _plain(r.text)


def test_repeated_lines_count_by_their_text(spark):
    words = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [f"Überschrift\n{words}\nÜberschrift", f"{words}\nshort\n{words}", f"{words}\n\n{words[::-1]}"]
    rows = with_ledger(documents(spark, texts)).where("doc_id < 2").orderBy("doc_id").select("quality.*", passes(F.col("quality")).alias("kept")).collect()
    assert [(r.dup_line_chars, r.kept) for r in rows] == [(11, True), (len(words.replace(" ", "")), False)]


def test_query_covers_every_document(spark, odd):
    out = document_quality(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert out.where("base_failed AND kept").count() == 0


def test_rules_tell_good_from_bad_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = (document_quality(spark, sf001).join(labels, "doc_id").where("n_words >= 50")
              .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")))
    share = {r.quality: r.share for r in judged.collect()}
    assert share[1] > 0.97 and share[0] < 0.1


def test_ablation_counts_sole_rejections(spark):
    few, symbols = (1 << list(RULES).index(r) for r in ("few_words", "symbols"))
    df = spark.createDataFrame([(0,), (few,), (few,), (few | symbols,), (symbols,)], "failed long").select(F.struct("failed").alias("quality"))
    got = {r.rule: (r.n_failed, r.n_only) for r in ablation(df).collect()}
    assert got["few_words"] == (3, 2) and got["symbols"] == (2, 1) and len(got) == len(POLICIES["2024-1"])
    assert df.where(passes(F.col("quality"), "base")).count() == 2


def test_empty_table(spark):
    assert with_ledger(documents(spark, ["x"]).limit(0)).count() == 0
