"""All stages of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run
from incimart.llm.credentials import REDACTED
from llm.helpers import DOCS_SCHEMA

PHRASE = "which river flows through the old town of the seven bridges and ends there"


def _prose(seed, n=80):
    """Made-up words that pass the quality rules."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randrange(2, 4))) for _ in range(n))


def _write(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PHRASE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def _table(spark):
    # The password is made up for the test.
    texts = {0: None, 1: "", 2: "too short", 3: _prose(1), 4: _prose(1), 5: _prose(1) + " more", 6: _prose(2) + " " + PHRASE, 7: _prose(3) + " password=abcdefghijklmnop",
             8: _prose(4), 9: "#" * 300}
    rows = [(i, t, None if i == 8 else "en", "made up", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[8]], DOCS_SCHEMA).selectExpr("*", "'taken' AS ledger", "1 AS copies", "2 AS leaks", "3 AS _quality", "4 AS bag", "5 AS `row`")


def test_stages_keep_what_they_should(spark, tmp_path):
    docs = _table(spark)
    folder = _write(spark, tmp_path, docs)
    kept = []
    for _, stage in STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns and docs.dtypes == before.dtypes
        docs = docs.cache()
        assert docs.where("ledger != 'taken' OR copies != 1 OR leaks != 2 OR _quality != 3 OR bag != 4 OR `row` != 5").count() == 0
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[3, 4, 5, 6, 7, 8, 8], [3, 6, 7, 8], [3, 7, 8], [3, 7, 8]]
    assert {r.doc_id: r.text for r in docs.collect()} == {3: _prose(1), 7: f"{_prose(3)} {REDACTED}", 8: _prose(4)}
    tokens = run(spark, folder).collect()
    assert sorted(r.doc_id for r in tokens) == [3, 7, 8] and all(r.n_tokens > 50 for r in tokens)


def test_empty_table(spark, tmp_path):
    assert run(spark, _write(spark, tmp_path, _table(spark).limit(0))).count() == 0
