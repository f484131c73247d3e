"""The index finds exactly what a plain scan finds."""

from __future__ import annotations

import random
import re

import numpy as np

from incimart.llm.decontamination import FMIndex, document_contamination, suffix_order, with_contamination
from llm.helpers import ODD_TEXTS, documents, table_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items, size=10):
    words, hit, found = _words(text), set(), set()
    places = {}
    for length in {min(size, len(_words(t))) for _, t in items} - {0}:
        for i in range(len(words) - length + 1):
            places.setdefault(tuple(words[i:i + length]), []).append(i)
    for item, body in items:
        own = _words(body)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            for i in places.get(tuple(own[k:k + size]), ()):
                hit |= set(range(i, i + min(size, len(own))))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_suffixes_and_search_match_brute_force():
    rng = random.Random(1)
    for n, alphabet in ((1, 2), (40, 2), (300, 3), (500, 40)):
        text = [rng.randrange(1, 1 + alphabet) for _ in range(n)] * 2 + [0]
        symbols = np.array(text)
        assert suffix_order(symbols).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        index = FMIndex(symbols)
        for _ in range(30):
            at, size = rng.randrange(n), rng.randrange(1, 5)
            string = text[:-1][at:at + size]
            low, high = index.search(np.array([[0] * (5 - len(string)) + string]))
            want = [i for i in range(len(text)) if text[i:i + len(string)] == string]
            assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want


def test_hits_match_plain_scan(spark, odd):
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    items += [(-1, "Two words"), (-2, None), (-3, "?!"), (-4, "aaaa " * 12)]
    texts = ODD_TEXTS + ["has two WORDS, two words", items[0][1], "x " + items[1][1]] + table_texts(spark, odd)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 3000):
        rows = with_contamination(documents(spark, texts, leaks=1), benchmark, part_bytes=part_bytes).select("text", "leaks.*").collect()
        assert len(rows) == len(texts) + 1
        for r in rows:
            assert (r.n_words, sum(s.end - s.start for s in r.word_spans), r["items"]) == _plain(r.text, items)
            assert [len(_words(r.text[s.start:s.end])) for s in r.char_spans] == [s.end - s.start for s in r.word_spans]


def test_query_and_empty_tables(spark, odd):
    assert document_contamination(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    nothing = spark.createDataFrame([], "item_id long, text string")
    df = documents(spark, ["some text"])
    assert [r.leaks["items"] for r in with_contamination(df, nothing).collect()] == [[], []]
    assert with_contamination(df.limit(0), nothing).count() == 0
