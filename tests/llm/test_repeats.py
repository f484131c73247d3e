"""Removed bytes equal those of a plain search over all strings."""

from __future__ import annotations

import random

import numpy as np

from incimart.llm.repeats import LENGTH, document_repeats, equal_strings, may_repeat, without_repeats
from llm.helpers import ODD_TEXTS, documents


def _plain(texts):
    first = {}
    for i, t in enumerate(texts):
        body = (t or "").encode()
        for k in range(len(body) - LENGTH + 1):
            first.setdefault(body[k:k + LENGTH], i)
    for i, t in enumerate(texts):
        body = (t or "").encode()
        gone = bytearray(len(body))
        for k in range(len(body) - LENGTH + 1):
            if first[body[k:k + LENGTH]] < i:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        flags = bytes(gone)
        yield len(body), sum(flags), len(flags.replace(b"\0", b" ").split()), bytes(b for b, g in zip(body, flags) if not g)


def test_removed_bytes_match_plain_search(spark):
    rng = random.Random(2)
    passages = ["".join(rng.choice("abcdé fg\n") for _ in range(n)) for n in (49, 50, 51, 120, 400, 900)]
    texts = ODD_TEXTS + ["y" * 300, "y" * 120 + passages[1]]
    for _ in range(60):
        texts.append("".join(rng.choice(passages)[rng.randrange(20):] + str(rng.randrange(10 ** 9)) for _ in range(rng.randrange(6))))
    rows = without_repeats(documents(spark, texts, key=1, bucket="x")).collect()
    assert len(rows) == len(texts) + 1
    want = list(_plain(texts))
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.id]


def test_long_ties_are_sorted_by_cover_ranks():
    rng = random.Random(5)
    parts = ["".join(rng.choice("ab") for _ in range(n)) for n in (17, 30, 64, 200)] + ["ab" * 60, "a" * 90, "\0" * 70]
    data = "".join(rng.choice(parts) for _ in range(300)).encode()
    places = np.arange(0, len(data) - LENGTH + 1)
    order, starts = equal_strings(np.frombuffer(data, np.uint8), places)
    strings = [data[k:k + LENGTH] for k in places[order]]
    assert strings == sorted(strings)
    assert starts.tolist() == [k for k in range(len(strings)) if not k or strings[k] != strings[k - 1]]


def test_only_strings_that_repeat_are_sorted():
    rng = random.Random(3)
    passage = rng.randbytes(120)
    data = rng.randbytes(40_000) + passage + rng.randbytes(30_000) + passage + rng.randbytes(77)
    places = np.arange(0, len(data) - LENGTH + 1)
    found = places[may_repeat(np.frombuffer(data, np.uint8), places)]
    assert found.tolist() == [start + k for start in (40_000, 70_120) for k in range(120 - LENGTH + 1)]


def test_query_and_empty_table(spark, odd):
    assert document_repeats(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert without_repeats(documents(spark, ["x"]).limit(0)).count() == 0
