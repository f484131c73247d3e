"""Encoding equals the tiktoken library's; decoding gives the text back."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from incimart.llm.tokens import SPLIT_PATTERN, Merges, decoder, default_ranks_path, encoder, read_ranks, replay_merges
from llm.helpers import ODD_TEXTS, documents, table_texts


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(default_ranks_path())


def test_round_trip_and_library_agree(spark, odd, ranks):
    texts = ODD_TEXTS + ["<|endoftext|> don't we'll 12345", "a  b   \n\n c "] + table_texts(spark, odd)[:300]
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = (documents(spark, texts).withColumn("ids", encoder(ranks)(F.col("text")))
            .withColumn("back", decoder(ranks)(F.col("ids"))).collect())
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_lower_merge_that_appears_late_goes_first():
    # "ab" forms first; "aba" outranks a second "ab" in the same word.
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 400, b"aba": 300}
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    words = ["abab", "ababab", "aabab", "bababa", "abaab", "x"]
    ids, counts = replay_merges([w.encode() for w in words], Merges(ranks))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode_ordinary(w) for w in words]


def test_merging_needs_little_memory(ranks):
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshrdlu", k=8)).encode() for _ in range(50_000)]  # made up
    merges = Merges(ranks)
    tracemalloc.start()
    try:
        replay_merges(words, merges)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 54 * sum(map(len, words))
