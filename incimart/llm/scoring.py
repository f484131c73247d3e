"""Scoring texts with a word bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair
occurs among all that follow the first word, how often the word occurs at all, and
a uniform share.  The weights depend on how often the first word was seen, by powers
of two.  They are learned by expectation-maximisation on a part of the training texts
that the counts leave out for this; then the counts of that part are added.

A document's own task knows its words but not the corpus counts.  So each block of
documents sends its distinct words and pairs, with their counts there, to the tasks
that add them up, and gets the totals back in the same order.  A frequent word costs
one entry for each block, and no task holds the vocabulary.  Pairs are told apart by
40 bits among about a million in the same place, so one pair in a million may be
counted together with another; words use 64 bits.

Tokens are runs of characters other than ASCII white space, A-Z lower-cased, and one
end token for each text.  A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from incimart.llm.textbytes import LOWER, SPACE, blocks, hash_runs, mix, runs, utf8_bytes
from incimart.session import materialize
from incimart.sources.tables import read_table

# Text bytes whose words and pairs are added up in one task.
PLACE_BYTES = 16 << 20
# Text bytes in a block.
BLOCK_TEXT_BYTES = 12 << 20
# Text bytes that are counted or scored at once.
COUNT_BYTES = 4 << 20
PAIR_BITS = 40
EM_ROUNDS = 30
# Held-out estimates are grouped by logarithms in steps of an eighth of a power of two.
STEPS = 8
END_TOKEN = np.uint64(0)

_SENT = "block long, kind int, place int, keys binary, counts binary, more binary, docs binary"
_ARROW = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("place", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("more", pa.binary()), ("docs", pa.binary())])
TEXTS, WORDS, PAIRS, TOTALS = range(4)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts and the index of each text's first one."""
    parts, counts = [], []
    for a, b in blocks(texts, COUNT_BYTES):
        data, offsets = utf8_bytes(texts.slice(a, b - a))
        data = LOWER[data]
        words = runs(~SPACE[data], offsets)
        parts.append(np.insert(hash_runs(data, words.starts, words.ends), words.first[1:], END_TOKEN))
        counts.append(np.diff(words.first) + 1)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _pairs(vocabulary: np.ndarray, index: np.ndarray, first: np.ndarray, places: int):
    """Distinct pairs of a block: their place and key, in sorted order, then for each
    token the number of its pair.  The end token stands before a text's first word."""
    before = np.concatenate([[0], index[:-1]])
    before[first[:-1]] = np.searchsorted(vocabulary, END_TOKEN)
    pairs, which = np.unique(before * len(vocabulary) + index, return_inverse=True)
    key = mix(vocabulary[pairs // len(vocabulary)] * np.uint64(0x9E3779B97F4A7C15) + vocabulary[pairs % len(vocabulary)])
    place = (key >> np.uint64(PAIR_BITS)) % np.uint64(places)
    key = (place << np.uint64(PAIR_BITS) | key & np.uint64((1 << PAIR_BITS) - 1)).astype(np.int64)
    order = np.argsort(key)
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    return key[order], number[which], before


def _send(places: int, texts_only: bool):
    """Rows of every block: its texts, or the words and pairs to add up.  Blocks are
    numbered by partition and place in it, which are the same each time."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = (batch.slice(a, b - a) for batch in batches for a, b in blocks(batch["text"], BLOCK_TEXT_BYTES))
        for k, batch in enumerate(parts):
            block = TaskContext.get().partitionId() << 32 | k
            tokens, first = _tokens(batch["text"])
            part = np.repeat(np.asarray(batch["part"]), np.diff(first))  # 0: not for training, 1: counts, 2: weights
            vocabulary, index = np.unique(tokens, return_inverse=True)
            if texts_only:
                docs = pa.BufferOutputStream()
                with pa.ipc.new_stream(docs, (about := batch.drop_columns("text")).schema) as out:
                    out.write_batch(about)
                row = (block, TEXTS, -1, pack(index), pack_sorted(vocabulary.view(np.int64)), pack_sorted(first), docs.getvalue().to_pybytes())
                yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, _ARROW.types)], schema=_ARROW)
                continue
            key, number, _ = _pairs(vocabulary, index, first, places)
            rows = []
            word_place = (vocabulary % np.uint64(places)).astype(np.int64)
            for kind, keys, place, of in ((WORDS, vocabulary.view(np.int64), word_place, index), (PAIRS, key, key >> PAIR_BITS, number)):
                counts, held = (np.bincount(of[part == p], minlength=len(keys)) for p in (1, 2))
                order = np.argsort(place, kind="stable")
                cuts = np.searchsorted(place[order], np.arange(places + 1))
                rows += [(block, kind, p, pack_sorted(keys[order[a:b]]), pack(counts[order[a:b]]), pack(held[order[a:b]]), None)
                         for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            for a in range(0, len(rows), 64):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[a:a + 64]), _ARROW.types)], schema=_ARROW)

    return send


def _add_up(sent: pa.Table) -> pa.Table:
    """Totals of one place, for every block in the order of its keys."""
    keys = [unpack_sorted(x) for x in sent["keys"].to_pylist()]
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(which, np.concatenate([unpack(x) for x in sent[c].to_pylist()])).astype(np.int64) for c in ("counts", "more")]
    cuts = np.cumsum([0, *map(len, keys)])
    kind, place = sent["kind"][0].as_py(), sent["place"][0].as_py()
    rows = [(block, kind, place, b"", *(pack(t[which[a:b]]) for t in totals), None)
            for block, a, b in zip(sent["block"].to_pylist(), cuts[:-1], cuts[1:])]
    if kind == WORDS:  # distinct words and all words, for the counting part alone and for both
        both = totals[0] + totals[1]
        rows.append((-1, TOTALS, place, b"", pack(np.array([(totals[0] > 0).sum(), totals[0].sum(), (both > 0).sum(), both.sum()])), b"", None))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)


def _looked_up(texts: pa.Table, added: pa.Table, places: int) -> tuple:
    """A block's documents, text starts and, for the counting part and the other one,
    the counts of each token, of the token before it and of the pair."""
    texts, block = texts.to_pylist()[0], sorted(added.to_pylist(), key=lambda r: r["place"])
    index, first = unpack(texts["keys"]), unpack_sorted(texts["more"])
    vocabulary = unpack_sorted(texts["counts"]).view(np.uint64)
    _, number, before = _pairs(vocabulary, index, first, places)
    order = np.argsort((vocabulary % np.uint64(places)).astype(np.int64), kind="stable")
    found = []
    for column in ("counts", "more"):
        words = np.empty(len(vocabulary), np.int64)
        words[order] = np.concatenate([unpack(r[column]) for r in block if r["kind"] == WORDS])
        pairs = np.concatenate([unpack(r[column]) for r in block if r["kind"] == PAIRS])
        found.append((words[index], words[before], pairs[number]))
    return pa.ipc.open_stream(texts["docs"]).read_all(), first, found


def _size_class(seen: np.ndarray) -> np.ndarray:
    """0 for 0, then 1 more for every power of two."""
    return np.frexp(seen.astype(np.float64))[1]


def _held_out_estimates(places: int, total: int):
    """Held-out tokens by size class of the word before and by logarithm of the pair's
    and the word's estimates (-1: never seen)."""
    steps = lambda p: np.where(p > 0, np.round(-STEPS * np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64)

    def count(texts: pa.Table, added: pa.Table) -> pa.Table:
        docs, first, ((word, before, pair), _) = _looked_up(texts, added, places)
        held = np.repeat(docs["part"].to_numpy() == 2, np.diff(first))
        word, before, pair = word[held], before[held], pair[held]
        groups = np.stack([_size_class(before), steps(pair / np.maximum(before, 1)), steps(word / max(total, 1))])
        groups, n = np.unique(groups, axis=1, return_counts=True)
        return pa.table([pa.array(g.astype(np.int64)) for g in (*groups, n)], names=["seen", "pair", "word", "n"])

    return count


def mixture_weights(groups: np.ndarray, uniform: float) -> dict[int, np.ndarray]:
    """Weights of the pair's, the word's and the uniform estimate for each size class,
    by expectation-maximisation on rows (size class, pair step, word step, tokens)."""
    weights = {}
    for seen in range(65):
        own = groups[groups[:, 0] == seen]
        given = [np.where(own[:, k] >= 0, 2.0 ** (-own[:, k] / STEPS), 0) for k in (1, 2)]
        given = np.stack([*given, np.full(len(own), uniform)])
        mixed = np.array([0.0 if seen == 0 else 1.0, 1.0, 1.0])  # nothing follows a word never seen
        mixed /= mixed.sum()
        for _ in range(EM_ROUNDS):
            share = mixed[:, None] * given
            share = (share / np.maximum(share.sum(0), 1e-300) * own[:, 3]).sum(1) + mixed  # one more token keeps every weight above 0
            mixed = share / share.sum()
        weights[seen] = mixed
    return weights


def _score(places: int, totals: tuple[int, int], weights: dict[int, np.ndarray]):
    distinct, total = totals
    table = np.array([weights[k] for k in range(65)])

    def score(texts: pa.Table, added: pa.Table) -> pa.Table:
        docs, first, (counted, held) = _looked_up(texts, added, places)
        word, before, pair = (a + b for a, b in zip(counted, held))
        mix_of = table[_size_class(before)]
        chance = mix_of[:, 0] * pair / np.maximum(before, 1) + mix_of[:, 1] * word / max(total, 1) + mix_of[:, 2] / (distinct + 1)
        per_text = lambda values: pa.array(np.add.reduceat(values, first[:-1]))
        return pa.table([docs["id"], pa.array(docs["part"].to_numpy() == 0), pa.array(np.diff(first)), per_text((word > 0).astype(np.int64)),
                         pa.array(np.full(docs.num_rows, total)), per_text(np.log10((word + 1) / (total + distinct + 1))), per_text(np.log10(chance))],
                        names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, part: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs``.  ``part`` is 1 for texts to count, 2 for training
    texts that set the mixture weights first, 0 for texts that are only scored.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    known tokens occur in the training texts, ``base_score`` is the score of single
    words with one added to every count.  Scores are sums of log10 probabilities."""
    rows = docs.select(F.col(doc_id).alias("id"), part.cast("int").alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    places = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PLACE_BYTES + 1
    added = materialize(rows.mapInArrow(_send(places, texts_only=False), _SENT).groupBy("kind", "place").applyInArrow(_add_up, _SENT),
                        "scoring/added")
    sums = np.sum([unpack(r[0]) for r in added.where(F.col("kind") == TOTALS).select("counts").collect()] or [[0] * 4], axis=0).tolist()
    # Reading the texts again takes less room than storing what they sent.
    met = (rows.mapInArrow(_send(places, texts_only=True), _SENT).groupBy("block")
           .cogroup(added.where(F.col("kind") != TOTALS).groupBy("block")))
    estimates = (met.applyInArrow(_held_out_estimates(places, sums[1]), "seen long, pair long, word long, n long")
                 .groupBy("seen", "pair", "word").agg(F.sum("n").alias("n")).collect())  # bounded by the number of steps
    weights = mixture_weights(np.array(estimates, np.int64).reshape(-1, 4), 1 / (sums[0] + 1))
    result = (f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    return met.applyInArrow(_score(places, (sums[2], sums[3]), weights), result)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    part = F.when(fold == 2, 0).when(fold == 3, 2).otherwise(1)
    return score_texts(read_table(spark, data_dir, "documents"), part).withColumnRenamed("id", "doc_id")
