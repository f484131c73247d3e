"""Byte-level BPE encoding and decoding of whole text columns.

The distinct words of the texts that a task reads are encoded together.  An
inverted index lists, for every possible merge, the places where its two parts
stand side by side.  Merges are replayed in rank order; each touches only the
listed places and their neighbours.  Texts are then written out by looking up
their words.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.llm.textbytes import blocks, release_memory
from incimart.sources.tables import read_table

# How texts are split before encoding; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts split into words at a time, which bounds the word objects in memory.
SPLIT_ROWS = 500
# Text bytes whose distinct words are encoded together.
WORD_BLOCK_BYTES = 2 << 20
# Neighbouring tokens whose merges are looked up at once.
RANKED_AT_ONCE = 1 << 16
# Bytes of ids that are decoded at once.
ID_BLOCK_BYTES = 4 << 20
END = -1
NO_MERGE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id, which is also the merge rank, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Merges:
    """Which two tokens combine to which one: pairs as sorted numbers, and the
    rank of each, which is also the new token's id."""

    def __init__(self, ranks: dict[bytes, int]):
        found = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.merged = np.array(found + [(1 << 62, NO_MERGE)], np.int64).T.copy()
        # Whether a token can be part of one with a lower rank.
        lowest = np.full(max(ranks.values()) + 1, NO_MERGE, np.int64)
        for part in (self.pairs[:-1] >> 32, self.pairs[:-1] & 0xFFFFFFFF):
            np.minimum.at(lowest, part, self.merged[:-1])
        self.opens_earlier = lowest < np.arange(len(lowest))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left != END), self.merged[at], NO_MERGE)


def replay_merges(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one word after the other, and each word's number of ids."""
    if not words:
        return np.zeros(0, "<u4"), np.zeros(0, np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    tokens = merges.byte_ids[np.frombuffer(b"\0".join([*words, b""]), np.uint8)]
    tokens[np.cumsum(lengths) - 1] = END
    after, before = np.arange(1, len(tokens) + 1, dtype=np.int32), np.arange(-1, len(tokens) - 1, dtype=np.int32)
    rank_at = np.full(len(tokens), NO_MERGE, np.int32)  # of the pair that starts here
    for a in range(0, len(tokens) - 1, RANKED_AT_ONCE):
        right = tokens[a + 1:a + 1 + RANKED_AT_ONCE]
        rank_at[a:a + len(right)] = merges.of(tokens[a:a + len(right)], right)
    order = np.flatnonzero(rank_at != NO_MERGE).astype(np.int32)
    order = order[np.argsort(rank_at[order], kind="stable")]
    present, first = np.unique(rank_at[order], return_index=True)
    # The inverted index: merge -> places where its pair stands, at first and since then.
    given = {r: order[a:b] for r, a, b in zip(present.tolist(), first.tolist(), [*first[1:].tolist(), len(order)])}
    places = {r: array("i") for r in given}
    waiting = list(places)
    dead = np.zeros(len(tokens), bool)

    def note(changed: np.ndarray, new: np.ndarray) -> None:
        rank_at[changed] = new
        real = new != NO_MERGE
        for r, place in zip(new[real].tolist(), changed[real].tolist()):
            if r in places:
                places[r].append(place)
            else:
                places[r] = array("i", (place,))
                heapq.heappush(waiting, r)

    while waiting:
        rank = heapq.heappop(waiting)
        at = np.array(places.pop(rank), np.int32)
        if rank in given:
            at = np.concatenate([given.pop(rank), at])
        at = at[rank_at[at] == rank]  # a neighbour may have taken a part
        if not len(at):
            continue
        if len(at) > 1:
            at = np.unique(at)
            # Places that overlap form chains; from the left, every other one merges.
            step = np.arange(len(at))
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            at = at[(step - np.maximum.accumulate(np.where(chained, 0, step))) % 2 == 0]
            if merges.opens_earlier[rank]:  # then a word's next place has to wait for what this merge opens up
                leads = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
                if not leads.all():
                    places[rank] = array("i", at[~leads].tolist())
                    heapq.heappush(waiting, rank)
                    at = at[leads]
        gone = after[at]
        right = after[gone]
        tokens[at], dead[gone], rank_at[gone] = rank, True, NO_MERGE
        after[at], before[right] = right, at
        note(at, merges.of(tokens[at], tokens[right]))
        left = before[at]
        left = left[left >= 0]
        note(left, merges.of(tokens[left], tokens[after[left]]))
    kept = ~dead & (tokens != END)
    return tokens[kept].astype("<u4"), np.bincount(word[kept], minlength=len(words))


def encoder(ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN) -> Callable[[Column], Column]:
    """Column function: text -> token ids as little-endian unsigned 32-bit integers."""
    merges = Merges(ranks)

    def encode_block(texts: pa.Array, split: Callable[[str], list[str]]) -> list[bytes]:
        number = defaultdict(itertools.count().__next__)  # word -> its place among the distinct ones
        pieces = []
        for start in range(0, len(texts), SPLIT_ROWS):
            for text in texts.slice(start, SPLIT_ROWS).to_pylist():
                found = split(text or "")
                pieces.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
        ids, counts = replay_merges([w.encode() for w in number], merges)
        first = np.concatenate([[0], np.cumsum(counts)])
        out = []
        for own in pieces:
            n = counts[own]
            begin = np.cumsum(n) - n
            out.append(ids[np.arange(n.sum()) + np.repeat(first[own] - begin, n)].tobytes())
        return out

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        split = regex.compile(split_pattern).findall
        for batch in batches:
            for a, b in blocks(batch, WORD_BLOCK_BYTES):
                ids = pa.array(encode_block(batch.slice(a, b - a), split), pa.binary())
                release_memory()
                yield ids

    return encode.asNondeterministic()


def decoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """Column function: the ids of ``encoder`` -> the text's UTF-8 bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {i: t for t, i in ranks.items()}.__getitem__
        for batch in batches:
            for a, b in blocks(batch, ID_BLOCK_BYTES):
                texts = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in batch.slice(a, b - a))
                yield pa.array([b"".join(map(token, ids)) for ids in texts], pa.binary())

    return decode


def tokenized_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text per document."""
    ranks = read_ranks(ranks_path or default_ranks_path())
    docs = read_table(spark, data_dir, "documents").select("doc_id", encoder(ranks)(F.col("text")).alias("ids"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoder(ranks)(F.col("ids")), 256).alias("decoded_sha256"))
