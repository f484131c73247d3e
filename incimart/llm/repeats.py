"""Removing passages that already stand in an earlier document.

A byte goes if it lies in a ``LENGTH``-byte string that also starts in a document
with a smaller id.  To find these strings, the suffixes of all texts are sorted in
buckets, one bucket at a time, as far as ``LENGTH`` bytes.

Suffixes that tie on sixteen bytes are told apart by the ranks of a difference cover: a
sample of places, ranked beforehand, of which any two suffixes reach a pair in a few steps.

The bucket of a suffix follows from its smallest eight-byte string (by hash) within
those bytes.  Neighbouring suffixes mostly share it, so they travel together as one
piece of text instead of ``LENGTH`` bytes each.  Memory is bounded by the bucket size.

A null text counts as empty.  A document without an id comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from incimart.llm.packing import pack, unpack
from incimart.llm.textbytes import blocks, factors, mix, repeated, runs, utf8_bytes
from incimart.sources.tables import read_table

LENGTH = 50
STEP = 8
# Text bytes whose suffixes share a bucket, on average.
BUCKET_BYTES = 3 << 19
NO_ID = np.iinfo(np.int64).max
# Places whose strings are hashed together, so that they stay in the processor's cache.
HASHED_AT_ONCE = 1 << 15
# A difference cover: for any two places, some step below PERIOD leads both to places whose
# remainders are in COVER.  PERIOD must not exceed the 2 * STEP bytes compared before.
PERIOD = 13
COVER = (0, 1, 3, 9)
_COVERED = np.isin(np.arange(PERIOD), COVER)
_STEPS = np.array([[next(k for k in range(PERIOD) if _COVERED[(a + k) % PERIOD] and _COVERED[(b + k) % PERIOD])
                    for b in range(PERIOD)] for a in range(PERIOD)])


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    n = len(data) - STEP + 1
    out = np.empty(max(n, 0), np.uint64)
    for k in range(min(STEP, max(n, 0))):
        size = (len(data) - k) // STEP
        out[k::STEP] = np.frombuffer(data[k:k + size * STEP].tobytes(), ">u8")
    return out


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with the same smallest string: first suffix, end, that string's
    hash, and a number that equal pieces share."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = least = mix(_eight_bytes(data))
    width = 1
    strings = LENGTH - STEP + 1
    while width * 2 <= strings:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:n], least[strings - width:strings - width + n])
    left = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n)
    whole = left >= LENGTH
    starts = whole.copy()
    starts[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(starts)
    inside = np.concatenate([[0], np.cumsum(whole)])
    ends = np.append(starts[1:], n)
    ends = starts + inside[ends] - inside[starts]
    alike = np.zeros(len(starts), np.uint64)
    for place in (starts, (starts + ends + LENGTH - STEP) // 2, ends + LENGTH - 1 - STEP):
        alike = mix(alike + hashes[place])
    return starts, ends, least[starts], alike


def _distinct(text: bytes, sizes: np.ndarray, ids: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different pieces, which of them each piece is, and the smallest id that each has."""
    number: dict[bytes, int] = {}
    ends = np.cumsum(sizes)
    which = np.fromiter((number.setdefault(text[a:b], len(number)) for a, b in zip((ends - sizes).tolist(), ends.tolist())),
                        np.int64, len(sizes))
    least = np.full(len(number), NO_ID)
    np.minimum.at(least, which, ids)
    return list(number), which, least


def _copies(text: np.ndarray, sizes: np.ndarray, ids: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """Which pieces another one with a smaller id equals."""
    later = repeated(alike)
    number = np.flatnonzero(later)
    _, which, least = _distinct(text[np.repeat(later, sizes)].tobytes(), sizes[number], ids[number])
    later[number] = ids[number] > least[which]
    return later


def _sent(bucket: int, text: bytes | None, *numbers: np.ndarray) -> pa.RecordBatch:
    """Pieces of text for a bucket; without text, pieces already known to be repeats."""
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([text], pa.binary()),
                                       *(pa.array([pack(n)], pa.binary()) for n in numbers)],
                                      names=["bucket", "text", "sizes", "places", "ids", "keys", "docs"])


def _send(buckets: int):
    """Cut texts into pieces for their buckets.  Of equal pieces in a batch only those with the
    smallest id travel; the others are repeats, however many documents share a passage."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.Codec("zstd", compression_level=5)
        for batch in batches:
            ids, keys = np.asarray(batch["id"]), np.asarray(batch["key"])
            parts, settled = [], []
            for a, b in blocks(batch["text"], 1 << 20):
                data, offsets = utf8_bytes(batch["text"].slice(a, b - a))
                starts, ends, least, alike = _pieces(data, offsets)
                rows = np.searchsorted(offsets, starts, side="right") - 1
                bucket = (least % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                parts.append((bucket[order], starts[order], (ends - starts + LENGTH - 1)[order], rows[order], alike[order], offsets, data.tobytes(), a))
            for bucket in np.unique(np.concatenate([p[0] for p in parts])).tolist() if parts else ():
                text, sizes, at, row, same = [], [], [], [], []
                for of, starts, lengths, rows, alike, offsets, data, a in parts:
                    low, high = np.searchsorted(of, [bucket, bucket + 1])
                    if high > low:
                        s, n, r = starts[low:high], lengths[low:high], rows[low:high]
                        text += map(data.__getitem__, map(slice, s.tolist(), (s + n).tolist()))
                        sizes.append(n)
                        at.append(s - offsets[r])
                        row.append(r + a)
                        same.append(alike[low:high])
                text = np.frombuffer(b"".join(text), np.uint8)
                sizes, at, row, same = map(np.concatenate, (sizes, at, row, same))
                later = _copies(text, sizes, ids[row], same)
                if later.any():
                    settled.append((keys[row[later]], at[later], (at + sizes)[later]))
                    text = text[np.repeat(~later, sizes)]
                    sizes, at, row = sizes[~later], at[~later], row[~later]
                own, which = np.unique(row, return_inverse=True)
                yield _sent(bucket, zstd.compress(text.tobytes(), asbytes=True), sizes, at, ids[own], keys[own], which)
            if settled:
                # These need no search, so any bucket will do.
                key, start, end = map(np.concatenate, zip(*settled))
                yield _sent(int(keys[0]) % buckets, None, end - start, start, key[:0], key, key[:0])

    return send


def _sorted_within(group: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The order by group, then key.  Sorting (group, place) as one number is much faster
    than a stable argsort."""
    order = np.argsort(key)
    return order[np.sort(group[order].astype(np.int64) << 32 | np.arange(len(order))) & 0xFFFFFFFF]


def _reached(size: int, suffixes: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes are among the first ``LENGTH`` of a suffix."""
    change = np.zeros(size + 1, np.int8)
    change[suffixes] += 1
    change[suffixes + LENGTH] -= 1
    return np.cumsum(change, dtype=np.int32)[:-1] > 0


def cover_ranks(words: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes at the cover's places, as far as ``LENGTH`` bytes after the given ones.

    The strings of one period are ranked first.  As a period later the cover has a place
    again, pairs of ranks then give those of two and of four periods."""
    sample = np.flatnonzero(_reached(len(words), suffixes))
    sample = sample[_COVERED[sample % PERIOD]]
    dense = lambda values: np.unique(values, return_inverse=True)[1] + 1
    ranks = dense(dense(words[sample]) << 32 | dense(words[sample + PERIOD - STEP]))
    at = np.zeros(len(words), np.int64)
    for later in (PERIOD, 2 * PERIOD):
        at[sample] = ranks
        ranks = dense(ranks << 32 | at[sample + later])
    at[sample] = ranks
    return at


def _by_cover(ranks: np.ndarray, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The order of suffixes by group, then by the ranks at the next place that the cover has after both.

    All groups are split at once: into what comes before, with and after their middle
    suffix, until none is left to split."""
    order = np.arange(len(suffixes))
    open_ = np.arange(len(suffixes))  # places in the order that belong to unsplit groups
    while len(open_):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        size = np.diff(np.append(first, len(group)))
        own = suffixes[order[open_]]
        middle = np.repeat(own[first + size // 2], size)
        step = _STEPS[own % PERIOD, middle % PERIOD]
        side = np.sign(ranks[own + step] - ranks[middle + step]) + 1
        part = np.repeat(np.arange(len(first)) * 3, size) + side
        moved = np.sort(part << 32 | np.arange(len(part)))
        order[open_] = order[open_][moved & 0xFFFFFFFF]
        part = moved >> 32
        again = (part % 3 != 1) & (np.bincount(part)[part] > 1)
        open_, group = open_[again], part[again]
    return order


def may_repeat(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Which of the ascending ``suffixes`` may share their first ``LENGTH`` bytes with another one:
    all that do, and hardly any others.  A string whose hash no other has needs no sorting."""
    keys = np.empty(len(suffixes), np.uint64)
    first, second, third = factors(3)
    for start in range(0, len(data), HASHED_AT_ONCE):
        low, high = np.searchsorted(suffixes, [start, start + HASHED_AT_ONCE])
        if high > low:
            strings = _eight_bytes(data[start:start + HASHED_AT_ONCE + LENGTH - 1])
            strings = mix(strings[:-STEP] * first + strings[STEP:])
            strings = strings[:-2 * STEP] * second + strings[2 * STEP:]
            at = suffixes[low:high] - start
            keys[low:high] = mix(strings[at] * third + strings[at + LENGTH - 4 * STEP])
    # Sorting (hash, number) as one number is much faster than an argsort.
    bits = np.uint64(len(suffixes).bit_length())
    keys = np.sort(keys >> bits << bits | np.arange(len(suffixes), dtype=np.uint64))
    same = keys[1:] >> bits == keys[:-1] >> bits
    number = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    out = np.zeros(len(suffixes), bool)
    out[number[1:][same]] = True
    out[number[:-1][same]] = True
    return out


def equal_strings(data: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes as far as ``LENGTH`` bytes: by sixteen bytes, and those that still tie by
    the ranks of a difference cover.  Returns the order and where each group of equal
    strings starts."""
    words = _eight_bytes(np.append(data, np.zeros(2 * LENGTH, np.uint8)))
    key = words[suffixes]
    order = np.argsort(key)
    key = key[order]
    new = np.append(True, key[1:] != key[:-1])
    tied = lambda: np.flatnonzero(~(new & np.append(new[1:], True)))

    slots = tied()
    group, members = np.cumsum(new, dtype=np.int32)[slots], order[slots]
    key = words[suffixes[members] + STEP]
    again = _sorted_within(group, key)
    order[slots], key = members[again], key[again]
    new[slots[1:]] |= key[1:] != key[:-1]

    slots = tied()
    if len(slots):
        group, members = np.cumsum(new, dtype=np.int32)[slots], order[slots]
        at = suffixes[members]
        again = _by_cover(cover_ranks(words, at), at, group)
        order[slots], at = members[again], at[again]
        for offset in (*range(2 * STEP, LENGTH - STEP, STEP), LENGTH - STEP):
            key = words[at + offset]
            new[slots[1:]] |= key[1:] != key[:-1]
    return order, np.flatnonzero(new)


_SPANS = "key long, start long, end long"


def _span_table(*columns: np.ndarray) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["key", "start", "end"])


def _find(pieces: pa.Table) -> pa.Table:
    """Spans of one bucket's texts that repeat a document with a smaller id.

    Equal pieces are sorted once, for the smallest of their ids.  In documents with a
    larger id such a piece is a repeat as a whole."""
    known = pc.is_null(pieces["text"])
    settled, pieces = pieces.filter(known), pieces.filter(pc.invert(known))
    spans = [_span_table(unpack(k), unpack(p), unpack(p) + unpack(n))
             for k, p, n in zip(*(settled[c].to_pylist() for c in ("keys", "places", "sizes")))]
    if not len(pieces):
        return pa.concat_tables(spans)
    column = lambda name: [unpack(x) for x in pieces[name].to_pylist()]
    sizes, places, docs = column("sizes"), column("places"), column("docs")
    sent = b"".join(pa.decompress(t, decompressed_size=int(n.sum()), codec="zstd", asbytes=True)
                    for t, n in zip(pieces["text"].to_pylist(), sizes))
    ids = np.concatenate([i[d] for i, d in zip(column("ids"), docs)])
    keys = np.concatenate([k[d] for k, d in zip(column("keys"), docs)])
    sizes, places = np.concatenate(sizes), np.concatenate(places)
    number, which, least = _distinct(sent, sizes, ids)

    data = np.frombuffer(b"".join(number), np.uint8)
    lengths = np.fromiter(map(len, number), np.int64, len(number))
    count = lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(lengths), dtype=np.int32), count)
    inside = np.arange(len(piece), dtype=np.int32) - np.repeat((np.cumsum(count) - count).astype(np.int32), count)
    suffixes = (np.cumsum(lengths) - lengths)[piece] + inside
    again = np.zeros(len(piece), bool)
    chosen = np.flatnonzero(may_repeat(data, suffixes))
    if len(chosen):
        # The other bytes are left out before sorting.
        needed = _reached(len(data), suffixes[chosen])
        order, starts = equal_strings(data[needed], np.cumsum(needed, dtype=np.int32)[suffixes[chosen]] - 1)
        order = chosen[order]
        own = least[piece[order]]
        again[order] = own > np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, len(order))))
    found = runs(again, np.concatenate([[0], np.cumsum(count)]))

    later = ids > least[which]
    others = np.flatnonzero(~later)
    n = np.diff(found.first)[which[others]]
    run = np.arange(n.sum()) + np.repeat(found.first[which[others]] - np.cumsum(n) + n, n)
    of = np.repeat(others, n)
    return pa.concat_tables([
        *spans, _span_table(keys[later], places[later], (places + sizes)[later]),
        _span_table(keys[of], places[of] + inside[found.starts[run]], places[of] + inside[found.ends[run] - 1] + LENGTH)])


_KEPT = StructType().add("n_removed", LongType()).add("n_spans", LongType()).add("kept", BinaryType())


@F.arrow_udf(BinaryType())
def _compressed(texts: pa.Array) -> pa.Array:
    """Texts for a shuffle, which packs them less well itself."""
    zstd = pa.Codec("zstd", compression_level=3)
    return pa.array([zstd.compress(t.as_py().encode(), asbytes=True) for t in texts], pa.binary())


def _cut_block(texts: pa.Array, sizes: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, size, found in zip(texts, sizes, spans):
        text, kept, at, n = pa.decompress(text.as_py(), size.as_py(), codec="zstd", asbytes=True), [], 0, 0
        removed = 0
        for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
            if span[0] > at or not n:
                kept.append(text[at:span[0]])
                n += 1
            removed += max(0, span[1] - max(at, span[0]))
            at = max(at, span[1])
        out.append({"n_removed": removed, "n_spans": n, "kept": b"".join([*kept, text[at:]])})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


@F.arrow_udf(_KEPT)
def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for columns in batches:
        for a, b in blocks(columns[0], 1 << 20):
            yield _cut_block(*[c.slice(a, b - a) for c in columns])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``id, n_bytes, n_removed, n_spans`` (removed runs) and ``kept``, the
    remaining bytes.  All strings are judged on the given texts."""
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Rows with the same id and text lose the same bytes, so this key tells apart all that matters.
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    sent = rows.select(F.coalesce("id", F.lit(int(NO_ID))).alias("id"), "key", "text").mapInArrow(
        _send(buckets), "bucket int, text binary, sizes binary, places binary, ids binary, keys binary, docs binary")
    spans = (sent.groupBy("bucket").applyInArrow(_find, _SPANS).distinct().groupBy("key")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    packed = rows.select("id", "key", F.octet_length("text").cast("bigint").alias("n_bytes"), _compressed.asNondeterministic()("text").alias("packed"))
    return (packed.join(spans, "key", "left").withColumn("cut", _cut.asNondeterministic()("packed", "n_bytes", "spans"))
            .select("id", "n_bytes", "cut.*"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that every document repeats from earlier ones, and a digest of the rest."""
    return (without_repeats(read_table(spark, data_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
