"""Finding benchmark phrases in training texts with an FM-index per shard.

A shard is a block of documents inside a task.  Its words become symbols: the
words that occur in the benchmark get a number each, and every run of other words
becomes one separator, since no phrase can cross it.  The symbols' suffixes are
sorted, and a wavelet tree over the symbols before them counts any symbol up to
any place.  All phrases are searched at once, last word first.  Their places in
the text follow from suffix positions stored for every ``SAMPLE``-th symbol.  The
words of all occurrences are then merged into removal spans.

A phrase is ``WINDOW`` consecutive words of a benchmark item, or a whole shorter
item.  Words are runs of letters, digits and non-ASCII characters after A-Z have
been lower-cased.  Null texts have no words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from incimart.llm.textbytes import LOWER, blocks, byte_class, hash_runs, release_memory, runs, utf8_bytes
from incimart.sources.tables import read_table

WINDOW = 10
SAMPLE = 8
# The benchmark is searched in parts of at most this many bytes of text.
PART_BYTES = 8 << 20
# Text bytes in a training shard with an index of its own.
SHARD_BYTES = 4 << 20
# Words that are hashed together.
HASHED_AT_ONCE = 1 << 15
END, SEPARATOR, FIRST_WORD = 0, 1, 2

_WORD = byte_class(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
_SPANS = ArrayType(StructType().add("start", LongType()).add("end", LongType()))
_HITS = (StructType().add("n_words", LongType()).add("word_spans", _SPANS).add("char_spans", _SPANS)
         .add("items", ArrayType(StringType())))


class Phrases(NamedTuple):
    """Benchmark phrases as places in the items' words, so that overlapping ones share their room."""

    vocabulary: np.ndarray  # hashes of the words, sorted
    symbols: np.ndarray  # the items' words one after the other; END fills short items up to a window
    window: int
    starts: np.ndarray  # where each phrase's window starts
    lengths: np.ndarray
    first: np.ndarray  # phrase p comes from the items of[first[p]:first[p + 1]]
    of: np.ndarray
    ids: list[str]


def _words(texts: pa.Array):
    data, offsets = utf8_bytes(texts)
    data = LOWER[data]
    words = runs(_WORD[data], offsets)
    # Hashing takes some thirty bytes per byte of text, so it is done in pieces.
    pieces = [slice(a, a + HASHED_AT_ONCE) for a in range(0, len(words.starts), HASHED_AT_ONCE)]
    return data, offsets, words, np.concatenate([np.zeros(0, np.uint64), *(hash_runs(data, words.starts[p], words.ends[p]) for p in pieces)])


def _window_ranks(symbols: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` symbols from each place on, the same for equal ones:
    pairs of numbers give those of twice the width."""
    paired = lambda left, right, at: np.unique(left << 32 | np.append(right[at:], np.zeros(min(at, len(right)), np.int64)),
                                               return_inverse=True)[1]
    ranks, power = np.zeros(len(symbols), np.int64), symbols.astype(np.int64)
    width, done = 1, 0
    while width <= size:
        if size & width:
            ranks = paired(ranks, power, done)
            done += width
        if width * 2 <= size:
            power = paired(power, power, width)
        width *= 2
    return ranks


def phrases_of(items: list[tuple[str, str]], window: int = WINDOW) -> Phrases:
    """All distinct phrases of ``(item id, text)`` rows."""
    _, _, words, hashes = _words(pa.array([t for _, t in items], pa.string()))
    vocabulary = np.unique(hashes)
    count = np.diff(words.first)
    missing = np.where(count > 0, np.maximum(window - count, 0), 0)
    ends = np.cumsum(count + missing)
    symbols = np.full(max(window, int(count.sum() + missing.sum())), END, np.int32)
    symbols[np.arange(len(hashes)) + np.repeat(np.cumsum(missing), count)] = np.searchsorted(vocabulary, hashes) + FIRST_WORD
    item = np.repeat(np.arange(len(items)), count + missing)
    starts = np.flatnonzero(ends[item] - np.arange(len(item)) >= window)
    _, once, phrase = np.unique(_window_ranks(symbols, window)[starts], return_index=True, return_inverse=True)
    pairs = np.unique(phrase << 32 | item[starts])
    starts = starts[once]
    small = lambda values: values.astype(np.int32)
    return Phrases(vocabulary, symbols, window, small(starts), small(window - missing[item[starts]]),
                   small(np.searchsorted(pairs >> 32, np.arange(len(starts) + 1))), small(pairs & 0xFFFFFFFF), [i for i, _ in items])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order.  Suffixes are sorted by their first
    symbols packed into one number; those still tied are sorted by the rank of what
    follows, which doubles the compared length each time."""
    n, bits = len(symbols), int(symbols.max()).bit_length()
    compared = 62 // bits
    padded = np.concatenate([symbols, np.zeros(compared, symbols.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(compared):
        key = (key << bits) | padded[k:k + n]
    order = np.argsort(key)
    slots, key, members = np.arange(n), key[order], order
    rank = np.zeros(n + 1, np.int64)  # the last one stands for what lies beyond the end
    while True:
        starts = np.concatenate([[True], key[1:] != key[:-1]])
        rank[members] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(slots)), 0))] + 1
        tied = ~(starts & np.concatenate([starts[1:], [True]]))
        slots, members = slots[tied], members[tied]
        if not len(slots):
            return order
        key = (rank[members] << 32) | rank[np.minimum(members + compared, n)]
        again = np.argsort(key)
        members, key = members[again], key[again]
        order[slots] = members
        compared *= 2


class FMIndex:
    """Counts and places of symbol strings in a text of symbols that ends with
    the only END."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.before = symbols[order - 1]  # the symbol before each suffix
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        sampled = order % SAMPLE == 0
        self.sampled = sampled
        self.n_sampled = np.cumsum(sampled) - sampled
        self.positions = order[sampled]
        self.levels = []  # per bit, from the highest: zeros in all, and ones before each place
        level = self.before
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (level >> bit) & 1
            self.levels.append((bit, int(len(ones) - ones.sum()), np.append(np.int32(0), np.cumsum(ones, dtype=np.int32))))
            level = np.concatenate([level[ones == 0], level[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in ``before`` ahead of its place."""
        start = np.zeros_like(place)
        for bit, zeros, ones in self.levels:
            right = (symbol >> bit) & 1 == 1
            start, place = (np.where(right, zeros + ones[p], p - ones[p]) for p in (start, place))
        return place - start

    def search(self, strings: np.ndarray, rows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each string (END before short ones), or with those at ``rows``."""
        rows = np.arange(len(strings)) if rows is None else rows
        low = np.zeros(len(rows), np.int64)
        high = np.full(len(rows), len(self.before), np.int64)
        live = np.arange(len(rows))
        for column in reversed(range(strings.shape[1])):
            live = live[(strings[rows[live], column] != END) & (low[live] < high[live])]
            symbol = strings[rows[live], column]
            known = symbol < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text position of each suffix: step back to the nearest stored one."""
        suffixes = suffixes.copy()
        steps = np.zeros_like(suffixes)
        walking = np.flatnonzero(~self.sampled[suffixes])
        while len(walking):
            at = suffixes[walking]
            suffixes[walking] = self.first[self.before[at]] + self.rank(self.before[at], at)
            steps[walking] += 1
            walking = walking[~self.sampled[suffixes[walking]]]
        return self.positions[self.n_sampled[suffixes]] + steps


def _shard_symbols(hashes: np.ndarray, first: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shard's symbols and the word that each one stands for."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    symbols = np.where(vocabulary[at] == hashes, at + FIRST_WORD, SEPARATOR)
    # A separator ahead of every document, then runs of separators shrink to one.
    starts = first[:-1]
    symbols, word = np.insert(symbols, starts, SEPARATOR), np.insert(np.arange(len(hashes)), starts, -1)
    keep = np.concatenate([[True], (symbols[1:] != SEPARATOR) | (symbols[:-1] != SEPARATOR)])
    return np.append(symbols[keep], END), np.append(word[keep], -1)


def _spans(flags: np.ndarray, first: np.ndarray):
    """Runs of set flags in each row: rows' list offsets, starts and ends."""
    found = runs(flags, first)
    return pa.array(found.first.astype(np.int32)), found.starts, found.ends


def _search_block(texts: pa.Array, earlier: pa.Array | None, phrases: Phrases) -> pa.Array:
    data, offsets, words, hashes = _words(texts)
    change = np.zeros(len(hashes) + 1, np.int64)
    items: dict[int, set[str]] = {}
    if earlier is not None:  # what was found for other parts of the benchmark
        for row, hits in enumerate(earlier.to_pylist()):
            items[row] = set(hits["items"])
            for s in hits["word_spans"]:
                change[words.first[row] + s["start"]] += 1
                change[words.first[row] + s["end"]] -= 1
    if len(hashes) and len(phrases.vocabulary):
        symbols, word = _shard_symbols(hashes, words.first, phrases.vocabulary)
        index = FMIndex(symbols)
        low, high = index.search(sliding_window_view(phrases.symbols, phrases.window), phrases.starts)
        counts = high - low
        which = np.repeat(np.arange(len(low)), counts)
        suffixes = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        start = word[index.locate(suffixes)]
        del index  # the largest part of the memory
        np.add.at(change, start, 1)
        np.add.at(change, start + phrases.lengths[which], -1)
        rows = np.searchsorted(words.first, start, side="right") - 1
        for row, phrase in np.unique(np.stack([rows, which], 1), axis=0).tolist():
            items.setdefault(row, set()).update(phrases.ids[k] for k in phrases.of[phrases.first[phrase]:phrases.first[phrase + 1]])
    hit = np.cumsum(change[:-1]) > 0
    listed, starts, ends = _spans(hit, words.first)
    begin = np.repeat(words.first[:-1], np.diff(listed.to_numpy()))
    span = lambda a, b: pa.ListArray.from_arrays(listed, pa.StructArray.from_arrays([pa.array(a), pa.array(b)], names=["start", "end"]))
    # Characters: bytes from the row's start without continuation bytes.
    continued = np.flatnonzero((data & 0xC0) == 0x80)
    row_start = np.repeat(offsets[:-1], np.diff(listed.to_numpy()))
    chars = lambda at: at - row_start - (np.searchsorted(continued, at) - np.searchsorted(continued, row_start))
    no_words = np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)), span(starts - begin, ends - begin),
         span(chars(words.starts[starts]), chars(words.ends[ends - 1])) if len(starts) else span(no_words, no_words),
         pa.array([sorted(items.get(row, ())) for row in range(len(texts))], pa.list_(pa.string()))],
        names=["n_words", "word_spans", "char_spans", "items"])


def _searcher(phrases: Phrases):
    def search(texts: pa.Array, earlier: pa.Array | None = None) -> pa.Array:
        parts = [_search_block(texts.slice(a, b - a), earlier and earlier.slice(a, b - a), phrases) for a, b in blocks(texts, SHARD_BYTES)]
        release_memory()
        return pa.concat_arrays(parts) if parts else pa.array([], _search_block(texts, None, phrases).type)

    first = F.arrow_udf(lambda texts: search(texts), _HITS)
    more = F.arrow_udf(lambda texts, earlier: search(texts, earlier), _HITS)
    return first.asNondeterministic(), more.asNondeterministic()


def with_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", out: str = "leaks", part_bytes: int = PART_BYTES) -> DataFrame:
    """Add the struct column ``out`` to ``docs``: ``n_words``, the merged removal
    spans as word numbers (``word_spans``) and as characters (``char_spans``), and
    the ids of the ``items`` found, as text.  An item without an id is listed as ''.

    The benchmark goes to the tasks in parts of at most ``part_bytes`` (a longer
    item is a part of its own), one search after the other.  A column already
    called ``out`` is replaced."""
    part: list[tuple[str, str]] = []
    size, searched = 0, False
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.coalesce(F.col(item_text), F.lit("")))

    def search() -> None:
        nonlocal docs, searched, part, size
        first, more = _searcher(phrases_of(part))
        docs = docs.withColumn(out, more(F.col(text), F.col(out)) if searched else first(F.col(text)))
        searched, part, size = True, [], 0

    for item, body in items.toLocalIterator():
        if part and size + len(body.encode()) > part_bytes:
            search()
        part.append((item, body))
        size += len(body.encode())
    if part or not searched:
        search()
    return docs


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark phrases cover, and the items they come from."""
    hits = F.col("leaks")
    n_hit = F.aggregate(hits["word_spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (with_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
            .select("doc_id", hits["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.size(hits["items"]).cast("bigint").alias("n_items"),
                    F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))
