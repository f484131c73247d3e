"""Finding credentials in texts, linking those that come in several parts.

Strong findings stand on their own:

* ``assign``: a password, secret, token or API key with its value,
* ``access``: a cloud access-key id,
* ``hex``: a long run of lower-case hexadecimal digits.

Weak candidates are common in harmless text, so one is reported only if a
complementary part stands apart from it in the same paragraph:

* ``ident``: a user, login, account or client id with its value; needs a secret,
* ``key``: a long run that keeps changing between digits, capitals and small letters,
  with the lines that carry it on if it is wrapped; needs an identifier or an endpoint,
* ``endpoint``: a URL; needs an identifier and a secret.

What stands inside a URL belongs to the address: it is no key and no one's secret.

The parts are joined by position: each candidate's paragraph is an interval, and binary
searches count the parts of the other kind in it.  No pairs are built.  A null text counts as empty.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from incimart.llm.textbytes import blocks, by_blocks, byte_class, release_memory, runs, utf8_bytes
from incimart.sources.tables import read_table

KINDS = ("assign", "access", "hex", "ident", "key", "endpoint")
KEY_CHARS = 32
# A key changes between digits, capitals and small letters at least once in so many characters; words rarely do.
CHANGE_CHARS = 5
REDACTED = "[REDACTED]"

_VALUE = rb"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)" + _VALUE + rb"([A-Za-z0-9+/_.=-]+)", re.I)
_IDENT = re.compile(rb"(username|user|login|account|client_?id)" + _VALUE + rb"([A-Za-z0-9_.@-]+)", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_URL_REST = re.compile(rb"://[^\x00-\x20\"'<>]+")
# What carries a wrapped key on: a line break, as such or escaped, perhaps between string
# literals, then a long line, or a last one that is padded, mixed or before an end mark.
_NEXT_LINE = re.compile(
    rb"""(?:(?:(?:\\r)?\\n)?["']?[\x20\t]*[+,\\]?[\x20\t]*\r?\n[\x20\t]*["']?|(?:\\r)?\\n)"""
    rb"""(?:(?=[a-z0-9+/=_-]*[A-Z])(?=[A-Z0-9+/=_-]*[a-z])[A-Za-z0-9+/=_-]{32,}"""
    rb"""|[A-Za-z0-9+/_-]+={1,2}(?=["'\\\s]|\Z)"""
    rb"""|(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]+(?=["'\\\r\n]|\Z)"""
    rb"""|[A-Za-z0-9+/]+(?=(?:\\r)?\\n-----|\r?\n[\x20\t]*-----))""")
_HEX = byte_class(lambda b: chr(b) in "0123456789abcdef")
_KEY = byte_class(lambda b: chr(b).isalnum() and b < 128 or chr(b) in "+/=_-")
# 1 for digits, 2 for capitals, 3 for small letters, else 0.
_LETTER_KIND = np.fromiter((1 * (48 <= b <= 57) + 2 * (65 <= b <= 90) + 3 * (97 <= b <= 122) for b in range(256)), np.int8, 256)

_FINDINGS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))


def _find_all(data: bytes, *words: bytes) -> list[int]:
    """Ascending places of any of the words."""
    found = []
    for word in words:
        at = data.find(word)
        while at >= 0:
            found.append(at)
            at = data.find(word, at + 1)
    return sorted(found)


def _matches(pattern: re.Pattern, data: bytes, places: list[int], offsets: np.ndarray) -> list[re.Match]:
    """Leftmost matches that start at one of ``places``, do not overlap and stay in their row."""
    found, free = [], 0
    for at, end in zip(places, offsets[np.searchsorted(offsets, places, side="right")].tolist()):
        if at >= free and (m := pattern.match(data, at, end)):
            found.append(m)
            free = m.end()
    return found


def _whole_keys(keys: list[tuple[int, int]], data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Keys with the lines that carry them on, each wrapped key as one."""
    whole, done = [], 0
    for start, end in keys:
        if start >= done:
            row_end = int(offsets[np.searchsorted(offsets, start, side="right")])
            while m := _NEXT_LINE.match(data, end, row_end):
                end = m.end()
            whole.append((start, end))
            done = end
    return whole


def _mixed(spans: np.ndarray, array: np.ndarray) -> np.ndarray:
    """Which spans have all kinds of letters and change between them often."""
    kinds = _LETTER_KIND[array]
    changes = np.concatenate([[0, 0], np.cumsum((kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0))])
    often = (changes[spans[:, 1]] - changes[np.minimum(spans[:, 0] + 1, len(array))]) * CHANGE_CHARS >= spans[:, 1] - spans[:, 0]
    return often & np.array([len(np.setdiff1d((1, 2, 3), kinds[a:b])) == 0 for a, b in spans], bool)


def _overlaps(spans: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """How many parts overlap each span.  The parts' starts and ends are each in order."""
    return np.searchsorted(parts[:, 0], spans[:, 1]) - np.searchsorted(parts[:, 1], spans[:, 0], side="right")


def _spans(texts: pa.Array) -> list[np.ndarray]:
    """Per kind, an array of (start, end) byte positions in the block."""
    array, offsets = utf8_bytes(texts)
    data = array.tobytes()
    lower = data.lower()
    assign = [m.span() for m in _matches(_ASSIGN, data, _find_all(lower, b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey"), offsets)
              if len(m[2]) >= 12]
    access = [m.span() for m in _matches(_ACCESS, data, _find_all(data, b"AKIA"), offsets) if len(m[0]) >= 18]
    long = lambda kind, least: np.stack([(r := runs(kind[array], offsets)).starts, r.ends], 1)[r.ends - r.starts >= least]
    hexes = long(_HEX, 16)
    idents = [m.span() for m in _matches(_IDENT, data, _find_all(lower, b"username", b"user", b"login", b"account", b"client_id", b"clientid"), offsets)
              if len(m[2]) >= 3]
    urls = []
    for m in _matches(_URL_REST, data, _find_all(data, b"://"), offsets):
        start = m.start()
        floor = offsets[np.searchsorted(offsets, start, side="right") - 1]
        while start > floor and (data[start - 1:start].isalnum() or data[start - 1] in b"+.-"):
            start -= 1
        if start < m.start():
            urls.append((start, m.end()))
    urls = np.array(urls, np.int64).reshape(-1, 2)
    keys = long(_KEY, KEY_CHARS)
    keys = keys[_overlaps(keys, urls) == 0]
    keys = _whole_keys(keys[_mixed(keys, array)].tolist(), data, offsets)
    found = [np.array(x, np.int64).reshape(-1, 2) for x in (assign, access, hexes, idents, keys, urls)]
    return _linked(found, data, offsets)


def _linked(found: list[np.ndarray], data: bytes, offsets: np.ndarray) -> list[np.ndarray]:
    """Drop weak candidates without a complementary part in their paragraph."""
    assign, access, hexes, idents, keys, urls = found
    breaks = np.union1d(offsets, _find_all(data, b"\n\n", b"\n\r\n"))
    ordered = lambda *spans: np.sort(np.concatenate(spans), axis=0)  # starts and ends, each by size
    secrets, names = ordered(assign, hexes[_overlaps(hexes, urls) == 0], keys), ordered(access, idents)

    def near(spans: np.ndarray, parts: np.ndarray) -> np.ndarray:
        paragraph = np.searchsorted(breaks, spans[:, 0], side="right")
        scopes = np.stack([breaks[paragraph - 1], breaks[np.minimum(paragraph, len(breaks) - 1)]], 1)
        return _overlaps(scopes, parts) > _overlaps(spans, parts)

    return [assign, access, hexes, idents[near(idents, secrets)], keys[near(keys, names) | near(keys, urls)],
            urls[near(urls, names) & near(urls, secrets)]]


def _find_block(texts: pa.Array) -> pa.Array:
    array, offsets = utf8_bytes(texts)
    found = _spans(texts)
    kinds = np.repeat(np.arange(len(KINDS)), [len(x) for x in found])
    spans = np.concatenate(found)
    order = np.lexsort((kinds, spans[:, 0]))
    kinds, spans = kinds[order], spans[order]
    rows = np.searchsorted(offsets, spans[:, 0], side="right") - 1
    # Bytes -> code points: leave out the continuation bytes before each place.
    if len(spans):
        continued = np.concatenate([[0], np.cumsum((array & 0xC0) == 0x80)])
        begin = offsets[rows][:, None]
        spans = spans - begin - (continued[spans] - continued[begin])
    values = pa.StructArray.from_arrays(
        [pa.array(np.array(KINDS, object)[kinds], pa.string()), pa.array(spans[:, 0]), pa.array(spans[:, 1])], names=["kind", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32)), values)


@F.arrow_udf(_FINDINGS)
def find_credentials(texts: pa.Array) -> pa.Array:
    """Column function: the findings of each text by start, then kind."""
    return by_blocks(texts, _find_block)


def _redact_block(texts: pa.Array, findings: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts.to_pylist(), findings.to_pylist()):
        if text and spans:
            parts, at = [], 0
            for s in spans:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], REDACTED]
                at = max(at, s["end"])
            text = "".join(parts) + text[at:]
        out.append(text)
    return pa.array(out, pa.string())


@F.arrow_udf(StringType())
def redact(texts: pa.Array, findings: pa.Array) -> pa.Array:
    """Column function: the text with every finding replaced by ``REDACTED``;
    findings that overlap are replaced as one.  A null text stays null."""
    parts = [_redact_block(texts.slice(a, b - a), findings.slice(a, b - a)) for a, b in blocks(texts)]
    release_memory()
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = (read_table(spark, data_dir, "documents")
             .select("doc_id", find_credentials.asNondeterministic()(F.col("text")).alias("found")))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strong = F.filter("found", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(strong), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
