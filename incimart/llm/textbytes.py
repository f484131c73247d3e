"""Word runs, hashes and windows over whole Arrow string columns.

The texts of a column lie one after the other in a single UTF-8 buffer.  These
helpers find words, hash them and compare windows of words for all texts of a
block at once with numpy, instead of looping over words in Python.  A null
text counts as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this many bytes, which bounds a task's
# working memory (some forty bytes per byte of text).  A longer text is a block of its own.
BLOCK_BYTES = 1 << 20


class Runs(NamedTuple):
    """Byte runs in text order; ``first[r]`` is the index of row r's first run
    and ``first[-1]`` the number of runs."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_class(pattern: Callable[[int], bool]) -> np.ndarray:
    """Lookup table telling which of the 256 byte values satisfy ``pattern``."""
    return np.fromiter((pattern(b) for b in range(256)), bool, 256)


# Bytes of white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = byte_class(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
# A-Z become a-z; every other byte stays.
LOWER = np.fromiter((b + 32 if 65 <= b <= 90 else b for b in range(256)), np.uint8, 256)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each row (one more than rows)."""
    column = pc.fill_null(column.cast(pa.string()), "")
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (start, end) whose texts hold at most ``block_bytes``
    together, or a single longer text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield start, end
        start = end


def release_memory() -> None:
    """Give freed memory back to the system.  Python workers live on after a task, so what
    they keep is missing for the tasks and executors beside them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def by_blocks(column: pa.Array, work: Callable[[pa.Array], pa.Array], block_bytes: int = BLOCK_BYTES) -> pa.Array:
    """Apply ``work`` to the column block by block."""
    parts = [work(column.slice(a, b - a)) for a, b in blocks(column, block_bytes)]
    out = pa.concat_arrays(parts) if parts else work(column)
    release_memory()
    return out


def runs(inside: np.ndarray, offsets: np.ndarray) -> Runs:
    """Maximal runs of true bytes that do not cross a row."""
    n = len(inside)
    begins, finishes = inside.copy(), inside.copy()
    if n:
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        row_starts, row_ends = offsets[:-1][offsets[:-1] < n], offsets[1:][offsets[1:] > 0] - 1
        begins[row_starts] = inside[row_starts]
        finishes[row_ends] = inside[row_ends]
    starts = np.flatnonzero(begins)
    return Runs(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mixing function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def factors(n: int, seed: int = 0) -> np.ndarray:
    """``n`` odd pseudo-random 64-bit factors; a longer table starts with the
    shorter one."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte run; equal runs hash alike
    wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = (ends - starts).astype(np.int64)
    before = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum(), dtype=np.int32) - np.repeat(before.astype(np.int32), lengths)
    values = data[place + np.repeat(starts.astype(np.int32), lengths)].astype(np.uint64) + np.uint64(1)
    values *= factors(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, before) + lengths.astype(np.uint64))


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Indices of runs that begin a window of ``size`` runs inside one row."""
    if not first[-1]:
        return np.zeros(0, np.int64)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= size)


def hash_windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` consecutive run hashes at each start."""
    total = np.zeros(len(starts), np.uint64)
    for k, factor in enumerate(factors(size, seed=1)):
        total += hashes[starts + k] * factor
    return mix(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def sum_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's index range."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
