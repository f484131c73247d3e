"""Compact arrays for shuffles.

Tasks that exchange many sorted numbers send them as one binary value for each
pair of sender and receiver, which takes a fraction of the space of single rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers: equal bytes of all values lie together."""
    raw = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(blob: bytes) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    raw = pa.decompress(blob[8:], decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, n).T).view("<i8").reshape(-1)


def pack_sorted(values: np.ndarray) -> bytes:
    """``pack`` for rising values, by their differences."""
    return pack(np.diff(values, prepend=0))


def unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob))
