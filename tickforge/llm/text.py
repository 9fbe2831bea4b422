"""Text columns as numpy arrays, for operators that work on bytes or words.

Arrow keeps a text column as one run of UTF-8 bytes with offsets. These helpers
view that run directly, so a whole slice of documents is handled by a few array
operations instead of a loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

SLICE_BYTES = 4 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Span hashes are taken modulo the prime 2**61 - 1. Modulo 2**64, some different texts of a
# thousand letters and more would have equal hashes whatever the base.
_PRIME = np.uint64((1 << 61) - 1)
_BASE = 0x1A6D5B3C9E27F48B
_LOW, _HALF, _LOW_TOP = np.uint64((1 << 31) - 1), np.uint64(31), np.uint64((1 << 30) - 1)
# Hashes are worked out in steps that fit the processor's cache.
_STEP = 1 << 15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in one array, and where each begins; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def numbered(docs: DataFrame) -> DataFrame:
    """The same rows with their columns named c0, c1 and so on, so that no name can clash."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))


def named(rows: DataFrame, columns: list[str]) -> list[Column]:
    """The columns of ``numbered`` rows under their first names."""
    return [rows[f"c{i}"].alias(name) for i, name in enumerate(columns)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _rest(x: np.ndarray) -> np.ndarray:
    """Values below 2**64 modulo the prime."""
    x = (x & _PRIME) + (x >> np.uint64(61))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime, from halves of 31 bits."""
    a1, a0, b1, b0 = a >> _HALF, a & _LOW, b >> _HALF, b & _LOW
    middle = a1 * b0 + a0 * b1
    return _rest(np.uint64(2) * a1 * b1 + (middle >> np.uint64(30)) + ((middle & _LOW_TOP) << _HALF) + a0 * b0)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo the prime and of its inverse, n at least."""
    global _powers
    while len(_powers[0]) < n:
        size = len(_powers[0])
        _powers = tuple(
            np.concatenate([known, _times(known, np.uint64(pow(base, size, int(_PRIME))))])
            for known, base in zip(_powers, (_BASE, pow(_BASE, -1, int(_PRIME))))
        )
    return _powers


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial hash of every beginning of a sequence of bytes or code points, the empty one first."""
    powers, _ = power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    for start in range(0, len(values), _STEP):
        stop = min(start + _STEP, len(values))
        terms = _times(values[start:stop].astype(np.uint64) + np.uint64(1), powers[start:stop])
        high = np.cumsum(terms >> _HALF)
        total = ((high & _LOW_TOP) << _HALF) + (high >> np.uint64(30)) + np.cumsum(terms & _LOW) + sums[start]
        sums[start + 1 : stop + 1] = _rest(total)
    return sums


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans from the hashes of beginnings; equal spans have equal ones wherever they stand."""
    _, inverse = power_tables(len(sums))
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _STEP):
        a, b = starts[i : i + _STEP], ends[i : i + _STEP]
        out[i : i + _STEP] = _times(_rest(sums[b] + _PRIME - sums[a]), inverse[a])
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of byte spans."""
    return mix(between(prefix_hashes(data), starts, ends))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of bytes between ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACES[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Consecutive values as list entries of the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
