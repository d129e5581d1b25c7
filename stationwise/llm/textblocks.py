"""Vectorised views of text columns inside Spark tasks.

An Arrow text column is one byte buffer with offsets, so words and their hashes
are computed for a slice of many documents at once, without a loop over rows.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# White space that parts words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\v\f\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_rng = np.random.default_rng(20250101)
_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def unmix(x: np.ndarray) -> np.ndarray:
    """Undo :func:`mix`."""
    x = x ^ (x >> np.uint64(33))
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        x = x * np.uint64(pow(factor, -1, 1 << 64))
        x ^= x >> np.uint64(33)
    return x


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and, for n rows, n + 1 offsets into them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # a column without rows has no chunk to combine
        column = pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch | pa.Table, text: str = "text",
           most: int = SLICE_BYTES) -> Iterator:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    _, at = flat(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(at, at[first] + most, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def words(data: np.ndarray, at: np.ndarray, spaces: bytes = SPACES
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every word; words never cross rows."""
    table = np.ones(256, bool)
    table[list(spaces)] = False
    inside = np.concatenate([[False], table[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return np.searchsorted(at, starts, "right") - 1, starts, ends


def prefix_sums(data: np.ndarray, fold: bool) -> np.ndarray:
    """Running polynomial hash of the bytes; ``fold`` treats A-Z as a-z."""
    if len(_powers[0]) < len(data) + 1:
        for k, base in enumerate((_BASE, _INVERSE)):
            grown = np.full(len(data) + 1, base)
            grown[0] = 1
            _powers[k] = np.cumprod(grown)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTES)[data] * _powers[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, the same wherever the span stands."""
    return mix((sums[ends] - sums[starts]) * _powers[1][starts]
               + (ends - starts).astype(np.uint64))


def word_hashes(column, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word of a text column, in text order."""
    data, at = flat(column)
    rows, starts, ends = words(data, at)
    return rows, span_hashes(prefix_sums(data, fold), starts, ends)


def ids_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Integer ids as int64; a null id sorts after every other."""
    return np.asarray(column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max))
