"""Vectorized word and window hashing over Arrow string columns.

A word is a maximal run of characters other than ASCII white space. Names of words and word
sequences are 64-bit hashes of their bytes, so equal sequences get equal names in every task
without any exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_NAMES = _rng.integers(1, 2**63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finalizer that spreads every input bit over the whole word."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the process and grown when needed."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = 1 << max(20, int(size - 1).bit_length())
        table = np.full(size, base, U64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, ends


def word_chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of whole texts, a few texts at a time.

    Yields (first row, end row, word hashes, word bounds per row, word starts, word ends); the
    starts and ends are byte positions in the column's buffer. With `lower`, A-Z hash as a-z.
    """
    data, ends = text_buffers(column)
    n = len(ends) - 1
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, n)
        lo, hi = int(ends[row]), int(ends[stop])
        part = data[lo:hi]
        inside = np.zeros(hi - lo + 2, bool)
        inside[1:-1] = ~_IS_SPACE[part]
        breaks = np.zeros(hi - lo + 1, bool)
        breaks[ends[row:stop + 1] - lo] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
        names = _BYTE_NAMES[_LOWER[part] if lower else part]
        names *= _power_table(_BASE, len(part))[:len(part)]
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(names, out=sums[1:])
        words = mix((sums[stops] - sums[starts]) * _power_table(_BASE_INVERSE, len(part))[starts]
                    + (stops - starts).astype(U64))
        yield row, stop, words, np.searchsorted(starts, ends[row:stop + 1] - lo), starts + lo, stops + lo
        row = stop


_STEPS = [U64(int(x) | 1) for x in np.random.default_rng(7).integers(1, 2**63, 64)]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words of a chunk (row bounds are the caller's)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    if size <= 8:
        total = words[:n] * _STEPS[0]
        for k in range(1, size):
            total += words[k:k + n] * _STEPS[k]
        return mix(total)
    sums = np.zeros(len(words) + 1, U64)
    np.cumsum(words * _power_table(_BASE, len(words))[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * _power_table(_BASE_INVERSE, len(words))[:n])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans `data[start:end]`."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_NAMES[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts] + (ends - starts).astype(U64))
