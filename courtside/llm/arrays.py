"""Whole columns of text as numpy arrays: words and their hashes without a Python object per word.

Arrow hands over a text column as one UTF-8 buffer with row offsets. The functions here find words and
hash them with a handful of array operations over that buffer, a block of rows at a time, so that memory
stays bounded by the block (or by the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
IN_WORD = (_BYTES >= 128) | ((LOWER >= 97) & (LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
#: Bytes of white-space-separated words.
IN_TOKEN = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the row offsets into them; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``size`` bytes each, or a single row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    return _powers(base, 1 << max(10, (count - 1).bit_length()))[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``member`` bytes; no run crosses from one row to the next."""
    inside = member[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] & inside[:-1]
    edge[offsets] = False
    inside_start = inside & ~edge[:-1]
    inside_end = inside & ~edge[1:]
    return np.flatnonzero(inside_start), np.flatnonzero(inside_end) + 1


def hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``values[start:end]``, from prefix sums of a polynomial."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = IN_WORD):
    """Lower-cased words of a block: their hashes, starts, ends, and the rows' offsets into these arrays."""
    starts, ends = spans(data, offsets, member)
    return hashes(LOWER[data], starts, ends), starts, ends, np.searchsorted(starts, offsets)


def windows(word_hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and the word each begins at."""
    first = np.arange(max(0, len(word_hashes) - width + 1))
    row_end = np.repeat(rows[1:], np.diff(rows))[:len(first)]
    first = first[first + width <= row_end]
    return hashes(word_hashes, first, first + width), first
