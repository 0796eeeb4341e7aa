"""Vectorised tokenising: words of many texts at once, as 64-bit hashes.

Texts arrive as one Arrow column.  Their UTF-8 bytes are read in place, word
borders come from a table over byte values, and every word gets a polynomial
hash from one running sum over the bytes, so no Python object is made per
word.  Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled on its own.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1_000

_BYTE = np.arange(256)
#: Anything between ASCII blanks (space and 0x09 to 0x0D).
NON_BLANK = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
#: Digits, letters and everything beyond ASCII.
ALPHANUMERIC = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) \
    | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash so that all of its bits depend on all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE)
_VALUE = mixed((_LOWER + 1).astype(np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray  # byte offsets within the slice
    end: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets between them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(from row, to row, bytes, offsets)`` in pieces of about ``size`` bytes, and SLICE_ROWS at most."""
    for begin in range(0, len(column), SLICE_ROWS):
        part = column.slice(begin, SLICE_ROWS)  # only this much is copied at a time
        data, offsets = text_bytes(part)
        row = 0
        while row < len(part):
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield begin + row, begin + to, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
            row = to


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Find and hash the words; ``kind`` says which byte values belong to words."""
    inside = kind[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * power[:len(data)], out=total[1:])
    return Words(np.searchsorted(start, offsets), start, end,
                 mixed((total[end] - total[start]) * inverse[start]))


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive values, one per starting place."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:i + count]
    return mixed(out)
