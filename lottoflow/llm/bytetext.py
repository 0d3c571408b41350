"""NumPy views of Arrow text columns: words, lines and hashes of any byte span, without a loop over words.

Texts are handled as UTF-8 bytes in blocks of whole rows. Span hashes come from
one running polynomial per block, so the hash of any span costs a subtraction
and a multiplication. They are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashing takes about fifty times a block's size in memory, so blocks are small.
BLOCK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``limit`` bytes; null counts as empty.

    A row longer than the limit makes a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, values[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ahead = np.full(size, BASE, np.uint64)
    back = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    ahead[0] = back[0] = 1
    return np.cumprod(ahead), np.cumprod(back)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BLOCK_BYTES + 1)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each.

    Only those for a block are kept: a worker would hold 16 bytes for each byte of the longest text it ever met.
    """
    return _block_powers() if size <= BLOCK_BYTES + 1 else _powers(size)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that neighbouring inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the block's polynomial, for :func:`span_hash`."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0][:len(data)], out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span [start, end); equal spans have equal hashes wherever they stand."""
    return mix((running[end] - running[start]) * powers(len(running))[1][start])


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, per-row word offsets) of all words: runs without ASCII white space, never across rows."""
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of each item, from per-row item offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_by_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``width`` words inside one row."""
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = len(hashes) - width + 1
    total = hashes[:count].copy()
    for k in range(1, width):
        total = total * np.uint64(BASE) + hashes[k:k + count]
    inside = np.flatnonzero(rows[:count] == rows[width - 1:])
    return inside, mix(total[inside])
