"""Hashed words and shingles of whole texts, computed on Arrow's own byte buffers.

Spark hands a batch of texts to Python as one buffer of UTF-8 bytes with row
offsets.  These helpers find and hash the words of all texts of a batch with
array arithmetic, so no text becomes a Python string.  A batch is cut into
blocks of whole texts, which bounds the working memory; only a single text
longer than a block makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 1 << 13
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# White space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
# Everything but ASCII letters, digits and the bytes of non-ASCII characters.
NOT_ALNUM = np.ones(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    NOT_ALNUM[_low:_high] = False


def with_columns(schema: StructType, more: str) -> StructType:
    """``schema`` followed by the columns of a declaration such as ``"n long, ids array<int>"``."""
    return StructType(schema.fields + StructType.fromDDL(more).fields)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), starts


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES, rows: int = BLOCK_ROWS) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``rows`` rows that hold at most ``limit`` bytes together, or a single longer row."""
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = max(row + 1, min(row + rows, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1))
        yield row, min(stop, n)
        row = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX1
    h = (h ^ (h >> np.uint64(27))) * _MIX2
    return h ^ (h >> np.uint64(31))


def prefix_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``run_hashes`` hashes any run of 64-bit values at once."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return total, down


def run_hashes(prefix: tuple[np.ndarray, np.ndarray], first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    total, down = prefix
    return mix((total[stop] - total[first]) * down[first] + (stop - first).astype(np.uint64))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_P, _P_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def hash_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE,
               fold: np.ndarray = LOWER, heads: tuple[int, ...] = ()) -> tuple:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``.

    ``breaks`` marks the bytes between words, ``fold`` replaces bytes before
    hashing.  Returns each word's 64-bit hash, its first and its end byte
    (relative to ``offsets[0]``), and for each text the number of its first word,
    with the total at the end.  ``heads`` adds a list: for each length in it, the
    hashes of the words cut to that many bytes.
    """
    base, end = int(offsets[0]), int(offsets[-1])
    part = data[base:end]
    n = len(part)
    inside = np.zeros(n + 1, bool)
    np.logical_not(breaks[part], out=inside[:n])
    cut = np.zeros(n + 1, bool)
    cut[offsets - base] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    first = np.flatnonzero(inside & (~before | cut))
    last = np.flatnonzero(before & (~inside | cut))
    prefix = prefix_hashes(fold[part] if fold.dtype == np.uint64 else fold[part].astype(np.uint64) + np.uint64(1))
    found = run_hashes(prefix, first, last), first, last, np.searchsorted(first, offsets - base)
    return (*found, [run_hashes(prefix, first, np.minimum(last, first + k)) for k in heads]) if heads else found


def hash_shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` words of each text as one hash; a shorter text is one run of all its words.

    Returns the hashes and the row of each.  A text without words has none.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    row = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + firsts[:-1][row]
    stop = np.minimum(start + size, firsts[1:][row])
    h = np.zeros(len(row), np.uint64)
    for k in range(size):
        there = start + k < stop
        word = words[np.minimum(start + k, max(len(words) - 1, 0))] if len(words) else h
        h = np.where(there, mix(h * _P + word + np.uint64(k + 1)), h)
    return h, row
