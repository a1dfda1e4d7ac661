"""Hashes of the words of a batch of texts, computed on the Arrow buffer.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. All words of a batch are
hashed together with prefix sums over the UTF-8 bytes, so no Python object is
made for a word, and the cost per byte does not depend on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits, one to one."""
    x = np.asarray(x).view(np.uint64) if np.asarray(x).dtype == np.int64 else np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_BYTE_LOWER = _BYTE[LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP: np.ndarray = _powers(_MULTIPLIER, 1)
_DOWN: np.ndarray = _powers(_INVERSE, 1)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if len(_UP) < n:
        size = max(n, BLOCK_BYTES + 1)
        _UP, _DOWN = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
    return _UP[:n], _DOWN[:n]


@dataclass
class Words:
    """The words of a batch in order: hash, row, and byte span in ``data``.

    ``first`` has one entry per row and one more: row r holds the words
    ``first[r]:first[r + 1]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 row offsets; nulls
    are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array) -> Words:
    """Hash the words of every text of a string column."""
    data, bounds = byte_view(texts)
    row_start = np.zeros(len(data) + 1, dtype=bool)
    row_start[bounds] = True
    parts, lo = [], 0
    while lo < len(data):
        hi = _cut(data, row_start, lo, min(lo + BLOCK_BYTES, len(data)))
        parts.append(_hash_block(data, row_start, lo, hi))
        lo = hi
    if parts:
        hashes, start, end = (np.concatenate(x) for x in zip(*parts))
    else:
        hashes, start, end = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return Words(hashes, np.searchsorted(start, bounds), start, end, data)


def _cut(data: np.ndarray, row_start: np.ndarray, lo: int, hi: int) -> int:
    """The last place up to ``hi`` where no word is cut, or else the next."""
    step = 4096
    at = hi
    while at > lo and hi < len(data):
        low = max(lo + 1, at - step)
        free = np.flatnonzero(_SPACE[data[low - 1:at]] | row_start[low:at + 1])
        if len(free):
            return int(low + free[-1])
        at = low - 1
    while hi < len(data) and not (_SPACE[data[hi - 1]] or row_start[hi]):
        hi += 1
    return hi


def _hash_block(data: np.ndarray, row_start: np.ndarray, lo: int, hi: int):
    block = data[lo:hi]
    inside = ~_SPACE[block]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | row_start[lo + 1:hi]
    start = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | row_start[lo + 1:hi]
    end = np.flatnonzero(closes) + 1
    up, down = _tables(hi - lo + 1)
    sums = np.zeros(hi - lo + 1, dtype=np.uint64)
    np.cumsum(_BYTE_LOWER[block] * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start]), start + lo, end + lo


def grams_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words inside a row, with the index of
    each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hashes[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_MULTIPLIER) + words.hashes[k:n + k]
    rows = words.rows
    at = np.flatnonzero(rows[:n] == rows[size - 1:])
    return mix(total[at]), at


def pieces(batches, column: str, size: int = 1 << 22):
    """Cut record batches so that the texts of each piece hold about ``size``
    bytes at most; a longer text makes a piece of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, bounds = byte_view(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + size, side="right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi
