"""Words of whole Arrow text columns as NumPy arrays, without a Python loop per row.

A column's UTF-8 bytes are one long array; a word is a run of bytes other than
space and \\x09-\\x0D inside one row.  Words, and runs of words, are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# For work that combines nothing within a slice: arrays of 8 bytes for each byte of text stay small.
SMALL_SLICE_BYTES = 512 << 10
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_SYMBOLS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CRC_STEPS = np.array([~crc32(bytes([i]), 0xFFFFFFFF) & 0xFFFFFFFF for i in range(256)], np.uint32)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Row, byte range and hash of every word, in text order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (NULL is empty) and where each row's bytes begin and end."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mixed(keys: np.ndarray) -> np.ndarray:
    """The hashes with every input bit spread over all output bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def running_hash(data: np.ndarray) -> np.ndarray:
    """A hash of every prefix of the bytes, from which ``hash_of`` takes the hash of any part."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * _power(_BASE, len(data)), out=total[1:])
    return total


def hash_of(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the bytes from ``start`` to ``end``, wherever they stand."""
    return mixed((total[end] - total[start]) * _power(_INVERSE, len(total))[start])


def words(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> Words:
    """Every word of the rows that ``text_bytes`` gave; ``is_gap`` tells which of the 256 bytes part words."""
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty, np.zeros(0, np.uint64))
    gap = is_gap[data]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    before[offsets[:-1][offsets[:-1] < n]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    start, end = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, hash_of(running_hash(data), start, end))


def crc32_of_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte run, continued from the CRC-32 ``before`` it."""
    order = np.argsort(start - end, kind="stable")
    start, length, state = start[order], (end - start)[order], ~before[order]
    long = int(np.searchsorted(-length, -64, "right"))
    for i in range(int(length[long]) if long < len(length) else 0):
        live = slice(long, int(np.searchsorted(-length, -i)))
        state[live] = _CRC_STEPS[(state[live] ^ data[start[live] + i]) & 255] ^ (state[live] >> np.uint32(8))
    state = ~state
    for i in range(long):
        state[i] = crc32(data[start[i] : start[i] + length[i]], int(state[i]))
    found = np.empty_like(state)
    found[order] = state
    return found


def runs(keys: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one row."""
    count = len(keys) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + keys[i : i + count]
    first = np.flatnonzero(row[:count] == row[size - 1 :])
    return first, mixed(total[first])


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs or the sum of its weights."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    if weights is None:
        return keys[first], np.diff(np.r_[first, len(keys)])
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights[:0]


def per_row(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The sum of the values of each row."""
    return np.bincount(row, weights=values, minlength=rows)
