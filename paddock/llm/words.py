"""Words of whole Arrow string columns, split and hashed with numpy instead of one Python string each.

A word is a run of bytes other than space and the control characters tab to carriage return
(``[^\\x20\\x09-\\x0D]+``); in UTF-8 these bytes never occur inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
# Texts are handled in slices of about this many bytes, so that memory follows the slice, not the batch.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FACTOR = mix(np.arange(1001, 1129, dtype=np.uint64) * _BASE) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (``up``) or of its inverse (``down``)."""
    if len(_powers[way]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if way == "up" else _INVERSE)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


class Words(NamedTuple):
    """The words of consecutive texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; null counts as empty. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        raw = _LOWER[raw]
    space = _SPACE[raw]
    edge = np.ones(len(raw) + 1, bool)  # a word may begin here, or end before here
    edge[1:-1] = space[:-1]
    edge[at] = True
    start = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space
    edge[at] = True
    end = np.flatnonzero(~space & edge[1:]) + 1
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _power("up", len(raw)), out=total[1:])
    hashed = mix((total[end] - total[start]) * _power("down", len(raw) + 1)[start] + (end - start).astype(np.uint64))
    return Words(raw, np.searchsorted(start, at), start, end, hashed)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about SLICE_BYTES of text, one row at least."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).cumsum()
    row = 0
    while row < len(batch):
        done = size[row - 1] if row else 0
        last = max(row + 1, int(np.searchsorted(size, done + SLICE_BYTES, "right")))
        yield batch.slice(row, last - row)
        row = last


def grams(words: Words, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each word on; runs that cross into the next text are hashed too."""
    count = max(len(words.hash) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += words.hash[k:k + count] * _FACTOR[k]
    return mix(total)


def inside(words: Words, n: int) -> np.ndarray:
    """For each word, whether the ``n`` words from it on lie within its text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(len(words.hash)) + n <= last


def long_lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An array<long> column whose row ``i`` holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64), pa.int64()))
