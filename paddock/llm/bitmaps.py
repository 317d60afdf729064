"""Sets of 64-bit hashes over a whole table, as bitmaps of fixed size that every task can hold.

A bitmap may hold more than was added, never less. So it can rule out work, but decides no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.store import squeezed, unsqueezed

BITS = 27
PARTS = 4096  # of a few KB each, so that no batch of them is large
SENT = 256  # parts that leave a task together
_ROWS = "part int, once binary, twice binary"


class Bitmap:
    """A set of hashes by their leading bits."""

    def __init__(self, data: np.ndarray | None = None):
        self.data = np.zeros(1 << (BITS - 3), np.uint8) if data is None else data

    @staticmethod
    def _at(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit = hashes >> np.uint64(64 - BITS)
        return (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.data, *self._at(hashes))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at, bit = self._at(hashes)
        return self.data[at] & bit > 0


def _rows(parts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of (part, once, twice) in small batches."""
    for some in batched(parts, SENT):
        part, once, twice = zip(*some)
        bits = [pa.array(map(squeezed, x), pa.binary()) for x in (once, twice)]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *bits], ["part", "once", "twice"])


def gather(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int = 1) -> Bitmap:
    """The hashes that ``hashes`` gives for the batches of ``df``: all, or with ``least`` 2 those given twice."""

    def found(batches):
        once, twice = Bitmap(), Bitmap()
        for batch in batches:
            for some in hashes(batch):
                some, counts = np.unique(some, return_counts=True)
                twice.add(some[(counts > 1) | once.holds(some)])
                once.add(some)
        halves = zip(once.data.reshape(PARTS, -1), twice.data.reshape(PARTS, -1))
        yield from _rows((part, *bits) for part, bits in enumerate(halves) if bits[0].any())

    def merged(batches):
        parts: dict[int, tuple] = {}
        for batch in batches:
            for part, *bits in zip(*batch.columns):
                part, (once, twice) = part.as_py(), (unsqueezed(b.as_buffer(), np.uint8) for b in bits)
                if before := parts.get(part):
                    once, twice = before[0] | once, before[1] | twice | (before[0] & once)
                parts[part] = once, twice
        yield from _rows((part, *bits) for part, bits in parts.items())

    rows = df.mapInArrow(found, _ROWS).repartition("part").mapInArrow(merged, _ROWS)
    parts = rows.select("part", "once" if least == 1 else "twice").collect()
    out = Bitmap()
    for part, bits in parts:
        out.data.reshape(PARTS, -1)[part] = unsqueezed(bits, np.uint8)
    return out
