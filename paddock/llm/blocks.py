"""Vectors packed into blocks, and work on pairs of blocks that meet in a task of their own."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.store import written


def finite(vector: str) -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    each = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, each), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(df: DataFrame, rows: int, pack: Callable[[pa.Table], Any]) -> tuple[DataFrame, int]:
    """Blocks (size, block, packed) of about ``rows`` rows each, written, and their number for each length.

    ``df`` has the columns id and vector. A row's block follows from its id; ``pack`` gets a block's rows in
    order of their ids. Blocks hold vectors of one length.
    """
    count = -(-max(df.count(), 1) // rows)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        data = pickle.dumps(pack(table))
        return pa.table({"size": table.column("size")[:1], "block": table.column("block")[:1], "packed": pa.array([data], pa.binary())})

    keyed = df.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    return written(keyed.groupBy("size", "block").applyInArrow(run, "size int, block long, packed binary"), "blocks"), count


def paired(left: tuple[DataFrame, int], right: tuple[DataFrame, int], work: Callable[[Any, Any], pa.Table],
           schema: str, distinct: bool = False) -> DataFrame:
    """``work`` for every block of ``left`` with every one of ``right``; with ``distinct`` not for blocks of equal number.

    A task holds one pair at a time, however many blocks there are.
    """
    (left, n_left), (right, n_right) = left, right
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = left.withColumnRenamed("block", "a").withColumn("b", numbers(n_right))
    right = right.withColumnRenamed("block", "b").withColumn("a", numbers(n_left))
    if distinct:
        left, right = left.where("a != b"), right.where("a != b")

    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        if not one.num_rows or not other.num_rows:
            return pa.table({})
        return work(*(pickle.loads(t.column("packed")[0].as_buffer()) for t in (one, other)))

    keys = ["size", "a", "b"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)
