"""Search a set of query vectors against all vectors, shard by shard; the index of a shard is given."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.store import written

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
BLOCKS_AT_ONCE = 32  # that a task holds beside the index of a shard


def usable(df: DataFrame, key: str, vector: str, each: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """(id, vector) with double components, ``each`` applied; leaves out vectors with null or non-finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    doubles = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return doubles.where(F.coalesce((F.size("vector") > 0) & F.forall("vector", finite), F.lit(False))).select(
        "id", F.transform("vector", lambda x: each(x).cast("double") + 0.0).alias("vector"))


def _packed(df: DataFrame, group: str, pack: Callable[[np.ndarray, np.ndarray], Any]) -> DataFrame:
    """One row (size, ``group``, packed) for the vectors of each size and group, in order of their ids."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        size = table.column("size")[0].as_py()
        data = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        packed = pickle.dumps(pack(table.column("id").to_numpy(), data))
        return pa.table({"size": pa.array([size], pa.int32()), group: table.column(group)[:1],
                         "packed": pa.array([packed], pa.binary())})

    sized = df.withColumn("size", F.size("vector"))
    return sized.groupBy("size", group).applyInArrow(run, f"size int, {group} long, packed binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, build: Callable[[np.ndarray, np.ndarray], Any],
            probe: Callable[[Any, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]],
            score: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``vectors`` for each of ``queries``, ties by id.

    ``build(ids, data)`` makes the index of a shard; ``probe(index, ids, data, k)`` returns the ids of
    queries and vectors and the scores of at least the best ``k`` for each query but itself. Of equal
    vectors only the ``k + 1`` with the least ids can appear in a result, so no more are indexed. Only
    vectors of the same length are compared. ``score`` is the type of the result's score.
    """
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    vectors = written(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    shards = -(-max(vectors.count(), 1) // SHARD_ROWS)
    blocks = -(-max(queries.count(), 1) // BLOCK_ROWS)
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    index = written(_packed(vectors.withColumn("shard", spread(shards)), "shard", build), "vector-index")
    asked = _packed(queries.withColumn("block", spread(blocks)), "block", lambda ids, data: (ids, data))
    parts = -(-blocks // BLOCKS_AT_ONCE)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = index.withColumn("part", each(parts))
    asked = asked.withColumn("part", F.col("block") % parts).withColumn("shard", each(shards))

    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        if not one.num_rows or not other.num_rows:
            return pa.table({})
        tree = pickle.loads(one.column("packed")[0].as_buffer())
        found = [probe(tree, *pickle.loads(block.as_buffer()), k) for block in other.column("packed")]
        return pa.table([np.concatenate(column) for column in zip(*found)], ["query_id", "vec_id", "score"])

    # A join would repeat each index for every block, or collect all copies of the blocks to broadcast them.
    keys = ["size", "shard", "part"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
