"""Approximate nearest neighbours by cosine with vantage-point trees, one for each shard of the vectors.

On vectors of length one, cosine order is distance order. Each node of a tree has a vantage point and a
radius that halves its vectors into inner and outer ones. A search enters the half the query lies in,
and the other half only if the triangle inequality allows better vectors there. ``care`` scales what
counts as allowed: at 1 the search is exact, below it fewer halves are entered.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.vectors import nearest, usable

LEAF = 512
CARE = 0.7
SLACK = 1e-9  # keeps rounding errors from cutting ties


def _unit(data: np.ndarray) -> np.ndarray:
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def build(ids: np.ndarray, data: np.ndarray) -> dict:
    """The tree over ``data``: nodes are (vantage row, radius, inner, outer), leaves are arrays of rows."""
    unit = _unit(data)
    random = np.random.default_rng(len(ids))

    def node(rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        vantage = rows[random.integers(len(rows))]
        distance = np.linalg.norm(unit[rows] - unit[vantage], axis=1)
        radius = float(np.median(distance))
        inner = distance <= radius
        if inner.all():  # more than half are as far from the vantage point as any
            return rows
        return vantage, radius, node(rows[inner]), node(rows[~inner])

    return {"ids": ids, "data": data, "root": node(np.arange(len(ids)))}


def search(tree: dict, ids: np.ndarray, data: np.ndarray, k: int, care: float = CARE):
    """Query ids, vector ids and cosines of the best vectors found for each query."""
    unit, known = _unit(data), _unit(tree["data"])
    keep = 2 * k + 2  # more than k, so that rounding cannot decide between ties
    best = np.full((len(ids), keep), np.inf)
    rows = np.full((len(ids), keep), -1)

    def visit(node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if isinstance(node, np.ndarray):
            distance = np.sqrt(np.maximum(2 - 2 * unit[asked] @ known[node].T, 0))
            distance[ids[asked][:, None] == tree["ids"][node]] = np.inf
            joined = np.concatenate([best[asked], distance], axis=1)
            taken = np.argpartition(joined, keep - 1, axis=1)[:, :keep]
            at = np.concatenate([rows[asked], np.broadcast_to(node, distance.shape)], axis=1)
            best[asked], rows[asked] = np.take_along_axis(joined, taken, 1), np.take_along_axis(at, taken, 1)
            return
        vantage, radius, *halves = node
        gap = np.linalg.norm(unit[asked] - known[vantage], axis=1) - radius
        inside = gap <= 0
        for side, first in ((inside, 0), (~inside, 1)):
            visit(halves[first], asked[side])
            worst = np.partition(best[asked[side]], k - 1, axis=1)[:, k - 1]
            visit(halves[1 - first], asked[side][np.abs(gap[side]) <= care * worst + SLACK])

    visit(tree["root"], np.arange(len(ids)))
    query, place = np.nonzero(np.isfinite(best))
    found = rows[query, place]
    a, b = data[query], tree["data"][found]
    cosine = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return ids[query], tree["ids"][found], cosine


def most_similar(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 5, care: float = CARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest cosine found for each query but itself.

    Vectors that are null, empty or zero, or have null or non-finite components, take no part as query or
    candidate. Ties go to the smaller id, repeated vectors are candidates of their own, and with fewer
    than ``k`` candidates all are returned.
    """
    scaled = lambda df: usable(df, key, vector).where(F.exists("vector", lambda x: x != 0))
    return nearest(scaled(vectors), scaled(queries), k, build,
                   lambda tree, ids, data, k: search(tree, ids, data, k, care), "double")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings most like each fiftieth one, among all."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return most_similar(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding")
