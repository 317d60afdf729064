"""Exact top-k search by inner product with M-trees, one for each shard of the vectors.

An M-tree keeps vectors in pages. Every entry of a page has its distance to the page's centre, and entries
that lead to further pages have a covering radius as well. For a query q and a vector x at distance r or
less from c, ``q.x <= q.c + |q| r``. So the search opens pages by their best possible score, ends when
none can improve the result, and by the stored distances skips most entries before computing a product.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.vectors import nearest, usable

PAGE = 512
MARGIN = 1e-9  # relative; keeps rounding errors of distances from cutting a result


def build(ids: np.ndarray, data: np.ndarray) -> dict:
    """The tree over ``data``. Pages are (entries, to_centre, radii, children); leaves have no radii and children."""
    random = np.random.default_rng(len(ids))

    def page(rows: np.ndarray, centre: np.ndarray) -> tuple:
        if len(rows) <= PAGE:
            return data[rows], np.linalg.norm(data[rows] - centre, axis=1), None, rows
        pivots = data[random.choice(rows, min(PAGE, -(-len(rows) * 2 // PAGE)), replace=False)]
        square = (pivots**2).sum(axis=1)
        nearest_pivot = np.argmin(square - 2 * data[rows] @ pivots.T, axis=1)
        groups = [rows[nearest_pivot == p] for p in range(len(pivots))]
        if max(map(len, groups)) == len(rows):  # equal vectors: cut anywhere
            groups = [rows[p::len(pivots)] for p in range(len(pivots))]
        entries = [(pivots[p], group) for p, group in enumerate(groups) if len(group)]
        centres = np.array([c for c, _ in entries])
        radii = np.array([np.linalg.norm(data[group] - c, axis=1).max() for c, group in entries])
        return centres, np.linalg.norm(centres - centre, axis=1), radii, [page(group, c) for c, group in entries]

    root = data.mean(axis=0)
    longest = float(np.linalg.norm(data, axis=1).max())
    return {"ids": ids, "longest": longest, "centre": root, "root": page(np.arange(len(ids)), root)}


def search_one(tree: dict, own: int, q: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The (score, -id) of the best ``k`` vectors for one query, but for the one with its own id."""
    length = float(np.linalg.norm(q))
    small = length * tree["longest"] < 2**52  # no sum on the way to a product is larger, so doubles are exact
    order = count()
    best: list[tuple[int, int]] = []
    pages = [(-np.inf, next(order), float(q @ tree["centre"]), tree["root"])]
    while pages:
        bound, _, at_centre, (entries, to_centre, radii, below) = heappop(pages)
        least = best[0][0] if len(best) == k else -np.inf
        if -bound < least:
            break
        most = at_centre + length * (to_centre if radii is None else to_centre + radii)
        open_ = np.flatnonzero(most + MARGIN * (np.abs(most) + length * length + 1) >= least)
        if radii is None:
            rows, entries = below[open_], entries if len(open_) == len(entries) else entries[open_]
            scores = (entries @ q).astype(np.int64) if small else entries.astype(np.int64) @ q.astype(np.int64)
            near = np.flatnonzero(scores >= least)
            for score, other in zip(scores[near].tolist(), tree["ids"][rows[near]].tolist()):
                if other != own and (len(best) < k or (score, -other) > best[0]):
                    heappush(best, (score, -other))
                    if len(best) > k:
                        heappop(best)
            continue
        products = entries[open_] @ q
        bounds = products + length * radii[open_]
        bounds += MARGIN * (np.abs(bounds) + length * length + 1)
        for i, product, bound in zip(open_.tolist(), products.tolist(), bounds.tolist()):
            if bound >= least:
                heappush(pages, (-bound, next(order), product, below[i]))
    return best


def search(tree: dict, ids: np.ndarray, data: np.ndarray, k: int):
    """Query ids, vector ids and inner products of the best ``k`` vectors for each query."""
    rows = [(own, -other, score) for own, q in zip(ids.tolist(), data) for score, other in search_one(tree, own, q, k)]
    return np.array(rows, np.int64).reshape(-1, 3).T


def largest_products(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with any other vector.

    Components are first made whole, ``floor(scale * x)``, so scores are exact; they must fit 64 bits.
    Vectors that are null or empty, or have null or non-finite components, take no part. Ties go to the
    smaller id, repeated vectors are candidates of their own, and with fewer than ``k`` all are returned.
    """
    whole = lambda df: usable(df, key, vector, lambda x: F.floor(x * float(scale)))
    return nearest(whole(vectors), whole(queries), k, build, search, "long")


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of each fiftieth embedding with any other, at 8 fractional bits."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return largest_products(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding")
