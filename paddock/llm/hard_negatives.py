"""Hard negatives for contrastive training: vectors of another label that score close to an anchor's positives.

Scores are exact inner products of whole numbers. The components of two candidates are made positive and set
into separate fields of one number, so a single multiplication with a component of the anchor serves both, and
the sums of all components are read off the fields. Fields fill the 53 bits that a double holds exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.blocks import finite, matrix, packed, paired

EXACT_BITS = 53
CANDIDATES = 8192
ANCHORS = 2048
TOGETHER = 256  # anchors scored at a time


def _limit(fields: int, size: int) -> int:
    """The power of two that components must stay below for the sums of ``size`` products to fit that many fields."""
    return 1 << max(0, (EXACT_BITS // fields - 2 - (size - 1).bit_length()) // 2)


def packed_products(anchors: np.ndarray, candidates: np.ndarray, fields: int = 2) -> np.ndarray:
    """Inner products of whole-numbered rows, with ``fields`` candidates in one number."""
    size = anchors.shape[1]
    bias, base = _limit(fields, size), float(1 << (EXACT_BITS // fields))
    padded = np.zeros((-(-len(candidates) // fields) * fields, size))
    padded[:len(candidates)] = candidates
    biased, raised = padded + bias, anchors.astype(float) + bias
    wide = sum(biased[i::fields] * base**i for i in range(fields))
    sums = raised @ wide.T
    out = np.empty((len(anchors), len(padded)), np.int64)
    for i in range(fields):
        out[:, i::fields] = sums % base
        sums = np.floor(sums / base)
    excess = bias * (raised.sum(axis=1).astype(np.int64)[:, None] + biased.sum(axis=1).astype(np.int64)) - bias * bias * size
    return (out - excess)[:, :len(candidates)]


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; the few rows with large components take fewer fields or plain whole numbers."""
    size = anchors.shape[1]
    out = np.empty((len(anchors), len(candidates)), np.int64)
    ranks = [sum((np.abs(x).max(axis=1, initial=0) < _limit(f, size)).astype(int) for f in (1, 2)) for x in (anchors, candidates)]
    for a in np.unique(ranks[0]):
        for c in np.unique(ranks[1]):
            left, right = np.flatnonzero(ranks[0] == a), np.flatnonzero(ranks[1] == c)
            if fields := int(min(a, c)):
                some = packed_products(anchors[left], candidates[right], fields)
            else:
                some = anchors[left].astype(object) @ candidates[right].T.astype(object)
            out[np.ix_(left, right)] = some
    return out


def first_best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` largest allowed scores of each row; of equal ones the first."""
    k = min(k, scores.shape[1])
    least = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, least)
    edge = np.partition(masked, scores.shape[1] - k, axis=1)[:, -k][:, None]
    above, level = masked > edge, masked == edge
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(allowed & (above | (level & (np.cumsum(level, axis=1) <= room))))


def _bounds(scores: list[list[int]], low: int, high: int) -> np.ndarray:
    """For each anchor and distinct positive score p: p and the least and most whole score from low % to high % of it."""
    most = max(map(len, scores), default=0)
    rows = [[(p, -(-low * p // 100), high * p // 100) for p in some] + [(0, 1, 0)] * (most - len(some)) for some in scores]
    return np.array(rows, np.int64).reshape(len(scores), most, 3)


def _ranked(df: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "other")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, key: str, vector: str, label: str, positives: int = 5,
                   negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), exact and with nothing left out.

    Components become ``floor(scale * x)``. An anchor's positives are its best ``positives`` others of the same
    label; the negatives of each are the best ``negatives`` of another label that score from ``low`` to ``high``
    per cent of it, so a positive below zero has none. Ties go to the smaller id. Rows without a label, and
    vectors that are null or empty or have null or non-finite components, take no part; vectors of different
    length are not compared. Rows that repeat an anchor's id are not compared with it, and of repeated anchors
    one counts. Scores must fit 64 bits.
    """
    def whole(df: DataFrame) -> DataFrame:
        each = lambda x: F.floor(x.cast("double") * float(scale)).cast("long")
        good = df.where(finite(vector) & F.col(label).isNotNull())
        return good.select(F.col(key).cast("long").alias("id"), F.transform(vector, each).alias("vector"), F.col(label).alias("label"))

    columns = lambda t: (t.column("id").to_numpy(), matrix(t.column("vector")), t.column("label").to_numpy(zero_copy_only=False))
    candidates = packed(whole(vectors), CANDIDATES, columns)
    asked = whole(anchors).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*")

    def best(block, anchors_block) -> pa.Table:
        ids, data, labels = block
        out = []
        for part in range(0, len(anchors_block[0]), TOGETHER):
            own, q, its = (c[part:part + TOGETHER] for c in anchors_block)
            scores = products(q, data)
            row, column = first_best(scores, (its[:, None] == labels) & (own[:, None] != ids), positives)
            out.append((own[row], ids[column], scores[row, column]))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["anchor", "other", "score"])

    pairs = paired(candidates, packed(asked, ANCHORS, columns), best, "anchor long, other long, score long")
    chosen = _ranked(pairs, ["anchor"], positives).select("anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score"))
    ranges = chosen.groupBy("anchor").agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))

    def within(block, anchors_block) -> pa.Table:
        ids, data, labels = block
        out = [[np.empty(0, np.int64)] * 4]
        for part in range(0, len(anchors_block[0]), TOGETHER):
            own, q, its, bounds = (c[part:part + TOGETHER] for c in anchors_block)
            scores, different = products(q, data), its[:, None] != labels
            for positive, least, most in bounds.transpose(1, 2, 0):
                row, column = first_best(scores, different & (scores >= least[:, None]) & (scores <= most[:, None]), negatives)
                out.append([own[row], positive[row], ids[column], scores[row, column]])
        return pa.table([np.concatenate(c) for c in zip(*out)], ["anchor", "positive_score", "other", "score"])

    asked = asked.join(ranges, F.col("id") == F.col("anchor")).drop("anchor")
    bounded = packed(asked, ANCHORS, lambda t: (*columns(t), _bounds(t.column("scores").to_pylist(), low, high)))
    found = paired(candidates, bounded, within, "anchor long, positive_score long, other long, score long")
    found = _ranked(found, ["anchor", "positive_score"], negatives)
    return found.join(chosen, ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
