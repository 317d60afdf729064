"""Whitening of vectors: rotated onto the principal components of all of them and scaled to unit variance.

The covariance comes from exact sums over the whole table. Its components are found by spectral divide and
conquer: the polar factor of the covariance minus a shift tells the directions of more variance than the shift
from those of less, and each part is split again until single directions are left. That works on one matrix
of the vectors' length, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.blocks import finite, matrix

EPS = np.finfo(float).eps
SHIFTS = (0.0, 0.1, -0.1, 0.23, -0.23, 0.41, -0.41, 0.67, -0.67)  # tried in turn, in standard deviations of the eigenvalues
_SUMS = "size int, at int, value decimal(38,0)"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps with QR factors."""
    x, low, unit = a / np.linalg.norm(a), EPS, np.eye(len(a))
    for _ in range(12):
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        weight = np.sqrt(1 + d) + 0.5 * np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))))
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * x, unit]))[0]
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:len(a)] @ q[len(a):].T
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if moved < 1e-14 * len(a) or 1 - low < EPS and moved < 1e-5:
            break
    return x


def _range(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of what ``projector`` keeps."""
    basis = np.random.default_rng(rank).normal(size=(len(projector), rank))
    for _ in range(3):
        basis = np.linalg.qr(projector @ basis)[0]
    return basis


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns, the largest entry of each positive."""
    small = EPS * np.linalg.norm(covariance)

    def parts(basis: np.ndarray) -> Iterator[np.ndarray]:
        a = basis.T @ covariance @ basis
        a, size = (a + a.T) / 2, len(a)
        centre = np.trace(a) / size
        spread = np.linalg.norm(a - centre * np.eye(size)) / np.sqrt(size)
        if size == 1 or spread <= small:  # any directions serve where all have the same variance
            yield basis
            return
        best = None
        for shift in SHIFTS:
            keep = (polar_factor(a - (centre + shift * spread) * np.eye(size)) + np.eye(size)) / 2
            rank, off = int(round(np.trace(keep))), np.abs(keep @ keep - keep).max()
            if 0 < rank < size and (best is None or off < best[0]):
                best = off, keep, rank
            if best and best[0] < 1e-12:
                break
        _, keep, rank = best
        yield from parts(basis @ _range(keep, rank))
        yield from parts(basis @ _range(np.eye(size) - keep, size - rank))

    vectors = np.concatenate(list(parts(np.eye(len(covariance)))), axis=1)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])


def exact_squares(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers without rounding."""
    if len(rows) * int(np.abs(rows).max(initial=0)) ** 2 < 2**53:
        return (rows.astype(float).T @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def _totals(df: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, list[int]]:
    """For each length of vectors, the sums of what ``measure`` gives for batches of them; these are whole numbers."""

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for size, _, rows in _by_size(batches):
            sums[size] = sums.get(size, 0) + measure(size, rows).astype(object)
        for size, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), size), pa.int32()), pa.array(range(len(values)), pa.int32()),
                                              pa.array([int(v) for v in values], pa.decimal128(38, 0))], ["size", "at", "value"])

    out: dict[int, list[int]] = {}
    for size, _, value in df.mapInArrow(run, _SUMS).groupBy("size", "at").agg(F.sum("value")).orderBy("size", "at").collect():
        out.setdefault(size, []).append(int(value))
    return out


def _by_size(batches) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(lengths):
            some = batch.take(pa.array(np.flatnonzero(lengths == size)))
            yield int(size), some, matrix(some.column("vector"))


@dataclass
class Model:
    """What whitens the vectors of one length: ``n`` of them with ``sums``, measured from ``pivot``."""

    n: int
    pivot: np.ndarray
    rest: np.ndarray  # sums of the vectors less the pivot: whole numbers below n
    axes: np.ndarray  # components over the square roots of their eigenvalues, as columns
    explained: np.ndarray
    error: float = 0.0

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.pivot - self.rest / self.n) @ self.axes

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Sums over the dimensions of (n x - S)^2, exact."""
        off = rows - self.pivot
        if (int(np.abs(off).max(initial=0)) + 1) ** 2 * self.n**2 * rows.shape[1] >= 2**63:
            off = off.astype(object)
        return ((off * self.n - self.rest) ** 2).sum(axis=1)


def fit(vectors: DataFrame, count: int) -> dict[int, Model]:
    """A model for each length of the whole-numbered ``vectors``, with up to ``count`` components of non-zero variance."""
    sums = _totals(vectors, lambda size, rows: np.append(rows.astype(object).sum(axis=0), len(rows)))
    numbers = {size: s.pop() for size, s in sums.items()}
    pivots = {size: np.array([x // numbers[size] for x in s], np.int64) for size, s in sums.items()}
    squares = _totals(vectors, lambda size, rows: exact_squares(rows - pivots[size]).ravel())
    models = {}
    for size, n in numbers.items():
        rest = np.array([x - n * int(p) for x, p in zip(sums[size], pivots[size])], object)
        exact = n * np.array(squares[size], object).reshape(size, size) - np.outer(rest, rest)
        covariance = (exact / n**2).astype(float)
        values, axes = principal_components(covariance)
        values, axes = values[:count], axes[:, :count]
        real = values > size * EPS * max(values.max(), 0)
        models[size] = Model(n, pivots[size], rest.astype(np.int64), axes[:, real] / np.sqrt(values[real]),
                             values[real] / max(np.trace(covariance), EPS**2))
    unit = 2.0**40  # whitened products are summed as whole numbers too, so that the order of rows has no effect

    def products(size: int, rows: np.ndarray) -> np.ndarray:
        white = models[size].whiten(rows)
        return np.rint(white.T @ white * unit).ravel()

    for size, s in _totals(vectors, products).items():
        axes = models[size].axes.shape[1]
        got = np.array([x / models[size].n for x in s]).reshape(axes, axes) / unit
        models[size].error = float(np.abs(got - np.eye(axes)).max(initial=0))
    return models


def whiten(df: DataFrame, key: str, vector: str, count: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """A row for each vector and component: (``key``, component, n, deviation, whitened, explained, identity_error).

    Components of vectors become whole, ``x = floor(scale * c) + offset``. All vectors are the fit list: n of them
    with the sums S. deviation is the exact sum of (n x - S)^2, null if it exceeds 64 bits; explained is the
    component's share of the variance; identity_error is the largest difference between the covariance of the
    whitened vectors and the identity. Vectors that are null or empty or have null or non-finite entries are left
    out. Those of each length are whitened on their own. Directions without variance give no component, so equal
    vectors give no rows.
    """
    whole = F.transform(vector, lambda c: (F.floor(c.cast("double") * float(scale)) + offset).cast("long"))
    rows = df.where(finite(vector)).select(F.col(key).alias("key"), whole.alias("vector"))
    models = fit(rows.select("vector"), count)
    kind = rows.schema["key"].dataType.simpleString()
    names = ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches):
        for size, batch, data in _by_size(batches):
            model = models[size]
            white = model.whiten(data)
            each, axes = white.shape
            deviation = [int(d) if d < 2**63 else None for d in model.deviations(data)]
            rows = np.repeat(np.arange(each), axes)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(rows)), pa.array(np.tile(np.arange(1, axes + 1), each), pa.int32()),
                pa.array(np.full(len(rows), model.n)), pa.array(deviation, pa.int64()).take(pa.array(rows)), pa.array(white.ravel()),
                pa.array(np.tile(model.explained, each)), pa.array(np.full(len(rows), model.error))], names)

    out = rows.mapInArrow(run, f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    return out.withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
