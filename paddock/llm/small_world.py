"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches.

Every vector has links to others near it, chosen so that they lead in different directions. A search starts
on a sparse upper layer, moves to ever nearer vectors, and repeats that on the layer below with a beam of
the best ones seen. The layers are nested: each holds a leading part of the rows, in a random order.
"""

from __future__ import annotations

import numpy as np

LINKS = 16  # links a vector chooses on each layer; it keeps up to twice as many that others make
SHRINK = 16  # each layer holds this share of the one below
BUILD_BEAM = 24
BATCH = 512
PAIRS = 1 << 17  # vector pairs compared at a time


def products(a: np.ndarray, b: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines of ``a[rows]`` with ``b[others]``, pair by pair."""
    out = np.empty(len(rows), a.dtype)
    for i in range(0, len(rows), PAIRS):
        part = slice(i, i + PAIRS)
        out[part] = np.einsum("ij,ij->i", a[rows[part]], b[others[part]])
    return out


class Graph:
    """A graph over ``unit``, vectors of length one."""

    def __init__(self, unit: np.ndarray):
        self.unit = unit.astype(np.float32)
        sizes = [len(unit)]
        while sizes[-1] > 4 * BATCH:
            sizes.append(sizes[-1] // SHRINK)
        self.layers = [np.full((size, 2 * LINKS), -1, np.int32) for size in sizes]
        start = 0
        while start < len(unit):
            end = min(len(unit), start + min(BATCH, max(start, LINKS)))
            self._insert(start, end)
            start = end

    def _insert(self, start: int, end: int) -> None:
        """Link the rows from ``start`` to ``end`` with those before them and with each other."""
        asked = self.unit[start:end]
        entry = np.zeros((len(asked), 1), np.int64)
        for layer in reversed(self.layers):
            new = np.arange(start, min(end, len(layer)))
            near, cosine, _ = self._beam(layer, asked, entry, BUILD_BEAM if len(new) else 1, start)
            entry = near[:, :1]
            if len(new):
                among = self.unit[new] @ self.unit[new].T
                np.fill_diagonal(among, -2)
                rows = np.concatenate([near[:len(new)], np.broadcast_to(new, among.shape)], axis=1)
                self._link(layer, new, rows, np.concatenate([cosine[:len(new)], among], axis=1))

    def _link(self, layer: np.ndarray, new: np.ndarray, rows: np.ndarray, cosine: np.ndarray) -> None:
        chosen = self._choose(rows, cosine, LINKS)
        layer[new, :LINKS] = chosen
        source, place = np.nonzero(chosen >= 0)
        target, source = chosen[source, place], new[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        heads, first, counts = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(heads), layer.shape[1] + counts.max(initial=0)), -1, np.int64)
        offered[:, :layer.shape[1]] = layer[heads]
        group = np.repeat(np.arange(len(heads)), counts)
        offered[group, layer.shape[1] + np.arange(len(target)) - first[group]] = source
        offered = np.sort(offered, axis=1)
        offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
        at = np.nonzero(offered >= 0)
        cosine = np.full(offered.shape, -2, np.float32)
        cosine[at] = products(self.unit, self.unit, heads[at[0]], offered[at])
        layer[heads] = self._choose(offered, cosine, layer.shape[1])

    def _choose(self, rows: np.ndarray, cosine: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` of the ``rows``: first those nearer to the vector than to any chosen one, then the nearest."""
        order = np.argsort(-cosine, axis=1, kind="stable")[:, :2 * LINKS]
        rows, cosine = np.take_along_axis(rows, order, 1), np.take_along_axis(cosine, order, 1)
        valid = cosine > -2
        taken = np.zeros(rows.shape, bool)
        for part in range(0, len(rows), BATCH):
            some = slice(part, part + BATCH)
            vectors = self.unit[rows[some]]
            between = vectors @ vectors.transpose(0, 2, 1)
            for i in range(rows.shape[1]):
                blocked = (taken[some] & (between[:, i] > cosine[some, i, None])).any(axis=1)
                taken[some, i] = valid[some, i] & ~blocked
        order = np.argsort(np.where(valid, ~taken, 2), axis=1, kind="stable")[:, :count]
        out = np.full((len(rows), count), -1, np.int64)
        out[:, :order.shape[1]] = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(rows, order, 1), -1)
        return out

    def _beam(self, layer: np.ndarray, asked: np.ndarray, entry: np.ndarray, width: int, size: int):
        """The ``width`` nearest rows found for each of ``asked``, their cosines, and the cosines of all rows seen."""
        seen = np.full((len(asked), size), -2, np.float32)
        near = np.full((len(asked), width), -1, np.int64)
        cosine = np.full(near.shape, -2, np.float32)
        if size:
            entry = entry[:, :width]
            near[:, :entry.shape[1]] = entry
            cosine[:, :entry.shape[1]] = np.einsum("ij,ikj->ik", asked, self.unit[entry])
            np.put_along_axis(seen, entry, cosine[:, :entry.shape[1]], axis=1)
        closed = near < 0
        live = np.arange(len(asked))
        while True:
            best = np.argmin(closed[live], axis=1)  # the nearest one not yet opened
            going = ~closed[live, best]
            live, best = live[going], best[going]
            if not len(live):
                return near, cosine, seen
            closed[live, best] = True
            rows = layer[near[live, best]]
            asker, place = np.nonzero((rows >= 0) & (seen[live[:, None], rows] == -2))
            found = np.full(rows.shape, -2, np.float32)
            found[asker, place] = products(asked, self.unit, live[asker], rows[asker, place])
            seen[live[asker], rows[asker, place]] = found[asker, place]
            joined = np.concatenate([cosine[live], found], axis=1)
            keep = np.argsort(-joined, axis=1, kind="stable")[:, :width]
            cosine[live] = np.take_along_axis(joined, keep, 1)
            near[live] = np.take_along_axis(np.concatenate([near[live], rows], axis=1), keep, 1)
            closed[live] = np.take_along_axis(np.concatenate([closed[live], found == -2], axis=1), keep, 1)

    def within(self, asked: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs found with a cosine of ``least`` or more.

        A beam of ``width`` finds the surroundings of a query; from there the search follows all links of
        rows that are near enough, however many they are.
        """
        asked = asked.astype(np.float32)
        entry = np.zeros((len(asked), 1), np.int64)
        for layer in reversed(self.layers[1:]):
            entry = self._beam(layer, asked, entry, 4, len(layer))[0]
        seen = self._beam(self.layers[0], asked, entry, width, len(self.unit))[2]
        query, row = np.nonzero(seen >= least)
        found = [(query, row)]
        while len(query):
            step = max(1, PAIRS // self.layers[0].shape[1])
            fresh = []
            for i in range(0, len(query), step):
                rows = self.layers[0][row[i:i + step]]
                asker = np.repeat(query[i:i + step], rows.shape[1])
                rows = rows.ravel()
                new = (rows >= 0) & (seen[asker, rows] == -2)
                pair = np.unique(asker[new] * len(self.unit) + rows[new])
                asker, rows = np.divmod(pair, len(self.unit))
                cosine = products(asked, self.unit, asker, rows)
                seen[asker, rows] = cosine
                fresh.append((asker[cosine >= least], rows[cosine >= least]))
            query, row = (np.concatenate(c) for c in zip(*fresh))
            found.append((query, row))
        return tuple(np.concatenate(c) for c in zip(*found))
