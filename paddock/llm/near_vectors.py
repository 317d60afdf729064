"""Groups of nearly equal vectors, found with a small-world graph for each shard of them.

Equal vectors are searched for once. Every vector asks the graph of every shard for all others within the
least cosine. The beam of a shard is widened until a sample of its own vectors finds what comparing them with
the whole shard finds; if no beam does, the shard is scanned instead.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.blocks import finite, matrix, packed, paired
from paddock.llm.components import components
from paddock.llm.small_world import Graph, products
from paddock.llm.store import free_name, written

SHARD_ROWS = 16384
ASKED = 512  # vectors that search together
SAMPLE = 1024
RECALL = 0.995  # of the sample's links
BEAMS = (16, 32, 64, 128, 256)
ROUNDING = 1e-5  # more than single precision can be off a cosine
_LINKS = "node long, links long, other long"


class Shard:
    """Vectors with the graph over them and, for each, the first of those it is linked with inside the shard."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, data: np.ndarray, least: float):
        order = np.random.default_rng(len(nodes)).permutation(len(nodes))
        self.nodes, self.copies, data = nodes[order], copies[order], data[order]
        self.unit = data / np.linalg.norm(data, axis=1, keepdims=True)
        self.graph, self.beam = Graph(self.unit), BEAMS[0]
        while self.beam and not self._finds_enough(least):
            self.beam = next((b for b in BEAMS if b > self.beam), 0)
        self.links = np.zeros(len(nodes), np.int64)
        self.first = np.arange(len(nodes))
        for start in range(0, len(nodes), ASKED):
            query, row = self.near(self.unit[start:start + ASKED], least)
            query, row = query[query + start != row], row[query + start != row]
            self.links[start:start + ASKED] = np.bincount(query, self.copies[row], min(ASKED, len(nodes) - start))
            self._join(query + start, row)

    def _finds_enough(self, least: float) -> bool:
        found = wanted = 0
        for start in range(0, min(SAMPLE, len(self.nodes)), ASKED):
            some = self.unit[start:min(start + ASKED, SAMPLE)]
            wanted += np.count_nonzero(some @ self.unit.T >= least) - len(some)
            found += len(self.near(some, least)[0]) - len(some)
        return found >= RECALL * wanted

    def near(self, asked: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs found whose cosine, in double precision, is ``least`` or more."""
        if self.beam:
            query, row = self.graph.within(asked, least - ROUNDING, self.beam)
        else:
            query, row = np.nonzero(asked @ self.unit.T >= least - ROUNDING)
        good = products(asked, self.unit, query, row) >= least
        return query[good], row[good]

    def _join(self, query: np.ndarray, row: np.ndarray) -> None:
        """Unite the groups of linked rows: all queries that share a row with its first query, and the row with that."""
        order = np.lexsort((query, row))
        query, row = query[order], row[order]
        _, place, counts = np.unique(row, return_index=True, return_counts=True)
        lead = np.repeat(query[place], counts)
        pairs = np.unique(np.concatenate([np.stack([query, lead], 1), np.stack([row[place], query[place]], 1)]), axis=0)
        for a, b in pairs.tolist():
            a, b = self.root(a), self.root(b)
            self.first[max(a, b)] = min(a, b)

    def root(self, row: int) -> int:
        while self.first[row] != row:
            self.first[row] = row = self.first[self.first[row]]
        return row

    def own_links(self) -> pa.Table:
        roots = self.nodes[[self.root(row) for row in range(len(self.nodes))]]
        return pa.table({"node": self.nodes, "links": self.links, "other": roots})


def _links_between(shard: Shard, other: Shard, least: float) -> pa.Table:
    """For the vectors of ``other``: how many of ``shard`` are near, and one node of each group these belong to."""
    roots = np.array([shard.root(row) for row in range(len(shard.nodes))])
    out = []
    for start in range(0, len(other.nodes), ASKED):
        query, row = shard.near(other.unit[start:start + ASKED], least)
        links = np.bincount(query, shard.copies[row], ASKED).astype(np.int64)
        query, root = np.divmod(np.unique(query * len(roots) + roots[row]), len(roots))
        first = np.append(True, query[1:] != query[:-1])[:len(query)]
        out.append([other.nodes[start + query], np.where(first, links[query], 0), shard.nodes[root]])
    return pa.table([np.concatenate(c) for c in zip(*out)], ["node", "links", "other"])


def group_near(df: DataFrame, vector: str, key: str, least: float = 0.95) -> DataFrame:
    """``df`` with n_links, component_id and kept for every row, under free names.

    Two rows are linked if the cosine of their vectors is ``least`` or more; n_links counts the other rows
    linked with one, component_id is the smallest ``key`` that links lead to, and kept marks the row that
    has it. Vectors that are null, empty or zero, or have null or non-finite components, are linked with
    none, and neither are vectors of different length. Repeated rows are linked with each other.
    """
    names = {name: free_name(df, name) for name in ("n_links", "component_id", "kept")}
    at, whole = free_name(df, "_vector"), F.transform(F.col(vector).cast("array<double>"), lambda x: x + 0.0)
    rows = df.withColumn(at, F.when(finite(vector) & F.exists(vector, lambda x: x != 0), whole))
    classes = (rows.where(F.col(at).isNotNull()).groupBy(F.col(at).alias("vector"))
               .agg(F.min(key).alias("least"), F.count("*").alias("copies")))
    classes = written(classes.withColumn("id", F.monotonically_increasing_id()), "vector-classes")

    def pack(table: pa.Table) -> Shard:
        return Shard(table.column("id").to_numpy(), table.column("copies").to_numpy(), matrix(table.column("vector")), least)

    shards, count = packed(classes.select("id", "copies", "vector"), SHARD_ROWS, pack)

    def own(batches):
        for batch in batches:
            for data in batch.column("packed"):
                yield from pickle.loads(data.as_buffer()).own_links().to_batches()

    links = shards.select("packed").mapInArrow(own, _LINKS)
    if count > 1:
        links = links.union(paired((shards, count), (shards, count), lambda a, b: _links_between(a, b, least), _LINKS, distinct=True))
    links = written(links, "vector-links")
    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = classes.join(totals, classes["id"] == totals["node"]).drop("node").join(groups, F.col("id") == groups["node"], "left")
    found = found.select("vector", "least", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    smallest = found.groupBy("component").agg(F.min("least").alias("smallest"))
    found = found.join(smallest, "component").select(F.col("vector").alias(at), "links", "smallest")
    component = F.coalesce("smallest", F.col(key))
    return rows.join(found, at, "left").select(
        *(rows[c] for c in df.columns), F.coalesce("links", F.lit(0)).cast("long").alias(names["n_links"]),
        component.alias(names["component_id"]), component.eqNullSafe(F.col(key)).alias(names["kept"]))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with the number of those nearly equal to it, its group, and whether it stands for the group."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return group_near(rows, "embedding", "vec_id").drop("embedding")
