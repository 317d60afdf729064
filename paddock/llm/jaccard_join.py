"""Link documents whose sets of word shingles are similar: a size-aware join, exact for every pair.

Documents with equal sets form one class, and only classes are compared.

* Small sets are light. Each lists all its subsets that are large enough to be what it shares with a
  similar set. Light sets that list the same subset are similar if the smallest of them allows it, so
  each is linked to that one, and no pairs are listed.
* Large sets are heavy. Each is entered in the inverted lists of a few of its shingles, the rarest ones,
  as many as ensure that similar sets meet in a list. Each list has a hub, its most typical set. Every set
  is compared with one hub first, then with those that it is not connected with. Only sets that this leaves
  in different components are compared in pairs.

The boundary is the size up to which listing subsets costs less than scanning lists. A sketch of fixed
size, counted over all documents, tells rare shingles from common ones. It only orders them: whatever
its errors, similar sets meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import words as W
from paddock.llm.bitmaps import Bitmap, gather
from paddock.llm.components import components
from paddock.llm.store import squeezed, unsqueezed, written

SKETCH_BITS = 20
SKETCH_PARTS = 64
PARITY_BITS = 1024
BROADCAST_ROWS = 1_000_000  # of two numbers each


def _small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if it has few rows; the other side of a join then stays where it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def needed(size: int, percent: int) -> int:
    """The fewest shingles that a set of this size shares with any similar set."""
    return -(-size * percent // 100)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts of fewer words have one shingle."""
    found = W.split(texts, lower=True)
    grams = W.grams(found, n)
    for first, last in zip(found.first, found.first[1:]):
        if last - first >= n:
            yield np.unique(grams[first:last - n + 1])
        elif last > first:
            whole = (found.hash[first:last] * W._FACTOR[n:n + last - first]).sum(dtype=np.uint64)
            yield W.mix(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def _class(s: np.ndarray) -> int:
    """A hash of a whole set."""
    return int((W.mix(s) * (s | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def _parity(s: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of shingles in each of PARITY_BITS parts, as bits.

    Two sets differ in at least as many shingles as these bits.
    """
    part = (s // np.uint64((1 << 64) // PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=PARITY_BITS) & 1).view(np.uint64)


def shingle_sketch(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """How many sets hold a shingle of each hash bucket, over all documents. Its size is fixed."""
    shift, step = np.uint64(64 - SKETCH_BITS), (1 << SKETCH_BITS) // SKETCH_PARTS

    def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": pa.array(list(parts), pa.int32()),
                                           "counts": pa.array(map(squeezed, parts.values()), pa.binary())})

    def counted(batches):
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for piece in W.slices(batch, text):
                sets = list(shingle_sets(piece.column(text), n))
                total += np.bincount((np.concatenate(sets) >> shift).astype(np.int64), minlength=len(total))
        yield rows({k: total[k * step:(k + 1) * step] for k in range(SKETCH_PARTS)})

    def summed(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*batch.columns):
                parts[part.as_py()] = parts.get(part.as_py(), 0) + unsqueezed(counts.as_buffer(), np.int64)
        yield rows(parts)

    schema = "part int, counts binary"
    parts = docs.select(text).mapInArrow(counted, schema).repartition("part").mapInArrow(summed, schema).collect()
    sketch = np.zeros(1 << SKETCH_BITS, np.int64)
    for part, counts in parts:
        sketch[part * step:(part + 1) * step] = unsqueezed(counts, np.int64)
    return sketch


def largest_light(percent: int) -> int:
    """The size up to which a set lists fewer subsets than it would have shingles compared as a heavy one.

    A heavy set is compared with one hub in each of its lists. So the boundary depends on the sizes alone, and
    the subsets of a set stay as many however large the table is.
    """
    size = 1
    while True:
        spare = size + 1 - needed(size + 1, percent)
        if sum(comb(size + 1, k) for k in range(spare + 1)) > (spare + 1) * (size + 1):
            return size
        size += 1


def signed_sets(docs: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """For every document: its set's size and class, the lists it enters and the subsets it lists."""
    sketch = shingle_sketch(docs, text, n)
    light = largest_light(percent)
    # Shingles in order of rarity: by how far their bucket exceeds an average one, then by hash.
    rarity = np.log2(1 + sketch / (sketch.mean() + 1)).astype(np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    shift = np.uint64(64 - SKETCH_BITS)
    none = np.zeros(0, np.uint64)

    def sign(s: np.ndarray, rarity: np.ndarray):
        size, least = len(s), needed(len(s), percent)
        level = rarity[(s >> shift).astype(np.int64)]
        lists = subsets = kept = none
        if size >= needed(light + 1, percent):  # it may be similar to a heavy set
            lists = s[np.argsort(level, kind="stable")[:size - least + 1]]
        if size <= light:
            whole = W.mix(s).sum(dtype=np.uint64)
            left = [(W.mix(s[list(out)]).sum(dtype=np.uint64) if out else np.uint64(0), size - k)
                    for k in range(size - least + 1) for out in combinations(range(size), k)]
            gone, kept = np.array([x for x, _ in left], np.uint64), np.array([k for _, k in left], np.uint64)
            subsets = W.mix(whole - gone)
        return float(level.mean()), lists, subsets, kept

    def signed(batches):
        for batch in batches:
            for piece in W.slices(batch, text):
                sets = list(shingle_sets(piece.column(text), n))
                marks = [sign(s, shared.value) if len(s) else (0.0, none, none, none) for s in sets]
                same = [_class(s) if len(s) else None for s in sets]
                columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.int64()),
                           pa.array([m[0] for m in marks], pa.float64())]
                for k in (1, 2, 3):
                    ends = np.cumsum([0, *(len(m[k]) for m in marks)])
                    columns.append(W.long_lists(np.concatenate([m[k] for m in marks]), ends))
                parity = np.concatenate([_parity(s) for s in sets])
                columns.append(W.long_lists(parity, np.arange(len(sets) + 1) * (PARITY_BITS // 64)))
                yield pa.RecordBatch.from_arrays([piece.column(0), *columns],
                                                 ["id", "n_shingles", "class", "typical", "lists", "subsets", "subset_sizes", "parity"])

    kind = docs.schema[key].dataType.simpleString()
    return written(docs.select(key, text).mapInArrow(
        signed, f"id {kind}, n_shingles long, class long, typical double, lists array<long>, subsets array<long>, "
        "subset_sizes array<long>, parity array<long>"),
        "shingle-sets")


def list_entries(sizes: pa.Array, lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each entry's row, how many shingles its set has from there on, and its shingle."""
    first = lists.offsets.to_numpy()
    count = np.diff(first)
    row = np.repeat(np.arange(len(lists)), count)
    place = np.arange(len(row)) - np.repeat(first[:-1] - first[0], count)
    return row, sizes.to_numpy()[row] - place, lists.flatten().to_numpy().view(np.uint64)


def useful_lists(classes: DataFrame, percent: int) -> Bitmap:
    """The mixed shingles whose lists may hold a similar pair: two sets, one of them with enough left for its own size.

    Late shingles that many sets share by chance, but none of them early, are most of the entries of large tables.
    """
    def early(batch):
        row, rest, shingle = list_entries(*batch.columns)
        yield shingle[rest * (100 + percent) >= 2 * batch.column(0).to_numpy()[row] * percent]

    entries = classes.select("n_shingles", "lists")
    begun = classes.sparkSession.sparkContext.broadcast(gather(entries, early))

    def met(batch):
        shingle = list_entries(*batch.columns)[2]
        yield W.mix(shingle[begun.value.holds(shingle)])  # mixed, so that other shingles share a bit than before

    found = gather(entries, met, least=2)
    begun.destroy()
    return found


def light_links(classes: DataFrame, percent: int) -> DataFrame:
    """(a, b) from each light set to the smallest one that lists the same subset, if they are similar."""
    listed = classes.select("class", "n_shingles", F.explode(F.arrays_zip("subsets", "subset_sizes")).alias("s"))
    # Sets of n and m shingles that share s are similar if s * 100 >= (n + m - s) * percent; this is the largest such m.
    most = F.expr(f"s.subset_sizes * {100 + percent} div {percent} - n_shingles")
    listed = listed.select("class", "n_shingles", F.col("s.subsets").alias("subset"), most.alias("most"))
    hubs = (listed.groupBy("subset").agg(F.min(F.struct("n_shingles", "class")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    return (listed.join(hubs, "subset").where(F.col("hub.n_shingles") <= F.col("most"))
            .select(F.col("class").alias("a"), F.col("hub.class").alias("b")).where("a != b"))


def plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The class ``pairs`` (a, b) without those whose parities show that too many shingles differ."""
    def marked(side: str) -> DataFrame:
        wanted = _small(pairs.select(side).distinct())
        return classes.join(wanted, classes["class"] == wanted[side]).select(
            side, F.col("n_shingles").alias(f"{side}_size"), F.col("parity").alias(f"{side}_parity"))

    odd = F.aggregate(F.zip_with("a_parity", "b_parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, m: n + m)
    # Similar sets of x and y shingles differ in (x + y) * (100 - percent) / (100 + percent) at most.
    return (pairs.join(marked("a"), "a").join(marked("b"), "b")
            .where(odd * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)).select("a", "b"))


def similar(pairs: DataFrame, docs: DataFrame, classes: DataFrame, key: str, text: str, n: int,
            percent: int) -> DataFrame:
    """Those of the class ``pairs`` (a, b) whose sets are similar, by comparing the whole sets.

    The set of ``a`` is made where its text is read, and sent to that of ``b``; so ``b`` is best a class of many pairs.
    """
    ids = classes.select(F.col("id").alias("holder"), "class")
    first = pairs.join(ids, pairs["a"] == ids["class"]).select("holder", "a", "b")
    second = pairs.select("b").distinct().join(ids, F.col("b") == ids["class"]).select("holder", "b", "b")

    def sets_of(wanted: DataFrame, label: str, names: list[str]) -> DataFrame:
        def found(batches):
            for batch in batches:
                for piece in W.slices(batch, text):
                    sets = list(shingle_sets(piece.column(text), n))
                    # A key can be repeated with another text, which is not meant.
                    own = np.array([len(s) > 0 and _class(s) == c for s, c in zip(sets, piece.column(0).to_pylist())], bool)
                    yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                     names).filter(pa.array(own))

        wanted = written(wanted.toDF("holder", "left_class", "right_class"), label)
        texts = docs.select(key, text).join(_small(wanted), F.col(key) == F.col("holder"))
        return texts.select("left_class", "right_class", text).mapInArrow(found, f"{names[0]} long, {names[1]} long, {names[2]} binary")

    def compared(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common * 100 >= (len(both) - common) * percent)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    others = sets_of(second, "compared-hubs", ["b", "same", "set_b"]).dropDuplicates(["b"]).select("b", "set_b")
    rows = sets_of(first, "compared", ["a", "b", "set_a"]).join(others, "b").select("a", "b", "set_a", "set_b")
    return rows.mapInArrow(compared, "a long, b long")


def _pairs(scanned: DataFrame) -> DataFrame:
    """(a, b) for classes and their hubs."""
    return scanned.select(F.col("class").alias("a"), F.col("hub.class").alias("b"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("b", "a"))


def link_similar(docs: DataFrame, key: str, text: str, n: int = 5, percent: int = 80) -> DataFrame:
    """(``key``, n_shingles, component_id) of every row of ``docs``.

    Shingles are ``n`` consecutive words with A-Z in lower case. Two documents are linked if they share
    at least ``percent`` % of their joint shingles; a component holds all that links reach, and its id is
    its smallest key. Texts shorter than ``n`` words are one shingle. Texts that are null or have no words
    have no shingles and are linked with nothing. Repeated rows stay, and share a component. An empty
    table gives an empty result.
    """
    signed = signed_sets(docs, key, text, n, percent)
    holders = written(signed.where("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("id")), "shingle-classes")
    classes = signed.join(_small(holders), ["class", "id"])
    useful = docs.sparkSession.sparkContext.broadcast(useful_lists(classes, percent))

    def shared(batches):
        for batch in batches:
            row, rest, shingle = list_entries(batch.column(1), batch.column(4))
            keep = np.flatnonzero(useful.value.holds(W.mix(shingle)))
            yield pa.RecordBatch.from_arrays([*batch.select(range(4)).take(pa.array(row[keep])).columns,
                                              pa.array(rest[keep]), pa.array(shingle[keep].view(np.int64))], names)

    # Sets of x and y shingles are similar if they share (x + y) * percent / (100 + percent) or more. All of these
    # are in the rest of both sets from the first common shingle on, which limits how late that can come.
    def may_match(x: str, y: str) -> Column:
        return (F.least(f"{x}rest", f"{y}rest") * (100 + percent)
                >= (F.col(f"{x}n_shingles") + F.col(f"{y}n_shingles")) * percent)

    early = may_match("", "")  # it may match a set that is no smaller
    names = ["class", "n_shingles", "typical", "light", "rest", "shingle"]
    entered = written(classes.select("class", "n_shingles", "typical", F.size("subsets").alias("light"), "lists").mapInArrow(
        shared, "class long, n_shingles long, typical double, light int, rest long, shingle long"), "shared-shingles")
    lists = entered.groupBy("shingle").agg(F.count("*").alias("n"), F.max(early).alias("early")).where("n > 1 AND early")
    entered = written(entered.join(lists.select("shingle"), "shingle"), "shared-shingles")

    # First each set is compared with one hub. That connects most of a large group, so few sets need other hubs.
    hubs = written(entered.groupBy("shingle").agg(F.max(F.struct("typical", "class", "n_shingles", "rest")).alias("hub")), "list-hubs")
    scanned = entered.join(hubs, "shingle").where((F.col("class") != F.col("hub.class")) & may_match("", "hub."))
    best = F.max(F.struct("hub.typical", "hub.class")).alias("hub")
    first = written(_pairs(scanned.groupBy("class").agg(best)), "first-pairs")
    links = written(light_links(classes, percent).union(similar(first, docs, classes, key, text, n, percent)), "links")
    joined = components(links)
    of = lambda node: joined.select(F.col("node").alias(node), F.col("component").alias(f"{node}_component"))
    placed = scanned.select("class", F.col("hub.class").alias("other"), "hub").join(of("class"), "class", "left").join(of("other"), "other", "left")
    apart = placed.where(F.coalesce("class_component", "class") != F.coalesce("other_component", "other"))
    second = written(_pairs(apart).distinct().join(_both_ways(first), ["a", "b"], "left_anti"), "second-pairs")
    links = written(links.union(similar(second, docs, classes, key, text, n, percent)), "links")

    # What is left: sets that met in a list, were not compared, and are not connected yet.
    joined = components(links)
    placed = entered.join(joined, entered["class"] == joined["node"], "left").select(
        "shingle", "class", "n_shingles", "light", "rest", F.coalesce("component", "class").alias("component"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    mixed = written(placed.join(mixed.select("shingle"), "shingle"), "mixed-lists")
    x, y = mixed.where(early).alias("x"), mixed.alias("y")
    size = lambda side: F.struct(f"{side}.n_shingles", f"{side}.class")
    apart = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (size("x") < size("y"))
                    & (F.col("x.component") != F.col("y.component"))
                    & ((F.col("x.light") == 0) | (F.col("y.light") == 0)) & may_match("x.", "y."))
             .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
             .join(_both_ways(first.union(second)), ["a", "b"], "left_anti"))
    likely = written(plausible(written(apart, "open-pairs"), classes, percent), "likely-pairs")
    more = similar(likely, docs, classes, key, text, n, percent)
    joined = components(written(links.union(more), "links"))

    rows = signed.join(joined, signed["class"] == joined["node"], "left").select(
        "id", "n_shingles", F.coalesce("component", "class").alias("component"))
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-identical documents: four-word shingles, 85 % of them shared."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return link_similar(docs, "doc_id", "text", n=4, percent=85)
