"""Mix sources to target token shares by entropy balancing.

Every document gets a rate, the number of copies it should have on average. Among all rates that give
each source its target, balancing takes those nearest to one copy each, by relative entropy. They have
the form ``min(cap, exp(tilt * x))``, where ``x`` follows the document's size, and one tilt per source
solves the convex dual. All tilts are found together by Newton steps, each one aggregation over the
counts of documents by source and size. Rates become whole copies by a hash of the document's key,
against one threshold per source that brings its words nearest to the target.

Only DataFrame operations are used. Tables of sources are small next to those of documents; nothing but
one figure per step, the number of sources still off their target, comes to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.store import free_name, written
from paddock.llm.words import WORD

MAX_STEPS = 60
CLOSE = 1e-6
BINS = 4096  # of each of the two levels at which a source's rounding threshold is searched


def word_count(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], cap: float) -> DataFrame:
    """(source, source_size) with ``position`` and ``target``.

    Sources by code point, null last, weigh ``weights`` in turn and share the total of all sizes. A
    target stops at ``cap`` times its source's size; what it leaves goes to the others by weight. So
    there is one level, and each target is the smaller of weight times level and the source's limit.
    """
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1
    sized = (sizes.withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
             .withColumn("most", F.col("source_size") * float(cap)))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "position")
    before = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The first source that its limit does not stop sets the level for itself and all that follow it.
    level = (F.sum("source_size").over(Window.partitionBy()) - before) / weight_left
    levels = sized.withColumn("level", level).withColumn(
        "level", F.first(F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("level")), ignorenulls=True)
        .over(by_need.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return levels.select("source", "source_size", "position",
                         F.coalesce(F.col("weight") * F.col("level"), F.col("most")).alias("target"))


def _log_rate(cap: float) -> Column:
    return F.coalesce(F.least(F.col("tilt") * F.col("x"), F.lit(math.log(cap))), F.lit(math.log(cap)))


def balance(counts: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """``targets`` with the ``tilt`` of each source; null where every document takes ``cap`` copies.

    ``counts`` has the number ``n`` of documents for each source ``position``, ``size`` and ``x``. The
    words taken grow with the tilt, so a Newton step that leaves the range known to hold the solution
    is replaced by the middle of that range.
    """
    full = F.col("target") >= F.col("source_size") * (cap * (1 - 1e-9))
    state = written(targets.select("*", F.when(~full, F.lit(0.0)).alias("tilt"), F.lit(-math.inf).alias("low"),
                                   F.lit(math.inf).alias("high"), F.lit(True).alias("off")), "tilts")
    words = F.col("n") * F.col("size") * F.exp(_log_rate(cap))
    over = F.col("taken") - F.col("target")
    off = F.coalesce(F.abs(over) > F.col("target") * CLOSE, F.lit(False))
    step = F.col("tilt") - F.when(F.col("slope") > 0, over / F.col("slope"))
    for _ in range(MAX_STEPS):
        sums = (counts.join(state.where("off AND tilt IS NOT NULL").select("position", "tilt"), "position")
                .groupBy("position")
                .agg(F.sum(words).alias("taken"),
                     F.sum(F.when(_log_rate(cap) < math.log(cap), words * F.col("x"))).alias("slope")))
        state = written(
            state.join(sums, "position", "left")
            .withColumns({"off": off, "low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")),
                          "high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high")), "step": step})
            .withColumn("tilt", F.when(~F.col("off"), F.col("tilt"))
                        .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select(*state.columns), "tilts")
        if not state.where("off").count():
            break
    return state.drop("low", "high", "off")


def _reached(rows: DataFrame, tick: Column) -> DataFrame:
    """For each source, the bin of ``tick`` in which the words of its rows reach ``missing``.

    ``words`` are those of the bin, and ``missing`` is what the bins before it leave missing.
    """
    bins = rows.groupBy("position", "missing", tick.alias("bin")).agg(F.sum("size").alias("words"))
    after = F.sum("words").over(Window.partitionBy("position").orderBy("bin"))
    first = F.struct("bin", "words", (F.col("missing") - F.col("after") + F.col("words")).alias("missing"))
    return (bins.withColumn("after", after).where("after >= missing").groupBy("position")
            .agg(F.min_by(first, "bin").alias("b")).select("position", "b.*"))


def _threshold(rows: DataFrame) -> DataFrame:
    """``_reached`` by single ticks, found in two steps so that no window sees more than BINS rows of a source."""
    coarse = written(_reached(rows, F.floor(F.col("tick") / BINS)), "thresholds")
    within = rows.drop("missing").join(coarse.drop("words"), "position").where(F.floor(F.col("tick") / BINS) == F.col("bin"))
    return written(_reached(within, F.col("tick")), "thresholds")


def copies(docs: DataFrame, key: Column, size: Column, source: Column, weights: tuple[float, ...] = (5, 2, 1),
           cap: int = 3, evenness: float = 0.9) -> DataFrame:
    """``docs`` with the columns ``size``, ``source_size``, ``target`` and ``copies`` of each row.

    ``cap`` is the most copies a document can have. ``evenness`` from 0 to 1 says how alike the rates
    within a source are: at 1 all documents share one rate, at 0 long documents change first and most
    documents keep near one copy.

    A null source is a source of its own, documents without words keep one copy, and an empty table
    stays empty. Rows with equal keys get equal copies, so a source whose rows repeat one key can miss
    its target by the size of those rows. Columns of ``docs`` with the names of new ones keep them: the
    new ones then start with an underscore.
    """
    narrow = written(docs.select(source.alias("source"), size.alias("size"),
                                 F.shiftrightunsigned(F.xxhash64(key.cast("string")), 11).alias("draw")), "sizes")
    by_size = written(narrow.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    targets = source_targets(by_size.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                                          F.sum("n").alias("documents")), list(weights), cap)
    targets = written(targets, "targets")
    x = F.pow(F.col("size") / F.greatest(F.col("source_size"), F.lit(1)), F.lit(1.0 - evenness))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    counts = (by_size.where("size > 0").join(targets, same(by_size, targets))
              .select("position", "size", "n", x.alias("x")))
    tilts = balance(written(counts, "size-counts"), targets, cap)

    def rounded(rows: DataFrame) -> DataFrame:
        """Whole copies, and the order (``tick``) in which rows get one more; null for whole rates."""
        rate = F.when(F.col("size") > 0, F.exp(_log_rate(cap))).otherwise(1.0)
        rows = rows.withColumn("x", x).withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-9))
        part = F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))
        late = (F.col("draw") + 1) / float(1 << 53)
        return rows.withColumn("tick", F.when(part > 0, F.floor(late / (late + part) * (BINS * BINS))))

    drawn = rounded(narrow.join(tilts, same(narrow, tilts)).select("position", "target", "source_size", "tilt",
                                                                  narrow["size"], "draw"))
    drawn = written(drawn.select("position", "target", "size", "whole", "tick"), "draws")
    missing = drawn.groupBy("position").agg((F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("missing"))
    open_rows = drawn.where("tick IS NOT NULL AND size > 0").join(missing.where("missing > 0"), "position")
    # Rows below the first threshold fit whole; of the rest, those small enough fill what is then missing.
    first = _threshold(open_rows)
    spare = open_rows.drop("missing").join(first.drop("words"), "position").where("tick >= bin AND size <= missing")
    second = _threshold(spare.drop("bin"))
    nearest = F.col("bin") + F.when(F.col("missing") * 2 >= F.col("words"), 1).otherwise(0)
    limits = (tilts.join(missing.where("missing > 0").select("position", F.lit(BINS * BINS).alias("all")), "position", "left")
              .join(first.select("position", F.col("bin").alias("first"), F.col("missing").alias("small")), "position", "left")
              .join(second.select("position", nearest.alias("second")), "position", "left"))
    limits = written(limits.select("source", "source_size", "target", "tilt", F.coalesce("first", "all").alias("below"),
                                   F.coalesce("small", F.lit(0)).alias("small"),
                                   F.coalesce("second", "all").alias("small_below")), "limits")

    names = [free_name(docs, n) for n in ("size", "source_size", "target", "copies")]
    row = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), source.alias("source"),
                      size.alias("size"), F.shiftrightunsigned(F.xxhash64(key.cast("string")), 11).alias("draw"))
    placed = rounded(row.join(limits, same(row, limits)).drop(limits["source"]))
    fits = (F.col("tick") < F.col("below")) | ((F.col("size") <= F.col("small")) & (F.col("tick") < F.col("small_below")))
    extra = F.when(fits, 1).otherwise(0)
    return placed.select("row.*", F.col("size").alias(names[0]), F.col("source_size").alias(names[1]),
                         F.col("target").alias(names[2]), (F.col("whole") + extra).cast("int").alias(names[3]))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words the training mix takes of every document, with sources weighing 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "document-sizes")
    mixed = copies(sized, F.col("doc_id"), F.col("words"), F.col("source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
