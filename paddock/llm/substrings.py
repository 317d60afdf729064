"""Remove passages that occur more than once in a corpus, by hashes of word windows grouped by anchor.

A window is a fixed number of consecutive words. A word goes if any window over it occurs anywhere else.
Texts are cut into factors, runs of windows, which are looked up among those of all texts:

1. Every window has an anchor, the short word sequence in it with the least hash. Copies of a window
   have the same anchor, so a bitmap of the anchors seen twice, built over all texts, rules most out.
2. The windows around one anchor form a factor. A factor that occurs again as a whole is a duplicate,
   and is found by one row instead of one for each window.
3. Copied passages end within a factor. So for anchors with a factor that does not recur as a whole,
   the windows are compared one by one.

Bitmaps have a fixed size and only save work: a wrong bit adds comparisons and changes no result. Hashes
have 64 bits. Copies of very common passages are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm import words as W
from paddock.llm.bitmaps import gather
from paddock.llm.store import free_name, written

ANCHOR_WORDS = 16


class Factors(NamedTuple):
    """The factors of consecutive texts: their first windows, numbers of windows, anchors and hashes."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray
    window_hash: np.ndarray


def parse(words: W.Words, window: int) -> Factors:
    """Cut texts into factors. Positions are words, counted over all texts; a text shorter than a window has none."""
    short = min(ANCHOR_WORDS, window)
    grams, choices = W.grams(words, short), window - short + 1
    count = max(len(words.hash) - window + 1, 0)
    # The least gram of each window, the first of equals, by comparing ever longer runs.
    least, at, reach = grams, np.arange(len(grams)), 1
    while reach < choices:
        step = min(reach, choices - reach)
        later = least[step:] < least[:-step] if step < len(least) else np.zeros(0, bool)
        at = np.where(later, at[step:], at[:len(later)])
        least = np.where(later, least[step:], least[:len(later)])
        reach += step
    whole = W.inside(words, window)[:count]
    begins = whole.copy()
    begins[1:] &= (at[1:count] != at[:count - 1]) | ~whole[:-1]
    start = np.flatnonzero(begins)
    hashes = W.grams(words, window)
    if not len(start):
        return Factors(start, start, least[:0], least[:0], hashes)
    number = np.cumsum(begins) - 1
    inside = np.flatnonzero(whole)
    number = number[inside]
    windows = np.bincount(number, minlength=len(start))
    place = inside - start[number]
    total = np.add.reduceat(hashes[inside] * W._FACTOR[place], np.concatenate([[0], np.cumsum(windows)[:-1]]))
    return Factors(start, windows, least[start], W.mix(total + windows.astype(np.uint64)), hashes)


def text_class(words: W.Words) -> np.ndarray:
    """One hash for the whole word sequence of each text."""
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
    mixed = W.mix(words.hash + W.mix(place.astype(np.uint64) + np.uint64(1)))
    total = np.zeros(len(mixed) + 1, np.uint64)
    np.cumsum(mixed, out=total[1:])
    return W.mix(total[words.first[1:]] - total[words.first[:-1]] + np.diff(words.first).astype(np.uint64)).view(np.int64)


def _parsed(batch: pa.RecordBatch, window: int) -> Iterator[tuple[W.Words, Factors]]:
    for piece in W.slices(batch, 0):
        words = W.split(piece.column(0))
        yield words, parse(words, window)


def _scan(docs: DataFrame, text: str, window: int, schema: str, rows) -> DataFrame:
    """Parse all texts slice by slice; ``rows(words, factors)`` gives the columns of ``schema``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def scanned(batches):
        for batch in batches:
            for words, factors in _parsed(batch, window):
                yield pa.RecordBatch.from_arrays(rows(words, factors), names)

    return docs.select(text).mapInArrow(scanned, schema)


def _in_text(words: W.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of the text that holds each word, and the word's place in it."""
    text = np.searchsorted(words.first, at, "right") - 1
    return text_class(words)[text], at - words.first[text]


def duplicate_spans(docs: DataFrame, text: str, window: int) -> DataFrame:
    """(class, spans): for each word sequence, sorted (first word, length) pairs that other windows repeat.

    Copies of a text share one row. Spans can overlap.
    """
    share = docs.sparkSession.sparkContext.broadcast

    anchors = lambda batch: (factors.anchor for _, factors in _parsed(batch, window))
    repeated = share(gather(docs.select(text), anchors, least=2))

    def factor_rows(words, f):
        keep = np.flatnonzero(repeated.value.holds(f.anchor))
        where, start = _in_text(words, f.start[keep])
        return [pa.array(where), pa.array(start, pa.int32()), pa.array(f.windows[keep], pa.int32()),
                pa.array(f.anchor[keep].view(np.int64)), pa.array(f.hash[keep].view(np.int64))]

    factors = written(_scan(docs, text, window, "class long, start int, windows int, anchor long, factor long",
                            factor_rows), "factors")
    counts = written(factors.groupBy("factor").agg(F.count("*").alias("n"), F.min("anchor").alias("anchor")), "factor-counts")
    # Anchors that occur again, but with a factor that does not.
    open_anchors = (counts.groupBy("anchor").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
                    .where("n > 1 AND least = 1").select("anchor"))
    column = lambda batch: [batch.column(0).to_numpy().view(np.uint64)]
    contested = share(gather(open_anchors, column))
    single = share(gather(counts.where("n = 1").select("factor"), column))

    def window_rows(words, f):
        """The windows of contested anchors; those of recurring factors only to compare with, so without a place."""
        keep = np.flatnonzero(repeated.value.holds(f.anchor) & contested.value.holds(f.anchor))
        n = f.windows[keep]
        each = np.repeat(f.start[keep] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        placed = np.repeat(single.value.holds(f.hash[keep]), n)
        where, start = _in_text(words, each)
        return [pa.array(where, mask=~placed), pa.array(start, pa.int32(), mask=~placed),
                pa.array(f.window_hash[each].view(np.int64))]

    windows = written(_scan(docs, text, window, "class long, start int, window long", window_rows), "windows")
    whole = factors.join(counts.where("n > 1").select("factor"), "factor").select(
        "class", "start", (F.col("windows") + (window - 1)).alias("length"))
    again = windows.groupBy("window").count().where("count > 1").select("window")
    part = windows.where("class IS NOT NULL").join(again, "window").select(
        "class", "start", F.lit(window).alias("length"))
    return (whole.union(part).groupBy("class", "start").agg(F.max("length").alias("length"))
            .groupBy("class").agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans")))


def kept_words(texts: pa.Array, spans: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text its number of words, the number in its spans, and the others joined by one space."""
    words = W.split(texts)
    of_text = np.repeat(np.arange(len(texts)), np.array([0 if s is None else len(s) for s in spans.to_pylist()], int))
    flat = spans.flatten()
    start = words.first[of_text] + flat.field("start").to_numpy(zero_copy_only=False)
    edges = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + flat.field("length").to_numpy(zero_copy_only=False), -1)
    keep = np.cumsum(edges)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(keep)])
    kept, total = np.diff(before[words.first]), np.diff(words.first)
    # Copy the bytes of kept words, each but a text's last with the byte after it, made a space.
    first, end = words.start[keep], words.end[keep]
    last = np.zeros(len(first), bool)
    last[before[words.first[1:]][kept > 0] - 1] = True
    raw = np.append(words.data, np.uint8(32))
    raw[end[~last]] = 32
    edges = np.zeros(len(raw) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, end + ~last, -1)
    size = np.concatenate([[0], np.cumsum(end - first + ~last)])
    offsets = size[before[words.first]].astype(np.int64)
    joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()),
                                              pa.py_buffer(raw[np.cumsum(edges)[:-1] > 0].tobytes()))
    return pa.array(total, pa.int64()), pa.array(total - kept, pa.int64()), joined.cast(pa.string())


def remove_repeats(docs: DataFrame, text: str, window: int = 50) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` of every row.

    ``kept_text`` has the words that no repeated window covers, joined by one space. All copies of a
    passage go, the first one too, and windows are judged on the texts as given. Null texts count as
    empty; texts shorter than a window lose nothing. Repeated rows of a window or more go whole. Columns
    of ``docs`` with the names of new ones keep them: the new ones then start with an underscore.
    """
    spans = written(duplicate_spans(docs, text, window), "duplicate-spans")
    names = [free_name(docs, n) for n in ("n_words", "n_removed", "kept_text")]
    mark, at = free_name(docs, "class"), docs.columns.index(text)

    def classed(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.slices(batch, text):
                mark_of = pa.array(text_class(W.split(piece.column(at))))
                yield pa.RecordBatch.from_arrays([*piece.columns, mark_of], [*piece.schema.names, mark])

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.slices(batch, text):
                columns = [*piece.columns[:-1], *kept_words(piece.column(at), piece.column(len(piece.columns) - 1))]
                yield pa.RecordBatch.from_arrays(columns, [*piece.schema.names[:-1], *names])

    rows = docs.mapInArrow(classed, T.StructType([*docs.schema, T.StructField(mark, T.LongType())]))
    rows = rows.join(spans.toDF(mark, free_name(rows, "spans")), mark, "left").drop(mark)
    return rows.mapInArrow(cut, T.StructType([*docs.schema, *(T.StructField(n, t) for n, t in zip(
        names, (T.LongType(), T.LongType(), T.StringType())))]))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur elsewhere too."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeats(docs, "text", window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
