"""Archives by round trip, vector searches against brute force. All records and vectors are made up."""

import math
import tempfile

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from paddock.llm import mtree, vectors as search, vptree, warc
from paddock.llm.components import components


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    pages = [(1, "http://a/é\r\nX: y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\nWARC/1.1" * 500)]
    df = spark.createDataFrame(pages, "id long, url string, html string")
    rows = warc.with_revisits(df, "id", F.encode("html", "UTF-8"), least_bytes=1)
    assert {r.id: r.refers_to for r in rows.collect()} == {1: 2, 2: None, 3: None, 4: None, 5: None}
    text = lambda c: F.col(c).cast("string").alias({"id": "record_id"}.get(c, c))
    index = warc.write_bundles(rows.select(text("id"), F.col("url").alias("uri"), "payload", text("refers_to")).coalesce(1),
                               f"file://{tempfile.mkdtemp()}", "2024-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_bundles(index).collect()}
    assert {k: r.payload for k, r in got.items()} == {"1": None, "2": b"same", "3": b"", "4": b"", "5": pages[4][2].encode()}
    assert (got["1"].record_type, got["1"].refers_to, got["1"].payload_bytes) == ("revisit", "2", 4)
    assert got["1"].payload_digest == got["2"].payload_digest and got["1"].target_uri == "http://a/é%0D%0AX: y"
    assert [r.payload for r in warc.read_bundles(index.where("record_id = '2'")).collect()] == [b"same"]
    place = index.where("record_id = '5'").first()
    store, path = fs.FileSystem.from_uri(place.bundle)
    with store.open_input_file(path) as file:
        assert warc.read_seek_table(file)[place.frame][:2] == (place.frame_offset, place.frame_length)
    assert warc.read_bundles(warc.write_bundles(rows.limit(0).select(text("id"), F.col("url").alias("uri"), "payload",
                             text("refers_to")), f"file://{tempfile.mkdtemp()}", "2024")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    rows = [(i, (random.normal(size=8) + 3 * random.integers(0, 3, 8)).tolist()) for i in range(700)]
    rows += [(800 + i, rows[0][1]) for i in range(12)]  # copies, for ties
    rows += [(900, None), (901, []), (902, [0.0] * 8), (903, [math.nan] * 8), (904, [None] + [1.0] * 7),
             (905, [math.inf] * 8), (910, [1.0, 2.0]), (920, [2.0, 1.0])]
    return rows


def best(vectors, query, score, k):
    scored = [(-score(query[1], v), i) for i, v in vectors if i != query[0] and len(v) == len(query[1])]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_largest_products_are_exact(spark, vectors):
    df = spark.createDataFrame(vectors, "id long, v array<double>")
    good = [(i, np.floor(256 * np.array(v))) for i, v in vectors if v and None not in v and np.isfinite(v).all()]
    got = {}
    for r in mtree.largest_products(df, df.where("id % 10 = 0"), "id", "v", k=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q[0]: best(good, q, lambda a, b: int(a @ b), 4) for q in good if q[0] % 10 == 0}
    assert mtree.largest_products(df.limit(0), df, "id", "v").count() == 0


def test_most_similar_is_exact_with_full_care_and_close_below(spark, vectors):
    df = spark.createDataFrame(vectors, "id long, v array<double>")
    good = [(i, np.array(v)) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)]
    cosine = lambda a, b: round(float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)), 12)
    want = {q[0]: best(good, q, cosine, 4) for q in good if q[0] % 10 == 0}
    for care, least in ((1.0, 1.0), (vptree.CARE, 0.9)):
        got = {}
        for r in vptree.most_similar(df, df.where("id % 10 = 0"), "id", "v", 4, care).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert got.keys() == want.keys()
        found = sum(len(set(want[q]) & set(got[q])) for q in want)
        assert found >= least * sum(map(len, want.values()))


@pytest.mark.parametrize("find", [mtree.largest_products, vptree.most_similar])
def test_queries_meet_every_shard_without_being_broadcast(spark, vectors, find, monkeypatch, capsys):
    df = spark.createDataFrame(vectors, "id long, v array<double>")
    whole = sorted(map(tuple, find(df, df, "id", "v", 4).collect()))
    for name, rows in (("SHARD_ROWS", 150), ("BLOCK_ROWS", 40), ("BLOCKS_AT_ONCE", 3)):
        monkeypatch.setattr(search, name, rows)
    found = find(df, df, "id", "v", 4)
    rows = sorted(map(tuple, found.collect()))
    assert len(rows) == len(whole) and (find is vptree.most_similar or rows == whole)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
