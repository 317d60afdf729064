"""Write web pages as WARC records in seekable Zstandard bundles, and read them back.

A bundle is a file of independent frames, each with a group of whole records, and a seek table at its
end, in the layout of the Zstandard seekable format. An index maps each record to its bundle, its frame
and its offset within the frame, so that a reader opens one frame and not the bundle. Records whose
payload another record already holds are written as revisits without it.

Every task writes bundles under new names, and the index is stored only when all have ended. So a task
that runs again after a lost executor leaves files that no index names, and never a damaged archive.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.store import written
from paddock.session import new_run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
SKIPPABLE = 0x184D2A5E  # magic number of the frame that holds the seek table
SEEKABLE = 0x8F92EAB1  # magic number that ends the file

INDEX = ("record_id string, bundle string, frame int, frame_offset long, frame_length long, "
         "record_offset long, record_length long")
RECORD = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a bundle: compressed and full size of each frame before it."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """(offset, compressed size, full size) of each frame of an open bundle."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(file.size() - 9 - 8 * count)
    frames, offset = [], 0
    for packed, full in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((offset, packed, full))
        offset += packed
    return frames


def _line(text: str) -> str:
    """A header value on one line: control characters are escaped as in URLs."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in text)


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without the payload if it refers to another record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_line(record_id)}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {_line(uri)}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_line(refers_to)}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[dict]:
    """The records of a decompressed frame, with the columns of RECORD."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        head = dict(x.split(": ", 1) for x in frame[at:body - 4].decode().split("\r\n")[1:])
        at = body + int(head["Content-Length"]) + 4
        payload = frame.index(b"\r\n\r\n", body) + 4
        http = dict(x.split(": ", 1) for x in frame[body:payload - 4].decode().split("\r\n")[1:])
        revisit = head["WARC-Type"] == "revisit"
        yield {"record_id": head["WARC-Record-ID"][1:-1], "record_type": head["WARC-Type"],
               "target_uri": head.get("WARC-Target-URI"), "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
               "refers_to": head["WARC-Refers-To"][1:-1] if revisit else None,
               "payload_bytes": int(http["Content-Length"]), "payload": None if revisit else frame[payload:at - 4]}


class _Bundle:
    """One file being written; keeps the sizes of its frames."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri, self.file, self.frames, self.size = f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None), [], 0

    def add(self, records: list[tuple[str, bytes]]) -> Iterator[tuple]:
        full = b"".join(r for _, r in records)
        packed = zstandard.ZstdCompressor(level=3).compress(full)
        self.file.write(packed)
        at = 0
        for record_id, r in records:
            yield record_id, self.uri, len(self.frames), self.size, len(packed), at, len(r)
            at += len(r)
        self.frames.append((len(packed), len(full)))
        self.size += len(packed)

    def close(self) -> None:
        self.file.write(seek_table(self.frames))
        self.file.close()


def _rows(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


_INDEX_ARROW = pa.schema([("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32())]
                         + [(n, pa.int64()) for n in ("frame_offset", "frame_length", "record_offset", "record_length")])


def write_bundles(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write (record_id, uri, payload, refers_to) as bundles in ``folder``; returns the stored index.

    ``folder`` is a URI that pyarrow can write and every executor reaches. A null payload is empty, a
    record larger than a frame gets a frame of its own, and an empty table gives an empty index.
    """

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, group, size = None, [], 0
        for batch in batches:
            index = []
            for record_id, uri, payload, refers_to in zip(*batch.columns):
                bundle = bundle or _Bundle(folder)
                r = record(record_id.as_py(), uri.as_py(), payload.as_py() or b"", refers_to.as_py(), date)
                if group and size + len(r) > FRAME_BYTES:
                    index += bundle.add(group)
                    group, size = [], 0
                    if bundle.size >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = _Bundle(folder)
                group.append((record_id.as_py(), r))
                size += len(r)
            if index:
                yield _rows(index, _INDEX_ARROW)
        if bundle:
            yield _rows(list(bundle.add(group)), _INDEX_ARROW)
            bundle.close()

    return written(records.select("record_id", "uri", "payload", "refers_to").mapInArrow(bundled, INDEX), "warc-index")


def read_bundles(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` lists, read frame by frame; filter the index to read only some.

    Without ``payloads`` that column is null. A revisit has no payload of its own.
    """
    frames = index.groupBy("bundle", "frame", "frame_offset", "frame_length").agg(F.collect_set("record_id").alias("ids"))
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, _, offset, length, ids in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = fs.FileSystem.from_uri(bundle)
                with store.open_input_file(path) as file:
                    frame = zstandard.ZstdDecompressor().decompress(file.read_at(length, offset))
                wanted = set(ids)
                rows = [r for r in parse_records(frame) if r["record_id"] in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[n] if payloads or n != "payload" else None for r in rows], t)
                     for n, t in zip(names, types)], names)

    return frames.mapInArrow(opened, RECORD)


def with_revisits(pages: DataFrame, key: str, payload: Column, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``payload`` (binary, never null) and ``refers_to``.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the largest ``key`` keeps null;
    the others refer to it. The holders are found by a partial aggregation, and only digests that occur
    twice are joined back, so neither a very common payload nor the payloads themselves gather anywhere.
    """
    digest = F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256))
    rows = pages.withColumn("payload", F.coalesce(payload, F.lit(b""))).withColumn("digest", digest)
    holders = (rows.where("digest IS NOT NULL").groupBy("digest")
               .agg(F.max(key).alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    holder = F.when(F.col("holder") != F.col(key), F.col("holder"))
    return rows.join(holders, "digest", "left").withColumn("refers_to", holder).drop("digest", "holder")


def page_archive(spark: SparkSession, sf_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, then report each record as the archive holds it."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = with_revisits(pages, "page_id", F.encode("html", "UTF-8"))
    folder = new_run_dir(spark, "warc")
    folder = folder if ":" in folder else f"file://{folder}"
    index = write_bundles(rows.select(name("page_id").alias("record_id"), F.col("url").alias("uri"), "payload",
                                      name("refers_to").alias("refers_to")), folder, date)
    number = lambda c: F.element_at(F.split(c, ":"), -1).cast("long")
    return read_bundles(index, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
