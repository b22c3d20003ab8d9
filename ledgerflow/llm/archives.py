"""Web archives as seekable bundles.

Pages become WARC records, grouped into Zstandard frames that can each be
decompressed alone. A bundle is a file of such frames that ends in a table of
their sizes (the seekable Zstandard format), so a record is found by its frame
and its offset in that frame without reading the rest. Plain Zstandard tools read
the bundles too."""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_path

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 23
TABLE_MAGIC = struct.pack("<I", 0x184D2A5E)
FOOTER_MAGIC = struct.pack("<I", 0x8F92EAB1)
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record holding it."""
    block = _HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{record_id}"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing table for frames of these (compressed, whole) sizes."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes)
    return TABLE_MAGIC + struct.pack("<I", len(entries) + 9) + entries + struct.pack("<IB", len(sizes), 0) + FOOTER_MAGIC


def frames(bundle: BinaryIO) -> list[tuple[int, int]]:
    """(position, compressed size) of each frame, from the table at the file's end."""
    bundle.seek(-9, 2)
    count, _, magic = struct.unpack("<IB4s", bundle.read(9))
    if magic != FOOTER_MAGIC:
        raise ValueError("not a seekable bundle")
    bundle.seek(-9 - 8 * count, 2)
    sizes = [a for a, _ in struct.iter_unpack("<II", bundle.read(8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def parse_record(frame: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """(fields with the page's HTTP length as ``Payload-Length``, payload, next offset)."""
    end = frame.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
    begin, size = end + 4, int(fields["Content-Length"])
    body = frame.index(b"\r\n\r\n", begin) + 4
    fields["Payload-Length"] = re.search(rb"Content-Length: (\d+)", frame[begin:body])[1].decode()
    return fields, frame[body:begin + size], begin + size + 4


def read_record(bundle: BinaryIO, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record of an open bundle, reading only its frame."""
    position, size = frames(bundle)[frame]
    bundle.seek(position)
    return parse_record(zstandard.decompress(bundle.read(size)), offset)[:2]


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page under ``path``. Among equal payloads of at least
    ``least_bytes`` the one with the smallest id is kept, the others refer to it.
    A null payload is empty. Rows that repeat an id get a record each."""
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    typed = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest",
        F.when(F.col("first") != F.col("id"), F.col("first")).cast("string").alias("refers_to"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        done, sizes, records, waiting = [], [], [], 0

        def close_frame():
            raw = b"".join(records)
            done.append(compressor.compress(raw))
            sizes.append((len(done[-1]), len(raw)))
            records.clear()

        def close_bundle():
            out = b"".join([*done, seek_table(sizes)]).removesuffix(FOOTER_MAGIC)
            done.clear(), sizes.clear()
            return pa.RecordBatch.from_arrays([pa.array([out], pa.binary())], ["value"])

        for batch in batches:
            for n in range(len(batch)):
                record = warc_record(*(c[n].as_py() for c in batch.columns), date)
                records.append(record)
                waiting += len(record)
                if waiting >= FRAME_BYTES:
                    close_frame()
                    waiting = 0
                    if sum(a for a, _ in sizes) >= BUNDLE_BYTES:
                        yield close_bundle()
        if records:
            close_frame()
        if sizes:
            yield close_bundle()

    # The text writer stores a string's bytes as they are and then a line end. With
    # one row per file and the table's last four bytes as line end, each file is a
    # bundle, written and committed like any output of Spark.
    (typed.mapInArrow(bundle, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", FOOTER_MAGIC.decode("latin-1")).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record under ``path`` with its place: file, frame, and offset in the
    frame. ``payload_digest`` is computed anew where the payload is stored; a
    revisit has that of the record it refers to, and no payload."""
    schema = ("page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, "
              "file string, frame int, offset long, payload binary")
    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                file, bundle = batch.column(0)[n].as_py(), pa.BufferReader(batch.column(1)[n].as_buffer())
                for k, (position, size) in enumerate(frames(bundle)):
                    bundle.seek(position)
                    frame, at, rows = zstandard.decompress(bundle.read(size)), 0, []
                    while at < len(frame):
                        fields, payload, following = parse_record(frame, at)
                        stored = fields["WARC-Type"] == "response"
                        digest = hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"][7:]
                        rows.append((fields["WARC-Record-ID"][10:-1], int(fields["Payload-Length"]), digest,
                                     fields["WARC-Type"], fields.get("WARC-Refers-To", "")[10:-1] or None, file, k, at,
                                     payload if stored and payloads else None))
                        at = following
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def write_record_map(spark: SparkSession, archives: str, path: str) -> None:
    """Store the place of every record under ``archives``: page_id, file, frame and offset
    in the frame, in order of page_id, so that a search for few ids reads little of it."""
    places = read_archives(spark, archives, payloads=False).select("page_id", "file", "frame", "offset")
    places.repartitionByRange("page_id").sortWithinPartitions("page_id").write.parquet(path)


def read_pages(record_map: DataFrame, page_ids: list[str]) -> DataFrame:
    """The records of some pages: page_id, record_type, refers_to and payload (empty for
    a revisit). Only files that hold one of them are read, and of these only the frames
    that do are unpacked. Unknown ids give no row, repeated ones as many as were stored."""
    places: dict[str, list[tuple[int, int]]] = {}
    for r in record_map.where(F.col("page_id").isin(page_ids)).collect():
        places.setdefault(r.file, []).append((r.frame, r.offset))
    names = ["page_id", "record_type", "refers_to", "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                bundle = pa.BufferReader(batch.column(1)[n].as_buffer())
                found = [read_record(bundle, *place) for place in places[batch.column(0)[n].as_py()]]
                rows = [(fields["WARC-Record-ID"][10:-1], fields["WARC-Type"],
                         fields.get("WARC-Refers-To", "")[10:-1] or None, payload) for fields, payload in found]
                types = [pa.string(), pa.string(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "page_id string, record_type string, refers_to string, payload binary"
    spark = record_map.sparkSession
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(sorted(places)).select("path", "content").mapInArrow(read, schema)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: size, digest and kind of
    each page's record."""
    path = new_run_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"))
