"""Web archives: WARC records in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each a group of whole records.  Two
skippable frames close it: a directory that maps record identifiers to a frame and an
offset within its content, and the seek table of the Zstandard seekable format.  Any
Zstandard tool unpacks a bundle to a plain WARC file, and a reader that wants a few
records unpacks only their frames.

Bundles are written and read by Spark's own file sources, so they can lie in any store
that Spark reaches, and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.staged import table
from trackfold.plans.staging import shared_dir

#: Numbers of the Zstandard formats: skippable frames for the directory and the seek table, and the table's end mark.
DIRECTORY_FRAME, SEEK_TABLE_FRAME, SEEK_TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1


@dataclass(frozen=True)
class BundleSettings:
    frame_bytes: int = 1 << 18  # content per frame, before compression; a larger record has a frame of its own
    bundle_bytes: int = 1 << 25  # content per bundle
    level: int = 3
    date: str = "1970-01-01T00:00:00Z"  # WARC-Date of all records
    revisit_bytes: int = 100  # smaller payloads are always stored in full


def warc_record(name: str, uri: str | None, payload: bytes, digest: str, size: int, refers_to: str | None,
                date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit that names the record holding it."""
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:record:{name}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(uri or 'urn:record:' + name, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {size}",
    ]
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n".encode()
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:record:{refers_to}>"]
        payload = b""
    block = http + payload
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Collects records into frames; ``finish`` gives the bundle without its last four bytes."""

    def __init__(self, how: BundleSettings):
        self.how, self.packer = how, zstandard.ZstdCompressor(level=how.level)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.directory: list[tuple[str, int, int, int]] = []
        self.open, self.size = bytearray(), 0

    def add(self, name: str, record: bytes) -> None:
        if self.open and len(self.open) + len(record) > self.how.frame_bytes:
            self._close_frame()
        self.directory.append((name, len(self.frames), len(self.open), len(record)))
        self.open += record
        self.size += len(record)

    def _close_frame(self) -> None:
        self.frames.append(self.packer.compress(bytes(self.open)))
        self.sizes.append((len(self.frames[-1]), len(self.open)))
        self.open = bytearray()

    def finish(self) -> bytes:
        self._close_frame()
        listing = self.packer.compress(json.dumps(self.directory).encode())
        self.frames.append(struct.pack("<II", DIRECTORY_FRAME, len(listing)) + listing)
        self.sizes.append((len(self.frames[-1]), 0))
        entries = b"".join(struct.pack("<II", *s) for s in self.sizes)
        table_bytes = struct.pack("<II", SEEK_TABLE_FRAME, len(entries) + 9) + entries
        return b"".join(self.frames) + table_bytes + struct.pack("<IB", len(self.sizes), 0)


def write_bundles(records: DataFrame, folder: str, how: BundleSettings = BundleSettings()) -> None:
    """Write records as bundles into a new folder, one file per bundle.

    ``records`` has name, uri, payload, digest, size and refers_to (null for a full record).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle(how)
        for batch in batches:
            for name, uri, payload, digest, size, refers_to in zip(*batch.columns, strict=True):
                name = name.as_py()
                bundle.add(name, warc_record(name, uri.as_py(), payload.as_py(), digest.as_py(), size.as_py(),
                                             refers_to.as_py(), how.date))
                if bundle.size >= how.bundle_bytes:
                    yield pa.record_batch({"value": pa.array([bundle.finish()], pa.binary())})
                    bundle = Bundle(how)
        if bundle.directory:
            yield pa.record_batch({"value": pa.array([bundle.finish()], pa.binary())})

    bundles = records.select("name", "uri", "payload", "digest", "size", "refers_to").mapInArrow(run, "value binary")
    # The text sink writes a value's bytes as they are, then its line separator: here the end mark of the
    # seek table.  With one value per file, every file is a complete bundle.
    end_mark = struct.pack("<I", SEEK_TABLE_END).decode("latin-1")
    (bundles.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", end_mark).option("maxRecordsPerFile", 1).text(folder))


def frames_of(bundle: bytes) -> list[tuple[int, int, int]]:
    """The frames of a bundle by its seek table: start, packed size, content size."""
    count, _, mark = struct.unpack("<IBI", bundle[-9:])
    if mark != SEEK_TABLE_END:
        raise ValueError("not a seekable Zstandard file: its seek table is missing")
    start, frames = 0, []
    for packed, size in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        frames.append((start, packed, size))
        start += packed
    return frames


def directory_of(bundle: bytes) -> list[tuple[str, int, int, int]]:
    """Where each record lies: name, frame, offset in the frame's content, length."""
    start, packed, _ = frames_of(bundle)[-1]
    return json.loads(zstandard.ZstdDecompressor().decompress(bundle[start + 8 : start + packed]))


def read_bundles(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Read records back: name, uri, record_type, payload (null in a revisit), digest, size, refers_to, and their place.

    ``names`` asks for a few records: only the frames that hold them are unpacked.  The place is
    bundle (file), frame, at (offset in the frame's content) and length.  A payload that doesn't
    match its digest raises an error.
    """
    wanted = None if names is None else frozenset(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                bundle, path = content.as_buffer(), path.as_py()
                bundle = memoryview(bundle)
                frames, opened, text, rows = frames_of(bundle), None, b"", []
                for name, frame, at, length in directory_of(bundle):
                    if wanted is not None and name not in wanted:
                        continue
                    if frame != opened:
                        if rows:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                        start, packed, _ = frames[frame]
                        opened, text, rows = frame, unpacker.decompress(bundle[start : start + packed]), []
                    rows.append(parse(text[at : at + length]) | {
                        "name": name, "bundle": path, "frame": frame, "at": at, "length": length})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("name", pa.string()), ("uri", pa.string()), ("record_type", pa.string()),
                        ("payload", pa.binary()), ("digest", pa.string()), ("size", pa.int64()),
                        ("refers_to", pa.string()), ("bundle", pa.string()), ("frame", pa.int64()),
                        ("at", pa.int64()), ("length", pa.int64())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(
        run, "name string, uri string, record_type string, payload binary, digest string, size long, "
             "refers_to string, bundle string, frame long, at long, length long")


def parse(record: bytes) -> dict:
    """The fields of one WARC record; checks the payload against its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([\w-]+): (.*?)\r?$", head.decode(), re.M))
    payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest
                               or len(payload) != int(fields["WARC-Payload-Length"])):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    return {"uri": fields["WARC-Target-URI"], "record_type": kind, "payload": payload if kind == "response" else None,
            "digest": digest, "size": int(fields["WARC-Payload-Length"]),
            "refers_to": refers_to and refers_to.removeprefix("<urn:record:").removesuffix(">")}


def page_records(pages: DataFrame, how: BundleSettings = BundleSettings()) -> DataFrame:
    """Records for ``write_bundles`` from web pages (page_id, url, html); other columns are ignored.

    Of pages with equal html of at least ``how.revisit_bytes`` bytes, the one with the smallest
    page_id is stored in full and the others refer to it.  Null html is an empty payload.  Rows
    that repeat both id and html are all stored like the first.  Only ids and digests are
    grouped; each page's html moves once.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload").cast("long"))
    keys = pages.filter(F.col("size") >= how.revisit_bytes).select("page_id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter(
        "first < last")
    revisits = keys.join(firsts, "digest").filter("page_id > first").select("page_id", "digest", "first").distinct()
    return pages.join(revisits, ["page_id", "digest"], "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("name"), F.col("url").alias("uri"), "payload",
        "digest", "size", F.col("first").cast("string").alias("refers_to"))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole pages table in the shared folder and report what its bundles hold."""
    folder = shared_dir(spark, "warc")
    write_bundles(page_records(table(spark, data_dir, "pages")), folder)
    return read_bundles(spark, folder).select(
        F.expr("try_cast(name as bigint)").alias("page_id"), F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"),
        "frame", "at", "length")
