"""WARC archives of web pages: a writer that stores equal payloads once, and a salvage reader.

Archives are sequences of gzip members with one record each. The reader checks every member and
record. Where a check fails it looks for the next valid member (or, in plain archives, the next
version line), goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.llm.storage import stored
from flatbed.operators.skew import skew_join
from flatbed.session import scratch_path
from flatbed.sources.parquet import read_table

#: Payloads from this many bytes on are stored once; further records refer to the first.
REVISIT_BYTES = 1000
#: Bytes of records that are handed on together, or one record if it is longer, and how many of these a file holds.
#: So files fit in one task's memory, however long the pages are on average.
BUNDLE_BYTES, FILE_BUNDLES = 4_000_000, 64
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of an archive that are unpacked at a time; what follows a member is read again for the next.
READ_BYTES = 8_192
GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
#: An empty gzip member. Spark's text writer puts a separator after every row; this one keeps the file valid.
EMPTY_MEMBER = GZIP + bytes(6) + b"\xff\x03" + bytes(9)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(value: object) -> str:
    """A header value without line breaks."""
    return re.sub(r"[\r\n]+", " ", "" if value is None or value != value else str(value))


def make_record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str, revisit: bool) -> bytes:
    """One WARC record as a gzip member; a revisit has the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{_line(page_id)}>", "WARC-Date": date,
              "WARC-Target-URI": _line(url), "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{_line(refers_to)}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


LOG = logging.getLogger(__name__)


@dataclass
class Part:
    """A stretch of an archive: a valid record (``fields`` and ``block``) or a gap with its ``problem``."""

    start: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""
    problem: str | None = None


def read_record(data: bytes, at: int = 0) -> Part:
    """The record that begins at ``at``; raises ValueError if any check fails."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head < 0:
        raise ValueError("no record header")
    fields = {}
    for line in data[at:head].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("broken header line")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no length")
    start = head + 4
    end = start + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[start:end]
    if fields.get("warc-block-digest", _digest(block)) != _digest(block):
        raise ValueError("wrong digest")
    return Part(at, end + 4, fields, block)


def _read_member(data: bytes, at: int) -> Part:
    """The gzip member at ``at`` with its record, or with no fields if it is empty."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and end < len(data):
            parts.append(unpacker.decompress(data[end:end + READ_BYTES]))
            end = min(len(data), end + READ_BYTES)
    except zlib.error as error:
        raise ValueError(str(error)) from None
    if not unpacker.eof:
        raise ValueError("cut off")
    plain, end = b"".join(parts), end - len(unpacker.unused_data)
    if not plain:
        return Part(at, end)
    record = read_record(plain)
    if record.end != len(plain):
        raise ValueError("more than one record")
    return Part(at, end, record.fields, record.block)


def salvage(data: bytes) -> Iterator[Part]:
    """All valid records of an archive, compressed by record or plain, and the gaps between them."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            part = _read_member(data, at) if data.startswith(GZIP, at) else read_record(data, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            found = [x for x in (data.find(GZIP, at + 1), data.find(VERSION, at + 1)) if x > 0]
            at = min(found, default=len(data))
            continue
        if gap is not None:
            yield Part(gap, at, problem=problem)
            gap = None
        if part.fields:
            yield part
        at = part.end
    if gap is not None:
        yield Part(gap, len(data), problem=problem)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC files below ``path``, one record for every row.

    Of equal payloads of 1000 bytes or more, the row with the largest id is a response and the others
    are revisits of it; smaller ones are all responses. A null html is an empty payload. Rows with a null id
    revisit like others; rows that repeat the largest id, or groups without any id, are all responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                    .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = skew_join(rows, repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    (marked.select(F.col("page_id").cast("string"), "url", "payload", F.col("first").cast("string"), revisit.alias("revisit"))
           .mapInArrow(_bundles(date), "value binary").select(F.col("value").cast("string"))
           .write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
           .option("maxRecordsPerFile", FILE_BUNDLES).text(path))


def _bundles(date: str):
    """For ``mapInArrow``: the records of all rows, several in one value until it has ``BUNDLE_BYTES``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = bytearray()
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, payload, first, revisit = (value.as_py() for value in row)
                bundle += make_record(page_id, url, payload, first, date, revisit)
                if len(bundle) >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_pydict({"value": [bytes(bundle)]})
                    bundle = bytearray()
        if bundle:
            yield pa.RecordBatch.from_pydict({"value": [bytes(bundle)]})
    return run


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives below ``path``.

    ``(file, start, end, problem, record_type, page_id, refers_to, url, payload_bytes, payload_digest, payload)``;
    for a gap only the first four are set. A revisit's length and digest are those of the payload it refers to.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(_parse, (
        "file string, start long, end long, problem string, record_type string, page_id string, refers_to string, url string, "
        "payload_bytes long, payload_digest string, payload binary"))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the parts of every file, handed on whenever their payloads have ``BUNDLE_BYTES``."""
    text, number = pa.string(), pa.int64()
    schema = pa.schema({"file": text, "start": number, "end": number, "problem": text, "record_type": text, "page_id": text, "refers_to": text,
                        "url": text, "payload_bytes": number, "payload_digest": text, "payload": pa.binary()})
    for batch in batches:
        for file, content in zip(*batch.columns):
            rows, size = [], 0
            for part in salvage(content.as_py()):
                rows.append(_row(part) | {"file": file.as_py()})
                size += len(part.block)
                if size >= BUNDLE_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _row(part: Part) -> dict:
    row = {"start": part.start, "end": part.end, "problem": part.problem}
    if not part.fields:
        return row
    ident = lambda name: part.fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
    head, _, payload = part.block.partition(b"\r\n\r\n")
    kind = part.fields.get("warc-type")
    length = re.search(rb"(?i)content-length: *(\d+)", head)
    digest = part.fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return row | {"record_type": kind, "page_id": ident("warc-record-id"), "refers_to": ident("warc-refers-to"),
                  "url": part.fields.get("warc-target-uri"), "payload": payload if kind != "revisit" else None,
                  "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
                  "payload_digest": base64.b32decode(digest).hex() if kind == "revisit" else hashlib.sha1(payload).hexdigest()}


def valid_records(parts: DataFrame) -> DataFrame:
    """The records among ``parts`` of archives; how many gaps there are, and how long, goes to the log."""
    gaps, size = parts.where("problem is not null").agg(F.count("*"), F.sum(F.col("end") - F.col("start"))).first()
    if gaps:
        LOG.warning("No valid record in %d gaps with %d bytes", gaps, size)
    return parts.where("problem is null")


def run_warc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return valid_records(stored(read_archives(spark, path).drop("payload"), "parts")).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))
