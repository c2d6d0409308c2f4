"""WARC archives of web pages: written by Spark, and read back past damaged places.

Pages with equal payloads are stored once, as the response with the largest
page_id; the others are revisit records that refer to it. The reader checks every
record. Where one fails, it searches for the next version line or gzip member
that begins a valid record, goes on from there and reports the bytes between as
a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import new_run_dir

#: Bytes of a file, at most about, as a reader holds one file at a time. A larger record has a file of its own.
FILE_BYTES = 64_000_000
#: Bytes that are decompressed at once.
PIECE_BYTES = 65_536
#: A list of repeated pages up to this size goes to every task; a longer one is joined by shuffling.
BROADCAST_BYTES = 16_000_000
_VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
_START = re.compile(_VERSION.pattern + rb"|\x1f\x8b\x08")
#: Digest algorithms that payloads are checked by; a digest of another kind is taken as it stands.
_ALGORITHMS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}
_SCHEMA = ("file string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
           "uri string, payload_bytes long, payload_digest string, payload binary")


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary data in base32, as WARC headers give it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a WARC record for each row of `pages` (page_id, url, html) to a new folder `path`.

    The payload is the html in UTF-8, empty if null. Of payloads that are equal
    and have `least_bytes` or more, the one with the largest page_id is the
    response. Rows that repeat that page_id with that payload are responses too.
    A null page_id or url is written as `null`; line breaks in a url are escaped.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.coalesce(F.col("page_id").cast("string"), F.lit("null")).alias("name"), F.col("page_id").cast("long").alias("page_id"), "url",
                         payload.alias("payload"), sha1_base32(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    ids = pages.where(F.col("size") >= least_bytes).select("name", "page_id", "digest")
    repeated = ids.groupBy("digest").agg(F.max(F.struct("page_id", "name")).alias("last"), F.min(F.struct("page_id", "name")).alias("first")).where("last != first")
    revisits = ids.join(repeated, "digest").where(F.col("name") != F.col("last.name")).select("name", "digest", F.col("last.name").alias("refers_to")).distinct()
    run = new_run_dir(pages.sparkSession, "warc")
    revisits.write.parquet(f"{run}/revisits")
    revisits = pages.sparkSession.read.parquet(f"{run}/revisits")
    if revisits.count() * 120 <= BROADCAST_BYTES:
        revisits = F.broadcast(revisits)
    pages = pages.join(revisits, ["name", "digest"], "left")

    end = F.lit("\r\n")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("null")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), end,
        F.lit("WARC-Record-ID: <urn:page:"), F.col("name"), F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), url, end,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), end,
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("refers_to"), F.lit(">\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(F.concat(http, body)).cast("string"),
        F.lit("\r\n\r\n"), http, body, end)
    # The text writer ends each record with the second of its two line breaks.
    files = pages.select(record.alias("value")).mapInArrow(_joined, "value string")
    files.write.option("lineSep", "\r\n").option("maxRecordsPerFile", 1).text(path)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records joined to the contents of files."""
    records, size = [], 0
    for batch in batches:
        for record in batch.column("value"):
            record = record.as_py()
            if records and size + len(record) > FILE_BYTES:
                yield pa.record_batch([pa.array(["\r\n".join(records)])], names=["value"])
                records, size = [], 0
            records.append(record)
            size += len(record)
    if records:
        yield pa.record_batch([pa.array(["\r\n".join(records)])], names=["value"])


@dataclass
class Record:
    """A record of an archive from byte `start` to `end`, or a gap if `problem` says what was wrong there."""

    start: int
    end: int
    problem: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload_bytes: int | None = None
    payload: bytes | None = None

    def digest(self) -> str | None:
        return self.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _fits(payload: bytes, digest: str | None) -> bool:
    """Whether a payload has the digest, given as `algorithm:value` in base32 or hex; SHA-1 if no algorithm is named."""
    name, _, value = (digest or "").rpartition(":")
    name = name.strip().lower().replace("-", "") or "sha1"
    if not value or name not in _ALGORITHMS:
        return True
    found = hashlib.new(name, payload).digest()
    return value.strip().rstrip("=").upper() in (base64.b32encode(found).decode().rstrip("="), found.hex().upper())


def _plain_record(data: bytes, at: int) -> Record:
    """The checked record that begins at byte `at`; ValueError says what is wrong with it."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        raise ValueError("headers don't end")
    headers = _fields(data[data.find(b"\r\n", at):head])
    size = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size) or "warc-type" not in headers:
        raise ValueError("headers lack type or length")
    start, end = head + 4, head + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("length doesn't fit")
    record = Record(at, end + 4, headers=headers)
    block = data[start:end]
    if "application/http" in headers.get("content-type", ""):
        http, _, block = block.partition(b"\r\n\r\n")
        stated = _fields(http).get("content-length", "")
        record.payload_bytes = int(stated) if stated.isdigit() and headers["warc-type"] == "revisit" else len(block)
    else:
        record.payload_bytes = len(block)
    if headers["warc-type"] != "revisit":
        record.payload = block
        if not _fits(block, headers.get("warc-payload-digest")):
            raise ValueError("payload doesn't fit its digest")
    return record


def _record(data: bytes, at: int) -> Record:
    if not data.startswith(b"\x1f\x8b", at):
        return _plain_record(data, at)
    member, plain, end = zlib.decompressobj(31), [], at
    try:
        # In pieces, as what a member leaves unused is copied.
        while not member.eof and end < len(data):
            plain.append(member.decompress(data[end:end + PIECE_BYTES]))
            end = min(end + PIECE_BYTES, len(data))
    except zlib.error as error:
        raise ValueError("damaged gzip member") from error
    if not member.eof:
        raise ValueError("gzip member doesn't end")
    plain = b"".join(plain)
    record = _plain_record(plain, 0)
    if record.end != len(plain):
        raise ValueError("gzip member holds more than a record")
    record.start, record.end = at, end - len(member.unused_data)
    return record


def read_records(data: bytes) -> Iterator[Record]:
    """All valid records of an archive, plain or gzipped by record, and the gaps between them, in order."""
    begin, at, problem = 0, 0, None
    while at < len(data):
        try:
            record = _record(data, at)
        except ValueError as error:
            problem = problem or str(error)
            found = _START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if begin < at:
            yield Record(begin, at, problem)
        yield record
        begin = at = record.end
        problem = None
    if begin < at:
        yield Record(begin, at, problem)


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows: list[tuple] = []
                for r in read_records(content.as_py()):
                    h = r.headers
                    rows.append((file, r.start, r.end, r.problem, h.get("warc-type"), h.get("warc-record-id"), h.get("warc-refers-to"),
                                 h.get("warc-target-uri"), r.payload_bytes, r.digest(), r.payload if with_payload else None))
                if rows:
                    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()]
                    names = [x.split()[0] for x in _SCHEMA.split(", ")]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record and per gap of the archives in folder `path`.

    file, start and end say where it stands. problem is null for records; for
    gaps it tells which check failed first, and all other columns are null.
    payload_bytes and payload_digest are those of the full payload, for revisits
    as stated in the record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(with_payload), _SCHEMA)
