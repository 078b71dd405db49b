"""Reading ARC files, the web archive format that WARC replaced.

An archive starts with a version block, whose address is filedesc://.  Every record is one
header line and as many bytes as the line declares at its end:

* version 1: address, IP address, date, content type, length;
* version 2: address, IP address, date, content type, result code, checksum, location, offset,
  file name, length.

Fields are separated by single spaces.  Addresses of old crawls may hold spaces themselves, so a
line is read from its end.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.staging import BATCH_BYTES

# Fields after the address, by version.
_FIELDS = {1: 4, 2: 9}
_SCHEMA = (
    "archive string, offset bigint, url string, ip string, archived_at string, content_type string, "
    "http_header binary, payload binary, error string"
)


class ArcRecord(NamedTuple):
    """`offset` counts bytes of the uncompressed archive.  `http_header` is null for blocks that are
    no HTTP response; what follows it is the payload.  A damaged archive ends with a record that
    has only `error`."""

    offset: int
    url: str | None = None
    ip: str | None = None
    archived_at: str | None = None
    content_type: str | None = None
    http_header: bytes | None = None
    payload: bytes | None = None
    error: str | None = None


def split_http(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header of a response, its closing empty line included, and the rest."""
    if not block.startswith(b"HTTP/"):
        return None, block
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    at = sum(min(ends)) if ends else len(block)
    return block[:at], block[at:]


def arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an uncompressed archive in order, version blocks included."""
    version = 1
    while True:
        offset = stream.tell()
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        length = line.rsplit(None, 1)[-1]
        block = stream.read(int(length)) if length.isdigit() else b""
        if line.startswith(b"filedesc://") and block[:2] in (b"1 ", b"2 "):
            version = int(block[:1])
        fields = line.rstrip(b"\r\n").rsplit(b" ", _FIELDS[version])
        if not length.isdigit() or len(fields) <= _FIELDS[version]:
            yield ArcRecord(offset, error="bad header line")
            return
        if len(block) < int(length):
            yield ArcRecord(offset, error="record is cut off")
            return
        header, payload = split_http(block)
        url, ip, date, kind = (f.decode("utf-8", "replace") for f in fields[:4])
        yield ArcRecord(offset, url, ip, date, kind, header, payload)


def open_archive(content: bytes) -> BinaryIO:
    """The uncompressed bytes of an archive file, whether it is compressed or not."""
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content.startswith(b"\x1f\x8b") else plain


def batched(rows: Iterator[tuple], schema: pa.Schema, sizes: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about BATCH_BYTES, counting the columns at `sizes`."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(row[i] or b"") for i in sizes) + 500
        if weight > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ARC files (plain or gzip) in `folder`.

    An archive is read by one task, record by record.  What follows damage is not read; the row
    of the damage has `error` and no record."""
    schema = pa.schema(
        [("archive", pa.string()), ("offset", pa.int64())]
        + [(name, pa.string()) for name in ("url", "ip", "archived_at", "content_type")]
        + [("http_header", pa.binary()), ("payload", pa.binary()), ("error", pa.string())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                yield from batched(_records_of(path.as_py(), content.as_py()), schema, (6, 7))

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, _SCHEMA)


def _records_of(path: str, content: bytes) -> Iterator[tuple]:
    last = 0
    try:
        for record in arc_records(open_archive(content)):
            last = record.offset
            yield (path, *record)
    except (OSError, EOFError) as damage:
        yield (path, *ArcRecord(last, error=f"compressed data is damaged: {damage}"))
