"""Converting ARC archives to WARC, and reading WARC archives.

Each ARC record becomes a WARC record with the identifier, date, type and digest that ARC lacks:

* the identifier is a UUID made from the place and date of the old record, so a repeated
  conversion gives the same one;
* the 14 digits of the date become ISO 8601;
* version blocks become `warcinfo`, HTTP responses `response`, all else `resource`;
* the payload digest is a SHA-1 in base 32.

A payload that several responses have is stored once; the others become `revisit` records that
refer to it.  WARC records end with two line breaks, which is how Spark's text writer ends lines
when told so: archives are written by its committer, to any storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arc import batched, open_archive, read_arc, split_http

# Payloads shorter than this are stored each time: a revisit record would take as much space.
LEAST_SHARED_BYTES = 1000
# Fast compression: the usual level takes several times as long for archives a little smaller.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_BREAK = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def record_id(*parts: Column) -> Column:
    """A UUID made from the given texts (version 3, as for names)."""
    digits = F.md5(F.concat_ws(" ", *parts))
    cut = lambda start, n: F.substring(digits, start, n)
    return F.concat(F.lit("urn:uuid:"), cut(1, 8), F.lit("-"), cut(9, 4), F.lit("-3"), cut(14, 3), F.lit("-a"), cut(18, 3), F.lit("-"), cut(21, 12))


def warc_date(archived_at: Column) -> Column:
    """ISO 8601 of an ARC date; digits that an old date lacks count as the start of its period."""
    full = F.concat(archived_at, F.substring(F.lit("00000101000000"), F.length(archived_at) + 1, F.lit(14)))
    return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")


def base32_sha1(sha1: Column) -> Column:
    """`sha1:` and 32 characters in base 32, from 40 hexadecimal digits."""
    parts = [F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), _HEX32, _BASE32))


def with_warc_fields(records: DataFrame) -> DataFrame:
    """ARC records with `record_id`, `date`, `type`, `sha1` and `n_bytes` (of the payload)."""
    kind = F.when(F.col("url").startswith("filedesc://"), "warcinfo").when(F.col("http_header").isNotNull(), "response").otherwise("resource")
    name = F.element_at(F.split("archive", "/"), -1)
    return records.withColumns(
        {
            "record_id": record_id(name, F.col("offset").cast("string"), F.col("archived_at")),
            "date": warc_date(F.col("archived_at")),
            "type": kind,
            "sha1": F.sha1("payload"),
            "n_bytes": F.octet_length("payload").cast("bigint"),
        }
    )


def share_payloads(records: DataFrame, priority: Column) -> DataFrame:
    """`records` with `refers_to`: of the responses with equal payloads of LEAST_SHARED_BYTES or more,
    the one of the highest `priority` (null lowest, ties by record_id) has none, the others have its record_id."""
    long = (F.col("type") == "response") & (F.col("n_bytes") >= LEAST_SHARED_BYTES)
    first = F.max(F.struct(priority.alias("priority"), F.col("record_id").alias("id")))["id"]
    # Only digests move here, and only those that repeat are matched with the payloads.
    shared = records.filter(long).groupBy("sha1").agg(first.alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    matched = records.withColumn("_key", F.when(long, F.col("sha1"))).join(shared.withColumnRenamed("sha1", "_key"), "_key", "left")
    return matched.withColumn("refers_to", F.when(F.col("_first") != F.col("record_id"), F.col("_first"))).drop("_key", "_first")


def warc_record() -> Column:
    """A whole record (binary) without the two line breaks that end it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    angled = lambda value: F.concat(F.lit("<"), value, F.lit(">"))
    revisit, is_info = F.col("refers_to").isNotNull(), F.col("type") == "warcinfo"
    block = F.concat(F.coalesce("http_header", F.lit(b"")), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    content_type = F.when(F.col("http_header").isNotNull(), "application/http;msgtype=response").when(is_info, "text/plain").otherwise(F.col("content_type"))
    head = F.concat_ws(
        _BREAK,
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", angled(F.col("record_id"))),
        line("WARC-Date", F.col("date")),
        F.when(~is_info, line("WARC-Target-URI", F.col("url"))),
        F.when(~is_info, line("WARC-IP-Address", F.col("ip"))),
        line("WARC-Payload-Digest", base32_sha1(F.col("sha1"))),
        F.when(revisit, line("WARC-Profile", F.lit(_REVISIT_PROFILE))),
        F.when(revisit, line("WARC-Refers-To", angled(F.col("refers_to")))),
        line("Content-Type", content_type),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_BREAK),
    )
    return F.concat(F.encode(head, "UTF-8"), block)


def write_warc(records: DataFrame, folder: str) -> None:
    """Write ARC records (with the columns of `with_warc_fields` and `refers_to`) as gzip WARC files.

    Each task writes one archive; a lost task's archive is written again by its successor."""
    rows = records.select(warc_record().cast("string").alias("value"))
    rows.write.mode("error").options(lineSep=_BREAK * 2, **GZIP).text(folder)


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of every record of an uncompressed WARC archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {line[:60]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, type, date, url, digest, refers_to, http_header and payload of all records in `folder`."""
    named = ["record_id", "type", "date", "url", "digest", "refers_to"]
    schema = pa.schema([(n, pa.string()) for n in named] + [("http_header", pa.binary()), ("payload", pa.binary())])

    def rows(content: bytes) -> Iterator[tuple]:
        bare = lambda value: value and value.strip("<>")
        for fields, block in warc_records(open_archive(content)):
            get = fields.get
            yield (
                bare(get("warc-record-id")), get("warc-type"), get("warc-date"), get("warc-target-uri"),
                get("warc-payload-digest"), bare(get("warc-refers-to")), *split_http(block),
            )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from batched(rows(content.as_py()), schema, (6, 7))

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, ", ".join([f"{n} string" for n in named] + ["http_header binary", "payload binary"]))


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, priority: Column) -> None:
    """Write WARC archives of all ARC archives in a folder; damaged rests are left out."""
    records = with_warc_fields(read_arc(spark, arc_folder).filter("error is null"))
    write_warc(share_payloads(records, priority), warc_folder)
