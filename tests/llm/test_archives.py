"""ARC archives, made up here, converted to WARC and read back."""

import base64
import gzip
import hashlib
import io
import os

from pyspark.sql import functions as F

from shelfwise.llm import arc, warc

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LONG = b"a page that two addresses have " * 50
V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def line(url, block, more=b"", date=b"20010203040506"):
    return b"%s 192.0.2.7 %s text/html%s %d\n%s\n" % (url, date, more, len(block), block)


def first_version():
    records = [line(b"http://a.test/", HTTP + LONG), line(b"http://a.test/with space", HTTP + b"short", date=b"2001"), line(b"dns:a.test", b"\x00\xff\n\nbinary")]
    return line(b"filedesc://one.arc", V1) + b"".join(records)


def second_version():
    more = b" 200 - - 0 two.arc"
    return line(b"filedesc://two.arc", V2, more) + line(b"http://b.test/", HTTP + LONG, more) + line(b"http://b.test/empty", HTTP, more)


def test_records_of_both_versions_and_of_joined_archives():
    found = list(arc.arc_records(io.BytesIO(first_version() + second_version())))
    assert [r.url for r in found] == [
        "filedesc://one.arc", "http://a.test/", "http://a.test/with space", "dns:a.test", "filedesc://two.arc", "http://b.test/", "http://b.test/empty",
    ]
    assert [r.payload for r in found[1:4]] == [LONG, b"short", b"\x00\xff\n\nbinary"]
    assert found[1].http_header == HTTP and found[3].http_header is None and found[6].payload == b""
    assert all(r.error is None for r in found)


def test_damage_ends_an_archive_with_an_error():
    whole = first_version()
    assert [r.error for r in arc.arc_records(io.BytesIO(whole[:-5]))] == [None, None, None, "record is cut off"]
    assert [r.error for r in arc.arc_records(io.BytesIO(whole + b"not a record\n"))][-1] == "bad header line"
    assert list(arc.arc_records(io.BytesIO(b""))) == []


def test_conversion(spark, scratch):
    os.mkdir(f"{scratch}/arc")
    for name, content in (("one.arc", first_version()), ("two.arc.gz", gzip.compress(second_version())), ("cut.arc.gz", gzip.compress(second_version())[:-30]), ("none.arc", b"")):
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(content)
    errors = arc.read_arc(spark, f"{scratch}/arc").filter("error is not null").collect()
    assert [r.archive.rsplit("/", 1)[-1] for r in errors] == ["cut.arc.gz"]
    warc.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", F.col("url"))
    rows = warc.read_warc(spark, f"{scratch}/warc").filter("url is null or not url like '%b.test/' or type = 'response'").collect()
    by_url = {r.url: r for r in rows}
    assert by_url["http://a.test/with space"].date == "2001-01-01T00:00:00Z" and by_url["http://a.test/"].date == "2001-02-03T04:05:06Z"
    assert by_url["http://a.test/"].type == "revisit" and by_url["http://a.test/"].payload == b""
    assert by_url["http://a.test/"].refers_to == by_url["http://b.test/"].record_id and by_url["http://b.test/"].payload == LONG
    assert by_url["dns:a.test"].type == "resource" and by_url["dns:a.test"].payload == b"\x00\xff\n\nbinary"
    assert by_url["http://b.test/"].digest == "sha1:" + base64.b32encode(hashlib.sha1(LONG).digest()).decode()
    assert {r.type for r in rows if r.url is None} == {"warcinfo"}
    assert len({r.record_id for r in rows}) == len(rows)


def test_a_folder_without_records(spark, scratch):
    os.mkdir(f"{scratch}/arc")
    open(f"{scratch}/arc/none.arc", "wb").close()
    warc.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", F.col("url"))
    assert warc.read_warc(spark, f"{scratch}/warc").count() == 0
