"""ARC archives made up for the test, converted and read back."""

import hashlib

import pytest

from absentia.llm.archives import arc_records, convert_arc, convert_archives, read_warc
from absentia.session import new_output_dir

V1 = b"URL IP-address Archive-date Content-type Archive-length\n"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def archive(version, bodies, cut=0):
    """One ARC file with a record per body."""
    fields = V1 if version == 1 else V2
    block = b"%d 0 invented\n" % version + fields
    out = b"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain "
    out += (b"" if version == 1 else b"200 - - 0 made-up.arc ") + b"%d\n" % len(block) + block
    for i, body in enumerate(bodies):
        extra = b"" if version == 1 else b"200 - - %d made-up.arc " % len(out)
        out += b"\nhttp://site.example/page %d 192.0.2.7 20010203040506 text/html " % i + extra + b"%d\n" % len(body) + body
    return out[: len(out) - cut]


def one_record(url, kind, body, declared=None):
    block = b"1 0 invented\n" + V1
    start = b"filedesc://made-up.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(block) + block
    return start + b"\n%s 192.0.2.7 20010203040506 %s %d\n" % (url, kind, declared or len(body)) + body


def convert(spark, archives):
    folder = new_output_dir(spark, "warc")
    convert_arc(spark.createDataFrame(archives, "archive_id bigint, content binary"), folder)
    return {r.record_id: r for r in read_warc(spark, folder).collect()}


def test_both_versions_and_repeated_payloads(spark):
    large, small = "größe ".encode() * 300, b"tiny"
    line_ends = b"a\r\n\r\nWARC/1.1\r\n\r\nb\n" * 80
    found = convert(spark, [
        (1, archive(1, [HTTP + large, HTTP + small, HTTP])),
        (2, archive(2, [HTTP + large, HTTP + small, line_ends])),
    ])
    assert len(found) == 6 and all(r.intact and r.date == "2001-02-03T04:05:06Z" for r in found.values())
    sizes = sorted((r.payload_bytes, r.record_type) for r in found.values())
    assert sizes == sorted([
        (len(large), "revisit"), (len(large), "response"), (4, "response"), (4, "response"), (0, "response"), (len(line_ends), "resource"),
    ])
    again = next(r for r in found.values() if r.record_type == "revisit")
    assert again.record_id.startswith("<urn:arc:1:") and again.refers_to.startswith("<urn:arc:2:")
    assert again.payload_digest == found[again.refers_to].payload_digest == hashlib.sha1(large).hexdigest()
    assert {r.url for r in found.values()} == {f"http://site.example/page {i}" for i in range(3)}


def test_short_last_record_is_kept():
    records = list(arc_records(archive(1, [b"whole", b"cut short"], cut=4)))
    assert [(body, truncated) for _, _, body, truncated in records] == [(b"whole", False), (b"cut s", True)]


def test_records_that_are_not_http_are_resources(spark):
    answer = b"20010203040506\nsite.example. 300 IN A 192.0.2.7"
    [r] = convert(spark, [(1, one_record(b"dns:site.example", b"text/dns", answer))]).values()
    assert (r.record_type, r.url, r.payload_bytes, r.intact) == ("resource", "dns:site.example", len(answer), True)


def test_header_cut_short_is_kept_whole(spark):
    cut = b"HTTP/1.0 200 OK\r\nContent-Ty"
    [r] = convert(spark, [(1, one_record(b"http://site.example/", b"text/html", cut, declared=900))]).values()
    assert (r.record_type, r.payload_bytes, r.intact) == ("response", len(cut), True)


def test_missing_content_and_missing_ids(spark):
    page = one_record(b"http://site.example/", b"text/html", HTTP + b"x" * 2000)
    rows = [(1, None), (2, b""), (None, page), (3, page), (4, page)]
    archives = spark.createDataFrame(rows, "archive_id bigint, content binary")
    found = convert_archives(archives, new_output_dir(spark, "warc")).collect()
    kinds = sorted(((r.archive_id, r.record_type, r.refers_to) for r in found), key=str)
    assert kinds == [(3, "revisit", 4), (4, "response", None), (None, "response", None)]
    assert {(r.payload_bytes, r.intact) for r in found} == {(2000, True)}


def test_other_files_are_errors():
    for content in (b"", b"plain text\nmore", archive(1, []).replace(b"\n1 0", b"\n7 0")):
        with pytest.raises(ValueError):
            list(arc_records(content))


def test_empty_table(spark):
    assert convert(spark, []) == {}
