"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a block that names its version; the version decides
how many fields the header line of each record has. A record's declared length
says where it ends. The converter gives each record the identifiers, timestamp,
type and digest that WARC asks for, and stores repeated payloads once: other
captures of the same payload become revisit records. HTTP responses keep their
header; anything else, such as a DNS answer, is a resource of its own type.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

# Fields of a record's header line by ARC version, in order.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_BYTES = 1000  # smaller payloads are always stored
_END = b"\r\n\r\n"
_RECORD = pa.schema(
    [("archive_id", pa.int64()), ("offset", pa.int64()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
     ("type", pa.string()), ("http", pa.bool_()), ("head", pa.binary()), ("payload", pa.binary()), ("digest", pa.string()), ("truncated", pa.bool_())]
)


def arc_records(content: bytes) -> Iterator[tuple]:
    """(offset, fields, body, truncated) of each document record in an ARC file."""
    first = content.find(b"\n")
    name = content[:first].split(b" ")
    if first < 0 or not name[0].startswith(b"filedesc:") or not name[-1].strip().isdigit():
        raise ValueError("not an ARC file: it does not start with a filedesc record")
    start = first + 1
    version = content[start : start + 2].split(b" ")[0].decode()
    fields = ARC_FIELDS.get(version)
    if fields is None:
        raise ValueError(f"unknown ARC version {version!r}")
    at = start + int(name[-1])
    while at < len(content):
        if content[at : at + 1] in b"\r\n":  # records are set apart by line ends
            at += 1
            continue
        line = content.index(b"\n", at)
        # Only the URL may hold spaces, so fields are taken from the right.
        values = content[at:line].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        record = dict(zip(fields, values))
        length = int(record["length"])
        body = content[line + 1 : line + 1 + length]
        yield at, record, body, len(body) < length
        at = line + 1 + length


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload; a block without a complete HTTP header is all payload."""
    end = block.find(_END) if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for archive, content in zip(batch["archive_id"], batch["content"]):
            content = content.as_py()
            for offset, record, block, truncated in arc_records(content) if content else ():
                head, body = _split_http(block)
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                origin = (archive.as_py(), offset, record["url"], record["ip"], record["date"], record["type"])
                rows.append((*origin, block.startswith(b"HTTP/"), head, body, digest, truncated))
                size += len(body)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _RECORD)], schema=_RECORD)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _RECORD)], schema=_RECORD)


def convert_arc(archives: DataFrame, folder: str) -> None:
    """Write ARC archives as gzip-compressed WARC files to ``folder`` (a new one, on any store that Spark reaches).

    ``archives`` has archive_id (long) and content (binary, uncompressed), one
    row per ARC file; null or empty content has no records. Every document
    record becomes one WARC record. Its id names the archive and the place in
    it. Records of an archive without an id are named by their digest instead,
    and always stored. Other columns are ignored. Of other records with equal payloads of at
    least ``REVISIT_BYTES`` bytes, the one with the largest archive id (then
    place) is stored; the others are revisits of it. A record that ends
    before its declared length is kept and marked as truncated. Anything but an
    ARC file of version 1 or 2 is an error.
    """
    ship_package(archives.sparkSession)
    kinds = "archive_id bigint, offset bigint, url string, ip string, date string, type string, http boolean, head binary, payload binary, digest string, truncated boolean"
    records = archives.select("archive_id", "content").mapInArrow(_convert, kinds)
    large = records.filter((F.length("payload") >= REVISIT_BYTES) & F.col("archive_id").isNotNull()).select("archive_id", "offset", "digest")
    # Windows would bring all captures of one payload together; an aggregate and a join do not.
    stored = large.groupBy("digest").agg(F.max(F.struct("archive_id", "offset")).alias("stored"), F.count("*").alias("n"))
    again = (
        large.join(stored.filter("n > 1"), "digest")
        .filter(F.struct("archive_id", "offset") != F.col("stored"))
        .select("archive_id", "offset", "stored")
    )
    name = lambda a, o: F.concat(F.lit("<urn:arc:"), a, F.lit(":"), o, F.lit(">"))
    own_name = F.coalesce(
        name(F.col("archive_id"), F.col("offset")), F.concat(F.lit("<urn:sha1:"), "digest", F.lit(":"), "offset", F.lit(">"))
    )
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    d = F.col("date")
    part = lambda a, n: F.substring(d, a, n)
    when = F.concat(part(1, 4), F.lit("-"), part(5, 2), F.lit("-"), part(7, 2), F.lit("T"), part(9, 2), F.lit(":"), part(11, 2), F.lit(":"), part(13, 2), F.lit("Z"))
    revisit = F.col("stored").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(F.col("http"), "response").otherwise("resource")),
        line("WARC-Record-ID", own_name),
        line("WARC-Date", when),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("truncated"), line("WARC-Truncated", F.lit("length"))).otherwise(""),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", name(F.col("stored.archive_id"), F.col("stored.offset"))),
                line("ARC-Payload-Length", F.length("payload").cast("string")),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(F.col("http"), "application/http; msgtype=response").otherwise(F.col("type"))),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer puts the separator after every row, which is how WARC records end.
    records.join(again, ["archive_id", "offset"], "left").select(
        F.concat(header.cast("binary"), block).cast("string").alias("value")
    ).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("record_id", "record_type", "refers_to", "url", "date", "payload_bytes", "payload_digest", "intact")
    for batch in batches:
        for content in batch["content"]:
            rows = []
            with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as raw, io.BufferedReader(raw, 1 << 20) as file:
                while line := file.readline():
                    if not line.strip():
                        continue
                    if not line.startswith(b"WARC/"):
                        raise ValueError("a WARC record does not end where its length says")
                    head = {}
                    while (line := file.readline()).strip():
                        key, _, value = line.decode("utf-8", "replace").partition(":")
                        head[key.lower()] = value.strip()
                    body = file.read(int(head["content-length"]))
                    if head.get("content-type", "").startswith("application/http"):
                        body = _split_http(body)[1]
                    told = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                    stored = head["warc-type"] != "revisit"
                    size = len(body) if stored else int(head["arc-payload-length"])
                    intact = not stored or hashlib.sha1(body).hexdigest() == told
                    rows.append((head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"), head["warc-target-uri"], head["warc-date"], size, told, intact))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) if any(x is not None for x in c) else pa.nulls(len(c), pa.string()) for c in zip(*rows)], names)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``.

    record_id, record_type, refers_to (a revisit's stored record), url, date,
    payload_bytes and payload_digest (lower-case hex SHA-1) of the full payload,
    and intact: whether a stored payload has the digest that its header gives.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(
        _read,
        "record_id string, record_type string, refers_to string, url string, date string, "
        "payload_bytes bigint, payload_digest string, intact boolean",
    )


def convert_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Convert ARC archives with ``convert_arc`` and list the written records, read back from ``folder``.

    Returns what ``read_warc`` does, with the ids of the archives in place of the
    records' names: archive_id, and refers_to for revisits.
    """
    convert_arc(archives, folder)
    archive = lambda name: F.regexp_extract(name, r"^<urn:arc:(-?\d+):", 1).try_cast("bigint")
    records = read_warc(archives.sparkSession, folder)
    return records.withColumn("refers_to", archive("refers_to")).select(archive("record_id").alias("archive_id"), *records.columns[1:])
