"""WARC archives of web pages, written and read by Spark.

A large response is split into segments: the first record names its number, and
continuation records name the first one's id.  Reading groups them by that id,
orders them by number, checks the total length and decodes the chunked transfer
coding of the HTTP body.  A payload that another page already has is not stored
again: a revisit record refers to the page that holds it.

Archives are gzipped files of records, one for each task that writes and each read by
one task, which holds only single records in memory.  Spark's text reader splits them
at the version line that opens a record.  The writer keeps that line out of record
bodies by ending an HTTP chunk inside it; the reader checks every record's
Content-Length and that only blank lines follow.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm.texts import read_table, written
from affinity.session import new_work_dir

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
SMALLEST_REVISIT = 1000

_VERSION = b"WARC/1.1\r\n"
_MARK = _VERSION.strip()
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_PAGE = re.compile(r"<urn:page:(-?[0-9]+)")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The chunks of an HTTP body, each framed, the empty last one included."""
    at = 0
    while at < len(payload):
        end = min(at + size, len(payload))
        # Without its line end, since that of the chunk would complete it.
        mark = payload.find(_MARK, at, end + len(_MARK))
        if mark >= 0:
            end = min(end, mark + len(_MARK) // 2)
        yield b"%x\r\n%b\r\n" % (end - at, payload[at:end])
        at = end
    yield b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked HTTP body.  Chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("an HTTP chunk is shorter than it says")
        parts.append(body[at : at + size])
        at += size + 2


def _record(block: bytes, **fields: object) -> bytes:
    named = "".join(f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items() if value is not None)
    kind = "message/http" if fields["Type"] == "continuation" else "application/http; msgtype=response"
    return _VERSION + f"{named}Content-Type: {kind}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_records(page: dict, date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, a whole response, or a response and its continuations."""
    name = f"<urn:page:{'' if page['page_id'] is None else page['page_id']}{':' + uuid.uuid4().hex if page['ambiguous'] else ''}>"
    # The line end of a field must not complete the version line either.
    url = page["url"] and page["url"].replace("WARC/1.1", "WARC%2F1.1")
    about = {
        "Record_ID": name,
        "Date": date,
        "Target_URI": url and _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "Payload_Digest": f"sha1:{page['digest']}",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    payload = (page["html"] or "").encode()
    if page["holder"] is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        same = {"Type": "revisit", **about, "Refers_To": f"<urn:page:{page['holder']}>", "Profile": profile}
        yield _record(head + b"Content-Length: %d\r\n\r\n" % len(payload), **same)
        return
    segments, held, size = [], [head + b"Transfer-Encoding: chunked\r\n\r\n"], 0
    for chunk in chunked(payload):
        if size and size + len(chunk) > segment_bytes:
            segments.append(b"".join(held))
            held, size = [], 0
        held.append(chunk)
        size += len(chunk)
    segments.append(b"".join(held))
    if len(segments) == 1:
        yield _record(segments[0], Type="response", **about)
        return
    yield _record(segments[0], Type="response", **about, Segment_Number=1)
    total = sum(map(len, segments))
    for number, segment in enumerate(segments[1:], 2):
        own = {"Record_ID": f"{name[:-1]}:segment:{number}>", "Date": date, "Segment_Origin_ID": name, "Segment_Number": number}
        yield _record(segment, Type="continuation", **own, Segment_Total_Length=total if number == len(segments) else None)


def write_archive(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files under ``path``.

    Of the pages with one payload of at least :data:`SMALLEST_REVISIT` bytes, the
    one with the largest page_id holds it.  A null html is an empty payload.
    Rows whose page_id is null or repeated get record ids of their own, and all of
    them hold their payload if their page_id is the largest.
    """
    stamp = f"{date or dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    html = F.coalesce("html", F.lit(""))
    digested = pages.select(F.col("page_id").cast("bigint"), "url", "html", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    large = digested.where(F.col("bytes") >= SMALLEST_REVISIT)
    holders = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
    holders = written(holders.where("pages > 1").drop("pages"), "payload-holders")
    repeated = written(digested.groupBy("page_id").count().where("count > 1").select("page_id", F.lit(True).alias("again")), "repeated-pages")
    told = digested.join(holders, "digest", "left").join(repeated, "page_id", "left").select(
        "page_id",
        "url",
        "html",
        "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("holder"),
        (F.col("page_id").isNull() | F.col("again").isNotNull()).alias("ambiguous"),
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                for record in _grouped(record for page in batch.slice(start, 100).to_pylist() for record in page_records(page, stamp)):
                    yield pa.record_batch([pa.array(record, pa.binary())], ["record"])

    # The text writer ends every row with the separator it is given: here the line end that closes a record.
    records = told.mapInArrow(rows, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.options(lineSep="\r\n", compression="gzip").text(path)


def _grouped(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for record in records:
        held.append(record[:-2])
        size += len(record)
        if size > 8 << 20:
            yield held
            held, size = [], 0
    if held:
        yield held


def _field(name: str):
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, uri, record_type, refers_to, payload_bytes, payload_digest, payload)`` of each response and revisit.

    Segments are grouped by the id of their first record, ordered by number and
    checked against the total length.  Raises on damaged or missing segments.  A
    revisit has no payload; its length and digest are those its record states.
    """
    records = spark.read.option("lineSep", _VERSION.decode()).text(path).select(
        F.substring_index("value", "\r\n\r\n", 1).alias("head"), F.col("value").cast("binary").alias("record")
    )
    parsed = records.select(
        F.lower(_field("WARC-Type")).alias("type"),
        _field("WARC-Segment-Number").cast("int").alias("number"),
        F.coalesce(_field("WARC-Segment-Origin-ID"), _field("WARC-Record-ID")).alias("origin"),
        "record",
    ).where("type in ('response', 'revisit', 'continuation')")
    whole = parsed.where("number is null").select(F.array("record").alias("records"))
    segments = parsed.where("number is not null").groupBy("origin")
    joined = segments.agg(F.sort_array(F.collect_list(F.struct("number", "record"))).alias("segments")).select(
        F.when(F.col("segments.number") == F.sequence(F.lit(1), F.size("segments")), F.col("segments.record"))
        .otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "origin")))
        .alias("records")
    )
    kinds = "page_id bigint, uri string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    return whole.unionByName(joined).mapInArrow(_reassembled, kinds)


_PAGES = pa.schema(
    [
        ("page_id", pa.int64()),
        ("uri", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            made = [reassemble(records.as_py()) for records in batch.column(0).slice(start, 100)]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*made), _PAGES)], schema=_PAGES)


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, block = record.removeprefix(_VERSION).partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n"))}
    length = int(fields["content-length"])
    if len(block) < length:
        raise ValueError(f"record {fields.get('warc-record-id')} is shorter than its Content-Length")
    if block[length:].strip(b"\r\n"):
        raise ValueError(f"more than blank lines follows record {fields.get('warc-record-id')}")
    return fields, block[:length]


def reassemble(records: list[bytes]) -> tuple:
    """One page from its records in order: see :func:`read_archive` for the columns."""
    parts = [_parsed(record) for record in records]
    fields, block = parts[0][0], b"".join(part for _, part in parts)
    if len(parts) > 1 and int(parts[-1][0].get("warc-segment-total-length", -1)) != len(block):
        raise ValueError(f"the segments of {fields.get('warc-record-id')} don't have the total length stated")
    page = lambda value: int(m[1]) if (m := _PAGE.match(value or "")) else None
    head, _, body = block.partition(b"\r\n\r\n")
    http = {name.lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    about = page(fields.get("warc-record-id")), fields.get("warc-target-uri"), fields["warc-type"]
    if fields["warc-type"] == "revisit":
        return *about, page(fields.get("warc-refers-to")), int(http.get(b"content-length", 0)), digest, None
    payload = unchunked(body) if http.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    return *about, None, len(payload), digest, payload


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list what the archive holds, with digests of the payloads as read back."""
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    held = F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(F.col("payload_digest"))
    return read_archive(spark, path).select("page_id", "payload_bytes", held.alias("payload_digest"), "record_type", "refers_to")
