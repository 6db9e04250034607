"""Archives of pages written and read back.  All pages are made up."""

import hashlib

import pytest

from affinity.llm import warc
from affinity.session import new_work_dir

SCHEMA = "page_id bigint, url string, html string, digest string, head string"


def round_trip(spark, pages):
    path = new_work_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame([(*page, "d", "h") for page in pages], SCHEMA), path)
    return warc.read_archive(spark, path)


LARGE = "<p>wörd</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 60_000
PAGES = [
    (1, "http://a.example/ b\r\n", "<html>" + "x" * 2000),
    (2, None, "<html>" + "x" * 2000),
    (3, "http://a.example/3", "<html>" + "x" * 2000),
    (4, "http://a.example/4", "small"),
    (5, "http://a.example/5", "small"),
    (6, "http://a.example/6", None),
    (7, "", ""),
    (8, "http://a.example/8", LARGE),
    (9, "http://a.example/9", "\r\n\r\n"),
    (-10, "http://a.example/10", LARGE[:-1]),
    (11, "http://a.example/11", "é" * 500),
    (12, "http://a.example/12", "é" * 500),
    (13, "http://a.example/WARC/1.1", "ends with WARC/1.1"),
]


def test_round_trip(spark):
    got = {row.page_id: row for row in round_trip(spark, PAGES).collect()}
    assert len(got) == len(PAGES)
    refers = {1: 3, 2: 3, 11: 12}
    for page_id, _, html in PAGES:
        row, payload = got[page_id], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == refers.get(page_id)
        assert row.record_type == ("revisit" if page_id in refers else "response")
        assert row.payload is None if page_id in refers else bytes(row.payload) == payload


def test_null_and_repeated_ids(spark):
    rows = round_trip(spark, [(None, "u", LARGE), (None, "u", LARGE), (5, "u", LARGE), (5, "u", LARGE), (None, None, None)]).collect()
    assert sorted((str(r.page_id), r.record_type, r.payload_bytes) for r in rows) == [
        ("5", "response", len(LARGE.encode())), ("5", "response", len(LARGE.encode())),
        ("None", "response", 0), ("None", "revisit", len(LARGE.encode())), ("None", "revisit", len(LARGE.encode())),
    ]


def test_every_one_of_many_small_pages_comes_back(spark):
    count, path = 500_000, new_work_dir(spark, "archive")
    html = "concat('<p>', id, repeat('x', id % 97))"
    pages = spark.range(0, count, 1, 4).selectExpr("id as page_id", "'http://a.example/' as url", f"{html} as html")
    warc.write_archive(pages, path)
    back = warc.read_archive(spark, path).selectExpr("page_id", "sha1(payload) as digest")
    expected = pages.selectExpr("page_id", "sha1(html) as digest")
    assert back.count() == count and back.join(expected, ["page_id", "digest"]).count() == count


def test_no_pages(spark):
    assert round_trip(spark, []).count() == 0


def test_damaged_segments_are_refused():
    page = {"page_id": 1, "url": "u", "html": LARGE, "digest": "d", "holder": None, "ambiguous": False}
    records = list(warc.page_records(page, "2024-01-01T00:00:00Z"))
    assert len(records) > 2 and warc.reassemble(records)[-1] == LARGE.encode()
    with pytest.raises(ValueError):
        warc.reassemble(records[:-1])
    with pytest.raises(ValueError):
        warc.reassemble([records[0], records[-1]])
    with pytest.raises(ValueError):
        warc.reassemble([*records[:-1], records[-1] + b"WARC-Type: response\r\n"])
