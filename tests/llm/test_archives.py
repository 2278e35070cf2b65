"""Web archives against the pages they were written from. All pages are made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from streamtally.llm import archives

SCHEMA = "page_id long, url string, html string, record_type string"
SAME = "<p>the same page</p>"
PAGES = [(1, "http://a.example/1", SAME, "x"), (9, "http://a.example/9", SAME, "x"), (4, None, SAME, None), (5, "http://a.example/\r\nX: y", "é\r\n\r\n" * 3, "x"),
         (6, "", None, "x"), (7, "http://a.example/7", "", "x"), (8, "http://a.example/8", "long " * 400_000, "x"), (None, "http://a.example/", "no id", "x"), (None, None, SAME, "x"), (9, "http://a.example/9", SAME, "x")]


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_come_back(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    files = archives.write_archives(pages)
    assert files.agg(F.sum("records")).first()[0] == len(PAGES)
    found = {(r.page_id, r.payload_digest): r for r in archives.read_archives(files).collect()}
    assert len(found) == len(PAGES) - 1  # one page is there twice
    for page_id, _, html, _ in PAGES:
        body = (html or "").encode()
        row = found[page_id and str(page_id), digest(body)]
        largest = {SAME: 9, "": 7, None: 7}.get(html, page_id)
        assert row.intact and row.payload_bytes == len(body)
        if largest == page_id:
            assert (row.record_type, row.refers_to, row.payload) == ("response", None, body)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", str(largest), None)
    assert found["5", digest(("é\r\n\r\n" * 3).encode())].url == "http://a.example/%0D%0AX:%20y"


def test_small_bodies_are_stored_each_time(spark):
    files = archives.write_archives(spark.createDataFrame(PAGES[:3], SCHEMA), least_bytes=100, file_bytes=1)
    assert files.count() == 3
    assert {r.record_type for r in archives.read_archives(files).collect()} == {"response"}


def test_no_pages(spark):
    files = archives.write_archives(spark.createDataFrame([], SCHEMA))
    assert archives.read_archives(files).count() == files.count() == 0


def test_damage_is_noticed():
    good = archives.record("1", "u", b"body", None, "2026-03-02T08:00:00Z")
    packed = gzip.compress(good)
    (fields, block), = archives.ArchiveReader(io.BytesIO(packed))
    assert fields["page-id"] == "1" and block.endswith(b"\r\n\r\nbody")
    assert len(list(archives.ArchiveReader(io.BytesIO(packed * 3)))) == 3
    with pytest.raises(EOFError):
        list(archives.ArchiveReader(io.BytesIO(packed * 2 + packed[:-9])))
    with pytest.raises(ValueError):
        list(archives.ArchiveReader(io.BytesIO(gzip.compress(good.replace(b"body", b"longer body")))))
    with pytest.raises(ValueError):
        list(archives.ArchiveReader(io.BytesIO(gzip.compress(b"not an archive"))))


def test_changed_bytes_are_not_intact(spark, tmp_path):
    good = archives.record("1", "u", b"body", None, "2026-03-02T08:00:00Z")
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(good) + gzip.compress(good.replace(b"body", b"BODY")))
    rows = archives.read_archives(spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "file string")).collect()
    assert [r.intact for r in rows] == [True, False]
