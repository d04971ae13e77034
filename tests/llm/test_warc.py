import base64
import hashlib
import io

import pytest

from tidemark.llm.queries import archived_pages
from tidemark.llm.warc import compress_archive, read_archives, read_records, write_archives


def digest(payload):
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def plain_records(pages, least_bytes=0):
    """Row of each page by a search for the greatest id among pages with the same payload."""
    rows = []
    for page_id, html in pages:
        size = len((html or "").encode())
        same = [other for other, text in pages if (text or "") == (html or "")]
        kept = max((i for i in same if i is not None), default=None)
        revisit = size >= least_bytes and kept != page_id
        rows.append((page_id, size, digest(html), "revisit" if revisit else "response", kept if revisit else None))
    return sorted(rows, key=repr)


PAGES = [(1, "<p>é</p>\r\n\r\n"), (2, None), (3, ""), (4, "x" * 300_000), (5, "<p>é</p>\r\n\r\n"), (6, "WARC/1.1\r\n\r\n"),
         (7, "x" * 300_000), (None, "x" * 300_000), (None, "alone"), (9, "twice"), (9, "twice")] + [(i, f"<html><b>page {i % 90}</b>") for i in range(10, 200)]


@pytest.mark.parametrize("least_bytes", [0, 20])
def test_pages_come_back(spark, least_bytes):
    pages = spark.createDataFrame([(i, f"http://a.example/ \r\nWARC-Type: {i}" if i != 3 else None, html, "x") for i, html in PAGES], "page_id long, url string, html string, digest string")
    archives = write_archives(pages, least_bytes=least_bytes, archive_bytes=200_000)
    rows = read_archives(archives).collect()
    assert archives.count() > 1 and archives.selectExpr("sum(records)").first()[0] == len(PAGES)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr) == plain_records(PAGES, least_bytes)
    texts = dict(PAGES)
    for row in rows:
        assert row.payload is None if row.record_type == "revisit" else row.page_id is None or row.payload.decode() == (texts[row.page_id] or "")


def test_no_pages(spark):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_dictionary_leads_and_records_stand_alone():
    records = [f"WARC/1.1\r\nwarc-record-id: {i}\r\nContent-Length: 40\r\n\r\n{i:040}\r\n\r\n".encode() for i in range(500)]
    frames = list(compress_archive(records))
    assert frames[0][:4] == bytes.fromhex("5d2a4d18") and len(frames) == 501
    assert [block for _, block in read_records(io.BytesIO(b"".join(frames)))] == [f"{i:040}".encode() for i in range(500)]
    assert [block for _, block in read_records(io.BytesIO(frames[0] + frames[77]))] == [f"{76:040}".encode()]
    assert len(list(compress_archive(records[:2]))) == 2
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(b"".join(compress_archive([records[0][:-9]])))))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_page_table(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pages = [tuple(row) for row in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(map(tuple, archived_pages(spark, folder).collect()), key=repr) == plain_records(pages)
