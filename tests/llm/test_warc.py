"""WARC archives: what is written is read back, also in small chunks, and other writers' files are understood."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from claimflow.llm import warc
from claimflow.sources.workspace import new_folder

SCHEMA = "page_id long, url string, html string, type string, key int, chunk int, data string"
PAGES = {
    1: ("http://a.example/", "<p>one</p>"), 2: (None, "<p>one</p>"), 3: ("http://a.example/ü b\r\nx", "é" * 1000), 4: ("", None), 5: ("x", ""),
    6: ("y", "<p>one</p>"), 7: ("z", "line\r\n\r\nWARC/1.1\r\n"), 8: ("z", "a" * 64), 9: ("z", "a" * 65),
}


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def frame(spark, pages):
    return spark.createDataFrame([(key, *page, "t", 1, 2, "d") for key, page in pages], SCHEMA)


@pytest.mark.parametrize("smallest", [0, 11])
def test_pages_come_back_with_digests_and_references(spark, smallest):
    folder = new_folder(spark, "test-archives")
    warc.write_pages(frame(spark, PAGES.items()).repartition(3), folder, smallest=smallest, chunk=64)
    bodies = {key: (html or "").encode() for key, (_, html) in PAGES.items()}
    found = {int(row.record_id.removeprefix("page:")): row for row in warc.read_payloads(spark, folder).collect()}
    assert found.keys() == bodies.keys()
    for key, body in bodies.items():
        row, first = found[key], max(k for k, other in bodies.items() if other == body)
        assert (row.payload_bytes, row.payload_digest) == (len(body), digest(body))
        revisit = first != key and len(body) >= smallest
        assert (row.type, row.refers_to) == (("revisit", f"page:{first}") if revisit else ("response", None))
    chunks = spark.read.format("warc").load(folder).where("record_id = 'page:3'").collect()
    assert b"".join(row.data for row in sorted(chunks, key=lambda row: row.chunk)) == bodies[3]


def test_unlisted_files_are_ignored(spark, tmp_path):
    folder = f"file://{tmp_path}"
    warc.write_pages(frame(spark, list(PAGES.items())[:3]), folder)
    (tmp_path / "left-behind.warc.gz").write_bytes(b"")
    assert warc.read_payloads(spark, folder).count() == 3
    with pytest.raises(Exception, match="append"):
        spark.createDataFrame([], warc.CHUNKS).write.format("warc").mode("overwrite").save(folder)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    folder = new_folder(spark, "test-archives")
    warc.write_pages(frame(spark, [(1, ("u", "same")), (1, ("u", "same")), (None, ("u", "same")), (None, ("u", "alone")), (1, ("u", "other"))]), folder)
    rows = sorted((row.record_id, row.type, row.payload_bytes) for row in warc.read_payloads(spark, folder).collect())
    assert rows == [("page:", "response", 5), ("page:", "revisit", 4), ("page:1", "response", 4), ("page:1", "response", 4), ("page:1", "response", 5)]
    empty = new_folder(spark, "test-archives")
    warc.write_pages(frame(spark, []), empty)
    assert warc.read_payloads(spark, empty).count() == 0


def test_chunks_carry_the_digest_so_far():
    """A made-up archive with a record that isn't an HTTP answer."""
    body = bytes(range(256)) * 3
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x>\r\nContent-Type: image/png\r\nContent-Length: {len(body)}\r\n\r\n"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:info>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    packed = gzip.compress(info) + gzip.compress(head.encode() + body + b"\r\n\r\n")
    rows = list(warc.read_chunks(gzip.GzipFile(fileobj=io.BytesIO(packed)), chunk=500))
    assert [row[:4] for row in rows] == [("urn:info", 0, True, "warcinfo"), ("urn:x", 0, False, "resource"), ("urn:x", 1, True, "resource")]
    assert [row[6:8] for row in rows[1:]] == [(500, digest(body[:500])), (768, digest(body))]
    with pytest.raises(ValueError, match="ends early"):
        list(warc.read_chunks(io.BytesIO(head.encode() + body[:10])))
