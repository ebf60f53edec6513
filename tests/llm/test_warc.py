"""WARC archives: exact round trip of payloads, revisits and nested captures."""

from __future__ import annotations

import hashlib

from custflow.llm import warc
from custflow.session import new_shared_path

LONG = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n</p>" * 5
PAGES = [(4, "http://a/x y\r\nz", LONG), (2, None, LONG), (2, "http://b", LONG), (7, "http://c", "short"), (8, "http://c", "short"),
         (9, "u", None), (10, "u", ""), (None, "u", "no id\r"), (11, "u", "ends in line ends\r\n\r\n"), (12, "u", "x" * 300_000)]


def test_pages_survive_the_round_trip(spark):
    pages = spark.createDataFrame([(*p, "d") for p in PAGES], "page_id long, url string, html string, digest string")
    rows = warc.capture_report(pages, new_shared_path(spark, "warc")).collect()
    want = sorted((str(i), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in PAGES)
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"]) for r in rows) == want
    revisits = sorted((r["page_id"], r["refers_to"]) for r in rows if r["record_type"] == "revisit")
    assert revisits == [(2, 2), (4, 2)]
    assert all(r["refers_to"] is None for r in rows if r["record_type"] == "response")


def test_captures_hold_their_request_and_metadata(spark):
    path = new_shared_path(spark, "warc")
    warc.write_archives(spark.createDataFrame(PAGES[3:5], "page_id long, url string, html string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert sorted(bytes(c["metadata"]["payload"]) for c in captures) == [b"page-id: 7\r\n", b"page-id: 8\r\n"]
    assert all(bytes(c["request"]["http_header"]).startswith(b"GET http://c HTTP/1.1") and bytes(c["payload"]) == b"short" for c in captures)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.capture_report(pages, new_shared_path(spark, "warc")).count() == 0
