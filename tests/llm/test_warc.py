from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from staysight.llm.warc import START_OF_RECORD, assemble_captures, digested, page_captures, read_records, write_pages


def test_pages_round_trip(spark, scratch):
    # Pages made up for the test; one contains what looks like another record.
    long = "<p>Ünïcode 漢字</p>\r\n\r\n" * 100
    trap = f"before\r\n\r\n{START_OF_RECORD}1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc" * 2
    rows = [(1, "http://a.example/x", long), (2, "http://a.example/y", long), (9, None, long), (3, "http://b.example/", None), (4, "", ""),
            (5, "http://c.example/\r\nX: y", trap), (6, "u", "short"), (7, "u", "short"), (None, "n", long), (8, "t", "twice" * 300),
            (8, "t", "twice" * 300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(3)
    write_pages(pages, f"{scratch}/archive")
    records = read_records(spark, f"{scratch}/archive")
    captures = assemble_captures(records)
    assert captures.count() == len(rows)
    nested = {r.response.payload.decode(): r for r in captures.collect()}
    assert {long, trap, "", "short", "twice" * 300} == set(nested)
    assert all(len(r.requests) == len(r.metadata) == 1 for r in nested.values())
    assert nested[trap].response.target_uri == "http://c.example/%20%20X:%20y"
    size = {i: len((html or "").encode()) for i, _, html in rows}
    digest = {i: hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in rows}
    found = page_captures(assemble_captures(digested(records))).collect()
    original = {1: 9, 2: 9, None: 9}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (size[r.page_id], digest[r.page_id])
        if r.page_id != 8:
            assert r.refers_to == original.get(r.page_id)
            assert r.record_type == ("revisit" if r.page_id in original else "response")
    assert sorted((r.record_type, r.refers_to) for r in found if r.page_id == 8) == [("response", None), ("revisit", 8)]


def test_no_pages(spark, scratch):
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert page_captures(assemble_captures(digested(read_records(spark, f"{scratch}/none")))).count() == 0
