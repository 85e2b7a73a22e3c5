"""WARC archives: round trips, revisits, records of many chunks and damaged payloads. All pages are made up."""

import os

import duckdb
import pytest

from roster_engine.llm import queries, warc
from roster_engine.llm.storage import scratch_path

PAGE = "<p>" + "text ü " * 200
SCHEMA = "page_id long, url string, html string, record_type string"


def test_archive_equals_sql(spark):
    rows = [(i, f"http://example.org/a b{i}", PAGE if i % 3 else f"{PAGE}{i}", "x") for i in range(40)]
    rows += [(50, None, "small", "x"), (51, "", "small", "x"), (52, "u", None, "x"), (53, "u", "", "x"), (54, "u", "\r\n\r\n" * 400, "x")]
    pages = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(scratch_path(spark, "tables"), "pages.parquet")
    pages.write.parquet(path)
    found = sorted(tuple(r) for r in queries.web_archive(spark, os.path.dirname(path)).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{path.removeprefix('file:')}/*.parquet')")
    assert found == sorted(con.execute(queries.WEB_ARCHIVE_SQL).fetchall())
    assert sum(r[3] == "revisit" for r in found) == 25


def test_chunks_join_to_whole_records(spark):
    pages = spark.createDataFrame([(1, "u", "é" * 5000, ""), (2, "u", "x" * 1000, "")], SCHEMA)
    path = scratch_path(spark, "archive")
    warc.write_archive(pages, path, chunk_bytes=1000)
    chunks = spark.read.parquet(path).where("record_id = 'urn:page:1'").orderBy("chunk_no").collect()
    record = b"".join(c.data for c in chunks)
    assert len(chunks) == 10 and max(len(c.data) for c in chunks) < 2000
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith("é".encode() + b"\r\n\r\n")
    assert {r.record_id: r.payload_bytes for r in warc.read_archive(spark, path).collect()} == {"urn:page:1": 10_000, "urn:page:2": 1000}


def test_repeated_pages_of_several_chunks_stay_apart(spark):
    payload = "".join(map(str, range(800)))[:2100]
    pages = spark.createDataFrame([(1, "u", payload, ""), (1, "u", payload, ""), (1, "v", payload[::-1], "")], SCHEMA)
    path = scratch_path(spark, "archive")
    warc.write_archive(pages, path, chunk_bytes=1000)
    found = warc.read_archive(spark, path).collect()
    assert sorted((r.record_id, r.url, r.payload_bytes) for r in found) == [("urn:page:1", u, 2100) for u in "uuv"]


def test_damaged_payload_is_found(spark):
    path = scratch_path(spark, "archive")
    warc.write_archive(spark.createDataFrame([(1, "u", "good", "")], SCHEMA), path)
    damaged = spark.read.parquet(path).selectExpr(
        "record_id", "chunk_no", "chunked", "cast(replace(cast(data as string), 'good', 'evil') as binary) data", "payload_sha1"
    )
    other = scratch_path(spark, "archive")
    damaged.write.partitionBy("chunked").parquet(other)
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_archive(spark, other).collect()
