"""Web pages as WARC records, kept in a table of chunks.

An archive is a Parquet table. Its rows are pieces of records: the record's id, the
chunk's number and the chunk's bytes. Rows that repeat a page's id give records of the
same id, so each written record also has a number of its own. The chunks of a record, one after another, are
exactly its bytes in a .warc file, so a record of any size is written and read in
steps of `chunk_bytes`. Each chunk also carries the SHA-1 of the payload up to its end.

Pages with equal payloads are stored once: the page with the largest id is the
`response`, the others are `revisit` records that name it and have no payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize

#: Equal payloads below this size are stored again; a revisit record would be no smaller.
REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 20
WARC_DATE = "2025-01-01T00:00:00Z"

_ID = "urn:page:"
_END = b"\r\n\r\n"
_CHUNKS = "record_id string, chunk_no int, chunked boolean, data binary, payload_sha1 string, record_no bigint"
_RECORDS = (
    "record_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"
)


def write_archive(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    revisit_bytes: int = REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    date: str = WARC_DATE,
) -> None:
    """Write one WARC record per row to a new archive at `path`.

    A null payload is the empty payload, and a null url leaves out the target
    header. Rows that repeat an id and a payload are all responses if that id is
    the largest. A null id gives a response with an empty id. An empty table
    gives an empty archive. Other columns are not read.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= revisit_bytes).select("id", "digest")
    originals = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
    originals = materialize(originals.where("n > 1").drop("n"), "payload-originals")
    revisits = large.join(originals, "digest").where("id < refers_to").distinct()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, record_no = _Rows(_CHUNKS_ARROW, chunk_bytes), TaskContext.get().partitionId() << 33
        for batch in batches:
            for id_, url, body, digest, refers_to in zip(*(batch.column(i) for i in range(5))):
                record_no += 1
                for row in _record_chunks(
                    id_.as_py(), url.as_py(), memoryview(body.as_buffer()), digest.as_py(), refers_to.as_py(),
                    chunk_bytes, date,
                ):
                    yield from out.add((*row, record_no), len(row[3]))
        yield from out.flush()

    joined = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "digest", "refers_to")
    joined.mapInArrow(chunks, _CHUNKS).write.partitionBy("chunked").option("compression", "zstd").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ids, url, type, and the size and SHA-1 of the full payload.

    Payloads are hashed again chunk by chunk; one that does not match its
    record's digest fails the read. Size and digest of a revisit are those that
    its record states, as its payload is in the record that it refers to.
    """
    rows = spark.read.schema(_CHUNKS).parquet(path)
    # Only records of several chunks need their rows brought together.
    record = ["record_id", "record_no"]
    several = rows.where("chunked").repartition(*record).sortWithinPartitions(*record, "chunk_no")
    columns = ["record_id", "chunk_no", "data"]
    ordered = rows.where("not chunked").select(columns).union(several.select(columns))
    return ordered.mapInArrow(_read_records, _RECORDS)


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Archive all pages at `path`, read the archive back, and return one row per page."""
    write_archive(pages, path)
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(_ID) + 1}) AS bigint)")
    return read_archive(pages.sparkSession, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


_CHUNKS_ARROW = pa.schema(
    [
        ("record_id", pa.string()),
        ("chunk_no", pa.int32()),
        ("chunked", pa.bool_()),
        ("data", pa.binary()),
        ("payload_sha1", pa.string()),
        ("record_no", pa.int64()),
    ]
)
_RECORDS_ARROW = pa.schema(
    [
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


class _Rows:
    """Gathers rows into Arrow batches of about `limit` bytes."""

    def __init__(self, schema: pa.Schema, limit: int) -> None:
        self.schema, self.limit, self.rows, self.size = schema, limit, [], 0

    def add(self, row: tuple, size: int) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.size += size + 200
        if self.size >= self.limit:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.rows), self.schema)]
            self.rows, self.size = [], 0
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)


def _record_chunks(
    id_: int | None, url: str | None, payload: memoryview, digest: str, refers_to: int | None, limit: int, date: str
) -> Iterator[tuple]:
    """The record's bytes in chunks: the first holds all headers, the last the closing line ends."""
    size = len(payload)
    if refers_to is not None:
        payload = payload[:0]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    record_id = _ID + ("" if id_ is None else str(id_))
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    start, sha1, number = head.encode() + http, hashlib.sha1(), 0
    chunked = len(payload) > limit
    while True:
        part, payload = payload[:limit], payload[limit:]
        sha1.update(part)
        yield record_id, number, chunked, b"".join([start, part, b"" if payload else _END]), sha1.hexdigest()
        if not payload:
            return
        start, number = b"", number + 1


@dataclass
class _OpenRecord:
    """A record whose payload is still being read."""

    fields: dict[str, str]
    size: int
    left: int
    sha1: object = field(default_factory=hashlib.sha1)

    def feed(self, part: memoryview) -> None:
        self.sha1.update(part[: self.left])
        self.left -= min(self.left, len(part))

    def row(self) -> tuple:
        stated = base64.b32decode(self.fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        kind, refers_to = self.fields["WARC-Type"], self.fields.get("WARC-Refers-To")
        record_id = self.fields["WARC-Record-ID"].strip("<>")
        if kind == "response" and self.sha1.hexdigest() != stated:
            raise ValueError(f"the payload of {record_id} does not match its digest")
        url = self.fields.get("WARC-Target-URI")
        return record_id, url, kind, refers_to and refers_to.strip("<>"), self.size, stated


def _open_record(data: bytes) -> tuple[_OpenRecord, memoryview]:
    warc_end = data.index(_END)
    http_end = data.index(_END, warc_end + 4)
    lines = data[:warc_end].decode().split("\r\n")[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    http = dict(line.split(": ", 1) for line in data[warc_end + 4 : http_end].decode().split("\r\n")[1:])
    left = int(fields["Content-Length"]) - (http_end - warc_end)
    return _OpenRecord(fields, int(http["Content-Length"]), left), memoryview(data)[http_end + 4 :]


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    record, out = None, _Rows(_RECORDS_ARROW, CHUNK_BYTES)
    for batch in batches:
        for number, data in zip(batch.column(1), batch.column(2)):
            if number.as_py() == 0:
                record, part = _open_record(data.as_py())
            else:
                part = memoryview(data.as_buffer())
            record.feed(part)
            if record.left == 0:
                yield from out.add(record.row(), 0)
    yield from out.flush()
