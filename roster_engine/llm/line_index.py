"""Lines that many documents share: found, counted and dropped, and every step can be taken back.

The index has two parts. The exact table counts, for each line, the documents that have it. The
lines in enough documents also stand in cuckoo filters, one per shard of line hashes, at two
bytes a line. A document's lines are first looked up there, so nearly all of them never
meet the exact table; it then settles those that the filters let through.

Added documents raise counts and removed ones lower them. A line that becomes common enters its
shard's filter and one that no longer is leaves it. So an index from which documents are removed drops the
same lines as one that never had them. A filter that gets too full is built again from the exact table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize

#: A line is common from this number of documents on.
LEAST_DOCUMENTS = 10
#: Filters. One filter is read whole by a task, so use more of them for more than some 10**9 common lines.
SHARDS = 64

_SLOTS = 4
_TYPICAL_LOAD, _MOST_LOAD = 0.7, 0.9
_MOST_ROUNDS = 1000
_STEP = 0x5BD1E995
_BLANK = b" \t\n\x0b\x0c\r"

_LINES = "row_id bigint, place int, high bigint, low bigint, first boolean"
_COUNTS = "high bigint, low bigint, documents bigint"
_FILTERS = "shard bigint, buckets array<bigint>"


@dataclass(frozen=True)
class LineIndex:
    """Documents per line hash, and the filters of common lines: one row per shard that has any.

    A filter without buckets lets all lines through; the exact table still decides.
    """

    counts: DataFrame
    filters: DataFrame
    least_documents: int
    shards: int

    def save(self, path: str) -> None:
        """Write the index as two Parquet tables below `path`."""
        self.counts.write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")


def empty_index(spark: SparkSession, least_documents: int = LEAST_DOCUMENTS, shards: int = SHARDS) -> LineIndex:
    """An index without documents."""
    return LineIndex(spark.createDataFrame([], _COUNTS), spark.createDataFrame([], _FILTERS), least_documents, shards)


def load_index(
    spark: SparkSession, path: str, least_documents: int = LEAST_DOCUMENTS, shards: int = SHARDS
) -> LineIndex:
    """A saved index. Both numbers must be those that it was made with."""
    read = lambda name, schema: spark.read.schema(schema).parquet(f"{path}/{name}")
    return LineIndex(read("counts", _COUNTS), read("filters", _FILTERS), least_documents, shards)


def document_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per line that is not blank, as hashes; `update_index` and `drop_common_lines` take it.

    Lines are told apart without the white space at both ends and with A-Z as a-z. Every row
    of `docs` is a document, also if its id repeats or is null. `first` marks a
    line's first place in its document.
    """
    rows = docs.select(_row_id(id_column, text_column).alias("row_id"), F.col(text_column).cast("string").cast("binary"))
    return rows.mapInArrow(_hashed_lines, _LINES)


def update_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index with the lines of more documents, and without those of removed ones (which it must have).

    Both are tables made by `document_lines`. The given index stays as it is.
    """
    count = lambda lines, sign: lines.where("first").groupBy("high", "low").agg((sign * F.count("*")).alias("change"))
    rows = index.counts.select("high", "low", F.col("documents").alias("before"), F.lit(0).cast("long").alias("change"))
    for lines, sign in ((added, 1), (removed, -1)):
        if lines is not None:
            rows = rows.unionByName(count(lines, sign).withColumn("before", F.lit(0).cast("long")))
    sums = rows.groupBy("high", "low").agg(F.sum("before").alias("before"), F.sum("change").alias("change"))
    counts = sums.select("high", "low", (F.col("before") + F.col("change")).alias("documents"), "before")
    counts = materialize(counts.where("documents > 0 OR before > 0"), "line-counts")

    common, was_common = (F.col(c) >= index.least_documents for c in ("documents", "before"))
    keys = counts.select(_shard(index.shards).alias("shard"), "high", "low", common.alias("common"), was_common.alias("was"))
    keys = keys.where("common OR was")
    sizes = keys.groupBy("shard").agg(F.count_if("common").alias("items"))  # a row per shard
    filled = F.col("items") / (_SLOTS * F.size("buckets"))
    full = F.coalesce(F.col("buckets").isNull() | (filled > _MOST_LOAD), F.lit(True)).alias("anew")
    plan = sizes.join(index.filters, "shard", "left").select("shard", full)
    wanted = keys.join(plan, "shard").where("(anew AND common) OR (NOT anew AND common <> was)")
    changed = wanted.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(_new_filter, _FILTERS)
    filters = materialize(changed, "line-filters")
    return LineIndex(counts.where("documents > 0").drop("before"), filters, index.least_documents, index.shards)


def common_places(index: LineIndex, lines: DataFrame) -> DataFrame:
    """Per row_id, the `places` of its common lines; rows without any are left out."""
    likely = lines.withColumn("shard", _shard(index.shards)).join(index.filters, "shard").where(_may_hold())
    exact = index.counts.where(F.col("documents") >= index.least_documents).select("high", "low")
    found = likely.select("row_id", "place", "high", "low").join(exact, ["high", "low"])
    return found.groupBy("row_id").agg(F.collect_set("place").alias("places"))


def drop_common_lines(
    docs: DataFrame, index: LineIndex, lines: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every row as `document` (all its columns), with `kept`, its other lines, `n_lines` and `n_dropped`.

    Null and empty texts have one blank line; blank lines always stay. `lines` is the result of
    `document_lines` for the same rows, if it was written already.
    """
    lines = document_lines(docs, id_column, text_column) if lines is None else lines
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("document"), _row_id(id_column, text_column).alias("row_id"), text.alias("text"))
    joined = rows.join(common_places(index, lines), "row_id", "left")
    without = F.arrow_udf(_without_places, "string")
    ends = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return joined.select(
        "document",
        without("text", "places").alias("kept"),
        (ends + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What dropping the documents' own common lines does to each: lines, dropped lines and a digest of the rest."""
    lines = materialize(document_lines(docs, id_column, text_column), "document-lines")
    index = update_index(empty_index(docs.sparkSession), added=lines)
    return drop_common_lines(docs, index, lines, id_column, text_column).select(
        F.col("document")[id_column].alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def _row_id(id_column: str, text_column: str) -> Column:
    # Rows with equal id and text have the same lines to drop, so they may share a name.
    return F.xxhash64(id_column, text_column)


def _shard(shards: int) -> Column:
    return F.pmod("high", F.lit(shards).cast("long"))


def _may_hold() -> Column:
    """Whether the joined filter may hold the line: its mark stands in one of two buckets."""
    mark = "(low & 65535 | 1)"
    first = "(shiftrightunsigned(high, 32) & (size(buckets) - 1))"
    second = f"({first} ^ ({mark} * {_STEP} & (size(buckets) - 1)))"
    slots = [f"shiftrightunsigned(get(buckets, int({b})), {16 * i}) & 65535" for b in (first, second) for i in range(_SLOTS)]
    return F.expr(f"buckets IS NULL OR {mark} IN ({', '.join(slots)})")


def _marks_and_buckets(high: np.ndarray, low: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return low & 0xFFFF | 1, (high >> 32) & 0xFFFFFFFF & (buckets - 1)


def _other(bucket: np.ndarray, mark: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ (mark * _STEP & (buckets - 1))


def insert_marks(table: np.ndarray, high: np.ndarray, low: np.ndarray) -> bool:
    """Put lines into a filter, many at once; False if they did not all find a slot.

    In each round one line per bucket takes a free slot or the slot of another one, which moves on to its other bucket.
    """
    mark, bucket = _marks_and_buckets(high, low, len(table))
    for turn in range(_MOST_ROUNDS):
        if not len(mark):
            return True
        bucket_now, at = np.unique(bucket, return_index=True)
        free = table[bucket_now] == 0
        slot = np.where(free.any(axis=1), free.argmax(axis=1), (turn + bucket_now) % _SLOTS)
        moved = table[bucket_now, slot].astype(np.int64)
        table[bucket_now, slot] = mark[at]
        waits = np.ones(len(mark), dtype=bool)
        waits[at] = False
        homeless = moved > 0
        mark = np.concatenate([mark[waits], moved[homeless]])
        bucket = np.concatenate([bucket[waits], _other(bucket_now, moved, len(table))[homeless]])
    return False


def remove_marks(table: np.ndarray, high: np.ndarray, low: np.ndarray) -> None:
    """Take lines out of a filter that holds them."""
    mark, bucket = _marks_and_buckets(high, low, len(table))
    for m, places in zip(mark, zip(bucket, _other(bucket, mark, len(table)))):
        for b in places:
            slots = np.flatnonzero(table[b] == m)
            if len(slots):
                table[b, slots[0]] = 0
                break


def _new_filter(keys: pa.Table, old: pa.Table) -> pa.Table:
    """A shard's filter after lines became common or ceased to be."""
    if not keys.num_rows:
        return old
    high, low = keys["high"].to_numpy(), keys["low"].to_numpy()
    common = keys["common"].to_numpy()
    if keys["anew"][0].as_py():
        size = 1 << max(0, int(np.ceil(np.log2(len(high) / (_SLOTS * _TYPICAL_LOAD)))))
        table = np.zeros((size, _SLOTS), dtype="<u2")
        fits = insert_marks(table, high, low)
        while not fits:
            table = np.zeros((2 * len(table), _SLOTS), dtype="<u2")
            fits = insert_marks(table, high, low)
    else:
        table = old["buckets"].combine_chunks().values.to_numpy().astype("<i8").view("<u2").reshape(-1, _SLOTS)
        remove_marks(table, high[~common], low[~common])
        fits = insert_marks(table, high[common], low[common])
    buckets = table.reshape(-1).view("<i8") if fits else None
    return pa.table({"shard": keys["shard"][:1], "buckets": pa.array([buckets], pa.list_(pa.int64()))})


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, places, first, hashes = [], [], [], []
        for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            met = set()
            for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                line = line.strip(_BLANK).lower()
                if line:
                    digest = hashlib.blake2b(line, digest_size=16).digest()
                    ids.append(row_id)
                    places.append(place)
                    first.append(digest not in met)
                    hashes.append(digest)
                    met.add(digest)
        halves = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
        columns = [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())]
        names = ["row_id", "place", "high", "low", "first"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(first, pa.bool_())], names=names)


def _without_places(texts: pa.Array, places: pa.Array) -> pa.Array:
    kept = []
    for text, dropped in zip(texts, places):
        text = text.as_py()
        if dropped.is_valid:
            gone = set(dropped.as_py())
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        kept.append(text)
    return pa.array(kept, pa.string())
