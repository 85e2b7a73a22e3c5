"""Document fingerprints by winnowing.

A text's k-grams are hashed. Of every window of neighbouring hashes the smallest is
kept, the rightmost if several are equal, with its position. Two texts that share a run of
at least WINDOW + GRAM_BYTES - 1 bytes therefore keep at least one hash in common there,
and no hash is kept for a shared run shorter than GRAM_BYTES.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import rolling_hashes

#: Together they find shared runs of 15 bytes, about three words, so that short texts can be compared too.
GRAM_BYTES = 8
WINDOW = 8
#: Compared texts are handed on after about so many bytes, as their hashes take several times the room.
BATCH_BYTES = 1 << 22

#: A key holds 40 bits of hash above 24 bits of position, counted from the right.
_LOW = np.uint64((1 << 24) - 1)

_KEPT = "array<bigint>"
_COMPARED = (
    f"doc_id bigint, n_chars bigint, edited_sha256 string, hashes {_KEPT}, positions {_KEPT}, "
    f"edited_hashes {_KEPT}, edited_positions {_KEPT}, near_edited double, near_next double"
)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text, in order, and their byte positions; none for the empty text.

    A text shorter than a k-gram counts as one. A-Z count as a-z.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = rolling_hashes(data, min(GRAM_BYTES, len(data)))
    at = np.arange(len(keys), dtype=np.uint64)
    keys = (keys & ~_LOW) | (~at & _LOW)
    window, width = min(WINDOW, len(keys)), 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    at = at[: len(keys)]
    positions = at + ((~keys & _LOW) - at & _LOW)
    kept = np.concatenate([[True], positions[1:] != positions[:-1]])
    return (keys[kept] >> np.uint64(24)).astype(np.int64), positions[kept].astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct kept hashes that both texts have, 1 if neither has any."""
    one, two = np.unique(a), np.unique(b)
    both = len(np.intersect1d(one, two, assume_unique=True))
    union = len(one) + len(two) - both
    return both / union if union else 1.0


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row: its id, the kept hashes of its whole text and their positions.

    Null and empty texts have none. Other columns are not read.
    """
    source = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(text or "") for text in batch.column(1).to_pylist()]
            columns = [pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "hashes", "positions"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(fingerprint, f"id {kind}, hashes {_KEPT}, positions {_KEPT}").withColumnRenamed(
        "id", id_column
    )


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how near they are.

    The edited text ends with the start of the next document by descending doc_id:
    the last floor(n_chars / 2) characters give way to as many of that one, or all
    that it has. The last document is followed by the first. Null texts are empty,
    null ids come last, and rows with equal ids are ordered by their text's hash.
    """
    ordered = _with_lookahead(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, False
        for batch in batches:
            rows, size = [], 0
            for id_, ahead, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ahead", "text"))):
                if done:
                    break
                current = (id_, text, winnow(text))
                if held:
                    rows.append(_compared(*held, current[1], current[2][0]))
                    size += len(held[1])
                held, done = current, ahead
                if size >= BATCH_BYTES:
                    yield _compared_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _compared_batch(rows)

    return ordered.mapInArrow(compare, _COMPARED)


def fingerprints_per_document(docs: DataFrame) -> DataFrame:
    """The comparison with each fingerprint as one string: its distinct kept hashes in hexadecimal digits."""
    as_text = lambda c: F.concat_ws(" ", F.transform(F.array_distinct(c), F.hex))
    return compare_with_next(docs).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("hashes").alias("fingerprint"),
        as_text("edited_hashes").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


_LONGS = pa.list_(pa.int64())
_COMPARED_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("hashes", _LONGS),
        ("positions", _LONGS),
        ("edited_hashes", _LONGS),
        ("edited_positions", _LONGS),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def _compared_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _COMPARED_ARROW)]
    return pa.RecordBatch.from_arrays(columns, schema=_COMPARED_ARROW)


def _compared(id_: int, text: str, kept: tuple[np.ndarray, np.ndarray], after: str, after_hashes: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    own = winnow(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return id_, len(text), digest, *kept, *own, likeness(kept[0], own[0]), likeness(kept[0], after_hashes)


def _with_lookahead(docs: DataFrame) -> DataFrame:
    """The documents in shards by descending id, each shard followed by the first row of the next.

    Shards are cut at quantiles of the ids. The cuts and each shard's largest id
    reach the driver, a few numbers per shard. That row is marked `ahead`.
    """
    spark = docs.sparkSession
    lowest = -(1 << 63)
    key = F.coalesce("doc_id", F.lit(lowest).cast("long"))
    ids = docs.select(key.alias("id"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / shards for i in range(1, shards)] or [0.5]
    cuts = np.array(ids.agg(F.percentile_approx("id", shares, 10 * shards + 1000)).first()[0] or [], dtype=np.int64)

    @F.pandas_udf("int")
    def shard_of(id_: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, id_.to_numpy()).astype(np.int32))

    firsts = sorted(tuple(r) for r in ids.groupBy(shard_of("id")).agg(F.max("id")).collect())
    # A shard's first row is also looked at from the shard above, and the very first one from the lowest.
    above = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("int")
    def looked_at_from(id_: pd.Series) -> pd.Series:
        return id_.map(above).astype("Int32")

    placed = docs.withColumn("own", shard_of(key)).withColumn("other", looked_at_from(key))
    rows = placed.select(
        "doc_id",
        "text",
        F.explode(
            F.when(F.col("other").isNull(), F.array(F.struct(F.col("own").alias("shard"), F.lit(False).alias("ahead"))))
            .otherwise(
                F.array(
                    F.struct(F.col("own").alias("shard"), F.lit(False).alias("ahead")),
                    F.struct(F.col("other").alias("shard"), F.lit(True).alias("ahead")),
                )
            )
        ).alias("place"),
    ).select("doc_id", "text", "place.shard", "place.ahead")
    return rows.repartitionById(len(cuts) + 1, "shard").sortWithinPartitions(
        "ahead", F.col("doc_id").desc_nulls_last(), F.xxhash64("text")
    )
