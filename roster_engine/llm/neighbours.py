"""Approximate nearest neighbours by counting collisions in query-centred windows.

Each vector is projected on many random lines, and each line's values are sorted. A query
opens a window around its own value on the lines that tell most about it: those where it
lies farthest out, as few vectors are there by chance. Windows grow step by step, which acts
like hashing anew with wider buckets. A vector that is in enough of the windows is a
candidate. When there are enough candidates, their true inner products are compared.

All vectors are indexed, in blocks of about BLOCK_VECTORS. Every group of queries meets
every block once, and the best of each block are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
QUERY_GROUP = 8192
NEIGHBOURS = 20
#: Random lines of a block's index, and those that one query uses.
LINES = 512
LINES_USED = 128
_APART = 1000.0  # farther than any two projections
#: Half-widths of the windows, in standard deviations of a random unit vector's projection.
WIDTHS = (1.0, 1.3, 1.7, 2.5, _APART / 2)
#: Least share of the used lines on which a candidate must lie in the window.
COLLISIONS = 0.33
#: Windows grow until there are this many candidates for each neighbour wanted, and this share of the block.
CANDIDATES_EACH = 10
CANDIDATES_SHARE = 0.03

_FOUND = "query_id bigint, vec_id bigint, score double"


class CollisionIndex:
    """Sorted projections of some vectors, given as rows."""

    def __init__(self, vectors: np.ndarray, seed: int = 11) -> None:
        self.vectors = vectors
        # One more coordinate gives all vectors the same length, so the nearest have the largest inner product.
        norms = (vectors**2).sum(axis=1)
        self.longest = float(np.sqrt(norms.max(initial=0.0)))
        rest = np.sqrt(np.maximum(0.0, 1 - norms / self.longest**2))
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, LINES))
        values = (np.column_stack([vectors / self.longest, rest]) @ self.lines).T
        order = np.argsort(values, axis=1)
        # All lines in one sorted array, each shifted by its number, so one search finds places on many lines.
        self.values = (np.take_along_axis(values, order, axis=1) + _APART * np.arange(LINES)[:, None]).reshape(-1)
        self.order = order.reshape(-1)

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Places of vectors that collide with the query most often, at least `wanted` if there are as many."""
        own = query / np.sqrt((query**2).sum()) @ self.lines[:-1]
        used = np.argpartition(-np.abs(own), LINES_USED)[:LINES_USED]
        own = own[used] + _APART * used
        counts = np.zeros(len(self.vectors), dtype=np.int64)
        low = high = np.searchsorted(self.values, own).tolist()
        wanted = min(wanted, len(self.vectors))
        for width in WIDTHS:
            lower = np.searchsorted(self.values, own - width).tolist()
            upper = np.searchsorted(self.values, own + width, side="right").tolist()
            new = [self.order[a:b] for a, b in zip([*lower, *high], [*low, *upper])]
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            low, high = lower, upper
            if (counts >= COLLISIONS * LINES_USED).sum() >= wanted:
                break
        return np.flatnonzero(counts >= np.partition(counts, -wanted)[-wanted])


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """For each query its k nearest vectors by inner product, nearest first: query_id, rank, vec_id, score.

    A vector with the query's own id is not among them, and equal scores go by
    the smaller id. Vectors that are null or zero, or that hold a null or
    non-finite component, take no part, nor do rows without an id. Of rows that
    repeat an id, that with the largest vector counts. Vectors are only compared
    with those of their own length.
    """
    vectors, queries = (_valid(df, id_column, vector_column) for df in (vectors, queries))
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    groups = max(1, -(-queries.count() // QUERY_GROUP))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    hashed = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = vectors.select("*", hashed(blocks).alias("block"), spread(groups).alias("group"))
    right = queries.select("*", hashed(groups).alias("group"), spread(blocks).alias("block"))

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(group):
            ids, index = block["id"].to_numpy(), CollisionIndex(_matrix(block["vector"]))
            for query_id, query in zip(group["id"].to_numpy(), _matrix(group["vector"])):
                at = index.candidates(query, CANDIDATES_EACH * (k + 1) + int(CANDIDATES_SHARE * len(ids)))
                at = at[ids[at] != query_id]
                scores = (index.vectors[at] * query).sum(axis=1)  # the same sum for equal vectors, wherever they are
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[at][best], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    keys = ["size", "block", "group"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _valid(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.max("vector").alias("vector")).withColumn("size", F.size("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
