"""Documents that share most of their word n-grams: an exact Jaccard join.

Every text is a set of hashed runs of SHINGLE_WORDS words. The join is partitioned
vertically. The n-grams are cut into fragments by hash, and a fragment holds that part of
every set. There the n-grams that only one set has are found and dropped, which are nearly
all. The rest are numbered, rare ones first, and this number is their global order.

A set whose shared n-grams are too few for any link is dropped too. Two sets can only be
linked if they share an n-gram among the first of both, in global order; such pairs are
candidates. Their overlaps are counted separately in each part of the n-grams, and summed.

Exact copies count as one set. A large group of near copies is not compared pair by pair:
its members are first compared with the member that has fewest n-grams of its own. Then
only pairs that are not yet connected are compared. So no two linked documents end up in
different components, and no component holds documents without a chain of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import materialize
from .wordhash import SHINGLE_WORDS, iter_words, mix, shingles

#: Parts in which a candidate pair's overlap is counted.
PARTS = 8

_FLUSH = 1 << 20
_LOW32 = np.uint64(0xFFFFFFFF)
#: 7 * shared >= 3 * (sum of sizes) says that shared / union >= 3/4.
_NEAR = "7 * {shared} >= 3 * ({a} + {b})"


def shingle_sets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row: doc_id, `set_id`, equal for equal n-gram sets, and `n_shingles`, the set's size.

    Texts with fewer words than an n-gram have one, all their words. Texts
    without words have size 0 and a null set_id.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column(1)))
            ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, sizes], names=["doc_id", "set_id", "n_shingles"])

    return source.mapInArrow(summarize, "doc_id bigint, set_id bigint, n_shingles bigint")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Documents are linked when their sets' Jaccard similarity is at least 0.75.
    Null texts and texts without words are linked with nothing. Rows that repeat
    an id count as documents of that id. Other columns are not read.
    """
    sets = materialize(shingle_sets(docs, id_column, text_column), "shingle-sets")
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id")
    classes = classes.agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"))
    classes = materialize(classes, "set-classes")
    labels = connected_components(_links(docs.select(text_column), classes.select("set_id", "n")))

    labelled = classes.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = materialize(labelled.join(smallest, "component").select("set_id", "component_id"), "set-components")
    return sets.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, and all others, with their columns unchanged.

    The one with the smallest doc_id stays. Every row is a document of its own: rows that
    repeat an id are compared by their texts, and of repeated rows one stays. A null id counts as the largest.
    Texts without words have no duplicates, so all of them stay. An empty table stays empty.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    near = near_duplicates(docs.select(key, "text"), id_column="key").where("n_shingles > 0")
    near = materialize(near.select(F.col("doc_id").alias("key"), F.col("component_id").alias("component")), "near-rows")
    rows = near.groupBy("key", "component").agg(F.count("*").alias("rows")).join(docs.select(key, "doc_id").distinct(), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("kept")
    rows = materialize(rows.join(rows.groupBy("component").agg(first), "component"), "near-groups")

    keyed = docs.select(F.struct("*").alias("document"), key)
    kept = keyed.join(rows.where("key <> kept").select("key"), "key", "left_anti")
    repeated = rows.where("key = kept AND rows > 1").select("key")
    single = kept.join(repeated, "key", "left_anti")
    return single.union(kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("document.*")


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in iter_words(texts):
        hashes, bounds = shingles(words, SHINGLE_WORDS)
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(hashes[a:b])


def _set_id(hashes: np.ndarray) -> int:
    return int(mix(mix(hashes).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def _links(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Linked pairs (a, b) of sets, enough to connect all that are linked."""
    # A link needs three quarters of a set's n-grams to be shared with another set.
    shared = _shared_ngrams(texts).groupBy("set_id").agg(F.sort_array(F.collect_list("ngram")).alias("ngrams"))
    near = shared.withColumn("m", F.size("ngrams")).join(classes, "set_id").where("4 * m >= 3 * n")
    near = materialize(near.select("set_id", "n", "m", "ngrams"), "near-sets")
    own_part = lambda ngram: F.shiftrightunsigned(ngram, 32) % PARTS == F.col("part")
    parts = near.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parts = materialize(parts.select("set_id", "n", "part", F.filter("ngrams", own_part).alias("ngrams")), "near-set-parts")

    # The first floor(n / 4) + 1 n-grams in global order; the n - m unshared ones come before all others.
    first = F.slice("ngrams", F.lit(1), F.expr("int(floor(n / 4) + 1 - (n - m))"))
    postings = near.select("set_id", "n", "m", F.posexplode(first).alias("place", "ngram"))
    # No more than `left` n-grams can be shared with a set whose first common n-gram is this one.
    left, typical = (F.col("m") - F.col("place")).alias("left"), (F.col("m") / F.col("n")).alias("typical")
    postings = postings.select("ngram", "set_id", "n", left, typical)
    postings = materialize(postings, "near-set-postings")

    centre = F.max(F.struct("typical", "set_id", "n", "left")).alias("centre")
    centres = postings.groupBy("ngram").agg(centre, F.count("*").alias("sets")).where("sets > 1")
    centres = materialize(centres.select("ngram", "centre.*"), "ngram-centres")
    pairs = materialize(_pairs(postings, centres), "centre-pairs")
    links = materialize(_verified(pairs, parts), "centre-links")

    # All pairs that are not connected yet. Of two such sets, at least one is outside the n-gram's main component.
    labels = connected_components(links).withColumnRenamed("node", "set_id")
    placed = postings.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = materialize(placed, "placed-postings")
    main = placed.groupBy("ngram", "component").agg(F.count("*").alias("sets")).groupBy("ngram")
    main = main.agg(F.max_by("component", "sets").alias("main"), F.count("*").alias("components")).where("components > 1")
    mixed = materialize(placed.join(main.select("ngram", "main"), "ngram"), "mixed-postings")
    more = _pairs(mixed.where("component <> main"), mixed, "x.component <> y.component").join(pairs, ["a", "b"], "left_anti")
    return links.union(_verified(materialize(more, "other-pairs"), parts))


def _pairs(x: DataFrame, y: DataFrame, condition: str = "true") -> DataFrame:
    """Distinct pairs of sets that have a first n-gram in common and may be near enough."""
    reach = _NEAR.format(shared="least(x.left, y.left)", a="x.n", b="y.n")
    joined = x.alias("x").join(
        y.alias("y"), F.expr(f"x.ngram = y.ngram AND x.set_id <> y.set_id AND {reach} AND {condition}")
    )
    return joined.select(
        F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")
    ).distinct()


def _verified(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs that are linked: overlaps counted part by part, then summed."""
    side = lambda name: parts.select(
        F.col("set_id").alias(name), "part", F.col("n").alias(f"n_{name}"), F.col("ngrams").alias(f"ngrams_{name}")
    )
    counted = pairs.join(side("a"), "a").join(side("b"), ["b", "part"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("ngrams_a", "ngrams_b")).alias("shared")
    )
    summed = counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return summed.where(_NEAR.format(shared="shared", a="n_a", b="n_b")).select("a", "b")


def _shared_ngrams(texts: DataFrame) -> DataFrame:
    """A row for each n-gram of each set that other sets have too: set_id and the n-gram's number.

    An n-gram's number has its frequency above its fragment and its place there, so
    numbers sort by frequency. The fragments follow the session's shuffle partitions.
    """
    fragments = min(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << 16)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names, size, seen = [], [], 0, set()
        for batch in batches:
            for own in _sets(batch.column(0)):
                if len(own) and (name := _set_id(own)) not in seen:
                    seen.add(name)
                    held.append(own)
                    names.append(name)
                    size += len(own)
                if size >= _FLUSH:
                    yield _cut(held, names, fragments)
                    held, names, size = [], [], 0
        if held:
            yield _cut(held, names, fragments)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[], [], [], []]
        fragment = 0
        for batch in batches:
            for i in range(batch.num_rows):
                fragment = batch.column(0)[i].as_py()
                for held, column, kind in zip(columns, batch.columns[1:], ("<i8", "<u4", "<u4", "<u2")):
                    held.append(np.frombuffer(column[i].as_buffer(), dtype=kind))
        if columns[0]:
            yield from _numbered(fragment, *map(np.concatenate, columns))

    pieces = texts.mapInArrow(cut, "fragment int, sets binary, lengths binary, low binary, high binary")
    return pieces.repartitionById(fragments, "fragment").mapInArrow(
        number, "set_id bigint, ngram bigint"
    )


def _cut(sets: list[np.ndarray], names: list[int], fragments: int) -> pa.RecordBatch:
    """The sets' n-grams by fragment. The upper 16 bits choose the fragment, the other 48 are kept."""
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    fragment = ((hashes >> np.uint64(48)) * np.uint64(fragments) >> np.uint64(16)).astype(np.uint16)
    order = np.argsort(fragment, kind="stable")
    hashes, owner, ids = hashes[order], owner[order], np.array(names, dtype="<i8")
    edges = np.searchsorted(fragment[order], np.arange(fragments + 1))
    rows = []
    for f in np.flatnonzero(np.diff(edges)).tolist():
        own, h = owner[edges[f] : edges[f + 1]], hashes[edges[f] : edges[f + 1]]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        lengths = np.diff(np.append(starts, len(own))).astype("<u4")
        high = (h >> np.uint64(32)).astype("<u2")
        rows.append((f, *(x.tobytes() for x in (ids[own[starts]], lengths, (h & _LOW32).astype("<u4"), high))))
    kinds = [pa.int32(), *[pa.binary()] * 4]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["fragment", "sets", "lengths", "low", "high"])


def _numbered(
    fragment: int, sets: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[pa.RecordBatch]:
    names, first = np.unique(sets, return_index=True)
    wanted = np.zeros(len(sets), dtype=bool)
    wanted[first] = True  # copies from other tasks go
    wanted = np.repeat(wanted, lengths)
    owner = np.repeat(np.searchsorted(names, sets), lengths)[wanted]
    ngrams = (high[wanted].astype(np.uint64) << np.uint64(32)) | low[wanted]
    order = np.argsort(ngrams)
    ngrams, owner = ngrams[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], ngrams[1:] != ngrams[:-1]]))
    counts = np.diff(np.append(starts, len(ngrams)))
    numbers = (np.minimum(counts, 0x7FFF) << 48) | (fragment << 32) | np.arange(len(counts))
    shared = np.repeat(counts > 1, counts)
    owner, numbers = owner[shared], np.repeat(numbers, counts)[shared]
    for at in range(0, len(owner), 100_000):
        rows = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(names[owner[rows]]), pa.array(numbers[rows])], names=["set_id", "ngram"])
