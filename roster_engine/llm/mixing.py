"""Mixing sources to target weights, by capped water-filling.

Each source should give words in proportion to its weight, but no document may be
repeated more than `max_epochs` times. A source that would need more is clamped at
that limit, and what it cannot give is shared by the others, again by weight, until no
source is above its limit.

A source then gives every document a whole number of times, and some documents once
more. Those are the documents with the smallest seeded hashes, up to the words still
missing, and one last document whose size fits the gap best.

All steps are DataFrame operations. Only tables with a row per source, or per source
and hash range, are gathered by source, so one source may hold most of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 17

#: Hashes have 63 bits; their upper 12 make the ranges that are summed up first.
_RANGE_SHIFT = 51


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Add `weight` to a table with one row per source: the weights in turn, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add `target` to a table of (source, source_size, weight), one row per source.

    The targets share the total of all sizes. With the sources ordered by the level
    at which each reaches its limit, those that are clamped come first, so running
    sums give the level of all others. Weights must be above 0.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_first())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    limit = (F.col("source_size") * F.lit(max_epochs)).cast("double")
    none = F.lit(0.0)
    return (
        sources.withColumn("limit", limit)
        .withColumn("words_left", F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(earlier), none))
        .withColumn("weight_left", F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), none))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
        .withColumn("clamped", F.col("level") * F.col("weight") >= F.col("limit"))
        .withColumn("free", F.when(~F.col("clamped"), F.struct(F.row_number().over(order), "level")))
        .withColumn("free", F.min("free").over(everywhere)["level"])
        .withColumn("target", F.when(F.col("clamped"), F.col("limit")).otherwise(F.col("free") * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size, its target and which documents to take how often.

    `sized` has source, size and place (see `seeded_place`). A document is taken
    `whole` times, and once more if its place is at most `cut` or equals `last`.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(cycled_weights(totals, weights), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn(
        "missing", F.col("target") - F.col("whole") * F.col("source_size")
    )
    targets = materialize(targets, "mix-targets")

    # The hash range in which a source's missing words run out, and then the place inside it.
    in_range = F.shiftright("place", _RANGE_SHIFT)
    so_far = Window.partitionBy("source").orderBy("hash_range")
    ranges = (
        sized.groupBy("source", in_range.alias("hash_range"))
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    )
    edge = _by_source(ranges, targets.select("source", "missing")).where(
        "before <= missing AND missing < before + words"
    )
    edge = materialize(edge.select("source", "hash_range", "before", "missing"), "mix-edges")
    at_edge = sized.withColumn("hash_range", in_range).alias("d").join(
        edge.alias("e"), F.expr("d.source <=> e.source AND d.hash_range = e.hash_range")
    )
    up_to_here = Window.partitionBy("d.source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (
        at_edge.select("d.source", "place", "before", "missing", F.sum("size").over(up_to_here).alias("words"))
        .where("before + words <= missing")
        .groupBy("source")
        .agg(F.max("place").alias("inside_cut"), F.max("words").alias("inside_words"))
    )
    cuts = materialize(
        _by_source(edge, inside, "left").select(
            "source",
            F.coalesce("inside_cut", F.shiftleft("hash_range", _RANGE_SHIFT) - 1).alias("cut"),
            (F.col("missing") - F.col("before") - F.coalesce("inside_words", F.lit(0))).alias("gap"),
        ),
        "mix-cuts",
    )

    # One more document, if taking it comes nearer to the target than leaving the gap.
    off = F.abs(F.col("size") - F.col("gap"))
    last = (
        _by_source(sized, cuts)
        .where((F.col("place") > F.col("cut")) & (off < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(off, "place"))["place"].alias("last"))
    )
    plan = _by_source(_by_source(targets, cuts, "left"), last, "left")
    return materialize(plan.select("source", "source_size", "target", "whole", "cut", "last"), "mix-plan")


def seeded_place(id_column: str, seed: int = SEED) -> Column:
    """Where a document stands in its source's random order, from its id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 1)


def copies_taken() -> Column:
    """How often the plan takes a document, from the columns of `mixing_plan` and its place."""
    once_more = (F.col("place") <= F.col("cut")) | (F.col("place") == F.col("last"))
    return (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("long")).cast("long")


def mix_report(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes of it.

    A null or empty text has size 0. A null source is a source. Rows with equal ids
    are taken alike. A source without words has target 0. An empty table gives an
    empty result. Columns other than doc_id, text and source are not read.
    """
    sized = materialize(_sized(docs, seed).select("doc_id", "source", "size", "place"), "mix-sizes")
    joined = _by_source(sized, mixing_plan(sized))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, with the columns of `docs`, whatever these are named.

    Nulls, repeated ids and empty tables are treated as in `mix_report`; documents without words are not taken
    unless their source is taken whole.
    """
    sized = materialize(_sized(docs, seed).select("source", "size", "place"), "mix-sizes")
    placed = docs.select(F.struct("*").alias("document"), "source", seeded_place("doc_id", seed).alias("place"))
    joined = _by_source(placed, mixing_plan(sized).select("source", "whole", "cut", "last"))
    copies = F.explode(F.array_repeat(F.lit(0), copies_taken().cast("int")))
    return joined.select("document", copies.alias("copy")).select("document.*")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), seeded_place("doc_id", seed).alias("place"))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
