"""Running totals and positions that stay parallel when one group is huge.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends
every row of a key to one task. The catalog and the export both have such
hot keys (a catch-all shift can hold a large share of all sign-ups), so
ranks are computed in two levels instead:

1. Range-partition the rows on (key, order). Range bounds are sampled, so a
   hot key is cut into contiguous slices that land in different partitions.
2. Inside each (key, partition) slice, a window gives the local running
   total. A slice is at most one partition's worth of rows.
3. A small table of slice totals, one row per (key, partition), gives each
   slice the sum of the slices before it in the key.

The order must be total (end it with a unique column) so the result does not
depend on how rows arrive; recomputation after a lost executor then yields
the same values.

The sliced rows are read twice, once for the slice totals and once for the
rows themselves, and both reads must see the same slices. Range bounds are
sampled, so two separately planned exchanges over a shuffled input could
cut differently; the sliced rows are therefore written to the session's
checkpoint folder, which pins one cut and also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster_engine.session import materialize

_PART = "_slice"
_WEIGHT = "_weight"
_LOCAL = "_local_total"
_SLICE_TOTAL = "_slice_total"
_OFFSET = "_slice_offset"
_MID = "_mid"

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str,
    weight: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add `out`, the inclusive running sum of `weight` within each key, in `order`.

    With no weight every row counts 1, which gives ``row_number``. Keys may be
    null; null keys form their own group.
    """
    return running_totals(df, keys, order, {out: F.lit(1) if weight is None else weight}, partitions)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weights: Mapping[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add one inclusive running sum per entry of `weights` (new column: weight), all from one ordered pass."""
    key_cols = [F.col(k) for k in keys]
    numbered = list(enumerate(weights))
    sliced = materialize(
        df.repartitionByRange(_partitions(df, partitions), *[c.asc_nulls_first() for c in key_cols], *order).select(
            "*",
            F.spark_partition_id().alias(_PART),
            *[weights[name].cast("long").alias(f"{_WEIGHT}{i}") for i, name in numbered],
        ),
        "slices",
    )
    local_w = (
        Window.partitionBy(*key_cols, F.col(_PART))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = sliced.select("*", *[F.sum(f"{_WEIGHT}{i}").over(local_w).alias(f"{_LOCAL}{i}") for i, _ in numbered])
    totals = local.groupBy(*key_cols, F.col(_PART)).agg(
        *[F.sum(f"{_WEIGHT}{i}").alias(f"{_SLICE_TOTAL}{i}") for i, _ in numbered]
    )
    prior_w = (
        Window.partitionBy(*key_cols)
        .orderBy(_PART)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.col(_PART).alias("_o_part"),
        *[F.coalesce(F.sum(f"{_SLICE_TOTAL}{i}").over(prior_w), F.lit(0)).alias(f"{_OFFSET}{i}") for i, _ in numbered],
    )
    cond = [local[_PART] == offsets["_o_part"]] + [
        local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys
    ]
    sums = [(F.col(f"{_LOCAL}{i}") + F.col(f"{_OFFSET}{i}")).cast("long").alias(name) for i, name in numbered]
    return local.join(offsets, cond, "inner").select(*df.columns, *sums)


def global_position(
    df: DataFrame, order: Sequence[Column], out: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add `out`, the 1-based place of each row in a total `order`, without one-task sorts.

    Rows are range-partitioned on the order and sorted within partitions; a
    row's place is its index in its partition plus the row count of all
    earlier partitions. The per-partition counts are one row per partition,
    so they are broadcast.
    """
    n = _partitions(df, partitions)
    ordered = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_MID), _ROW_BITS)),
        "ordered",
    )
    counts = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SLICE_TOTAL))
    prior_w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PART).alias("_o_part"),
        F.coalesce(F.sum(_SLICE_TOTAL).over(prior_w), F.lit(0)).alias(_OFFSET),
    )
    joined = ordered.join(F.broadcast(offsets), ordered[_PART] == offsets["_o_part"], "inner")
    index_in_part = F.col(_MID) - F.shiftleft(F.col(_PART), _ROW_BITS)
    return joined.withColumn(out, (F.col(_OFFSET) + index_in_part + 1).cast("long")).drop(
        _MID, _PART, _OFFSET, "_o_part"
    )
