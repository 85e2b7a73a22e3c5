"""Capacity-limited one-to-one assignment of sign-ups to shift slots.

A shift key is (date text, case-folded venue, start minutes, case-folded
task); the end time is not part of it. Keys never compete, and inside a key
the n-th slot takes the n-th sign-up, with

* slots ordered by job_location, task, catalog_row, copy_no, and
* sign-ups ordered by task, first_name, row_no

(exact text, code point order), unless another priority is asked for. All
sign-ups are numbered once, ordered by key and priority, so a key's sign-ups
have consecutive places. A slot finds its own by adding its rank in the key
to the key's first place. That makes the assignment an equi-join on one
number: it never fans out, and a hot key spreads evenly over its partitions.
Slots beyond a key's last sign-up are open and skip the join.

Slots are not ranked one by one: each catalog row gets the running sum of
positive spots before it in its key, and its copies are numbered from there
when the row is exploded, which is a per-row step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster_engine.functions.clocks import format_clock, parse_clock, shift_hours
from roster_engine.functions.identity import packed_id, unpacked_id, with_person_id
from roster_engine.functions.text import fold_case
from roster_engine.operators.clean import with_venue
from roster_engine.operators.ranking import global_position, running_total, running_totals

KEY_COLUMNS: tuple[str, ...] = ("key_date", "key_location", "key_start_min", "key_task")

# Columns that a slot contributes to the matched table, prefixed to keep them
# apart from the sign-up's columns of the same name.
SLOT_COLUMNS: tuple[str, ...] = (
    "catalog_row",
    "copy_no",
    "task",
    "job_location",
    "date",
    "start_time",
    "end_time",
    "start_min",
    "end_min",
    "duration",
)


def with_signup_key(signups: DataFrame) -> DataFrame:
    """Add the shift key of a cleaned sign-up (venue derived from its task)."""
    return signups.select(
        "*",
        F.col("date").alias("key_date"),
        fold_case(F.col("job_location")).alias("key_location"),
        F.col("start_min").alias("key_start_min"),
        fold_case(F.col("task")).alias("key_task"),
    )


def with_catalog_key(catalog: DataFrame) -> DataFrame:
    """Add the shift key of a valid catalog row (venue as written in the catalog)."""
    return catalog.select(
        "*",
        F.col("date").alias("key_date"),
        fold_case(F.col("job_location")).alias("key_location"),
        F.col("start_min").alias("key_start_min"),
        fold_case(F.col("task")).alias("key_task"),
    )


def catalog_slots(catalog: DataFrame) -> DataFrame:
    """One row per unit of capacity: copy_no 1..spots of each catalog row.

    Rows with zero or negative spots give no slots (`sequence(1, 0)` would
    give two, so they are filtered first).
    """
    return catalog.where(F.col("spots") > 0).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("spots"))).alias("copy_no")
    )


def with_slot_end(keyed_catalog: DataFrame) -> DataFrame:
    """Add `_slot_end`, the rank of each catalog row's last slot among the slots of its key."""
    return running_total(
        keyed_catalog,
        KEY_COLUMNS,
        [F.col("job_location").asc(), F.col("task").asc(), F.col("catalog_row").asc()],
        "_slot_end",
        weight=F.greatest(F.col("spots"), F.lit(0)),
    )


# Sign-up columns that order a key's sign-ups; row_no makes the order total.
ALPHABETICAL: tuple[str, ...] = ("task", "first_name", "row_no")
FIRST_COME: tuple[str, ...] = ("signup_date", "signup_time", "row_no")

# What the coverage reports need of a sign-up, besides its shift key and venue.
SITE_COLUMNS: tuple[str, ...] = ("id",)


def match_pairs(
    keyed_catalog: DataFrame, keyed_signups: DataFrame, priority: Sequence[str] = ALPHABETICAL, also: Sequence[str] = ()
) -> DataFrame:
    """All slots and all sign-ups, matched: in each key, the n-th slot takes the n-th sign-up.

    `priority` names the sign-up columns that decide who comes first, ascending; the last one must be
    unique. A row with both sides is a filled slot, a row with only the slot is an open slot and a row
    with only the sign-up is an unmatched sign-up. Slot columns carry the prefix ``slot_``. Of a
    sign-up there is only its row_no, venue and what `also` names, so that no wide text is ranked or shuffled.
    """
    kept = ["row_no", "job_location", *also]
    narrow = keyed_signups.select(*dict.fromkeys([*KEY_COLUMNS, *kept, *priority]))
    if "id" in narrow.columns:
        narrow = narrow.withColumn("id", packed_id(F.col("id")))
    order = [F.col(c).asc_nulls_first() for c in [*KEY_COLUMNS, *priority]]
    placed = global_position(narrow, order, "_place").select(*KEY_COLUMNS, *kept, "_place")
    starts = placed.groupBy(*KEY_COLUMNS).agg(F.min("_place").alias("_start"), F.count("*").alias("_signups"))

    # Catalog rows are ranked before they meet the sign-ups, while they are few.
    slots = catalog_slots(with_slot_end(keyed_catalog).join(starts, list(KEY_COLUMNS), "left"))
    slots = slots.withColumn("rank", F.col("_slot_end") - F.col("spots") + F.col("copy_no"))
    # Only slots that somebody takes meet the sign-ups; the others are known from the counts.
    taken = F.coalesce(F.col("rank") <= F.col("_signups"), F.lit(False))
    columns = [F.col(c).alias(f"slot_{c}") for c in SLOT_COLUMNS]
    filled = slots.where(taken).select((F.col("_start") + F.col("rank") - 1).alias("_place"), *columns)
    still_open = slots.where(~taken).select(*KEY_COLUMNS, *columns)
    pairs = placed.join(filled, "_place", "left").unionByName(still_open, allowMissingColumns=True)
    kept = [unpacked_id(F.col(c)).alias(c) if c == "id" else c for c in kept]
    return pairs.select(*KEY_COLUMNS, *[f"slot_{c}" for c in SLOT_COLUMNS], *kept)


def match_slots(pairs: DataFrame, keyed_signups: DataFrame) -> DataFrame:
    """The slots of `match_pairs`: taken ones with all columns of their sign-up, open ones with those of their catalog row.

    Open slots have no row_no and skip the join, so they never pile up on
    the null key. Taken slots bring only their numbers to it, no text of the catalog.
    """
    slots = pairs.where(F.col("slot_catalog_row").isNotNull()).select(*[f"slot_{c}" for c in SLOT_COLUMNS], "row_no")
    numbers = slots.where(F.col("row_no").isNotNull()).select("slot_catalog_row", "slot_copy_no", "row_no")
    taken = with_person_id(numbers.join(keyed_signups.drop(*KEY_COLUMNS, "id"), "row_no"))
    return taken.unionByName(slots.where(F.col("row_no").isNull()), allowMissingColumns=True)


def slot_assignments(pairs: DataFrame) -> DataFrame:
    """One row per slot: catalog_row, copy_no and the row_no of its sign-up or null."""
    return pairs.where(F.col("slot_catalog_row").isNotNull()).select(
        F.col("slot_catalog_row").alias("catalog_row"),
        F.col("slot_copy_no").cast("int").alias("copy_no"),
        F.col("row_no"),
    )


def unmatched_signups(pairs: DataFrame, keyed_signups: DataFrame) -> DataFrame:
    """Keyed sign-ups that got no slot, whether the shift is full or missing."""
    left_over = pairs.where(F.col("slot_catalog_row").isNull()).select("row_no")
    return keyed_signups.join(left_over, "row_no")


def key_capacity(keyed_catalog: DataFrame) -> DataFrame:
    """Per key: the summed positive spots of its catalog rows (map-side combined)."""
    return keyed_catalog.groupBy(*KEY_COLUMNS).agg(
        F.sum(F.greatest(F.col("spots"), F.lit(0))).cast("bigint").alias("capacity")
    )


def key_demand(keyed_signups: DataFrame) -> DataFrame:
    """Per key: the number of cleaned sign-ups (map-side combined)."""
    return keyed_signups.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("demand"))


def shift_demand_capacity(keyed_catalog: DataFrame, keyed_signups: DataFrame) -> DataFrame:
    """Per key on either side: capacity, demand, filled, overflow and open.

    Both sides are aggregated to one row per key before the join, so the hot
    key is a single row by the time it is shuffled.
    """
    joined = key_capacity(keyed_catalog).join(key_demand(keyed_signups), list(KEY_COLUMNS), "full_outer")
    capacity = F.coalesce(F.col("capacity"), F.lit(0)).cast("bigint")
    demand = F.coalesce(F.col("demand"), F.lit(0)).cast("bigint")
    filled = F.least(capacity, demand)
    return joined.select(
        *KEY_COLUMNS,
        capacity.alias("capacity"),
        demand.alias("demand"),
        filled.alias("filled"),
        (demand - filled).alias("overflow"),
        (capacity - filled).alias("open"),
    )


def unmatched_by_reason(pairs: DataFrame, keyed_catalog: DataFrame) -> DataFrame:
    """Unmatched sign-ups per (date, venue, reason): 'no_shift' or 'shift_full'.

    They are first counted per key, then joined with the per-key capacity, so
    the join sees one row per key on each side.
    """
    unmatched = pairs.where(F.col("slot_catalog_row").isNull())
    per_key = unmatched.groupBy(*KEY_COLUMNS, "job_location").agg(F.count(F.lit(1)).alias("n"))
    with_cap = per_key.join(key_capacity(keyed_catalog), list(KEY_COLUMNS), "left")
    reason = F.when(F.coalesce(F.col("capacity"), F.lit(0)) > 0, F.lit("shift_full")).otherwise(
        F.lit("no_shift")
    )
    return (
        with_cap.groupBy(F.col("key_date").alias("date"), "job_location", reason.alias("reason"))
        .agg(F.sum("n").cast("bigint").alias("signups"))
    )


def roster_changes(
    keyed_catalog: DataFrame, keyed_signups: DataFrame, since: str, priority: Sequence[str] = ALPHABETICAL
) -> DataFrame:
    """Who gained or lost a slot through the sign-ups made on `since` or later: row_no and `change`.

    The roster before `since` and the roster now differ only in a sign-up's place in its key, once among
    the earlier sign-ups and once among all. Both places come from one ordered pass, and neither
    roster is built. Moving to another slot of the same shift is no change.
    """
    earlier = F.col("signup_date") < since
    narrow = keyed_signups.select(*dict.fromkeys([*KEY_COLUMNS, "row_no", "signup_date", *priority]))
    places = running_totals(
        narrow, KEY_COLUMNS, [F.col(c).asc() for c in priority], {"now": F.lit(1), "before": earlier.cast("int")}
    )
    spots = places.join(key_capacity(keyed_catalog), list(KEY_COLUMNS))
    has, had = F.col("now") <= F.col("capacity"), earlier & (F.col("before") <= F.col("capacity"))
    return spots.where(has != had).select("row_no", F.when(has, "gained").otherwise("lost").alias("change"))


def overbooked_shifts_top(demand_capacity: DataFrame, k: int = 100) -> DataFrame:
    """The k keys with the largest overflow; ties by key ascending.

    A top-k report: each partition keeps its best k before the merge, so only
    k rows per partition move.
    """
    order = [
        F.col("overflow").desc(),
        F.col("key_date").asc_nulls_last(),
        F.col("key_location").asc_nulls_last(),
        F.col("key_start_min").asc_nulls_last(),
        F.col("key_task").asc_nulls_last(),
    ]
    top = demand_capacity.where(F.col("overflow") > 0).orderBy(*order).limit(k)
    # At most k rows remain, so a single-partition window is bounded.
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return top.select(
        rank.alias("rank"),
        *KEY_COLUMNS,
        "capacity",
        "demand",
        "overflow",
    )


def catalog_duplicate_keys(keyed_catalog: DataFrame) -> DataFrame:
    """Keys held by two or more valid catalog rows, whose slots are pooled."""
    return (
        keyed_catalog.groupBy(*KEY_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.sum(F.greatest(F.col("spots"), F.lit(0))).cast("bigint").alias("slots"),
            F.count_distinct(F.col("end_min")).alias("distinct_end_times"),
        )
        .where(F.col("catalog_rows") >= 2)
    )


def site_catalog_mismatches(export: DataFrame, rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Shift keys that only the sign-up site or only the catalog has, with their rows.

    Site rows include jobs nobody has taken. Both sides are counted per key in
    one aggregate, where a null date equals only a null date.
    """
    site = with_venue(export, rules).where(F.col("_venue").isNotNull())
    side = lambda df, venue, on_site, marked: with_catalog_key(
        df.select("date", "task", venue.alias("job_location"), parse_clock(F.col("start_time")).alias("start_min"), marked.alias("marked"))
    ).select(*KEY_COLUMNS, F.lit(on_site).alias("on_site"), "marked").where(F.col("key_start_min").isNotNull())
    marked = F.col("website_updated").eqNullSafe("x")
    rows = side(site, F.col("_venue"), 1, F.lit(None).cast("boolean")).unionByName(
        side(catalog, F.col("job_location"), 0, marked)
    )
    keys = rows.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.min("on_site").alias("least"),
        F.max("on_site").alias("most"),
        F.bool_or("marked").alias("marked_updated"),
    )
    problem = F.when(F.col("most") == 1, "not_in_catalog").otherwise("not_on_site").alias("problem")
    return keys.where("least = most").select(*KEY_COLUMNS, problem, "source_rows", "marked_updated")


def catalog_from_site(export: DataFrame, rules: DataFrame) -> DataFrame:
    """A shift catalog made from the sign-up site's export: one row per shift key, one spot per row.

    The export also lists jobs nobody has taken, so all rows count, filled or not. A shift's texts and
    clocks are those of its first row. Rows without a date, venue or readable clocks are no shifts.
    """
    start, end = parse_clock(F.col("start_time")), parse_clock(F.col("end_time"))
    site = with_venue(export, rules).where(F.col("_venue").isNotNull() & F.col("date").isNotNull()).select(
        F.col("row_no").alias("catalog_row"), "task", F.col("_venue").alias("job_location"), "date",
        format_clock(F.col("start_time")).alias("start_time"), format_clock(F.col("end_time")).alias("end_time"),
        start.alias("start_min"), F.abs(end - start).alias("minutes"),
    )
    first = F.min(F.struct("catalog_row", "task", "job_location", "date", "start_time", "end_time", "minutes")).alias("first")
    shifts = with_catalog_key(site.where("minutes IS NOT NULL")).groupBy(*KEY_COLUMNS).agg(first, F.count(F.lit(1)).alias("spots"))
    return shifts.select("first.*", "spots").select(
        "catalog_row", "task", "job_location", "date", "start_time", "end_time", F.col("spots").cast("int").alias("spots"),
        F.format_string("%d:%02d:00", F.expr("minutes div 60"), F.col("minutes") % 60).alias("duration"),
        F.lit("x").alias("website_updated"),
    )


# Stored catalog duration 'H:MM:SS'.
STORED_DURATION_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"


def _duration_part(text, idx: int):
    return F.regexp_extract(text, STORED_DURATION_PATTERN, idx).try_cast("double")


def catalog_duration_mismatches(annotated_catalog: DataFrame) -> DataFrame:
    """Valid catalog rows whose stored duration is unreadable or off by a second or more.

    Works on the annotated catalog, which still holds the stored text next to
    the parsed clocks, so no join is needed.
    """
    valid = annotated_catalog.where(~F.col("_fatal"))
    text = F.col("duration")
    readable = F.coalesce(text.rlike(STORED_DURATION_PATTERN), F.lit(False))
    seconds = _duration_part(text, 1) * 3600 + _duration_part(text, 2) * 60 + _duration_part(text, 3)
    stored_hours = F.when(readable, seconds / 3600.0)
    computed = shift_hours(F.col("_start_min"), F.col("_end_min"))
    off = F.abs(stored_hours * 3600.0 - computed * 3600.0) >= 1.0
    return valid.where(~readable | off).select(
        "catalog_row",
        text.alias("stored_duration"),
        stored_hours.alias("stored_hours"),
        computed.alias("duration"),
    )
