"""The check-in roster: every slot with the sign-up assigned to it, or empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.functions.clocks import clock_text, shift_hours
from roster_engine.functions.identity import with_person_id
from roster_engine.functions.text import title_case
from roster_engine.operators.clean import SIGNUP_COLUMNS
from roster_engine.operators.ranking import global_position

ROSTER_COLUMNS: tuple[str, ...] = (
    "position",
    "catalog_row",
    "copy_no",
    *SIGNUP_COLUMNS,
    "duration",
)

# Sign-up columns that decide its slot's place in the roster, besides its shift key.
ORDER_COLUMNS: tuple[str, ...] = ("task", "first_name")

# Columns that an open slot takes from its catalog row instead of a sign-up.
_FROM_SLOT_WHEN_OPEN = ("task", "date", "start_time", "end_time", "start_min", "end_min")


def roster_rows(matched: DataFrame) -> DataFrame:
    """Slot rows of the matched table in roster form, without positions.

    A filled slot shows its sign-up (so task spelling and end time are the
    sign-up's); an open slot shows its catalog row's task, date and clocks
    and nulls elsewhere. The venue is title-cased, which merges case
    variants, and the duration comes from the row's own clocks.
    """
    slots = matched.where(F.col("slot_catalog_row").isNotNull())
    filled = F.col("row_no").isNotNull()
    picked = {
        c: F.when(filled, F.col(c)).otherwise(F.col(f"slot_{c}")) for c in _FROM_SLOT_WHEN_OPEN
    }
    venue = F.when(filled, F.col("job_location")).otherwise(F.col("slot_job_location"))
    cols = []
    for c in SIGNUP_COLUMNS:
        if c in picked:
            cols.append(picked[c].alias(c))
        elif c == "job_location":
            cols.append(title_case(venue).alias(c))
        else:
            cols.append(F.col(c))
    return slots.select(
        F.col("slot_catalog_row").alias("catalog_row"),
        F.col("slot_copy_no").cast("int").alias("copy_no"),
        *cols,
        shift_hours(picked["start_min"], picked["end_min"]).alias("duration"),
        picked["start_min"].alias("start_min"),
        picked["end_min"].alias("end_min"),
    )


def site_rows(pairs: DataFrame, *also: str) -> DataFrame:
    """Per slot only what counts by date and venue need: date, job_location, event (null if open), id and row_no.

    `also` names more columns of the pairs to keep.
    """
    filled = F.col("row_no").isNotNull()
    venue = F.when(filled, F.col("job_location")).otherwise(F.col("slot_job_location"))
    return pairs.where(F.col("slot_catalog_row").isNotNull()).select(
        F.col("key_date").alias("date"),
        title_case(venue).alias("job_location"),
        F.when(filled, F.lit(1)).alias("event"),
        "id",
        "row_no",
        *also,
    )


def checkin_roster(pairs: DataFrame, keyed_signups: DataFrame) -> DataFrame:
    """Roster rows with their 1-based position in schedule order.

    Order: date, start minutes, venue, task, first name (open slots last),
    catalog_row, copy_no. The slots are numbered with these columns and two
    numbers only; a sign-up's other columns join afterwards. `pairs` must
    carry `ORDER_COLUMNS`.
    """
    filled = F.col("row_no").isNotNull()
    slots = pairs.where(F.col("slot_catalog_row").isNotNull()).select(
        F.col("key_date").alias("date"),
        F.col("key_start_min").alias("start_min"),
        title_case(F.when(filled, F.col("job_location")).otherwise(F.col("slot_job_location"))).alias("job_location"),
        F.when(filled, F.col("task")).otherwise(F.col("slot_task")).alias("task"),
        "first_name",
        F.col("slot_catalog_row").alias("catalog_row"),
        F.col("slot_copy_no").cast("int").alias("copy_no"),
        "row_no",
        F.col("slot_end_min").alias("end_min"),
    )
    order = [F.col(c).asc_nulls_last() for c in ("date", "start_min", "job_location", "task", "first_name")]
    placed = global_position(slots, [*order, F.col("catalog_row").asc(), F.col("copy_no").asc()])

    hours = shift_hours(F.col("start_min"), F.col("end_min")).alias("duration")
    number = placed.where(filled).select("position", "catalog_row", "copy_no", "row_no", F.col("job_location").alias("_venue"))
    taken = with_person_id(keyed_signups.drop("id").join(number, "row_no")).withColumn("job_location", F.col("_venue"))
    still_open = placed.where(~filled).withColumns(
        {"start_time": clock_text(F.col("start_min")), "end_time": clock_text(F.col("end_min"))}
    )
    present = {*still_open.columns}
    blank = [F.col(c) if c in present else F.lit(None).cast(taken.schema[c].dataType).alias(c) for c in ROSTER_COLUMNS[:-1]]
    return taken.select(*ROSTER_COLUMNS[:-1], hours).unionByName(still_open.select(*blank, hours))


def open_slots(roster: DataFrame) -> DataFrame:
    """Slots nobody was assigned to, with their roster schedule fields."""
    return roster.where(F.col("row_no").isNull()).select(
        "catalog_row", "copy_no", "task", "job_location", "date", "start_time", "end_time", "duration"
    )
