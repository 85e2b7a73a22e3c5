"""People who were left without a slot: a second round for them, and who is to go first next time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster_engine.functions.identity import packed_id, unpacked_id
from roster_engine.functions.text import title_case
from roster_engine.operators.assign import FIRST_COME
from roster_engine.operators.ranking import running_total
from roster_engine.session import materialize

# What a person asked for: a slot with another task may do, at the same place and time.
WISH_COLUMNS: tuple[str, ...] = ("date", "start_min", "venue")


def waiting_signups(pairs: DataFrame, keyed_signups: DataFrame) -> DataFrame:
    """Of everyone without any slot on a date, the first sign-up of that date.

    People are told apart by their id. Sign-ups without a date ask for no day and are left out.
    """
    asked = pairs.where(F.col("row_no").isNotNull() & F.col("key_date").isNotNull()).select(
        "row_no", F.col("key_date").alias("date"), F.col("key_start_min").alias("start_min"), "job_location",
        F.col("slot_catalog_row").isNotNull().alias("served"),
    )
    people = keyed_signups.select(packed_id(F.col("id")).alias("person"), *FIRST_COME)
    wish = F.when(~F.col("served"), F.struct(*FIRST_COME, "start_min", "job_location"))
    days = asked.join(people, "row_no").groupBy("person", "date").agg(F.bool_or("served").alias("served"), F.min(wish).alias("first"))
    return days.where(~F.col("served")).select(unpacked_id(F.col("person")).alias("id"), "date", "first.*")


def waitlist_placements(pairs: DataFrame, keyed_signups: DataFrame) -> DataFrame:
    """Offers of open slots: at each date, start and venue the n-th waiting person gets the n-th open slot.

    People are served in sign-up order, and slots go by catalog_row and copy_no. Everyone waits at most
    once a date and has no slot there, so an offer never gives anybody a second one.
    """
    sides = pairs.select("row_no", "key_date", "key_start_min", "job_location", *[c for c in pairs.columns if c.startswith("slot_")])
    pairs = materialize(sides, "pairs")  # read for the people and for the open slots
    waiting = waiting_signups(pairs, keyed_signups).withColumn("venue", title_case(F.col("job_location")))
    waiting = running_total(
        waiting.select(*WISH_COLUMNS, *FIRST_COME, "id"), WISH_COLUMNS, [F.col(c).asc() for c in FIRST_COME], "turn"
    )
    open_slots = pairs.where(F.col("row_no").isNull()).select(
        F.col("slot_date").alias("date"), F.col("slot_start_min").alias("start_min"),
        title_case(F.col("slot_job_location")).alias("venue"), F.col("slot_catalog_row").alias("catalog_row"),
        F.col("slot_copy_no").cast("int").alias("copy_no"), F.col("slot_task").alias("task"),
        F.col("slot_start_time").alias("start_time"), F.col("slot_end_time").alias("end_time"),
    )
    slots = running_total(open_slots, WISH_COLUMNS, [F.col("catalog_row").asc(), F.col("copy_no").asc()], "turn")
    offers = slots.join(waiting.select(*WISH_COLUMNS, "turn", "row_no", "id"), [*WISH_COLUMNS, "turn"])
    people = keyed_signups.select("row_no", "email", "first_name", "last_name")
    return people.join(offers, "row_no").select(
        "row_no", "id", "email", "first_name", "last_name", "catalog_row", "copy_no", "task", F.col("venue").alias("job_location"), "date", "start_time", "end_time"
    )


def waitlist_fairness(pairs: DataFrame, keyed_signups: DataFrame) -> DataFrame:
    """People without any slot on two or more dates they signed up for, those with most such dates first.

    `priority` 1 is served first; equal numbers of dates share a place. Sign-ups without a date ask for
    no day and are left out.
    """
    asked = pairs.where(F.col("row_no").isNotNull() & F.col("key_date").isNotNull())
    days = asked.groupBy(packed_id(F.col("id")).alias("person"), "key_date").agg(
        F.bool_or(F.col("slot_catalog_row").isNotNull()).alias("served"), F.min("row_no").alias("row_no")
    )
    missed = days.where(~F.col("served")).groupBy("person").agg(
        F.count(F.lit(1)).alias("dates_missed"), F.sort_array(F.collect_list("key_date")).alias("missed_dates"), F.min("row_no").alias("row_no")
    ).where("dates_missed > 1")
    missed = materialize(missed, "missed")  # read for the places and for the people
    # One row for each number of missed dates, at most as many as the season has dates.
    sizes = missed.groupBy("dates_missed").agg(F.count(F.lit(1)).alias("people"))
    more = Window.orderBy(F.col("dates_missed").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("dates_missed", (F.coalesce(F.sum("people").over(more), F.lit(0)) + 1).alias("priority"))
    names = keyed_signups.select("row_no", "email", "first_name", "last_name")
    return missed.join(places, "dates_missed").join(names, "row_no").select(
        unpacked_id(F.col("person")).alias("id"), "email", "first_name", "last_name", "dates_missed", "missed_dates", "priority"
    )
