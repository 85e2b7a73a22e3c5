"""What volunteers and organisers do with the roster: attendance, personal schedules, double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster_engine.functions.clocks import clock_text
from roster_engine.functions.identity import person_text, with_person_id

DAY_MINUTES = 24 * 60


def checkin_attendance(site_rows: DataFrame, export: DataFrame) -> DataFrame:
    """Per date and venue: assigned sign-ups, how many checked in, and the share that did not show up.

    Only row numbers and a flag of the export are joined, so no wide text moves.
    """
    seen = export.select("row_no", F.col("checkin_time_gmt").isNotNull().alias("seen"))
    filled = site_rows.where(F.col("row_no").isNotNull()).join(seen, "row_no")
    counts = filled.groupBy("date", "job_location").agg(
        F.count(F.lit(1)).alias("assigned"), F.count_if("seen").alias("checked_in")
    )
    no_shows = F.col("assigned") - F.col("checked_in")
    return counts.select("*", no_shows.alias("no_shows"), (no_shows / F.col("assigned")).alias("no_show_rate"))


def volunteer_schedules(roster: DataFrame) -> DataFrame:
    """Per person with a slot: their shifts in roster order, for a personal reminder.

    A person's entries are gathered into one row, as the reminder needs them. People are told apart by
    the texts behind their id, which are shuffled anyway and compress better than a hash.
    """
    entry = F.struct("position", "date", "start_time", "end_time", "task", "job_location")
    people = roster.where(F.col("row_no").isNotNull()).groupBy("email", "who", "first_name", "last_name")
    gathered = people.agg(F.count(F.lit(1)).alias("shifts"), F.sort_array(F.collect_list(entry)).alias("entries"))
    plain = F.transform("entries", lambda e: e.dropFields("position"))
    return with_person_id(gathered).select("id", "email", "first_name", "last_name", "shifts", plain.alias("schedule"))


def overlapping_shifts(roster_rows: DataFrame) -> DataFrame:
    """Filled slots that overlap another slot of the same person and day, numbered by clash.

    In order of start, a slot joins the clash before it if it starts before
    the latest end so far. A window holds one person's slots of one day, with
    the text behind the id, which compresses better, and clocks as minutes.
    """
    slots = roster_rows.where(F.col("row_no").isNotNull()).withColumnsRenamed({"start_min": "_start", "end_min": "_end"})
    slots = slots.where("_start <> _end").select(
        person_text(*[F.col(c) for c in ("email", "who", "first_name", "last_name")]).alias("_person"), "date", "catalog_row", "copy_no", "row_no", "email", "first_name", "last_name", "task", "job_location",
        "_start", F.when(F.col("_end") < F.col("_start"), F.col("_end") + DAY_MINUTES).otherwise(F.col("_end")).alias("_end"),
    )
    day = Window.partitionBy("_person", "date")
    in_order = day.orderBy("_start", "catalog_row", "copy_no")
    latest = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("_start") >= latest, F.lit(True)).cast("int")
    grouped = slots.withColumn("_apart", apart).withColumn("_clash", F.sum("_apart").over(in_order))
    sized = grouped.withColumn("clash_slots", F.count(F.lit(1)).over(Window.partitionBy("_person", "date", "_clash")))
    clashes = sized.where("clash_slots > 1").withColumn("clash_no", F.dense_rank().over(day.orderBy("_clash")).cast("bigint"))
    return clashes.select(
        F.sha2("_person", 256).alias("id"), "date", "clash_no", "clash_slots", "catalog_row", "copy_no", "row_no",
        "email", "first_name", "last_name", "task", "job_location",
        clock_text(F.col("_start")).alias("start_time"), clock_text(F.col("_end") % DAY_MINUTES).alias("end_time"),
    )
