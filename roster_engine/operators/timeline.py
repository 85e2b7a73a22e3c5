"""How staffing develops: over the hours of a day, and over the days of recruiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster_engine.functions.clocks import parse_clock
from roster_engine.operators.assign import KEY_COLUMNS, key_capacity
from roster_engine.operators.volunteers import DAY_MINUTES

SITE_KEY: tuple[str, ...] = ("key_date", "key_location")


def staffing_by_time(roster_rows: DataFrame) -> DataFrame:
    """Filled and open slots running in each period of a date and venue, in minutes since midnight.

    Slots start and end at the bounds of periods. Their changes are summed per minute first, so the
    running totals of a day and venue cover at most two days' minutes, however many slots it has.
    """
    # Minutes that the rows already have are not parsed again.
    start, end = [
        F.col(f"{side}_min") if f"{side}_min" in roster_rows.columns else parse_clock(F.col(f"{side}_time")) for side in ("start", "end")
    ]
    slots = roster_rows.select("date", "job_location", F.col("row_no").isNotNull().cast("int").alias("filled"), start.alias("start"), end.alias("end"))
    change = lambda minute, sign: F.struct(minute.alias("from_min"), F.lit(sign).alias("change"))
    late_end = F.when(F.col("end") < F.col("start"), F.col("end") + DAY_MINUTES).otherwise(F.col("end"))
    changes = slots.where("start <> end").select(
        "date", "job_location", "filled", F.explode(F.array(change(F.col("start"), 1), change(late_end, -1))).alias("at")
    )
    bounds = changes.groupBy("date", "job_location", "at.from_min").agg(
        F.sum(F.col("at.change") * F.col("filled")).alias("filled"), F.sum("at.change").alias("slots")
    )
    day = Window.partitionBy("date", "job_location").orderBy("from_min")
    periods = bounds.select(
        "date", "job_location", "from_min", F.lead("from_min").over(day).alias("to_min"),
        F.sum("filled").over(day).alias("filled_slots"), F.sum("slots").over(day).alias("slots"),
    )
    return periods.where("slots > 0").select(
        "date", "job_location", "from_min", "to_min", "filled_slots", (F.col("slots") - F.col("filled_slots")).alias("open_slots")
    )


def coverage_history(keyed_catalog: DataFrame, keyed_signups: DataFrame) -> DataFrame:
    """Filled slots of each date and venue as they stood after every day on which somebody signed up.

    A shift fills one slot for each sign-up until it is full, so only counts per shift and day are
    needed, and no day's roster is built. Windows run over days, not over sign-ups.
    """
    capacity = key_capacity(keyed_catalog)
    sites = capacity.groupBy(*SITE_KEY).agg(F.sum("capacity").alias("total_slots")).where("total_slots > 0")
    daily = keyed_signups.groupBy(*KEY_COLUMNS, F.col("signup_date").alias("as_of")).agg(F.count(F.lit(1)).alias("signups"))
    so_far = F.sum("signups").over(Window.partitionBy(*KEY_COLUMNS).orderBy("as_of"))
    shifts = daily.withColumn("so_far", so_far).join(capacity, list(KEY_COLUMNS), "left")
    # Shifts that the catalog lacks fill nothing, yet their sign-ups belong to the site's days.
    full = F.coalesce("capacity", F.lit(0))
    gained = F.least(F.col("so_far"), full) - F.least(F.col("so_far") - F.col("signups"), full)
    days = shifts.groupBy(*SITE_KEY, "as_of").agg(F.sum(gained).alias("gained"))
    filled = F.sum("gained").over(Window.partitionBy(*SITE_KEY).orderBy("as_of"))
    return days.withColumn("filled_slots", filled).join(sites, list(SITE_KEY)).select(
        *SITE_KEY, "as_of", "filled_slots", "total_slots", (F.col("filled_slots") / F.col("total_slots")).alias("filled_percent")
    )
