"""Exact headcounts over any days and venues, from one small summary of each.

Every person gets a number, and a summary is the bitmap of the numbers present on one date
at one venue, cut into buckets of equal size. Bitmaps merge by OR, so people with several
shifts count once, whatever days and venues are asked for, and no sign-up is read again.
People are numbered in the order of their first date and venue: those who come together
have neighbouring numbers and share a few well-filled buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.operators.coverage import TOTAL_DATE, TOTAL_LOCATION
from roster_engine.operators.ranking import global_position


def headcount_summaries(site_rows: DataFrame) -> DataFrame:
    """Who holds a slot on each date at each venue: date, job_location, bucket and the bitmap `people`.

    The numbers behind the bitmaps belong to this one set of summaries; those of two runs don't merge.
    """
    present = site_rows.where(F.col("row_no").isNotNull() & F.col("id").isNotNull())
    # A person's dates and venues travel with them while they are numbered, so the slots are read once and never joined.
    visits = F.sort_array(F.collect_set(F.struct("date", "job_location"))).alias("visits")
    numbers = global_position(present.groupBy("id").agg(visits), [F.col("visits")[0].asc(), F.col("id").asc()], "number")
    return numbers.select("number", F.inline("visits")).groupBy(
        "date", "job_location", F.bitmap_bucket_number("number").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("people"))


def count_people(summaries: DataFrame, *by: str) -> DataFrame:
    """Distinct people per value of `by`, or one row for all summaries, 0 if there are none.

    Choose days and venues by filtering the summaries.
    """
    merged = summaries.groupBy(*by, "bucket").agg(F.bitmap_or_agg("people").alias("people"))
    total = F.coalesce(F.sum(F.bitmap_count("people")), F.lit(0)).cast("bigint")
    return merged.groupBy(*by).agg(total.alias("volunteers"))


def weekly_headcounts(summaries: DataFrame) -> DataFrame:
    """Distinct people per week and venue, per week, per venue and over everything.

    A week is named by its Monday. Dates that are not real ones in the form yyyy/MM/dd belong to no
    week and count in the totals over all days only.
    """
    written = F.col("date").rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z")
    day = F.when(written, F.translate("date", "/", "-").try_cast("date"))
    monday = F.date_format(F.date_trunc("week", day), "yyyy/MM/dd")
    weeks = summaries.groupBy(monday.alias("week"), "job_location", "bucket").agg(F.bitmap_or_agg("people").alias("people"))
    group = lambda week, venue: F.struct(week.alias("week"), venue.alias("job_location"))
    all_days, all_venues = F.lit(TOTAL_DATE), F.lit(TOTAL_LOCATION)
    of_week = F.array(group(F.col("week"), F.col("job_location")), group(F.col("week"), all_venues))
    of_venue = F.array(group(all_days, F.col("job_location")))
    groups = F.when(F.col("week").isNull(), of_venue).otherwise(F.concat(of_week, of_venue))
    parts = weeks.select(F.explode(groups).alias("group"), "bucket", "people").select("group.*", "bucket", "people")
    total = count_people(summaries).select(all_days.alias("week"), all_venues.alias("job_location"), "volunteers")
    return count_people(parts, "week", "job_location").unionByName(total)
