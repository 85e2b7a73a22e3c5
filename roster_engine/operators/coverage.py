"""Coverage per date and venue, from the roster.

All counts are hash aggregates with map-side partial aggregation; distinct
counts are planned by Spark as a two-level aggregation on (group, id), so a
busy day and venue is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL_DATE = "All Days"
TOTAL_LOCATION = "All Locations"

COVERAGE_COLUMNS: tuple[str, ...] = (
    "date",
    "job_location",
    "unique_volunteers",
    "filled_slots",
    "unfilled_slots",
    "total_slots",
    "filled_percent",
)

# Size of the HyperLogLog sketches behind approximate distinct counts, as
# log2 of the register count. 2^14 registers give a relative standard error
# near 0.8%, so the promised 5% is about six standard errors. Below a few
# thousand values the sketch keeps a list of hashed values instead of
# registers and the count is exact barring a 26-bit hash collision.
SKETCH_LG_K = 14


def approx_distinct(col, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-null values, as a double; 0 for none.

    Sketches are built per partition and merged, so only one small sketch
    per group and partition is shuffled, never the distinct values.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
    return F.coalesce(estimate, F.lit(0)).cast("double")


def slot_counts(roster: DataFrame) -> DataFrame:
    """Filled (a person is assigned) and total slots per (date, venue)."""
    return roster.groupBy("date", "job_location").agg(
        F.count(F.col("event")).alias("filled_slots"),
        F.count(F.lit(1)).alias("total_slots"),
    )


def unique_people_by_site(roster: DataFrame) -> DataFrame:
    """Distinct assigned person ids per (date, venue); 0 when nobody is assigned."""
    return roster.groupBy("date", "job_location").agg(
        F.count_distinct(F.col("id")).alias("unique_volunteers")
    )


def approx_unique_people_by_site(roster: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct assigned ids per (date, venue)."""
    return roster.groupBy("date", "job_location").agg(
        approx_distinct(F.col("id"), lg_k).alias("unique_volunteers_approx")
    )


def _ratio(filled, total):
    return F.try_divide(filled.cast("double"), total.cast("double"))


def fill_rates(counts: DataFrame) -> DataFrame:
    """Open slots and the filled fraction (0 to 1, null for no slots) per group."""
    return counts.select(
        "date",
        "job_location",
        (F.col("total_slots") - F.col("filled_slots")).alias("unfilled_slots"),
        _ratio(F.col("filled_slots"), F.col("total_slots")).alias("filled_percent"),
    )


def coverage_totals(site_rows: DataFrame, signups: DataFrame) -> DataFrame:
    """The single 'All Days' / 'All Locations' row, on empty input too."""
    return coverage_report(site_rows, signups).where(
        (F.col("date") == TOTAL_DATE) & (F.col("job_location") == TOTAL_LOCATION)
    )


def coverage_report(site_rows: DataFrame, signups: DataFrame) -> DataFrame:
    """Coverage per (date, venue) plus the total row; no per-day subtotals.

    Each group's slot counts are added to its own row and to the total row,
    so the slots are read once. The total's unique_volunteers counts distinct
    who texts over all cleaned sign-ups, matched or not.
    """
    groups = site_rows.groupBy("date", "job_location").agg(
        F.count_distinct(F.col("id")).alias("people"),
        F.count(F.col("event")).alias("filled"),
        F.count(F.lit(1)).alias("total"),
    )
    row = lambda date, place, people: F.struct(
        date.alias("date"), place.alias("job_location"), people.cast("bigint").alias("people"), "filled", "total"
    )
    everything = row(F.lit(TOTAL_DATE), F.lit(TOTAL_LOCATION), F.lit(0))
    parts = groups.select(
        F.explode(F.array(row(F.col("date"), F.col("job_location"), F.col("people")), everything)).alias("part")
    ).select("part.*")
    people = signups.agg(F.count_distinct("who").alias("people")).select(
        F.lit(TOTAL_DATE).alias("date"),
        F.lit(TOTAL_LOCATION).alias("job_location"),
        "people",
        F.lit(0).cast("bigint").alias("filled"),
        F.lit(0).cast("bigint").alias("total"),
    )
    summed = parts.unionByName(people).groupBy("date", "job_location")
    summed = summed.agg(*[F.sum(c).alias(c) for c in ("people", "filled", "total")])
    return summed.select(
        "date",
        "job_location",
        F.col("people").alias("unique_volunteers"),
        F.col("filled").alias("filled_slots"),
        (F.col("total") - F.col("filled")).alias("unfilled_slots"),
        F.col("total").alias("total_slots"),
        _ratio(F.col("filled"), F.col("total")).alias("filled_percent"),
    )
