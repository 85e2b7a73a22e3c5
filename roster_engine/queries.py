"""Named jobs over a folder of input tables.

Each function takes a session and the folder that holds the
`signup_export`, `shift_catalog` and `venue_rules` Parquet tables, and
returns the job's result as a DataFrame. Jobs that rank rows checkpoint the
ranked columns first; jobs that write files return what they wrote, read back. Jobs that write use a
folder under the session's checkpoint root; see `session.work_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.config import DEFAULT_EVENT, RunConfig
from roster_engine.functions.clocks import shift_hours
from roster_engine.functions.text import fold_case, timestamp_token, title_case
from roster_engine.operators import assign, clean, coverage, headcounts, people, roster, schedule, validate, volunteers
from roster_engine.plans.ingest import ingest_catalog, ingest_signups, write_site_catalog
from roster_engine.plans.staffing import StaffingPlan
from roster_engine.session import work_dir
from roster_engine.sources.tables import (
    CATALOG_COLUMNS,
    SIGNUP_EXPORT_COLUMNS,
    load_table,
    read_shift_catalog,
    read_signup_export,
    read_venue_rules,
    table_path,
)
from roster_engine.streaming.coverage import COVERAGE, start_coverage_stream
from roster_engine.streaming.ingest import CLEANED, read_stream_table, start_signup_ingest, streamed_table


def _plan(spark: SparkSession, root: str, config: RunConfig = RunConfig()) -> StaffingPlan:
    return StaffingPlan.from_tables(spark, root, config)


# Reading and ingest -------------------------------------------------------
def read_export(spark: SparkSession, root: str) -> DataFrame:
    """The raw export with null tokens as nulls and numeric text as numbers."""
    return read_signup_export(spark, root)


def signup_ingest(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Write the validated, cleaned sign-ups and, apart, the fatal rows' issues; the cleaned table."""
    return ingest_signups(_plan(spark, root), work_dir(spark, "signup_ingest", root), strict)


def catalog_ingest(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Write the valid catalog rows, with parsed clocks and duration, and, apart, the fatal rows' issues."""
    return ingest_catalog(_plan(spark, root), work_dir(spark, "catalog_ingest", root), strict)


def unfilled_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Export rows for jobs nobody has taken."""
    return validate.unfilled_jobs(read_signup_export(spark, root))


def signup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Venue derived from each filled sign-up's task by the ordered keyword rules."""
    annotated = _plan(spark, root).annotated_signups
    return annotated.where(F.col("task").isNotNull()).select(
        "row_no", F.col("_venue").alias("job_location")
    )


def signup_timestamp_parts(spark: SparkSession, root: str) -> DataFrame:
    """Token count, date token and time token of each sign-up timestamp."""
    annotated = _plan(spark, root).annotated_signups
    stamp = F.col("signup_time_gmt")
    return annotated.select(
        "row_no",
        F.col("_tokens").alias("tokens"),
        timestamp_token(stamp, 0).alias("signup_date"),
        timestamp_token(stamp, 1).alias("signup_time"),
    )


def parsed_clocks(spark: SparkSession, root: str) -> DataFrame:
    """Start and end clocks of each filled sign-up in minutes since midnight."""
    annotated = _plan(spark, root).annotated_signups
    return annotated.select(
        "row_no", F.col("_start_min").alias("start_min"), F.col("_end_min").alias("end_min")
    )


def signup_durations(spark: SparkSession, root: str) -> DataFrame:
    """Shift length in hours of each cleaned sign-up from its own clocks."""
    signups = _plan(spark, root).signups
    return signups.select("row_no", shift_hours(F.col("start_min"), F.col("end_min")).alias("duration"))


def person_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stable id of each distinct (email, who, first_name, last_name)."""
    return people.person_ids(_plan(spark, root).signups)


def title_case_locations(spark: SparkSession, root: str) -> DataFrame:
    """Title-case form of every venue text in the cleaned inputs."""
    plan = _plan(spark, root)
    venues = (
        plan.catalog.select("job_location")
        .unionByName(plan.signups.select("job_location"))
        .where(F.col("job_location").isNotNull())
        .distinct()
    )
    return venues.select("job_location", title_case(F.col("job_location")).alias("title"))


def case_folded_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Caseless form of every task text in the cleaned inputs."""
    plan = _plan(spark, root)
    tasks = (
        plan.catalog.select("task")
        .unionByName(plan.signups.select("task"))
        .where(F.col("task").isNotNull())
        .distinct()
    )
    return tasks.select("task", fold_case(F.col("task")).alias("folded"))


# Validation ---------------------------------------------------------------
def validation_issues(spark: SparkSession, root: str) -> DataFrame:
    """Every rule broken by a sign-up or catalog row."""
    return _plan(spark, root).issues


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Issue count per source and rule, zero rows included."""
    return validate.validation_summary(spark, _plan(spark, root).issues)


def strict_validation_gate(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Fatal counts per source; raises when `strict` and any fatal row exists."""
    return _plan(spark, root).gate(strict)


def fatal_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fatal counts per source, without stopping on them."""
    return strict_validation_gate(spark, root, strict=False)


# Keys, slots and assignment -------------------------------------------------
def signup_shift_keys(spark: SparkSession, root: str) -> DataFrame:
    """The shift key of each cleaned sign-up."""
    return _plan(spark, root).keyed_signups.select("row_no", *assign.KEY_COLUMNS)


def catalog_shift_keys(spark: SparkSession, root: str) -> DataFrame:
    """The shift key of each valid catalog row."""
    return _plan(spark, root).keyed_catalog.select("catalog_row", *assign.KEY_COLUMNS)


def catalog_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per unit of capacity of each valid catalog row."""
    slots = assign.catalog_slots(_plan(spark, root).catalog)
    return slots.select(
        "catalog_row",
        F.col("copy_no").cast("int").alias("copy_no"),
        "task",
        "job_location",
        "date",
        "start_time",
        "end_time",
        "duration",
    )


def slot_assignments(spark: SparkSession, root: str) -> DataFrame:
    """catalog_row, copy_no and the row_no assigned to the slot, or null."""
    return assign.slot_assignments(_plan(spark, root).pairs)


def unmatched_signups(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sign-ups that got no slot."""
    return _plan(spark, root).unmatched.select(
        "row_no", "task", "job_location", "date", "start_time", "email", "first_name", "last_name"
    )


def open_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots nobody was assigned to."""
    return roster.open_slots(_plan(spark, root).roster_rows)


def waitlist_placements(spark: SparkSession, root: str) -> DataFrame:
    """Open slots offered to people who have none that day, at the place and time they asked for."""
    return _plan(spark, root).waitlist_placements()


def waitlist_fairness(spark: SparkSession, root: str) -> DataFrame:
    """People left without a slot on several dates, with the order in which to serve them next time."""
    return _plan(spark, root).waitlist_fairness()


def roster_changes(spark: SparkSession, root: str, since: str = "2025/07/01") -> DataFrame:
    """Who gained a slot, and who lost one, through the sign-ups made on `since` or later."""
    return _plan(spark, root).roster_changes(since)


def shift_demand_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Per shift key: capacity, demand, filled, overflow and open."""
    return _plan(spark, root).demand_capacity


def unmatched_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched sign-ups per date, venue and reason."""
    plan = _plan(spark, root)
    return assign.unmatched_by_reason(plan.pairs, plan.keyed_catalog)


def overbooked_shifts_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k shift keys with the largest overflow."""
    return assign.overbooked_shifts_top(_plan(spark, root).demand_capacity, k)


def catalog_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Shift keys held by two or more valid catalog rows."""
    return assign.catalog_duplicate_keys(_plan(spark, root).keyed_catalog)


def catalog_duration_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose stored duration disagrees with their clocks."""
    return assign.catalog_duration_mismatches(_plan(spark, root).annotated_catalog)


# Schedules and reports --------------------------------------------------------
def signups_by_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned sign-up's place in schedule order."""
    return schedule.signups_by_schedule(_plan(spark, root).signups)


def late_signups(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups recorded after their shift day, per date and venue."""
    return schedule.late_signups(_plan(spark, root).signups)


def slots_by_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog slot's place in schedule order."""
    return schedule.slots_by_schedule(assign.catalog_slots(_plan(spark, root).catalog))


def signup_log(spark: SparkSession, root: str) -> DataFrame:
    """All cleaned sign-ups in sign-up order, with positions."""
    return _plan(spark, root).signup_log()


def signup_log_view(spark: SparkSession, root: str) -> DataFrame:
    """The sign-up log reduced to its readers' columns."""
    return _plan(spark, root).signup_log_view()


def checkin_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every slot with its sign-up or empty, in schedule order."""
    return _plan(spark, root).roster


def checkin_view(spark: SparkSession, root: str) -> DataFrame:
    """The check-in roster reduced to check-in staff's columns."""
    return _plan(spark, root).checkin_view()


def slot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filled and total slots per date and venue."""
    return coverage.slot_counts(_plan(spark, root).site_rows)


def unique_people_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Distinct assigned people per date and venue."""
    return coverage.unique_people_by_site(_plan(spark, root).site_rows)


def approx_unique_volunteers_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct assigned people per date and venue."""
    return coverage.approx_unique_people_by_site(_plan(spark, root).site_rows)


def fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """Open slots and fill fraction per date and venue."""
    return coverage.fill_rates(coverage.slot_counts(_plan(spark, root).site_rows))


def coverage_totals(spark: SparkSession, root: str) -> DataFrame:
    """The all-days, all-venues total row of the coverage report."""
    plan = _plan(spark, root)
    return coverage.coverage_totals(plan.site_rows, plan.signups)


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Coverage per date and venue plus the total row."""
    return _plan(spark, root).coverage_report()


def coverage_history(spark: SparkSession, root: str) -> DataFrame:
    """Filled slots per date and venue after every day with sign-ups."""
    return _plan(spark, root).coverage_history()


def staffing_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Helpers on site and missing in each period of a date and venue."""
    return _plan(spark, root).staffing_by_time()


# People -------------------------------------------------------------------------
def hours_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Tracked hours per person."""
    return people.hours_per_person(_plan(spark, root).signups)


def shifts_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups with tracked hours per person."""
    return people.shifts_per_person(_plan(spark, root).signups)


def comments_per_person(spark: SparkSession, root: str) -> DataFrame:
    """A person's comments in export order."""
    return people.comments_per_person(_plan(spark, root).signups)


def person_totals(spark: SparkSession, root: str) -> DataFrame:
    """Names, hours and shift counts per person id."""
    return people.person_totals(_plan(spark, root).signups)


def person_hours_report(spark: SparkSession, root: str) -> DataFrame:
    """Hours, shifts and comments per person, most hours first."""
    return _plan(spark, root).person_hours_report()


def workload_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours and shifts per person."""
    return _plan(spark, root).workload_averages()


def earliest_signup_dates(spark: SparkSession, root: str) -> DataFrame:
    """Earliest sign-up date per person and sign-up time."""
    return people.earliest_signup_dates(_plan(spark, root).signups)


def first_signup_per_email(spark: SparkSession, root: str) -> DataFrame:
    """The earliest sign-up row per exact email."""
    return people.first_signup_per_email(_plan(spark, root).signups)


def contact_list(spark: SparkSession, root: str) -> DataFrame:
    """One contact per exact email."""
    return _plan(spark, root).contact_list()


def shared_email_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Emails shared by several people."""
    return people.shared_email_contacts(_plan(spark, root).signups)


def shirt_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people per shirt size."""
    return _plan(spark, root).shirt_counts()


def distinct_people(spark: SparkSession, root: str) -> DataFrame:
    """Distinct person ids."""
    return people.distinct_people(_plan(spark, root).signups)


def resolved_people(spark: SparkSession, root: str) -> DataFrame:
    """Every person id with the volunteer it belongs to, whatever spelling it came from."""
    return _plan(spark, root).resolved_people()


def total_unique_who(spark: SparkSession, root: str) -> DataFrame:
    """Distinct who texts over all cleaned sign-ups."""
    return people.total_unique_who(_plan(spark, root).signups)


def approx_distinct_people(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ids and who texts."""
    return people.approx_distinct_people(_plan(spark, root).signups)


def checkin_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Assigned sign-ups with and without a check-in per date and venue, and the no-show rate."""
    plan = _plan(spark, root)
    return volunteers.checkin_attendance(plan.site_rows, plan.export)


def volunteer_schedules(spark: SparkSession, root: str) -> DataFrame:
    """Each volunteer's assigned shifts in order."""
    return volunteers.volunteer_schedules(_plan(spark, root).roster)


def overlapping_shifts_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Assigned slots that overlap another one of the same person and day."""
    return volunteers.overlapping_shifts(_plan(spark, root).roster_rows)


def site_catalog_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Shifts that only the sign-up site or only the catalog has."""
    plan = _plan(spark, root)
    return assign.site_catalog_mismatches(plan.export, plan.rules, plan.raw_catalog)


def catalog_from_site(spark: SparkSession, root: str) -> DataFrame:
    """Write a shift catalog made from the sign-up export alone, as CSV, and return it."""
    return write_site_catalog(_plan(spark, root), work_dir(spark, "catalog_from_site", root))


def signup_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export into the cleaned table; return the table once caught up."""
    base = work_dir(spark, "signup_stream", root)
    query = start_signup_ingest(
        spark,
        streamed_table(table_path(root, "signup_export")),
        read_venue_rules(spark, root),
        sink_root=f"{base}/sink",
        checkpoint_dir=f"{base}/checkpoint",
    )
    query.awaitTermination()
    return read_stream_table(spark, f"{base}/sink", CLEANED).select(*clean.SIGNUP_COLUMNS)


def coverage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export and keep coverage current; return coverage once caught up."""
    base = work_dir(spark, "live_coverage", root)
    query = start_coverage_stream(
        spark,
        streamed_table(table_path(root, "signup_export")),
        read_shift_catalog(spark, root),
        read_venue_rules(spark, root),
        sink_root=f"{base}/sink",
        checkpoint_dir=f"{base}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/sink/{COVERAGE}").select(*coverage.COVERAGE_COLUMNS)
