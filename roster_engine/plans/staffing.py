"""The staffing plan: every intermediate table of one run, built lazily.

`StaffingPlan` wires the operators together over one sign-up export, one
shift catalog and one set of venue rules. Each property is a DataFrame, made on
first use; only the ordered columns behind ranks and positions are computed then. Reports that share an
intermediate (the matched slots feed the roster, the unmatched list and the
coverage) share its plan, and the publishing run materialises it once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roster_engine.config import RunConfig
from roster_engine.operators import assign, clean, coverage, people, resolve, roster, schedule, timeline, validate, waitlist
from roster_engine.session import materialize
from roster_engine.sources.tables import (
    read_catalog_csv,
    read_shift_catalog,
    read_signup_csv,
    read_signup_export,
    read_venue_rules,
)

Source = DataFrame | Callable[[], DataFrame]


class StaffingPlan:
    """Lazy DataFrames of one staffing run."""

    def __init__(
        self,
        spark: SparkSession,
        export: Source,
        catalog: Source,
        rules: Source,
        config: RunConfig = RunConfig(),
    ):
        """Each source is a table, or a function that opens it, called on first use."""
        self.spark = spark
        self._sources = {"export": export, "catalog": catalog, "rules": rules}
        self.config = config

    def _open(self, name: str) -> DataFrame:
        source = self._sources[name]
        return source if isinstance(source, DataFrame) else source()

    @cached_property
    def export(self) -> DataFrame:
        return self._open("export")

    @cached_property
    def raw_catalog(self) -> DataFrame:
        return self._open("catalog")

    @cached_property
    def rules(self) -> DataFrame:
        return self._open("rules")

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, config: RunConfig = RunConfig()) -> "StaffingPlan":
        """Plan over the `signup_export`, `shift_catalog` and `venue_rules` tables in `root`."""
        return cls(
            spark,
            lambda: read_signup_export(spark, root, config.null_tokens),
            lambda: read_shift_catalog(spark, root),
            lambda: read_venue_rules(spark, root),
            config,
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, signups: str, catalog: str, rules: DataFrame, config: RunConfig = RunConfig()
    ) -> "StaffingPlan":
        """Plan over the site's CSV export and the organisers' CSV shift sheet, each a file or a folder of files."""
        return cls(
            spark,
            lambda: read_signup_csv(spark, signups, config.null_tokens),
            lambda: read_catalog_csv(spark, catalog),
            rules,
            config,
        )

    # Cleaning and validation -------------------------------------------
    @cached_property
    def annotated_signups(self) -> DataFrame:
        return clean.annotate_signups(self.export, self.rules)

    @cached_property
    def signups(self) -> DataFrame:
        """Cleaned sign-ups, with start_min and end_min kept for ordering."""
        return clean.clean_signups(self.annotated_signups, self.config.event)

    @cached_property
    def annotated_catalog(self) -> DataFrame:
        return clean.annotate_catalog(self.raw_catalog)

    @cached_property
    def catalog(self) -> DataFrame:
        return clean.clean_catalog(self.annotated_catalog)

    @cached_property
    def issues(self) -> DataFrame:
        return validate.validation_issues(self.annotated_signups, self.annotated_catalog)

    def gate(self, strict: bool | None = None) -> DataFrame:
        use_strict = self.config.strict if strict is None else strict
        return validate.validation_gate(
            self.spark, self.annotated_signups, self.annotated_catalog, use_strict
        )

    # Keys and assignment ------------------------------------------------
    @property
    def priority(self) -> tuple[str, ...]:
        return self.config.priority or assign.ALPHABETICAL

    @cached_property
    def keyed_signups(self) -> DataFrame:
        return assign.with_signup_key(self.signups)

    @cached_property
    def keyed_catalog(self) -> DataFrame:
        return assign.with_catalog_key(self.catalog)

    @cached_property
    def pairs(self) -> DataFrame:
        """Slots and the sign-ups assigned to them, in few columns."""
        return assign.match_pairs(self.keyed_catalog, self.keyed_signups, self.priority, roster.ORDER_COLUMNS)

    @cached_property
    def site_pairs(self) -> DataFrame:
        """The same with person ids, for counts of people."""
        return assign.match_pairs(self.keyed_catalog, self.keyed_signups, self.priority, assign.SITE_COLUMNS)

    @cached_property
    def matched(self) -> DataFrame:
        """Every slot with all columns of its sign-up."""
        return assign.match_slots(self.pairs, self.keyed_signups)

    @cached_property
    def site_rows(self) -> DataFrame:
        """Every slot's date, venue and person, for counts."""
        return roster.site_rows(self.site_pairs)

    @cached_property
    def unmatched(self) -> DataFrame:
        return assign.unmatched_signups(self.pairs, self.keyed_signups)

    @cached_property
    def demand_capacity(self) -> DataFrame:
        return assign.shift_demand_capacity(self.keyed_catalog, self.keyed_signups)

    @cached_property
    def roster(self) -> DataFrame:
        """The check-in roster with positions."""
        return roster.checkin_roster(self.pairs, self.keyed_signups)

    @cached_property
    def roster_rows(self) -> DataFrame:
        """Roster rows without positions, for aggregates that ignore order."""
        return roster.roster_rows(self.matched)

    # Follow-up ------------------------------------------------------------
    def waitlist_placements(self) -> DataFrame:
        return waitlist.waitlist_placements(self.pairs, self.keyed_signups)

    def waitlist_fairness(self) -> DataFrame:
        return waitlist.waitlist_fairness(self.site_pairs, self.keyed_signups)

    def roster_changes(self, since: str) -> DataFrame:
        """Sign-ups that gained or lost a slot since a date, with the columns needed to tell the people."""
        changes = assign.roster_changes(self.keyed_catalog, self.keyed_signups, since, self.priority)
        return changes.join(self.signups, "row_no").select(
            "row_no", "change", "id", "email", "first_name", "last_name", "task", "job_location", "date", "start_time"
        )

    def resolved_people(self) -> DataFrame:
        return resolve.resolved_people(self.signups)

    def staffing_by_time(self) -> DataFrame:
        return timeline.staffing_by_time(self.roster_rows)

    def coverage_history(self) -> DataFrame:
        return timeline.coverage_history(self.keyed_catalog, self.keyed_signups)

    # Reports --------------------------------------------------------------
    def coverage_report(self) -> DataFrame:
        return coverage.coverage_report(self.site_rows, self.signups)

    def signup_log(self) -> DataFrame:
        # Ordering reads the rows twice, once to find the bounds, so they are cleaned and written first.
        return schedule.signup_log(materialize(self.signups.drop("id"), "signups"))

    def signup_log_view(self) -> DataFrame:
        log = schedule.signup_log(self.signups, schedule.SIGNUP_LOG_VIEW)
        return schedule.report_view(log, schedule.SIGNUP_LOG_VIEW)

    def checkin_view(self) -> DataFrame:
        return schedule.report_view(self.roster, schedule.CHECKIN_VIEW)

    def person_hours_report(self) -> DataFrame:
        return people.person_hours_report(self.signups)

    def workload_averages(self) -> DataFrame:
        return people.workload_averages(self.signups)

    def shirt_counts(self) -> DataFrame:
        return people.shirt_counts(self.signups)

    def contact_list(self) -> DataFrame:
        return people.contact_list(self.signups)
