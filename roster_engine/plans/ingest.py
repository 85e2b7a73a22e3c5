"""Ingest runs: validate a source, then write its good rows and, apart, its fatal ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster_engine.operators import assign, clean, validate
from roster_engine.plans.staffing import StaffingPlan
from roster_engine.sources.publish import publish_table
from roster_engine.sources.tables import CATALOG_COLUMNS, CATALOG_CSV_HEADERS

FATAL_ISSUES = "fatal_issues"


def _fail_if_fatal(annotated: DataFrame, source: str) -> None:
    fatal = annotated.where("_fatal").count()
    if fatal:
        raise validate.ValidationError(**{"signup_fatal": 0, "catalog_fatal": 0} | {f"{source}_fatal": fatal})


def ingest_signups(plan: StaffingPlan, out_root: str, strict: bool | None = None) -> DataFrame:
    """Write the cleaned sign-ups and the issues of the rows left out; return the cleaned table.

    In strict mode a fatal row stops the run before anything is written.
    """
    annotated = plan.annotated_signups
    if plan.config.strict if strict is None else strict:
        _fail_if_fatal(annotated, "signup")
    issues = validate.signup_issues(annotated.where("_fatal")).where(F.col("severity") == "fatal")
    publish_table(plan.spark, issues, out_root, FATAL_ISSUES)
    return publish_table(plan.spark, clean.published_signups(plan.signups), out_root, "cleaned_signups")


def ingest_catalog(plan: StaffingPlan, out_root: str, strict: bool | None = None) -> DataFrame:
    """Write the valid catalog rows and the issues of the rows left out; return the valid rows."""
    annotated = plan.annotated_catalog
    if plan.config.strict if strict is None else strict:
        _fail_if_fatal(annotated, "catalog")
    issues = validate.catalog_issues(annotated.where("_fatal")).where(F.col("severity") == "fatal")
    publish_table(plan.spark, issues, out_root, FATAL_ISSUES)
    return publish_table(plan.spark, plan.catalog.select(*clean.CATALOG_CLEAN_COLUMNS), out_root, "valid_catalog")


def write_site_catalog(plan: StaffingPlan, out_root: str) -> DataFrame:
    """Write a shift catalog made from the sign-up export as CSV; return it read back, with its types.

    The file has the headers of the organisers' sheet, so a run can start from it, and catalog_row beside them.
    """
    headers = {name: header for header, name in CATALOG_CSV_HEADERS.items()}
    shifts = assign.catalog_from_site(plan.export, plan.rules).orderBy("catalog_row")
    sheet = shifts.select(*[F.col(c).alias(headers.get(c, c)) for c in CATALOG_COLUMNS])
    written = publish_table(plan.spark, sheet, out_root, "site_catalog", fmt="csv")
    return written.select(*[F.col(f"`{headers.get(c, c)}`").cast(shifts.schema[c].dataType).alias(c) for c in CATALOG_COLUMNS])
