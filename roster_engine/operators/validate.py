"""Validation reports and the gate that stops a run before it publishes.

Rules are evaluated once per row by `annotate_signups` / `annotate_catalog`;
these functions only reshape or count the flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.operators.clean import CATALOG_RULES, SIGNUP_RULES, rule_flag
from roster_engine.sources.tables import CATALOG_COLUMNS, SIGNUP_EXPORT_COLUMNS

ISSUE_COLUMNS = (
    "source",
    "record_no",
    "rule",
    "severity",
    "who",
    "email",
    "task",
    "date",
    "start_time",
)


class ValidationError(RuntimeError):
    """Raised by the strict gate when fatal rows exist."""

    def __init__(self, signup_fatal: int, catalog_fatal: int):
        super().__init__(
            f"validation failed: {signup_fatal} fatal sign-up rows, "
            f"{catalog_fatal} fatal catalog rows; nothing was published"
        )
        self.signup_fatal = signup_fatal
        self.catalog_fatal = catalog_fatal


def _broken_rules(rules: tuple[tuple[str, str], ...]):
    structs = [
        F.when(
            F.col(rule_flag(rule)),
            F.struct(F.lit(rule).alias("rule"), F.lit(severity).alias("severity")),
        )
        for rule, severity in rules
    ]
    return F.filter(F.array(*structs), lambda s: s.isNotNull())


def signup_issues(annotated: DataFrame) -> DataFrame:
    """One row per annotated sign-up and rule it breaks, values as read."""
    exploded = annotated.select(
        F.col("row_no").alias("record_no"),
        "who",
        "email",
        "task",
        "date",
        "start_time",
        F.explode(_broken_rules(SIGNUP_RULES)).alias("_issue"),
    )
    return exploded.select(
        F.lit("signup").alias("source"),
        "record_no",
        F.col("_issue.rule").alias("rule"),
        F.col("_issue.severity").alias("severity"),
        "who",
        "email",
        "task",
        "date",
        "start_time",
    )


def catalog_issues(annotated: DataFrame) -> DataFrame:
    """One row per annotated catalog row and rule it breaks."""
    exploded = annotated.select(
        F.col("catalog_row").alias("record_no"),
        "task",
        "date",
        "start_time",
        F.explode(_broken_rules(CATALOG_RULES)).alias("_issue"),
    )
    return exploded.select(
        F.lit("catalog").alias("source"),
        "record_no",
        F.col("_issue.rule").alias("rule"),
        F.col("_issue.severity").alias("severity"),
        F.lit(None).cast("string").alias("who"),
        F.lit(None).cast("string").alias("email"),
        "task",
        "date",
        "start_time",
    )


def validation_issues(annotated_signups: DataFrame, annotated_catalog: DataFrame) -> DataFrame:
    """Every rule broken by a sign-up or a catalog row."""
    return signup_issues(annotated_signups).unionByName(catalog_issues(annotated_catalog))


def rule_catalogue(spark: SparkSession) -> DataFrame:
    """The ten (source, rule, severity) triples that validation checks."""
    rows = [("signup", r, s) for r, s in SIGNUP_RULES] + [("catalog", r, s) for r, s in CATALOG_RULES]
    return spark.createDataFrame(rows, "source string, rule string, severity string")


def validation_summary(spark: SparkSession, issues: DataFrame) -> DataFrame:
    """Issue count per (source, rule), with a zero row for rules never broken."""
    counts = issues.groupBy("source", "rule").agg(F.count(F.lit(1)).alias("issues"))
    return (
        rule_catalogue(spark)
        .join(F.broadcast(counts), ["source", "rule"], "left")
        .select(
            "source",
            "rule",
            "severity",
            F.coalesce(F.col("issues"), F.lit(0)).cast("bigint").alias("issues"),
        )
    )


def fatal_counts(annotated_signups: DataFrame, annotated_catalog: DataFrame) -> tuple[int, int]:
    """Numbers of sign-up and catalog records with at least one fatal rule.

    One global aggregate over both sources, so the gate costs one scan.
    """
    flags = annotated_signups.select(F.lit("signup").alias("_src"), "_fatal").unionByName(
        annotated_catalog.select(F.lit("catalog").alias("_src"), "_fatal")
    )
    row = flags.agg(
        F.count_if((F.col("_src") == "signup") & F.col("_fatal")).alias("s"),
        F.count_if((F.col("_src") == "catalog") & F.col("_fatal")).alias("c"),
    ).first()
    return int(row["s"] or 0), int(row["c"] or 0)


def validation_gate(
    spark: SparkSession,
    annotated_signups: DataFrame,
    annotated_catalog: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Stop when strict and any fatal record exists; else one row of fatal counts.

    Raises `ValidationError` (stating both counts) before anything is written.
    """
    signup_fatal, catalog_fatal = fatal_counts(annotated_signups, annotated_catalog)
    if strict and (signup_fatal or catalog_fatal):
        raise ValidationError(signup_fatal, catalog_fatal)
    passed = signup_fatal == 0 and catalog_fatal == 0
    return spark.createDataFrame(
        [(signup_fatal, catalog_fatal, passed)],
        "signup_fatal bigint, catalog_fatal bigint, passed boolean",
    )


def _fatal_rule_names(rules: tuple[tuple[str, str], ...]):
    names = [F.when(F.col(rule_flag(r)), F.lit(r)) for r, s in rules if s == "fatal"]
    return F.array_compact(F.array(*names))


def quarantined_signups(annotated: DataFrame) -> DataFrame:
    """Fatal sign-up rows, as read, with the names of their fatal rules."""
    return annotated.where(F.col("_fatal")).select(
        *SIGNUP_EXPORT_COLUMNS, _fatal_rule_names(SIGNUP_RULES).alias("rules")
    )


def quarantined_catalog_rows(annotated: DataFrame) -> DataFrame:
    """Fatal catalog rows, as read, with the names of their fatal rules."""
    return annotated.where(F.col("_fatal")).select(
        *CATALOG_COLUMNS, _fatal_rule_names(CATALOG_RULES).alias("rules")
    )


def unfilled_jobs(export: DataFrame) -> DataFrame:
    """Export rows for jobs nobody has taken (null who), as read."""
    return export.where(F.col("who").isNull()).select(
        "row_no", "task", "date", "start_time", "end_time"
    )
