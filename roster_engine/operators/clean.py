"""Cleaning of the sign-up export and the shift catalog.

Both inputs are first *annotated*: derived values (venue, clock minutes,
sign-up timestamp tokens) and one boolean per validation rule are added in a
single projection. Validation reads the rule columns; cleaning keeps the rows
with no fatal rule and shapes them. Everything is per row, so these steps
never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_engine.config import BLANK_NAME, NO_EMAIL, NULL_TOKENS
from roster_engine.functions.clocks import format_clock, is_clock, parse_clock, shift_hours
from roster_engine.functions.identity import person_id
from roster_engine.functions.text import has_two_tokens, null_if_token, timestamp_token, timestamp_token_count

# Validation rules of a sign-up, in report order, with their severity.
SIGNUP_RULES: tuple[tuple[str, str], ...] = (
    ("null_task", "fatal"),
    ("unknown_location", "fatal"),
    ("bad_start_time", "fatal"),
    ("bad_end_time", "fatal"),
    ("bad_signup_time", "fatal"),
    ("missing_email", "error"),
    ("multi_spot", "warning"),
)

# Validation rules of a catalog row, in report order, with their severity.
CATALOG_RULES: tuple[tuple[str, str], ...] = (
    ("null_spots", "fatal"),
    ("bad_start_time", "fatal"),
    ("bad_end_time", "fatal"),
)

# Columns of a cleaned sign-up, in published order.
SIGNUP_COLUMNS: tuple[str, ...] = (
    "row_no",
    "event",
    "task",
    "description",
    "job_location",
    "quantity",
    "date",
    "start_time",
    "end_time",
    "hours_tracking",
    "id",
    "email",
    "who",
    "first_name",
    "last_name",
    "spots_items",
    "assigners",
    "requester",
    "comment",
    "phone",
    "shirt_size",
    "signup_date",
    "signup_time",
)

# Columns of a valid catalog row.
CATALOG_CLEAN_COLUMNS: tuple[str, ...] = (
    "catalog_row",
    "task",
    "job_location",
    "date",
    "start_time",
    "end_time",
    "start_min",
    "end_min",
    "spots",
    "duration",
    "website_updated",
)


def rule_flag(rule: str) -> str:
    """Name of the boolean column that marks a broken rule."""
    return f"_rule_{rule}"


def with_venue(signups: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `_venue`, the venue label of the first rule whose keyword is in `task`.

    Rules are tried in ascending rule_order; the keyword test is a
    case-sensitive substring test, so rule order wins over the position of
    the keyword in the text. Null when no keyword occurs. The rules are
    gathered into one ordered array, which a scalar subquery gives to every
    task, so their number is not limited.
    """
    usable = rules.where(F.col("keyword").isNotNull())
    rule = F.struct("rule_order", "keyword", "job_location")
    ordered = usable.agg(F.sort_array(F.collect_list(rule)).alias("rules")).scalar()
    fits = F.filter("_venue_rules", lambda r: F.col("task").contains(r["keyword"]))
    return signups.withColumn("_venue_rules", ordered).select(*signups.columns, F.get(fits, 0)["job_location"].alias("_venue"))


def annotate_signups(export: DataFrame, rules: DataFrame) -> DataFrame:
    """Filled export rows (non-null who) with derived values and rule flags."""
    filled = export.where(F.col("who").isNotNull())
    task = F.col("task")
    annotated = with_venue(filled, rules).select(
        "*",
        parse_clock(F.col("start_time")).alias("_start_min"),
        parse_clock(F.col("end_time")).alias("_end_min"),
        timestamp_token_count(F.col("signup_time_gmt")).alias("_tokens"),
    )
    flags = {
        "null_task": task.isNull(),
        "unknown_location": task.isNotNull() & F.col("_venue").isNull(),
        "bad_start_time": ~is_clock(F.col("start_time")),
        "bad_end_time": ~is_clock(F.col("end_time")),
        "bad_signup_time": ~has_two_tokens(F.col("signup_time_gmt")),
        "missing_email": F.col("email").isNull(),
        "multi_spot": ~F.col("spots_items").eqNullSafe(F.lit(1)),
    }
    fatal = F.lit(False)
    for rule, severity in SIGNUP_RULES:
        if severity == "fatal":
            fatal = fatal | flags[rule]
    return annotated.select(
        "*", *[flags[r].alias(rule_flag(r)) for r, _ in SIGNUP_RULES], fatal.alias("_fatal")
    )


def clean_signups(annotated: DataFrame, event: str) -> DataFrame:
    """Shape the non-fatal annotated sign-ups into cleaned sign-ups.

    Adds the event, the derived venue, the sign-up date and time tokens, the
    person id and padded clocks. Keeps start_min and end_min for ordering and
    matching; `SIGNUP_COLUMNS` lists the published columns.
    """
    ok = annotated.where(~F.col("_fatal"))
    first = F.coalesce(F.col("first_name"), F.lit(BLANK_NAME))
    last = F.coalesce(F.col("last_name"), F.lit(BLANK_NAME))
    email = F.coalesce(F.col("email"), F.lit(NO_EMAIL))
    stamp = F.col("signup_time_gmt")
    return ok.select(
        F.col("row_no"),
        F.lit(event).alias("event"),
        F.col("task"),
        F.col("description"),
        F.col("_venue").alias("job_location"),
        F.col("quantity"),
        F.col("date"),
        format_clock(F.col("start_time")).alias("start_time"),
        format_clock(F.col("end_time")).alias("end_time"),
        F.col("hours_tracking"),
        person_id(email, F.col("who"), first, last).alias("id"),
        email.alias("email"),
        F.col("who"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.col("spots_items"),
        F.col("assigners"),
        F.col("requester"),
        F.col("comment"),
        F.col("phone"),
        F.col("shirt_size"),
        timestamp_token(stamp, 0).alias("signup_date"),
        timestamp_token(stamp, 1).alias("signup_time"),
        F.col("_start_min").alias("start_min"),
        F.col("_end_min").alias("end_min"),
    )


def published_signups(cleaned: DataFrame) -> DataFrame:
    """Cleaned sign-ups with exactly the published columns."""
    return cleaned.select(*SIGNUP_COLUMNS)


def annotate_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with clock minutes and rule flags."""
    annotated = catalog.select(
        "*",
        parse_clock(F.col("start_time")).alias("_start_min"),
        parse_clock(F.col("end_time")).alias("_end_min"),
    )
    flags = {
        "null_spots": F.col("spots").isNull(),
        "bad_start_time": F.col("_start_min").isNull(),
        "bad_end_time": F.col("_end_min").isNull(),
    }
    fatal = flags["null_spots"] | flags["bad_start_time"] | flags["bad_end_time"]
    return annotated.select(
        "*", *[flags[r].alias(rule_flag(r)) for r, _ in CATALOG_RULES], fatal.alias("_fatal")
    )


def clean_catalog(annotated: DataFrame) -> DataFrame:
    """Valid catalog rows with parsed clocks and a duration computed from them.

    The stored duration text is ignored; spots may be zero or negative and
    are kept as read.
    """
    ok = annotated.where(~F.col("_fatal"))
    return ok.select(
        F.col("catalog_row"),
        F.col("task"),
        F.col("job_location"),
        F.col("date"),
        format_clock(F.col("start_time")).alias("start_time"),
        format_clock(F.col("end_time")).alias("end_time"),
        F.col("_start_min").alias("start_min"),
        F.col("_end_min").alias("end_min"),
        F.col("spots"),
        shift_hours(F.col("_start_min"), F.col("_end_min")).alias("duration"),
        null_if_token(F.col("website_updated"), NULL_TOKENS).alias("website_updated"),
    )
