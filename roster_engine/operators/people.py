"""Per-person, per-size and per-email aggregates over cleaned sign-ups.

They read every cleaned sign-up, matched to a slot or not. Group keys can be
hot (all sign-ups without an email share 'NONE'), so every aggregate here is
one that Spark combines map-side: sums, counts, min over a struct, and
distinct counts. No window sends a whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_engine.operators.coverage import SKETCH_LG_K, approx_distinct
from roster_engine.operators.ranking import global_position

COMMENT_SEPARATOR = "\n"


# Sizes of numbers that are summed apart, each as decimals with as many places as a double has there.
_SUM_BANDS: tuple[tuple[float, str], ...] = ((1e14, "decimal(28,14)"), (1e28, "decimal(30,2)"))


def exact_sum(value: Column) -> Column:
    """Sum of a double column, the same in any order of rows, so that ties stay ties from run to run.

    Decimals add up exactly. Only numbers of 1e28 and more, which no decimal holds with
    room for a sum, are summed as doubles. Null if there is nothing to sum.
    """
    size, least, parts = F.abs(value), 0.0, []
    for limit, kind in _SUM_BANDS:
        parts.append(F.sum(F.when((size >= least) & (size < limit), value).try_cast(kind)).cast("double"))
        least = limit
    parts.append(F.sum(F.when(size >= least, value)))
    total = sum((F.coalesce(part, F.lit(0.0)) for part in parts), F.lit(0.0))
    return F.when(F.count(value) > 0, total)


def _hours() -> Column:
    return F.coalesce(exact_sum(F.col("hours_tracking")), F.lit(0.0))


def _shifts():
    return F.count(F.col("hours_tracking")).cast("bigint")


def person_totals(signups: DataFrame) -> DataFrame:
    """Per id: names, summed tracked hours (0.0 if none) and rows with hours."""
    return signups.groupBy("id", "first_name", "last_name").agg(
        _hours().alias("hours_worked"), _shifts().alias("num_shifts")
    )


def hours_per_person(signups: DataFrame) -> DataFrame:
    """Per id: names and summed tracked hours."""
    return signups.groupBy("id", "first_name", "last_name").agg(_hours().alias("hours_worked"))


def shifts_per_person(signups: DataFrame) -> DataFrame:
    """Per id: number of sign-ups that carry tracked hours."""
    return signups.groupBy("id").agg(_shifts().alias("num_shifts"))


def _joined_comments():
    # collect_list skips nulls and combines map-side; sorting the (row_no,
    # comment) pairs puts comments in export order before joining them.
    pairs = F.collect_list(
        F.when(F.col("comment").isNotNull(), F.struct(F.col("row_no"), F.col("comment")))
    )
    texts = F.transform(F.array_sort(pairs), lambda p: p["comment"])
    return F.array_join(texts, COMMENT_SEPARATOR)


def comments_per_person(signups: DataFrame) -> DataFrame:
    """Per id: its non-null comments joined by newlines in export order; '' if none."""
    return signups.groupBy("id").agg(_joined_comments().alias("comment"))


def person_hours_report(signups: DataFrame) -> DataFrame:
    """Names, hours, shifts and comments per person, most hours first (ties by id)."""
    totals = signups.groupBy("id", "first_name", "last_name").agg(
        _hours().alias("hours_worked"),
        _shifts().alias("num_shifts"),
        _joined_comments().alias("comment"),
    )
    positioned = global_position(totals, [F.col("hours_worked").desc(), F.col("id").asc()])
    return positioned.select(
        "position", "first_name", "last_name", "hours_worked", "num_shifts", "comment"
    )


def workload_averages(signups: DataFrame) -> DataFrame:
    """Mean hours and mean shifts per distinct person; null with no sign-ups."""
    return person_totals(signups).agg(
        (exact_sum(F.col("hours_worked")) / F.count("hours_worked")).alias("avg_hours"),
        F.avg("num_shifts").cast("double").alias("avg_shifts"),
    )


def earliest_signup_dates(signups: DataFrame) -> DataFrame:
    """Smallest sign-up date text per (id, sign-up time)."""
    return signups.groupBy("id", "first_name", "last_name", "signup_time", "email").agg(
        F.min("signup_date").alias("signup_date")
    )


def _earliest_per_email(signups: DataFrame, *extra: str) -> DataFrame:
    # min over a struct compares field by field: date, time, id, row_no. It is
    # a partial aggregate, so an address shared by many rows is combined
    # map-side instead of being sorted in one task.
    first = F.min(
        F.struct(
            F.col("signup_date"),
            F.col("signup_time"),
            F.col("id"),
            F.col("row_no"),
            *[F.col(c) for c in extra],
        )
    ).alias("_first")
    return signups.groupBy("email").agg(first)


def first_signup_per_email(signups: DataFrame) -> DataFrame:
    """Per exact email: the row_no of its earliest sign-up."""
    return _earliest_per_email(signups).select("email", F.col("_first.row_no").alias("row_no"))


def contact_list(signups: DataFrame) -> DataFrame:
    """One row per exact email with the name and time of its earliest sign-up."""
    return _earliest_per_email(signups, "first_name", "last_name").select(
        F.col("_first.first_name").alias("first_name"),
        F.col("_first.last_name").alias("last_name"),
        F.col("_first.signup_date").alias("signup_date"),
        F.col("_first.signup_time").alias("signup_time"),
        "email",
    )


def shared_email_contacts(signups: DataFrame) -> DataFrame:
    """Emails used by two or more person ids."""
    return (
        signups.groupBy("email")
        .agg(
            F.count_distinct("id").alias("people"),
            F.count_distinct("who").alias("who_names"),
            F.count(F.lit(1)).alias("signups"),
        )
        .where(F.col("people") >= 2)
    )


def shirt_counts(signups: DataFrame) -> DataFrame:
    """Distinct people per exact shirt size text; null sizes are not counted."""
    return (
        signups.where(F.col("shirt_size").isNotNull())
        .groupBy(F.col("shirt_size").alias("size"))
        .agg(F.count_distinct("id").alias("count"))
    )


def distinct_people(signups: DataFrame) -> DataFrame:
    """Distinct person ids."""
    return signups.select("id").distinct()


def person_ids(signups: DataFrame) -> DataFrame:
    """Distinct (email, who, first_name, last_name) with their id."""
    return signups.select("email", "who", "first_name", "last_name", "id").distinct()


def total_unique_who(signups: DataFrame) -> DataFrame:
    """Number of distinct who texts, exact."""
    return signups.agg(F.count_distinct("who").alias("unique_who"))


def approx_distinct_people(signups: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimates of distinct ids and distinct who texts."""
    return signups.agg(
        approx_distinct(F.col("id"), lg_k).alias("people_approx"),
        approx_distinct(F.col("who"), lg_k).alias("who_approx"),
    )
