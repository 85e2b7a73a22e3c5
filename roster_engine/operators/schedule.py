"""Positions of sign-ups and slots in schedule and sign-up order.

Positions are global 1-based places in a total order, computed with
`global_position` (range partitioning plus per-partition offsets), so a
report over billions of rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_engine.functions.identity import with_person_id
from roster_engine.operators.clean import SIGNUP_COLUMNS
from roster_engine.operators.ranking import global_position


# Columns that the schedule order reads.
SCHEDULE_ORDER_COLUMNS: tuple[str, ...] = (
    "date", "start_min", "job_location", "task", "first_name", "row_no",
)


def signup_schedule_order() -> list[Column]:
    """Date text, start minutes, venue, task, first name, then row_no."""
    return [
        F.col("date").asc_nulls_last(),
        F.col("start_min").asc_nulls_last(),
        F.col("job_location").asc_nulls_last(),
        F.col("task").asc_nulls_last(),
        F.col("first_name").asc_nulls_last(),
        F.col("row_no").asc(),
    ]


def signups_by_schedule(signups: DataFrame) -> DataFrame:
    """row_no and its place in schedule order."""
    narrow = signups.select(*SCHEDULE_ORDER_COLUMNS)
    return global_position(narrow, signup_schedule_order()).select("row_no", "position")


def slots_by_schedule(slots: DataFrame) -> DataFrame:
    """catalog_row, copy_no and the slot's place in schedule order."""
    order = [
        F.col("date").asc_nulls_last(),
        F.col("start_min").asc_nulls_last(),
        F.col("job_location").asc_nulls_last(),
        F.col("task").asc_nulls_last(),
        F.col("catalog_row").asc(),
        F.col("copy_no").asc(),
    ]
    return global_position(slots, order).select(
        "catalog_row", F.col("copy_no").cast("int").alias("copy_no"), "position"
    )


def signup_log(signups: DataFrame, columns: tuple[str, ...] = ("position", *SIGNUP_COLUMNS)) -> DataFrame:
    """All cleaned sign-ups with their place in sign-up order.

    Sign-up date, then time (text), ties in schedule order. Only `columns` and those of the order are moved.
    """
    moved = dict.fromkeys([*columns, "signup_date", "signup_time", *SCHEDULE_ORDER_COLUMNS])
    order = [
        F.col("signup_date").asc_nulls_last(),
        F.col("signup_time").asc_nulls_last(),
        *signup_schedule_order(),
    ]
    placed = global_position(signups.select(*[c for c in moved if c not in ("position", "id")]), order)
    return (with_person_id(placed) if "id" in columns else placed).select(*columns)


# Columns of the sign-up log that its readers see.
SIGNUP_LOG_VIEW: tuple[str, ...] = (
    "position",
    "task",
    "job_location",
    "date",
    "start_time",
    "end_time",
    "email",
    "first_name",
    "last_name",
    "comment",
    "phone",
    "shirt_size",
    "signup_date",
    "signup_time",
)

# Columns of the check-in roster that check-in staff see.
CHECKIN_VIEW: tuple[str, ...] = (
    "position",
    "task",
    "job_location",
    "date",
    "start_time",
    "end_time",
    "first_name",
    "last_name",
    "shirt_size",
)


def report_view(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Reduce a report to the columns its audience sees."""
    return df.select(*columns)


# A 'yyyy/M/d' day text, month and day padded or not.
DAY_PATTERN = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"


def parse_day(text: Column) -> Column:
    """The calendar day of a 'yyyy/M/d' text as a date; null if not a valid day."""
    year, month, day = (F.regexp_extract(text, DAY_PATTERN, i) for i in (1, 2, 3))
    padded = F.concat_ws("/", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    valid = F.coalesce(text.rlike(DAY_PATTERN), F.lit(False))
    return F.when(valid, F.to_date(F.try_to_timestamp(padded, F.lit("yyyy/MM/dd"))))


def late_signups(signups: DataFrame) -> DataFrame:
    """Per (date, venue): sign-ups, those recorded after the shift day, and how late.

    A sign-up is late when its sign-up day is after its shift day. Sign-up
    times are GMT and shift days local, so one made on the evening of its
    shift day may count as a day late, or one after midnight as in time.
    Sign-ups whose either day is unreadable count in `signups` only. A grouped count
    with map-side combining, so a busy day is spread over many tasks.
    """
    days_late = F.datediff(parse_day(F.col("signup_date")), parse_day(F.col("date")))
    late = F.coalesce(days_late > 0, F.lit(False))
    return signups.groupBy("date", "job_location").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count(F.when(late, F.lit(1))).alias("late_signups"),
        F.max(F.when(late, days_late)).alias("max_days_late"),
        F.try_divide(F.count(F.when(late, F.lit(1))).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("late_fraction"),
    )
