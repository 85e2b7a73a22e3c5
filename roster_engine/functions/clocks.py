"""12-hour clock texts as minutes since midnight.

A clock is the whole text: hour 1-12 with an optional leading zero, ':',
minute 0-59 in one or two digits, one or more white spaces and AM or PM in
any case ('7:15 AM', '07:15 am', '12:05 PM'). Anything else ('7:15AM',
'13:00 PM', '0:15 AM', surrounding spaces) is not a clock and parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text 12-hour clock; groups are hour, minute and the AM/PM marker.
CLOCK_PATTERN = r"^(0?[1-9]|1[0-2]):([0-5]?[0-9])\s+([AaPp][Mm])\z"


def is_clock(text: Column) -> Column:
    """Whether the text is a clock; false for null."""
    return F.coalesce(text.rlike(CLOCK_PATTERN), F.lit(False))


def _parts(text: Column) -> tuple[Column, Column, Column]:
    """Hour text, minute and whether it is PM, of a text known to be a clock.

    They are cut out by place, since the pattern is slow to match and was matched already.
    """
    hour = F.substring_index(text, ":", 1)
    # Two characters after the colon: a one-digit minute brings a white space, which the cast drops.
    minute = F.substring(F.substring_index(text, ":", -1), 1, 2).try_cast("int")
    return hour, minute, F.substring(text, -2, 1).isin("P", "p")


def clock_parts(text: Column) -> tuple[Column, Column, Column, Column]:
    """Return (is_clock, hour 1-12, minute, is_pm) for a clock text column."""
    valid = is_clock(text)
    hour, minute, is_pm = _parts(text)
    return valid, F.when(valid, hour.try_cast("int")), F.when(valid, minute), F.when(valid, is_pm)


def parse_clock(text: Column) -> Column:
    """Minutes since midnight of a clock text, null when it is not a clock.

    '12:xx AM' is hour 0 and '12:xx PM' hour 12, so '12:30 PM' gives 750.
    """
    hour, minute, is_pm = _parts(text)
    hour24 = (hour.try_cast("int") % 12) + F.when(is_pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(is_clock(text), (hour24 * 60 + minute).cast("int"))


def format_clock(text: Column) -> Column:
    """Rewrite a clock text in the padded form '07:05 PM'; null if not a clock."""
    hour, minute, is_pm = _parts(text)
    return F.when(
        is_clock(text),
        F.concat(
            F.lpad(hour, 2, "0"),
            F.lit(":"),
            F.lpad(minute.cast("string"), 2, "0"),
            F.when(is_pm, F.lit(" PM")).otherwise(F.lit(" AM")),
        ),
    )


def clock_text(minutes: Column) -> Column:
    """Minutes since midnight as a padded clock text, '07:05 PM'."""
    hour = (F.floor(minutes / 60) + 11) % 12 + 1
    return F.format_string("%02d:%02d %s", hour, minutes % 60, F.when(minutes < 720, "AM").otherwise("PM"))


def shift_hours(start_min: Column, end_min: Column) -> Column:
    """Absolute clock difference in hours.

    The difference is taken without regard to order, so a shift from 10:00 PM
    to 2:00 AM counts 20 hours; that is how the published rosters count it.
    """
    return F.abs(end_min - start_min) / F.lit(60.0)
