"""Column expressions: clocks, text normalisation, sign-up timestamps, ids."""

from roster_engine.functions.clocks import clock_parts, format_clock, parse_clock, shift_hours
from roster_engine.functions.identity import person_id
from roster_engine.functions.text import (
    fold_case,
    null_if_token,
    to_double,
    to_int,
    timestamp_token,
    timestamp_token_count,
    title_case,
)

__all__ = [
    "clock_parts",
    "fold_case",
    "format_clock",
    "null_if_token",
    "parse_clock",
    "person_id",
    "shift_hours",
    "timestamp_token",
    "timestamp_token_count",
    "title_case",
    "to_double",
    "to_int",
]
