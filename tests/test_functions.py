"""Column functions on small rows, including malformed ones."""

from pyspark.sql import functions as F

from roster_engine.functions import (
    fold_case,
    format_clock,
    null_if_token,
    parse_clock,
    person_id,
    shift_hours,
    timestamp_token,
    timestamp_token_count,
    title_case,
    to_double,
    to_int,
)
from roster_engine.config import NULL_TOKENS
from roster_engine.functions.clocks import CLOCK_PATTERN
from roster_engine.functions.text import NUMBER_PATTERN, case_fold_tables, has_two_tokens
from roster_engine.plans.staffing import StaffingPlan
from roster_engine.sources.tables import type_signup_export
from tests.helpers import catalog_df, export_df, rules_df


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_clock_valid_and_invalid(spark):
    values = ["12:00 AM", "12:00 PM", "7:15 am", "7:5 AM", "07:15 PM", "12:30 PM", "11:59  pm", "1:00\tAM",
              "0:15 AM", "13:00 PM", "7:15AM", " 7:15 AM", "7:15 AM ", "7:60 AM", "", None, "7:15 AM\n"]
    got = one_col(spark, values, parse_clock)
    assert got == [0, 720, 435, 425, 1155, 750, 1439, 60,
                   None, None, None, None, None, None, None, None, None]


def test_format_clock_pads_and_upper_cases(spark):
    got = one_col(spark, ["7:5 am", "12:00 PM", "07:15 pm", "bad", None], format_clock)
    assert got == ["07:05 AM", "12:00 PM", "07:15 PM", None, None]


def test_shift_hours_is_absolute(spark):
    df = spark.createDataFrame([(1320, 120), (435, 660), (600, 600)], "s int, e int")
    got = [r[0] for r in df.select(shift_hours(F.col("s"), F.col("e"))).collect()]
    assert got == [20.0, 3.75, 0.0]


def test_title_case_matches_word_rule(spark):
    values = ["meadow fields", "MEADOW FIELDS", "o'neil-park (east)", "2nd field", "straße", "", None, "café-bar"]
    got = one_col(spark, values, title_case)
    assert got == [v.title() if v is not None else None for v in values]


def test_fold_case_is_full_case_folding(spark):
    values = ["Straße", "STRASSE", "Café", "CAFÉ", "ΟΔΟΣ", "a  b", "ﬁne", "ᏸ", None]
    got = one_col(spark, values, fold_case)
    assert got == [v.casefold() if v is not None else None for v in values]
    assert got[0] == got[1] and got[2] == got[3]


def test_timestamp_tokens(spark):
    values = ["  2025/01/02 10:00:00", "2025/01/02", "2025/01/02 10:00:00 GMT", None, "   "]
    counts = one_col(spark, values, timestamp_token_count)
    firsts = one_col(spark, values, lambda c: timestamp_token(c, 0))
    seconds = one_col(spark, values, lambda c: timestamp_token(c, 1))
    assert counts == [2, 1, 3, 0, 0]
    assert firsts == ["2025/01/02", "2025/01/02", "2025/01/02", None, None]
    assert seconds == ["10:00:00", None, "10:00:00", None, None]


def test_numbers_and_null_tokens(spark):
    values = ["1", " 2 ", "+3", "-1", "2.5", "2.0", "x", "1e3", "N/A", "", None, ".5"]
    ints = one_col(spark, values, lambda c: to_int(null_if_token(c, NULL_TOKENS)))
    doubles = one_col(spark, values, lambda c: to_double(null_if_token(c, NULL_TOKENS)))
    assert ints == [1, 2, 3, -1, None, 2, None, None, None, None, None, None]
    assert doubles == [1.0, 2.0, 3.0, -1.0, 2.5, 2.0, None, None, None, None, None, 0.5]
    tokens = one_col(spark, ["NA", "na", " N/A", "null", "ok"], lambda c: null_if_token(c, NULL_TOKENS))
    assert tokens == [None, "na", " N/A", None, "ok"]


def test_person_id_is_sha256_of_joined_fields(spark):
    import hashlib

    df = spark.createDataFrame([("a@x.org", "Ana Lee", "Ana", " "), ("NONE", "Bö", " ", " ")], "e string, w string, f string, l string")
    got = [r[0] for r in df.select(person_id(F.col("e"), F.col("w"), F.col("f"), F.col("l"))).collect()]
    want = [hashlib.sha256(":".join(r).encode("utf-8")).hexdigest()
            for r in [("a@x.org", "Ana Lee", "Ana", " "), ("NONE", "Bö", " ", " ")]]
    assert got == want


def test_parse_day_accepts_unpadded_and_rejects_invalid(spark):
    import datetime

    from roster_engine.operators.schedule import parse_day

    values = ["2025/7/13", "2025/07/13", "2025/13/01", "2025/02/30", "2025-07-13", " 2025/7/13", None, "2025/1/6"]
    got = one_col(spark, values, parse_day)
    d = datetime.date
    assert got == [d(2025, 7, 13), d(2025, 7, 13), None, None, None, None, None, d(2025, 1, 6)]


def test_folding_replaces_every_character_with_a_longer_fold(spark):
    values = [f"A{ch}b{ch}" for table in case_fold_tables() for ch in table]
    assert len(values) > 100
    assert one_col(spark, values, fold_case) == [v.casefold() for v in values]


def test_title_case_of_plain_words_and_others_agree(spark):
    values = ["harbor inn", "  A  bC ", "HARBOR\tINN", "harbor-inn", "x\n", "i", "Éa bc", " "]
    assert one_col(spark, values, title_case) == [v.title() for v in values]


def test_white_space_and_long_numbers(spark):
    clocks = ["7:5\tam", "12:5\x0b\r\nPm", "1:59 \x0cAM", "07:05 p", "7:5:5 AM"]
    assert one_col(spark, clocks, parse_clock) == [425, 725, 119, None, None]
    assert one_col(spark, clocks, format_clock) == ["07:05 AM", "12:05 PM", "01:59 AM", None, None]
    numbers = ["000000012", "0000000012", "2147483647", "2147483648", "-2147483648", "999999999", "3.", "+.0", "12\n", "1 2"]
    assert one_col(spark, numbers, to_int) == [12, 12, 2147483647, None, None, 999999999, 3, 0, 12, None]
    stamps = ["a b", "\ta\n b\x0bc ", "a ", " a", "a b"]
    assert one_col(spark, stamps, has_two_tokens) == [True, True, False, False, False]
    assert one_col(spark, stamps, lambda c: timestamp_token(c, 1)) == ["b", "b", None, None, None]


def test_cleaning_matches_few_patterns_per_row(spark):
    """Each clock is matched once to find bad rows and twice to read it, and each number typed in one go."""
    export = export_df(spark, [{"row_no": 1, "who": "Ann"}])
    plan = StaffingPlan(spark, type_signup_export(export), catalog_df(spark, []), rules_df(spark, [(1, "Arena", "Arena")]))
    steps = plan.signups._jdf.queryExecution().optimizedPlan().toString()
    assert steps.count(CLOCK_PATTERN) <= 6
    assert steps.count(NUMBER_PATTERN) <= 9
