"""A small hand-worked case: four shifts, six export lines.

Names and addresses are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from roster_engine.config import RunConfig
from roster_engine.operators import assign, people, validate
from roster_engine.plans.staffing import StaffingPlan
from roster_engine.sources.tables import type_signup_export
from tests.helpers import catalog_df, export_df, rules_df, rows_of

RULES = [(1, "North Field", "North Field"), (2, "Arena", "Arena"), (3, "Hotel", "Hotel")]

SHIFTS = [
    dict(catalog_row=0, task="Gate (Arena)", job_location="arena", date="2024/10/26", start_time="9:00 AM",
         end_time="11:30 AM", spots=2, duration="2:30:00", website_updated="x"),
    dict(catalog_row=1, task="Gate (Arena)", job_location="arena", date="2024/10/26", start_time="1:00 PM",
         end_time="3:00 PM", spots=2, duration="2:00:00", website_updated="x"),
    dict(catalog_row=2, task="Water (North Field)", job_location="North Field", date="2024/10/27",
         start_time="10:00 PM", end_time="2:00 AM", spots=1, duration="4:00:00", website_updated="x"),
    dict(catalog_row=3, task="Desk (Hotel)", job_location="Hotel", date="2024/10/27", start_time="12:00 PM",
         end_time="1:00 PM", spots=0, duration="1:00:00", website_updated="x"),
]


def signup(row_no, who, first, last, email, task, date, start, end, hours, spots, shirt, comment, stamp):
    return dict(row_no=row_no, who=who, first_name=first, last_name=last, email=email, task=task, date=date,
                start_time=start, end_time=end, hours_tracking=hours, spots_items=spots, shirt_size=shirt,
                comment=comment, signup_time_gmt=stamp)


EXPORT = [
    signup(0, "Zed Orr", "Zed", "Orr", "zed@example.org", "Gate (Arena)", "2024/10/26", "9:00 AM", "11:30 AM",
           "2.5", "1", "L", "early", "2024/09/01 08:00:00"),
    signup(1, "Ana Lee", "Ana", "Lee", "lee@example.org", "Gate (Arena)", "2024/10/26", "09:00 AM", "11:30 AM",
           "2.5", "1", "M", "z first", "2024/09/03 10:00:00"),
    signup(2, "Bo Lee", "Bo", "Lee", "lee@example.org", "Gate (Arena)", "2024/10/26", "9:00 AM", "11:30 AM",
           "2.5", "2", "M", None, "2024/09/02 12:00:00"),
    signup(3, "Ana Lee", "Ana", "Lee", "lee@example.org", "GATE (Arena)", "2024/10/26", "1:00 PM", "3:30 PM",
           None, "1", "S", "a second", "2024/09/04 09:00:00"),
    signup(4, "Kit", None, None, None, "Desk (Hotel)", "2024/10/27", "12:00 PM", "1:00 PM", "1.0", "1", None,
           None, "2024/09/05 07:00:00"),
    signup(5, None, None, None, None, "Water (North Field)", "2024/10/27", "10:00 PM", "2:00 AM", None, None,
           None, None, None),
]


@pytest.fixture(scope="module")
def plan(spark):
    export = type_signup_export(export_df(spark, EXPORT))
    return StaffingPlan(spark, export, catalog_df(spark, SHIFTS), rules_df(spark, RULES), RunConfig(event="Cup"))


def test_roster_in_order(plan):
    got = [
        (r.date, r.start_time, r.end_time, r.job_location, r.task, r.first_name, r.duration)
        for r in plan.roster.orderBy("position").collect()
    ]
    assert got == [
        ("2024/10/26", "09:00 AM", "11:30 AM", "Arena", "Gate (Arena)", "Ana", 2.5),
        ("2024/10/26", "09:00 AM", "11:30 AM", "Arena", "Gate (Arena)", "Bo", 2.5),
        ("2024/10/26", "01:00 PM", "03:30 PM", "Arena", "GATE (Arena)", "Ana", 2.5),
        ("2024/10/26", "01:00 PM", "03:00 PM", "Arena", "Gate (Arena)", None, 2.0),
        ("2024/10/27", "10:00 PM", "02:00 AM", "North Field", "Water (North Field)", None, 20.0),
    ]
    positions = [r.position for r in plan.roster.orderBy("position").collect()]
    assert positions == [1, 2, 3, 4, 5]


def test_coverage(plan):
    assert rows_of(plan.coverage_report()) == rows_of(
        plan.spark.createDataFrame(
            [
                ("2024/10/26", "Arena", 2, 3, 1, 4, 0.75),
                ("2024/10/27", "North Field", 0, 0, 1, 1, 0.0),
                ("All Days", "All Locations", 4, 3, 2, 5, 0.6),
            ],
            "date string, job_location string, u long, f long, o long, t long, p double",
        )
    )


def test_unmatched(plan):
    got = sorted(r.row_no for r in plan.unmatched.collect())
    assert got == [0, 4]
    reasons = {(r.job_location, r.reason): r.signups
               for r in assign.unmatched_by_reason(plan.pairs, plan.keyed_catalog).collect()}
    assert reasons == {("Arena", "shift_full"): 1, ("Hotel", "no_shift"): 1}


def test_person_reports(plan):
    report = plan.person_hours_report().orderBy("position").collect()
    got = [(r.first_name, r.last_name, r.hours_worked, r.num_shifts, r.comment) for r in report]
    assert got[3] == (" ", " ", 1.0, 1, "")
    assert sorted(got[:3]) == [
        ("Ana", "Lee", 2.5, 1, "z first\na second"),
        ("Bo", "Lee", 2.5, 1, ""),
        ("Zed", "Orr", 2.5, 1, "early"),
    ]
    avg = plan.workload_averages().first()
    assert (avg.avg_hours, avg.avg_shifts) == (2.125, 1.0)
    shirts = {r["size"]: r["count"] for r in plan.shirt_counts().collect()}
    assert shirts == {"L": 1, "M": 2, "S": 1}


def test_contacts_and_log(plan):
    contacts = {r.email: (r.first_name, r.signup_date) for r in plan.contact_list().collect()}
    assert contacts == {
        "zed@example.org": ("Zed", "2024/09/01"),
        "lee@example.org": ("Bo", "2024/09/02"),
        "NONE": (" ", "2024/09/05"),
    }
    log = [r.row_no for r in plan.signup_log().orderBy("position").collect()]
    assert log == [0, 2, 1, 3, 4]


def test_issues(plan):
    issues = {(r.record_no, r.rule, r.severity) for r in plan.issues.collect()}
    assert issues == {(4, "missing_email", "error"), (2, "multi_spot", "warning")}
    gate = plan.gate(strict=True).first()
    assert (gate.signup_fatal, gate.catalog_fatal, gate.passed) == (0, 0, True)


def test_fatal_rows_are_quarantined_and_stop_strict_runs(spark):
    bad = EXPORT + [
        signup(6, "Eve", "Eve", "Ray", "e@example.org", "Gate (arena)", "2024/10/26", "9:00 AM", "11:30 AM",
               "1", "1", "M", None, "2024/09/01 08:00:00"),
        signup(7, "Max", "Max", "Roe", "m@example.org", None, "2024/10/26", "13:00 PM", "7:15AM", "1", "1", "M",
               None, "2024/09/01"),
    ]
    plan = StaffingPlan(spark, type_signup_export(export_df(spark, bad)), catalog_df(spark, SHIFTS),
                        rules_df(spark, RULES))
    quarantined = {r.row_no: r.rules for r in validate.quarantined_signups(plan.annotated_signups).collect()}
    assert quarantined == {
        6: ["unknown_location"],
        7: ["null_task", "bad_start_time", "bad_end_time", "bad_signup_time"],
    }
    with pytest.raises(validate.ValidationError, match="2 fatal sign-up rows, 0 fatal catalog rows"):
        plan.gate(strict=True)
    assert sorted(r.row_no for r in plan.signups.collect()) == [0, 1, 2, 3, 4]


def test_catalog_pools_duplicate_keys(spark):
    shifts = SHIFTS + [dict(SHIFTS[0], catalog_row=9, task="GATE (ARENA)", end_time="12:00 PM", spots=1)]
    plan = StaffingPlan(spark, type_signup_export(export_df(spark, EXPORT)), catalog_df(spark, shifts),
                        rules_df(spark, RULES))
    dup = assign.catalog_duplicate_keys(plan.keyed_catalog).collect()
    assert [(r.catalog_rows, r.slots, r.distinct_end_times) for r in dup] == [(2, 3, 2)]
    filled = assign.slot_assignments(plan.matched).where(F.col("row_no").isNotNull())
    assert sorted(r.row_no for r in filled.collect()) == [0, 1, 2, 3]
    assert people.distinct_people(plan.signups).count() == 4
