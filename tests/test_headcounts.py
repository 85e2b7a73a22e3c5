"""Headcounts from summaries, staffing over time and a catalog made from the sign-up site, against plain loops.

All people and shifts are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from roster_engine.config import RunConfig
from roster_engine.operators import assign, headcounts, timeline
from roster_engine.plans.ingest import write_site_catalog
from roster_engine.plans.staffing import StaffingPlan
from roster_engine.sources import read_catalog_csv
from roster_engine.sources.tables import type_signup_export
from tests.helpers import export_df, rules_df

SLOTS = "id string, date string, job_location string, row_no long"


def test_summaries_count_people_over_any_days(spark):
    draw = random.Random(2)
    days = ["2025/07/05", "2025/07/06", "2025/07/12", "2025/7/13", "2025/02/30", None]
    rows = [(f"p{i % 70000}", draw.choice(days), draw.choice(["Arena", "Hotel"]), i) for i in range(90000)]
    rows += [(None, "2025/07/05", "Arena", None)] * 5
    summaries = headcounts.headcount_summaries(spark.createDataFrame(rows, SLOTS)).cache()
    assert summaries.select("bucket").distinct().count() == 3

    people = lambda keep: len({r[0] for r in rows if r[3] is not None and keep(r)})
    weekend = summaries.where(F.col("date").isin(days[:2]) & (F.col("job_location") == "Arena"))
    assert headcounts.count_people(weekend).first().volunteers == people(lambda r: r[1] in days[:2] and r[2] == "Arena")

    found = {(r.week, r.job_location): r.volunteers for r in headcounts.weekly_headcounts(summaries).collect()}
    weeks = {"2025/06/30": days[:2], "2025/07/07": days[2:3], "All Days": days}
    places = {"Arena": ["Arena"], "Hotel": ["Hotel"], "All Locations": ["Arena", "Hotel"]}
    assert found == {(w, p): people(lambda r: r[1] in weeks[w] and r[2] in places[p]) for w in weeks for p in places}


def test_nobody_counts_zero(spark):
    summaries = headcounts.headcount_summaries(spark.createDataFrame([], SLOTS))
    assert [tuple(r) for r in headcounts.weekly_headcounts(summaries).collect()] == [("All Days", "All Locations", 0)]


def test_periods_of_a_day_add_up(spark):
    draw = random.Random(5)
    clocks = ["6:00 AM", "9:30 AM", "12:00 PM", "5:45 PM", "11:00 PM", "12:15 AM"]
    minutes = dict(zip(clocks, [360, 570, 720, 1065, 1380, 15]))
    rows = [("d", draw.choice("xy"), draw.choice(clocks), draw.choice(clocks), draw.choice([None, 1])) for _ in range(200)]
    found = timeline.staffing_by_time(spark.createDataFrame(rows, "date string, job_location string, start_time string, end_time string, row_no long"))
    running = {}
    for _, place, start, end, person in rows:
        first, last = minutes[start], minutes[end] + 1440 * (minutes[end] < minutes[start])
        for minute in range(first, last):
            running.setdefault((place, minute), [0, 0])[person is None] += 1
    spread = {}
    for r in found.collect():
        spread |= {(r.job_location, m): [r.filled_slots, r.open_slots] for m in range(r.from_min, r.to_min)}
    assert spread == running


def test_a_run_can_start_from_the_site_alone(spark, scratch_dir):
    task = ["Gate, \"A\" (Arena)", "GATE, \"A\" (Arena)", "Desk (Hotel)", "Nowhere", None]
    rows = [
        dict(row_no=i, task=task[i % 5], date=[None, "2025/07/05"][i % 11 > 0], start_time="9:00 AM", end_time=["1:15 PM", "8:00 AM"][i % 2],
             who=[None, f"P{i}"][i % 3 > 0], signup_time_gmt="2025/05/01 10:00:00", spots_items="2")
        for i in range(100)
    ]
    export, rules = type_signup_export(export_df(spark, rows)), rules_df(spark, [(1, "Arena", "Arena"), (2, "Hotel", "Hotel")])
    catalog = write_site_catalog(StaffingPlan(spark, export, export, rules), scratch_dir)
    listed = [r for r in rows if r["date"] and r["row_no"] % 5 < 3]
    assert [(r.catalog_row, r.task, r.spots, r.duration) for r in catalog.orderBy("catalog_row").collect()] == [
        (1, task[1], sum(r["row_no"] % 5 < 2 for r in listed), "1:00:00"), (2, task[2], sum(r["row_no"] % 5 == 2 for r in listed), "4:15:00")
    ]
    sheet = read_catalog_csv(spark, f"{scratch_dir}/site_catalog/version-1")
    plan = StaffingPlan(spark, export, sheet, rules, RunConfig(priority=assign.FIRST_COME))
    assert {r.date for r in plan.unmatched.collect()} == {None}


def test_summaries_read_the_slots_once(spark, scratch_dir):
    rows = [("p1", "2025/07/05", "Arena", 1), ("p2", "2025/07/05", "Arena", 2), ("p1", "2025/07/05", "Arena", 3), ("p1", None, "Hotel", 4)]
    spark.createDataFrame(rows, SLOTS).write.parquet(f"{scratch_dir}/slots_once")
    summaries = headcounts.headcount_summaries(spark.read.parquet(f"{scratch_dir}/slots_once"))
    assert not [f for f in summaries.inputFiles() if "slots_once" in f]
    assert {(r.date, r.job_location, r.volunteers) for r in headcounts.count_people(summaries, "date", "job_location").collect()} == {
        ("2025/07/05", "Arena", 2), (None, "Hotel", 1)
    }
