"""Restarts and replays: streaming ingest, batch overwrite, and the strict gate.

Names and addresses are made up for the test.
"""

from __future__ import annotations

import csv
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roster_engine import queries
from roster_engine.config import RunConfig
from roster_engine.operators import clean
from roster_engine.operators.validate import ValidationError
from roster_engine.plans.staffing import StaffingPlan
from roster_engine.sources.tables import (
    SIGNUP_EXPORT_COLUMNS,
    type_signup_export,
)
from roster_engine.streaming.ingest import CLEANED, read_stream_table, start_signup_ingest
from tests.helpers import catalog_df, export_df, rows_of, rules_df
from tests.test_golden import EXPORT, RULES, SHIFTS

# Extra lines for a second file: a repeated line, a bad clock and a late sign-up.
MORE = [
    dict(row_no=10, who="Zed Orr", first_name="Zed", last_name="Orr", email="zed@example.org",
         task="Gate (Arena)", date="2024/10/26", start_time="9:00 AM", end_time="11:30 AM",
         hours_tracking="2.5", spots_items="1", signup_time_gmt="2024/09/01 08:00:00"),
    dict(row_no=11, who="Cy Park", first_name="Cy", last_name="Park", email="cy@example.org",
         task="Gate (Arena)", date="2024/10/26", start_time="13:00 PM", end_time="3:00 PM",
         hours_tracking="2", spots_items="1", signup_time_gmt="2024/09/06 09:30:00"),
    dict(row_no=12, who="Di Ng", first_name="Di", last_name="Ng", email="di@example.org",
         task="Water (North Field)", date="2024/10/27", start_time="10:00 PM", end_time="2:00 AM",
         hours_tracking="4", spots_items="1", signup_time_gmt="2024/10/28 01:00:00 GMT"),
]


def _write_export_file(rows: list[dict], path: str) -> None:
    columns = {
        c: pa.array([r.get(c) for r in rows], pa.int64() if c == "row_no" else pa.string())
        for c in SIGNUP_EXPORT_COLUMNS
    }
    pq.write_table(pa.table(columns), path)


def _batch_cleaned(spark, rows):
    plan = StaffingPlan(
        spark, type_signup_export(export_df(spark, rows)), catalog_df(spark, SHIFTS), rules_df(spark, RULES),
        RunConfig(event="Cup"),
    )
    return clean.published_signups(plan.signups)


def test_stream_restart_loses_and_repeats_nothing(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    sink = os.path.join(scratch_dir, "sink")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    rules = rules_df(spark, RULES)

    def run():
        query = start_signup_ingest(
            spark, source, rules, sink_root=sink, checkpoint_dir=checkpoint,
            config=RunConfig(event="Cup"), max_files_per_trigger=1,
        )
        query.awaitTermination()

    _write_export_file(EXPORT, os.path.join(source, "part-a.parquet"))
    run()
    first = read_stream_table(spark, sink, CLEANED).count()
    _write_export_file(MORE, os.path.join(source, "part-b.parquet"))
    run()
    run()  # nothing new: a restart must not repeat a batch

    got = read_stream_table(spark, sink, CLEANED).select(*clean.SIGNUP_COLUMNS)
    want = _batch_cleaned(spark, EXPORT + MORE)
    assert first == _batch_cleaned(spark, EXPORT).count()
    assert rows_of(got) == rows_of(want)


def test_streams_read_tables_of_several_files(spark, scratch_dir):
    """A table as a folder of part files, streamed, then continued with another part."""
    folder = os.path.join(scratch_dir, "season")
    export = os.path.join(folder, "signup_export.parquet")
    os.makedirs(export)
    catalog_df(spark, SHIFTS).write.parquet(os.path.join(folder, "shift_catalog.parquet"))
    rules_df(spark, RULES).write.parquet(os.path.join(folder, "venue_rules.parquet"))
    _write_export_file(EXPORT[:3], os.path.join(export, "part-0.parquet"))
    _write_export_file(EXPORT[3:], os.path.join(export, "part-1.parquet"))
    assert queries.signup_stream_ingest(spark, folder).count() == 5
    _write_export_file(MORE, os.path.join(export, "part-2.parquet"))
    assert rows_of(queries.signup_stream_ingest(spark, folder)) == rows_of(queries.signup_ingest(spark, folder))
    assert rows_of(queries.coverage_stream(spark, folder)) == rows_of(queries.coverage_report(spark, folder))


def test_many_venue_rules(spark):
    rules = [(i, f"({i})", f"Place {i}") for i in range(1500)] + [(1500, "Gate", "Late rule")]
    export = type_signup_export(export_df(spark, [dict(EXPORT[0], row_no=i, task=f"Gate ({i})") for i in (0, 77, 1499, 1500)]))
    found = clean.with_venue(export, rules_df(spark, rules)).select("row_no", "_venue").collect()
    assert dict(map(tuple, found)) == {0: "Place 0", 77: "Place 77", 1499: "Place 1499", 1500: "Late rule"}
