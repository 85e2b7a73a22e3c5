"""The coverage stream: batch by batch, with restarts, against the report over all sign-ups so far."""

import glob
import os
import time

from roster_engine.config import RunConfig
from roster_engine.plans.staffing import StaffingPlan
from roster_engine.sources.tables import type_signup_export
from roster_engine.streaming.coverage import COVERAGE, NAMES, SITES, start_coverage_stream
from tests.helpers import catalog_df, export_df, rows_of, rules_df
from tests.test_follow_up import made_up_season
from tests.test_restart import _write_export_file


def test_each_batch_updates_its_own_shifts(spark, scratch_dir):
    source, sink = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "sink")
    os.makedirs(source)
    export, shifts = made_up_season()
    catalog, rules = catalog_df(spark, shifts), rules_df(spark, [(1, "Arena", "Arena"), (2, "Hotel", "Hotel")])

    def run():
        start_coverage_stream(
            spark, source, catalog, rules, sink, os.path.join(scratch_dir, "checkpoint"), max_files_per_trigger=1
        ).awaitTermination()
        return rows_of(spark.read.parquet(f"{sink}/{COVERAGE}"))

    def report(rows):
        return rows_of(StaffingPlan(spark, type_signup_export(export_df(spark, rows)), catalog, rules, RunConfig()).coverage_report())

    _write_export_file(export[:200], os.path.join(source, "a.parquet"))
    assert run() == report(export[:200])

    one_shift = [r for r in export[200:] if (r["task"], r["date"], r["start_time"]) == ("Gate (Arena)", "2025/07/05", "9:00 AM")]
    rest = [r for r in export[200:] if r not in one_shift]
    _write_export_file(rest, os.path.join(source, "b.parquet"))
    _write_export_file(one_shift, os.path.join(source, "c.parquet"))
    later = time.time() + 10
    os.utime(os.path.join(source, "c.parquet"), (later, later))  # read after b
    assert run() == report(export)
    files = {path: os.path.getmtime(path) for path in glob.glob(f"{sink}/{SITES}/*/*.parquet")}
    latest = max(files.values())
    written_last = {os.path.dirname(path) for path, time in files.items() if time > latest - 0.2}
    assert len({os.path.dirname(path) for path in files}) > 3 and len(written_last) == 1
    assert run() == report(export)  # nothing new


def test_names_are_stored_in_one_file_a_bucket(spark, scratch_dir):
    """However many tasks find them, so that the number of files does not grow with the sign-ups."""
    source, sink = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "sink")
    os.makedirs(source)
    export, shifts = made_up_season()
    _write_export_file([r | {"who": f"Made-up Name {i}"} for i, r in enumerate(export)], os.path.join(source, "a.parquet"))
    catalog, rules = catalog_df(spark, shifts), rules_df(spark, [(1, "Arena", "Arena"), (2, "Hotel", "Hotel")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        start_coverage_stream(spark, source, catalog, rules, sink, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = glob.glob(f"{sink}/{NAMES}/*/*/*.parquet")
    assert len(files) > 3 and len({os.path.dirname(path) for path in files}) == len(files)
