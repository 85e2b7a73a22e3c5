"""Live coverage while sign-ups stream in.

A new sign-up can change who holds a slot (an earlier first name takes the
place of a later one), but only within its own shift. So the shifts are dealt
into buckets, and a micro-batch assigns the slots of those buckets again that
its sign-ups fall into. Their sign-ups of all batches are read, in few columns;
the other buckets keep their assigned slots and stay unread. The
coverage table is then added up from the assigned slots of all buckets.

A replayed batch writes the same sign-ups to the same place and assigns the
same buckets again, so it ends with the same coverage. The first batch after
a start does so for every bucket, which also takes up changes of the catalog.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roster_engine.config import RunConfig
from roster_engine.functions.clocks import parse_clock
from roster_engine.functions.identity import packed_id
from roster_engine.operators import assign, clean, coverage, roster
from roster_engine.streaming.ingest import CLEANED, batch_path, export_stream, ingest_batch_writer

COVERAGE = "coverage"
# Tables that the stream keeps for itself: sign-ups by shift, distinct names, and assigned slots.
KEYED = "signups_by_shift"
NAMES = "names"
SITES = "assigned_slots"

BUCKETS = 64


def _bucket(*columns: str) -> Column:
    return F.pmod(F.hash(*columns), F.lit(BUCKETS)).alias("bucket")


def _write_batch(rows: DataFrame, root: str, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").partitionBy("bucket").parquet(batch_path(root, table, batch_id))


def _read_buckets(spark: SparkSession, root: str, table: str, like: DataFrame, buckets: list[int]) -> DataFrame:
    """Rows of some buckets from all batches; folders of other buckets are not opened."""
    schema = StructType(like.drop("bucket").schema.fields).add("batch_id", "long").add("bucket", "integer")
    found = spark.read.schema(schema).parquet(f"{root}/{table}")
    return found.where(F.col("bucket").isin(buckets))


def coverage_updater(
    spark: SparkSession, catalog: DataFrame, sink_root: str, config: RunConfig
) -> Callable[[DataFrame, int], None]:
    """The function that brings `sink_root/coverage` up to date after a batch was cleaned and written."""
    root, priority = sink_root.rstrip("/"), config.priority or assign.ALPHABETICAL
    keyed_catalog = assign.with_catalog_key(clean.clean_catalog(clean.annotate_catalog(catalog)))
    needed = dict.fromkeys([*assign.KEY_COLUMNS, "job_location", *assign.SITE_COLUMNS, "row_no", *priority])
    started = False

    def update(_batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        cleaned = spark.read.parquet(batch_path(root, CLEANED, batch_id))
        keyed = assign.with_signup_key(cleaned.withColumn("start_min", parse_clock(F.col("start_time"))))
        keyed = keyed.select(*needed, _bucket(*assign.KEY_COLUMNS))
        _write_batch(keyed, root, KEYED, batch_id)

        names = cleaned.select("who", _bucket("who")).distinct()
        met = _read_buckets(spark, root, NAMES, names, _buckets_of(names)) if batch_id else names.where("false")
        earlier = met.where(F.col("batch_id") < batch_id) if batch_id else met
        # A name is short, so one file a bucket is worth gathering them; else every task writes a file for each.
        _write_batch(names.join(earlier, "who", "left_anti").hint("rebalance", "bucket"), root, NAMES, batch_id)

        buckets = _buckets_of(keyed) if started else list(range(BUCKETS))
        signups = _read_buckets(spark, root, KEYED, keyed, buckets).drop("batch_id", "bucket")
        touched = _bucket(*assign.KEY_COLUMNS).isin(buckets)
        shifts = keyed_catalog.where(touched) if len(buckets) < BUCKETS else keyed_catalog
        pairs = assign.match_pairs(shifts, signups, priority, assign.SITE_COLUMNS).withColumn("bucket", _bucket(*assign.KEY_COLUMNS))
        slots = roster.site_rows(pairs, "bucket").drop("row_no").withColumn("id", packed_id(F.col("id")))
        writer = slots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
        writer.parquet(f"{root}/{SITES}")
        started = True

        everything = list(range(BUCKETS))
        assigned = spark.read.schema(slots.schema).parquet(f"{root}/{SITES}")
        report = coverage.coverage_report(assigned, _read_buckets(spark, root, NAMES, names, everything))
        report.write.mode("overwrite").parquet(f"{root}/{COVERAGE}")

    return update


def _buckets_of(rows: DataFrame) -> list[int]:
    return [row.bucket for row in rows.select("bucket").distinct().collect()]  # BUCKETS at most


def start_coverage_stream(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    rules: DataFrame,
    sink_root: str,
    checkpoint_dir: str,
    config: RunConfig = RunConfig(),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps `sink_root/coverage` current."""
    root = sink_root.rstrip("/")
    update = coverage_updater(spark, catalog, root, config)
    stream = export_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        ingest_batch_writer(rules, root, config, after_batch=update)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
