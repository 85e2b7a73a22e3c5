"""Continuous ingestion of sign-up export files into the cleaned sign-ups table.

Every derived value (venue, clocks, timestamp tokens, person id) is computed
per row, so the cleaned rows do not depend on how the input is cut into
micro-batches. Each micro-batch is written with `foreachBatch` into its own
folder named by the batch id, in overwrite mode: when a stopped query is
restarted, Spark replays the unfinished batch with the same id and input
and the replay replaces the partial output, so no row is lost or doubled.
Fatal rows go to a separate issues table in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roster_engine.config import RunConfig
from roster_engine.operators import clean, validate
from roster_engine.sources.tables import type_signup_export

CLEANED = "cleaned"
ISSUES = "issues"


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def read_stream_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table written by a stream's micro-batches (without the batch id)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}")
    return df.drop("batch_id")


def streamed_table(path: str) -> str:
    """A stream source for a table that may be one file or a folder of part files.

    A stream takes a plain path for a folder. The last letter as a pattern
    that only it fits makes Spark look up what is there.
    """
    return f"{path[:-1]}[{path[-1]}]"


def export_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming scan of the export's Parquet files: `source` is a folder of them, or a glob pattern."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def ingest_batch_writer(
    rules: DataFrame,
    sink_root: str,
    config: RunConfig,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function that cleans one micro-batch and writes it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = type_signup_export(batch, config.null_tokens)
        annotated = clean.annotate_signups(typed, rules)
        cleaned = clean.published_signups(clean.clean_signups(annotated, config.event))
        fatal = validate.signup_issues(annotated.where(annotated["_fatal"])).where("severity = 'fatal'")
        cleaned.write.mode("overwrite").parquet(batch_path(sink_root, CLEANED, batch_id))
        fatal.write.mode("overwrite").parquet(batch_path(sink_root, ISSUES, batch_id))
        if after_batch is not None:
            after_batch(batch, batch_id)

    return write


def start_signup_ingest(
    spark: SparkSession,
    source: str,
    rules: DataFrame,
    sink_root: str,
    checkpoint_dir: str,
    config: RunConfig = RunConfig(),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream; progress is kept in `checkpoint_dir`.

    With `available_now` the query processes what has arrived and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    stream = export_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(ingest_batch_writer(rules, sink_root, config)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
