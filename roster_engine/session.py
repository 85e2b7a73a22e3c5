"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; skew-join splitting is on.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roster_engine", **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings (plus `conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the session (`spark.checkpoint.dir` or the context's checkpoint
    directory). A local-mode session without one gets a fresh folder of its
    own; on a cluster the setting is required, because a machine-local folder
    is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roster-engine-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the checkpoint folder now and return it read back, so its plan runs once.

    Columns compress far better than a checkpoint's rows, and a reader opens only those it needs.
    A lost executor costs a new read and not a wrong result.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder that outlives the Spark application, for results and stream progress.

    This is the configured `spark.checkpoint.dir` itself. Spark adds a new
    folder below it for each application, which `checkpoint_root` returns and
    which only suits data that no later run needs. Without the setting, as in
    tests, both are the same.
    """
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder under the work root owned by one job over one source.

    The same job over the same source always gets the same folder, in every
    application, so a rerun replaces its earlier output and a restarted
    stream finds its progress. Files of a streamed source must not be
    rewritten in place: a stream reads each file name once.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark).rstrip('/')}/roster_engine/{job}/{tag}"
