"""Scans of the sign-up export, the shift catalog and the venue rules.

The export comes from a volunteer web site and is all text; reading it turns
null tokens into nulls and numeric text into numbers. The catalog and the
rules are read as they are. Both Parquet tables and the site's CSV export
are supported; CSV columns are bound by header name, so reordered or extra
columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_engine.config import NULL_TOKENS
from roster_engine.functions.text import null_if_token, to_double, to_int

# Columns of the sign-up export, in export order.
SIGNUP_EXPORT_COLUMNS: tuple[str, ...] = (
    "row_no",
    "task",
    "description",
    "quantity",
    "date",
    "start_time",
    "end_time",
    "hours_tracking",
    "email",
    "who",
    "first_name",
    "last_name",
    "spots_items",
    "assigners",
    "requester",
    "comment",
    "phone",
    "shirt_size",
    "signup_time_gmt",
    "checkin_time_gmt",
)

# Header of the volunteer site's CSV export and the column each one becomes.
SIGNUP_CSV_HEADERS: dict[str, str] = {
    "Task": "task",
    "Desc": "description",
    "Quantity": "quantity",
    "Date": "date",
    "Start Time": "start_time",
    "End Time": "end_time",
    "Hours tracking": "hours_tracking",
    "Email": "email",
    "Who": "who",
    "First Name": "first_name",
    "Last Name": "last_name",
    "Spots/Items": "spots_items",
    "Assigner(s)": "assigners",
    "Requester": "requester",
    "Comment": "comment",
    "Phone": "phone",
    "Shirt size": "shirt_size",
    "Signup Time (GMT)": "signup_time_gmt",
    "Check-in Time (GMT)": "checkin_time_gmt",
}

# Columns of the shift catalog, in catalog order.
CATALOG_COLUMNS: tuple[str, ...] = (
    "catalog_row",
    "task",
    "job_location",
    "date",
    "start_time",
    "end_time",
    "spots",
    "duration",
    "website_updated",
)

# Header of the organisers' shift sheet exported as CSV.
CATALOG_CSV_HEADERS: dict[str, str] = {
    "Task": "task",
    "Job Location": "job_location",
    "Date": "date",
    "Start Time": "start_time",
    "End Time": "end_time",
    "Spots": "spots",
    "Duration": "duration",
    "website updated": "website_updated",
}

_INT_COLUMNS = ("quantity", "spots_items")
_DOUBLE_COLUMNS = ("hours_tracking",)

# CSV options that keep quoted newlines, doubled quotes and padding spaces.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def table_path(root: str, name: str) -> str:
    """Where the Parquet table `name` lies under `root`; a file or a folder of part files."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table `name` stored under `root`."""
    return spark.read.parquet(table_path(root, name))


def spread_scan(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deal the rows round-robin over `partitions` partitions; None leaves the scan as it is.

    Worth asking for when a table is stored as one file with one row group,
    which a single task reads.
    """
    return df.repartition(partitions) if partitions else df


def type_signup_export(raw: DataFrame, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Give an all-text export its declared types.

    Text equal to a null token becomes null; quantity and spots_items become
    ints and hours_tracking a double, null where the text is not a number.
    Every other column keeps its text exactly, untrimmed.
    """
    tokens = tuple(null_tokens)
    cols = []
    for name in SIGNUP_EXPORT_COLUMNS:
        if name == "row_no":
            cols.append(F.col("row_no").cast("bigint").alias("row_no"))
            continue
        text = F.col(name).cast("string")
        typed = to_int(text) if name in _INT_COLUMNS else to_double(text) if name in _DOUBLE_COLUMNS else text
        cols.append(null_if_token(text, tokens, typed).alias(name))
    return raw.select(*cols)


def read_signup_export(
    spark: SparkSession, root: str, null_tokens: Iterable[str] = NULL_TOKENS, partitions: int | None = None
) -> DataFrame:
    """Read the `signup_export` Parquet table with its declared types (see `spread_scan` for `partitions`)."""
    return type_signup_export(spread_scan(load_table(spark, root, "signup_export"), partitions), null_tokens)


def read_shift_catalog(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Read the `shift_catalog` Parquet table as stored (see `spread_scan` for `partitions`)."""
    return spread_scan(load_table(spark, root, "shift_catalog").select(*CATALOG_COLUMNS), partitions)


def read_venue_rules(spark: SparkSession, root: str) -> DataFrame:
    """Read the `venue_rules` table: rule_order, keyword, job_location."""
    return load_table(spark, root, "venue_rules").select("rule_order", "keyword", "job_location")


def _read_headered_csv(spark: SparkSession, path: str, headers: dict[str, str], order_col: str) -> DataFrame:
    """A CSV file, or a folder of files continued in file-name order, bound by header name.

    `order_col` numbers the rows in source order: a multi-line CSV file is
    read by one task, so a row's place in its file is exact, and the file's
    name comes first. The numbers increase with gaps.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    missing = [h for h in headers if h not in raw.columns]
    if missing:
        raise ValueError(f"CSV export lacks columns: {', '.join(missing)}")
    named = raw.select(
        *[F.col(f"`{h}`").alias(name) for h, name in headers.items()],
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_place"),
    )
    # One row per file: where its rows start, and where they are to start.
    files = named.groupBy("_file").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.withColumn("_start", F.coalesce(F.sum(F.expr("_last - _first + 1")).over(before), F.lit(0)))
    placed = named.join(F.broadcast(starts.select("_file", "_first", "_start")), "_file")
    return placed.select(F.expr("_place - _first + _start").alias(order_col), *headers.values())


def read_signup_csv(
    spark: SparkSession, path: str, null_tokens: Iterable[str] = NULL_TOKENS, partitions: int | None = None
) -> DataFrame:
    """Read the volunteer site's CSV export by header name, with declared types."""
    bound = _read_headered_csv(spark, path, SIGNUP_CSV_HEADERS, "row_no")
    raw = bound.withColumns({c: F.lit(None).cast("string") for c in SIGNUP_EXPORT_COLUMNS if c not in bound.columns})
    return type_signup_export(spread_scan(raw, partitions), null_tokens)


def read_catalog_csv(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read the organisers' shift sheet exported as CSV, bound by header name.

    An empty task, venue or date is the empty text, as the sheet means it;
    every other empty field is null.
    """
    bound = spread_scan(_read_headered_csv(spark, path, CATALOG_CSV_HEADERS, "catalog_row"), partitions)
    shaped = {c: F.col(c) for c in CATALOG_COLUMNS} | {"spots": F.col("spots").try_cast("int").alias("spots")}
    shaped |= {c: F.coalesce(c, F.lit("")).alias(c) for c in ("task", "job_location", "date")}
    return bound.select(*[shaped[c] for c in CATALOG_COLUMNS])
