"""Builders of small input tables for tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from roster_engine.sources.tables import CATALOG_COLUMNS, SIGNUP_EXPORT_COLUMNS

EXPORT_SCHEMA = ", ".join(
    f"{c} bigint" if c == "row_no" else f"{c} string" for c in SIGNUP_EXPORT_COLUMNS
)
CATALOG_SCHEMA = ", ".join(
    "catalog_row bigint" if c == "catalog_row" else ("spots int" if c == "spots" else f"{c} string")
    for c in CATALOG_COLUMNS
)
RULES_SCHEMA = "rule_order int, keyword string, job_location string"


def export_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw export rows; missing columns are null."""
    full = [tuple(r.get(c) for c in SIGNUP_EXPORT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, EXPORT_SCHEMA)


def catalog_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [tuple(r.get(c) for c in CATALOG_COLUMNS) for r in rows]
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def rules_df(spark: SparkSession, rules: list[tuple[int, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, RULES_SCHEMA)


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    """Rows as sorted tuples, order-insensitive and float-tolerant."""
    out = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
