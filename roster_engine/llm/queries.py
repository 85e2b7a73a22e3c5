"""The text-preparation jobs over a folder of Parquet tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import (
    collocations, fingerprints, licenses, line_index, mixing, neighbours, ngram_join, pieces, quality, token_files, toxicity, warc,
)
from .storage import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document: places, labels and a score."""
    return licenses.licenses_per_document(_table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records and read back: size, digest and type of each record."""
    return warc.archive_round_trip(_table(spark, folder, "pages"), scratch_path(spark, "archive"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them, as digests."""
    return pieces.piece_round_trip(_table(spark, folder, "documents"), pieces.model_path())


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written to packed files and read back: place, number and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, token_files.tokenizer_path())
    return token_files.summarize_token_files(spark, path)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is good, judged without marked examples."""
    return quality.quality_per_document(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones that are not held out."""
    return toxicity.toxicity_per_document(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited text, and how near they are."""
    return fingerprints.fingerprints_per_document(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every twentieth vector, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together, best first."""
    return collocations.collocations(_table(spark, folder, "documents"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when lines that ten or more documents share are dropped."""
    return line_index.line_report(_table(spark, folder, "documents"))


#: What `web_archive` returns, for DuckDB.
WEB_ARCHIVE_SQL = """
WITH payload AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), newest AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload_digest) END AS kept FROM payload
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN kept > page_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN kept > page_id THEN kept END AS refers_to
FROM newest
"""
