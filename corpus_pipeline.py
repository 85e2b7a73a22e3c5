"""From raw documents to token ids, in stages.

Low-quality and toxic documents go, one document of each group of near duplicates stays, the
sources are mixed to their weights, and the mix is encoded. Every stage's result is written
before the next one reads it, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm import mixing, ngram_join, pieces, quality, toxicity
from roster_engine.llm.storage import materialize


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs)


def civil_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likely toxic, as learned from the labelled ones."""
    return toxicity.keep_civil(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source gives its share of words."""
    return mixing.mix_documents(docs)


def encoded_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document, with the text that they decode to."""
    encoded = pieces.encode_pieces(docs.select("doc_id", "text"), pieces.model_path(), decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality", good_text),
    ("toxicity", civil_text),
    ("near duplicates", distinct_text),
    ("source mix", mixed_sources),
    ("piece ids", encoded_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
