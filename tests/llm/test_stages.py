"""Stages that return whole documents: they keep any column, and every row is a document."""

import pytest
from pyspark.sql import functions as F

from roster_engine.llm.mixing import mix_documents
from roster_engine.llm.ngram_join import keep_one_of_each
from roster_engine.llm.quality import keep_good
from roster_engine.llm.toxicity import keep_civil

CLASHES = ["quality", "toxicity", "_plan", "_place", "place", "document", "key", "copy", "component_id", "ids", "n", "a.b"]


def stages(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet")
    return {"good": keep_good, "civil": lambda docs: keep_civil(docs, labels), "one": keep_one_of_each, "mixed": mix_documents}


@pytest.mark.parametrize("name", ["good", "civil", "one", "mixed"])
def test_columns_stay_as_they_are(spark, data_dir, name):
    stage = stages(spark, data_dir)[name]
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    marked = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHES])
    kept = stage(marked)
    assert kept.columns == marked.columns
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in stage(docs).collect()) and rows
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHES)
    assert stage(marked.where("false")).collect() == []


def test_quality_of_another_case(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumn("Quality", F.lit("A-grade"))
    assert {r.Quality for r in keep_good(docs).collect()} == {"A-grade"}


def test_repeated_ids_lose_no_text(spark):
    """Invented texts: one id stands on a copy and on a text of its own, another on equal rows."""
    text = lambda word: " ".join(f"{word}{i}" for i in range(20))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("c")), (4, None), (4, None), (5, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(str, kept)) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(1, text("a")), (2, text("b")), (3, text("c")), (4, None), (4, None), (5, "")]
    )
