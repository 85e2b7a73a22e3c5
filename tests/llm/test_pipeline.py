"""The corpus pipeline from raw documents to token ids."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    source = docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test-stage")
        assert docs.columns == source.columns, name
        counts.append(docs.count())
    assert source.count() > counts[0] > counts[1] > counts[2] > 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == counts[-1]
    assert encoded.join(docs.dropDuplicates(["doc_id"]).selectExpr("doc_id", "text wanted"), "doc_id").where("text <> wanted").count() == 0
