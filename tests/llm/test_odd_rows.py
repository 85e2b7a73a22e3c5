"""Every text operator over odd rows: nulls, empty and very long texts, repeats, other columns of the same names."""

import pytest

from roster_engine.llm import fingerprints, licenses, mixing, ngram_join, pieces, quality, token_files, toxicity
from roster_engine.llm.storage import scratch_path

SCHEMA = "doc_id long, text string, source string, score string, quality string, toxicity int, size string, ids string"
LONG = " ".join(f"word{i % 977} and" for i in range(60_000))
TEXTS = [None, "", " \t\n", "one", "one", "Released under the MIT License.", "naïve ﬁancée 😀\x00 x  y ", LONG, "a " * 40]


def token_files_round_trip(docs):
    path = scratch_path(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, path, token_files.tokenizer_path())
    return token_files.summarize_token_files(docs.sparkSession, path)


def toxicity_without_labels(docs):
    return toxicity.toxicity_per_document(docs, docs.sparkSession.createDataFrame([], "doc_id long, toxic int"))


OPERATORS = {
    "fingerprints": fingerprints.fingerprints_per_document,
    "licenses": licenses.licenses_per_document,
    "mix": mixing.mix_report,
    "near duplicates": ngram_join.near_duplicates,
    "pieces": lambda docs: pieces.piece_round_trip(docs, pieces.model_path()),
    "quality": quality.quality_per_document,
    "token files": token_files_round_trip,
    "toxicity": toxicity_without_labels,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(spark, name):
    rows = [(i, text, None if i % 3 else "s", "x", "y", 1, "z", "w") for i, text in enumerate(TEXTS)]
    rows += [rows[3], (None, "no id", "s", "x", "y", 1, "z", "w")]
    found = OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in found if r["doc_id"] is not None) == sorted([*range(len(TEXTS)), 3])
    assert len(found) == len(rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []
