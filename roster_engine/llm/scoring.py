"""Scoring and choosing rows by their text, without moving the other columns through Python one by one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import Words, iter_words


def with_text_score(
    docs: DataFrame, name: str, score: Callable[[Words], np.ndarray], text_column: str, word_bytes: np.ndarray
) -> DataFrame:
    """The table with `name` added, a double that `score` gives for each row's words; an old column of that name goes."""
    names = [c for c in docs.columns if c != name]
    places, at = [docs.columns.index(c) for c in names], docs.columns.index(text_column)
    schema = docs.select(names).withColumn(name, F.lit(None).cast("double")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(score(words) for words in iter_words(batch.column(at), word_bytes))])
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), pa.array(scores)], names=[*names, name])

    return docs.mapInArrow(add, schema)


def keep_by_text_score(
    docs: DataFrame, score: Callable[[Words], np.ndarray], wanted: Callable[[np.ndarray], np.ndarray],
    text_column: str, word_bytes: np.ndarray,
) -> DataFrame:
    """The rows whose text has a wanted score, with all columns as they are, whatever their names."""
    at = docs.columns.index(text_column)
    packed = docs.select(F.struct("*").alias("document"))  # the only column, so no name can be in the way

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = iter_words(batch.column(0).field(at), word_bytes)
            scores = np.concatenate([np.zeros(0), *(score(words) for words in texts)])
            yield batch.filter(pa.array(wanted(scores), pa.bool_()))

    return packed.mapInArrow(keep, packed.schema).select("document.*")
