"""Toxicity scores from a factorization machine over hashed terms.

A term is a word or the start of a word, which covers inflected forms. The machine adds
a weight per term and, for each pair of terms in a text, the product of their factors. It
so learns pairs such as an insult with the mention of a group, where neither word alone
says enough.

It is fitted on the driver, on a bounded sample of labelled texts, with the terms that
best tell the labels apart. Scoring is one pass over all whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scoring import keep_by_text_score, with_text_score
from .wordhash import ALPHANUMERIC, Words, iter_words

#: About as many labelled texts are used for fitting at most; they are drawn by a hash of their id.
SAMPLE_TEXTS = 16_000
#: Terms that the machine knows at most.
TERMS = 4096
FACTORS = 4
#: Terms with a lower chi-square are left out: among millions of rare words, some look telling by chance.
LEAST_CHI = 30
PREFIX_BYTES = (4, 5, 6)
TOXIC_FROM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights and factors, and the score without any term."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Scores of texts from (row, place of a term) pairs, each once."""
        return 1 / (1 + np.exp(-_raw_scores(self.weights, self.factors, self.bias, row, term, rows)[0]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_texts: int = SAMPLE_TEXTS,
) -> ToxicityModel:
    """Fit on the texts that have a label; rows without one, and null ids, are left out.

    A document with several labels is toxic if one of them is 1. Without any
    label, or with labels of one kind only, every text gets the same score.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    known = known.groupBy(id_column).agg((F.max(label_column) >= 1).cast("int").alias("label"))
    share = min(1.0, sample_texts / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 20))
    sample = F.broadcast(known.where(draw < int(share * (1 << 20))))  # about sample_texts rows at most
    source = docs.select(id_column, F.col(text_column).cast("string").alias("text")).join(sample, id_column)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in iter_words(batch.column(0), ALPHANUMERIC):
                hashes = _term_hashes(words)
                for a, b in zip(words.bounds, words.bounds[1:]):
                    found.append(np.unique(hashes[:, a:b]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["terms", "label"])

    rows = source.select("text", "label").mapInArrow(terms, "terms binary, label int").toArrow()
    lists = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in rows.column("terms")]
    return _fit(lists, rows.column("label").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The table with `toxicity` added, from 0 to 1, higher where toxic is likelier.

    A column of that name is replaced. Texts without known terms, and null or
    empty ones, get the score of no terms.
    """
    return with_text_score(docs, "toxicity", _scorer(model), text_column, ALPHANUMERIC)


def _scorer(model: ToxicityModel) -> Callable[[Words], np.ndarray]:
    table = np.zeros(1 << 20, dtype=bool)
    table[model.terms & np.uint32((1 << 20) - 1)] = True
    return lambda words: model.score(*_known_terms(words, model.terms, table), len(words.bounds) - 1)


def held_out() -> F.Column:
    """Whether a document is kept from fitting, for a fair test: one in four, by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_per_document(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out, its score, and 1 if the score is at least TOXIC_FROM."""
    model = fit_toxicity(docs, labels.where(~held_out()))
    toxic = (F.col("toxicity") >= TOXIC_FROM).cast("int")
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), toxic.alias("predicted")
    )


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not likely toxic, with their columns unchanged, whatever these are named.

    Each row is judged by its own text; null and empty ones have no toxic terms. Repeated rows
    stay or go together. An empty table stays empty.
    """
    model = fit_toxicity(docs, labels.where(~held_out()))
    return keep_by_text_score(docs, _scorer(model), lambda scores: scores < TOXIC_FROM, "text", ALPHANUMERIC)


def _term_hashes(words: Words) -> np.ndarray:
    """A row per kind of term, a column per word."""
    kinds = [words.hashes, *(words.prefix_hashes(n) for n in PREFIX_BYTES)]
    return np.stack(kinds).astype(np.uint32)


def _known_terms(words: Words, terms: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, place in `terms`) pairs of the terms that occur."""
    pairs = []
    for hashes in _term_hashes(words) if len(terms) else ():
        at = np.flatnonzero(table[hashes & np.uint32((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(terms, hashes[at]), len(terms) - 1)
        same = terms[place] == hashes[at]
        row = np.searchsorted(words.bounds, at[same], side="right") - 1
        pairs.append(row * len(terms) + place[same])
    found = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return np.divmod(found, max(1, len(terms)))


def _raw_scores(
    weights: np.ndarray, factors: np.ndarray, bias: float, row: np.ndarray, term: np.ndarray, rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text, and the sum of its terms' factors."""
    own = factors[term]
    sums = np.stack([np.bincount(row, own[:, f], rows) for f in range(factors.shape[1])], axis=1)
    squares = np.bincount(row, (own**2).sum(axis=1), rows)
    return bias + np.bincount(row, weights[term], rows) + ((sums**2).sum(axis=1) - squares) / 2, sums


def _fit(lists: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Choose terms by their chi-square with the label, then fit by full-batch gradient steps."""
    n, positive = len(labels), int(labels.sum())
    base = float(np.log((positive + 1) / (n - positive + 1)))
    none = ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), np.zeros((0, FACTORS)), base)
    if positive in (0, n):
        return none
    sizes = np.array([len(x) for x in lists])
    every, toxic = np.concatenate(lists), np.repeat(labels > 0, sizes)
    terms, counts = np.unique(every, return_counts=True)
    own, hits = np.unique(every[toxic], return_counts=True)
    both = np.zeros(len(terms))
    both[np.searchsorted(terms, own)] = hits
    expected = counts * positive / n
    chi = (both - expected) ** 2 / expected * (n / (n - positive))
    chi[(counts < 4) | (chi < LEAST_CHI)] = 0
    chosen = np.sort(np.argsort(-chi, kind="stable")[: min(TERMS, int((chi > 0).sum()))])
    if not len(chosen):
        return none
    known = terms[chosen]
    found = [np.flatnonzero(np.isin(known, own, assume_unique=True)) for own in lists]
    term, row = np.concatenate(found), np.repeat(np.arange(n), [len(f) for f in found])

    values = [np.zeros(len(chosen)), np.random.default_rng(7).normal(0, 0.01, (len(chosen), FACTORS)), np.array(base)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, 301):
        raw, sums = _raw_scores(*values, row, term, n)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / n
        at = error[row]
        slopes = at[:, None] * (sums[row] - values[1][term])
        gradients = [
            np.bincount(term, at, len(chosen)) + 1e-5 * values[0],
            np.stack([np.bincount(term, slopes[:, f], len(chosen)) for f in range(FACTORS)], axis=1) + 1e-4 * values[1],
            error.sum(),
        ]
        for i, g in enumerate(gradients):  # Adam
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g**2
            values[i] = values[i] - 0.05 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)
    return ToxicityModel(known, values[0], values[1], float(values[2]))
