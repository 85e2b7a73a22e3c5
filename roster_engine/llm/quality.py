"""Text quality from weak labels: no marked examples are needed.

Heuristic labellers look at a text and vote good, bad or nothing. They overlap and err, so
expectation-maximisation estimates how far each can be trusted, from how their votes fall
together over the whole corpus. A text is good, or it has one of several faults, one for each
labeller; so two labellers that never agree can both be right. The votes then give each text a probability of being good. Those
probabilities train a linear scorer over hashed word shapes, which also judges texts on
which the labellers are silent or split.

The whole corpus is counted by vote pattern, a few hundred rows. The scorer is fitted on the
driver, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scoring import keep_by_text_score, with_text_score
from .wordhash import SPACED, Words, iter_words, mix, split_words

#: About as many texts are used for fitting the scorer at most; they are drawn by a hash of their id.
SAMPLE_TEXTS = 8000
FEATURES = 1024
GOOD_FROM = 0.5

#: Measure: (a text votes good up to here, bad from here). Texts between abstain.
#: A labeller that only looks for one fault never votes good, as its silence says little of other faults.
LABELLERS = {
    "capitals": (-1.0, 0.30),  # share of A-Z among ASCII letters
    "symbols": (-1.0, 0.04),  # share of bytes that are rare in prose
    "repeats": (-1.0, 0.10),  # share of words equal to the one before
    "long_words": (0.80, 0.92),  # share of words of over three characters; prose has many short ones
    "marks_per_word": (0.35, 0.60),  # punctuation marks for each word
}
#: Shorter texts get no votes, as shares of few words say little; the scorer that others trained judges them.
LEAST_WORDS = 20
#: A text's score is drawn towards the share of good texts as if that had been seen in so many more words.
PRIOR_WORDS = 5

_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|!<>{}[]=+~^@_\\"))
_MARKS = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))
#: The kind of each byte, as a byte itself: small letters a, capitals 1 (word hashes ignore case), digits 0.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[[*range(97, 123), *range(128, 256)]] = ord("a")
_SHAPE[65:91] = 1
_SHAPE[48:58] = ord("0")
#: By a byte and the next: whether a character starts there. Those of scripts that put no spaces between words are
#: left out (Thai to Myanmar, Khmer, Chinese and Japanese), as what stands between two spaces is no word there.
_STARTS = np.repeat(np.arange(256) & 0xC0 != 0x80, 256)
for _first, _last in ("\u0e00\u107f", "\u1780\u17ff", "\u3000\u9fff"):
    _STARTS[int.from_bytes(_first.encode()[:2]) : int.from_bytes(_last.encode()[:2]) + 1] = False


@dataclass(frozen=True)
class QualityModel:
    """How labellers vote on each kind of text (kind 0 is good), how common each kind is, and the scorer."""

    vote_shares: np.ndarray
    kind_shares: np.ndarray
    weights: np.ndarray
    bias: float

    def kinds(self, votes: np.ndarray) -> np.ndarray:
        """Probability of each kind, from votes alone (rows of 0 bad, 1 good, 2 none)."""
        odds = np.log(self.vote_shares[:, np.arange(votes.shape[1]), votes]).sum(axis=2) + np.log(self.kind_shares)[:, None]
        shares = np.exp(odds - odds.max(axis=0))
        return shares / shares.sum(axis=0)

    def score(self, words: Words) -> np.ndarray:
        """Probability that each text is good, 0 for texts without words."""
        n = np.diff(words.bounds)
        usual = np.log(self.kind_shares[0] / (1 - self.kind_shares[0]))
        raw = shape_features(words) @ self.weights + self.bias
        raw = (n * np.clip(raw, -30, 30) + PRIOR_WORDS * usual) / (n + PRIOR_WORDS)
        return np.where(n > 0, 1 / (1 + np.exp(-raw)), 0.0)


def measures(words: Words) -> np.ndarray:
    """One row per labeller, one column per text."""
    total = lambda table: _sums(table[words.data].astype(np.int64), words.offsets)
    n = np.maximum(1, np.diff(words.bounds))
    again = np.zeros(len(words.hashes), dtype=np.int64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
    return np.stack(
        [
            total(_UPPER) / np.maximum(1, total(_LETTER)),
            total(_SYMBOLS) / np.maximum(1, np.diff(words.offsets)),
            _sums(again, words.bounds) / n,
            _sums((_lengths(words) > 3).astype(np.int64), words.bounds) / n,
            total(_MARKS) / n,
        ]
    )


def votes(words: Words) -> np.ndarray:
    """Per text, each labeller's vote: 0 bad, 1 good, 2 none."""
    found = measures(words).T
    good, bad = np.array(list(LABELLERS.values())).T
    return np.where(found <= good, 1, np.where(found >= bad, 0, 2))


def long_enough(words: Words) -> np.ndarray:
    return np.diff(words.bounds) >= LEAST_WORDS


def shape_features(words: Words) -> np.ndarray:
    """Per text, the share of its words in each hashed class of shape and length.

    A shape keeps the kinds of characters in order, runs joined: `Ab, c!!` has a capital, small letters and a comma, then small letters and a mark.
    Words equal to the one before make up a class of their own.
    """
    kinds = _SHAPE[words.data]
    keep = np.ones(len(kinds), dtype=bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[words.offsets[:-1][words.offsets[:-1] < len(kinds)]] = True
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    shapes = split_words(0, kinds[keep], offsets, SPACED).hashes
    again = np.zeros(len(shapes), dtype=np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    length = np.digitize(_lengths(words), [4, 13]).astype(np.uint64)
    place = (mix(np.where(again == 1, again, shapes + length)) % np.uint64(FEATURES)).astype(np.int64)
    counts, rows = np.diff(words.bounds), len(words.bounds) - 1
    row = np.repeat(np.arange(rows), counts)
    table = np.bincount(row * FEATURES + place, minlength=rows * FEATURES).reshape(rows, FEATURES)
    return np.sqrt(table / np.maximum(1, counts)[:, None])


def fit_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_texts: int = SAMPLE_TEXTS
) -> QualityModel:
    """Estimate the labellers over all texts, then fit the scorer on a sample of them.

    Texts under LEAST_WORDS words get no votes. An empty table gives a model that finds every text good.
    """
    source = docs.select(F.xxhash64(F.col(id_column)).alias("draw"), F.col(text_column).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [votes(words)[long_enough(words)] for words in iter_words(batch.column(0))]
            if own and sum(map(len, own)):
                patterns, n = np.unique(np.concatenate(own), axis=0, return_counts=True)
                names = ["".join(map(str, p)) for p in patterns.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(n)], names=["pattern", "n"])

    counted = source.select("text").mapInArrow(count, "pattern string, n bigint").groupBy("pattern").agg(F.sum("n"))
    rows = sorted(tuple(r) for r in counted.collect())  # at most 3 ** len(LABELLERS)
    if not rows:
        return replace(_start(), bias=5.0)
    patterns, n = np.array([[int(c) for c in p] for p, _ in rows]), np.array([c for _, c in rows], dtype=float)
    voted = _estimate(patterns, n)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in iter_words(batch.column(0)):
                full = long_enough(words)
                table = shape_features(words)[full].astype(np.float32)
                columns = [pa.array([x.tobytes() for x in table], pa.binary()), pa.array(voted.kinds(votes(words)[full])[0])]
                yield pa.RecordBatch.from_arrays(columns, names=["features", "good"])

    share = min(1.0, sample_texts / n.sum())
    sample = source.where(F.pmod("draw", F.lit(1 << 20)) < int(share * (1 << 20))).select("text")
    table = sample.mapInArrow(features, "features binary, good double").toArrow()
    x = np.frombuffer(b"".join(table.column("features").to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
    weights, bias = _fit(x, table.column("good").to_numpy())
    return replace(voted, weights=weights, bias=bias)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The table with `quality` added: the probability that the text is good.

    A column of that name is replaced. Null texts and texts without words get 0.
    """
    return with_text_score(docs, "quality", model.score, text_column, SPACED)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose text is likely good, with their columns unchanged, whatever these are named.

    Each row is judged by its own text. Null texts and texts without words go. Repeated rows stay or go
    together. An empty table stays empty.
    """
    return keep_by_text_score(docs, fit_quality(docs).score, lambda scores: scores >= GOOD_FROM, "text", SPACED)


def quality_per_document(docs: DataFrame) -> DataFrame:
    """Per document: the probability that its text is good, and whether it is kept."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= GOOD_FROM).alias("kept"))


def _lengths(words: Words) -> np.ndarray:
    """Characters of each word."""
    pairs = words.data.astype(np.uint16) << 8
    pairs[:-1] |= words.data[1:]
    before = np.concatenate([[0], np.cumsum(_STARTS[pairs])])
    return before[words.end] - before[words.start]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _start() -> QualityModel:
    """A first guess: every fault is seen by its own labeller, which is rarely wrong about good texts."""
    n = len(LABELLERS)
    shares = np.tile([0.05, 0.5, 0.45], (n + 1, n, 1))
    shares[0] = [0.002, 0.5, 0.498]
    shares[np.arange(1, n + 1), np.arange(n)] = [0.8, 0.1, 0.1]
    return QualityModel(shares, np.array([0.9] + [0.1 / n] * n), np.zeros(FEATURES), 0.0)


def _estimate(patterns: np.ndarray, n: np.ndarray) -> QualityModel:
    """Expectation-maximisation over vote patterns and how often each occurs.

    Votes alone cannot tell a fault that one labeller sees from a labeller that
    errs. So the share of bad votes on good texts is drawn to the first guess, by
    as many made-up good texts as there are texts.
    """
    model = start = _start()
    for _ in range(100):
        weights = model.kinds(patterns) * n
        seen = np.stack([weights @ (patterns == vote) for vote in range(3)], axis=2)
        # One more made-up text for each kind keeps shares above 0.
        shares = (seen + start.vote_shares) / (weights.sum(axis=1) + 1)[:, None, None]
        wrong = (seen[0, :, 0] + n.sum() * start.vote_shares[0, :, 0]) / (weights[0].sum() + n.sum())
        shares[0, :, 1:] *= ((1 - wrong) / shares[0, :, 1:].sum(axis=1))[:, None]
        shares[0, :, 0] = wrong
        kinds = weights.sum(axis=1) + start.kind_shares
        model = replace(model, vote_shares=shares, kind_shares=kinds / kinds.sum())
    return model


def _fit(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by full-batch Adam steps."""
    values = np.zeros(x.shape[1] + 1, dtype=np.float32)
    first, second = np.zeros_like(values), np.zeros_like(values)
    good = good.astype(np.float32)
    for step in range(1, 121 if len(x) else 1):
        error = (1 / (1 + np.exp(-np.clip(x @ values[:-1] + values[-1], -30, 30))) - good) / len(x)
        slope = np.append(error @ x + 1e-5 * values[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return values[:-1].astype(np.float64), float(values[-1])
