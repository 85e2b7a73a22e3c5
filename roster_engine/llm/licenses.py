"""Licence statements in texts: exact phrases, and passages that contain a template.

The second part is an exact set-similarity join of text blocks with templates. For a
template of n words the blocks are all runs of n + n // 4 + 1 words, wherever they start,
so its words must stand close together but may be interrupted, wrapped or out of order. A
block matches when it holds at least `threshold` of the template's distinct words. Template
words are ordered by how often they occur in the whole corpus, rarest first. Three filters
then leave few blocks to compare, and lose none:

- prefix: a matching block holds one of the template's rarest words, because
  fewer than |T| - ceil(threshold * |T|) + 1 of its words may be missing;
- length: it has at least ceil(threshold * |T|) words;
- position: a block is compared from the rarest word that it holds, so the search
  around a word ends at the next rarer one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .wordhash import ALPHANUMERIC, Words, iter_words

#: Phrases that state a licence when their words stand one after another.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual notices of each licence. Order and case of their words do not matter.
TEMPLATES = {
    "mit": (
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ),
    "apache-2": (
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at "
        "http www apache org licenses license 2 0",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ),
    "cc-by-nc": ("licensed under cc by nc 4 0", "creative commons attribution noncommercial license"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "creative commons attribution sharealike license"),
    "gpl-3": (
        "licensed under the gnu general public license version 3",
        "redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 3 of the license",
    ),
    "mpl-2": ("subject to the terms of the mozilla public license version 2 0",),
    "all-rights-reserved": ("all rights reserved",),
}

THRESHOLD = 0.9

SPANS = "array<struct<label:string,kind:string,first_word:bigint,last_word:bigint,containment:double>>"


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per document: id, n_words, and `spans`, every licence statement found.

    A span has its label, its kind (`phrase` or `template`), its first and last
    word (from 0) and the share of the template that it holds, 1 for a phrase.
    Words are runs of ASCII letters and digits and of characters beyond ASCII;
    A-Z count as a-z. A null or empty text has no words and no spans. Repeated
    rows are scanned one by one. Other columns are not read.
    """
    source = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    plan = _TemplatePlan(templates, threshold, _word_counts(source, templates))
    phrase_list = [(_hashes(text), label) for text, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans = [], []
            for words in iter_words(batch.column(1), ALPHANUMERIC):
                n_words.append(np.diff(words.bounds))
                found = _phrase_spans(words, phrase_list) + plan.spans(words)
                own: list[list[dict]] = [[] for _ in n_words[-1]]
                for row, span in sorted(found, key=lambda x: (x[0], x[1]["first_word"], x[1]["label"])):
                    own[row].append(span)
                spans.extend(own)
            counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, _SPANS_ARROW)],
                names=["id", "n_words", "spans"],
            )

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, n_words bigint, spans {SPANS}").withColumnRenamed("id", id_column)


def licenses_per_document(docs: DataFrame) -> DataFrame:
    """Per document: word count, phrase places with their first and last start, labels and a score.

    `base_labels` come from the phrases alone, `labels` from the templates too.
    The score is the largest share of a notice that the text holds, from the threshold up to 1, or 0 without any.
    """
    found = scan_licenses(docs)
    base = F.filter("spans", lambda s: s.kind == "phrase")
    starts = F.transform(base, lambda s: s.first_word)
    best = F.array_max(F.transform("spans", lambda s: s.containment))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(F.col("spans")).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"),
    )


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")


_SPANS_ARROW = pa.list_(
    pa.struct(
        [
            ("label", pa.string()),
            ("kind", pa.string()),
            ("first_word", pa.int64()),
            ("last_word", pa.int64()),
            ("containment", pa.float64()),
        ]
    )
)


def _hashes(text: str) -> np.ndarray:
    return next(iter_words(pa.array([text]), ALPHANUMERIC)).hashes


def _word_counts(source: DataFrame, templates: Mapping[str, tuple[str, ...]]) -> dict[int, int]:
    """How often each template word occurs in all texts; as many rows as the templates have words."""
    vocabulary = np.unique(np.concatenate([_hashes(t) for texts in templates.values() for t in texts]))
    is_known = _HashFilter(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for words in iter_words(batch.column(0), ALPHANUMERIC):
                hits = words.hashes[is_known.places(words.hashes)]
                totals += np.bincount(np.searchsorted(vocabulary, hits), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(vocabulary)), pa.int32()), pa.array(totals)], names=["word", "n"]
        )

    rows = source.select("text").mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r["word"]: r["n"] for r in rows.collect()}
    return {int(h): counts.get(i, 0) for i, h in enumerate(vocabulary)}


class _HashFilter:
    """Places of a few hashes in a long array, through a table of their low bits."""

    def __init__(self, wanted: np.ndarray) -> None:
        self.wanted = np.sort(wanted)
        self.table = np.zeros(1 << 16, dtype=bool)
        self.table[self.wanted & np.uint64(0xFFFF)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.table[hashes & np.uint64(0xFFFF)])
        return maybe[np.isin(hashes[maybe], self.wanted)]


def _phrase_spans(words: Words, phrases: list[tuple[np.ndarray, str]]) -> list[tuple[int, dict]]:
    found, h = [], words.hashes
    for phrase, label in phrases:
        n = len(phrase)
        at = np.flatnonzero(h[: max(0, len(h) - n + 1)] == phrase[0])
        for k in range(1, n):
            at = at[h[at + k] == phrase[k]]
        rows = np.searchsorted(words.bounds, at, side="right") - 1
        for i, row in zip(at.tolist(), rows.tolist()):
            first = i - int(words.bounds[row])
            if i + n <= words.bounds[row + 1]:
                found.append((row, _span(label, "phrase", first, first + n - 1, 1.0)))
    return found


def _span(label: str, kind: str, first: int, last: int, containment: float) -> dict:
    return {"label": label, "kind": kind, "first_word": first, "last_word": last, "containment": containment}


class _Template:
    """A template's words, numbered from the rarest on, and how many of them a block of `block` words must hold."""

    def __init__(self, label: str, text: str, threshold: float, counts: dict[int, int]) -> None:
        hashes = _hashes(text).tolist()
        self.label = label
        self.places = {h: n for n, h in enumerate(sorted(set(hashes), key=lambda h: (counts[h], h)))}
        self.needed = math.ceil(threshold * len(self.places) - 1e-9)
        self.block = len(hashes) + len(hashes) // 4 + 1

    def best_block(self, hashes: np.ndarray, low: int, high: int, i: int) -> tuple[int, int, int] | None:
        """Of the blocks in low..high where word i is the rarest: most words held, first and last of them."""
        own = self.places[int(hashes[i])]
        low, high = max(low, i - self.block + 1), min(high, i + self.block)
        if high - low < self.needed:
            return None
        near = [(k, self.places[h]) for k, h in enumerate(hashes[low:high].tolist(), low) if h in self.places]
        after = max((n + 1 for n, (k, place) in enumerate(near) if k < i and place < own), default=0)
        before = min((n for n, (k, place) in enumerate(near) if k > i and place < own), default=len(near))
        near = near[after:before]
        held: dict[int, int] = {}
        best, start = None, 0
        for last, place in near:
            held[place] = held.get(place, 0) + 1
            while last - near[start][0] >= self.block or held[near[start][1]] > 1:
                gone = near[start][1]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
                start += 1
            first = near[start][0]
            if len(held) >= self.needed and first <= i <= last:
                best = max(best or (0, 0, 0), (len(held), first, last), key=lambda b: (b[0], b[1] - b[2]))
        return best


class _TemplatePlan:
    """All templates by their rarest words, and the join of a text's blocks with them."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], threshold: float, counts: dict[int, int]) -> None:
        self.by_prefix: dict[int, list[_Template]] = {}
        for template in (_Template(label, text, threshold, counts) for label, texts in templates.items() for text in texts):
            for h, place in template.places.items():
                if place <= len(template.places) - template.needed:
                    self.by_prefix.setdefault(h, []).append(template)
        self.prefix = _HashFilter(np.array(list(self.by_prefix), dtype=np.uint64))

    def spans(self, words: Words) -> list[tuple[int, dict]]:
        best: dict[tuple[int, str, int], tuple[int, dict]] = {}
        for i in self.prefix.places(words.hashes).tolist():
            row = int(np.searchsorted(words.bounds, i, side="right")) - 1
            base, end = words.bounds[row : row + 2].tolist()
            for template in self.by_prefix[int(words.hashes[i])]:
                block = template.best_block(words.hashes, base, end, i)
                if block:
                    held, first, last = block
                    span = _span(template.label, "template", first - base, last - base, held / len(template.places))
                    key = (row, template.label, first)
                    if key not in best or best[key][1]["containment"] < span["containment"]:
                        best[key] = (row, span)
        return list(best.values())
