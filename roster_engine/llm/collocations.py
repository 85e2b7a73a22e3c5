"""Phrases whose words stand together far more often than their parts apart.

Only the longest windows are counted: each word with the words that follow it, padded
where its piece of text ends. A shorter phrase is the start of some of these windows, so a
ROLLUP over the windows' columns gives its number too, and no shorter n-gram is ever made.

Nearly all windows of a large corpus are different, so they travel packed: a task counts those of
some texts and sends them as a few byte strings, one per part. A window's first word says where
it goes, so its part has all windows with this start, sees which beginnings are too rare for any phrase
and pads them. Windows that begin with very common words are spread by the next word as well, and their
beginnings are left to the ROLLUP, which adds up what little remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import materialize
from .wordhash import mix, row_chunks, string_buffers

#: Characters that end a piece of text; phrases do not cross them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
MOST_WORDS = 3
LEAST_COUNT = 10
#: A phrase goes if a longer candidate that holds it has at least this percentage of its places.
COVERED_PERCENT = 50
TOP_PER_LANGUAGE = 2000
SCORE_SCALE = 1_000_000
#: Copies of each part's count in the join, so that phrases with one common word spread over tasks.
SALTS = 4
#: Text whose windows one part holds in memory, and texts from which very common words are learned.
PART_BYTES = 4 << 20
SAMPLE_TEXTS = 2000
#: Very common words: at most this many. They only decide where windows are counted.
COMMON_WORDS = 1000

_END = "."  # stands between pieces; no word can be equal to it
_PAD = ""
_CHUNK_TEXTS = 3  # row chunks that are counted together
_BYTES = np.arange(256, dtype=np.uint8)  # what each byte of a text counts as
_BYTES[65:91] += 32
_BYTES[ord("\t")] = ord(" ")
_BYTES[list(PIECE_ENDS.encode())] = ord(_END)
_PACKED = "part bigint, lang string, windows binary, lengths binary, counts binary"


def phrase_counts(
    docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT,
    text_column: str = "text", lang_column: str = "lang",
) -> DataFrame:
    """Per language, every phrase of 1 to `most_words` words that occurs `least` times or more.

    Columns: lang, phrase (words joined by spaces), words, f. The row with 0 words and an empty
    phrase has the number of all words of the language; it is there whatever `least` is. A null
    language is 'und'. Null and empty texts have no words. Rows that repeat count each time. Other
    columns are not read.
    """
    spark, columns = docs.sparkSession, [f"w{i}" for i in range(most_words)]
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    common = _common_words(texts.sample(min(1.0, SAMPLE_TEXTS / max(rows, 1)), seed=0))

    packed = texts.mapInArrow(lambda batches: _pack(batches, most_words, parts, common), _PACKED)
    packed = packed.repartition("part").sortWithinPartitions("part", "lang")
    longest = packed.mapInArrow(
        lambda batches: _add_up(batches, most_words, least, common),
        f"lang string, {', '.join(f'{c} string' for c in columns)}, f bigint",
    )
    sums = spark.sql(
        f"SELECT lang, {', '.join(columns)}, sum(f) AS f FROM {{longest}} GROUP BY lang, ROLLUP ({', '.join(columns)})",
        longest=longest,
    )
    length = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    padded = F.exists(F.array(*columns), lambda w: F.coalesce(w == _PAD, F.lit(False)))
    return sums.where(~padded & ((F.col("f") >= least) | F.col("w0").isNull())).select(
        "lang", F.concat_ws(" ", *columns).alias("phrase"), length.alias("words"), "f"
    )


def collocations(
    docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, top: int = TOP_PER_LANGUAGE,
    covered_percent: int = COVERED_PERCENT, text_column: str = "text", lang_column: str = "lang",
) -> DataFrame:
    """Each language's `top` phrases of two words or more, those that hold together best first.

    A phrase with `a` places, cut into a first part with `l` and a rest with `r` places, scores
    floor(1000000 * a * a / (l * r)); its weakest cut counts. Phrases that mostly stand inside
    one longer phrase are left out. Columns: lang, rank, phrase, a, l, r, n (words of the language),
    score. Ties go to the higher `a`, then to the phrase that comes first. Null, empty and
    repeated rows are treated as `phrase_counts` says; an empty table gives no rows.
    """
    counts = materialize(phrase_counts(docs, most_words, least, text_column, lang_column), "phrase-counts")
    candidates = counts.where("words >= 2").select("lang", "phrase", "words", F.col("f").alias("a"))
    kept = candidates.join(_covered(candidates, covered_percent), ["lang", "phrase"], "left_anti")

    own = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(own, start, length), " ")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", part(F.lit(1), F.col("k"))).withColumn("rest", part(F.col("k") + 1, F.col("words")))
    cuts = cuts.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    parts = counts.where(f"words BETWEEN 1 AND {most_words - 1}").select(
        "lang", "phrase", "f", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    for side, name in (("first", "l"), ("rest", "r")):
        named = parts.withColumnsRenamed({"phrase": side, "f": name})
        cuts = cuts.join(named, ["lang", side, "salt"])
    weakest = F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _covered(candidates: DataFrame, percent: int) -> DataFrame:
    """Candidates that stand inside a longer one at `percent` or more of their places."""
    words = F.split("phrase", " ")
    longer = candidates.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
    longer = longer.withColumn("start", F.explode(F.expr("sequence(1, words - length + 1)")))
    inner = longer.select("lang", F.array_join(F.slice(words, F.col("start"), F.col("length")), " ").alias("phrase"), "a")
    most = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    return candidates.join(most, ["lang", "phrase"]).where(F.expr(f"100 * longest >= {percent} * a"))


def _score(a: str, left: str, right: str) -> Column:
    """The score in whole numbers of up to 38 digits: exact below 10**15 places."""
    number = lambda c: f"cast({c} AS decimal(15, 0))"
    return F.expr(f"({number(a)} * {number(a)} * {SCORE_SCALE}BD) div ({number(left)} * {number(right)})")


def _common_words(texts: DataFrame) -> frozenset[str]:
    """The words that a sample of the texts has most often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, codes in _chunks(batches):
            counts = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words, pa.array(counts)], names=["word", "n"])

    counts = texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    most = counts.where(F.col("word") != _END).orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    return frozenset(row.word for row in most.collect())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Some texts of one language at a time: its distinct words, and each place's word as their index."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            ends = [stop for _, stop in row_chunks(string_buffers(texts)[1])]
            ends = [*ends[_CHUNK_TEXTS - 1 :: _CHUNK_TEXTS], len(texts)]
            for start, stop in zip([0, *ends], ends):
                if start < stop:
                    yield lang, *_coded_words(texts[start:stop])


def _coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = string_buffers(texts)
    data = _BYTES[data[offsets[0] : offsets[-1]]]
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    end, space = (pa.scalar(x, pa.large_string()) for x in (_END, " "))
    marked = pc.binary_join_element_wise(pc.replace_substring(texts, _END, f" {_END} "), end, space)  # texts end a piece too
    words = pc.split_pattern(marked, " ").flatten()
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    return coded.dictionary.cast(pa.string()), coded.indices.to_numpy()


def _sum_equal(columns: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with equal codes: a place of each kind, the kind of each row, and the kinds' sums."""
    kind = columns[0]
    for column in columns[1:]:
        kind = np.unique(kind, return_inverse=True)[1] * (int(column.max(initial=0)) + 1) + column
    _, first, kind = np.unique(kind, return_index=True, return_inverse=True)
    return first, kind, np.bincount(kind, weights=counts, minlength=len(first)).astype(np.int64)


def _pack(
    batches: Iterator[pa.RecordBatch], most_words: int, parts: int, common: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    """Different windows of some texts with their counts, joined to one byte string for each part."""
    for lang, words, codes in _chunks(batches):
        end, pad = words.index(_END).as_py(), len(words)
        words = pa.concat_arrays([words, pa.array([_PAD])])
        columns = [np.append(codes, np.full(most_words, end))[i : i + len(codes)] for i in range(most_words)]
        columns = [c[codes != end] for c in columns]
        inside = np.ones(len(columns[0]), dtype=bool)
        for column in columns[1:]:
            inside &= column != end
            column[~inside] = pad
        first, _, counts = _sum_equal(columns, np.ones(len(inside)))
        columns = [c[first] for c in columns]

        names = words.to_pandas()
        hashes, often = pd.util.hash_array(names.to_numpy(dtype=object), categorize=False), names.isin(common).to_numpy()
        place, spread = mix(hashes[columns[0]]), often[columns[0]]
        for column in columns[1:]:
            place = np.where(spread, mix(place + hashes[column]), place)
            spread = spread & often[column]
        part = (place % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        text = pc.binary_join_element_wise(*[words.take(pa.array(c[order])) for c in columns], " ").cast(pa.large_binary())
        data, offsets = string_buffers(text.cast(pa.large_string()))
        lengths, counts = np.diff(offsets).astype("<u4"), counts[order].astype("<u4")
        edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        rows = [
            (int(part[order[a]]), lang, data[offsets[a] : offsets[b]].tobytes(), lengths[a:b].tobytes(), counts[a:b].tobytes())
            for a, b in zip(edges, edges[1:])
        ]
        kinds = [pa.int64(), pa.string(), *[pa.binary()] * 3]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "lang", "windows", "lengths", "counts"])


def _add_up(
    batches: Iterator[pa.RecordBatch], most_words: int, least: int, common: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    """A part's windows of one language with their sums, padded from where they are too rare to matter."""
    def summed() -> pa.RecordBatch:
        windows, lengths, counts = (b"".join(column) for column in zip(*held))
        offsets = np.concatenate([[0], np.cumsum(np.frombuffer(lengths, dtype="<u4"), dtype=np.int64)])
        text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(windows))
        words = pc.split_pattern(text, " ").flatten().dictionary_encode()
        names = pa.concat_arrays([words.dictionary, pa.array([_PAD], words.dictionary.type)])
        columns = list(words.indices.to_numpy().reshape(-1, most_words).T.astype(np.int64))
        first, _, counts = _sum_equal(columns, np.frombuffer(counts, dtype="<u4"))
        columns = [c[first] for c in columns]
        often = names.to_pandas().isin(common).to_numpy()
        for size in range(most_words, 0, -1):
            _, kind, sums = _sum_equal(columns[:size], counts)
            elsewhere = np.logical_and.reduce([often[c] for c in columns[:size]]) & (size < most_words)
            columns[size - 1] = np.where((sums[kind] < least) & ~elsewhere, len(names) - 1, columns[size - 1])
        first, _, counts = _sum_equal(columns, counts)
        texts = [names.take(pa.array(c[first])).cast(pa.string()) for c in columns]
        return pa.RecordBatch.from_arrays(
            [pa.array([current[1]] * len(first), pa.string()), *texts, pa.array(counts)],
            names=["lang", *[f"w{i}" for i in range(most_words)], "f"],
        )

    current, held = None, []
    for batch in batches:
        for part, lang, *packed in zip(*(column.to_pylist() for column in batch.columns)):
            if (part, lang) != current:
                if held:
                    yield summed()
                current, held = (part, lang), []
            held.append(packed)
    if held:
        yield summed()
