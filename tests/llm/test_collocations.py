"""Collocations against plain counting of every n-gram."""

import random
import re
from collections import Counter, defaultdict

import pytest

from roster_engine.llm import collocations as module
from roster_engine.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def counted(rows, most, least, top):
    """What the operator promises, with one counter per language."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, most + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) >= 2 and a >= least}
        scored = []
        for p, a in candidates.items():
            holds = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= 50 * a for q, b in candidates.items() if holds(q)):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    """Invented texts with set phrases, odd spaces, repeated words and other scripts."""
    draw = random.Random(3)
    words = ["New", "york", "a", "a", "the", "Éa", "ÉA", "x\x0by", "東京", "of", "zzz", "w\xa0v"]
    rows = []
    for _ in range(400):
        text = ""
        for _ in range(draw.randrange(30)):
            text += draw.choice([*words, "new york city", "a b c d", "in spite of"]) + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "."])
        rows.append((text, draw.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", None), (" . ", "xx"), ("!", "en"), ("one", "yy")] + [("a b a b a b a b a b " * 30, "hot")]


@pytest.mark.parametrize("common", [3, 1000])
def test_equals_plain_counts(spark, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON_WORDS", common)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *r, "clash") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    for most, top in ((3, 2000), (4, 7)):
        wanted = counted(rows, most, 10, top)
        assert sorted(map(tuple, collocations(docs, most_words=most, top=top).collect())) == wanted
    assert len(wanted) > 10


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_counts_are_exact(spark):
    from roster_engine.llm.collocations import _score

    a, l, r = 10**14 + 7, 10**14 + 9, 3 * 10**14 + 1
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(_score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (l * r)
