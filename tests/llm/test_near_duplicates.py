"""The n-gram join against a comparison of all pairs of sets."""

import random
import re

from roster_engine.llm.ngram_join import keep_one_of_each, near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets = {i: shingle_set(text) for i, text in rows}
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def made_up_corpus():
    """Invented texts: copies, near copies of growing distance, chains, a shared passage, and unrelated texts."""
    draw = random.Random(5)
    text = lambda n: [draw.choice(WORDS) for _ in range(n)]
    base, passage, rows = text(120), text(60), []
    for edits in [0, 0, *range(1, 30)]:
        words = list(base)
        for _ in range(edits // 3):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        rows.append(words)
    chain = text(80)
    for _ in range(12):
        chain = chain[3:] + text(3)
        rows.append(chain)
    rows += [[*text(20), *passage, *text(n)] for n in range(0, 40, 2)]
    rows += [text(n) for n in (1, 2, 4, 5, 6, 50)] + [rows[-1][:3], ["One"], ["one"]]
    draw.shuffle(rows)
    return [(i, " ".join(words)) for i, words in enumerate(rows)] + [(900, None), (901, ""), (902, " \n")]


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    wanted = components(rows)
    assert found == wanted
    assert len({c for _, c in wanted.values()}) < len(rows) - 20
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == {c for _, c in wanted.values()}
