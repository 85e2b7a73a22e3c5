"""Dropping common lines, and taking documents back, against plain sets."""

import hashlib
import random
from collections import Counter

import numpy as np

from roster_engine.llm import line_index
from roster_engine.llm.line_index import document_lines, drop_common_lines, empty_index, line_report, load_index, update_index

SCHEMA = "doc_id long, text string, kept string, places string"


def key(line):
    return bytes(line.strip(" \t\n\x0b\x0c\r"), "utf-8").lower()


def stripped(rows, counted, least=10):
    """Each row's text without the lines that `least` of the counted texts have."""
    documents = Counter(k for text in counted for k in {key(l) for l in (text or "").split("\n")} if k)
    keep = lambda line: documents[key(line)] < least
    return sorted((i, "\n".join(filter(keep, (text or "").split("\n")))) for i, text in rows)


def made_up_rows(n, seed=2):
    """Invented texts of lines that come once, now and then, or nearly always, in several spellings."""
    draw = random.Random(seed)
    spell = lambda line: draw.choice([line, f"  {line}\t", line.upper(), f"{line}\r"])
    rows = []
    for i in range(n):
        lines = [spell(f"line {int(draw.paretovariate(0.4))} é\xa0") for _ in range(draw.randrange(12))]
        lines += [""] * draw.randrange(2) + ["share this page"] * draw.randrange(3) + ["\xa0"]
        draw.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    return rows


def made_up_table(spark, rows):
    return spark.createDataFrame([(*row, "clash", None) for row in rows], SCHEMA).repartition(4)


def kept(docs, index):
    return sorted((r.document.doc_id, r.kept) for r in drop_common_lines(docs, index).collect())


def test_report_equals_plain_sets(spark):
    rows = made_up_rows(400) + [(900, None), (901, ""), (902, "\n \n"), (903, "share this page")]
    wanted = stripped(rows, [text for _, text in rows])
    found = sorted(map(tuple, line_report(made_up_table(spark, rows)).collect()))
    lines = {i: (text or "").count("\n") + 1 for i, text in rows}
    assert [(r[0], r[1], r[3]) for r in found] == [(i, lines[i], hashlib.sha256(t.encode()).hexdigest()) for i, t in wanted]
    documents = Counter(k for _, text in rows for k in {key(l) for l in (text or "").split("\n")} if k)
    dropped = {i: sum(documents[key(l)] >= 10 for l in (text or "").split("\n")) for i, text in rows}
    assert {r[0]: r[2] for r in found} == dropped and max(dropped.values()) > 3


def test_removed_documents_leave_no_trace(spark, scratch_dir):
    first, second, third = made_up_rows(300, 1), made_up_rows(300, 5), made_up_rows(200, 6)
    tables = [made_up_table(spark, rows) for rows in (first, second, third)]
    lines = [document_lines(t) for t in tables]
    texts = lambda *parts: [text for part in parts for _, text in part]

    both = update_index(update_index(empty_index(spark, shards=3), added=lines[0]), added=lines[1])
    assert kept(tables[2], both) == stripped(third, texts(first, second))
    changed = update_index(both, added=lines[2], removed=lines[0])
    assert kept(tables[2], changed) == stripped(third, texts(second, third))
    back = update_index(changed, removed=lines[2])
    back.save(f"{scratch_dir}/index")
    loaded = load_index(spark, f"{scratch_dir}/index", shards=3)
    assert kept(tables[2], loaded) == stripped(third, texts(second))
    plain = update_index(empty_index(spark, shards=3), added=lines[1])
    assert sorted(loaded.counts.collect()) == sorted(plain.counts.collect())


def test_repeated_and_null_ids_and_empty_table(spark):
    rows = [(None, "a\nb")] * 9 + [(7, "a\nc"), (7, "d")]
    report = line_report(made_up_table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_lines, r.n_dropped) for r in report) == [(0, 2, 1)] * 9 + [(7, 1, 0), (7, 2, 1)]
    assert line_report(made_up_table(spark, rows).where("false")).collect() == []


def test_filter_keeps_what_was_put_in(spark):
    draw = np.random.default_rng(1)
    high, low = draw.integers(-(2**63), 2**63, (2, 3000))
    table = np.zeros((1024, 4), dtype="<u2")
    assert line_index.insert_marks(table, high, low) and np.count_nonzero(table) == 3000
    line_index.remove_marks(table, high[:2000], low[:2000])
    assert np.count_nonzero(table) == 1000
    buckets = table.reshape(-1).view("<i8").tolist()
    lines = spark.createDataFrame(list(zip(high.tolist(), low.tolist())), "high long, low long").withColumn("buckets", line_index.F.lit(buckets))
    found = {r.high for r in lines.where(line_index._may_hold()).collect()}
    assert found >= set(high[2000:].tolist()) and len(found) < 1010
    assert not line_index.insert_marks(np.zeros((2, 4), dtype="<u2"), high[:20], low[:20])
