"""The prefix trie against plain dictionaries of prefixes."""

import hashlib
import random
from collections import defaultdict

from roster_engine.llm import conversation_trie
from roster_engine.llm.conversation_trie import trie_report

SCHEMA = "conv_id long, turn long, role string, text string, node string, size int"


def plain_trie(conversations):
    """Rows of `trie_report` for a dict of id to turns."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = lambda path: [p for p in members if p[: len(path)] == path]
    rows = []
    for path, who in members.items():
        inside = below(path)
        leaves = [p for p in inside if len(below(p)) == 1]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in inside if p)
        ends = ",".join(str(c) for c in who if len(conversations[c]) == len(path))
        rows.append((
            who[0], len(path), members[path[:-1]][0] if path else None, len(who),
            sum(len(p) == len(path) + 1 for p in inside), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up_conversations(n):
    """Invented chats: most begin alike, a third are copies of one, some have no turns, one is long."""
    draw = random.Random(8)
    said = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "é"), ("user", "hi:"), ("user:", "hi")]
    built = {}
    for conv in draw.sample(range(10 * n), n):
        built[conv] = said[:4] if draw.random() < 0.3 else [draw.choice(said) for _ in range(draw.randrange(6))]
    built[max(built)] = [said[i % 5] for i in range(300)]
    return built


def test_equals_plain_prefixes(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", 7)
    built = made_up_conversations(300)
    rows = [
        (conv, None if i == 0 else i, role or None, text or None, "x", 1)
        for conv, turns in built.items() for i, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", None, None)], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in built], "conv_id long")
    assert sorted(map(tuple, trie_report(turns, ids).collect()), key=str) == plain_trie(built)


def test_repeated_turn_numbers_and_empty_table(spark):
    rows = [(2, 1, "b", "y"), (2, 1, "a", "x"), (1, 1, "a", "x"), (1, 1, "b", "y"), (3, 1, "a", "x"), (3, 1, "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in trie_report(turns).collect()) == [(1, 0, 3), (1, 1, 3), (1, 2, 2), (3, 2, 1)]
    assert trie_report(turns.where("false")).collect() == []
