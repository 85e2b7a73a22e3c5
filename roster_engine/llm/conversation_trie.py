"""The prefix trie of conversations: which ones begin with the same turns, and what that saves.

Conversations are dealt by id into shards. A shard has a bitmap of its conversations for each
(position, turn). A node's conversations are a bitmap too; intersected with the postings of the
next position, it gives the node's children, depth first. So a shard makes its own small trie,
with a member count and a list of ending conversations per node.

Nodes of different shards are one node if they are reached by the same turns, which a digest of
the path tells. Their counts are added up, and then every shard sums its subtrees, where a node
counts only in the first shard that has it. So a first turn that a third of all conversations
share is one row per shard, and no step goes through the trie level by level.

Only digests and sizes of turns are moved, never their texts. A shard's memory grows with its
turns; a single conversation is never cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import materialize

#: A shard is closed at this number of conversations, or of turns.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 18

_LOCAL = (
    "shard bigint, place int, size int, parent int, depth bigint, node binary, bytes bigint, "
    "members bigint, first_member bigint, ends array<bigint>"
)
_PARTS = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, children bigint, leaves bigint, "
    "saved bigint, first_end bigint, ends array<bigint>"
)
_DIGESTS = "conv_id bigint, depth bigint, ends_sha256 string"


def trie_parts(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """The trie, one row per node and shard; `trie_nodes` adds the shards up.

    `turns` has conv_id, turn, role and text; a null role or text is empty. Turns are ordered by `turn`,
    nulls first. Those with equal numbers come in a fixed order that only role and text decide.
    `without_turns` names more conversations (conv_id), such as those without any turn. Rows with a null
    conv_id belong to no conversation and are left out. Repeated rows are turns like others. Other columns
    are not read. No conversations give no rows.

    A node is named by `conv_id`, its smallest member, and `depth`. `n_convs` is the node's total; `children`,
    `leaves` and `saved` are the shard's share. `ends` lists the shard's conversations that end at the node.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text)))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), role.alias("role"),
        digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"),
    )
    if without_turns is not None:
        named = without_turns.select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(named, allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "digest", "bytes")
    local = materialize(rows.mapInArrow(_shard_tries, _LOCAL), "shard-tries")

    inner = F.col("size") > 1
    shared = local.groupBy("node").agg(
        F.min("shard").alias("owner"), F.sum("members").alias("n_convs"), F.min("first_member").alias("conv_id"),
        F.bool_or(inner).alias("inner"), F.count("*").alias("shards"),
    )
    shared = shared.where("shards > 1").drop("shards")
    known = local.join(shared, "node", "left").select(
        "shard", "place", "size", "parent", "depth", "bytes", "ends",
        F.coalesce("owner", "shard").alias("owner"), F.coalesce("n_convs", "members").alias("n_convs"),
        F.coalesce("conv_id", "first_member").alias("conv_id"), F.coalesce("inner", inner).alias("inner"),
    )
    return known.groupBy("shard").applyInArrow(_subtree_sums, _PARTS)


def trie_nodes(parts: DataFrame) -> DataFrame:
    """One row per node: its conversations, children, leaves below it and bytes that shared turns save."""
    total = lambda column, name: F.sum(column).alias(name)
    return parts.groupBy("conv_id", "depth").agg(
        F.first("parent_conv_id").alias("parent_conv_id"), F.first("n_convs").alias("n_convs"),
        total("children", "n_children"), total("leaves", "n_leaves"), total("saved", "saved_tokens"),
    )


def end_digests(parts: DataFrame) -> DataFrame:
    """For nodes where conversations end: the SHA-256 of their ids, ascending and joined by commas.

    The shards' lists pass one after another, so a node's memory does not grow with its conversations.
    """
    lists = parts.where("first_end IS NOT NULL").select("conv_id", "depth", "first_end", "ends")
    lists = lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first_end")
    return lists.mapInArrow(_digests, _DIGESTS)


def trie_report(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, with the digest of the conversations that end there."""
    parts = materialize(trie_parts(turns, without_turns), "trie-parts")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return trie_nodes(parts).join(end_digests(parts), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], list[int]]]:
    """Id, turn digests and turn sizes of each conversation; rows come ordered."""
    current, turns, sizes = None, [], []
    for batch in batches:
        for conv, digest, size in zip(*(column.to_pylist() for column in batch.columns)):
            if conv != current:
                if current is not None:
                    yield current, turns, sizes
                current, turns, sizes = conv, [], []
            if digest is not None:
                turns.append(digest)
                sizes.append(size)
    if current is not None:
        yield current, turns, sizes


def _shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0
    for conversation in _conversations(batches):
        held.append(conversation)
        turns += len(conversation[1])
        if len(held) >= SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
            yield _shard_trie(held)
            held, turns = [], 0
    if held:
        yield _shard_trie(held)


def _bits(bitmap: int) -> Iterator[int]:
    """Places of the set bits, lowest first."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _shard_trie(conversations: list[tuple[int, list[bytes], list[int]]]) -> pa.RecordBatch:
    """The trie of some conversations in preorder, from bitmaps of (position, turn)."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, (_, turns, _) in enumerate(conversations):
        for at in enumerate(turns):
            postings[at] = postings.get(at, 0) | 1 << i
        ending[len(turns)] = ending.get(len(turns), 0) | 1 << i

    rows = []
    # The path so far: a node waits here until its preorder place comes.
    waiting = [((1 << len(conversations)) - 1, 0, b"", -1, 0)]
    while waiting:
        members, depth, node, parent, size = waiting.pop()
        ends = members & ending.get(depth, 0)
        first = conversations[(members & -members).bit_length() - 1][0]
        place = len(rows)
        own = [conversations[i][0] for i in _bits(ends)]
        rows.append((place, parent, depth, node, size, members.bit_count(), first, own))
        rest, children = members ^ ends, []
        while rest:
            _, turns, sizes = conversations[(rest & -rest).bit_length() - 1]
            child = members & postings[depth, turns[depth]]
            path = hashlib.blake2b(node + turns[depth], digest_size=16).digest()
            children.append((child, depth + 1, path, place, sizes[depth]))
            rest &= ~child
        waiting.extend(reversed(children))

    places, parents, depths, nodes, sizes, counts, firsts, ends = zip(*rows)
    below = np.ones(len(rows), dtype=np.int32)
    for place in range(len(rows) - 1, 0, -1):
        below[parents[place]] += below[place]
    columns = [[conversations[0][0]] * len(rows), places, below, parents, depths, nodes, sizes, counts, firsts, ends]
    kinds = [pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.list_(pa.int64())]
    names = ["shard", "place", "size", "parent", "depth", "node", "bytes", "members", "first_member", "ends"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """A shard's share of each node's sums. A subtree is a run of places, so its sum is a difference of two."""
    shard = shard.sort_by("place")
    column = lambda name: shard[name].to_numpy()
    own = column("owner") == column("shard")
    place, size, parent, conv, n_convs = (column(c) for c in ("place", "size", "parent", "conv_id", "n_convs"))

    def summed(values: np.ndarray) -> pa.Array:
        totals = np.concatenate([[0], np.cumsum(np.where(own, values, 0))])
        return pa.array(totals[place + size] - totals[place], pa.int64())

    children = np.bincount(parent[1:][own[1:]], minlength=len(place))
    lists = shard["ends"].combine_chunks()
    has_ends = np.diff(lists.offsets.to_numpy()) > 0
    first_end = np.zeros(len(place), dtype=np.int64)
    first_end[has_ends] = lists.values.to_numpy()[lists.offsets.to_numpy()[:-1][has_ends]]
    columns = {
        "conv_id": pa.array(conv),
        "depth": shard["depth"],
        "parent_conv_id": pa.array(conv[np.maximum(parent, 0)], mask=parent < 0),
        "n_convs": pa.array(n_convs),
        "children": pa.array(children, pa.int64()),
        "leaves": summed(~column("inner").astype(bool)),
        "saved": summed((n_convs - 1) * column("bytes")),
        "first_end": pa.array(first_end, mask=~has_ends),
        "ends": lists,
    }
    return pa.table(columns)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, ends in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            text = ",".join(map(str, ends)).encode()
            if node == (conv, depth):
                digest.update(b"," + text)
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(text)
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)
