"""The prefix trie of many conversations: which opening turns they share, and what sharing saves.

Conversations that begin alike (branches of one chat, retries, common system prompts) can be
stored, deduplicated or trained on once per shared prefix. Every different sequence of first
turns is a node of the trie.

Conversations are dealt into shards by ranges of their ids. Within a shard, an index leads from
(position, turn) to the set of conversations with that turn there, as a bitmap. A depth-first
walk intersects the set of a node with those of the next position, which gives its children
without comparing texts again. Shards share few nodes; these are merged by the hash of their
whole prefix. Each node counts as new in just one shard, the one with its first conversation,
so that sums over subtrees can be taken shard by shard as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.extracts import written_once

#: Conversations in a shard at most. Bitmaps have as many bits, and end lists as many entries.
SHARD = 1024
#: A shard is closed early at so many turns.
SHARD_TURNS = 1 << 18

ROOT = bytes(16)


class Trie(NamedTuple):
    """``nodes`` has one row per node, ``ends`` the conversations that end at each node, by shard."""

    nodes: DataFrame
    ends: DataFrame


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(convs: list, turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The trie of one shard in depth-first order; a node's parent always comes before it.

    ``turns`` holds the hash and the size of each turn of each conversation. Yields index,
    parent's index, depth, node, size of the last turn, first conversation, number of
    conversations, and those that end at the node.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, own in enumerate(turns):
        for position, (key, _) in enumerate(own):
            postings[position, key] = postings.get((position, key), 0) | 1 << i
        ending[len(own)] = ending.get(len(own), 0) | 1 << i
    index, stack = 0, [((1 << len(convs)) - 1, -1, 0, ROOT, 0)]
    while stack:
        members, parent, depth, node, size = stack.pop()
        ends = members & ending.get(depth, 0)
        first = convs[(members & -members).bit_length() - 1]
        yield index, parent, depth, node, size, first, members.bit_count(), [convs[i] for i in _members(ends)]
        rest = members ^ ends
        while rest:
            key, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, key]
            rest ^= child
            stack.append((child, index, depth + 1, hashlib.blake2b(node + key, digest_size=16).digest(), size))
        index += 1


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard, from turns sorted by conversation and place."""
    convs, turns, n_turns = [], [], 0

    def shard() -> pa.RecordBatch:
        index, parent, depth, node, size, first, count, ends = zip(*shard_nodes(convs, turns))
        ids = batch.schema.field("conv").type
        columns = {
            "shard": pa.array([convs[0]] * len(index), ids), "index": pa.array(index), "parent_index": pa.array(parent), "depth": pa.array(depth),
            "node": pa.array(node, pa.binary()), "size": pa.array(size), "first": pa.array(first, ids), "n_convs": pa.array(count),
            "ends": pa.array(ends, pa.list_(ids)),
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for conv, key, size in zip(*(batch.column(c).to_pylist() for c in ("conv", "key", "size"))):
            if not convs or conv != convs[-1]:
                if len(convs) == SHARD or n_turns >= SHARD_TURNS:
                    yield shard()
                    convs, turns, n_turns = [], [], 0
                convs.append(conv)
                turns.append([])
            if key is not None:
                turns[-1].append((key, size))
                n_turns += 1
    if convs:
        yield shard()


def _sum_subtrees(shard: pa.Table) -> pa.Table:
    """Sums over the subtree of each node of a shard, counting nodes that are new in this shard."""
    shard = shard.sort_by("index")
    column = lambda name: shard[name].to_numpy()
    parents, n_convs = column("parent_index"), column("all_convs")
    new = shard["is_new"].to_numpy(zero_copy_only=False)
    children = np.zeros(len(parents), np.int64)
    np.add.at(children, parents[1:][new[1:]], 1)
    leaves = (new & (n_convs == column("all_ends"))).astype(np.int64).tolist()
    saved = np.where(new, (n_convs - 1) * column("size"), 0).tolist()
    for i, parent in zip(range(len(parents) - 1, 0, -1), parents[:0:-1].tolist()):
        leaves[parent] += leaves[i]
        saved[parent] += saved[i]
    up = pa.array(np.maximum(parents, 0), mask=parents < 0)
    return pa.table({
        "node": shard["node"], "parent": shard["node"].take(up), "depth": shard["depth"], "conv": shard["all_first"],
        "parent_conv": shard["all_first"].take(up), "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_bytes": saved,
    })


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", order: tuple[str, ...] = ("turn",),
    role: str = "role", text: str = "text",
) -> Trie:
    """The prefix trie of all conversations.

    ``turns`` has one row per turn; within a conversation they are ordered by ``order`` (null
    first), then by role and text. Turns are equal if role and text are; null is empty there.
    ``conversations`` may name further ones (column ``conv``), which have no turns and end at
    the root. Rows without a conversation id are left out; an empty table has no nodes. The
    turns of a single conversation must fit into one task, at about 100 bytes each.

    ``nodes``: node and parent (hashes of the prefix; the root has no parent), depth, conv
    (first of the conversations that begin so; its first ``depth`` turns are the prefix),
    parent_conv, n_convs, n_children, n_leaves (nodes without children in the subtree, itself
    included) and saved_bytes (over the subtree, the UTF-8 bytes of turns that needn't be
    repeated). ``ends``: node, shard and the ids in ascending order; shards ascend as well.
    """
    said_by, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    key = F.unhex(F.md5(F.concat(F.length(said_by).cast("string"), F.lit(":"), said_by, said).cast("binary")))
    places = [f"place_{i}" for i in range(len(order))]
    keyed = turns.select(
        F.col(conv).alias("conv"), *[F.col(c).alias(place) for c, place in zip(order, places)], said_by.alias("role"), key.alias("key"),
        F.octet_length(said).cast("long").alias("size"),
    )
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select(F.col(conv).alias("conv")), allowMissingColumns=True)
    keyed = written_once(keyed.filter("conv is not null"), "turn-keys")

    ids = keyed.schema["conv"].dataType.simpleString()
    ordered = keyed.repartitionByRange("conv").sortWithinPartitions("conv", *places, "role", "key").select("conv", "key", "size")
    local = written_once(ordered.mapInArrow(
        _build_shards,
        f"shard {ids}, index long, parent_index long, depth long, node binary, size long, first {ids}, n_convs long, ends array<{ids}>",
    ), "trie-shards")

    merged = local.groupBy("node").agg(
        F.min("first").alias("all_first"), F.sum("n_convs").alias("all_convs"), F.sum(F.size("ends")).alias("all_ends")
    )
    known = local.drop("n_convs", "ends").join(merged, "node").withColumn("is_new", F.col("first") == F.col("all_first")).drop("first")
    sums = known.groupBy("shard").applyInArrow(
        _sum_subtrees,
        f"node binary, parent binary, depth long, conv {ids}, parent_conv {ids}, n_convs long, n_children long, n_leaves long, saved_bytes long",
    )
    nodes = sums.groupBy("node", "parent", "depth", "conv", "parent_conv", "n_convs").agg(
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")]
    )
    return Trie(nodes, local.filter(F.size("ends") > 0).select("node", "shard", "ends"))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends")):
            listed = ",".join(map(str, ends.as_py())).encode()
            if key == node:
                digest.update(b"," + listed)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(listed)
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("node", "ends_sha256"), map(list, zip(*done)))))
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def end_digests(trie: Trie) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids in ascending order, comma-joined.

    Equal digests of two tries show equal groups of copies without comparing the lists. A node's
    list arrives in pieces of one shard each and is never held as a whole.
    """
    in_order = trie.ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
    return in_order.mapInArrow(_digest_lists, "node binary, ends_sha256 string")
