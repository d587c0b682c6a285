"""The trie against a plain version that lists every prefix of every conversation."""

from __future__ import annotations

import hashlib
import random

import pytest

from starledger.llm import conversation_trie
from starledger.llm.conversation_trie import build_trie, end_digests

TURNS = "conv_id long, turn long, role string, text string"


def by_hand(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for prefix, own in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = {p for p in below if len(p) == len(prefix) + 1}
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(own), len(prefix), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return rows


def rows_of(trie) -> set[tuple]:
    nodes = trie.nodes.join(end_digests(trie), "node", "left").collect()
    found = {(r.conv, r.depth, r.parent_conv, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256) for r in nodes}
    assert len(found) == len(nodes)
    return found


@pytest.mark.parametrize("shard", [3, 1024])
def test_matches_plain_version(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD", shard)
    rng = random.Random(shard)
    # Made-up turns from a tiny vocabulary, so that many openings are shared across shards.
    convs = {c: [(rng.choice("ua"), rng.choice(["hi", "é", ""])) for _ in range(rng.randint(0, 5))] for c in rng.sample(range(10**6), 60)}
    convs |= {c: [("u", "copy")] * 40 for c in (5, 10**7)}
    rows = [(c, t, *turn) for c, turns in convs.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    trie = build_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids)
    assert rows_of(trie) == by_hand(convs)


def test_odd_rows(spark):
    # Made-up turns: nulls, a repeated row, and other columns named like the inner ones.
    rows = [(1, None, None, None), (1, 0, "u", "a"), (2, 0, "", ""), (2, 1, "u", "a"), (3, 0, "u", "a"), (3, 0, "u", "a"), (None, 0, "u", "lost")]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], TURNS + ", node int, conv int")
    assert rows_of(build_trie(turns)) == by_hand({1: [("", ""), ("u", "a")], 2: [("", ""), ("u", "a")], 3: [("u", "a"), ("u", "a")]})
    empty = build_trie(turns.limit(0))
    assert empty.nodes.count() == 0 and end_digests(empty).count() == 0


def test_role_and_text_are_kept_apart(spark):
    turns = spark.createDataFrame([(1, 0, "ab", "c"), (2, 0, "a", "bc")], TURNS)
    assert build_trie(turns).nodes.filter("depth = 1").count() == 2


def test_other_ids(spark):
    turns = spark.createDataFrame([("x", 0, "u", "a"), ("y", 0, "u", "a")], TURNS.replace("conv_id long", "conv_id string"))
    assert {(r.conv, r.depth, r.n_convs) for r in build_trie(turns).nodes.collect()} == {("x", 0, 2), ("x", 1, 2)}
