"""Fingerprints, the exact search for close ones, and groups of near copies, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from starledger.llm.components import components
from starledger.llm.simhash import RADIUS, _leaves, _near, drop_near_copies, link_fingerprints, near_copies


def fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked) -> dict:
    """The smallest node each can reach, by repeated passes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[a] != root[b] and linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 299), (299, 300)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 299: 299, 300: 299}


@pytest.mark.parametrize("most", [4096, 16])
def test_every_close_pair_is_connected(spark, most):
    rng = random.Random(most)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {0, (1 << 64) - 1, *centres}
    for c in centres[:6]:
        for _ in range(30):
            p = c
            for _ in range(rng.randint(1, 5)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    nodes = sorted(map(signed, prints))
    close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    links = link_fingerprints(spark.createDataFrame([(p,) for p in nodes], "print long"), most).cache()
    assert all(close(r.a, r.b) for r in links.collect())
    found = {p: p for p in nodes} | {r.node: r.root for r in components(links).collect()}
    assert found == roots(nodes, close)


def test_the_tree_finds_every_close_pair():
    rng = random.Random(8)
    centres = [rng.getrandbits(50) for _ in range(60)]  # equal upper bits, as in a shard
    near = [c ^ sum(1 << b for b in rng.sample(range(50), rng.randint(1, 5))) for c in centres for _ in range(20)]
    ring = [1 << a | 1 << b for a in range(50) for b in range(a)]  # all as far from zero
    members = np.array(sorted({0, *centres, *near, *ring}), np.int64)
    guests = members[::3] ^ 1
    found, compared = set(), 0
    for guest, member in _leaves(guests, members, np.arange(len(guests)), np.arange(len(members))):
        compared += len(guest) * len(member)
        at, of = np.nonzero(_near(guests[guest, None], members[None, member]))
        found |= set(zip(guest[at].tolist(), member[of].tolist(), strict=True))
    expected = {(i, j) for i, g in enumerate(guests.tolist()) for j, m in enumerate(members.tolist()) if (g ^ m).bit_count() <= RADIUS}
    assert found == expected
    assert compared < 0.8 * len(guests) * len(members)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randint(0, 200))) for i in range(40)}
    for i in range(40, 80):
        words = texts[rng.randrange(40)].split()
        if words:
            words[rng.randrange(len(words))] = "Changed"
        texts[i] = "\t".join(words).upper() if i % 2 else " ".join(words)
    texts |= {80: None, 81: "", 82: "\n \n", 83: "é", 84: "É"}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    expected = roots(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    out = near_copies(docs).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in out} == prints
    assert {r.doc_id: r.component_id for r in out} == expected
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: t for i, t in texts.items() if expected[i] == i}


def test_odd_rows(spark):
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (None, "a b c d e", "y"), (None, "only here", "z"), (None, None, "n"), (2, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_key string")
    assert sorted(map(tuple, drop_near_copies(docs).collect()), key=str) == [(1, "a b c d e", "x"), (2, "", "e"), (None, "only here", "z")]
    assert drop_near_copies(docs.limit(0)).count() == 0
