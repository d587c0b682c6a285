"""Near-duplicate documents by 64-bit fingerprints (SimHash) and an exact search for close ones.

Texts that share most of their word sequences get fingerprints that differ in few bits.
All pairs of distinct fingerprints within ``RADIUS`` bits are found as follows.

* Shards. The bits are cut into bands. Two fingerprints within the radius agree on at least
  ``agree`` of ``RADIUS + agree`` bands, so each fingerprint joins one shard for every choice
  of ``agree`` bands: close pairs always meet in a shard.
* Vantage points. Within a shard, fingerprints are searched in a tree: each node halves its
  members by Hamming distance from one of them, and by the triangle inequality a search
  leaves out the half that is too far from it. A shard too large for one task is first split
  into rings around a point of its own: fingerprints within the radius lie in rings at most
  ``RADIUS`` apart, so a fingerprint is searched for in its own ring and visits the next few.

Whole documents never move for this search, and exact copies count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.components import components
from starledger.llm.naming import unused
from starledger.llm.wordarrays import LOWER, texts_in_runs
from starledger.sources.extracts import written_once

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Most fingerprints that are compared with each other in one piece; larger shards are split.
PIECE = 4096
#: Most members of a tree node that are compared one by one.
LEAF = 256


def _fingerprints(texts: list[bytes]) -> np.ndarray:
    """A fingerprint for each text: a bit is set if it is set in over half of the shingles' hashes."""
    hashes: list[int] = []
    starts, sizes = [], []
    for text in texts:
        words = text.translate(LOWER).split()
        starts.append(len(hashes))
        if 0 < len(words) < SHINGLE_WORDS:
            hashes.append(xxhash.xxh64_intdigest(b" ".join(words), SEED))
        else:
            shifted = [words[i:] for i in range(SHINGLE_WORDS)]
            hashes += [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*shifted, strict=False)]
        sizes.append(len(hashes) - starts[-1])
    size, bits = np.array(sizes), np.zeros((len(texts), 64), np.int64)
    if hashes:
        each = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        filled = size > 0
        bits[filled] = np.add.reduceat(each, np.array(starts)[filled], axis=0, dtype=np.int64)
    return np.packbits(2 * bits > size[:, None], axis=1, bitorder="little").view("<i8").ravel()


@F.arrow_udf(T.LongType())
def _fingerprint(text: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([_fingerprints(run) for run in texts_in_runs(text)] or [np.zeros(0, np.int64)]))


def fingerprint(text: Column) -> Column:
    """The 64-bit SimHash of a text's four-word shingles, as a signed long.

    A-Z are lower-cased; words end at ASCII white space. A shingle's hash is the XXH64 of
    its words joined by spaces, and repeats count each time. A shorter text is one shingle;
    a null text or one without words has fingerprint zero.
    """
    return _fingerprint(text)


def _shards(prints: DataFrame, agree: int) -> DataFrame:
    """Each fingerprint once for every choice of ``agree`` bands, with the bits it has there."""
    cuts = [round(i * 64 / (RADIUS + agree)) for i in range(RADIUS + agree + 1)]
    masks = [sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in chosen) for chosen in combinations(range(RADIUS + agree), agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    return prints.select("print", F.explode(shards).alias("s")).select("print", "s.choice", "s.bits")


def _pieces(shards: DataFrame, most: int) -> DataFrame:
    """Where each fingerprint is compared: at home in one piece of its shard, and as a visitor.

    Shards of up to ``most`` fingerprints are one piece without visitors. In a larger one
    the fingerprints are told apart by their distance from the shard's vantage point (the
    ring), and a ring of more than ``most`` is dealt into several pieces by hash. A
    fingerprint visits later pieces of its ring and all pieces of the next ``RADIUS`` rings.
    """
    shard = ["choice", "bits"]
    ring = F.bit_count(F.col("print").bitwiseXOR(F.xxhash64("choice", "bits"))).cast("int").alias("ring")
    rings = shards.groupBy(*shard, ring).count()
    large = rings.groupBy(*shard).agg(
        F.sum("count").alias("n"),
        F.map_from_entries(F.collect_list(F.struct("ring", F.ceil(F.col("count") / most).cast("int")))).alias("dealt"),
    )
    large = written_once(large.filter(F.col("n") > most).drop("n"), "large-shards")
    placed = shards.join(large, shard, "left").select("print", *shard, "dealt", F.when(F.col("dealt").isNotNull(), ring).otherwise(0).alias("ring"))
    own = F.when(F.col("dealt").isNull(), 0).otherwise(F.pmod(F.xxhash64("print"), F.col("dealt")[F.col("ring")])).cast("int")
    placed = placed.select("*", own.alias("piece"))

    def stops(step: int) -> Column:
        """The pieces of the ring ``step`` further on that the fingerprint visits."""
        there = F.col("ring") + step
        first, count = (F.col("piece") + 1 if step == 0 else F.lit(0)), F.coalesce(F.try_element_at("dealt", there), F.lit(0))
        numbers = F.when(count > first, F.sequence(first, count - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda k: F.struct(there.alias("ring"), k.alias("piece"), F.lit(True).alias("visits")))

    home = F.array(F.struct("ring", "piece", F.lit(False).alias("visits")))
    visited = F.when(F.col("dealt").isNull(), home).otherwise(F.concat(home, *[stops(step) for step in range(RADIUS + 1)]))
    return placed.select("print", *shard, F.explode(visited).alias("p")).select("print", *shard, "p.ring", "p.piece", "p.visits")


def _distance(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ many).view(np.uint64)).astype(np.int16)  # of signed numbers it would count the absolute value's bits


def _near(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    return _distance(one, many) <= RADIUS


def _leaves(guests: np.ndarray, members: np.ndarray, guest: np.ndarray, member: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk the vantage-point tree of some members: which guests have to be compared with which members.

    ``guest`` and ``member`` are positions. Every pair within ``RADIUS`` comes exactly once.
    """
    if len(guest) and len(member) > LEAF:
        point = members[member[:1]]
        of_member, of_guest = _distance(point, members[member]), _distance(point, guests[guest])
        cut = np.int16(np.median(of_member))
        inner = of_member <= cut
        if not inner.all():
            yield from _leaves(guests, members, guest[of_guest <= cut + RADIUS], member[inner])
            yield from _leaves(guests, members, guest[of_guest > cut - RADIUS], member[~inner])
            return
    for at in range(0, len(guest), 512):
        yield guest[at : at + 512], member


def _group(members: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Components of a piece (a number for each member), and one link per member that joins a component."""
    group, links = np.full(len(members), -1), []
    neighbours = np.zeros(len(members), np.int64)
    for guest, member in _leaves(members, members, np.arange(len(members)), np.arange(len(members))):
        neighbours[guest] += np.count_nonzero(_near(members[guest, None], members[None, member]), axis=1)
    close = neighbours > 1  # each is near itself
    group[~close] = np.flatnonzero(~close)
    rest = np.flatnonzero(close)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        group[reached[0]] = reached[0]
        for i in reached:
            near = _near(members[i], members[rest])
            group[rest[near]] = group[i]
            links += [(members[i], members[j]) for j in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return group, links


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within sorted pieces; the home rows of a piece come first, then its visitors in any number."""
    held, key = [], None  # the home rows of the piece being read
    settled: tuple[np.ndarray, np.ndarray] | None = None
    links: list[tuple[int, int]] = []

    def settle() -> tuple[np.ndarray, np.ndarray]:
        members = np.concatenate(held)
        group, found = _group(members)
        links.extend(found)
        return members, group

    for batch in batches:
        prints, *keys, visits = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("print", "choice", "bits", "ring", "piece", "visits"))
        changes = np.any([np.diff(k) != 0 for k in (*keys, visits)], axis=0)
        for part in np.split(np.arange(len(prints)), np.flatnonzero(changes) + 1):
            if not len(part):
                continue
            here = tuple(k[part[0]] for k in keys)
            if here != key:
                if held and settled is None and sum(map(len, held)) > 1:
                    settle()
                held, key, settled = [], here, None
            if not visits[part[0]]:
                held.append(prints[part])
                continue
            if not held:
                continue
            settled = settled or settle()
            members, group = settled
            guests = prints[part]
            for some, those in _leaves(guests, members, np.arange(len(guests)), np.arange(len(members))):
                guest, member = np.nonzero(_near(guests[some, None], members[None, those]))
                guest, member = some[guest], those[member]
                _, once = np.unique(np.stack([guest, group[member]]), axis=1, return_index=True)
                links += zip(guests[guest[once]].tolist(), members[member[once]].tolist(), strict=True)
        yield _as_links(links)
        links.clear()
    if held and settled is None:
        settle()
    yield _as_links(links)


def _as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def link_fingerprints(prints: DataFrame, most: int = PIECE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``RADIUS`` bits of each other.

    ``prints`` holds distinct longs in the column ``print``. Every close pair is connected,
    directly or over other links; a dense group gives about one link per member, not all
    pairs. ``most`` bounds what one comparison holds in memory. The number of agreeing bands
    follows from the row count, so that shards stay small; it doesn't change the result.
    """
    count, agree = prints.count(), 1
    while count >> (64 * agree // (RADIUS + agree)) > most:
        agree += 1
    order = ["choice", "bits", "ring", "piece"]
    pieces = _pieces(_shards(prints, agree), most)
    return pieces.repartition(*order).sortWithinPartitions(*order, "visits").mapInArrow(_search, "a long, b long")


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The near-duplicate group of every row: (key, text_hash, fingerprint, component_id, first_hash).

    Documents whose fingerprints differ in at most ``RADIUS`` bits are linked;
    ``component_id`` is the smallest key that can be reached over links, the document's own
    included, and null only if the whole group has null keys. ``first_hash`` is the hash of
    the text that the group's first document has, which tells it from another with its key.
    Texts without words all have fingerprint zero and form a group like any other.
    """
    # the fingerprints are read several times: written once, they are computed once
    marked = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text)).alias("print"))
    marked = written_once(marked, "fingerprints")
    first = F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash")).alias("first")
    distinct = written_once(marked.groupBy("print").agg(first), "distinct-fingerprints")
    roots = components(link_fingerprints(distinct.select("print"))).withColumnRenamed("node", "print")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("of_group"))
    named = written_once(grouped.join(firsts, "root").select("print", "of_group"), "groups")
    return marked.join(named, "print").select(
        F.col("key").alias(key), "text_hash", F.col("print").alias("fingerprint"),
        F.col("of_group.key").alias("component_id"), F.col("of_group.text_hash").alias("first_hash"),
    )


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each group of near copies: the one with the smallest key, unchanged.

    Rows that repeat both key and text count as one. Rows without a key come last in a group.
    """
    key_name, hash_name = unused(docs, "kept_key"), unused(docs, "kept_hash")
    groups = near_copies(docs, text, key)
    is_first = F.col(key).eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))
    kept = groups.filter(is_first).select(F.col(key).alias(key_name), F.col("text_hash").alias(hash_name)).distinct()
    own_hash = unused(docs, "text_hash")
    docs = docs.withColumn(own_hash, F.xxhash64(text))
    same = F.col(key).eqNullSafe(F.col(key_name)) & (F.col(own_hash) == F.col(hash_name))
    return docs.join(kept, same).dropDuplicates([key, own_hash]).drop(own_hash, key_name, hash_name)
