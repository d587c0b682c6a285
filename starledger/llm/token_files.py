"""Token ids in compressed files that can be read from any block.

Ids are written in document order with a canonical Huffman code made from their counts over
the whole corpus, so frequent ids take few bits. The folder holds two tables:

* ``codes``: the length of each id's code. Codes are canonical (in order of length, then id),
  so the lengths say everything.
* ``blocks``: runs of whole documents with their ids, numbers of tokens and bits. The bit
  position of every ``STEP``-th token is kept, so a block is decoded from many places at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.byte_pairs import WORDS, TextEncoder, Vocabulary, in_runs
from starledger.sources.extracts import written_once

#: A block ends with the document that brings it to so many tokens.
BLOCK_TOKENS = 1 << 18
#: Tokens between two kept bit positions.
STEP = 64
#: Longest code in bits; longer only if there are too many ids for it.
LONGEST = 18

DOCUMENTS = "part int, first_token long, n_tokens long, keys array<long>, sizes array<long>"
UNPACKED, BLOCKS = f"{DOCUMENTS}, ids binary", f"{DOCUMENTS}, bits binary, positions array<long>"


class MergeEncoder(TextEncoder):
    """Encodes texts with tiktoken, which needs a fraction of the tokenizers library's time for the same merges."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary.special)
        merged = [whole for _, _, whole in vocabulary.merges]
        single = [i for i, token in enumerate(vocabulary.tokens) if len(token) == 1]
        self.ids = np.array(single + merged, "<u4")  # tiktoken numbers tokens in the order of their merges
        ranks = {vocabulary.tokens[i]: rank for rank, i in enumerate(self.ids)}
        self.library = tiktoken.Encoding("merges", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        return [self.ids[self.library.encode_to_numpy(text)].tobytes() for text in texts]


class StoredVocabulary:
    """A vocabulary to broadcast; each process makes one encoder of it and keeps that from task to task."""

    def __init__(self, path: str) -> None:
        self.vocabulary = Vocabulary(path)

    @cached_property
    def encoder(self) -> MergeEncoder:
        return MergeEncoder(self.vocabulary)


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """The best code lengths of at most ``longest`` bits for symbols with these counts (package-merge).

    In each of ``longest`` rounds the cheapest pairs of the last round's list are merged with
    the symbols; a symbol's code is as long as the number of rounds in which it is used.
    """
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    weights, rounds, pairs = counts[order], [], np.zeros(0, np.int64)
    for _ in range(longest):
        both = np.concatenate([weights, pairs])
        merged = np.argsort(both, kind="stable")
        rounds.append(merged < len(weights))
        both = both[merged]
        pairs = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    used, lengths = 2 * len(counts) - 2, np.zeros(len(counts), np.int64)
    for is_symbol in reversed(rounds):
        symbols = int(np.count_nonzero(is_symbol[:used]))
        lengths[:symbols] += 1
        used = 2 * (used - symbols)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


class Code:
    """A canonical code: ``ids`` in ascending order with the length of each one's code."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self.ids, self.sizes = ids[order], lengths[order]
        self.longest = int(lengths.max(initial=1))
        room = 1 << (self.longest - self.sizes)  # how much of the table below each code takes
        self.codes = (np.cumsum(room) - room) >> (self.longest - self.sizes)

    @cached_property
    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length for each id, to encode."""
        codes, sizes = np.zeros(int(self.ids.max(initial=0)) + 1, np.uint64), np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        codes[self.ids], sizes[self.ids] = self.codes, self.sizes
        return codes, sizes

    @cached_property
    def by_bits(self) -> tuple[np.ndarray, np.ndarray]:
        """The id and code length that any next ``longest`` bits begin with, to decode."""
        room = 1 << (self.longest - self.sizes)
        return np.repeat(self.ids.astype(np.uint32), room), np.repeat(self.sizes.astype(np.uint8), room)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ids in a row, and the bit position of every ``STEP``-th."""
        codes, sizes = (table[ids] for table in self.by_id)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word, over = starts >> 6, (starts & 63) + sizes - 64  # bits beyond the 64-bit word in which a code starts
        words = np.zeros((int(ends[-1]) >> 6) + 2, np.uint64)
        here = np.where(over > 0, codes >> np.maximum(over, 0).astype(np.uint64), codes << np.maximum(-over, 0).astype(np.uint64))
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[firsts]] = np.bitwise_or.reduceat(here, firsts)
        split = over > 0
        words[word[split] + 1] |= codes[split] << (64 - over[split]).astype(np.uint64)
        return words.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::STEP]

    def unpack(self, bits: bytes, positions: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids that ``pack`` packed, decoded from all kept positions side by side."""
        ids, sizes = self.by_bits
        spare = bytes(STEP * self.longest // 8 + 8)  # the last stretch may be shorter: what it reads beyond is cut off
        raw = np.frombuffer(bits + spare, np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, out, unused = positions.astype(np.int64), np.zeros((STEP, len(positions)), np.uint32), np.uint32(32 - self.longest)
        for found in out[: min(STEP, count)]:
            seen = window[at >> 3] << (at & 7).astype(np.uint32) >> unused
            found[:] = ids[seen]
            at += sizes[seen]
        return out.T.ravel()[:count]


def _blocks(batches: Iterator[pa.RecordBatch], encoder: MergeEncoder, end: bytes) -> Iterator[pa.RecordBatch]:
    """Documents in order, in runs of about ``BLOCK_TOKENS`` tokens; the ids are not packed yet."""
    part, first = TaskContext.get().partitionId(), 0
    keys, ids, size = [], [], 0

    def block() -> pa.RecordBatch:
        return _record((part, first, size, keys, [len(i) // 4 for i in ids], b"".join(ids)), UNPACKED)

    for batch in batches:
        batch_keys = iter(batch.column("key").to_pylist())
        for run in in_runs(t.as_py() for t in batch.column("text")):
            for own in encoder.encode(run):
                keys.append(next(batch_keys))
                ids.append(own + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    first += size
                    keys, ids, size = [], [], 0
    if keys:
        yield block()


def _record(row: tuple, columns: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(column.split() for column in columns.split(", ")), strict=True)
    return pa.RecordBatch.from_arrays([pa.array([value], kinds[kind]) for value, kind in zip(row, types, strict=True)], list(names))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a task's blocks."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            more = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode every text with the vocabulary file ``vocabulary`` and write the ids to ``folder``.

    The ids are those of the tokenizers library. ``key`` is a long; documents are written in
    its ascending order, nulls first, and rows that repeat a key in the order of their texts.
    ``end_id`` follows each document. A null text is encoded as an empty one. What reaches
    the driver is one number per different id and partition.
    """
    spark = docs.sparkSession
    stored, end = spark.sparkContext.broadcast(StoredVocabulary(vocabulary)), end_id.to_bytes(4, "little")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    blocks = written_once(texts.mapInArrow(lambda batches: _blocks(batches, stored.value.encoder, end), UNPACKED), "token-ids")
    counted = blocks.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow()
    ids, counts = (counted.column(c).to_numpy().astype(np.int64) for c in ("id", "n"))
    lengths = code_lengths(counts, max(LONGEST, len(ids).bit_length()))
    spark.createDataFrame(pa.table({"id": ids, "length": lengths})).coalesce(1).write.parquet(f"{folder}/codes")
    code = spark.sparkContext.broadcast(Code(ids, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bits, positions = code.value.pack(np.frombuffer(row.pop("ids"), "<u4"))
                yield _record((*row.values(), bits, positions.tolist()), BLOCKS)

    blocks.mapInArrow(pack, BLOCKS).write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder written by ``write_tokens``: key, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers, the end id included.
    """
    codes = spark.read.parquet(f"{folder}/codes").toArrow()
    code = spark.sparkContext.broadcast(Code(*(codes.column(c).to_numpy() for c in ("id", "length"))))
    blocks = spark.read.parquet(f"{folder}/blocks")
    starts, total = {}, 0
    for part, size in sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_tokens")).collect())):
        starts[part] = total
        total += size

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.value.unpack(row["bits"], np.array(row["positions"]), row["n_tokens"]).astype("<u4").tobytes()
                sizes = np.array(row["sizes"])
                ends = np.cumsum(sizes)
                columns = [
                    pa.array(row["keys"], pa.int64()), pa.array(starts[row["part"]] + row["first_token"] + ends - sizes), pa.array(sizes),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(ends - sizes, ends, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(documents, "key long, start long, n_tokens long, ids binary")
