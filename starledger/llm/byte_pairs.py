"""Byte-pair encoding and decoding of texts with a given byte-level vocabulary.

The encoding of a text is fixed by its last token and the encoding of what comes before it,
and a token may follow another exactly if merging their bytes together would keep them
apart. So the words of many texts are put into a trie, which is walked depth-first with the
last token of each prefix as its state: words that begin alike share that work, and each
prefix is encoded once. Sorted words are such a walk: what a word shares with the one before
it is the part of the path that stays.
"""

from __future__ import annotations

import json
import math
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How a text is cut into words before merging: contractions, then letters, numbers or other
#: signs with a space before them, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts are encoded in runs of about this many characters, so that their words share a trie.
RUN_CHARS = 1 << 20
#: So many encoded words and pairs of tokens are remembered at most, to bound memory.
MOST_WORDS, MOST_PAIRS = 800_000, 300_000

#: Long words are encoded in steps of so many bytes, which bounds the depth of recursion.
DEEPEST = 200


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary file writes for each byte: itself if it can be printed, else one from U+0100 on."""
    printed = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in set(printed)]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}


def as_bytes(ids: Iterable[int]) -> bytes:
    """A few ids as little-endian unsigned 32-bit integers; for few, faster than through NumPy."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class Vocabulary:
    """Tokens by id, the order of merges, and special tokens that are cut out before anything else."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ids = {token: i for token, i in stored["model"]["vocab"].items() if token not in self.special}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = as_bytes(token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in merges]

    @cached_property
    def encoder(self) -> Encoder:
        """Made once for each process, which keeps what it has learnt from one task to the next."""
        return Encoder(self)


class Recent:
    """Remembers what was learnt lately, up to ``most`` entries; what was not asked for since the last half of them goes first."""

    def __init__(self, most: int) -> None:
        self.most, self.now, self.before = most, {}, {}

    def lookup(self, keys: set[str], learn: Callable[[list[str]], Iterable[bytes]]) -> dict[str, bytes]:
        """A dictionary that holds all of ``keys``; ``learn`` gives the values of those that aren't known."""
        missing = keys - self.now.keys()
        if len(self.now) + len(missing) > self.most // 2:
            self.before, self.now, missing = self.now, {}, keys
        known = missing & self.before.keys()
        self.now.update((key, self.before[key]) for key in known)
        new = list(missing - known)
        self.now.update(zip(new, learn(new), strict=True))
        return self.now


class TextEncoder:
    """Encodes texts of which special tokens are cut out first.

    ``_encode_plain`` of a subclass gives the token ids of texts without special tokens.
    """

    def __init__(self, special: dict[str, int]) -> None:
        self.special = special
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        parts = [self.cut.split(text) if self.special and any(s in text for s in self.special) else [text] for text in texts]
        plain = iter(self._encode_plain([part for own in parts for part in own[::2]]))
        return [b"".join(self.special[p].to_bytes(4, "little") if i % 2 else next(plain) for i, p in enumerate(own)) for own in parts]


class Encoder(TextEncoder):
    """Encodes the different words of many texts by a walk of their trie."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary.special)
        self.tokens = vocabulary.tokens
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary.merges)}
        self.parts = {whole: (rank, a, b) for rank, (a, b, whole) in enumerate(vocabulary.merges)}
        self.words = regex.compile(WORDS)
        self.apart, self.known_words = cache(self._stay_apart), Recent(MOST_WORDS)
        special = set(self.special.values())
        self.ids: dict[bytes, int] = {}
        for i, token in enumerate(self.tokens):  # a token is reached only if nothing else merges first between its parts
            if token and i not in special and (i not in self.parts or self._stay_apart(*self.parts[i][1:], self.parts[i][0])):
                self.ids[token] = i
        self.sizes = self._sizes_by_ending()

    def _edge(self, token: int, side: int, until: float) -> list[tuple[int, float]]:
        """The symbols that stand at one edge of a token while it is merged, each with the merge that ends it."""
        edge = [(token, until)]
        while token in self.parts:
            rank, *parts = self.parts[token]
            token = parts[side]
            edge.append((token, rank))
        return edge

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether no merge before ``until`` joins bytes of two neighbouring tokens. Of equal merges the left one comes first."""
        for a, a_ends in self._edge(left, 1, until):
            for b, b_ends in self._edge(right, 0, until):
                if (rank := self.rank.get((a, b), math.inf)) < a_ends and rank <= b_ends:
                    return False
        return True

    def _sizes_by_ending(self) -> dict[bytes, list[int]]:
        """How long the tokens are that end in the same (up to) three bytes, longest first; shorter ones are in it too."""
        sizes: dict[bytes, set[int]] = {}
        for token in self.ids:
            sizes.setdefault(token[-3:], set()).add(len(token))
        for ending, found in sizes.items():
            found.update(n for n in range(1, len(ending)) if ending[-n:] in self.ids)
        return {ending: sorted(found, reverse=True) for ending, found in sizes.items()}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode distinct words by a depth-first walk of their trie.

        The last token of a prefix is found when a longer prefix or a word asks for it, and
        kept for as long as the walk stays below that prefix.
        """
        ids, apart, by_ending, sizes = self.ids, self.apart, self.sizes, [len(t) for t in self.tokens]
        encoded, path, last = {}, b"", [None]  # last[i]: the last token of path[:i], once known

        def last_token(end: int) -> int:
            token = last[end]
            if token is None:
                ending = path[max(end - 3, 0) : end]
                for size in by_ending.get(ending) or by_ending.get(ending[1:]) or (1,):
                    token = ids.get(path[end - size : end]) if size <= end else None
                    if token is not None and (size == end or apart(last[end - size] or last_token(end - size), token)):
                        break
                last[end] = token
            return token

        for word, name in sorted((w.encode(), w) for w in words):
            shared = len(os.path.commonprefix((path, word)))
            path, found, end = word, [], len(word)
            last[shared + 1 :] = [None] * (end - shared)
            for before in range(shared + DEEPEST, end, DEEPEST):
                last_token(before)
            while end:
                found.append(last_token(end))
                end -= sizes[found[-1]]
            encoded[name] = as_bytes(reversed(found))
        return [encoded[word] for word in words]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        if self.apart.cache_info().currsize > MOST_PAIRS:
            self.apart.cache_clear()
        split = [self.words.findall(text) for text in texts]
        encoded = self.known_words.lookup(set().union(*split), self._encode_words).__getitem__
        return [b"".join(map(encoded, words)) for words in split]


def in_runs(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in runs of about ``RUN_CHARS``; null is an empty text."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield run
            run, size = [], 0
    yield run


def encode(spark: SparkSession, text: Column, path: str) -> Column:
    """The token ids of a text as binary: little-endian unsigned 32-bit integers.

    ``path`` names a tokenizer file with a byte-level BPE model, read by the driver and
    broadcast. Special tokens that stand in the text get their own ids; none are added. A
    null text is encoded as an empty one.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    @F.arrow_udf(T.BinaryType())
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.value.encoder
        for batch in batches:
            yield pa.array([ids for run in in_runs(t.as_py() for t in batch) for ids in encoder.encode(run)], pa.binary())

    return token_ids(text)


def _text_of(tokens: list[bytes], ids: bytes) -> str:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def decode(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text of token ids as ``encode`` gives them, special tokens included. Null stays null."""
    tokens = spark.sparkContext.broadcast(Vocabulary(path).tokens)

    @F.arrow_udf(T.StringType())
    def text(batch: pa.Array) -> pa.Array:
        return pa.array([None if x.as_py() is None else _text_of(tokens.value, x.as_py()) for x in batch], pa.string())

    return text(ids)


def round_trip(spark: SparkSession, text: Column, path: str) -> Column:
    """A struct of a text's token ids (``ids``) and the text decoded from them (``decoded``), in one pass."""
    vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = vocabulary.value.encoder, vocabulary.value.tokens
        for batch in batches:
            ids = pa.array([ids for run in in_runs(t.as_py() for t in batch) for ids in encoder.encode(run)], pa.binary())
            yield pa.StructArray.from_arrays([ids, pa.array((_text_of(tokens, x.as_py()) for x in ids), pa.string())], ["ids", "decoded"])

    return both(text)
