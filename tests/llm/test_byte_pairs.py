"""Token ids equal those of the tokenizers library, and decoding gives the text back."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm import byte_pairs
from starledger.llm.byte_pairs import Encoder, Vocabulary, decode, default_vocabulary, encode, round_trip

PARTS = [
    "a", "b", "the", "ing", " ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", "\xa0", " ", "é", "é", "ß", "İ", "²", "Ⅷ", "٣", "中文", "한",
    "🙂", "'s", "'S", "'ll", "!!", "--", "<|endoftext|>", "<|endof", "aaaa", "0", "12", "​", "　",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_ids_equal_the_library(library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["a" * n for n in range(70)] + ["".join(rng.choices("abcdefgh tion", k=60)) for _ in range(1000)]
    texts += ["".join(map(chr, range(k, k + 64))) for k in range(0, 0xD800, 64)]
    encoder = Encoder(Vocabulary(default_vocabulary()))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts[:50]) == [np.array(ids, "<u4").tobytes() for ids in found[:50]]


def test_round_trip_in_spark(spark, library):
    texts = [None, "", "Hello  world", "x" * 100_000, "é\n\n ü" * 500, "Hello  world", "<|endoftext|> end"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    path = default_vocabulary()
    out = docs.withColumn("t", encode(spark, F.col("text"), path)).withColumn("back", decode(spark, F.col("t"), path))
    rows = {r.doc_id: r for r in out.collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(bytes(rows[i].t), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].back == (text or "")
    both = docs.select("doc_id", round_trip(spark, F.col("text"), path).alias("both")).select("doc_id", "both.*")
    assert {r.doc_id: (r.ids, r.decoded) for r in both.collect()} == {i: (r.t, r.back) for i, r in rows.items()}
    assert docs.limit(0).select(encode(spark, F.col("text"), path)).count() == 0
    assert docs.limit(1).select(decode(spark, F.lit(None).cast("binary"), path)).first()[0] is None


def test_what_is_forgotten_is_learnt_again(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MOST_WORDS", 6)
    encoder = Encoder(Vocabulary(default_vocabulary()))
    for text in ["one two three", "four five six seven eight nine", "one nine", "two " * 5, ""]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
