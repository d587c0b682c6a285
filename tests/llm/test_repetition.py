"""Repetition measures against a plain version over word lists."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starledger.llm.repetition import breaks_base_rules, is_varied, keep_varied, repetition


def by_hand(text: str | None) -> dict:
    text = text or ""
    split = lambda s: [w for w in re.split("[\x20\x09-\x0d]", s) if w]
    words, lines = split(text), [line for line in text.split("\n") if split(line)]
    chars = sum(map(len, words))

    def repeated(n: int) -> list[int]:
        windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(windows)
        return sorted({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(n)})

    later = [line for i, line in enumerate(lines) if line in lines[:i]]
    return {
        "n_words": len(words), "word_chars": chars, "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(later), "n_repeat_words": len(repeated(5)),
        **{f"share_repeated_{n}": sum(len(words[i]) for i in repeated(n)) / max(chars, 1) for n in (5, 7, 10)},
        "share_dup_lines": sum(len(w) for line in later for w in split(line)) / max(chars, 1),
    }


def test_measures_match_plain_version(spark):
    rng = random.Random(8)
    parts = ["a", "bé", "##", "x<y", "🙂", " ", "\n", "\n\n", " \t", "\x0b", "one two three four five six seven eight nine ten eleven"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(200)] + [None, "", "\n", "w" * 100_000, "a b c d e f g " * 3000]
    texts += texts[:5]  # texts that repeat each other must not count as repetition
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    for row in rows.select("text", repetition(F.col("text")).alias("m")).collect():
        expected = by_hand(row.text) if len(row.text or "") < 20_000 else None
        found = row.m.asDict()
        if expected:
            assert {k: round(v, 9) for k, v in found.items()} == {k: round(v, 9) for k, v in expected.items()}
        else:
            assert found["n_words"] in (1, 21_000) and found["n_repeat_words"] in (0, 21_000)


def test_verdicts(spark):
    rng = random.Random(1)
    prose = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(100))
    texts = {1: prose, 2: "only a few words", 3: "again and again " * 30, 4: " ".join(f"{w}##" for w in prose.split()), 5: None, 6: f"{prose}\n{prose}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    rows = docs.withColumn("m", repetition(F.col("text"))).select("doc_id", breaks_base_rules(F.col("m")).alias("base"), is_varied(F.col("m")).alias("kept"))
    assert {r.doc_id: (r.base, r.kept) for r in rows.collect()} == {
        1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False), 5: (True, False), 6: (True, False),
    }
    kept = keep_varied(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
    assert keep_varied(docs.limit(0)).count() == 0
