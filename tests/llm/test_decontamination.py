"""Benchmark passages in documents, against a plain search over word lists."""

from __future__ import annotations

import random
import re

import pytest

from starledger.llm import decontamination
from starledger.llm.decontamination import drop_contaminated, find_passages


def words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(text, items) -> tuple[int, int, list[str]]:
    doc, hit, found = words(text), set(), set()
    for key, item in items:
        w = words(item)
        n = min(len(w), 10)
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(key)
    return len(doc), len(hit), sorted(str(k) for k in found - {None})


@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_matches_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    vocabulary = ["a", "B", "ç", "d1", "E2", "straße", "x"]
    phrase = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, phrase(rng.choice([0, 2, 9, 10, 11, 25]))) for i in range(12)] + [(None, phrase(10)), (3, phrase(12)), (50, None), (51, "?!")]
    docs = [(i, phrase(rng.randint(0, 40)) + " " + (rng.choice(items)[1] or "") + "-" + phrase(5)) for i in range(60)] + [(90, None), (91, "")]
    out = find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert len(out) == len(docs)
    texts = dict(docs)
    for row in out:
        found = row.found
        assert (found.n_words, sum(h.end - h.start for h in found.hits), found["items"]) == by_hand(texts[row.doc_id], items)


def test_only_contaminated_documents_go(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"so {passage.upper()}!", 1), (2, passage[:-4], 2), (None, None, 3)], "doc_id long, text string, found int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.found for r in kept.collect()) == [2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
