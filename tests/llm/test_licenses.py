"""License notices: exact phrases against a plain search, edited notices by their shares."""

from __future__ import annotations

import random
import re

from starledger.llm.licenses import NOTICES, PHRASES, find_licenses


def words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_phrases_match_plain_search(spark):
    rng = random.Random(9)
    parts = [p for _, p in PHRASES] + ["under the", "mit", "license", "CC-BY-NC", "Apache License, Version 2.0", "é", "İ", "x1", "cc", "by"]
    texts = {i: rng.choice(["", " ", "("]) + rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 12))) + rng.choice(["", "."]) for i in range(150)}
    texts |= {200: None, 201: "", 202: "!?", 203: "cc by", 204: "CC BY NC"}
    out = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert out.keys() == texts.keys()
    for key, text in texts.items():
        doc = words(text)
        starts = [(i, label) for label, p in PHRASES for i in range(len(doc)) if doc[i : i + len(p.split())] == p.split()]
        row, places = out[key], [i for i, _ in starts]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(doc), len(places), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in starts}))
        assert row.score == 1.0 if places else 0 <= row.score < 1


def test_edited_notice_is_found(spark):
    gpl = dict(NOTICES)["gpl"]
    edited = gpl.replace("and or", "and / or even").replace("published", "issued").upper()
    rows = [(1, f"see: {edited}"), (2, "the terms of the gnu manual"), (3, gpl), (3, gpl), (None, None)]
    out = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: (r.labels, r.base_labels) for k, r in out.items()} == {1: ("gpl", ""), 2: ("", ""), 3: ("gpl", ""), None: ("", "")}
    assert 0.6 <= out[1].score < 1 and out[3].score == 1 and 0 < out[2].score < 0.2 and out[None].score == 0
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_main_path_has_no_python(spark):
    plan = find_licenses(spark.createDataFrame([(1, "a")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
