"""Language profiles against a plain count, and predictions on texts that were not learnt from."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starledger.llm import language_id
from starledger.llm.language_id import count_sequences, learn_profiles, predict
from starledger.llm.queries import languages


def sequences(text: str) -> Counter:
    """One to three letters, with ``_`` for a gap beside a word."""
    letters = re.sub("_+", "_", "_" + "".join(c if c.isalpha() else "_" for c in text.lower()) + "_")
    found = Counter(letters[i : i + n] for n in (1, 2, 3) for i in range(len(letters) - n + 1))
    return Counter({k: v for k, v in found.items() if k != "_"})


def as_text(gram: int) -> str:
    points = [gram >> shift & (1 << 21) - 1 for shift in (42, 21, 0)]
    return "".join("_" if p == 1 else chr(p) for p in points if p)


@pytest.mark.parametrize("text", ["", "a", "Été à Paris, 2024!", "no no no", "漢字 かな", "\n\t", "x" * 9])
def test_counts_match_plain_version(text):
    grams, counts = count_sequences(text)
    assert {as_text(int(g)): int(n) for g, n in zip(grams, counts)} == dict(sequences(text))


def test_long_texts_are_counted_in_full(monkeypatch):
    text = "The quick brown fox, and then the dog. " * 30
    monkeypatch.setattr(language_id, "PIECE", 100)
    grams, counts = count_sequences(text)
    assert {as_text(int(g)): int(n) for g, n in zip(grams, counts)} == dict(sequences(text))


def test_profiles_rank_all_texts(spark):
    rows = [("en", "the cat and the dog"), ("en", "the end"), ("fr", "le chat et le chien"), (None, "zzz"), ("fr", None), ("en", "the end")]
    found = learn_profiles(spark.createDataFrame(rows, "lang string, text string").repartition(3), size=5)
    expected = {}
    for lang in ("en", "fr"):
        counts = sum((sequences(t) for label, t in rows if label == lang and t), Counter())
        expected[lang] = sorted(counts.values(), reverse=True)[:5]
        mine = [as_text(r.gram) for r in found.filter(F.col("lang") == lang).orderBy("place").collect()]
        assert [counts[g] for g in mine] == expected[lang]


def test_odd_texts_have_a_defined_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 + 3", None), (5, "", "de")], "id int, text string, lang string")
    answer = {r.id: (r.p.lang, r.p.score) for r in docs.select("id", predict(F.col("text"), learn_profiles(docs)).alias("p")).collect()}
    assert answer[1][0] == "en" and answer[2][0] == "de" and 0 < answer[1][1] <= 1
    assert answer[3] == answer[4] == answer[5] == ("und", 0.0)
    nothing = learn_profiles(docs.limit(0))
    assert {r.p.lang for r in docs.select(predict(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_too_many_labels_are_refused(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    docs = spark.createDataFrame([(c, c) for c in "abc"], "lang string, text string")
    with pytest.raises(ValueError, match="languages"):
        predict(F.col("text"), learn_profiles(docs))


def test_held_out_documents_are_recognised(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = languages(spark, sf001).join(truth, "doc_id").filter("held_out and lang_pred <> 'und'")
    right, total = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("lang")).first()
    assert total > 150 and right / total > 0.95
