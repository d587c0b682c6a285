"""The stages of the corpus pipeline take effect one after the other."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starledger.llm.byte_pairs import default_vocabulary


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared = "\n".join(prose(12) for _ in range(4))
    exam, original = prose(30), prose(300)
    texts = {
        1: prose(80), 2: original, 3: original + " end", 4: f"{prose(40)}\n{shared}\n{prose(40)}", 5: f"{prose(50)}\n{shared}",
        6: f"{prose(50)} {exam} {prose(9)}", 7: "again and again " * 40, 8: "short", 9: None, 10: "",
    }
    docs = [(i, t, "en", "made", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: np.frombuffer(bytes(r.token_ids), "<u4").tolist() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    decoded = {i: Tokenizer.from_file(default_vocabulary()).decode(ids, skip_special_tokens=False) for i, ids in out.items()}
    assert decoded == {1: texts[1], 2: texts[2], 4: texts[4], 5: texts[5].split("\n")[0]}


def test_empty_folder_of_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
