"""Token files give back every id, in order, and their code is as short as it can be."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starledger.llm import token_files
from starledger.llm.byte_pairs import default_vocabulary
from starledger.llm.token_files import Code, code_lengths, read_tokens, write_tokens


def shortest(counts: list[int]) -> int:
    """Total bits of an unlimited Huffman code."""
    heap, total = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths():
    rng = random.Random(2)
    for n in (2, 3, 10, 200):
        counts = np.array([int(rng.paretovariate(0.5)) for _ in range(n)])
        free = code_lengths(counts, 40)
        assert int((free * counts).sum()) == shortest(counts.tolist())
        limited = code_lengths(counts, 9)
        assert limited.max() <= 9 and np.sum(2.0**-limited) == 1.0
    assert code_lengths(2 ** np.arange(4), 2).tolist() == [2, 2, 2, 2]


@pytest.mark.parametrize("count", [1, 2, 63, 64, 65, 5000])
def test_packed_ids_come_back(count):
    rng = np.random.default_rng(count)
    ids = np.minimum(rng.zipf(1.3, count), 70_000)
    known, counts = np.unique(ids, return_counts=True)
    code = Code(known, code_lengths(counts, 18))
    assert code.unpack(*code.pack(ids), count).tolist() == ids.tolist()


def test_written_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 300)
    rng = random.Random(4)
    texts = {i: " ".join(rng.choices(["Ab", "the", "é", "  ", "<|endoftext|>", "\n", "zq" * 40], k=rng.randint(0, 60))) for i in range(200)}
    texts |= {-5: None, 900: "", 901: "x y" * 3000}
    rows = list(texts.items()) + [(900, ""), (None, "no key")]
    rng.shuffle(rows)
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), str(tmp_path / "t"), default_vocabulary(), 2)
    library = Tokenizer.from_file(default_vocabulary())
    start = 0
    found = sorted(read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.key for r in found] == [None, *sorted([*texts, 900])]
    for row in found:
        expected = [*library.encode(texts.get(row.key, "no key") or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(bytes(row.ids), "<u4").tolist()) == (start, len(expected), expected)
        start += len(expected)


def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), default_vocabulary(), 2)
    assert read_tokens(spark, str(tmp_path / "t")).count() == 0
