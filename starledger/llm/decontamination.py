"""Find benchmark passages in training texts, and drop the documents that hold them.

Every ten consecutive words of a benchmark item form a window. The hashes of all windows are
broadcast, the words of every document are scanned against them, and each hit is verified
word for word, so that a hash collision never marks a clean document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.naming import unused
from starledger.llm.wordarrays import ALPHANUMERIC, BYTE_VALUES, LOWER, covered, join_texts, runs_of, span_hashes, texts_in_runs
from starledger.sources.extracts import written_once

WINDOW = 10
#: Most bytes of benchmark text that are broadcast at once; a larger benchmark is scanned in blocks, one after the other.
BLOCK_BYTES = 8 << 20

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
FOUND = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("hits", SPANS), T.StructField("items", T.ArrayType(T.StringType()))]
)


@dataclass
class Windows:
    """The windows of some benchmark items by hash; ``texts`` holds each item's words joined by spaces."""

    hashes: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    places: np.ndarray
    texts: list[bytes]
    ids: list[str | None]
    marks: np.ndarray


def _words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased run, where its words start and end, their hashes and the text each belongs to."""
    raw, begins = join_texts([t.translate(LOWER) for t in texts])
    starts, ends = runs_of(ALPHANUMERIC[raw])
    return raw.tobytes(), starts, ends, span_hashes(BYTE_VALUES[raw], starts, ends), np.searchsorted(begins, starts, side="right") - 1


def build_windows(items: list[tuple[str | None, str | None]]) -> Windows:
    """Index (id, text) items. An item of fewer than ten words, but not none, is one window."""
    raw, starts, ends, hashes, owner = _words([(text or "").encode() for _, text in items])
    sizes = np.bincount(owner, minlength=len(items))
    first = np.cumsum(sizes) - sizes
    length = np.minimum(sizes, WINDOW)
    place = np.arange(len(owner)) - first[owner]
    begins = np.flatnonzero(place + length[owner] <= sizes[owner])
    window = span_hashes(hashes, begins, begins + length[owner[begins]])
    order = np.argsort(window, kind="stable")
    texts = [b" ".join(raw[s:e] for s, e in zip(starts[f : f + n], ends[f : f + n], strict=True)) for f, n in zip(first, sizes, strict=True)]
    marks = np.zeros(1 << max(16, int(len(window)).bit_length() + 5), bool)
    marks[window & np.uint64(len(marks) - 1)] = True
    chosen = begins[order]
    return Windows(window[order], length[owner[chosen]], owner[chosen], place[chosen], texts, [i for i, _ in items], marks)


def _scan(texts: list[bytes], table: Windows, earlier: list[list[dict] | None]) -> list[tuple[int, list[dict], list[str]]]:
    """For each text: its number of words, the word spans inside known windows, and the items these come from."""
    raw, starts, ends, hashes, owner = _words(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    inside, found = np.zeros(len(owner), bool), [set() for _ in texts]
    for i, spans in enumerate(earlier):
        for span in spans or ():
            inside[first[i] + span["start"] : first[i] + span["end"]] = True
    item_words: dict[int, list[bytes]] = {}
    for length in np.unique(table.lengths).tolist():
        begins = np.flatnonzero(owner[: len(owner) - length + 1] == owner[length - 1 :]) if len(owner) >= length else np.zeros(0, np.int64)
        window = span_hashes(hashes, begins, begins + length)
        likely = table.marks[window & np.uint64(len(table.marks) - 1)]
        begins, window = begins[likely], window[likely]
        low, high = (np.searchsorted(table.hashes, window, side=side) for side in ("left", "right"))
        hits = []
        for begin, a, b in zip(begins[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
            words = [raw[starts[k] : ends[k]] for k in range(begin, begin + length)]
            for entry in range(a, b):
                item, place = int(table.items[entry]), int(table.places[entry])
                known = item_words.get(item) or item_words.setdefault(item, table.texts[item].split(b" "))
                if table.lengths[entry] == length and known[place : place + length] == words:
                    found[owner[begin]].add(table.ids[item])
                    hits.append(begin)
        inside |= covered(np.unique(np.array(hits, np.int64)), length, len(owner))
    out = []
    for i, items in enumerate(found):
        begins, stops = runs_of(inside[first[i] : first[i] + sizes[i]])
        spans = [{"start": a, "end": b} for a, b in zip(begins.tolist(), stops.tolist(), strict=True)]
        out.append((int(sizes[i]), spans, sorted(items - {None})))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", name: str = "found") -> DataFrame:
    """Add a struct column ``name`` (``n_words``, ``hits``, ``items``) to every row of ``docs``.

    Words are runs of ASCII letters, digits and any character outside ASCII, with A-Z
    lower-cased. ``hits`` are the spans of word positions (end exclusive) inside any
    occurrence of a benchmark window, merged; ``items`` the distinct ids of the items these
    windows come from, sorted as strings. A window of an item without an id counts as a hit
    but names no item; rows that repeat an id count as one item. A null text has no words.
    """
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found: Column = F.lit(None).cast(FOUND)
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        table = docs.sparkSession.sparkContext.broadcast(build_windows([tuple(r) for r in block.collect()]))
        docs = docs.withColumn(name, _scanner(table)(F.col(text), found))
        if k + 1 < blocks:
            docs = written_once(docs, "scanned-documents")
        found = F.col(name)
    return docs


def _scanner(table):
    @F.arrow_udf(FOUND)
    def scan(text: pa.Array, earlier: pa.Array) -> pa.Array:
        before, rows = earlier.to_pylist(), []
        for run in texts_in_runs(text):
            known = before[len(rows) : len(rows) + len(run)]
            now = _scan(run, table.value, [f and f["hits"] for f in known])
            rows += [(n, hits, sorted({*items, *(f["items"] if f else ())})) for (n, hits, items), f in zip(now, known, strict=True)]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], FOUND.names)

    return scan


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any benchmark item, unchanged."""
    name = unused(docs, "found")
    return find_passages(docs, benchmark, text, name=name).filter(F.size(F.col(name)["hits"]) == 0).drop(name)
