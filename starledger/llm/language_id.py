"""Tell the language of a text by the order of its most frequent letter sequences.

A language's profile is a ranking: its most frequent sequences of one to three letters,
counted over all texts of that language. A text is ranked the same way, and its language is
the one whose ranking is least out of place: for each of the text's sequences, by how many
places the two ranks differ, or the length of a profile where the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Sequences in a profile, and at most in the ranking of a text.
PROFILE_SIZE = 300
#: Profiles go to every worker, so their number must be bounded. More labels than this are hardly languages.
MOST_LANGUAGES = 1000
#: Predicted for a text without letters.
UNDETERMINED = "und"

#: Stands for everything between two words. Letters have larger code points; three of them fill 63 bits.
GAP, BITS = 1, 21
#: Sequences are counted for so many characters at a time, and a task passes on its counts beyond so many sequences.
PIECE, MOST_HELD = 1 << 20, 1 << 20

PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
COUNTED = "lang string, gram long, n long"

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For every code point: itself if it is a letter, else ``GAP``. Built once per process."""
    if not _letters:
        points = np.arange(0x110000, dtype=np.int32)
        is_letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
        _letters.append(np.where(is_letter, points, np.int32(GAP)))
    return _letters[0]


def _added(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal sequences."""
    every, place = np.unique(np.concatenate(grams), return_inverse=True)
    return every, np.bincount(place, np.concatenate(counts), len(every)).astype(np.int64)


def count_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different sequences of one to three letters of a text, as numbers, and how often each occurs.

    Case is ignored. A word's first and last sequences include the gap beside it.
    """
    letters = _letter_table()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    letters = np.concatenate(([np.int32(GAP)], letters, [np.int32(GAP)]))
    letters = letters[np.concatenate(([True], (letters[1:] != GAP) | (letters[:-1] != GAP)))]
    found = []
    for at in range(0, len(letters), PIECE):
        piece = letters[at : at + PIECE + 2].astype(np.int64)
        pairs = piece[:-1] << BITS | piece[1:]
        triples = pairs[:-1] << BITS | piece[2:]
        singles = piece[:PIECE]
        every = np.concatenate((singles[singles != GAP], pairs[:PIECE], triples[:PIECE]))
        found.append(np.unique(every, return_counts=True))
    return found[0] if len(found) == 1 else _added(*zip(*found))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def counts() -> Iterator[pa.RecordBatch]:
        for lang, (grams, n) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])
        held.clear()

    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, several in texts.items():
            new = count_sequences("\n".join(several))
            held[lang] = _added(*zip(held[lang], new)) if lang in held else new
        if sum(len(grams) for grams, _ in held.values()) > MOST_HELD:
            yield from counts()
    yield from counts()


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """The ``size`` most frequent letter sequences of each language: columns lang, gram, place (from 0).

    All texts are counted in full. Rows without a language or a text teach nothing; equal
    counts are ordered by sequence, so the profiles don't depend on the order of the rows.
    """
    labelled = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    totals = labelled.mapInArrow(_count_by_language, COUNTED).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return totals.withColumn("place", place - 1).filter(F.col("place") < size).drop("n")


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most frequent sequences and their places; equally frequent ones share their mean place."""
    order = np.lexsort((grams, -counts))[:size]
    _, group, members = np.unique(-counts[order], return_inverse=True, return_counts=True)
    return grams[order], (np.cumsum(members) - (members + 1) / 2)[group]


def predict(text: Column, profiles: DataFrame, size: int = PROFILE_SIZE) -> Column:
    """A struct of a text's language (``lang``) and how far the two rankings agree (``score``, 0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    there are no profiles. Of equally close languages the alphabetically first is taken.
    ``profiles`` comes from ``learn_profiles`` with the same ``size``.
    """
    rows = profiles.limit(MOST_LANGUAGES * size + 1).toPandas()
    langs = sorted(set(rows["lang"]))
    if len(rows) > MOST_LANGUAGES * size or len(langs) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} different languages: is the label column right?")
    known = np.unique(rows["gram"].to_numpy(np.int64))
    places = np.full((len(langs), len(known)), float(size))
    places[np.searchsorted(langs, rows["lang"].to_numpy(str)) if langs else [], np.searchsorted(known, rows["gram"])] = rows["place"]

    def closest(text: str | None) -> tuple[str, float]:
        grams, counts = count_sequences(text or "")
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0
        grams, own = ranked(grams, counts, size)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        shared = known[at] == grams
        distance = np.abs(places[:, at[shared]] - own[shared]).sum(axis=1) + size * np.count_nonzero(~shared)
        best = int(distance.argmin())
        return langs[best], float(1 - distance[best] / (size * len(grams)))

    @F.arrow_udf(PREDICTION)
    def predicted(texts: pa.Array) -> pa.Array:
        found = [closest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"]
        )

    return predicted(text)
