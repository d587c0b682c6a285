"""Quality rules on repetition: how much of a text stands in repeated word sequences and lines.

Texts that loop (broken templates, keyword lists, model output stuck in a cycle) teach a
model to loop. For several sequence lengths, every window of words is hashed with a rolling
hash; the characters of words inside windows that occur twice or more in the text are its
repetition coverage. Repeated lines are measured the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.llm.wordarrays import BYTE_VALUES, NON_SPACE, covered, join_texts, mixed, runs_of, span_hashes, texts_in_runs

#: Largest share of a text's word characters that may lie in repeated windows of so many words.
MOST_REPEATED = {5: 0.30, 7: 0.25, 10: 0.20}
#: Largest share of a text's word characters that may lie in lines that repeat an earlier line.
MOST_IN_LINES = 0.30
#: A text needs this many words, and at most this share of them in repeated windows of ``RULE_WINDOW`` words.
LEAST_WORDS, RULE_WINDOW, MOST_REPEATED_WORDS = 10, 5, 0.20
#: Most characters of ``#*$%&|<>`` per word.
MOST_SYMBOLS = 0.1

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (*(f"share_repeated_{n}" for n in MOST_REPEATED), "share_dup_lines")
MEASURES = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in SHARES])


def _copies(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur more than once, and does it repeat an earlier one."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated | later, later


def _measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of each text of a run; one array for each."""
    raw, begins = join_texts(texts)
    count = len(texts)
    starts, ends = runs_of(NON_SPACE[raw])
    owner = np.searchsorted(begins, starts, side="right") - 1
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    chars = points[ends] - points[starts]
    per_text = lambda weights, of=owner: np.bincount(of, weights, count).astype(np.int64)
    out = {"n_words": np.bincount(owner, minlength=count), "word_chars": per_text(chars)}
    out["n_symbols"] = np.diff(np.concatenate(([0], np.cumsum(SYMBOLS[raw])))[begins])
    all_chars = np.maximum(out["word_chars"], 1)

    line_ends = np.flatnonzero(raw == 0x0A)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    first_word, next_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    filled = next_word > first_word
    line_starts, line_ends, first_word, next_word = (x[filled] for x in (line_starts, line_ends, first_word, next_word))
    line_owner = owner[first_word]
    salt = mixed(np.arange(1, count + 1, dtype=np.uint64))  # hashes of different texts must not meet
    bytes_seen = BYTE_VALUES[raw]
    _, later = _copies(span_hashes(bytes_seen, line_starts, line_ends) ^ salt[line_owner])
    sums = np.concatenate(([0], np.cumsum(chars)))
    out["n_dup_lines"] = per_text(later, line_owner)
    out["share_dup_lines"] = per_text((sums[next_word] - sums[first_word]) * later, line_owner) / all_chars

    words = span_hashes(bytes_seen, starts, ends)
    for n in sorted({RULE_WINDOW, *MOST_REPEATED}):
        first = np.flatnonzero(owner[: -n + 1] == owner[n - 1 :]) if len(owner) >= n else np.zeros(0, np.int64)
        repeated, _ = _copies(span_hashes(words, first, first + n) ^ salt[owner[first]])
        inside = covered(first[repeated], n, len(owner))
        if n == RULE_WINDOW:
            out["n_repeat_words"] = per_text(inside)
        if n in MOST_REPEATED:
            out[f"share_repeated_{n}"] = per_text(chars * inside) / all_chars
    return out


@F.arrow_udf(MEASURES)
def _measures(text: pa.Array) -> pa.Array:
    runs = [_measure(run) for run in texts_in_runs(text)] or [_measure([])]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([r[c] for r in runs])) for c in COUNTS + SHARES], COUNTS + SHARES)


def repetition(text: Column) -> Column:
    """A struct of the repetition measures of a text.

    Words are runs of anything but ASCII white space. ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in five-word windows
    found twice or more, first occurrence included), ``share_repeated_N`` and
    ``share_dup_lines`` (shares of word characters in repeated windows and lines). A null or
    empty text has no words and all measures are zero.
    """
    return _measures(text)


def breaks_base_rules(measures: Column) -> Column:
    """Too few words, or too many of them in repeated five-word windows."""
    words, repeated = measures["n_words"], measures["n_repeat_words"]
    return (words < LEAST_WORDS) | (100 * repeated > round(100 * MOST_REPEATED_WORDS) * words)


def is_varied(measures: Column) -> Column:
    """True for a text that passes the base rules, the limit on symbols and every limit on repetition coverage."""
    passes = ~breaks_base_rules(measures) & (measures["share_dup_lines"] <= MOST_IN_LINES)
    passes &= measures["n_symbols"] <= MOST_SYMBOLS * measures["n_words"]
    for n, most in MOST_REPEATED.items():
        passes &= measures[f"share_repeated_{n}"] <= most
    return passes


def keep_varied(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the repetition rules, unchanged.

    Null, empty and very short texts are dropped; repeated rows are judged alike.
    """
    return docs.filter(is_varied(repetition(F.col(text))))
