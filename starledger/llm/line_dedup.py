"""Line deduplication: three consecutive lines that stand somewhere before are removed.

Navigation blocks, disclaimers and quoted passages repeat over documents that are otherwise
different. Windows of three lines overlap, so a longer repeated block is found whatever its
length, and a single short line that many documents share by chance is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.naming import unused
from starledger.sources.extracts import written_once

WINDOW = 3


def _trimmed_lines(text: Column) -> Column:
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r")))


def _filled(lines: Column) -> Column:
    """Positions of the lines that are not blank."""
    return F.array_compact(F.transform(lines, lambda line, i: F.when(line != "", i)))


def _windows(lines: Column, filled: Column) -> Column:
    """Each window of consecutive non-blank lines: where it starts among them, and 96 bits of hash."""
    starts = F.when(F.size(filled) >= WINDOW, F.sequence(F.lit(0), F.size(filled) - WINDOW)).otherwise(F.array().cast("array<int>"))

    def window(i: Column) -> Column:
        members = [F.get(lines, F.get(filled, i + k)) for k in range(WINDOW)]
        return F.struct(i.alias("start"), F.xxhash64(*members).alias("h1"), F.hash(*members).alias("h2"))

    return F.transform(starts, window)


def _covered(runs: Column, filled: Column) -> Column:
    """The line positions inside ``runs`` of non-blank lines, each once.

    ``filled`` is bound by a lambda of its own, or Spark may compute it anew for each line.
    """
    def positions(of: Column) -> Column:
        return F.flatten(F.transform(runs, lambda run: F.transform(F.sequence(run["from"], run["to"]), lambda j: F.get(of, j))))

    return F.array_distinct(F.get(F.transform(F.array(filled), positions), 0))


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Remove later occurrences of repeated three-line windows from ``text``.

    Adds ``n_lines`` and ``n_removed`` (replacing columns of these names); every row stays,
    in any order, with its other columns. Lines are compared without white space at their
    ends; blank lines are skipped when windows are formed and are never removed. The first
    occurrence is the one with the smallest key, then text hash, then position; where a later
    occurrence of the same window overlaps it, the shared lines stay. A first occurrence can
    lose lines to other windows that began earlier, but an earlier copy of every removed line
    stays. Rows that repeat both key and text count as one document. A null text stays null
    with zero lines; a text of fewer than three non-blank lines has no window and stays as it
    is.
    """
    text_hash, mark, marked_key, marked_hash = (unused(docs, c) for c in ("text_hash", "marks", "marked_key", "marked_hash"))
    docs = docs.withColumn(text_hash, F.xxhash64(text))
    lines = docs.select(F.col(key).alias("key"), F.col(text_hash).alias("hash"), _trimmed_lines(F.col(text)).alias("lines"))
    lines = lines.withColumn("filled", _filled(F.col("lines"))).withColumn("w", F.explode(_windows(F.col("lines"), F.col("filled"))))
    windows = written_once(lines.select("w.h1", "w.h2", F.struct("key", "hash", "w.start").alias("place")), "line-windows")
    repeated = written_once(
        windows.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("not first <=> last").drop("last"),
        "repeated-windows",
    )
    place, first = F.col("place"), F.col("first")
    overlaps = place["key"].eqNullSafe(first["key"]) & (place["hash"] == first["hash"])
    begin = F.when(overlaps, F.greatest(place["start"], first["start"] + WINDOW)).otherwise(place["start"])
    marks = (
        windows.join(repeated, ["h1", "h2"])
        .filter(~place.eqNullSafe(first))
        .groupBy(place["key"].alias(marked_key), place["hash"].alias(marked_hash))
        .agg(F.collect_set(F.struct(begin.alias("from"), (place["start"] + WINDOW - 1).alias("to"))).alias(mark))
    )
    same = F.col(key).eqNullSafe(F.col(marked_key)) & (F.col(text_hash) == F.col(marked_hash))
    return _without_marked(docs.join(marks, same, "left"), text, mark).drop(text_hash, mark, marked_key, marked_hash)


def _without_marked(docs: DataFrame, text: str, mark: str) -> DataFrame:
    """Take the marked lines out of ``text`` and count lines and removals."""
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    lines, filled, removed = (unused(docs, c) for c in ("lines", "filled", "removed"))
    docs = docs.select(*others, F.split(F.col(text), "\n", -1).alias(lines), F.when(F.col(mark).isNotNull(), _filled(_trimmed_lines(F.col(text)))).alias(filled))
    docs = docs.select(*others, lines, _covered(F.col(mark), F.col(filled)).alias(removed))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed))
    rebuilt = F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n")
    return docs.select(
        *[F.when(F.col(removed).isNotNull(), rebuilt).otherwise(F.col(c)).alias(c) if c == text else c for c in others],
        F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col(removed).isNull(), 0).otherwise(F.size(removed)).cast("long").alias("n_removed"),
    )
