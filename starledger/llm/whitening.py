"""Whiten embeddings: centre them, turn them onto their principal components and give each unit variance.

Whitened vectors compare well by plain distance, since no direction outweighs the others. Large
corpora embed the same text many times, so equal vectors are grouped first: the covariance is a
weighted one over the different vectors, each of which is whitened once and then joined back to
its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.naming import unused
from starledger.sources.extracts import written_once

#: The covariance matrix is solved in one process: with this many dimensions it takes 128 MB.
MOST_DIMENSIONS = 4096


@dataclass(frozen=True)
class Whitening:
    """What was learnt from the vectors, and the different vectors with their whitened form.

    n: total weight. sums: weighted sum of each dimension (exact for whole numbers up to 2^53).
    variances: of the components, falling. explained: their shares of the whole variance.
    identity_error: largest entry by which the covariance of the whitened vectors differs from
    the identity matrix. vectors: columns key_a, key_b (128-bit hash of the vector), whitened.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float
    vectors: DataFrame


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added_rows(partials: DataFrame) -> dict[int, np.ndarray]:
    """Add up the partial matrices of all tasks, one row of the matrix (row, cells) at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, cells in zip(batch.column("row").to_pylist(), _matrix(batch.column("cells"))):
                sums[row] = sums[row] + cells if row in sums else cells
        if sums:
            yield pa.RecordBatch.from_pydict({"row": list(sums), "cells": [cells.tolist() for cells in sums.values()]})

    rows = partials.repartition("row").mapInArrow(add, "row long, cells array<double>").collect()
    return {r.row: np.array(r.cells) for r in rows}


def weighted_covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance of a table with columns vector and weight.

    The first pass finds the means; the second multiplies what is left after subtracting them,
    so that a large common offset costs no precision. Each task returns one matrix. Without
    rows, all three are empty.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            if batch.num_rows:
                weights = batch.column("weight").to_numpy().astype(float)
                sums = sums + np.concatenate(([weights.sum()], weights @ _matrix(batch.column("vector"))))
        if np.ndim(sums):
            yield pa.RecordBatch.from_pydict({"row": [0], "cells": [sums.tolist()]})

    totals = _added_rows(vectors.mapInArrow(total, "row long, cells array<double>"))
    if not totals:
        return 0, np.zeros(0), np.zeros((0, 0))
    n, sums = totals[0][0], totals[0][1:]
    means = sums / n

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(means), len(means)))
        for batch in batches:
            centred = _matrix(batch.column("vector")) - means if batch.num_rows else np.zeros((0, len(means)))
            products += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"row": list(range(len(means))), "cells": products.tolist()})

    products = _added_rows(vectors.mapInArrow(multiply, "row long, cells array<double>"))
    return int(n), sums, np.array([products[i] for i in range(len(means))]) / n


def _keys(vector: Column) -> list[Column]:
    return [F.xxhash64(vector), F.xxhash64(F.lit("second"), vector)]


def fit(df: DataFrame, vector: str, components: int | None = None, weights: str = "rows") -> Whitening:
    """Learn the whitening of a column of number arrays and apply it to the different vectors.

    With ``weights="rows"`` a vector counts as often as it occurs, with ``"distinct"`` once.
    Left out are vectors that are null, hold a null, NaN or infinity, or have another length
    than most. ``components`` keeps the strongest ones (default: all); directions without
    variance can't be scaled and are never kept, so a single or constant vector has none.
    """
    if weights not in ("rows", "distinct"):
        raise ValueError(f"weights must be 'rows' or 'distinct', not {weights!r}")
    as_double = F.col(vector).cast("array<double>")
    finite = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    counted = df.select(as_double.alias("vector")).filter(finite & (F.size("vector") > 0)).groupBy("vector").agg(F.count(F.lit(1)).alias("weight"))
    counted = written_once(counted, "different-vectors")
    usual = counted.groupBy(F.size("vector").alias("length")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), "length").first()
    length = usual.length if usual else 0
    if length > MOST_DIMENSIONS:
        raise ValueError(f"vectors of {length} dimensions: at most {MOST_DIMENSIONS} can be whitened")
    different = counted.filter(F.size("vector") == length)
    weighted = different if weights == "rows" else different.withColumn("weight", F.lit(1).cast("long"))

    n, sums, covariance = weighted_covariance(weighted)
    variances, directions = np.linalg.eigh(covariance) if n else (np.zeros(0), np.zeros((0, 0)))
    variances, directions = variances[::-1], directions[:, ::-1]
    whole = np.trace(covariance)
    kept = np.flatnonzero(variances > len(variances) * np.finfo(float).eps * max(variances, default=0))[:components]
    variances, scaled, means = variances[kept], directions[:, kept] / np.sqrt(variances[kept]), sums / max(n, 1)

    @F.arrow_udf("array<double>")
    def whiten_all(vectors: pa.Array) -> pa.Array:
        white = (_matrix(vectors) - means) @ scaled if len(vectors) else np.zeros((0, len(kept)))
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * len(kept), white.ravel())

    key_a, key_b = _keys(F.col("vector"))
    white = weighted.select(key_a.alias("key_a"), key_b.alias("key_b"), "weight", whiten_all("vector").alias("whitened"))
    white = written_once(white, "whitened-vectors")
    error = 0.0
    if len(kept):
        _, _, remaining = weighted_covariance(white.select(F.col("whitened").alias("vector"), "weight"))
        error = float(np.abs(remaining - np.eye(len(kept))).max())
    return Whitening(n, sums, variances, variances / whole if whole else variances, error, white.drop("weight"))


def whiten(df: DataFrame, vector: str, fitted: Whitening, name: str = "whitened") -> DataFrame:
    """The rows of ``df`` with the whitened form of their vector in a further column ``name``.

    ``df`` must hold the rows the whitening was fitted on, or some of them; rows whose vector
    was left out there are left out here as well. Only hashes of the vectors are joined, and
    adaptive execution splits the rows of a very frequent vector.
    """
    keys = [unused(df, c) for c in ("key_a", "key_b")]
    white = fitted.vectors.select(F.col("key_a").alias(keys[0]), F.col("key_b").alias(keys[1]), F.col("whitened").alias(name))
    return df.withColumns(dict(zip(keys, _keys(F.col(vector).cast("array<double>"))))).join(white, keys).drop(*keys)
