"""Exact quantiles per group without gathering any group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a third of a 100 TB table would have to fit in one task. The
operator here is exact but only ever ranks a narrow band of each group:

1. A mergeable sketch (``percentile_approx``, rank error at most n / accuracy) gives two
   values per group that bracket the wanted ranks.
2. One aggregate counts, per group, the values below the bracket and inside it.
3. Only the values inside the bracket (about 4 n / accuracy per group) are ranked, piece
   by piece between further sketch points; the wanted ranks are read off and interpolated.

A group whose bracket does not hold the wanted ranks (not expected, since the sketch's
error bound is deterministic) has its bracket widened to all of its values, so the result
is exact in every case. All steps are aggregates and joins. Per group they stay one lazy
plan; the few numbers that bracket a global quantile are written between the steps, since
Spark would otherwise compute them again for each step that uses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.joins import attach_scalars, same_keys
from starledger.sources.extracts import written_once


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], few_groups: bool = False) -> DataFrame:
    """Attach per-group statistics to rows; a hot group's rows can be split over tasks.

    The statistics of ``few_groups`` go to where the rows are, which are neither moved nor sorted.
    """
    if not keys:
        return attach_scalars(left, right)
    stats = right.withColumnsRenamed({k: f"_g_{k}" for k in keys})
    if few_groups:
        stats = F.broadcast(stats)
    cond = same_keys([left[k] for k in keys], [stats[f"_g_{k}"] for k in keys])
    return left.join(stats, cond).drop(*[f"_g_{k}" for k in keys])


def group_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float,
    out: str = "quantile",
    accuracy: int = 2_000,
    pieces: int = 64,
    few_groups: bool = False,
) -> DataFrame:
    """Exact ``q`` quantile of ``value`` per group, by linear interpolation between ranks.

    With n non-NULL values sorted as v, p = q (n - 1) and the result is
    v[floor p] + (p - floor p) (v[floor p + 1] - v[floor p]) (numpy's default, and SQL's
    ``quantile_cont``). NULL values are ignored; groups without values are absent.
    Returns the keys, ``out`` and ``<out>_n`` (the number of values).

    ``accuracy`` trades sketch size for band size: the band ranked per group holds about
    4 n / accuracy values. The band is cut at ``pieces - 1`` further sketch points and
    ranked piece by piece in parallel, after the pieces' counts give each piece's offset,
    so even a global quantile over the whole table ranks only 4 n / (accuracy x pieces)
    values per task.

    Set ``few_groups`` where there are at most some thousand groups, such as classes: then none
    of them, however large, is gathered in one task for a join.
    """
    keys = list(keys)
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    slack = 2.0 / accuracy
    lo_q, hi_q = max(0.0, q - slack), min(1.0, q + slack)
    bounds = [lo_q + (hi_q - lo_q) * i / pieces for i in range(pieces + 1)]
    group = vals.groupBy(*keys) if keys else vals.groupBy()
    sketch = group.agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", bounds, accuracy).alias("_b"),
    )
    pos = F.lit(q) * (F.col("_n") - 1)
    sketch = sketch.select(
        *keys,
        "_n",
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[pieces].alias("_hi"),
        F.slice("_b", 2, pieces - 1).alias("_cuts"),
        F.floor(pos).cast("long").alias("_k0"),
        F.least(F.floor(pos) + 1, F.col("_n") - 1).cast("long").alias("_k1"),
        (pos - F.floor(pos)).alias("_frac"),
    )
    if not keys:
        sketch = written_once(sketch, "quantile-sketch")
    tagged = _join_groups(vals, sketch, keys, few_groups)
    in_band = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    tally = (tagged.groupBy(*keys) if keys else tagged.groupBy()).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(in_band).alias("_inband"),
    )
    # a group whose bracket misses a wanted rank ranks all of its values instead
    ok = (F.col("_below") <= F.col("_k0")) & (F.col("_below") + F.col("_inband") > F.col("_k1"))
    checked = _join_groups(sketch, tally, keys).select(
        *keys, "_n", "_k0", "_k1", "_frac", "_cuts",
        F.when(ok, F.col("_lo")).otherwise(F.lit(float("-inf"))).alias("_lo"),
        F.when(ok, F.col("_hi")).otherwise(F.lit(float("inf"))).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    if not keys:
        checked = written_once(checked, "quantile-bracket")
    band = _join_groups(vals, checked, keys, few_groups).where(
        (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    ).withColumn("_piece", F.size(F.filter("_cuts", lambda c: c < F.col("_v")))).drop("_cuts")
    # equal values are one row with a count, so a group of one repeated value is no more work
    rank = ["_k0", "_k1", "_frac", "_n", "_below"]
    counted = band.groupBy(*keys, "_piece", "_v", *rank).agg(F.count(F.lit(1)).alias("_size"))
    if not keys:
        counted = written_once(counted, "quantile-band")
    # values in earlier pieces of the same group: a running total over a few dozen rows per group
    sizes = counted.groupBy(*keys, "_piece").agg(F.sum("_size").alias("_size"))
    earlier = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(*keys, "_piece", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_piece").orderBy("_v")
    # the ranks of a value run from _r to _end (exclusive)
    ranked = counted.join(offsets, [*keys, "_piece"]).withColumn(
        "_end", F.sum("_size").over(within) + F.col("_below") + F.col("_offset")
    ).withColumn("_r", F.col("_end") - F.col("_size"))

    def holds(k: str):
        return (F.col("_r") <= F.col(k)) & (F.col(k) < F.col("_end"))

    picked = ranked.where(holds("_k0") | holds("_k1"))
    return (picked.groupBy(*keys, "_frac", "_n") if keys else picked.groupBy("_frac", "_n")).agg(
        F.max(F.when(holds("_k0"), F.col("_v"))).alias("_v0"),
        F.max(F.when(holds("_k1"), F.col("_v"))).alias("_v1"),
    ).select(
        *keys,
        (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias(out),
        F.col("_n").alias(f"{out}_n"),
    )
