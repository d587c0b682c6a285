"""Rows related by time: repeats, overlapping spans, and the last value known before a moment.

All three sort rows along a timeline and pass over them once, instead of comparing pairs. The
timeline of a very frequent key is cut into stretches that different tasks can work on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970 as a wall clock without time zone shows them, so that no hour is missing or doubled."""
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def repeats(rows: DataFrame, same: Sequence[str], time: str, within: str = "24 hours") -> DataFrame:
    """Runs of rows that are equal in ``same`` (NULL equals NULL) and follow each other closely in time.

    A row at most ``within`` after the one before it belongs to the same run. One row per run
    of two rows or more: ``same``, first_at, last_at and ``copies``, the rows after the first.
    Rows at the same time are counted before the timeline is sorted, so many exact copies are
    one row there.
    """
    line = Window.partitionBy(*same).orderBy(time)
    gap = F.col(time) > F.lag(time).over(line) + F.expr(f"INTERVAL {within}")
    moments = rows.groupBy(*same, time).agg(F.count(F.lit(1)).alias("_rows"))
    runs = moments.withColumn("_new", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("_run", F.sum("_new").over(line))
    found = runs.groupBy(*same, "_run").agg(
        F.min(time).alias("first_at"), F.max(time).alias("last_at"), (F.sum("_rows") - 1).alias("copies")
    )
    return found.where("copies > 0").drop("_run")


def overlaps(spans: DataFrame, keys: Sequence[str], start: str, end: str, longest: int, stretch: int = 28 * 86_400) -> DataFrame:
    """Spans that share time with others of the same key: all columns, ``n_overlapping`` and ``shared``.

    ``start`` and ``end`` are whole numbers, such as seconds; touching spans share nothing. Equal
    rows count once, and no span may be longer than ``longest``. ``n_overlapping`` counts the
    other spans, ``shared`` is how much of a span at least one of them covers.

    A key's timeline is cut into stretches. Each holds the spans that begin in it and, for
    comparison, those of its neighbours that reach it or that its last spans may reach. Within a
    stretch one pass over sorted starts and ends is enough: a span overlaps those that have begun
    before it ends, less those that have ended before it begins.
    """
    span = F.struct(*[F.col(c) for c in spans.columns])
    own = F.floor(F.col(start) / stretch)
    touched = F.sequence(F.floor((F.col(start) - longest) / stretch), F.floor((F.col(end) - 1) / stretch))
    dealt = spans.where(F.col(end) > F.col(start)).distinct().select(
        *keys, F.col(start).alias("_start"), F.col(end).alias("_end"), span.alias("_span"), own.alias("_own"), F.explode(touched).alias("_stretch")
    )
    edges = F.explode(F.array(F.struct(F.col("_end").alias("at"), F.lit(0).alias("begins")), F.struct(F.col("_start").alias("at"), F.lit(1).alias("begins"))))
    events = dealt.withColumn("_edge", edges).select(*keys, "_stretch", "_own", "_span", "_edge.*")
    line = Window.partitionBy(*keys, "_stretch").orderBy("at", "begins")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumns({
        "_begun": F.sum("begins").over(so_far), "_ended": F.sum(1 - F.col("begins")).over(so_far), "_since": F.col("at") - F.lag("at").over(line),
    })
    # between the last event and this one, as many spans were open as had begun and not ended before it
    open_before = F.col("_begun") - F.col("_ended") - F.when(F.col("begins") == 1, 1).otherwise(-1)
    busy = F.sum(F.when(open_before >= 2, F.col("_since")).otherwise(0)).over(so_far)
    both = counted.withColumn("_busy", busy).where("_own = _stretch").groupBy(*keys, "_stretch", "_span").agg(
        (F.max(F.when(F.col("begins") == 0, F.col("_begun"))) - F.max(F.when(F.col("begins") == 1, F.col("_ended"))) - 1).alias("n_overlapping"),
        (F.max(F.when(F.col("begins") == 0, F.col("_busy"))) - F.max(F.when(F.col("begins") == 1, F.col("_busy")))).alias("shared"),
    )
    return both.where("n_overlapping > 0").select("_span.*", "n_overlapping", "shared")


def last_before(rows: DataFrame, known: DataFrame, keys: Sequence[str], time: str, values: Sequence[str], name: str = "last") -> DataFrame:
    """Attach to each row the latest of the ``known`` rows with the same keys that is strictly earlier.

    ``name`` becomes a struct of the known row's ``time`` and ``values``, or NULL if there is
    none or if a key or the time is NULL. Of known rows at the same time, the one with the
    greatest values counts. Months are handled apart, each beginning with what was known at the
    end of those before it, so a frequent key is no single task's work.
    """
    month = F.trunc(time, "month").alias("_month")
    complete = F.lit(True)
    for c in (*keys, time):
        complete &= F.col(c).isNotNull()
    fact = F.struct(time, *values)
    facts = known.where(complete).select(*keys, month, F.col(time).alias("_at"), fact.alias("_fact"))
    given = F.struct(*[F.col(c) for c in rows.columns])
    asking = rows.where(complete).select(*keys, month, F.col(time).alias("_at"), given.alias("_given"))

    by_month = facts.groupBy(*keys, "_month").agg(F.max("_fact").alias("_fact"))
    by_month = by_month.unionByName(asking.select(*keys, "_month").distinct(), allowMissingColumns=True)
    by_month = by_month.groupBy(*keys, "_month").agg(F.max("_fact").alias("_fact"))
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_month.withColumn("_fact", F.max("_fact").over(earlier)).where("_fact IS NOT NULL")

    # at the same moment a row comes before the facts, which aren't earlier than it
    line = asking.withColumn("_order", F.lit(1)).unionByName(facts.withColumn("_order", F.lit(2)), allowMissingColumns=True)
    line = line.unionByName(carried.withColumn("_order", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_month").orderBy(F.asc_nulls_first("_at"), "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn(name, F.max("_fact").over(so_far)).where("_order = 1").select("_given.*", name)
    return found.unionByName(rows.where(~complete), allowMissingColumns=True)
