"""A dimension that keeps its history, built from successive full extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.joins import attach_scalars


def versions(rows: DataFrame, key: str, date: str, values: Sequence[str]) -> DataFrame:
    """One row for each unbroken run of extracts in which a key has the same values.

    ``rows`` holds every extract's rows with its ``date``; repeated rows count once and NULL
    equals NULL. Returns the key, the values, ``valid_from`` (the run's first extract) and
    ``valid_to`` (the next extract of the table after the run, NULL for the newest). A key has
    one row per extract, so no window is large; the extracts' dates are one small array.
    """
    dates = rows.agg(F.array_sort(F.collect_set(date)).alias("_dates"))
    dated = attach_scalars(rows.select(key, date, F.struct(*values).alias("_values")).distinct(), dates)
    dated = dated.withColumn("_at", F.array_position("_dates", F.col(date)))
    in_order = Window.partitionBy(key).orderBy("_at")
    goes_on = (F.lag("_at").over(in_order) == F.col("_at") - 1) & F.lag("_values").over(in_order).eqNullSafe(F.col("_values"))
    numbered = dated.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_version", F.sum("_new").over(in_order))
    runs = numbered.groupBy(key, "_version").agg(
        F.min_by("_values", "_at").alias("_values"), F.min(date).alias("valid_from"), F.max("_at").alias("_last"), F.first("_dates").alias("_dates")
    )
    return runs.select(key, "_values.*", "valid_from", F.get("_dates", F.col("_last").cast("int")).alias("valid_to"))
