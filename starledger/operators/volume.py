"""Daily volume monitoring: missing or doubled extracts show up as drops and spikes.

Counting per company and day shrinks the data before the first shuffle; the series is
then at most (companies x days in the span) rows, so the rolling windows, which are
partitioned by company, work on small partitions whatever the transaction volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.joins import attach_scalars, densify
from starledger.sources.extracts import written_once

MAD_SCALE = 1.4826


def centred_frame(window: int) -> tuple[int, int]:
    """Row offsets of a centred window of ``window`` rows (pandas' ``center=True``)."""
    return -(window // 2), (window - 1) // 2


def min_values(window: int) -> int:
    """Values a frame needs before its median counts as a baseline."""
    return max(5, window // 3)


def daily_counts(
    fact: DataFrame, companies: DataFrame, entity: str = "company_key", ts: str = "txn_timestamp",
    day: str = "txn_date", trim_edges: bool = True,
) -> DataFrame:
    """Rows per known entity and date, densified (absent days are 0); edge dates dropped.

    Rows must be live and have a timestamp; entities absent from ``companies`` are left out.
    The global first and last dates are partial and are dropped when ``trim_edges``.
    """
    known = companies.select(entity).distinct()
    live = fact.where((F.col("is_deleted") == 0) & F.col(ts).isNotNull()).join(
        F.broadcast(known), entity, "left_semi"
    )
    # a few rows that the series, its bounds and its calendar all read: count once
    counts = live.groupBy(entity, F.to_date(ts).alias(day)).agg(F.count(F.lit(1)).alias("row_count"))
    counts = written_once(counts, "daily-counts")
    dense = densify(counts, entity, day, "row_count")
    if not trim_edges:
        return dense
    bounds = counts.agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    return (
        attach_scalars(dense, bounds)
        .where((F.col(day) > F.col("_first")) & (F.col(day) < F.col("_last")))
        .drop("_first", "_last")
    )


def rolling_median(value: str, frame: Window, needed: int) -> Column:
    """Median over a window frame; NULL when the frame holds fewer than ``needed`` values."""
    return F.when(F.count(F.col(value)).over(frame) >= needed, F.percentile(F.col(value), 0.5).over(frame))


def score_series(
    daily: DataFrame, entity: str = "company_key", day: str = "txn_date", window: int = 28,
    threshold: float = 5.0, frame: tuple[int, int] | None = None,
) -> DataFrame:
    """Poisson residual and robust z of each day against a rolling median baseline.

    ``frame`` defaults to the centred window; a trailing frame such as (-28, -1) judges a
    day by the days before it only. Rows without a baseline are dropped last.
    """
    lo, hi = frame if frame is not None else centred_frame(window)
    w = Window.partitionBy(entity).orderBy(day).rowsBetween(lo, hi)
    need = min_values(window)
    base = daily.withColumn("expected", rolling_median("row_count", w, need))
    dev = base.withColumn("_dev", F.abs(F.col("row_count") - F.col("expected")))
    scale = F.lit(MAD_SCALE) * rolling_median("_dev", w, need)
    scale = F.when(scale.isNull() | (scale == 0), F.lit(1.0)).otherwise(scale)
    diff = F.col("row_count") - F.col("expected")
    scored = dev.withColumn("robust_z", diff / scale).withColumn(
        "poisson_residual", diff / F.sqrt(F.greatest(F.col("expected"), F.lit(1.0)))
    )
    return flag_direction(scored.where(F.col("expected").isNotNull()).drop("_dev"), threshold)


def flag_direction(scored: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Anomalous when |residual| >= threshold; DROP or SPIKE by its sign, else normal."""
    r = F.col("poisson_residual")
    anomalous = F.abs(r) >= threshold
    return scored.withColumn("is_anomaly", F.coalesce(anomalous, F.lit(False))).withColumn(
        "direction",
        F.when(anomalous & (r < 0), "DROP").when(anomalous & (r > 0), "SPIKE").otherwise("normal"),
    )


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = (3.0, 4.0, 5.0, 6.0)) -> DataFrame:
    """Flags per threshold for the Poisson residual and the robust z; one pass over the series."""
    counts = scored.agg(
        *[F.count_if(F.abs("poisson_residual") >= t).alias(f"p{i}") for i, t in enumerate(thresholds)],
        *[F.count_if(F.abs("robust_z") >= t).alias(f"r{i}") for i, t in enumerate(thresholds)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"p{i}").alias("poisson_flags"), F.col(f"r{i}").alias("robust_flags"))
            for i, t in enumerate(thresholds)
        ]
    )
    return counts.select(F.inline(rows))


def incident_summary(scored: DataFrame) -> DataFrame:
    """Days checked and flagged; drops, zero days and spikes; the largest spike's size."""
    flagged = F.col("is_anomaly")
    spike = flagged & (F.col("direction") == "SPIKE")
    drop = flagged & (F.col("direction") == "DROP")
    return scored.agg(
        F.count(F.lit(1)).alias("days_checked"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(drop).alias("drops"),
        F.count_if(drop & (F.col("row_count") == 0)).alias("zero_days"),
        F.count_if(spike).alias("spikes"),
        F.max(F.when(spike & (F.col("expected") != 0), F.col("row_count") / F.col("expected"))).alias("max_spike_ratio"),
    )


def ordered_alerts(scored: DataFrame, entity: str = "company_key", day: str = "txn_date") -> DataFrame:
    """Flagged days numbered by date then entity, with each entity's largest spike marked.

    Alerts are few (a handful per entity), so numbering them in one ordered window is cheap.
    """
    alerts = scored.where(F.col("is_anomaly"))
    spikes = Window.partitionBy(entity).orderBy(
        F.when(F.col("direction") == "SPIKE", 0).otherwise(1), F.col("poisson_residual").desc(), F.col(day)
    )
    ranked = alerts.withColumn(
        "is_largest_spike", (F.row_number().over(spikes) == 1) & (F.col("direction") == "SPIKE")
    )
    return ranked.withColumn("alert_rank", F.row_number().over(Window.orderBy(day, entity)).cast("int"))
