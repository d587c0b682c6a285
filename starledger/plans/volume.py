"""Volume-monitor queries: scored daily series, threshold sweep, summary and ordered alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import volume as V
from starledger.operators.joins import attach_scalars
from starledger.plans.models import WAREHOUSE_SQL
from starledger.plans.warehouse import Warehouse
from starledger.sources.extracts import work_folder, write_table

SCORED_COLUMNS = [
    "company_key", "company_name", "txn_date", "row_count", "expected", "poisson_residual", "robust_z",
    "is_anomaly", "direction",
]


def scored_daily_volume(wh: Warehouse, window: int = 28, threshold: float = 5.0) -> DataFrame:
    """Daily transaction counts per company scored against a centred rolling median."""
    daily = V.daily_counts(wh.fct_inventory_cost, wh.dim_company)
    scored = V.score_series(daily, window=window, threshold=threshold)
    names = wh.dim_company.select("company_key", "company_name")
    return scored.join(F.broadcast(names), "company_key").select(*SCORED_COLUMNS)


def monitor_daily_volume(
    spark: SparkSession, folder: str, target: str | None = None, window: int = 28, threshold: float = 5.0
) -> DataFrame:
    """Per company and day: count, rolling expectation, Poisson residual, robust z and direction.

    Writes the scored series to ``<target>/daily`` and the flagged days, in date order, to
    ``<target>/alerts``; returns the written series.
    """
    target = target or work_folder(spark, "volume-monitor")
    write_table(scored_daily_volume(Warehouse(spark, folder), window, threshold), f"{target}/daily")
    daily = spark.read.parquet(f"{target}/daily")
    write_table(V.ordered_alerts(daily), f"{target}/alerts")
    return daily


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Company-days flagged by each score at thresholds 3, 4, 5 and 6."""
    return V.threshold_sweep(scored_daily_volume(Warehouse(spark, folder)))


def incident_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-line summary of the volume monitor."""
    return V.incident_summary(scored_daily_volume(Warehouse(spark, folder)))


def ordered_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Volume alerts in date order, each company's largest spike marked."""
    alerts = V.ordered_alerts(scored_daily_volume(Warehouse(spark, folder)))
    return alerts.select(
        "alert_rank", "company_key", "company_name", "txn_date", "row_count", "expected", "poisson_residual",
        "direction", "is_largest_spike",
    )


def freshness(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Per known company: first and last reporting date of live rows and the lag behind the newest."""
    live = fact.where((F.col("is_deleted") == 0) & F.col("txn_timestamp").isNotNull())
    per = live.groupBy("company_key").agg(
        F.min(F.to_date("txn_timestamp")).alias("first_date"),
        F.max(F.to_date("txn_timestamp")).alias("last_date"),
        F.count(F.lit(1)).alias("live_rows"),
    )
    names = dim_company.select("company_key", "company_name")
    per = per.join(F.broadcast(names), "company_key")
    newest = per.agg(F.max("last_date").alias("_newest"))
    return attach_scalars(per, newest).select(
        "company_key", "company_name", "first_date", "last_date",
        F.datediff("_newest", "last_date").alias("days_behind"), "live_rows",
    )


def extract_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Which companies' extracts stop early: last live transaction date and days behind the newest."""
    wh = Warehouse(spark, folder)
    return freshness(wh.fct_inventory_cost, wh.dim_company)


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

SCORED_DAILY_VOLUME_CTES = WAREHOUSE_SQL + """
, vol_live AS (
    SELECT f.company_key, CAST(f.txn_timestamp AS DATE) AS txn_date
    FROM fct_inventory_cost f
    WHERE f.is_deleted = 0 AND f.txn_timestamp IS NOT NULL
      AND f.company_key IN (SELECT company_key FROM dim_company)
), vol_counts AS (
    SELECT company_key, txn_date, COUNT(*) AS row_count FROM vol_live GROUP BY 1, 2
), vol_bounds AS (
    SELECT MIN(txn_date) AS lo, MAX(txn_date) AS hi FROM vol_counts
), vol_spine AS (
    SELECT e.company_key, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS txn_date
    FROM (SELECT DISTINCT company_key FROM vol_counts) e, vol_bounds b
), vol_dense AS (
    SELECT s.company_key, s.txn_date, coalesce(c.row_count, 0) AS row_count
    FROM vol_spine s LEFT JOIN vol_counts c USING (company_key, txn_date)
    WHERE s.txn_date > (SELECT lo FROM vol_bounds) AND s.txn_date < (SELECT hi FROM vol_bounds)
), vol_roll AS (
    SELECT *, CASE WHEN COUNT(row_count) OVER w >= 9 THEN median(row_count) OVER w END AS expected
    FROM vol_dense
    WINDOW w AS (PARTITION BY company_key ORDER BY txn_date ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING)
), vol_dev AS (
    SELECT *, abs(row_count - expected) AS dev FROM vol_roll
), vol_scale AS (
    SELECT *, CASE WHEN COUNT(dev) OVER w >= 9 THEN 1.4826 * median(dev) OVER w END AS s
    FROM vol_dev
    WINDOW w AS (PARTITION BY company_key ORDER BY txn_date ROWS BETWEEN 14 PRECEDING AND 13 FOLLOWING)
), vol_scored AS (
    SELECT v.company_key, d.company_name, v.txn_date, v.row_count, v.expected,
           (v.row_count - v.expected) / sqrt(greatest(v.expected, 1.0)) AS poisson_residual,
           (v.row_count - v.expected) / (CASE WHEN v.s IS NULL OR v.s = 0 THEN 1.0 ELSE v.s END) AS robust_z
    FROM vol_scale v JOIN dim_company d ON v.company_key = d.company_key
    WHERE v.expected IS NOT NULL
), vol_final AS (
    SELECT *, abs(poisson_residual) >= 5.0 AS is_anomaly,
           CASE WHEN abs(poisson_residual) >= 5.0 AND poisson_residual < 0 THEN 'DROP'
                WHEN abs(poisson_residual) >= 5.0 AND poisson_residual > 0 THEN 'SPIKE'
                ELSE 'normal' END AS direction
    FROM vol_scored
)
"""

MONITOR_DAILY_VOLUME_SQL = SCORED_DAILY_VOLUME_CTES + "SELECT * FROM vol_final\n"

THRESHOLD_SWEEP_SQL = SCORED_DAILY_VOLUME_CTES + """
SELECT t.threshold,
       (SELECT COUNT(*) FROM vol_final WHERE abs(poisson_residual) >= t.threshold) AS poisson_flags,
       (SELECT COUNT(*) FROM vol_final WHERE abs(robust_z) >= t.threshold) AS robust_flags
FROM (VALUES (3.0), (4.0), (5.0), (6.0)) AS t(threshold)
"""

INCIDENT_SUMMARY_SQL = SCORED_DAILY_VOLUME_CTES + """
SELECT COUNT(*) AS days_checked,
       COUNT(*) FILTER (WHERE is_anomaly) AS flagged,
       COUNT(*) FILTER (WHERE is_anomaly AND direction = 'DROP') AS drops,
       COUNT(*) FILTER (WHERE is_anomaly AND direction = 'DROP' AND row_count = 0) AS zero_days,
       COUNT(*) FILTER (WHERE is_anomaly AND direction = 'SPIKE') AS spikes,
       MAX(CASE WHEN is_anomaly AND direction = 'SPIKE' AND expected <> 0 THEN row_count / expected END)
           AS max_spike_ratio
FROM vol_final
"""

ORDERED_ALERTS_SQL = SCORED_DAILY_VOLUME_CTES + """
, alerts AS (SELECT * FROM vol_final WHERE is_anomaly)
SELECT CAST(row_number() OVER (ORDER BY txn_date, company_key) AS INTEGER) AS alert_rank,
       company_key, company_name, txn_date, row_count, expected, poisson_residual, direction,
       (direction = 'SPIKE' AND row_number() OVER (
            PARTITION BY company_key
            ORDER BY CASE WHEN direction = 'SPIKE' THEN 0 ELSE 1 END, poisson_residual DESC, txn_date) = 1)
           AS is_largest_spike
FROM alerts
"""

EXTRACT_FRESHNESS_SQL = WAREHOUSE_SQL + """
, per AS (
    SELECT f.company_key, d.company_name,
           MIN(CAST(f.txn_timestamp AS DATE)) AS first_date, MAX(CAST(f.txn_timestamp AS DATE)) AS last_date,
           COUNT(*) AS live_rows
    FROM fct_inventory_cost f JOIN dim_company d ON f.company_key = d.company_key
    WHERE f.is_deleted = 0 AND f.txn_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT company_key, company_name, first_date, last_date,
       CAST(date_diff('day', last_date, (SELECT MAX(last_date) FROM per)) AS INTEGER) AS days_behind,
       live_rows
FROM per
"""
