"""Live volume monitor: the inventory extract read as a stream, each company-day judged
against the 28 days before it.

The stream's state is tiny (one count per company and day), so it is kept as a table:
each micro-batch is staged exactly like the warehouse fact, counted per company and
reporting date, added to the counts of the batch before and written to a partition
``batch_id=<n>``. A replayed micro-batch overwrites its own partition, so counts are
exactly-once, and the checkpoint of the streaming query lets a stopped run resume where it
left off. After every micro-batch the alerts are recomputed and rewritten, so they are current as soon as a batch is decided. Silent days still count as 0 because the series
is densified over the whole span rather than built from arriving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import volume as V
from starledger.operators.joins import attach_scalars, densify
from starledger.operators.staging import stg_companies, stg_inventory
from starledger.settings import DEFAULT_SETTINGS, Settings
from starledger.sources.extracts import read_extract, read_stream, read_totals, work_folder
from starledger.sources.schemas import RAW_SCHEMAS

COUNTS = "company_key int, txn_date date, row_count long"
LIVE_COLUMNS = ["company_key", "txn_date", "row_count", "expected", "poisson_residual", "is_anomaly", "direction"]


def batch_counts(batch: DataFrame, entity: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Live rows with a timestamp of known companies, counted per company and reporting date."""
    staged = stg_inventory(batch, entity, settings)
    known = stg_companies(entity).select("company_key")
    return (
        staged.where((F.col("is_deleted") == 0) & F.col("txn_timestamp").isNotNull())
        .join(F.broadcast(known), "company_key", "left_semi")
        .groupBy("company_key", F.to_date("txn_timestamp").alias("txn_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def score_trailing(counts: DataFrame, window: int = 28, threshold: float = 5.0) -> DataFrame:
    """Densified, edge-trimmed series scored against the median of the ``window`` days before each day."""
    total = counts.groupBy("company_key", "txn_date").agg(F.sum("row_count").alias("row_count"))
    dense = densify(total, "company_key", "txn_date", "row_count")
    bounds = total.agg(F.min("txn_date").alias("_first"), F.max("txn_date").alias("_last"))
    trimmed = attach_scalars(dense, bounds).where(
        (F.col("txn_date") > F.col("_first")) & (F.col("txn_date") < F.col("_last"))
    ).drop("_first", "_last")
    scored = V.score_series(trimmed, window=window, threshold=threshold, frame=(-window, -1))
    return scored.select(*LIVE_COLUMNS)


def run_live_volume_monitor(
    spark: SparkSession,
    folder: str,
    state: str,
    table: str = "inventory_cost_txn",
    files_per_batch: int | None = 1,
    settings: Settings = DEFAULT_SETTINGS,
    window: int = 28,
    threshold: float = 5.0,
) -> DataFrame:
    """Run the monitor over every extract file available now; return the scored series.

    ``state`` holds the streaming checkpoint, the counts and the alerts; calling
    again with the same ``state`` resumes and processes only new files.
    """
    entity = read_extract(spark, folder, "company_entity")
    counts_path, alerts_path = f"{state}/counts", f"{state}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = read_totals(spark, counts_path, COUNTS, batch_id).unionByName(batch_counts(batch, entity, settings))
        counts.groupBy("company_key", "txn_date").agg(F.sum("row_count").alias("row_count")).write.mode("overwrite").parquet(
            f"{counts_path}/batch_id={batch_id}"
        )
        alerts = score_trailing(read_totals(spark, counts_path, COUNTS, batch_id + 1), window, threshold).where(F.col("is_anomaly"))
        alerts.write.mode("overwrite").parquet(alerts_path)

    stream = read_stream(spark, folder, table, RAW_SCHEMAS[table], files_per_batch)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return score_trailing(read_totals(spark, counts_path, COUNTS), window, threshold)


def live_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Scored daily series of the live monitor over the inventory extract of ``folder``."""
    return run_live_volume_monitor(spark, folder, work_folder(spark, "live-volume"), files_per_batch=None)
