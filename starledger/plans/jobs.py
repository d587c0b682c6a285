"""Jobs that write tables: landing, the warehouse build, the row-anomaly monitor and the
incremental inventory fact.

Every job writes under a target folder passed in (by default a fresh folder under the
session's shared checkpoint folder) and returns a DataFrame read back from what it wrote,
so the result survives executor loss and carries no lineage back to the extracts.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import evaluate as E
from starledger.operators.evaluate import with_contamination_flag
from starledger.operators.joins import attach_scalars
from starledger.plans import anomalies as A
from starledger.plans.checks import quality_suite
from starledger.plans.warehouse import DIMENSIONS, FACTS, MODELS, Warehouse
from starledger.sources.extracts import (
    check_schema,
    list_extracts,
    work_folder,
    write_table,
    written_once,
)
from starledger.sources.schemas import LABEL_SCHEMAS, RAW_SCHEMAS

COUNT_SCHEMA = "table_name string, row_count bigint"
FACT_DATE_KEYS = {
    "fct_inventory_cost": "txn_date_key",
    "fct_labour_hours": "booked_date_key",
    "fct_lead_time": "ordered_date_key",
    "fct_labour_variance": "ordered_date_key",
}


def land_raw_extracts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land every declared extract of ``folder`` unchanged as a raw table; labels apart.

    Each extract is checked against its declared schema and copied exactly (repeats,
    padding and NULLs kept) to ``<target>/raw/<name>``, replacing any earlier copy, so a
    rerun gives the same tables. Labels land in ``<target>/labels``; without a label
    extract an empty table with the declared columns is landed. A folder without any
    declared extract is an error.
    """
    target = target or work_folder(spark, "landing")
    found = list_extracts(spark, folder)
    declared = [n for n in found if n in RAW_SCHEMAS]
    if not declared:
        raise FileNotFoundError(f"no declared extract in {folder!r}")
    counts = []
    for name in sorted(declared):
        df = check_schema(spark.read.parquet(found[name]), RAW_SCHEMAS[name], name)
        counts.append((name, write_table(df, f"{target}/raw/{name}")))
    for name, schema in LABEL_SCHEMAS.items():
        if name in found:
            df = check_schema(spark.read.parquet(found[name]), schema, name)
        else:
            df = spark.createDataFrame([], schema)
        counts.append((name, write_table(df, f"{target}/labels/{name}")))
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def write_marts(wh: Warehouse, target: str) -> list[tuple[str, int]]:
    """Write every dimension and fact to ``<target>/marts`` and let ``wh`` serve it from there.

    Tables that don't read each other are written at the same time: most are small, and their
    jobs leave cores idle. Returns (model, row count) in the order of ``MODELS``.
    """

    def write(name: str) -> int:
        path = f"{target}/marts/{name}"
        df = wh.model(name)
        if name in FACT_DATE_KEYS:
            # rows clustered by date inside each file: date filters skip row groups
            df = df.sortWithinPartitions(FACT_DATE_KEYS[name])
        rows = write_table(df, path)
        wh.use_table(name, wh.spark.read.parquet(path))
        return rows

    counts = {}
    with ThreadPoolExecutor(4) as pool:
        for together in (DIMENSIONS, [f for f in FACTS if f != "fct_labour_variance"], ["fct_labour_variance"]):
            counts |= zip(together, pool.map(write, together))
    return [(name, counts[name]) for name in MODELS]


def build_warehouse(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the star schema from the extracts, then run the quality suite on what was written.

    Staging models are registered as temporary views; the six dimensions and four facts
    are written as tables under ``<target>/marts``, each replaced in full, facts built
    from the dimensions just written and sorted by date within each file; the graded
    check results go to ``<target>/quality``. Returns (model, row_count) of the writes.
    """
    target = target or work_folder(spark, "warehouse")
    wh = Warehouse(spark, folder)
    for stg in (
        "stg_companies", "stg_items", "stg_warehouses", "stg_cost_components", "stg_work_centres",
        "stg_inventory", "stg_time_modern", "stg_time_legacy", "stg_work_orders", "stg_operations",
        "labour_union",
    ):
        wh.model(stg).createOrReplaceTempView(stg)
    counts = write_marts(wh, target)
    write_table(quality_suite(wh), f"{target}/quality")
    return spark.createDataFrame(counts, "model string, row_count bigint")


def quality_report(spark: SparkSession, target: str) -> DataFrame:
    """The graded checks written by ``build_warehouse``."""
    return spark.read.parquet(f"{target}/quality")


SCORED_COLUMNS = A.KEY_COLUMNS + ["transaction_amount", "defect_type", "anomaly_score", "is_flagged"]


def detect_row_anomalies(
    spark: SparkSession, folder: str, target: str | None = None, contamination: float = 0.002, k: int = 20
) -> DataFrame:
    """Score every live inventory row with an isolation forest and flag the top share.

    ``contamination`` is that share, ``k`` the number of alerts that can be looked into.
    Writes the scored rows, the precision-recall curve (both value-defect classes) and the
    detector metrics as one JSON document; returns the scored rows. Labels are used only
    for evaluation, never for fitting; without labels every row is CLEAN and scoring runs.
    """
    target = target or work_folder(spark, "row-anomalies")
    rows = A.labelled_features(Warehouse(spark, folder))
    # scoring runs once; the flag's exact quantile then reads the written scores
    scores = written_once(A.forest_scores(rows), "forest-scores")
    scored = with_contamination_flag(scores, "anomaly_score", contamination)
    write_table(scored, f"{target}/scored")
    scored = spark.read.parquet(f"{target}/scored")
    curve = E.pr_curve(scored, "anomaly_score", A.is_class(A.PRICE, A.QUANTITY))
    write_table(curve, f"{target}/pr_curve")
    # the best threshold and the average precision read the same running totals
    tally = written_once(E.score_tally(scored, "anomaly_score", A.is_class(A.PRICE)), "price-tally")
    metrics = A.detector_comparison(scored, "anomaly_score", k, contamination, flag="is_flagged", tally=tally)
    ap = E.average_precision(scored, "anomaly_score", A.is_class(A.PRICE), tally)
    document = metrics.agg(F.collect_list(F.struct(*metrics.columns)).alias("detectors"))
    document = attach_scalars(document, ap).select(F.to_json(F.struct("detectors", "positives", "average_precision")))
    document.coalesce(1).write.mode("overwrite").text(f"{target}/metrics")
    return scored.select(*SCORED_COLUMNS)


def read_metrics(spark: SparkSession, target: str) -> dict:
    """The metrics document written by ``detect_row_anomalies``."""
    return json.loads(spark.read.text(f"{target}/metrics").first()[0])


def date_states(fact: DataFrame) -> DataFrame:
    """Per transaction date (NULL for undated rows): the number of rows and an order-free digest of them."""
    row = F.struct(*[c for c in fact.columns if c != "txn_date_key"])
    digest = F.sum(F.xxhash64(row).cast("decimal(38,0)")).cast("string")
    return fact.groupBy("txn_date_key").agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"))


def replace_dates(fact: DataFrame, dates: DataFrame, fact_path: str, rows_per_file: int = 5_000_000) -> None:
    """Replace the rows of the given dates in the fact table, all in one scan of ``fact``.

    ``dates`` has ``txn_date_key`` and ``rows``, one row per calendar date, so it is small.
    Dynamic partition overwrite replaces exactly the partitions written: applying dates
    twice leaves the table as applying them once. A date's rows are dealt over as many
    tasks as it needs files.
    """
    chosen = F.broadcast(dates.select(F.col("txn_date_key").alias("_date"), F.ceil(F.col("rows") / rows_per_file).alias("_files")))
    rows = fact.join(chosen, F.col("txn_date_key").eqNullSafe(F.col("_date")))
    rows = rows.withColumn("_file", F.pmod(F.xxhash64("txn_timestamp", "source_item_code", "line_seq"), F.col("_files")))
    (
        rows.repartition("txn_date_key", "_file").drop("_date", "_files", "_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("txn_date_key")
        .parquet(fact_path)
    )


def incremental_inventory_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Maintain the inventory fact by reporting date; late rows, replays and stopped runs are safe.

    The fact table is partitioned by ``txn_date_key`` (rows without a timestamp form their own
    partition). ``_progress`` keeps the row count and digest of the source rows of each date
    as last applied; a run replaces only dates whose rows have changed since, so rows that
    arrive late for an old date are taken in and finished dates are not redone. Progress is
    recorded after the write has been committed: a run stopped in between repeats the write,
    which changes nothing.
    """
    target = target or work_folder(spark, "incremental-fact")
    fact_path, progress_path = f"{target}/fact", f"{target}/_progress"
    fact = Warehouse(spark, folder).fct_inventory_cost
    now = written_once(date_states(fact), "date-states")
    if _exists(spark, progress_path):
        applied = spark.read.parquet(progress_path).groupBy("txn_date_key").agg(
            F.max_by(F.struct("rows", "digest"), "run").alias("applied"), F.max("run").alias("run")
        )
        last_run = applied.agg(F.max("run")).first()[0] or 0
        joined = now.join(applied.withColumnRenamed("txn_date_key", "_applied"), F.col("txn_date_key").eqNullSafe(F.col("_applied")), "left")
        pending = joined.where(~F.struct("rows", "digest").eqNullSafe(F.col("applied"))).select(now.columns)
    else:
        pending, last_run = now, 0
    pending = written_once(pending, "pending-dates")
    if not pending.isEmpty() or last_run == 0:
        replace_dates(fact, pending, fact_path)
        pending.withColumn("run", F.lit(last_run + 1)).coalesce(1).write.mode("append").parquet(progress_path)
    written = spark.read.schema(fact.schema).parquet(fact_path)
    # a date that has lost all its rows keeps its partition, which no longer counts
    present = F.broadcast(now.select(F.col("txn_date_key").alias("_date")))
    return written.join(present, F.col("txn_date_key").eqNullSafe(F.col("_date")), "left_semi").select(*fact.columns)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
