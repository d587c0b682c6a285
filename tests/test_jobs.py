"""Landing, the warehouse build, the incremental fact and the row-anomaly job."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from starledger.plans import jobs
from starledger.sources.extracts import SchemaMismatch
from tests.helpers import same_bag


def _same(a, b):
    same_bag([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], rel=0, abs_=0)


def test_landing_copies_extracts_exactly_and_reruns(spark, sf001):
    target = tempfile.mkdtemp(prefix="land-test-")
    counts = {r.table_name: r.row_count for r in jobs.land_raw_extracts(spark, sf001, target).collect()}
    assert counts["inventory_cost_txn"] == spark.read.parquet(f"{sf001}/inventory_cost_txn.parquet").count()
    assert counts["defect_labels"] > 0 and len(counts) == 11
    again = {r.table_name: r.row_count for r in jobs.land_raw_extracts(spark, sf001, target).collect()}
    assert again == counts
    landed = spark.read.parquet(f"{target}/raw/item_master")
    _same(landed, spark.read.parquet(f"{sf001}/item_master.parquet"))


def test_landing_errors_and_missing_labels(spark, sf0001):
    empty = tempfile.mkdtemp(prefix="land-empty-")
    with pytest.raises(FileNotFoundError):
        jobs.land_raw_extracts(spark, empty, tempfile.mkdtemp())
    folder = tempfile.mkdtemp(prefix="land-src-")
    shutil.copy(os.path.join(sf0001, "company_entity.parquet"), folder)
    counts = {r.table_name: r.row_count for r in jobs.land_raw_extracts(spark, folder, tempfile.mkdtemp()).collect()}
    assert counts == {"company_entity": 6, "defect_labels": 0}
    bad = tempfile.mkdtemp(prefix="land-bad-")
    spark.createDataFrame([(1, "x")], "company_code int, name string").write.parquet(f"{bad}/company_entity.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.land_raw_extracts(spark, bad, tempfile.mkdtemp())


def _extract_with(spark, source, inventory, target):
    """A folder of extracts like ``source`` but with another inventory table, as several part files."""
    for name in ("item_master", "warehouse_master", "cost_component_master", "company_entity"):
        spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    inventory.repartition(3).write.mode("overwrite").parquet(f"{target}/inventory_cost_txn.parquet")
    return target


def test_row_anomaly_job_meets_quality_floor(spark, sf001):
    target = tempfile.mkdtemp(prefix="rows-test-")
    scored = jobs.detect_row_anomalies(spark, sf001, target).toPandas()
    price = scored.defect_type == "CONTEXTUAL_PRICE"
    assert scored[price].is_flagged.mean() >= 0.6
    assert abs(scored.is_flagged.mean() - 0.002) < 0.002
    doc = jobs.read_metrics(spark, target)
    assert doc["average_precision"] >= 0.5 and len(doc["detectors"]) == 10
    assert spark.read.parquet(f"{target}/pr_curve").count() > 0
