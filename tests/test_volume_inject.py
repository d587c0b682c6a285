"""Volume monitor, live monitor and defect injection: equivalent SQL, pandas and planted incidents."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starledger.operators import inject as I
from starledger.operators import volume as V
from starledger.plans import volume as VQ
from starledger.plans.warehouse import Warehouse
from starledger.sources.extracts import read_extract
from starledger.streaming.live_volume import run_live_volume_monitor, score_trailing
from tests.helpers import assert_matches_sql

CASES = [
    (VQ.monitor_daily_volume, VQ.MONITOR_DAILY_VOLUME_SQL),
    (VQ.threshold_sweep, VQ.THRESHOLD_SWEEP_SQL),
    (VQ.incident_summary, VQ.INCIDENT_SUMMARY_SQL),
    (VQ.ordered_alerts, VQ.ORDERED_ALERTS_SQL),
    (VQ.extract_freshness, VQ.EXTRACT_FRESHNESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_volume_queries_match_equivalent_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql, rel=1e-9)


def test_rolling_median_matches_pandas(spark):
    rng = np.random.default_rng(3)
    counts = rng.poisson(40, 120)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    df = spark.createDataFrame([(1, d, int(c)) for d, c in zip(days, counts)], "company_key int, txn_date date, row_count long")
    got = V.score_series(df).orderBy("txn_date").toPandas()
    s = pd.Series(counts, dtype=float)
    med = s.rolling(28, center=True, min_periods=9).median()
    dev = (s - med).abs()
    scale = (1.4826 * dev.rolling(28, center=True, min_periods=9).median()).replace(0, np.nan).fillna(1.0)
    keep = med.notna()
    np.testing.assert_allclose(got.expected, med[keep], rtol=1e-12)
    np.testing.assert_allclose(got.robust_z, ((s - med) / scale)[keep], rtol=1e-12)


def test_outage_of_a_steady_series_is_a_drop(spark):
    # made-up series: 36 rows every day, then one silent day
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), 36) for i in range(40)]
    rows[20] = (1, rows[20][1], 0)
    df = spark.createDataFrame(rows, "company_key int, txn_date date, row_count long")
    day = V.score_series(df).where(F.col("row_count") == 0).first()
    assert day.poisson_residual == pytest.approx(-6.0)
    assert day.direction == "DROP" and day.is_anomaly


def test_planted_incidents_are_found(spark, sf01):
    # a company-day needs tens of rows for an outage to stand out, hence the larger tables
    raw = read_extract(spark, sf01, "inventory_cost_txn")
    planted = I.inject_volume_incidents(raw, outage_company=400, outage_start=dt.date(2024, 2, 5),
                                        spike_company=600, spike_date=dt.date(2024, 4, 10), copies=5)
    wh = Warehouse(spark, sf01, tables={"inventory_cost_txn": planted})
    alerts = VQ.scored_daily_volume(wh).where("is_anomaly").toPandas()
    got = {(r.company_key, str(r.txn_date), r.direction) for r in alerts.itertuples()}
    assert (600, "2024-04-10", "SPIKE") in got
    drops = {(d, kind) for c, d, kind in got if c == 400}
    assert {("2024-02-05", "DROP"), ("2024-02-06", "DROP"), ("2024-02-07", "DROP")} <= drops


def test_live_monitor_matches_trailing_pandas_and_resumes(spark, sf001):
    state = tempfile.mkdtemp(prefix="live-test-")
    live = run_live_volume_monitor(spark, sf001, state).toPandas()
    daily = V.daily_counts(Warehouse(spark, sf001).fct_inventory_cost, Warehouse(spark, sf001).dim_company).toPandas()
    exp = []
    for key, g in daily.sort_values("txn_date").groupby("company_key"):
        s = g.row_count.astype(float).reset_index(drop=True)
        med = s.shift(1).rolling(28, min_periods=9).median()
        exp.append(pd.DataFrame({"company_key": key, "txn_date": g.txn_date.values, "expected": med}))
    exp = pd.concat(exp).dropna()
    merged = live.merge(exp, on=["company_key", "txn_date"], suffixes=("", "_pd"))
    assert len(merged) == len(live) == len(exp)
    np.testing.assert_allclose(merged.expected, merged.expected_pd, rtol=1e-12)
    again = run_live_volume_monitor(spark, sf001, state).toPandas()
    assert len(again) == len(live)


def test_live_monitor_reads_extracts_of_several_files_and_resumes(spark, sf0001, tmp_path):
    txn = spark.read.parquet(f"{sf0001}/inventory_cost_txn.parquet")
    spark.read.parquet(f"{sf0001}/company_entity.parquet").write.parquet(f"{tmp_path}/company_entity.parquet")
    half = F.pmod(F.xxhash64("txn_timestamp", "item_code", "total_amount"), F.lit(2)) == 0
    state, path = f"{tmp_path}/state", f"{tmp_path}/inventory_cost_txn.parquet"
    txn.where(half).repartition(3).write.parquet(path)
    run_live_volume_monitor(spark, str(tmp_path), state)
    txn.where(~half).repartition(2).write.mode("append").parquet(path)
    found = run_live_volume_monitor(spark, str(tmp_path), state)
    expected = run_live_volume_monitor(spark, sf0001, f"{tmp_path}/one-file")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    # each batch carries on the counts of those before it, so only the last ones are read
    last = max(int(p.name.split("=")[1]) for p in (tmp_path / "state" / "counts").glob("batch_id=*"))
    counted, whole = (spark.read.parquet(f"{tmp_path}/{path}").agg(F.sum("row_count")).first()[0] for path in (f"state/counts/batch_id={last}", "one-file/counts"))
    assert last == 4 and counted == whole


def test_live_monitor_without_data_is_empty(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/company_entity.parquet").write.parquet(f"{tmp_path}/company_entity.parquet")
    txn = spark.read.parquet(f"{sf0001}/inventory_cost_txn.parquet")
    txn.limit(0).write.parquet(f"{tmp_path}/inventory_cost_txn.parquet")
    assert run_live_volume_monitor(spark, str(tmp_path), f"{tmp_path}/state").count() == 0


def test_score_trailing_counts_silent_days(spark):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), 30) for i in range(40) if i != 30]
    rows.append((2, dt.date(2024, 1, 1), 5))
    rows.append((2, dt.date(2024, 2, 9), 5))
    df = spark.createDataFrame(rows, "company_key int, txn_date date, row_count long")
    day = score_trailing(df).where((F.col("company_key") == 1) & (F.col("txn_date") == dt.date(2024, 1, 31))).first()
    assert day.row_count == 0 and day.direction == "DROP"


def test_value_defects_rates_determinism_and_partitioning(spark, sf001):
    raw = read_extract(spark, sf001, "inventory_cost_txn")
    items = read_extract(spark, sf001, "item_master")
    out = I.inject_value_defects(raw, items, seed=11).toPandas()
    n = len(out)
    assert n == raw.count()
    for cls, rate in (("CORRUPT_QUANTITY", 0.00025), ("CONTEXTUAL_PRICE", 0.0008), ("EPOCH_DATE", 0.0015)):
        k = int((out.defect_type == cls).sum())
        assert abs(k - rate * n) <= 4 * np.sqrt(n * rate * (1 - rate)) + 1, cls
    bad = out[out.defect_type == "CORRUPT_QUANTITY"]
    assert bad.quantity.isin(I.CORRUPT_QUANTITIES).all() and bad.total_amount.between(500, 40000).all()
    again = I.inject_value_defects(raw.repartition(5), items, seed=11).toPandas()
    cols = list(out.columns)
    a = out.sort_values(cols, na_position="last").reset_index(drop=True)
    b = again.sort_values(cols, na_position="last").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_duplicates_and_split_labels(spark, sf001):
    raw = read_extract(spark, sf001, "inventory_cost_txn")
    dup = I.inject_duplicates(raw, 600, 9)
    pdf = dup.toPandas()
    assert len(pdf) == raw.count() + 9
    assert int((pdf.defect_type == "SOURCE_DUPLICATE").sum()) == 18
    data, labels = I.split_labels(dup)
    assert data.count() == len(pdf) and "defect_type" not in data.columns
    lab = labels.toPandas()
    assert (lab.defect_type == "SOURCE_DUPLICATE").all() and not lab.duplicated().any()


def test_volume_incidents_outage_and_copies(spark, sf001):
    raw = read_extract(spark, sf001, "inventory_cost_txn")
    out = I.inject_volume_incidents(raw).toPandas()
    src = raw.toPandas()
    win = (out.company_code == 100) & (out.txn_timestamp >= "2024-03-04") & (out.txn_timestamp < "2024-03-07")
    assert not win.any()
    day = (src.company_code == 300) & (src.txn_timestamp.dt.date == dt.date(2024, 10, 1))
    removed = ((src.company_code == 100) & (src.txn_timestamp >= "2024-03-04") & (src.txn_timestamp < "2024-03-07")).sum()
    assert len(out) == len(src) - removed + 5 * day.sum()


def test_freshness_shows_a_company_that_stopped_sending(spark, sf001):
    raw = read_extract(spark, sf001, "inventory_cost_txn")
    cut = raw.where(~((F.col("company_code") == 500) & (F.col("txn_timestamp") >= "2025-05-01")))
    wh = Warehouse(spark, sf001, tables={"inventory_cost_txn": cut})
    rows = {r.company_key: r for r in VQ.freshness(wh.fct_inventory_cost, wh.dim_company).collect()}
    assert rows[500].days_behind > 30
    assert min(r.days_behind for r in rows.values()) == 0
