"""Item history, material issues and the reports on them, on hand-made rows and against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starledger.operators.history import versions
from starledger.plans import history
from starledger.plans.warehouse import Warehouse
from starledger.sources.schemas import FEED_SCHEMAS
from starledger.streaming.material_issues import merges_from, run_material_issues

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))


def test_versions_open_on_changes_and_returns(spark):
    rows = [
        ("a", JAN, 1.0), ("a", FEB, 2.0), ("a", MAR, 1.0), ("a", APR, 1.0), ("a", APR, 1.0),  # changed and changed back, repeated
        ("b", JAN, None), ("b", FEB, None), ("b", APR, None),  # missing once
        ("c", FEB, 5.0), ("c", MAR, 5.0),  # left for good
    ]
    out = versions(spark.createDataFrame(rows, "item string, day date, cost double"), "item", "day", ["cost"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [
            ("a", 1.0, JAN, FEB), ("a", 2.0, FEB, MAR), ("a", 1.0, MAR, None),
            ("b", None, JAN, MAR), ("b", None, APR, None), ("c", 5.0, FEB, APR),
        ],
        key=str,
    )


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_history_gives_back_each_extract(spark, request, data, tmp_path):
    folder, target = request.getfixturevalue(data), f"{tmp_path}/target"
    extracts = spark.read.parquet(f"{folder}/item_master_extracts.parquet")
    extracts.where("extract_date <> '2024-04-01'").write.parquet(f"{tmp_path}/early/item_master_extracts.parquet")
    extracts.where("extract_date >= '2024-04-01'").write.parquet(f"{tmp_path}/late/item_master_extracts.parquet")
    for part in ("early", "late"):  # an extract that comes late finds its place
        found = history.item_dimension_history(spark, f"{tmp_path}/{part}", target)
    whole = history.item_dimension_history(spark, folder)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    held = defaultdict(set)
    items = [r for r in whole.collect() if r.item_key != -1]
    for day, in extracts.select("extract_date").distinct().collect():
        held[day] = {(r.item_code, r.standard_cost) for r in items if r.valid_from <= day and (r.valid_to is None or day < r.valid_to)}
    expected = defaultdict(set)
    for r in extracts.collect():
        expected[r.extract_date].add((r.item_code.strip(" "), r.standard_cost))
    assert held == expected


def test_latest_change_wins_in_any_order_and_batch(spark, sf0001, tmp_path):
    changes = spark.read.parquet(f"{sf0001}/material_issue_changes.parquet")
    latest = {}
    for r in changes.collect():
        if r.line_id not in latest or latest[r.line_id].change_no < r.change_no:
            latest[r.line_id] = r
    entity = spark.read.parquet(f"{sf0001}/company_entity.parquet")
    entity.write.parquet(f"{tmp_path}/company_entity.parquet")
    path, half = f"{tmp_path}/material_issue_changes.parquet", F.pmod(F.xxhash64("line_id", "change_no"), F.lit(2)) == 0
    changes.where(half).repartition(3).write.parquet(path)
    run_material_issues(spark, str(tmp_path), f"{tmp_path}/state")
    changes.where(~half).repartition(2).write.mode("append").parquet(path)
    run_material_issues(spark, str(tmp_path), f"{tmp_path}/state")
    again = run_material_issues(spark, str(tmp_path), f"{tmp_path}/state")  # nothing new
    found = {r.line_id: (r.change_no, r.quantity, r.total_amount, r.is_deleted) for r in again.collect()}
    assert found == {k: (r.change_no, r.quantity, r.total_amount, r.is_deleted) for k, r in latest.items()}


def test_a_small_batch_rewrites_only_its_buckets(spark, sf0001, tmp_path):
    changes = spark.read.parquet(f"{sf0001}/material_issue_changes.parquet")
    spark.read.parquet(f"{sf0001}/company_entity.parquet").write.parquet(f"{tmp_path}/company_entity.parquet")
    path, lines = f"{tmp_path}/material_issue_changes.parquet", tmp_path / "state" / "lines"
    versions = lambda: {p.relative_to(lines).as_posix() for p in lines.glob("bucket=*/batch_id=*")}
    changes.coalesce(1).write.parquet(path)
    run_material_issues(spark, str(tmp_path), f"{tmp_path}/state")
    before = versions()
    assert len(before) == 64
    one = changes.orderBy("line_id").limit(1).withColumns({"change_no": F.lit(99).cast("long"), "quantity": F.lit(-1.0)})
    one.coalesce(1).write.mode("append").parquet(path)
    after = run_material_issues(spark, str(tmp_path), f"{tmp_path}/state")
    assert len(versions() - before) == 1 and before <= versions()
    assert after.where("change_no = 99 and quantity = -1").count() == 1 and after.count() == changes.select("line_id").distinct().count()


def test_batches_do_not_rewrite_earlier_lines(spark, sf0001, tmp_path):
    changes = spark.read.parquet(f"{sf0001}/material_issue_changes.parquet")
    spark.read.parquet(f"{sf0001}/company_entity.parquet").write.parquet(f"{tmp_path}/company_entity.parquet")
    changes.repartition(9, "line_id", "change_no").write.parquet(f"{tmp_path}/material_issue_changes.parquet")
    found = run_material_issues(spark, str(tmp_path), f"{tmp_path}/state", buckets=2)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, run_material_issues(spark, sf0001, f"{tmp_path}/one-file").collect()), key=str)
    runs = spark.read.parquet(f"{tmp_path}/state/lines").groupBy("batch_id").count().collect()
    sizes = {r.batch_id: r["count"] for r in runs}
    # the eighth batch has merged those before it, and the ninth left them alone
    assert sizes.keys() == {7, 8} and sizes[8] < changes.count() / 4
    assert [merges_from(n) for n in (0, 6, 7, 8, 15, 63, 64)] == [0, 6, 0, 8, 8, 0, 64]


def test_no_changes_give_no_lines(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/company_entity.parquet").write.parquet(f"{tmp_path}/company_entity.parquet")
    spark.createDataFrame([], FEED_SCHEMAS["material_issue_changes"]).write.parquet(f"{tmp_path}/material_issue_changes.parquet")
    assert run_material_issues(spark, str(tmp_path), f"{tmp_path}/state").count() == 0


def test_spend_at_standard_cost_matches_plain_python(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    items = defaultdict(list)
    for r in history.item_dimension_history(spark, sf0001).where("item_key <> -1").collect():
        items[r.item_code].append(r)
    periods = {r.date_key: (r.fiscal_year, r.fiscal_period) for r in wh.dim_date.collect()}
    sums = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in wh.fct_inventory_cost.where("is_deleted = 0 and txn_date_key is not null").collect():
        total, day = sums[r.company_key, *periods[r.txn_date_key]], r.txn_timestamp.date()
        costs = [v.standard_cost for v in items[r.source_item_code] if v.valid_from <= day and (v.valid_to is None or day < v.valid_to)]
        total[0] += 1
        if costs and r.is_quantity_reliable == 1 and r.quantity is not None:
            total[2] += r.transaction_amount
            total[3] += r.quantity * costs[0]
        else:
            total[1] += 1
    out = {(r.company_key, r.fiscal_year, r.fiscal_period): r for r in history.spend_at_standard_cost(spark, sf0001).collect()}
    assert out.keys() == sums.keys()
    for key, (count, unvalued, actual, standard) in sums.items():
        assert (out[key].txn_count, out[key].unvalued_count) == (count, unvalued)
        assert (out[key].actual_amount, out[key].standard_amount) == pytest.approx((actual, standard))


def test_order_costs_do_not_fan_out(spark, sf0001):
    out = history.work_order_cost(spark, sf0001)
    orders = Warehouse(spark, sf0001).fct_lead_time.where("is_deleted = 0 and order_no is not null")
    assert out.count() == orders.select("company_key", "order_no").distinct().count()
    keys = orders.select("company_key", "order_no").distinct()
    labour = Warehouse(spark, sf0001).fct_labour_hours.where("is_deleted = 0 and is_productive = 1").join(keys, ["company_key", "order_no"])
    total = out.agg(F.sum("labour_cost"), F.sum("material_cost")).first()
    assert total[0] == pytest.approx(labour.agg(F.sum("labour_cost")).first()[0]) and total[1] > 0
