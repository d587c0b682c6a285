"""The warehouse by name: views follow their raw tables, and say the same as the staging operators."""

from __future__ import annotations

import pytest

from starledger.operators.staging import stg_items
from starledger.plans.publish import publish_warehouse_tables
from starledger.sources.extracts import work_folder

PREFIX = "tested_"


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def published(spark, request):
    folder = request.getfixturevalue(request.param)
    target = work_folder(spark, "published-test")
    return folder, target, publish_warehouse_tables(spark, folder, target, PREFIX).collect()


def test_objects_and_counts(spark, published):
    folder, target, rows = published
    kinds = {}
    for r in rows:
        kinds.setdefault((r.schema_name.removeprefix(PREFIX), r.kind), []).append(r.object_name)
        assert spark.table(f"{r.schema_name}.{r.object_name}").count() == r.row_count
    assert {k: len(v) for k, v in kinds.items()} == {
        ("raw", "TABLE"): 10, ("ml", "TABLE"): 1, ("staging", "VIEW"): 10, ("intermediate", "VIEW"): 1, ("marts", "TABLE"): 10,
    }
    assert rows == publish_warehouse_tables(spark, folder, target, PREFIX).collect()  # a rerun doubles nothing


def test_views_show_a_changed_raw_table_at_once(spark, published):
    view, mart = (spark.table(f"{PREFIX}{name}") for name in ("staging.stg_items", "marts.dim_item"))
    before, in_mart = view.count(), mart.count()
    spark.sql(f"INSERT INTO {PREFIX}raw.item_master VALUES (' NEW-1  ', 'new item', 'FAM', NULL, 3.5)")
    after = spark.table(f"{PREFIX}staging.stg_items")
    assert after.count() == before + 1 and after.filter("item_code = 'NEW-1' and standard_cost = 3.5").count() == 1
    assert after.exceptAll(stg_items(spark.table(f"{PREFIX}raw.item_master"))).isEmpty()
    assert spark.table(f"{PREFIX}marts.dim_item").count() == in_mart  # until the next run
