"""Column rules and operators on small hand-made rows, including edge cases."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from starledger.functions import (
    clean_text,
    date_key,
    fiscal_period,
    fiscal_year,
    flag_reliable,
    lead_time_days,
    map_codes,
    normalize_units,
    null_if_epoch,
    round_to,
    surrogate_key,
    to_reporting_time,
)
from starledger.operators import facts as FCT
from starledger.operators import staging as S
from starledger.operators.dimensions import dim_item
from starledger.operators.features import robust_z_by_group
from starledger.operators.joins import lookup_dimension
from starledger.sources.extracts import SchemaMismatch, read_extract

TS = "timestamp_ntz"


def test_reporting_time_month_rollover_and_autumn_change(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 31, 23, 30), 1),
            (dt.datetime(2024, 1, 31, 23, 30), 0),
            (dt.datetime(2024, 1, 31, 23, 30), None),
            (dt.datetime(2024, 10, 27, 0, 30), 1),
            (dt.datetime(2024, 10, 27, 1, 30), 1),
        ],
        f"ts {TS}, utc int",
    )
    got = [r.t for r in df.select(to_reporting_time("ts", "utc").alias("t")).collect()]
    assert got == [
        dt.datetime(2024, 2, 1, 0, 30),
        dt.datetime(2024, 1, 31, 23, 30),
        dt.datetime(2024, 1, 31, 23, 30),
        dt.datetime(2024, 10, 27, 2, 30),
        dt.datetime(2024, 10, 27, 2, 30),
    ]


def test_epoch_edges(spark):
    df = spark.createDataFrame(
        [(dt.datetime(1970, 1, 2, 23, 59),), (dt.datetime(1970, 1, 3, 0, 0),), (None,)], f"ts {TS}"
    )
    rows = df.select(null_if_epoch("ts").alias("t"), date_key("ts").alias("k")).collect()
    assert [(r.t, r.k) for r in rows] == [(None, None), (dt.datetime(1970, 1, 3), 19700103), (None, None)]


def test_cleaning_keys_units_and_codes(spark):
    df = spark.createDataFrame(
        [("MAIN  ", "AB", "C", 7200.0, " sec ", " service", 1_000_000.0),
         ("  ", "A", "BC", 2.0, "HR", "TRAINING", 1_000_001.0),
         (None, None, "", 0.0, None, None, None)],
        "code string, a string, b string, v double, unit string, job string, q double",
    )
    hours, unit = normalize_units("v", "unit")
    rows = df.select(
        clean_text("code").alias("c"), surrogate_key("a", "b").alias("k"), hours.alias("h"), unit.alias("u"),
        map_codes("job", {"SERVICE": 1, "WORKSHOP": 2, "LEAVE": 4}).alias("m"), flag_reliable("q").alias("r"),
    ).collect()
    assert [r.c for r in rows] == ["MAIN", None, None]
    assert rows[0].k != rows[1].k and all(r.k >= 0 for r in rows)
    assert [r.h for r in rows] == [2.0, 2.0, 0.0] and [r.u for r in rows] == ["SEC", "HR", None]
    assert [r.m for r in rows] == [1, -1, -1]
    assert [r.r for r in rows] == [1, 0, 1]
    null_vs_empty = spark.createDataFrame([(None,), ("",)], "x string").select(surrogate_key("x").alias("k"))
    assert len({r.k for r in null_vs_empty.collect()}) == 2


def test_lead_time_fiscal_and_rounding(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 6, 30, 23, 0), dt.datetime(2024, 7, 1, 1, 0), 1.005),
         (dt.datetime(2024, 7, 1, 8, 0), dt.datetime(2024, 6, 28, 8, 0), 0.285)],
        f"a {TS}, b {TS}, x double",
    )
    rows = df.select(
        lead_time_days("a", "b").alias("d"), fiscal_year(F.to_date("a")).alias("fy"),
        fiscal_period(F.to_date("a")).alias("fp"), round_to("x", 2).alias("r"),
    ).collect()
    assert [(r.d, r.fy, r.fp) for r in rows] == [(1, 2024, 12), (-3, 2025, 1)]
    assert [r.r for r in rows] == [1.0, 0.28]


def test_units_drop_non_positive_modern_hours(spark):
    # made-up bookings of one UTC company: seconds, hours and a zero booking
    entity = spark.createDataFrame([(100, "Co", "C1", "MODERN_ERP", 1, "Europe/Oslo", 0)],
                                   "company_code long, company_name string, short_code string, source_system string,"
                                   " stores_utc long, local_timezone string, is_manufacturing long")
    rows = spark.createDataFrame(
        [(100, "E1", dt.datetime(2024, 3, 1, 8), 3, "PO1", 10.0, "WC1", 7200.0, " sec ", 50.0, 0),
         (100, "E1", dt.datetime(2024, 3, 1, 9), 3, "PO1", 10.0, "WC1", 2.0, "HR", 50.0, 0),
         (100, "E1", dt.datetime(2024, 3, 1, 10), 3, "PO1", 10.0, "WC1", 0.0, "HR", 50.0, 0)],
        f"company_code long, employee_code string, booking_timestamp {TS}, service_module_key long, order_no string,"
        " operation_seq double, work_centre_code string, work_hours double, hours_unit string, hourly_rate double,"
        " is_deleted long",
    )
    staged = S.stg_time_modern(rows, entity).collect()
    assert [(r.work_hours, r.source_hours_unit) for r in staged] == [(2.0, "SEC"), (2.0, "HR")]
    assert staged[0].booked_at == dt.datetime(2024, 3, 1, 9)


def test_missing_item_keeps_row_with_unknown_key(spark):
    items = spark.createDataFrame([("A1  ", "x", "F", "EA", 5.0)],
                                  "item_code string, item_description string, item_family string,"
                                  " unit_of_measure string, standard_cost double")
    dim = dim_item(S.stg_items(items.withColumnRenamed("item_description", "description")))
    txn = spark.createDataFrame([("A1",), ("ZZ",), ("UNKNOWN",)], "item_code string")
    out = lookup_dimension(txn, dim, [("item_code", "item_code")], "item_key", unresolved_flag="u").collect()
    got = {r.item_code: (r.item_key == -1, r.u) for r in out}
    assert got == {"A1": (False, 0), "ZZ": (True, 1), "UNKNOWN": (True, 0)}


def test_variance_of_booked_and_unbooked_operations(spark):
    ops = spark.createDataFrame(
        [(200, "PO1", 10, "WC", 7, 40.0, 100.0, 4000.0, dt.datetime(2024, 1, 2)),
         (200, "PO2", 10, "WC", 8, 40.0, 100.0, 4000.0, dt.datetime(2024, 1, 2))],
        f"company_key int, production_order string, operation_seq int, work_centre_code string,"
        f" operation_status int, planned_hours double, planned_rate double, planned_amount double, ordered_at {TS}",
    )
    # made-up bookings against the first order only
    labour = spark.createDataFrame(
        [(200, "PO1", 10, 10.0, 1000.0, 3, 0), (200, "PO1", 10, 20.0, 2000.0, 3, 0)],
        "company_key int, order_no string, operation_seq int, work_hours double, labour_cost double,"
        " service_module_key int, is_deleted int",
    )
    rows = {r.production_order: r for r in FCT.fct_labour_variance(ops, labour).collect()}
    assert rows["PO1"].hours_variance == -10.0 and rows["PO1"].hours_variance_pct == -25.0
    assert rows["PO2"].hours_variance == -40.0 and rows["PO2"].hours_variance_pct is None
    assert rows["PO2"].has_actual_booking == 0 and rows["PO2"].booking_count == 0


def test_thin_and_flat_items_get_zero_z(spark):
    # made-up prices: one item with 19 rows, one with a constant price
    rows = [("thin", float(v)) for v in range(19)] + [("flat", 5.0)] * 30
    df = spark.createDataFrame(rows, "item_code string, unit_cost double")
    stats = {r._g: r for r in robust_z_by_group(df, "item_code", ["unit_cost"]).collect()}
    assert stats["thin"]._rows == 19 and stats["thin"].unit_cost_median == pytest.approx(9.0)
    assert stats["flat"].unit_cost_mad == 0.0


def test_queries_read_extracts_with_narrower_types(spark, sf0001, tmp_path):
    # a made-up copy of the company master with 32-bit codes and an extra column
    folder = str(tmp_path)
    src = spark.read.parquet(f"{sf0001}/company_entity.parquet")
    narrow = src.withColumn("company_code", F.col("company_code").cast("int")).withColumn("note", F.lit("x"))
    narrow.write.parquet(f"{folder}/company_entity.parquet")
    shutil.copy(f"{sf0001}/inventory_cost_txn.parquet", folder)
    df = read_extract(spark, folder, "company_entity")
    assert dict(df.dtypes)["company_code"] == "bigint" and "note" not in df.columns
    with pytest.raises(SchemaMismatch):
        read_extract(spark, folder, "company_entity", strict=True)
