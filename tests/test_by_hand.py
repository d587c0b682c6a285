"""Audits, checks and volume summaries on a few hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from starledger.operators import audit, quality, volume

COMPANIES = [(1, "North", "MODERN_ERP", 1), (2, "South", "LEGACY_ACCT", 0), (3, "South", "LEGACY_ACCT", 0)]
COMPANY_SCHEMA = "company_key int, company_name string, source_system string, stores_utc int"
LABOUR_SCHEMA = (
    "company_key int, source_system string, source_hours_unit string, work_hours double, work_hours_as_sourced double,"
    " was_unit_converted int, is_deleted int"
)
LABOUR = [
    (1, "X", "SEC", 2.0, 7200.0, 1, 0), (1, "X", "HR", 3.0, 3.0, 0, 0), (1, "X", "SEC", 1.0, 3600.0, 1, 1),
    (2, "X", "HR", 4.0, 4.0, 0, 0), (3, "X", None, 6.0, 6.0, 0, 0), (9, "X", "HR", 5.0, 5.0, 0, 0),
]


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_hours_audits(spark):
    labour, companies = spark.createDataFrame(LABOUR, LABOUR_SCHEMA), spark.createDataFrame(COMPANIES, COMPANY_SCHEMA)
    assert rows(audit.unit_conversion_impact(labour)) == [(2, 10800.0, 3.0, 3600.0)]
    # deleted rows and companies without a master row are left out; companies of one name are one row
    assert rows(audit.hours_overstatement(labour, companies)) == [("North", 5.0, 7203.0, 1, 1440.6, 1440.6), ("South", 10.0, 10.0, 0, 1.0, 1440.6)]
    assert rows(audit.bookings_by_source(labour, companies)) == [("North", "MODERN_ERP", 1, 3), ("South", "LEGACY_ACCT", 0, 2)]


def test_amount_variance_and_lead_time_audits(spark):
    fact = spark.createDataFrame(
        [(10.0, 10.0, 1), (20.0, 50.0, 0), (10.0, None, 1)], "transaction_amount double, amount_if_recomputed double, is_quantity_reliable int"
    )
    assert rows(audit.recompute_inflation(fact)) == [(40.0, 60.0, 1.5, 1, 3)]
    variance = spark.createDataFrame([(1, 20.0), (1, None), (0, None), (0, None)], "has_actual_booking int, hours_variance_pct double")
    assert rows(audit.variance_distortion(variance)) == [(4, 2, 50.0, 20.0, -60.0, 80.0)]
    lead = spark.createDataFrame(
        [(1, 1, 10, 10), (1, 0, -4, None), (1, None, None, None), (0, 1, 99, 99)],
        "is_closed int, is_lead_time_plausible int, lead_time_days int, lead_time_days_clean int",
    )
    assert rows(audit.lead_time_summary(lead)) == [(3, 1, 3.0, 10.0, -4)]


def test_repeated_keys_and_census(spark):
    day = dt.datetime(2024, 1, 2)
    schema = (
        "company_key int, source_item_code string, source_warehouse_code string, source_cost_component_code string,"
        " txn_timestamp timestamp_ntz, line_seq long, txn_date_key int"
    )
    at = lambda hour, item="a", line=1: (1, item, "w", "c", day.replace(hour=hour), line, 20240102)
    none = (1, None, "w", "c", None, 1, None)
    fact = spark.createDataFrame([at(1), at(1), at(2), at(3, "b"), at(3, "b", 2), none, none], schema)
    assert rows(audit.duplicate_keys(fact)) == sorted([(*at(1)[:6], 2, 2), (*none[:6], 2, 2)], key=str)
    census = audit.row_census({"raw": {"x": spark.range(3), "y": spark.range(2)}, "marts": {"z": spark.range(0)}})
    assert rows(census) == [("marts", "ALL", 0), ("marts", "z", 0), ("raw", "ALL", 5), ("raw", "x", 3), ("raw", "y", 2)]


def test_value_and_grain_checks(spark):
    df = spark.createDataFrame([(1, "HR", 0.0), (1, "hr", 5.0), (2, None, -1.0), (None, "SEC", None), (None, "SEC", 3.0)], "k int, unit string, hours double")
    assert rows(quality.check_accepted_values(df, "t", {"unit": ["HR", "SEC"]})) == [("t", "unit", 1)]
    assert rows(quality.check_range(df, "t", "hours", 0.0)) == [("t", "hours", 2)]
    assert rows(quality.check_unique_combination(df, ["k"])) == [(2,)]  # empty keys group together
    assert rows(quality.count_all(df, [("a", df.k.isNull()), ("b", df.hours > 4)])) == [("a", 2), ("b", 1)]
    keys = spark.createDataFrame([(19700101,), (20240101,), (None,)], "d int")
    assert rows(quality.check_no_epoch_keys([(keys, "t", "d"), (keys, "u", "d")])) == [("t.d", 19700101), ("u.d", 19700101)]
    variance = spark.createDataFrame(
        [(1, "P1", 10, 0, -100.0), (1, "P2", 10, 0, None), (1, "P3", 10, 1, 5.0)],
        "company_key int, production_order string, operation_seq int, has_actual_booking int, hours_variance_pct double",
    )
    assert rows(quality.check_variance_null(variance)) == [(1, "P1", 10, -100.0)]


def test_volume_summaries(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    scored = spark.createDataFrame(
        [
            (1, days[0], 0, 30.0, -5.5, -9.0, True, "DROP"), (1, days[1], 90, 30.0, 11.0, 3.5, True, "SPIKE"),
            (2, days[1], 60, 30.0, 5.5, 2.0, True, "SPIKE"), (2, days[0], 12, 30.0, -3.3, -4.0, False, "normal"),
            (1, days[4], 75, 30.0, 8.2, 6.0, True, "SPIKE"),
        ],
        "company_key int, txn_date date, row_count long, expected double, poisson_residual double, robust_z double, is_anomaly boolean, direction string",
    )
    assert rows(volume.threshold_sweep(scored)) == [(3.0, 5, 4), (4.0, 4, 3), (5.0, 4, 2), (6.0, 2, 2)]
    assert rows(volume.incident_summary(scored)) == [(5, 4, 1, 1, 3, 3.0)]
    alerts = volume.ordered_alerts(scored).select("alert_rank", "company_key", "txn_date", "is_largest_spike")
    assert rows(alerts) == [(1, 1, days[0], False), (2, 1, days[1], True), (3, 2, days[1], True), (4, 1, days[4], False)]
