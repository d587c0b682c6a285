"""Checks, audits and reports against their equivalent SQL, plus hand-made failing cases."""

from __future__ import annotations

import datetime as dt

import pytest

from starledger.operators import quality as Q
from starledger.plans import audits as A
from starledger.plans import checks as C
from starledger.plans import reports as R
from tests.helpers import assert_matches_sql

CASES = [
    (C.check_not_null, C.CHECK_NOT_NULL_SQL),
    (C.check_unique, C.CHECK_UNIQUE_SQL),
    (C.check_accepted_values, C.CHECK_ACCEPTED_VALUES_SQL),
    (C.check_relationship, C.CHECK_RELATIONSHIP_SQL),
    (C.check_unique_combination, C.CHECK_UNIQUE_COMBINATION_SQL),
    (C.check_range, C.CHECK_RANGE_SQL),
    (C.check_reconciles, C.CHECK_RECONCILES_SQL),
    (C.check_no_epoch_keys, C.CHECK_NO_EPOCH_KEYS_SQL),
    (C.check_no_future_dates, C.CHECK_NO_FUTURE_DATES_SQL),
    (C.check_plausible_hours, C.CHECK_PLAUSIBLE_HOURS_SQL),
    (C.check_unit_converted, C.CHECK_UNIT_CONVERTED_SQL),
    (C.check_variance_null, C.CHECK_VARIANCE_NULL_SQL),
    (A.prove_grain, A.PROVE_GRAIN_SQL),
    (A.duplicate_keys, A.DUPLICATE_KEYS_SQL),
    (A.row_census, A.ROW_CENSUS_SQL),
    (A.unit_conversion_impact, A.UNIT_CONVERSION_IMPACT_SQL),
    (A.hours_overstatement, A.HOURS_OVERSTATEMENT_SQL),
    (A.recompute_inflation, A.RECOMPUTE_INFLATION_SQL),
    (A.variance_distortion, A.VARIANCE_DISTORTION_SQL),
    (A.lead_time_summary, A.LEAD_TIME_SUMMARY_SQL),
    (A.bookings_by_source, A.BOOKINGS_BY_SOURCE_SQL),
    (R.labour_by_module_period, R.LABOUR_BY_MODULE_PERIOD_SQL),
    (R.order_backlog, R.ORDER_BACKLOG_SQL),
    (R.lead_time_by_month, R.LEAD_TIME_BY_MONTH_SQL),
    (R.lead_time_percentiles, R.LEAD_TIME_PERCENTILES_SQL),
    (R.variance_by_work_centre, R.VARIANCE_BY_WORK_CENTRE_SQL),
    (R.spend_by_family_component, R.SPEND_BY_FAMILY_COMPONENT_SQL),
    (R.employee_day_overbooking, R.EMPLOYEE_DAY_OVERBOOKING_SQL),
    (R.labour_utilisation, R.LABOUR_UTILISATION_SQL),
    (R.item_price_drift, R.ITEM_PRICE_DRIFT_SQL),
    (R.cross_company_bookings, R.CROSS_COMPANY_BOOKINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_equivalent_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql, rel=1e-7)


def test_approx_grain_counts_within_two_percent(spark, odd):
    exact = A.prove_grain(spark, odd).first()
    approx = A.approx_grain_counts(spark, odd).first()
    assert approx.source_rows == exact.source_rows
    for col in ("grain_date_only", "grain_with_timestamp"):
        assert abs(approx[col] - exact[col]) <= 0.02 * exact[col]


def test_severity_grades_known_duplicate_tolerance(spark):
    df = spark.createDataFrame([(0,), (9,), (10,)], "violations long")
    got = [r.s for r in df.select(Q.severity("violations", 0, 9).alias("s")).collect()]
    assert got == ["PASS", "WARN", "ERROR"]


def test_checks_fail_on_bad_rows(spark):
    # made-up labour bookings: one unconverted seconds row, one over 24 hours
    labour = spark.createDataFrame(
        [
            (100, "E1", dt.datetime(2024, 1, 1, 8), "O1", 7200.0, "SEC", 7200.0, 0),
            (100, "E2", dt.datetime(2024, 1, 1, 8), "O2", 2.0, "SEC", 7200.0, 1),
            (100, "E3", dt.datetime(2024, 1, 1, 8), "O3", 30.0, "HR", 30.0, 0),
        ],
        "company_key int, employee_code string, booked_at timestamp_ntz, order_no string, work_hours double,"
        " source_hours_unit string, work_hours_as_sourced double, was_unit_converted int",
    )
    bad = Q.check_unit_converted(labour).collect()
    assert [(r.employee_code, r.reason) for r in bad] == [("E1", "not_shrunk")]
    assert [r.employee_code for r in Q.check_plausible_hours(labour).collect()] == ["E1", "E3"]
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "k int")
    rel = Q.check_relationship(child, "c", "k", parent, "k", "p.k").first()
    assert rel.violations == 2
    nulls = Q.check_not_null(child, "c", ["k"]).first()
    assert nulls.violations == 1
    uniq = Q.check_unique(child, "c", "k").first()
    assert uniq.violations == 1
    fact = spark.range(3)
    assert Q.check_reconciles(fact, spark.range(2)).first().difference == 1
    assert Q.check_reconciles(fact, spark.range(3)).count() == 0


def test_future_dates_of_companies_with_one_name_are_one_row(spark):
    now = dt.datetime(2024, 1, 1)
    fact = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 3)), (2, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 1, 2)), (3, dt.datetime(2024, 1, 4))],
        "company_key int, txn_timestamp timestamp_ntz",
    )
    companies = spark.createDataFrame([(1, "North"), (2, "North"), (4, "South")], "company_key int, company_name string")
    found = [tuple(r) for r in Q.check_no_future_dates(fact, companies, now).collect()]
    assert found == [("North", 2, dt.datetime(2024, 1, 5))]
