"""Repeats, overlaps and last known values against plain loops and equivalent SQL."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starledger.operators.timelines import last_before, overlaps
from starledger.plans import reports, timelines
from starledger.plans.warehouse import Warehouse
from starledger.streaming.material_issues import current_material_issues
from tests.helpers import assert_matches_sql, same_bag


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_statement_and_double_counted_spend_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(reports.stock_spend_statement(spark, folder), folder, reports.STOCK_SPEND_STATEMENT_SQL)
    assert_matches_sql(timelines.double_counted_spend(spark, folder), folder, timelines.DOUBLE_COUNTED_SPEND_SQL)


def test_each_total_is_the_sum_of_its_parts(spark, sf001):
    rows = reports.stock_spend_statement(spark, sf001).collect()
    parts, totals = defaultdict(float), {}
    for r in rows:
        if not (r.all_companies or r.all_families or r.all_components):
            parts[r.fiscal_year] += r.spend
        if r.all_companies and r.all_families and r.all_components:
            totals[r.fiscal_year] = r.spend
    assert totals.keys() == parts.keys() and all(abs(totals[y] - parts[y]) < 1e-6 * abs(totals[y]) for y in totals)


def overlaps_by_hand(spans: set[tuple]) -> list[tuple]:
    found = []
    for key, start, end, name in spans:
        others = [(s, e) for k, s, e, n in spans if k == key and (s, e, n) != (start, end, name) and s < end and e > start and e > s]
        covered = {t for s, e in others for t in range(max(s, start), min(e, end))}
        if others and end > start:
            found.append((key, start, end, name, len(others), len(covered)))
    return found


def test_overlaps_match_brute_force(spark):
    rng = random.Random(2)
    spans = {(rng.choice("ab"), s := rng.randint(-40, 200), s + rng.randint(0, 12), n) for n in range(120)}
    spans |= {("c", 0, 5, 1), ("c", 5, 9, 2), ("c", 9, 9, 3), ("d", 0, 5, 1), ("d", 0, 5, 2), ("d", 2, 5, 3)}
    df = spark.createDataFrame([*spans, *list(spans)[:20]], "k string, s long, e long, n long")
    for stretch in (15, 1000):
        same_bag([tuple(r) for r in overlaps(df, ["k"], "s", "e", longest=12, stretch=stretch).collect()], overlaps_by_hand(spans))
    assert overlaps(df.limit(0), ["k"], "s", "e", longest=12).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_overlapping_bookings(spark, request, folder):
    folder = request.getfixturevalue(folder)
    labour = Warehouse(spark, folder).fct_labour_hours.where(
        "is_deleted = 0 AND has_time_of_day = 1 AND employee_code IS NOT NULL AND booked_at IS NOT NULL AND work_hours <= 24"
    ).distinct().collect()
    of = defaultdict(list)
    for r in labour:
        of[r.company_key, r.employee_code].append((r.booked_at, r.booked_at + dt.timedelta(seconds=int(r.work_hours * 3600 + 0.5)), r))
    expected = []
    for own in of.values():
        for i, (start, end, r) in enumerate(own):
            others = sorted((max(s, start), min(e, end)) for j, (s, e, _) in enumerate(own) if j != i and s < end and e > start and s < e)
            if others and start < end:
                covered, until = 0.0, start
                for s, e in others:
                    covered, until = covered + max((e - max(s, until)).total_seconds(), 0), max(until, e)
                expected.append((r.company_key, r.employee_code, start, end, r.service_module_key, r.order_no, r.operation_seq, r.work_hours,
                                 r.labour_cost, len(others), covered / 3600))
    assert expected
    same_bag([tuple(r) for r in timelines.overlapping_bookings(spark, folder).collect()], expected)


def test_last_before_matches_brute_force(spark):
    rng = random.Random(3)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 150))
    rows = [(rng.choice(["x", "y", None]), rng.choice([moment(), moment(), None]), i) for i in range(150)]
    known = [(rng.choice(["x", "y", "z", None]), moment(), rng.randint(1, 3), rng.random()) for _ in range(60)]
    known += known[:5]
    found = last_before(
        spark.createDataFrame(rows, "k string, t timestamp_ntz, i int"), spark.createDataFrame(known, "k string, t timestamp_ntz, line int, cost double"),
        ["k"], "t", ["line", "cost"],
    )
    expected = []
    for k, t, i in rows:
        earlier = [(s, line, cost) for key, s, line, cost in known if key == k and k is not None and t is not None and s < t]
        expected.append((k, t, i, *(max(earlier) if earlier else (None,) * 3)))
    same_bag([tuple(r) for r in found.select("k", "t", "i", "last.*").collect()], expected)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_material_issues_at_known_cost(spark, request, folder):
    folder = request.getfixturevalue(folder)
    costs = defaultdict(list)
    for r in Warehouse(spark, folder).fct_inventory_cost.where("is_deleted = 0 AND txn_timestamp IS NOT NULL").collect():
        costs[r.company_key, r.source_item_code].append((r.txn_timestamp, r.line_seq, r.unit_cost))
    expected = []
    for r in current_material_issues(spark, folder).collect():
        earlier = [c for c in costs[r.company_key, r.item_code] if r.item_code and r.issued_at and c[0] < r.issued_at]
        at, _, cost = max(earlier) if earlier else (None, None, None)
        amount = r.quantity * cost if earlier else None
        expected.append((r.line_id, r.company_key, r.order_no, r.item_code, r.issued_at, r.quantity, r.total_amount, cost, at, amount,
                         r.total_amount - amount if earlier else None))
    found = timelines.material_issues_at_known_cost(spark, folder)
    same_bag([tuple(r) for r in found.collect()], expected)
    assert found.where(F.col("known_at").isNotNull()).count() > 0
