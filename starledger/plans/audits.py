"""Audit queries: grain proofs, censuses, data dictionary and naive-versus-correct figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import audit as A
from starledger.plans.models import WAREHOUSE_SQL
from starledger.plans.warehouse import DIMENSIONS, FACTS, Warehouse
from starledger.sources.schemas import RAW_TABLES

# One-line meaning of every column of the warehouse models.
COLUMN_DESCRIPTIONS: dict[str, dict[str, str]] = {
    "dim_company": {
        "company_key": "Natural company code; -1 is the unknown member",
        "company_name": "Company name, Unicode kept",
        "company_short_code": "Short code of the company",
        "source_system": "Kind of source system the company runs",
        "stores_utc": "1 when the source records UTC wall clock, 0 for local time",
        "local_timezone": "IANA zone of the company (informational)",
        "is_manufacturing": "1 for manufacturing companies",
    },
    "dim_item": {
        "item_key": "Hash of the cleaned item code; -1 is the unknown member",
        "item_code": "Item code with padding removed",
        "item_description": "Item description, long specifications kept whole",
        "item_family": "Item family code",
        "unit_of_measure": "Stock unit of the item",
        "standard_cost": "Standard cost per unit",
    },
    "dim_warehouse": {
        "warehouse_key": "Hash of company and cleaned warehouse code; -1 is unknown",
        "company_key": "Company owning the warehouse",
        "warehouse_code": "Warehouse code, unique only within a company",
        "warehouse_description": "Warehouse description",
        "is_wip": "1 for work-in-progress locations",
    },
    "dim_cost_component": {
        "cost_component_key": "Hash of the cleaned component code; -1 is unknown",
        "cost_component_code": "Cost component code",
        "cost_component_name": "Cost component name",
    },
    "dim_service_module": {
        "service_module_key": "Fixed module key; -1 for unmapped values",
        "service_module_code": "Module code",
        "description": "What kind of work the module covers",
    },
    "dim_date": {
        "date_key": "YYYYMMDD key of the day",
        "calendar_date": "The day",
        "calendar_year": "Calendar year",
        "calendar_quarter": "Calendar quarter 1-4",
        "calendar_month": "Calendar month 1-12",
        "day_of_month": "Day of the month",
        "fiscal_year": "Fiscal year (July start), named after the year it ends",
        "fiscal_period": "Month within the fiscal year, 1 = July",
        "is_working_day": "1 Monday to Friday, 0 on weekends",
    },
    "fct_inventory_cost": {
        "company_key": "Source company, never replaced by the unknown key",
        "item_key": "Item dimension key, -1 when the code is not in the master",
        "warehouse_key": "Warehouse dimension key, -1 when unresolved",
        "cost_component_key": "Cost component key, -1 when unresolved",
        "txn_timestamp": "Transaction time in reporting time; NULL for placeholders",
        "line_seq": "Line number within the source document",
        "txn_date_key": "YYYYMMDD of the transaction; NULL when the time is unknown",
        "source_item_code": "Cleaned item code as sent",
        "source_warehouse_code": "Cleaned warehouse code as sent",
        "source_cost_component_code": "Cleaned component code as sent",
        "quantity": "Quantity moved",
        "unit_cost": "Cost per unit for this component",
        "transaction_amount": "Amount the source recorded; the trusted measure",
        "amount_if_recomputed": "Quantity times unit cost, for audit only",
        "is_quantity_reliable": "0 when the quantity is absurdly large",
        "is_wip": "1 for work-in-progress movements",
        "is_deleted": "1 when soft-deleted in the source",
        "is_item_unresolved": "1 when the item code matched no item",
        "is_warehouse_unresolved": "1 when the warehouse matched no warehouse",
    },
    "fct_labour_hours": {
        "labour_hours_key": "Hash of company, employee, time, order and module",
        "company_key": "Company of the booking",
        "service_module_key": "Module booked against; -1 when unmapped",
        "booked_date_key": "YYYYMMDD of the booking; NULL for placeholder dates",
        "employee_code": "Cleaned employee code",
        "order_no": "Cleaned order number",
        "operation_seq": "Operation of a production order, when given",
        "work_centre_code": "Work centre of manufacturing bookings",
        "booked_at": "Booking time in reporting time (legacy: midnight)",
        "work_hours": "Hours worked, converted from seconds where needed",
        "hourly_rate": "Rate per hour",
        "labour_cost": "Hours times rate, rounded to cents",
        "is_productive": "0 only for leave",
        "source_system": "MODERN_ERP or LEGACY",
        "source_hours_unit": "Unit as the source stated it, cleaned",
        "work_hours_as_sourced": "Hours figure exactly as sent",
        "was_unit_converted": "1 when seconds were converted to hours",
        "has_time_of_day": "1 when the source records a time of day",
        "is_deleted": "1 when soft-deleted in the source",
    },
    "fct_lead_time": {
        "work_order_key": "Hash of company and order number",
        "company_key": "Company of the order",
        "service_module_key": "Module of the order; -1 when unknown",
        "ordered_date_key": "YYYYMMDD of the order",
        "completed_date_key": "YYYYMMDD of completion; NULL when open",
        "order_no": "Cleaned order number",
        "customer_code": "Cleaned customer code",
        "order_status": "Source order status",
        "ordered_at": "Order time in reporting time",
        "completed_at": "Completion time in reporting time; NULL when open",
        "estimated_value": "Estimated order value",
        "lead_time_days": "Calendar days from order to completion, may be negative",
        "lead_time_days_clean": "Lead time when plausible, else NULL",
        "is_closed": "1 when both times are present",
        "is_lead_time_plausible": "1 when the lead time is known and not negative",
        "is_deleted": "1 when soft-deleted in the source",
        "is_open": "1 when there is no completion time",
    },
    "fct_labour_variance": {
        "labour_variance_key": "Hash of company, order and operation",
        "company_key": "Company of the operation",
        "ordered_date_key": "YYYYMMDD of the production order",
        "production_order": "Cleaned production order number",
        "operation_seq": "Operation number",
        "work_centre_code": "Planned work centre",
        "operation_status": "Operation status (7 released, 8 done)",
        "planned_hours": "Planned hours",
        "planned_amount": "Planned amount",
        "actual_hours": "Booked hours, 0 when unbooked",
        "actual_amount": "Booked labour cost, 0 when unbooked",
        "booking_count": "Number of bookings summed",
        "has_actual_booking": "1 when any booking matched",
        "hours_variance": "Actual minus planned hours",
        "amount_variance": "Actual minus planned amount",
        "hours_variance_pct": "Hours variance over plan in percent; NULL when unbooked",
        "amount_variance_pct": "Amount variance over plan in percent; NULL when unbooked",
        "is_variance_reliable": "1 when booked and planned hours are positive",
    },
}


def prove_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Prove the inventory grain with exact distinct counts and a verdict."""
    return A.prove_grain(Warehouse(spark, folder).raw("inventory_cost_txn"))


def approx_grain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Grain proof with approximate distinct counts, cheap enough for every load."""
    return A.approx_grain_counts(Warehouse(spark, folder).raw("inventory_cost_txn"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory grain keys held by more than one row."""
    return A.duplicate_keys(Warehouse(spark, folder).fct_inventory_cost)


def row_census(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every raw extract and every model, with per-layer totals."""
    wh = Warehouse(spark, folder)
    return A.row_census(
        {
            "raw": {name: wh.raw(name) for name in RAW_TABLES},
            "mart": {name: wh.model(name) for name in DIMENSIONS + FACTS},
        }
    )


def unit_conversion_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much booked seconds would overstate hours if the unit were ignored."""
    return A.unit_conversion_impact(Warehouse(spark, folder).fct_labour_hours)


def hours_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, correct against naive hours on live bookings."""
    wh = Warehouse(spark, folder)
    return A.hours_overstatement(wh.fct_labour_hours, wh.dim_company)


def recompute_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Source-recorded against recomputed inventory totals."""
    return A.recompute_inflation(Warehouse(spark, folder).fct_inventory_cost)


def variance_distortion(spark: SparkSession, folder: str) -> DataFrame:
    """Distortion of the mean variance when unbooked operations count as -100%."""
    return A.variance_distortion(Warehouse(spark, folder).fct_labour_variance)


def lead_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Closed work orders with raw and clean mean lead times."""
    return A.lead_time_summary(Warehouse(spark, folder).fct_lead_time)


def bookings_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per company, source system and UTC flag."""
    wh = Warehouse(spark, folder)
    return A.bookings_by_source(wh.fct_labour_hours, wh.dim_company)


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types, meanings and row counts of every warehouse model."""
    wh = Warehouse(spark, folder)
    return A.data_dictionary({name: wh.model(name) for name in DIMENSIONS + FACTS}, COLUMN_DESCRIPTIONS)


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

PROVE_GRAIN_SQL = """
WITH k AS (
    SELECT company_code AS c, trim(item_code, ' ') AS i, trim(warehouse_code, ' ') AS w,
           trim(cost_component_code, ' ') AS cc, line_seq AS l,
           CAST(txn_timestamp AS DATE) AS d, txn_timestamp AS t
    FROM inventory_cost_txn
), f AS (
    SELECT (SELECT COUNT(*) FROM k) AS n,
           (SELECT COUNT(*) FROM (SELECT DISTINCT c, i, w, cc, l, d FROM k
                WHERE c IS NOT NULL AND i IS NOT NULL AND w IS NOT NULL AND cc IS NOT NULL
                  AND l IS NOT NULL AND d IS NOT NULL)) AS dd,
           (SELECT COUNT(*) FROM (SELECT DISTINCT c, i, w, cc, l, t FROM k
                WHERE c IS NOT NULL AND i IS NOT NULL AND w IS NOT NULL AND cc IS NOT NULL
                  AND l IS NOT NULL AND t IS NOT NULL)) AS tt
)
SELECT n AS source_rows, dd AS grain_date_only, tt AS grain_with_timestamp,
       n - dd AS rows_lost_by_truncating,
       round(100.0 * (n - dd) / n, 2) AS pct_lost_by_truncating,
       n - tt AS genuine_source_duplicates,
       CASE WHEN tt = n THEN 'Timestamp belongs in the grain. Source is unique with it.'
            WHEN tt > dd THEN 'Timestamp belongs in the grain. Residual rows are genuine source duplicates -- investigate upstream, do not deduplicate silently.'
            ELSE 'Neither candidate key is unique. The grain needs another column.' END AS verdict
FROM f
"""

DUPLICATE_KEYS_SQL = WAREHOUSE_SQL + """
, g AS (
    SELECT company_key, source_item_code, source_warehouse_code, source_cost_component_code,
           txn_timestamp, line_seq, COUNT(*) AS n
    FROM fct_inventory_cost GROUP BY ALL HAVING COUNT(*) > 1
), d AS (
    SELECT COUNT(*) AS date_grain_groups FROM (
        SELECT 1 FROM fct_inventory_cost
        GROUP BY company_key, source_item_code, source_warehouse_code, source_cost_component_code,
                 txn_date_key, line_seq
        HAVING COUNT(*) > 1)
)
SELECT g.*, d.date_grain_groups FROM g, d
"""

_RAW_COUNTS = "\nUNION ALL ".join(
    f"SELECT 'raw' AS layer, '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in RAW_TABLES
)
_MART_COUNTS = "\nUNION ALL ".join(
    f"SELECT 'mart', '{t}', COUNT(*) FROM {t}" for t in DIMENSIONS + FACTS
)
ROW_CENSUS_SQL = WAREHOUSE_SQL + f"""
, per AS (
{_RAW_COUNTS}
UNION ALL {_MART_COUNTS}
)
SELECT layer, table_name, row_count FROM per
UNION ALL
SELECT layer, 'ALL', SUM(row_count)::BIGINT FROM per GROUP BY layer
"""

UNIT_CONVERSION_IMPACT_SQL = WAREHOUSE_SQL + """
SELECT COUNT(*) AS seconds_rows, SUM(work_hours_as_sourced) AS sourced_sum,
       SUM(work_hours) AS converted_sum,
       CASE WHEN SUM(work_hours) <> 0 THEN SUM(work_hours_as_sourced) / SUM(work_hours) END AS overstatement
FROM fct_labour_hours WHERE source_hours_unit = 'SEC'
"""

HOURS_OVERSTATEMENT_SQL = WAREHOUSE_SQL + """
, per AS (
    SELECT d.company_name, SUM(f.work_hours) AS correct_hours,
           SUM(f.work_hours_as_sourced) AS naive_hours,
           SUM(f.was_unit_converted)::BIGINT AS rows_in_seconds
    FROM fct_labour_hours f JOIN dim_company d ON f.company_key = d.company_key
    WHERE f.is_deleted = 0 GROUP BY d.company_name
), r AS (
    SELECT *, CASE WHEN correct_hours <> 0 THEN naive_hours / correct_hours END AS ratio FROM per
)
SELECT *, (SELECT MAX(ratio) FROM r) AS worst_ratio FROM r
"""

RECOMPUTE_INFLATION_SQL = WAREHOUSE_SQL + """
SELECT SUM(transaction_amount) AS source_total, SUM(amount_if_recomputed) AS recomputed_total,
       CASE WHEN SUM(transaction_amount) <> 0 THEN SUM(amount_if_recomputed) / SUM(transaction_amount) END
           AS inflation,
       COUNT(*) FILTER (WHERE is_quantity_reliable = 0) AS unreliable_rows,
       COUNT(*) AS total_rows
FROM fct_inventory_cost
"""

VARIANCE_DISTORTION_SQL = WAREHOUSE_SQL + """
SELECT COUNT(*) AS operations,
       COUNT(*) FILTER (WHERE has_actual_booking = 0) AS unbooked,
       100.0 * COUNT(*) FILTER (WHERE has_actual_booking = 0) / COUNT(*) AS unbooked_pct,
       AVG(hours_variance_pct) AS correct_avg,
       AVG(CASE WHEN has_actual_booking = 0 THEN -100.0 ELSE hours_variance_pct END) AS naive_avg,
       abs(AVG(CASE WHEN has_actual_booking = 0 THEN -100.0 ELSE hours_variance_pct END)
           - AVG(hours_variance_pct)) AS distortion
FROM fct_labour_variance
"""

LEAD_TIME_SUMMARY_SQL = WAREHOUSE_SQL + """
SELECT COUNT(*) AS closed_orders,
       COUNT(*) FILTER (WHERE is_lead_time_plausible = 0) AS implausible,
       AVG(lead_time_days) AS avg_raw, AVG(lead_time_days_clean) AS avg_clean,
       MIN(lead_time_days) AS min_lead_time
FROM fct_lead_time WHERE is_closed = 1
"""

BOOKINGS_BY_SOURCE_SQL = WAREHOUSE_SQL + """
SELECT d.company_name, d.source_system, d.stores_utc, COUNT(*) AS bookings
FROM fct_labour_hours f JOIN dim_company d ON f.company_key = d.company_key
GROUP BY 1, 2, 3
"""
