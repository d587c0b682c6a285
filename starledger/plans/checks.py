"""The warehouse's declared data-quality checks as named queries, plus the full suite.

Each query takes ``(spark, folder)`` and builds the warehouse lazily from the extracts of
that folder. ``quality_suite`` runs every declared check and grades it PASS, WARN or ERROR.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators import quality as Q
from starledger.plans.models import WAREHOUSE_SQL
from starledger.plans.warehouse import Warehouse

# Columns declared not null, per table.
NOT_NULL = {
    "fct_inventory_cost": ["company_key", "item_key", "warehouse_key", "cost_component_key", "transaction_amount"],
    "fct_labour_hours": ["labour_hours_key", "company_key", "service_module_key", "work_hours"],
    "dim_company": ["company_key", "stores_utc"],
    "company_entity": ["company_code", "stores_utc"],
}

# Columns declared unique, per table.
UNIQUE = {
    "dim_company": ["company_key"],
    "dim_item": ["item_key", "item_code"],
    "dim_warehouse": ["warehouse_key"],
    "dim_cost_component": ["cost_component_key"],
    "dim_service_module": ["service_module_key"],
    "dim_date": ["date_key", "calendar_date"],
    "fct_lead_time": ["work_order_key"],
    "company_entity": ["company_code"],
    "item_master": ["item_code"],
}

# Accepted values per table and column.
ACCEPTED = {
    "company_entity": {"stores_utc": [0, 1]},
    "dim_company": {"stores_utc": [0, 1]},
    "time_entries_modern": {"hours_unit": ["HR", "SEC"]},
    "dim_service_module": {
        "service_module_code": ["FIELD_SERVICE", "DEPOT_REPAIR", "MANUFACTURING", "GENERAL_LEAVE", "UNKNOWN"]
    },
    "fct_inventory_cost": {"is_quantity_reliable": [0, 1]},
    "fct_labour_hours": {"source_system": ["MODERN_ERP", "LEGACY"], "has_time_of_day": [0, 1]},
}

# Foreign keys: (child table, column, parent table, parent column).
RELATIONSHIPS = [
    ("fct_inventory_cost", "company_key", "dim_company", "company_key"),
    ("fct_inventory_cost", "item_key", "dim_item", "item_key"),
    ("fct_inventory_cost", "warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fct_inventory_cost", "cost_component_key", "dim_cost_component", "cost_component_key"),
    ("fct_inventory_cost", "txn_date_key", "dim_date", "date_key"),
    ("fct_labour_hours", "company_key", "dim_company", "company_key"),
    ("fct_labour_hours", "service_module_key", "dim_service_module", "service_module_key"),
    ("fct_labour_hours", "booked_date_key", "dim_date", "date_key"),
]

# Grain checks: name, table, key columns, warn above, error above.
GRAINS = [
    ("inventory_grain", "fct_inventory_cost",
     ["company_key", "item_key", "warehouse_key", "cost_component_key", "txn_timestamp", "line_seq"], 0, 9),
    ("variance_grain", "fct_labour_variance", ["company_key", "production_order", "operation_seq"], 0, 0),
]

# Fact columns that hold date keys, and the key of the epoch placeholder.
DATE_KEYS = [
    ("fct_inventory_cost", "txn_date_key"), ("fct_labour_hours", "booked_date_key"),
    ("fct_lead_time", "ordered_date_key"), ("fct_lead_time", "completed_date_key"),
]
EPOCH_KEY = 19700101

FUTURE_CHECK_NOW = dt.datetime(2024, 12, 31, 0, 0, 0)

# Further declarations graded by the full suite (the check queries above report the
# subsets named in their own descriptions).
SUITE_NOT_NULL = {
    **NOT_NULL,
    "item_master": ["item_code"],
    "dim_item": ["item_key", "item_code"],
    "dim_warehouse": ["warehouse_key"],
    "dim_cost_component": ["cost_component_key"],
    "dim_service_module": ["service_module_key", "service_module_code"],
    "dim_date": ["date_key", "calendar_date"],
    "fct_lead_time": ["work_order_key", "company_key", "service_module_key"],
    "fct_labour_variance": ["labour_variance_key", "company_key", "planned_hours"],
}
SUITE_UNIQUE = {**UNIQUE, "fct_labour_variance": ["labour_variance_key"]}
SUITE_ACCEPTED = {
    **ACCEPTED,
    "fct_lead_time": {"is_lead_time_plausible": [0, 1]},
    "fct_labour_variance": {"has_actual_booking": [0, 1], "is_variance_reliable": [0, 1]},
}
SUITE_RELATIONSHIPS = RELATIONSHIPS + [
    ("fct_lead_time", "company_key", "dim_company", "company_key"),
    ("fct_lead_time", "service_module_key", "dim_service_module", "service_module_key"),
    ("fct_labour_variance", "company_key", "dim_company", "company_key"),
]


def _table(wh: Warehouse, name: str) -> DataFrame:
    return wh.raw(name) if not (name.startswith("dim_") or name.startswith("fct_")) else wh.model(name)


def not_null_report(wh: Warehouse, spec: dict = NOT_NULL) -> DataFrame:
    return Q.with_status(Q.union_all([Q.check_not_null(_table(wh, t), t, cols) for t, cols in spec.items()]))


def unique_report(wh: Warehouse, spec: dict = UNIQUE) -> DataFrame:
    return Q.with_status(
        Q.union_all([Q.check_unique(_table(wh, t), t, c) for t, cols in spec.items() for c in cols])
    )


def accepted_values_report(wh: Warehouse, spec: dict = ACCEPTED) -> DataFrame:
    return Q.with_status(
        Q.union_all([Q.check_accepted_values(_table(wh, t), t, vals) for t, vals in spec.items()])
    )


def _parent(column: str, parent: str, field: str) -> str:
    """The parent's name, with the field only where it is called otherwise than the child's column."""
    return parent if field == column else f"{parent}.{field}"


def relationship_report(wh: Warehouse, spec: list = RELATIONSHIPS) -> DataFrame:
    """All foreign-key checks, one pass over each child table."""
    children = list(dict.fromkeys(t for t, _, _, _ in spec))
    return Q.with_status(
        Q.union_all(
            [
                Q.check_relationships(
                    _table(wh, child), child,
                    [(c, _table(wh, p), f, _parent(c, p, f)) for t, c, p, f in spec if t == child],
                )
                for child in children
            ]
        )
    )


def grain_report(wh: Warehouse) -> DataFrame:
    parts = [
        Q.check_unique_combination(_table(wh, t), cols).select(
            F.lit(name).alias("check_name"), "violations", Q.severity("violations", warn, err).alias("status")
        )
        for name, t, cols, warn, err in GRAINS
    ]
    return Q.union_all(parts)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in the columns declared not null."""
    return not_null_report(Warehouse(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values in the columns declared unique."""
    return unique_report(Warehouse(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside each column's accepted list."""
    return accepted_values_report(Warehouse(spark, folder))


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Fact foreign keys without a row in their dimension."""
    return relationship_report(Warehouse(spark, folder))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated grain keys in the inventory and variance facts, graded."""
    return grain_report(Warehouse(spark, folder))


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Planned hours of the variance fact must be strictly above zero."""
    wh = Warehouse(spark, folder)
    return Q.with_status(Q.check_range(wh.fct_labour_variance, "fct_labour_variance", "planned_hours", 0.0)).select(
        "violations", "status"
    )


def check_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory fact holds exactly as many rows as its extract (empty when it does)."""
    wh = Warehouse(spark, folder)
    return Q.check_reconciles(wh.fct_inventory_cost, wh.raw("inventory_cost_txn"))


def check_no_epoch_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact date keys pointing at the epoch placeholder (empty when the build is right)."""
    wh = Warehouse(spark, folder)
    return Q.check_no_epoch_keys([(wh.model(table), table, column) for table, column in DATE_KEYS])


def check_no_future_dates(spark: SparkSession, folder: str, now: dt.datetime = FUTURE_CHECK_NOW) -> DataFrame:
    """Per company, transactions dated more than one day after ``now``."""
    wh = Warehouse(spark, folder)
    return Q.check_no_future_dates(wh.fct_inventory_cost, wh.dim_company, now)


def check_plausible_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Single labour bookings above 24 hours."""
    return Q.check_plausible_hours(Warehouse(spark, folder).fct_labour_hours)


def check_unit_converted(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings sourced in seconds that were not converted to hours."""
    return Q.check_unit_converted(Warehouse(spark, folder).fct_labour_hours)


def check_variance_null(spark: SparkSession, folder: str) -> DataFrame:
    """Unbooked operations carrying a variance percentage."""
    return Q.check_variance_null(Warehouse(spark, folder).fct_labour_variance)


def _row_rules() -> dict[str, list[tuple[str, Column]]]:
    """Every rule that a single row can break, by table; equal names add up to one check."""
    rules: dict[str, list[tuple[str, Column]]] = defaultdict(list)
    for table, columns in SUITE_NOT_NULL.items():
        rules[table] += [(f"not_null.{table}.{c}", F.col(c).isNull()) for c in columns]
    for table, accepted in SUITE_ACCEPTED.items():
        rules[table] += [(f"accepted_values.{table}.{c}", Q.outside(c, values)) for c, values in accepted.items()]
    for table, column in DATE_KEYS:
        rules[table].append(("no_epoch_keys", F.col(column) == EPOCH_KEY))
    rules["fct_labour_variance"] += [
        ("range.fct_labour_variance.planned_hours", F.col("planned_hours") <= 0), ("variance_null", Q.stray_variance()),
    ]
    rules["fct_labour_hours"] += [("plausible_hours", F.col("work_hours") > 24), ("unit_converted", Q.unit_fault().isNotNull())]
    return rules


def quality_suite(wh: Warehouse, now: dt.datetime | None = None) -> DataFrame:
    """Every declared check, graded: (check_name, violations, status).

    All rules on single rows are counted in one pass over each table.
    """
    def named(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.concat_ws(".", F.lit(kind), "table_name", "column_name").alias("check_name"), "violations", "status"
        )

    others = {
        "reconciles": Q.check_reconciles(wh.fct_inventory_cost, wh.raw("inventory_cost_txn")),
        "no_future_dates": Q.check_no_future_dates(wh.fct_inventory_cost, wh.dim_company, now),
    }
    counted = Q.union_all(
        [Q.count_all(_table(wh, table), rules) for table, rules in _row_rules().items()]
        + [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations") for name, df in others.items()]
    )
    return Q.union_all(
        [
            Q.with_status(counted.groupBy("check_name").agg(F.sum("violations").cast("long").alias("violations"))),
            named(unique_report(wh, SUITE_UNIQUE), "unique"),
            named(relationship_report(wh, SUITE_RELATIONSHIPS).drop("parent"), "relationship"),
            grain_report(wh),
        ]
    )


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------


def _status(v: str = "violations") -> str:
    return f"CASE WHEN {v} = 0 THEN 'PASS' ELSE 'ERROR' END"


CHECK_NOT_NULL_SQL = WAREHOUSE_SQL + """
, counts AS (
    SELECT 'fct_inventory_cost' AS table_name, 'company_key' AS column_name, COUNT(*) FILTER (WHERE company_key IS NULL) AS violations FROM fct_inventory_cost
    UNION ALL SELECT 'fct_inventory_cost', 'item_key', COUNT(*) FILTER (WHERE item_key IS NULL) FROM fct_inventory_cost
    UNION ALL SELECT 'fct_inventory_cost', 'warehouse_key', COUNT(*) FILTER (WHERE warehouse_key IS NULL) FROM fct_inventory_cost
    UNION ALL SELECT 'fct_inventory_cost', 'cost_component_key', COUNT(*) FILTER (WHERE cost_component_key IS NULL) FROM fct_inventory_cost
    UNION ALL SELECT 'fct_inventory_cost', 'transaction_amount', COUNT(*) FILTER (WHERE transaction_amount IS NULL) FROM fct_inventory_cost
    UNION ALL SELECT 'fct_labour_hours', 'labour_hours_key', COUNT(*) FILTER (WHERE labour_hours_key IS NULL) FROM fct_labour_hours
    UNION ALL SELECT 'fct_labour_hours', 'company_key', COUNT(*) FILTER (WHERE company_key IS NULL) FROM fct_labour_hours
    UNION ALL SELECT 'fct_labour_hours', 'service_module_key', COUNT(*) FILTER (WHERE service_module_key IS NULL) FROM fct_labour_hours
    UNION ALL SELECT 'fct_labour_hours', 'work_hours', COUNT(*) FILTER (WHERE work_hours IS NULL) FROM fct_labour_hours
    UNION ALL SELECT 'dim_company', 'company_key', COUNT(*) FILTER (WHERE company_key IS NULL) FROM dim_company
    UNION ALL SELECT 'dim_company', 'stores_utc', COUNT(*) FILTER (WHERE stores_utc IS NULL) FROM dim_company
    UNION ALL SELECT 'company_entity', 'company_code', COUNT(*) FILTER (WHERE company_code IS NULL) FROM company_entity
    UNION ALL SELECT 'company_entity', 'stores_utc', COUNT(*) FILTER (WHERE stores_utc IS NULL) FROM company_entity
)
SELECT table_name, column_name, violations, """ + _status() + """ AS status FROM counts
"""


def _unique_sql(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"(SELECT COUNT(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
        f"GROUP BY {col} HAVING COUNT(*) > 1)) AS violations"
    )


CHECK_UNIQUE_SQL = WAREHOUSE_SQL + ", counts AS (\n" + "\nUNION ALL\n".join(
    _unique_sql(t, c) for t, cols in UNIQUE.items() for c in cols
) + "\n)\nSELECT table_name, column_name, violations, " + _status() + " AS status FROM counts\n"

CHECK_ACCEPTED_VALUES_SQL = WAREHOUSE_SQL + """
, counts AS (
    SELECT 'company_entity' AS table_name, 'stores_utc' AS column_name,
           COUNT(*) FILTER (WHERE stores_utc IS NOT NULL AND stores_utc NOT IN (0, 1)) AS violations FROM company_entity
    UNION ALL SELECT 'dim_company', 'stores_utc',
           COUNT(*) FILTER (WHERE stores_utc IS NOT NULL AND stores_utc NOT IN (0, 1)) FROM dim_company
    UNION ALL SELECT 'time_entries_modern', 'hours_unit',
           COUNT(*) FILTER (WHERE hours_unit IS NOT NULL AND hours_unit NOT IN ('HR', 'SEC')) FROM time_entries_modern
    UNION ALL SELECT 'dim_service_module', 'service_module_code',
           COUNT(*) FILTER (WHERE service_module_code IS NOT NULL AND service_module_code NOT IN
               ('FIELD_SERVICE', 'DEPOT_REPAIR', 'MANUFACTURING', 'GENERAL_LEAVE', 'UNKNOWN')) FROM dim_service_module
    UNION ALL SELECT 'fct_inventory_cost', 'is_quantity_reliable',
           COUNT(*) FILTER (WHERE is_quantity_reliable IS NOT NULL AND is_quantity_reliable NOT IN (0, 1)) FROM fct_inventory_cost
    UNION ALL SELECT 'fct_labour_hours', 'source_system',
           COUNT(*) FILTER (WHERE source_system IS NOT NULL AND source_system NOT IN ('MODERN_ERP', 'LEGACY')) FROM fct_labour_hours
    UNION ALL SELECT 'fct_labour_hours', 'has_time_of_day',
           COUNT(*) FILTER (WHERE has_time_of_day IS NOT NULL AND has_time_of_day NOT IN (0, 1)) FROM fct_labour_hours
)
SELECT table_name, column_name, violations, """ + _status() + """ AS status FROM counts
"""


def _relationship_sql(t: str, c: str, p: str, f: str) -> str:
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{_parent(c, p, f)}' AS parent, "
        f"(SELECT COUNT(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT {f} FROM {p} WHERE {f} IS NOT NULL)) AS violations"
    )


CHECK_RELATIONSHIP_SQL = WAREHOUSE_SQL + ", counts AS (\n" + "\nUNION ALL\n".join(
    _relationship_sql(*r) for r in RELATIONSHIPS
) + "\n)\nSELECT table_name, column_name, parent, violations, " + _status() + " AS status FROM counts\n"

CHECK_UNIQUE_COMBINATION_SQL = WAREHOUSE_SQL + """
, counts AS (
    SELECT 'inventory_grain' AS check_name, (SELECT COUNT(*) FROM (
        SELECT 1 FROM fct_inventory_cost
        GROUP BY company_key, item_key, warehouse_key, cost_component_key, txn_timestamp, line_seq
        HAVING COUNT(*) > 1)) AS violations
    UNION ALL
    SELECT 'variance_grain', (SELECT COUNT(*) FROM (
        SELECT 1 FROM fct_labour_variance GROUP BY company_key, production_order, operation_seq
        HAVING COUNT(*) > 1))
)
SELECT check_name, violations,
       CASE WHEN violations = 0 THEN 'PASS'
            WHEN check_name = 'inventory_grain' AND violations <= 9 THEN 'WARN'
            ELSE 'ERROR' END AS status
FROM counts
"""

CHECK_RANGE_SQL = WAREHOUSE_SQL + """
SELECT COUNT(*) FILTER (WHERE planned_hours <= 0) AS violations,
       CASE WHEN COUNT(*) FILTER (WHERE planned_hours <= 0) = 0 THEN 'PASS' ELSE 'ERROR' END AS status
FROM fct_labour_variance
"""

CHECK_RECONCILES_SQL = WAREHOUSE_SQL + """
SELECT f.n AS fact_rows, s.n AS source_rows, f.n - s.n AS difference
FROM (SELECT COUNT(*) AS n FROM fct_inventory_cost) f, (SELECT COUNT(*) AS n FROM inventory_cost_txn) s
WHERE f.n <> s.n
"""

CHECK_NO_EPOCH_KEYS_SQL = WAREHOUSE_SQL + """
SELECT 'fct_inventory_cost.txn_date_key' AS origin, txn_date_key AS date_key FROM fct_inventory_cost WHERE txn_date_key = 19700101
UNION ALL SELECT 'fct_labour_hours.booked_date_key', booked_date_key FROM fct_labour_hours WHERE booked_date_key = 19700101
UNION ALL SELECT 'fct_lead_time.ordered_date_key', ordered_date_key FROM fct_lead_time WHERE ordered_date_key = 19700101
UNION ALL SELECT 'fct_lead_time.completed_date_key', completed_date_key FROM fct_lead_time WHERE completed_date_key = 19700101
"""

CHECK_NO_FUTURE_DATES_SQL = WAREHOUSE_SQL + """
SELECT d.company_name, COUNT(*) AS future_rows, MAX(f.txn_timestamp) AS latest
FROM fct_inventory_cost f JOIN dim_company d ON f.company_key = d.company_key
WHERE f.txn_timestamp > TIMESTAMP '2024-12-31 00:00:00' + INTERVAL 1 DAY
GROUP BY d.company_name
"""

CHECK_PLAUSIBLE_HOURS_SQL = WAREHOUSE_SQL + """
SELECT company_key, employee_code, order_no, booked_at, work_hours, source_hours_unit
FROM fct_labour_hours WHERE work_hours > 24
"""

CHECK_UNIT_CONVERTED_SQL = WAREHOUSE_SQL + """
SELECT * FROM (
    SELECT company_key, employee_code, booked_at, work_hours, work_hours_as_sourced,
           CASE WHEN NOT coalesce(work_hours < work_hours_as_sourced, FALSE) THEN 'not_shrunk'
                WHEN NOT coalesce(work_hours <= 24, FALSE) THEN 'over_24h'
                WHEN NOT coalesce(was_unit_converted = 1, FALSE) THEN 'flag_missing' END AS reason
    FROM fct_labour_hours WHERE source_hours_unit = 'SEC'
) WHERE reason IS NOT NULL
"""

CHECK_VARIANCE_NULL_SQL = WAREHOUSE_SQL + """
SELECT company_key, production_order, operation_seq, hours_variance_pct
FROM fct_labour_variance WHERE has_actual_booking = 0 AND hours_variance_pct IS NOT NULL
"""


def quality_suite_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check of the warehouse graded PASS, WARN or ERROR in one run."""
    return quality_suite(Warehouse(spark, folder))
