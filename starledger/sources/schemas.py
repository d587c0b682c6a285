"""Declared schemas of the raw ERP extracts.

Raw tables are landed exactly as the source sends them; these declarations are what a
landing checks each extract against, and what an empty label table is created with.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "company_entity": _schema(
        ("company_code", _L), ("company_name", _S), ("short_code", _S), ("source_system", _S),
        ("stores_utc", _L), ("local_timezone", _S), ("is_manufacturing", _L),
    ),
    "item_master": _schema(
        ("item_code", _S), ("description", _S), ("item_family", _S),
        ("unit_of_measure", _S), ("standard_cost", _D),
    ),
    "warehouse_master": _schema(
        ("company_code", _L), ("warehouse_code", _S), ("description", _S), ("is_wip", _L),
    ),
    "cost_component_master": _schema(("cost_component_code", _S), ("description", _S)),
    "work_centre_master": _schema(
        ("company_code", _L), ("work_centre_code", _S), ("description", _S),
        ("capacity_hours_per_week", _D), ("labour_rate", _D),
    ),
    "inventory_cost_txn": _schema(
        ("company_code", _L), ("item_code", _S), ("warehouse_code", _S),
        ("cost_component_code", _S), ("txn_timestamp", _TS), ("line_seq", _L),
        ("quantity", _D), ("unit_cost", _D), ("total_amount", _D), ("is_wip", _L),
        ("is_deleted", _L),
    ),
    "time_entries_modern": _schema(
        ("company_code", _L), ("employee_code", _S), ("booking_timestamp", _TS),
        ("service_module_key", _L), ("order_no", _S), ("operation_seq", _D),
        ("work_centre_code", _S), ("work_hours", _D), ("hours_unit", _S),
        ("hourly_rate", _D), ("is_deleted", _L),
    ),
    "time_entries_legacy": _schema(
        ("co", _L), ("emp_id", _S), ("work_date", T.DateType()), ("job_ref", _S),
        ("hours_worked", _D), ("rate", _D), ("job_type", _S),
    ),
    "work_orders": _schema(
        ("company_code", _L), ("order_no", _S), ("order_timestamp", _TS),
        ("completion_timestamp", _TS), ("order_status", _L), ("service_module_key", _L),
        ("customer_code", _S), ("estimated_value", _D), ("is_deleted", _L),
    ),
    "production_operations": _schema(
        ("company_code", _L), ("production_order", _S), ("operation_seq", _L),
        ("work_centre_code", _S), ("operation_status", _L), ("planned_hours", _D),
        ("planned_rate", _D), ("planned_amount", _D), ("order_timestamp", _TS),
    ),
}

LABEL_SCHEMAS: dict[str, T.StructType] = {
    "defect_labels": _schema(
        ("company_code", _L), ("item_code", _S), ("warehouse_code", _S),
        ("cost_component_code", _S), ("line_seq", _L), ("quantity", _D),
        ("unit_cost", _D), ("defect_type", _S),
    ),
}

# Feeds that are delivered again and again: dated full extracts, and changes of single lines.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "item_master_extracts": _schema(
        ("extract_date", T.DateType()), ("item_code", _S), ("description", _S), ("item_family", _S),
        ("unit_of_measure", _S), ("standard_cost", _D),
    ),
    "material_issue_changes": _schema(
        ("line_id", _L), ("change_no", _L), ("company_code", _L), ("order_no", _S), ("item_code", _S),
        ("warehouse_code", _S), ("issue_timestamp", _TS), ("quantity", _D), ("total_amount", _D),
        ("is_deleted", _L),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
