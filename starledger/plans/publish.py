"""Publishing the warehouse by name, so that analysts can query it without knowing any path.

==============  =====  ==========================================================
schema          kind   objects
==============  =====  ==========================================================
raw             table  every extract exactly as delivered
ml              table  the defect labels
staging         view   each source cleaned and typed
intermediate    view   bookings of both labour systems in one schema
marts           table  dimensions and facts
==============  =====  ==========================================================

Views read the raw tables whenever they are queried, so a changed raw table shows at once.
Spark keeps a view beyond its DataFrame only as SQL; the definitions below restate the
staging operators, and the tests hold the two against each other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.facts import LABOUR_COLUMNS
from starledger.operators.staging import LEGACY_HOURS_UNIT, LEGACY_JOB_MODULES
from starledger.plans.jobs import land_raw_extracts, write_marts
from starledger.plans.warehouse import MODELS, Warehouse
from starledger.settings import DEFAULT_SETTINGS, Settings
from starledger.sources.extracts import work_folder
from starledger.sources.schemas import LABEL_SCHEMAS, RAW_SCHEMAS

PUBLISHED_SCHEMA = "schema_name string, object_name string, kind string, row_count bigint"


def _text(column: str, name: str = "") -> str:
    return f"nullif(trim(CAST({column} AS STRING)), '') AS {name or column}"


def _typed(kind: str, column: str, name: str = "") -> str:
    return f"CAST({column} AS {kind}) AS {name or column}"


def view_definitions(settings: Settings = DEFAULT_SETTINGS, prefix: str = "") -> dict[str, str]:
    """The query of every view by its full name; a view comes after those it reads."""
    company = _typed("INT", "company_code", "company_key")
    dated = lambda ts: f"to_date({ts}) > DATE'{settings.epoch_cutoff}'"

    def reporting(ts: str, name: str) -> str:
        moved = f"CASE WHEN stores_utc = 1 THEN convert_timezone('UTC', '{settings.reporting_timezone}', {ts}) ELSE {ts} END"
        return f"CASE WHEN {dated(moved)} THEN {moved} END AS {name}"

    def select(source: str, *columns: str, where: str = "true") -> str:
        return f"SELECT {', '.join(columns)} FROM {prefix}raw.{source} WHERE {where}"

    def with_zone(source: str, *columns: str) -> str:
        flags = f"SELECT company_code AS flagged, max(CAST(stores_utc AS INT)) AS stores_utc FROM {prefix}raw.company_entity GROUP BY company_code"
        return f"SELECT /*+ BROADCAST(flags) */ {', '.join(columns)} FROM {prefix}raw.{source} LEFT JOIN ({flags}) flags ON company_code = flagged"

    unit = "upper(nullif(trim(hours_unit), ''))"
    module = " ".join(f"WHEN '{name}' THEN {key}" for name, key in LEGACY_JOB_MODULES.items())
    orders = with_zone(
        "work_orders", company, _text("order_no"), reporting("order_timestamp", "ordered_at"), reporting("completion_timestamp", "completed_at"),
        _typed("INT", "order_status"), _typed("INT", "service_module_key"), _text("customer_code"), _typed("DOUBLE", "estimated_value"),
        _typed("INT", "is_deleted"),
    )
    days = "CAST(datediff(to_date(completed_at), to_date(ordered_at)) AS BIGINT)"
    bookings = with_zone(
        "time_entries_modern", company, _text("employee_code"), reporting("booking_timestamp", "booked_at"), _typed("INT", "service_module_key"),
        _text("order_no"), _typed("INT", "operation_seq"), _text("work_centre_code"),
        f"CASE WHEN {unit} = 'SEC' THEN work_hours / 3600D ELSE work_hours END AS work_hours", f"{unit} AS source_hours_unit",
        _typed("DOUBLE", "work_hours", "work_hours_as_sourced"), _typed("DOUBLE", "hourly_rate"), _typed("INT", "is_deleted"),
        "'MODERN_ERP' AS source_system",
    )
    staging = {
        "stg_companies": select(
            "company_entity", company, _text("company_name"), _text("short_code", "company_short_code"), _text("source_system"),
            _typed("INT", "stores_utc"), _text("local_timezone"), _typed("INT", "is_manufacturing"),
        ),
        "stg_items": select(
            "item_master", _text("item_code"), _text("description", "item_description"), _text("item_family"), _text("unit_of_measure"),
            _typed("DOUBLE", "standard_cost"),
        ),
        "stg_warehouses": select(
            "warehouse_master", company, _text("warehouse_code"), _text("description", "warehouse_description"), _typed("INT", "is_wip")
        ),
        "stg_cost_components": select("cost_component_master", _text("cost_component_code"), _text("description", "cost_component_name")),
        "stg_work_centres": select(
            "work_centre_master", company, _text("work_centre_code"), _text("description", "work_centre_description"),
            _typed("DOUBLE", "capacity_hours_per_week"), _typed("DOUBLE", "labour_rate"),
        ),
        "stg_inventory": with_zone(
            "inventory_cost_txn", company, _text("item_code"), _text("warehouse_code"), _text("cost_component_code"),
            reporting("txn_timestamp", "txn_timestamp"), _typed("BIGINT", "line_seq"),
            *[_typed("DOUBLE", c) for c in ("quantity", "unit_cost", "total_amount")], _typed("INT", "is_wip"), _typed("INT", "is_deleted"),
            f"CASE WHEN quantity > {settings.quantity_limit}D THEN 0 ELSE 1 END AS is_quantity_reliable",
        ),
        "stg_time_modern": f"SELECT * FROM ({bookings}) WHERE work_hours > 0",
        "stg_time_legacy": select(
            "time_entries_legacy", _typed("INT", "co", "company_key"), _text("emp_id", "employee_code"),
            _typed("TIMESTAMP_NTZ", "work_date", "booked_at"),
            f"CASE upper(trim(job_type)) {module} ELSE {settings.unknown_key} END AS service_module_key", _text("job_ref", "order_no"),
            _typed("INT", "NULL", "operation_seq"), _typed("STRING", "NULL", "work_centre_code"), _typed("DOUBLE", "hours_worked", "work_hours"),
            f"'{LEGACY_HOURS_UNIT}' AS source_hours_unit", _typed("DOUBLE", "hours_worked", "work_hours_as_sourced"),
            _typed("DOUBLE", "rate", "hourly_rate"), "0 AS is_deleted", "'LEGACY' AS source_system", where="hours_worked > 0",
        ),
        "stg_work_orders": (
            f"SELECT *, CASE WHEN {days} IS NULL THEN 0 ELSE 1 END AS is_closed, {days} AS lead_time_days, "
            f"CASE WHEN {days} >= 0 THEN 1 ELSE 0 END AS is_lead_time_plausible FROM ({orders})"
        ),
        "stg_operations": select(
            "production_operations", company, _text("production_order"), _typed("INT", "operation_seq"), _text("work_centre_code"),
            _typed("INT", "operation_status"), *[_typed("DOUBLE", c) for c in ("planned_hours", "planned_rate", "planned_amount")],
            f"CASE WHEN {dated('order_timestamp')} THEN order_timestamp END AS ordered_at",
            where="operation_status IN (7, 8) AND planned_hours > 0",
        ),
    }
    labour = ", ".join(LABOUR_COLUMNS)
    union = " UNION ALL ".join(
        f"SELECT {labour}, {flag} AS has_time_of_day, round(work_hours * hourly_rate * 100D) / 100D AS labour_cost FROM {prefix}staging.{source}"
        for source, flag in (("stg_time_modern", 1), ("stg_time_legacy", 0))
    )
    return {f"{prefix}staging.{name}": query for name, query in staging.items()} | {f"{prefix}intermediate.labour_union": union}


def _name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let ``name`` stand for the Parquet table at ``path``; what it stood for before keeps its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, "parquet", spark.read.parquet(path).schema)


def publish_warehouse_tables(
    spark: SparkSession, folder: str, target: str | None = None, prefix: str = "", settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Land the extracts, define the views, rebuild the marts from them, and name everything.

    Files go to ``target``; each table is replaced in full, so a rerun doubles nothing. The
    names are kept by the session's catalog: with a metastore, all its users see them.
    ``prefix`` goes before every schema name, for several warehouses in one catalog. Returns
    schema, name, kind and row count of each object, counted by reading it by its name.
    """
    target = target or work_folder(spark, "published")
    for schema in ("raw", "ml", "staging", "intermediate", "marts"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{schema}")
    land_raw_extracts(spark, folder, target)
    tables = {f"{prefix}raw.{name}": f"{target}/raw/{name}" for name in RAW_SCHEMAS}
    tables |= {f"{prefix}ml.{name}": f"{target}/labels/{name}" for name in LABEL_SCHEMAS}
    for name, path in tables.items():
        _name_table(spark, name, path)
    views = view_definitions(settings, prefix)
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    warehouse = Warehouse(spark, settings=settings)
    for name in views:
        warehouse.use_table(name.split(".")[-1], spark.table(name))
    write_marts(warehouse, target)
    marts = {f"{prefix}marts.{name}": f"{target}/marts/{name}" for name in MODELS}
    for name, path in marts.items():
        _name_table(spark, name, path)

    kinds = dict.fromkeys(tables, "TABLE") | dict.fromkeys(views, "VIEW") | dict.fromkeys(marts, "TABLE")
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(lambda name: spark.table(name).count(), kinds)
        rows = [(*name.split("."), kind, count) for (name, kind), count in zip(kinds.items(), counts)]
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)
