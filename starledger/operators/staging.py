"""Staging: one source, cleaned and typed, at the source's own grain.

Each function takes raw DataFrames and returns a lazy DataFrame; nothing is executed
here. Rows are dropped only where a rule says so (non-positive hours, unreleased
operations); everything else is flagged and kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import (
    clean_text,
    flag_reliable,
    lead_time_days,
    map_codes,
    normalize_units,
    null_if_epoch,
    to_reporting_time,
)
from starledger.operators.joins import attach_source_flags
from starledger.settings import DEFAULT_SETTINGS, Settings

# Legacy job types and the service module each one books against.
LEGACY_JOB_MODULES = {"SERVICE": 1, "WORKSHOP": 2, "LEAVE": 4}

LEGACY_HOURS_UNIT = "HR (assumed, no unit column in source)"


def stg_companies(entity: DataFrame) -> DataFrame:
    return entity.select(
        F.col("company_code").cast("int").alias("company_key"),
        clean_text("company_name").alias("company_name"),
        clean_text("short_code").alias("company_short_code"),
        clean_text("source_system").alias("source_system"),
        F.col("stores_utc").cast("int").alias("stores_utc"),
        clean_text("local_timezone").alias("local_timezone"),
        F.col("is_manufacturing").cast("int").alias("is_manufacturing"),
    )


def stg_items(items: DataFrame, *keep: str) -> DataFrame:
    """Items with codes and texts cleaned; ``keep`` names further columns to pass on."""
    return items.select(
        *keep,
        clean_text("item_code").alias("item_code"),
        clean_text("description").alias("item_description"),
        clean_text("item_family").alias("item_family"),
        clean_text("unit_of_measure").alias("unit_of_measure"),
        F.col("standard_cost").cast("double").alias("standard_cost"),
    )


def stg_warehouses(warehouses: DataFrame) -> DataFrame:
    return warehouses.select(
        F.col("company_code").cast("int").alias("company_key"),
        clean_text("warehouse_code").alias("warehouse_code"),
        clean_text("description").alias("warehouse_description"),
        F.col("is_wip").cast("int").alias("is_wip"),
    )


def stg_cost_components(components: DataFrame) -> DataFrame:
    return components.select(
        clean_text("cost_component_code").alias("cost_component_code"),
        clean_text("description").alias("cost_component_name"),
    )


def stg_work_centres(centres: DataFrame) -> DataFrame:
    return centres.select(
        F.col("company_code").cast("int").alias("company_key"),
        clean_text("work_centre_code").alias("work_centre_code"),
        clean_text("description").alias("work_centre_description"),
        F.col("capacity_hours_per_week").cast("double").alias("capacity_hours_per_week"),
        F.col("labour_rate").cast("double").alias("labour_rate"),
    )


def _reporting(ts: str, settings: Settings):
    """Zone conversion for UTC-storing companies, then the epoch guard (in that order)."""
    return null_if_epoch(
        to_reporting_time(ts, "_stores_utc", settings.reporting_timezone), settings.epoch_cutoff
    )


def stg_inventory(
    txn: DataFrame, entity: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inventory transactions in reporting time; codes cleaned; absurd quantities flagged."""
    return attach_source_flags(txn, entity).select(
        F.col("company_code").cast("int").alias("company_key"),
        clean_text("item_code").alias("item_code"),
        clean_text("warehouse_code").alias("warehouse_code"),
        clean_text("cost_component_code").alias("cost_component_code"),
        _reporting("txn_timestamp", settings).alias("txn_timestamp"),
        F.col("line_seq").cast("long").alias("line_seq"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_cost").cast("double").alias("unit_cost"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("is_wip").cast("int").alias("is_wip"),
        F.col("is_deleted").cast("int").alias("is_deleted"),
        flag_reliable("quantity", settings.quantity_limit).alias("is_quantity_reliable"),
    )


def stg_time_modern(
    entries: DataFrame, entity: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Modern bookings in reporting time with seconds converted to hours; positive hours only."""
    hours, unit = normalize_units("work_hours", "hours_unit")
    staged = attach_source_flags(entries, entity).select(
        F.col("company_code").cast("int").alias("company_key"),
        clean_text("employee_code").alias("employee_code"),
        _reporting("booking_timestamp", settings).alias("booked_at"),
        F.col("service_module_key").cast("int").alias("service_module_key"),
        clean_text("order_no").alias("order_no"),
        F.col("operation_seq").cast("int").alias("operation_seq"),
        clean_text("work_centre_code").alias("work_centre_code"),
        hours.cast("double").alias("work_hours"),
        unit.alias("source_hours_unit"),
        F.col("work_hours").cast("double").alias("work_hours_as_sourced"),
        F.col("hourly_rate").cast("double").alias("hourly_rate"),
        F.col("is_deleted").cast("int").alias("is_deleted"),
        F.lit("MODERN_ERP").alias("source_system"),
    )
    return staged.where(F.col("work_hours") > 0)


def stg_time_legacy(entries: DataFrame) -> DataFrame:
    """Legacy bookings renamed onto the modern shape; dates at midnight, never converted."""
    return entries.where(F.col("hours_worked") > 0).select(
        F.col("co").cast("int").alias("company_key"),
        clean_text("emp_id").alias("employee_code"),
        F.col("work_date").cast("timestamp_ntz").alias("booked_at"),
        map_codes("job_type", LEGACY_JOB_MODULES).alias("service_module_key"),
        clean_text("job_ref").alias("order_no"),
        F.lit(None).cast("int").alias("operation_seq"),
        F.lit(None).cast("string").alias("work_centre_code"),
        F.col("hours_worked").cast("double").alias("work_hours"),
        F.lit(LEGACY_HOURS_UNIT).alias("source_hours_unit"),
        F.col("hours_worked").cast("double").alias("work_hours_as_sourced"),
        F.col("rate").cast("double").alias("hourly_rate"),
        F.lit(0).alias("is_deleted"),
        F.lit("LEGACY").alias("source_system"),
    )


def stg_work_orders(
    orders: DataFrame, entity: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Work orders in reporting time with closure and calendar-day lead time; no row dropped."""
    staged = attach_source_flags(orders, entity).select(
        F.col("company_code").cast("int").alias("company_key"),
        clean_text("order_no").alias("order_no"),
        _reporting("order_timestamp", settings).alias("ordered_at"),
        _reporting("completion_timestamp", settings).alias("completed_at"),
        F.col("order_status").cast("int").alias("order_status"),
        F.col("service_module_key").cast("int").alias("service_module_key"),
        clean_text("customer_code").alias("customer_code"),
        F.col("estimated_value").cast("double").alias("estimated_value"),
        F.col("is_deleted").cast("int").alias("is_deleted"),
    )
    closed = F.col("ordered_at").isNotNull() & F.col("completed_at").isNotNull()
    lead = F.when(closed, lead_time_days("ordered_at", "completed_at"))
    return (
        staged.withColumn("is_closed", F.when(closed, 1).otherwise(0).cast("int"))
        .withColumn("lead_time_days", lead)
        .withColumn(
            "is_lead_time_plausible",
            F.when(F.col("lead_time_days") >= 0, 1).otherwise(0).cast("int"),
        )
    )


def stg_operations(ops: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Released or done operations with positive planned hours; times are not zone-converted."""
    return ops.where(
        F.col("operation_status").isin(7, 8) & (F.col("planned_hours") > 0)
    ).select(
        F.col("company_code").cast("int").alias("company_key"),
        clean_text("production_order").alias("production_order"),
        F.col("operation_seq").cast("int").alias("operation_seq"),
        clean_text("work_centre_code").alias("work_centre_code"),
        F.col("operation_status").cast("int").alias("operation_status"),
        F.col("planned_hours").cast("double").alias("planned_hours"),
        F.col("planned_rate").cast("double").alias("planned_rate"),
        F.col("planned_amount").cast("double").alias("planned_amount"),
        null_if_epoch("order_timestamp", settings.epoch_cutoff).alias("ordered_at"),
    )


def stg_material_issues(
    changes: DataFrame, entity: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Changes of material issue lines in reporting time, with codes cleaned; no row dropped."""
    return attach_source_flags(changes, entity).select(
        "line_id",
        "change_no",
        F.col("company_code").cast("int").alias("company_key"),
        clean_text("order_no").alias("order_no"),
        clean_text("item_code").alias("item_code"),
        clean_text("warehouse_code").alias("warehouse_code"),
        _reporting("issue_timestamp", settings).alias("issued_at"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("is_deleted").cast("int").alias("is_deleted"),
    )
