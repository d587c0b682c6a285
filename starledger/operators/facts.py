"""Facts: declared grain, dimension keys, measures and 0/1 flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions import date_key, extended_amount, round_to, safe_divide, surrogate_key
from starledger.operators.joins import aggregate_then_join, lookup_dimension
from starledger.settings import DEFAULT_SETTINGS, Settings

LABOUR_COLUMNS = [
    "company_key", "employee_code", "booked_at", "service_module_key", "order_no",
    "operation_seq", "work_centre_code", "work_hours", "source_hours_unit",
    "work_hours_as_sourced", "hourly_rate", "is_deleted", "source_system",
]


def conform_union(modern: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both booking sources in one schema (UNION ALL), with a time-of-day flag and labour cost."""
    both = modern.select(*LABOUR_COLUMNS, F.lit(1).alias("has_time_of_day")).unionByName(
        legacy.select(*LABOUR_COLUMNS, F.lit(0).alias("has_time_of_day"))
    )
    return both.withColumn("labour_cost", extended_amount("work_hours", "hourly_rate", 2))


def fct_inventory_cost(
    stg_inventory: DataFrame,
    dim_item: DataFrame,
    dim_warehouse: DataFrame,
    dim_cost_component: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Inventory cost at full-timestamp grain; exactly one row per staged row.

    The warehouse and cost-component masters are of fixed size and broadcast; the item
    dimension grows with the data, so Spark chooses between broadcast and a skew-aware
    sort-merge join from its measured size.
    """
    unk = settings.unknown_key
    f = lookup_dimension(
        stg_inventory, dim_item, [("item_code", "item_code")], "item_key",
        unresolved_flag="is_item_unresolved", unknown_key=unk,
    )
    f = lookup_dimension(
        f, dim_warehouse,
        [("company_key", "company_key"), ("warehouse_code", "warehouse_code")],
        "warehouse_key", unresolved_flag="is_warehouse_unresolved", broadcast=True,
        unknown_key=unk,
    )
    f = lookup_dimension(
        f, dim_cost_component, [("cost_component_code", "cost_component_code")],
        "cost_component_key", broadcast=True, unknown_key=unk,
    )
    return f.select(
        "company_key",
        "item_key",
        "warehouse_key",
        "cost_component_key",
        "txn_timestamp",
        "line_seq",
        date_key("txn_timestamp", settings.epoch_cutoff).alias("txn_date_key"),
        F.col("item_code").alias("source_item_code"),
        F.col("warehouse_code").alias("source_warehouse_code"),
        F.col("cost_component_code").alias("source_cost_component_code"),
        "quantity",
        "unit_cost",
        F.col("total_amount").alias("transaction_amount"),
        extended_amount("quantity", "unit_cost", 2).alias("amount_if_recomputed"),
        "is_quantity_reliable",
        "is_wip",
        "is_deleted",
        "is_item_unresolved",
        "is_warehouse_unresolved",
    )


def fct_labour_hours(
    labour_union: DataFrame, dim_service_module: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per booking from both sources, with module, productivity and unit flags."""
    f = lookup_dimension(
        labour_union.withColumnRenamed("service_module_key", "_own_module"),
        dim_service_module,
        [("_own_module", "service_module_key")],
        "service_module_key",
        broadcast=True,
        unknown_key=settings.unknown_key,
    )
    return f.select(
        surrogate_key(
            "company_key", "employee_code", "booked_at", "order_no", "service_module_key"
        ).alias("labour_hours_key"),
        "company_key",
        F.col("service_module_key").cast("int").alias("service_module_key"),
        date_key("booked_at", settings.epoch_cutoff).alias("booked_date_key"),
        "employee_code",
        "order_no",
        "operation_seq",
        "work_centre_code",
        "booked_at",
        "work_hours",
        "hourly_rate",
        "labour_cost",
        F.when(F.col("_own_module") == 4, 0).otherwise(1).cast("int").alias("is_productive"),
        "source_system",
        "source_hours_unit",
        "work_hours_as_sourced",
        F.when(F.col("source_hours_unit") == "SEC", 1).otherwise(0).cast("int")
        .alias("was_unit_converted"),
        F.col("has_time_of_day").cast("int").alias("has_time_of_day"),
        F.col("is_deleted").cast("int").alias("is_deleted"),
    )


def fct_lead_time(
    stg_work_orders: DataFrame, dim_service_module: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per work-order header with raw and clean lead times."""
    f = lookup_dimension(
        stg_work_orders.withColumnRenamed("service_module_key", "_own_module"),
        dim_service_module,
        [("_own_module", "service_module_key")],
        "service_module_key",
        broadcast=True,
        unknown_key=settings.unknown_key,
    )
    return f.select(
        surrogate_key("company_key", "order_no").alias("work_order_key"),
        "company_key",
        F.col("service_module_key").cast("int").alias("service_module_key"),
        date_key("ordered_at", settings.epoch_cutoff).alias("ordered_date_key"),
        date_key("completed_at", settings.epoch_cutoff).alias("completed_date_key"),
        "order_no",
        "customer_code",
        "order_status",
        "ordered_at",
        "completed_at",
        "estimated_value",
        "lead_time_days",
        F.when(F.col("is_lead_time_plausible") == 1, F.col("lead_time_days"))
        .alias("lead_time_days_clean"),
        "is_closed",
        "is_lead_time_plausible",
        "is_deleted",
        F.when(F.col("completed_at").isNull(), 1).otherwise(0).cast("int").alias("is_open"),
    )


def fct_labour_variance(
    stg_operations: DataFrame, fct_labour_hours: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Planned against actual labour per production operation.

    Actuals are live manufacturing bookings with an operation, summed to the plan's grain
    before the join; bookings without a plan are ignored and unbooked operations get NULL
    percentages instead of -100%.
    """
    actuals = fct_labour_hours.where(
        (F.col("is_deleted") == 0)
        & (F.col("service_module_key") == 3)
        & F.col("operation_seq").isNotNull()
    )
    joined = aggregate_then_join(
        stg_operations,
        actuals,
        ["company_key", "production_order", "operation_seq"],
        ["company_key", "order_no", "operation_seq"],
        [
            F.sum("work_hours").alias("_actual_hours"),
            F.sum("labour_cost").alias("_actual_amount"),
            F.count(F.lit(1)).alias("_booking_count"),
        ],
    )
    booked = F.col("_booking_count").isNotNull()
    actual_hours = F.coalesce(F.col("_actual_hours"), F.lit(0.0))
    actual_amount = F.coalesce(F.col("_actual_amount"), F.lit(0.0))
    hours_diff = actual_hours - F.col("planned_hours")
    amount_diff = actual_amount - F.col("planned_amount")
    return joined.select(
        surrogate_key("company_key", "production_order", "operation_seq")
        .alias("labour_variance_key"),
        "company_key",
        date_key("ordered_at", settings.epoch_cutoff).alias("ordered_date_key"),
        "production_order",
        "operation_seq",
        "work_centre_code",
        "operation_status",
        "planned_hours",
        "planned_amount",
        actual_hours.alias("actual_hours"),
        actual_amount.alias("actual_amount"),
        F.coalesce(F.col("_booking_count"), F.lit(0)).cast("long").alias("booking_count"),
        F.when(booked, 1).otherwise(0).cast("int").alias("has_actual_booking"),
        round_to(hours_diff, 4).alias("hours_variance"),
        round_to(amount_diff, 2).alias("amount_variance"),
        F.when(booked, round_to(safe_divide(hours_diff, "planned_hours") * 100.0, 4))
        .alias("hours_variance_pct"),
        F.when(booked, round_to(safe_divide(amount_diff, "planned_amount") * 100.0, 4))
        .alias("amount_variance_pct"),
        F.when(booked & (F.col("planned_hours") > 0), 1).otherwise(0).cast("int")
        .alias("is_variance_reliable"),
    )
