"""Dimensions: keyed lookups with an unknown member at the unknown key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions import date_key, fiscal_period, fiscal_year, is_working_day, surrogate_key
from starledger.settings import DEFAULT_SETTINGS, Settings

# The service modules that time bookings are made against: key, code, meaning.
SERVICE_MODULES = [
    (1, "FIELD_SERVICE", "Work done where the customer's equipment stands"),
    (2, "DEPOT_REPAIR", "Equipment sent in and mended in a depot"),
    (3, "MANUFACTURING", "Hours that make goods for a production order"),
    (4, "GENERAL_LEAVE", "Holiday, sickness and other hours without output"),
]
UNKNOWN_MODULE = ("UNKNOWN", "Bookings whose module code has no meaning here")


def with_unknown_member(dim: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Append one literal row (the unknown member) typed like the dimension."""
    spark = dim.sparkSession
    member = spark.range(1).select(
        *[F.lit(defaults[f.name]).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.unionByName(member)


def dim_company(stg_companies: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return with_unknown_member(
        stg_companies,
        {
            "company_key": settings.unknown_key,
            "company_name": "Unknown",
            "company_short_code": "UNK",
            "source_system": "UNKNOWN",
            "stores_utc": 0,
            "local_timezone": "UTC",
            "is_manufacturing": 0,
        },
    )


def dim_item(stg_items: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    dim = stg_items.select(surrogate_key("item_code").alias("item_key"), "*")
    return with_unknown_member(
        dim,
        {
            "item_key": settings.unknown_key,
            "item_code": "UNKNOWN",
            "item_description": "Unknown item",
            "item_family": "UNKNOWN",
            "unit_of_measure": "EA",
            "standard_cost": 0.0,
        },
    )


def dim_warehouse(stg_warehouses: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    dim = stg_warehouses.select(
        surrogate_key("company_key", "warehouse_code").alias("warehouse_key"), "*"
    )
    return with_unknown_member(
        dim,
        {
            "warehouse_key": settings.unknown_key,
            "company_key": settings.unknown_key,
            "warehouse_code": "UNKNOWN",
            "warehouse_description": "Unknown warehouse",
            "is_wip": 0,
        },
    )


def dim_cost_component(stg_components: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    dim = stg_components.select(
        surrogate_key("cost_component_code").alias("cost_component_key"), "*"
    )
    return with_unknown_member(
        dim,
        {
            "cost_component_key": settings.unknown_key,
            "cost_component_code": "UNKNOWN",
            "cost_component_name": "Unknown component",
        },
    )


def dim_service_module(spark: SparkSession, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    rows = SERVICE_MODULES + [(settings.unknown_key, *UNKNOWN_MODULE)]
    schema = T.StructType(
        [
            T.StructField("service_module_key", T.IntegerType(), False),
            T.StructField("service_module_code", T.StringType(), False),
            T.StructField("description", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def dim_date(spark: SparkSession, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per day of the calendar range, with calendar and fiscal attributes."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(settings.calendar_start), F.lit(settings.calendar_end))
        ).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.select(
        date_key(d, settings.epoch_cutoff).alias("date_key"),
        d,
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        F.dayofmonth(d).alias("day_of_month"),
        fiscal_year(d, settings.fiscal_start_month).alias("fiscal_year"),
        fiscal_period(d, settings.fiscal_start_month).alias("fiscal_period"),
        is_working_day(d).alias("is_working_day"),
    )
