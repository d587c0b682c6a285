"""Reports over feeds that are delivered again and again: item history, material issues and order costs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions import surrogate_key
from starledger.operators.dimensions import with_unknown_member
from starledger.operators.history import versions
from starledger.operators.staging import stg_items
from starledger.plans.warehouse import Warehouse
from starledger.sources.extracts import read_extract, work_folder, write_table
from starledger.streaming.material_issues import current_material_issues

ITEM_VALUES = ["item_description", "item_family", "unit_of_measure", "standard_cost"]


def item_dimension_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every version of an item with the dates it held, written to ``<target>/history``.

    ``<target>/received`` keeps what each extract held. A run replaces the extracts found in
    ``folder`` there and rebuilds the history from all of them, so extracts may come late,
    out of order or again.
    """
    target = target or work_folder(spark, "item-history")
    extracts = stg_items(read_extract(spark, folder, "item_master_extracts"), "extract_date").distinct()
    received = f"{target}/received"
    (
        extracts.repartition("extract_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_date").parquet(received)
    )
    known = versions(spark.read.schema(extracts.schema).parquet(received), "item_code", "extract_date", ITEM_VALUES)
    history = known.select(surrogate_key("item_code").alias("item_key"), "item_code", *ITEM_VALUES, "valid_from", "valid_to")
    history = with_unknown_member(
        history.withColumn("is_current", F.when(F.col("valid_to").isNull(), 1).otherwise(0)),
        {
            "item_key": -1, "item_code": "UNKNOWN", "item_description": "Unknown item", "item_family": "UNKNOWN",
            "unit_of_measure": "EA", "standard_cost": 0.0, "valid_from": dt.date(2022, 1, 1), "valid_to": None, "is_current": 1,
        },
    )
    write_table(history, f"{target}/history")
    return spark.read.parquet(f"{target}/history")


def spend_at_standard_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Stock spend per company and fiscal period against the standard cost in force on each day.

    Transactions are summed per company, item and day before they meet the item's versions,
    so an item with very many transactions is a few rows in that join.
    """
    wh = Warehouse(spark, folder)
    can_be_valued = (F.col("is_quantity_reliable") == 1) & F.col("quantity").isNotNull()
    daily = wh.fct_inventory_cost.where("is_deleted = 0 AND txn_date_key IS NOT NULL").groupBy(
        "company_key", "txn_date_key", F.to_date("txn_timestamp").alias("txn_date"), F.col("source_item_code").alias("item_code")
    ).agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(can_be_valued).alias("valuable"),
        F.sum(F.when(can_be_valued, F.col("quantity"))).alias("quantity"),
        F.sum(F.when(can_be_valued, F.col("transaction_amount"))).alias("amount"),
    )
    history = item_dimension_history(spark, folder).where("item_key <> -1")
    costs = history.select(F.col("item_code").alias("_item"), "standard_cost", "valid_from", "valid_to")
    in_force = (F.col("txn_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("txn_date") < F.col("valid_to")))
    valued = daily.join(costs, (F.col("item_code") == F.col("_item")) & in_force, "left")
    cal = F.broadcast(wh.dim_date.select("date_key", "fiscal_year", "fiscal_period"))
    found = F.col("_item").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(found, value)), F.lit(0.0))
    sums = valued.join(cal, F.col("txn_date_key") == F.col("date_key")).groupBy("company_key", "fiscal_year", "fiscal_period").agg(
        F.sum("txns").alias("txn_count"), F.sum(F.col("txns") - F.when(found, F.col("valuable")).otherwise(0)).alias("unvalued_count"),
        total(F.col("amount")).alias("actual_amount"), total(F.col("quantity") * F.col("standard_cost")).alias("standard_amount"),
    )
    variance = F.col("actual_amount") - F.col("standard_amount")
    return sums.withColumn("price_variance", variance).withColumn(
        "price_variance_pct", F.when(F.col("standard_amount") != 0, 100 * F.col("price_variance") / F.col("standard_amount"))
    )


def work_order_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Material and labour cost of each live work order against its estimate.

    Headers, issues and bookings are each reduced to one row per order before they are joined.
    """
    wh, order = Warehouse(spark, folder), ["company_key", "order_no"]
    orders = wh.fct_lead_time.where("is_deleted = 0 AND order_no IS NOT NULL").groupBy(*order).agg(
        F.min("ordered_at").alias("ordered_at"), F.max("estimated_value").alias("estimated_value")
    )
    material = current_material_issues(spark, folder).groupBy(*order).agg(
        F.sum("total_amount").alias("material_cost"), F.min("issued_at").alias("first_issued_at")
    )
    labour = wh.fct_labour_hours.where("is_deleted = 0 AND is_productive = 1").groupBy(*order).agg(F.sum("labour_cost").alias("labour_cost"))
    joined = orders.join(material, order, "left").join(labour, order, "left").fillna(0.0, ["material_cost", "labour_cost"])
    total = F.col("material_cost") + F.col("labour_cost")
    return joined.select(
        *order, "ordered_at", "estimated_value", "material_cost", "labour_cost", total.alias("total_cost"),
        (total - F.col("estimated_value")).alias("over_estimate"), "first_issued_at",
        F.datediff("first_issued_at", "ordered_at").cast("long").alias("days_to_first_issue"),
    )
