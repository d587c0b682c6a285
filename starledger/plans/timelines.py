"""Bookings and postings that only stand out next to others: double, overlapping, or at an odd price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.timelines import last_before, overlaps, repeats, wall_seconds
from starledger.plans.models import WAREHOUSE_SQL
from starledger.plans.warehouse import Warehouse
from starledger.streaming.material_issues import current_material_issues

LONGEST_HOURS = 24


def double_counted_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Postings delivered again within a day of each other, and the amount they count too much."""
    fact = Warehouse(spark, folder).fct_inventory_cost.where("is_deleted = 0 AND txn_timestamp IS NOT NULL")
    codes = ["item_code", "warehouse_code", "cost_component_code"]
    posting = ["company_key", *codes, "line_seq", "quantity", "unit_cost", "transaction_amount"]
    found = repeats(fact.drop(*codes).withColumnsRenamed({f"source_{c}": c for c in codes}), posting, "txn_timestamp")
    return found.withColumn("double_counted_amount", F.col("copies") * F.col("transaction_amount"))


def overlapping_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings of one employee that share time with others, and how many of their hours are double-booked.

    Bookings of more than a day are implausible in themselves and left to the check for those.
    """
    timed = Warehouse(spark, folder).fct_labour_hours.where(
        f"is_deleted = 0 AND has_time_of_day = 1 AND employee_code IS NOT NULL AND booked_at IS NOT NULL AND work_hours <= {LONGEST_HOURS}"
    )
    begin = wall_seconds(F.col("booked_at"))
    spans = timed.withColumn("_begin", begin).withColumn("_end", F.col("_begin") + F.round(F.col("work_hours") * 3600).cast("long"))
    found = overlaps(spans, ["company_key", "employee_code"], "_begin", "_end", LONGEST_HOURS * 3600)
    ended = F.col("booked_at") + F.make_dt_interval(secs=(F.col("_end") - F.col("_begin")).cast("decimal(18,6)"))
    return found.select(
        "company_key", "employee_code", "booked_at", ended.alias("ended_at"), "service_module_key", "order_no", "operation_seq", "work_hours",
        "labour_cost", F.col("n_overlapping").alias("overlapping_bookings"), (F.col("shared") / 3600.0).alias("double_booked_hours"),
    )


def material_issues_at_known_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every material issue valued at the item's last stock cost before it, next to what was booked."""
    issues = current_material_issues(spark, folder).select(
        "line_id", "company_key", "order_no", "item_code", "issued_at", "quantity", "total_amount"
    )
    costs = Warehouse(spark, folder).fct_inventory_cost.where("is_deleted = 0").select(
        "company_key", F.col("source_item_code").alias("item_code"), F.col("txn_timestamp").alias("issued_at"), "line_seq", "unit_cost"
    )
    valued = last_before(issues, costs, ["company_key", "item_code"], "issued_at", ["line_seq", "unit_cost"])
    known_amount = F.col("quantity") * F.col("last.unit_cost")
    return valued.select(
        *issues.columns, F.col("last.unit_cost").alias("known_unit_cost"), F.col("last.issued_at").alias("known_at"),
        known_amount.alias("known_amount"), (F.col("total_amount") - known_amount).alias("amount_difference"),
    )


DOUBLE_COUNTED_SPEND_SQL = WAREHOUSE_SQL + """
, postings AS (
    SELECT company_key, source_item_code AS item_code, source_warehouse_code AS warehouse_code,
           source_cost_component_code AS cost_component_code, line_seq, quantity, unit_cost, transaction_amount, txn_timestamp
    FROM fct_inventory_cost WHERE is_deleted = 0 AND txn_timestamp IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN txn_timestamp - lag(txn_timestamp) OVER w > INTERVAL 24 HOURS THEN 1 ELSE 0 END AS is_new FROM postings
    WINDOW w AS (PARTITION BY company_key, item_code, warehouse_code, cost_component_code, line_seq, quantity, unit_cost, transaction_amount
                 ORDER BY txn_timestamp)
), numbered AS (
    SELECT *, SUM(is_new) OVER (PARTITION BY company_key, item_code, warehouse_code, cost_component_code, line_seq, quantity, unit_cost,
                                transaction_amount ORDER BY txn_timestamp ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT company_key, item_code, warehouse_code, cost_component_code, line_seq, quantity, unit_cost, transaction_amount,
       MIN(txn_timestamp) AS first_at, MAX(txn_timestamp) AS last_at, COUNT(*) - 1 AS copies,
       (COUNT(*) - 1) * transaction_amount AS double_counted_amount
FROM numbered GROUP BY company_key, item_code, warehouse_code, cost_component_code, line_seq, quantity, unit_cost, transaction_amount, run
HAVING COUNT(*) > 1
"""
