"""Business reports over the star schema.

Reports aggregate the fact first and join dimensions afterwards wherever the dimension
grows with the data (items), so the join sees one row per group instead of one per
transaction. Bounded dimensions (calendar, companies, components) are broadcast.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.functions import clean_text, round_to, safe_divide
from starledger.operators.stats import group_quantile
from starledger.plans.models import WAREHOUSE_SQL
from starledger.plans.warehouse import Warehouse


def labour_by_module_period(spark: SparkSession, folder: str) -> DataFrame:
    """Hours and cost per company, service module and fiscal period on live bookings."""
    wh = Warehouse(spark, folder)
    live = wh.fct_labour_hours.where((F.col("is_deleted") == 0) & F.col("booked_date_key").isNotNull())
    cal = F.broadcast(wh.dim_date.select("date_key", "fiscal_year", "fiscal_period"))
    joined = live.join(cal, live["booked_date_key"] == cal["date_key"])
    return joined.groupBy("company_key", "service_module_key", "fiscal_year", "fiscal_period").agg(
        round_to(F.sum("work_hours"), 4).alias("hours"),
        round_to(F.sum("labour_cost"), 2).alias("labour_cost"),
        round_to(F.sum(F.when(F.col("is_productive") == 1, F.col("work_hours")).otherwise(0.0)), 4).alias("productive_hours"),
        F.count(F.lit(1)).alias("bookings"),
    )


def order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open work orders per company and module: count, estimated value, oldest order."""
    lead = Warehouse(spark, folder).fct_lead_time
    open_ = lead.where((F.col("is_open") == 1) & (F.col("is_deleted") == 0))
    return open_.groupBy("company_key", "service_module_key").agg(
        F.count(F.lit(1)).alias("open_orders"),
        round_to(F.sum("estimated_value"), 2).alias("open_value"),
        F.min("ordered_at").alias("oldest_ordered_at"),
    )


def lead_time_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Closed orders per company and order month with the mean clean lead time."""
    lead = Warehouse(spark, folder).fct_lead_time
    closed = lead.where((F.col("is_closed") == 1) & (F.col("is_deleted") == 0))
    ts = F.col("ordered_at")
    return closed.groupBy(
        "company_key", (F.year(ts) * 100 + F.month(ts)).cast("int").alias("year_month")
    ).agg(
        F.count(F.lit(1)).alias("closed_orders"),
        F.count_if(F.col("is_lead_time_plausible") == 0).alias("implausible"),
        F.avg("lead_time_days_clean").alias("avg_lead_time_clean"),
        F.max("lead_time_days_clean").alias("max_lead_time_clean"),
    )


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile lead time of closed orders per company, module and period of completion.

    ``percentile`` keeps one count per different value, and lead times are whole days.
    """
    wh = Warehouse(spark, folder)
    closed = wh.fct_lead_time.where("is_closed = 1 AND is_deleted = 0 AND lead_time_days_clean IS NOT NULL")
    cal = F.broadcast(wh.dim_date.select("date_key", "fiscal_year", "fiscal_period"))
    joined = closed.join(cal, closed["completed_date_key"] == cal["date_key"])
    grouped = joined.groupBy("company_key", "service_module_key", "fiscal_year", "fiscal_period").agg(
        F.count(F.lit(1)).alias("closed_orders"),
        F.percentile("lead_time_days_clean", F.array(F.lit(0.5), F.lit(0.9))).alias("_days"),
    )
    return grouped.select("*", F.col("_days")[0].alias("p50_days"), F.col("_days")[1].alias("p90_days")).drop("_days")


def variance_by_work_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Planned against actual hours per work centre, unbooked operations counted apart."""
    var = Warehouse(spark, folder).fct_labour_variance
    booked = F.col("has_actual_booking") == 1
    agg = var.groupBy("company_key", "work_centre_code").agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_if(~booked).alias("unbooked"),
        F.sum(F.when(booked, F.col("planned_hours")).otherwise(0.0)).alias("_planned"),
        F.sum(F.when(booked, F.col("actual_hours")).otherwise(0.0)).alias("_actual"),
    )
    return agg.select(
        "company_key", "work_centre_code", "operations", "unbooked",
        round_to("_planned", 4).alias("planned_hours"),
        round_to("_actual", 4).alias("actual_hours"),
        round_to(safe_divide((F.col("_actual") - F.col("_planned")) * 100.0, "_planned"), 4)
        .alias("hours_variance_pct"),
    )


def spend_by_family_component(spark: SparkSession, folder: str) -> DataFrame:
    """Stock spend per company, fiscal year, item family and cost component.

    The fact is summed to (company, fiscal year, item key, component key) before the
    item dimension is joined, so the join never sees transaction-level rows.
    """
    wh = Warehouse(spark, folder)
    live = wh.fct_inventory_cost.where((F.col("is_deleted") == 0) & F.col("txn_date_key").isNotNull())
    cal = F.broadcast(wh.dim_date.select("date_key", "fiscal_year"))
    partial = (
        live.join(cal, live["txn_date_key"] == cal["date_key"])
        .groupBy("company_key", "fiscal_year", "item_key", "cost_component_key")
        .agg(F.sum("transaction_amount").alias("_spend"), F.count(F.lit(1)).alias("_n"))
    )
    items = wh.dim_item.select("item_key", "item_family")
    comps = F.broadcast(wh.dim_cost_component.select("cost_component_key", "cost_component_code"))
    return (
        partial.join(items, "item_key")
        .join(comps, "cost_component_key")
        .groupBy("company_key", "fiscal_year", "item_family", "cost_component_code")
        .agg(round_to(F.sum("_spend"), 2).alias("spend"), F.sum("_n").cast("long").alias("txn_count"))
    )


def stock_spend_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly stock spend by company, item family and cost component, with every subtotal.

    Spend and items are counted in one pass for all eight levels. A totalled column is NULL and
    its flag 1; where the flag is 0, NULL is a value like others. The year before is compared
    cell by cell. The fact is summed per item first, so what is multiplied by the levels no
    longer holds transactions.
    """
    wh = Warehouse(spark, folder)
    live = wh.fct_inventory_cost.where("is_deleted = 0")
    calendar = F.broadcast(wh.dim_date.select("date_key", "fiscal_year"))
    per_item = live.join(calendar, live["txn_date_key"] == calendar["date_key"]).groupBy(
        "fiscal_year", "company_key", "item_key", "source_item_code", "cost_component_key"
    ).agg(F.sum("transaction_amount").alias("_spend"))
    families = wh.dim_item.groupBy("item_key").agg(F.min("item_family").alias("item_family"))
    components = wh.dim_cost_component.groupBy("cost_component_key").agg(F.min("cost_component_code").alias("cost_component_code"))
    named = per_item.join(families, "item_key", "left").join(F.broadcast(components), "cost_component_key", "left")

    cell = ["company_key", "item_family", "cost_component_code"]
    flags = ["all_companies", "all_families", "all_components"]
    levels = [["fiscal_year", *kept] for n in range(4) for kept in combinations(cell, n)]
    totals = named.groupingSets(levels, "fiscal_year", *cell).agg(
        *[F.grouping(c).cast("int").alias(flag) for c, flag in zip(cell, flags)],
        F.sum("_spend").alias("spend"), F.count_distinct("source_item_code").alias("item_count"),
    )
    year_before = Window.partitionBy(*cell, *flags).orderBy("fiscal_year").rangeBetween(-1, -1)
    compared = totals.withColumn("spend_last_year", F.max("spend").over(year_before))
    last = F.col("spend_last_year")
    return compared.select(
        "fiscal_year", *cell, *flags, "spend", "item_count", "spend_last_year",
        F.when(last != 0, 100 * (F.col("spend") - last) / last).alias("change_pct"),
    )


def employee_day_overbooking(spark: SparkSession, folder: str, limit: float = 24.0) -> DataFrame:
    """Employees whose live bookings on one reporting date add up to more than ``limit`` hours."""
    labour = Warehouse(spark, folder).fct_labour_hours
    live = labour.where((F.col("is_deleted") == 0) & F.col("booked_date_key").isNotNull())
    per_day = live.groupBy("company_key", "employee_code", "booked_date_key").agg(
        F.sum("work_hours").alias("_hours"), F.count(F.lit(1)).alias("bookings")
    )
    return per_day.where(F.col("_hours") > limit).select(
        "company_key", "employee_code", "booked_date_key",
        round_to("_hours", 4).alias("total_hours"), "bookings",
    )


def labour_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Booked manufacturing hours per work centre and ISO week against the centre's capacity.

    Live module-3 bookings with a time and a work centre, summed per company, centre and
    week (Monday start); the work-centre master (fixed size, broadcast) supplies the
    weekly capacity. utilisation_pct is NULL for centres missing from the master.
    """
    wh = Warehouse(spark, folder)
    live = wh.fct_labour_hours.where(
        (F.col("is_deleted") == 0) & (F.col("service_module_key") == 3)
        & F.col("booked_at").isNotNull() & F.col("work_centre_code").isNotNull()
    )
    weekly = live.groupBy(
        "company_key", "work_centre_code", F.to_date(F.date_trunc("week", "booked_at")).alias("week_start")
    ).agg(F.sum("work_hours").alias("_hours"), F.count(F.lit(1)).alias("bookings"))
    capacity = wh.stg_work_centres.groupBy("company_key", "work_centre_code").agg(
        F.max("capacity_hours_per_week").alias("capacity_hours")
    )
    joined = weekly.join(F.broadcast(capacity), ["company_key", "work_centre_code"], "left")
    return joined.select(
        "company_key", "work_centre_code", "week_start",
        round_to("_hours", 4).alias("booked_hours"), "capacity_hours",
        round_to(safe_divide(F.col("_hours") * 100.0, "capacity_hours"), 2).alias("utilisation_pct"),
        "bookings",
    )


def item_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and reporting month: exact median unit cost of live rows against the standard cost.

    Medians come from ``group_quantile``, so an item holding a large share of a month's
    rows is never gathered into one task; the item dimension is joined after the
    medians, one row per item and month.
    """
    wh = Warehouse(spark, folder)
    live = wh.fct_inventory_cost.where((F.col("is_deleted") == 0) & F.col("txn_date_key").isNotNull()).select(
        F.col("source_item_code").alias("item_code"),
        (F.year("txn_timestamp") * 100 + F.month("txn_timestamp")).cast("int").alias("year_month"),
        "unit_cost",
    )
    med = group_quantile(live, ["item_code", "year_month"], "unit_cost", 0.5, out="median_unit_cost")
    items = wh.dim_item.select("item_code", "standard_cost")
    return med.join(items, "item_code", "left").select(
        "item_code", "year_month", "median_unit_cost", "standard_cost",
        round_to(safe_divide("median_unit_cost", "standard_cost"), 4).alias("ratio_to_standard"),
        F.col("median_unit_cost_n").alias("priced_rows"),
    )


def cross_company_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Live manufacturing bookings on a production order planned only under other companies.

    A booking counts when its order number is in the production plan but not under the
    booking's own company; it is reported against the lowest company code that plans the
    order. Both joins are on keys reduced to distinct pairs first.
    """
    wh = Warehouse(spark, folder)
    bookings = wh.fct_labour_hours.where(
        (F.col("is_deleted") == 0) & (F.col("service_module_key") == 3) & F.col("order_no").isNotNull()
    ).select("company_key", "order_no", "work_hours")
    plan = wh.raw("production_operations").select(
        F.col("company_code").cast("int").alias("company_key"), clean_text("production_order").alias("order_no")
    ).where(F.col("order_no").isNotNull()).distinct()
    owner = plan.groupBy("order_no").agg(F.min("company_key").alias("order_company_key"))
    foreign = bookings.join(plan, ["company_key", "order_no"], "left_anti").join(owner, "order_no")
    return foreign.groupBy("company_key", "order_company_key").agg(
        F.count(F.lit(1)).alias("bookings"), round_to(F.sum("work_hours"), 4).alias("hours")
    )


# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB)
# ---------------------------------------------------------------------------------------

LABOUR_BY_MODULE_PERIOD_SQL = WAREHOUSE_SQL + """
SELECT f.company_key, f.service_module_key, d.fiscal_year, d.fiscal_period,
       round(SUM(f.work_hours), 4) AS hours, round(SUM(f.labour_cost), 2) AS labour_cost,
       round(SUM(CASE WHEN f.is_productive = 1 THEN f.work_hours ELSE 0 END), 4) AS productive_hours,
       COUNT(*) AS bookings
FROM fct_labour_hours f JOIN dim_date d ON f.booked_date_key = d.date_key
WHERE f.is_deleted = 0 AND f.booked_date_key IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

ORDER_BACKLOG_SQL = WAREHOUSE_SQL + """
SELECT company_key, service_module_key, COUNT(*) AS open_orders,
       round(SUM(estimated_value), 2) AS open_value, MIN(ordered_at) AS oldest_ordered_at
FROM fct_lead_time WHERE is_open = 1 AND is_deleted = 0
GROUP BY 1, 2
"""

LEAD_TIME_BY_MONTH_SQL = WAREHOUSE_SQL + """
SELECT company_key, CAST(year(ordered_at) * 100 + month(ordered_at) AS INTEGER) AS year_month,
       COUNT(*) AS closed_orders,
       COUNT(*) FILTER (WHERE is_lead_time_plausible = 0) AS implausible,
       AVG(lead_time_days_clean) AS avg_lead_time_clean,
       MAX(lead_time_days_clean) AS max_lead_time_clean
FROM fct_lead_time WHERE is_closed = 1 AND is_deleted = 0
GROUP BY 1, 2
"""

LEAD_TIME_PERCENTILES_SQL = WAREHOUSE_SQL + """
SELECT f.company_key, f.service_module_key, d.fiscal_year, d.fiscal_period, COUNT(*) AS closed_orders,
       quantile_cont(f.lead_time_days_clean::DOUBLE, 0.5) AS p50_days,
       quantile_cont(f.lead_time_days_clean::DOUBLE, 0.9) AS p90_days
FROM fct_lead_time f JOIN dim_date d ON f.completed_date_key = d.date_key
WHERE f.is_closed = 1 AND f.is_deleted = 0 AND f.lead_time_days_clean IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

VARIANCE_BY_WORK_CENTRE_SQL = WAREHOUSE_SQL + """
SELECT company_key, work_centre_code, COUNT(*) AS operations,
       COUNT(*) FILTER (WHERE has_actual_booking = 0) AS unbooked,
       round(coalesce(SUM(planned_hours) FILTER (WHERE has_actual_booking = 1), 0), 4) AS planned_hours,
       round(coalesce(SUM(actual_hours) FILTER (WHERE has_actual_booking = 1), 0), 4) AS actual_hours,
       round(CASE WHEN SUM(planned_hours) FILTER (WHERE has_actual_booking = 1) <> 0
                  THEN 100.0 * (SUM(actual_hours) FILTER (WHERE has_actual_booking = 1)
                                - SUM(planned_hours) FILTER (WHERE has_actual_booking = 1))
                       / SUM(planned_hours) FILTER (WHERE has_actual_booking = 1) END, 4)
           AS hours_variance_pct
FROM fct_labour_variance
GROUP BY 1, 2
"""

SPEND_BY_FAMILY_COMPONENT_SQL = WAREHOUSE_SQL + """
SELECT f.company_key, d.fiscal_year, i.item_family, c.cost_component_code,
       round(SUM(f.transaction_amount), 2) AS spend, COUNT(*) AS txn_count
FROM fct_inventory_cost f
JOIN dim_date d ON f.txn_date_key = d.date_key
JOIN dim_item i ON f.item_key = i.item_key
JOIN dim_cost_component c ON f.cost_component_key = c.cost_component_key
WHERE f.is_deleted = 0 AND f.txn_date_key IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

STOCK_SPEND_STATEMENT_SQL = WAREHOUSE_SQL + """
, named AS (
    SELECT d.fiscal_year, f.company_key, i.item_family, c.cost_component_code, f.transaction_amount, f.source_item_code
    FROM fct_inventory_cost f
    JOIN dim_date d ON f.txn_date_key = d.date_key
    LEFT JOIN (SELECT item_key, MIN(item_family) AS item_family FROM dim_item GROUP BY 1) i ON f.item_key = i.item_key
    LEFT JOIN dim_cost_component c ON f.cost_component_key = c.cost_component_key
    WHERE f.is_deleted = 0
), totals AS (
    SELECT fiscal_year, company_key, item_family, cost_component_code,
           CAST(GROUPING(company_key) AS INTEGER) AS all_companies, CAST(GROUPING(item_family) AS INTEGER) AS all_families,
           CAST(GROUPING(cost_component_code) AS INTEGER) AS all_components,
           SUM(transaction_amount) AS spend, COUNT(DISTINCT source_item_code) AS item_count
    FROM named GROUP BY fiscal_year, CUBE (company_key, item_family, cost_component_code)
)
SELECT t.*, p.spend AS spend_last_year,
       CASE WHEN p.spend <> 0 THEN 100 * (t.spend - p.spend) / p.spend END AS change_pct
FROM totals t LEFT JOIN totals p
  ON p.fiscal_year = t.fiscal_year - 1 AND p.company_key IS NOT DISTINCT FROM t.company_key
 AND p.item_family IS NOT DISTINCT FROM t.item_family AND p.cost_component_code IS NOT DISTINCT FROM t.cost_component_code
 AND p.all_companies = t.all_companies AND p.all_families = t.all_families AND p.all_components = t.all_components
"""

EMPLOYEE_DAY_OVERBOOKING_SQL = WAREHOUSE_SQL + """
SELECT company_key, employee_code, booked_date_key, round(SUM(work_hours), 4) AS total_hours,
       COUNT(*) AS bookings
FROM fct_labour_hours WHERE is_deleted = 0 AND booked_date_key IS NOT NULL
GROUP BY 1, 2, 3 HAVING SUM(work_hours) > 24
"""

LABOUR_UTILISATION_SQL = WAREHOUSE_SQL + """
, weekly AS (
    SELECT company_key, work_centre_code, CAST(date_trunc('week', booked_at) AS DATE) AS week_start,
           SUM(work_hours) AS hours, COUNT(*) AS bookings
    FROM fct_labour_hours
    WHERE is_deleted = 0 AND service_module_key = 3 AND booked_at IS NOT NULL AND work_centre_code IS NOT NULL
    GROUP BY 1, 2, 3
), capacity AS (
    SELECT company_key, work_centre_code, MAX(capacity_hours_per_week) AS capacity_hours
    FROM stg_work_centres GROUP BY 1, 2
)
SELECT w.company_key, w.work_centre_code, w.week_start, round(w.hours, 4) AS booked_hours,
       c.capacity_hours,
       round(CASE WHEN c.capacity_hours <> 0 THEN w.hours * 100.0 / c.capacity_hours END, 2) AS utilisation_pct,
       w.bookings
FROM weekly w LEFT JOIN capacity c USING (company_key, work_centre_code)
"""

ITEM_PRICE_DRIFT_SQL = WAREHOUSE_SQL + """
, monthly AS (
    SELECT source_item_code AS item_code,
           CAST(year(txn_timestamp) * 100 + month(txn_timestamp) AS INTEGER) AS year_month,
           quantile_cont(unit_cost, 0.5) AS median_unit_cost, COUNT(unit_cost) AS priced_rows
    FROM fct_inventory_cost
    WHERE is_deleted = 0 AND txn_date_key IS NOT NULL AND unit_cost IS NOT NULL AND NOT isnan(unit_cost)
    GROUP BY 1, 2
)
SELECT m.item_code, m.year_month, m.median_unit_cost, i.standard_cost,
       round(CASE WHEN i.standard_cost <> 0 THEN m.median_unit_cost / i.standard_cost END, 4) AS ratio_to_standard,
       m.priced_rows
FROM monthly m LEFT JOIN dim_item i ON m.item_code = i.item_code
"""

CROSS_COMPANY_BOOKINGS_SQL = WAREHOUSE_SQL + """
, plan AS (
    SELECT DISTINCT CAST(company_code AS INTEGER) AS company_key,
           NULLIF(TRIM(CAST(production_order AS VARCHAR), ' '), '') AS order_no
    FROM production_operations
), owner AS (
    SELECT order_no, MIN(company_key) AS order_company_key FROM plan WHERE order_no IS NOT NULL GROUP BY 1
)
SELECT b.company_key, o.order_company_key, COUNT(*) AS bookings, round(SUM(b.work_hours), 4) AS hours
FROM fct_labour_hours b JOIN owner o ON b.order_no = o.order_no
WHERE b.is_deleted = 0 AND b.service_module_key = 3
  AND NOT EXISTS (SELECT 1 FROM plan p WHERE p.company_key = b.company_key AND p.order_no = b.order_no)
GROUP BY 1, 2
"""
