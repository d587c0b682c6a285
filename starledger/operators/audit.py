"""Audit reports: grain proofs, censuses and the naive-versus-correct comparisons.

Each report is a partial-then-final aggregate; joins to dimensions are to the bounded
company master only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import round_to, safe_divide
from starledger.operators.joins import attach_scalars, star_join
from starledger.operators.quality import repeated_keys, union_all

GRAIN_UNIQUE = "Timestamp belongs in the grain. Source is unique with it."
GRAIN_RESIDUAL = (
    "Timestamp belongs in the grain. Residual rows are genuine source duplicates -- "
    "investigate upstream, do not deduplicate silently."
)
GRAIN_NEITHER = "Neither candidate key is unique. The grain needs another column."


def grain_keys(raw_txn: DataFrame) -> tuple[list[Column], Column, Column]:
    """Candidate grain columns of the raw inventory extract: codes trimmed, date or full time."""
    base = [
        F.col("company_code"),
        F.trim(F.col("item_code")),
        F.trim(F.col("warehouse_code")),
        F.trim(F.col("cost_component_code")),
        F.col("line_seq"),
    ]
    return base, F.to_date("txn_timestamp"), F.col("txn_timestamp")


def _grain_figures(source_rows: Column, date_only: Column, with_ts: Column) -> list[Column]:
    lost = source_rows - date_only
    return [
        source_rows.cast("long").alias("source_rows"),
        date_only.cast("long").alias("grain_date_only"),
        with_ts.cast("long").alias("grain_with_timestamp"),
        lost.cast("long").alias("rows_lost_by_truncating"),
        round_to(safe_divide(lost * 100.0, source_rows), 2).alias("pct_lost_by_truncating"),
        (source_rows - with_ts).cast("long").alias("genuine_source_duplicates"),
    ]


def prove_grain(raw_txn: DataFrame) -> DataFrame:
    """Rows lost when the timestamp is truncated to a date, residual duplicates and a verdict.

    Distinct key tuples are counted exactly (tuples with a NULL part are not counted).
    """
    base, day, ts = grain_keys(raw_txn)
    counts = raw_txn.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(*base, day).alias("d"),
        F.count_distinct(*base, ts).alias("t"),
    )
    n, d, t = F.col("n"), F.col("d"), F.col("t")
    verdict = (
        F.when(t == n, F.lit(GRAIN_UNIQUE))
        .when(t > d, F.lit(GRAIN_RESIDUAL))
        .otherwise(F.lit(GRAIN_NEITHER))
    )
    return counts.select(*_grain_figures(n, d, t), verdict.alias("verdict"))


def approx_grain_counts(raw_txn: DataFrame, lg_k: int = 16) -> DataFrame:
    """Grain proof with HyperLogLog sketches: one pass, no shuffle of rows.

    ``lg_k`` = 16 gives a relative standard error of about 0.4%. The sketches are compact
    binaries, so per-load sketches could also be merged across loads. Tuples with a NULL
    part are skipped, as in the exact proof.
    """
    base, day, ts = grain_keys(raw_txn)
    complete = None
    for p in base + [ts]:
        complete = p.isNotNull() if complete is None else complete & p.isNotNull()
    day_key = F.when(complete, F.xxhash64(*base, day))
    ts_key = F.when(complete, F.xxhash64(*base, ts))
    counts = raw_txn.agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg(day_key, lg_k)).alias("d"),
        F.hll_sketch_estimate(F.hll_sketch_agg(ts_key, lg_k)).alias("t"),
    )
    return counts.select(*_grain_figures(F.col("n"), F.col("d"), F.col("t")))


def duplicate_keys(fact: DataFrame) -> DataFrame:
    """Grain keys of the inventory fact held by more than one row, with date-grain collisions."""
    keys = [
        "company_key", "source_item_code", "source_warehouse_code", "source_cost_component_code",
        "txn_timestamp", "line_seq",
    ]
    day_keys = keys[:4] + ["txn_date_key", "line_seq"]
    groups = repeated_keys(fact.select(*keys), keys)
    date_groups = repeated_keys(fact.select(*day_keys), day_keys).agg(
        F.count(F.lit(1)).alias("date_grain_groups")
    )
    return attach_scalars(groups, date_groups).select(*keys, "n", "date_grain_groups")


def row_census(tables: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Rows per table and a per-layer total (table_name 'ALL')."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, named in tables.items()
        for name, df in named.items()
    ]
    per_table = union_all(parts)
    totals = per_table.groupBy("layer").agg(F.sum("row_count").alias("row_count")).select(
        "layer", F.lit("ALL").alias("table_name"), F.col("row_count").cast("long")
    )
    return per_table.unionByName(totals)


def unit_conversion_impact(labour: DataFrame) -> DataFrame:
    """For bookings sourced in seconds: count, sourced and converted sums, their ratio."""
    sec = labour.where(F.col("source_hours_unit") == "SEC")
    agg = sec.agg(
        F.count(F.lit(1)).alias("seconds_rows"),
        F.sum("work_hours_as_sourced").alias("sourced_sum"),
        F.sum("work_hours").alias("converted_sum"),
    )
    return agg.select(
        "seconds_rows", "sourced_sum", "converted_sum",
        safe_divide("sourced_sum", "converted_sum").alias("overstatement"),
    )


def hours_overstatement(labour: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Per company, correct hours against the naive sum of as-sourced hours on live rows."""
    live = labour.where(F.col("is_deleted") == 0)
    per = star_join(live, dim_company, "company_key", ["company_name"]).groupBy("company_name").agg(
        F.sum("work_hours").alias("correct_hours"),
        F.sum("work_hours_as_sourced").alias("naive_hours"),
        F.sum("was_unit_converted").cast("long").alias("rows_in_seconds"),
    ).withColumn("ratio", safe_divide("naive_hours", "correct_hours"))
    worst = per.agg(F.max("ratio").alias("worst_ratio"))
    return attach_scalars(per, worst)


def recompute_inflation(fact: DataFrame) -> DataFrame:
    """Source-recorded total against quantity times unit cost, and unreliable rows."""
    agg = fact.agg(
        F.sum("transaction_amount").alias("source_total"),
        F.sum("amount_if_recomputed").alias("recomputed_total"),
        F.count_if(F.col("is_quantity_reliable") == 0).alias("unreliable_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return agg.select(
        "source_total", "recomputed_total",
        safe_divide("recomputed_total", "source_total").alias("inflation"),
        "unreliable_rows", "total_rows",
    )


def variance_distortion(variance: DataFrame) -> DataFrame:
    """How counting unbooked operations as -100% shifts the mean hours variance percentage."""
    unbooked = F.col("has_actual_booking") == 0
    agg = variance.agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_if(unbooked).alias("unbooked"),
        F.avg("hours_variance_pct").alias("correct_avg"),
        F.avg(F.when(unbooked, F.lit(-100.0)).otherwise(F.col("hours_variance_pct"))).alias("naive_avg"),
    )
    return agg.select(
        "operations", "unbooked",
        safe_divide(F.col("unbooked") * 100.0, "operations").alias("unbooked_pct"),
        "correct_avg", "naive_avg",
        F.abs(F.col("naive_avg") - F.col("correct_avg")).alias("distortion"),
    )


def lead_time_summary(lead: DataFrame) -> DataFrame:
    """Closed orders: count, implausible count, raw and clean mean lead time, minimum."""
    closed = lead.where(F.col("is_closed") == 1)
    return closed.agg(
        F.count(F.lit(1)).alias("closed_orders"),
        F.count_if(F.col("is_lead_time_plausible") == 0).alias("implausible"),
        F.avg("lead_time_days").alias("avg_raw"),
        F.avg("lead_time_days_clean").alias("avg_clean"),
        F.min("lead_time_days").alias("min_lead_time"),
    )


def bookings_by_source(labour: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Bookings per company, source system and UTC flag."""
    # the fact has its own source_system; the company's is the one reported
    joined = star_join(
        labour.drop("source_system"), dim_company, "company_key",
        ["company_name", "source_system", "stores_utc"],
    )
    return (
        joined.groupBy("company_name", "source_system", "stores_utc")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def data_dictionary(
    models: Mapping[str, DataFrame], descriptions: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """One row per column of each model: type, description, position and the table's rows.

    Schemas come from the plans (no data read); row counts are one aggregate per table.
    """
    spark = next(iter(models.values())).sparkSession
    rows = []
    for table, df in models.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            desc = descriptions.get(table, {}).get(field.name) or field.name.replace("_", " ")
            rows.append((table, field.name, pos, field.dataType.simpleString(), desc))
    schema = "table_name string, column_name string, position int, data_type string, description string"
    columns = spark.createDataFrame(rows, schema)
    counts = union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
         for t, df in models.items()]
    )
    return columns.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_name", "position", "data_type", "description", "row_count"
    )


def class_profile(rows: DataFrame, class_col: str, value_col: str, medians: DataFrame) -> DataFrame:
    """Rows per class with the mean, median and maximum of one feature.

    ``medians`` holds the exact per-class median (computed without collecting a class).
    """
    agg = rows.groupBy(class_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(value_col).alias("mean_ratio"),
        F.max(value_col).alias("max_ratio"),
    )
    return agg.join(medians, class_col, "left").select(
        class_col, "rows", "mean_ratio", "median_ratio", "max_ratio"
    )

