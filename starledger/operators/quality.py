"""Data-quality checks.

Generic checks return counts of violations. Checks on the same table are fused into one
aggregate, so a suite reads each table once; key checks pre-aggregate the child side to
its distinct keys before comparing with the parent, so only distinct keys are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators.joins import attach_scalars

PASS, WARN, ERROR = "PASS", "WARN", "ERROR"


def severity(violations: Column | str, warn_above: int = 0, error_above: int | None = 0) -> Column:
    """PASS, WARN or ERROR from a violation count.

    WARN when the count is above ``warn_above``; ERROR when above ``error_above``.
    With ``error_above=None`` a check can only warn.
    """
    v = F.col(violations) if isinstance(violations, str) else violations
    expr = F.when(v.isNull() | (v <= warn_above), F.lit(PASS))
    if error_above is not None:
        expr = expr.when(v > error_above, F.lit(ERROR))
    return expr.otherwise(F.lit(WARN))


def _unpivot_counts(agg: DataFrame, table: str, names: Sequence[str]) -> DataFrame:
    return agg.unpivot([], list(names), "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long")
    )


def count_violations(
    df: DataFrame, table: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Count rows matching each violation predicate, all in one pass over ``df``.

    Returns (table_name, column_name, violations) with one row per rule.
    """
    agg = df.agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
    return _unpivot_counts(agg, table, list(rules))


def count_all(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows that break each named rule of a table, (check_name, violations), in one pass over it."""
    counts = [F.struct(F.lit(name).alias("check_name"), F.count_if(bad).alias("violations")) for name, bad in rules]
    return df.agg(F.array(*counts).alias("_counts")).select(F.inline("_counts"))


def outside(column: str, accepted: Sequence[object]) -> Column:
    """A non-NULL value that is not in the accepted list, compared as stored."""
    return F.col(column).isNotNull() & ~F.col(column).isin(list(accepted))


def check_not_null(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Rows where the column is NULL, one count per column."""
    return count_violations(df, table, {c: F.col(c).isNull() for c in columns})


def check_accepted_values(
    df: DataFrame, table: str, accepted: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Non-NULL values outside each column's list; values are compared as stored."""
    return count_violations(df, table, {c: outside(c, vals) for c, vals in accepted.items()})


def check_range(df: DataFrame, table: str, column: str, minimum: float, inclusive: bool = False) -> DataFrame:
    """Values below the bound (at or below it when the bound is exclusive); NULL passes."""
    c = F.col(column)
    bad = c < minimum if inclusive else c <= minimum
    return count_violations(df, table, {column: bad})


def repeated_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples held by more than one row, with their row count ``n``; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values held by more than one row."""
    dup = repeated_keys(df.where(F.col(column).isNotNull()).select(column), [column])
    return dup.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations"
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-row count of distinct key tuples held by more than one row."""
    return repeated_keys(df.select(*columns), columns).agg(
        F.count(F.lit(1)).cast("long").alias("violations")
    )


def check_relationship(
    child: DataFrame, table: str, column: str, parent: DataFrame, field: str, parent_name: str
) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent column.

    The child is first reduced to (key, rows) so that only distinct keys meet the parent.
    """
    keys = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    parents = parent.select(F.col(field).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = keys.join(parents, "_k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(parent_name).alias("parent"),
        "violations",
    )


def check_relationships(
    child: DataFrame, table: str, relations: Sequence[tuple[str, DataFrame, str, str]]
) -> DataFrame:
    """Several foreign keys of one child table checked in one pass over the child.

    ``relations`` holds (column, parent, parent field, parent name). The child's keys are
    unpivoted to (column, key) and reduced to distinct keys with their row counts in one
    aggregate; only those meet the parents' keys in an anti join. Returns one row per
    relation (table_name, column_name, parent, violations), 0 when nothing is orphaned.
    """
    spark = child.sparkSession
    integral = all(
        isinstance(child.schema[c].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        for c, _, _, _ in relations
    )
    key_type = "long" if integral else "string"
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast(key_type).alias("_k")) for c, _, _, _ in relations])
    )
    tallies = (
        child.select(pairs.alias("_p"))
        .select("_p._col", "_p._k")
        .where(F.col("_k").isNotNull())
        .groupBy("_col", "_k")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    parents = union_all(
        [
            parent.select(F.lit(c).alias("_col"), F.col(field).cast(key_type).alias("_k")).where(F.col("_k").isNotNull())
            for c, parent, field, _ in relations
        ]
    ).distinct()
    orphans = tallies.join(parents, ["_col", "_k"], "left_anti").groupBy("_col").agg(F.sum("_rows").alias("_v"))
    spec = spark.createDataFrame(
        [(table, c, name) for c, _, _, name in relations], "table_name string, column_name string, parent string"
    )
    return spec.join(F.broadcast(orphans), spec["column_name"] == orphans["_col"], "left").select(
        "table_name", "column_name", "parent", F.coalesce(F.col("_v"), F.lit(0)).cast("long").alias("violations")
    )


def with_status(df: DataFrame, warn_above: int = 0, error_above: int | None = 0) -> DataFrame:
    return df.withColumn("status", severity("violations", warn_above, error_above))


def check_reconciles(fact: DataFrame, source: DataFrame) -> DataFrame:
    """One row with both counts when the fact and its source differ in row count, else empty."""
    counts = attach_scalars(
        fact.agg(F.count(F.lit(1)).alias("fact_rows")),
        source.agg(F.count(F.lit(1)).alias("source_rows")),
    )
    return counts.select(
        "fact_rows", "source_rows", (F.col("fact_rows") - F.col("source_rows")).alias("difference")
    ).where(F.col("difference") != 0)


def check_no_epoch_keys(columns: Sequence[tuple[DataFrame, str, str]], epoch_key: int = 19700101) -> DataFrame:
    """Every date key equal to the epoch placeholder, tagged ``table.column``."""
    parts = [
        df.where(F.col(col) == epoch_key).select(
            F.lit(f"{table}.{col}").alias("origin"), F.col(col).cast("int").alias("date_key")
        )
        for df, table, col in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_no_future_dates(
    fact: DataFrame, dim_company: DataFrame, now: dt.datetime | Column | None = None
) -> DataFrame:
    """Per company name, transactions later than ``now`` plus one day (default: local time now)."""
    now_col = F.localtimestamp() if now is None else (now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz"))
    limit = now_col + F.expr("INTERVAL 1 DAY")
    names = F.broadcast(dim_company.select("company_key", "company_name"))
    future = fact.where(F.col("txn_timestamp") > limit).join(names, "company_key")
    return future.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("future_rows"), F.max("txn_timestamp").alias("latest")
    )


def check_plausible_hours(labour: DataFrame, limit: float = 24.0) -> DataFrame:
    """Single bookings above ``limit`` hours after unit conversion."""
    return labour.where(F.col("work_hours") > limit).select(
        "company_key", "employee_code", "order_no", "booked_at", "work_hours", "source_hours_unit"
    )


def unit_fault(limit: float = 24.0) -> Column:
    """Why a booking sourced in seconds counts as not converted; NULL if it is, or was in hours."""
    not_shrunk = ~(F.col("work_hours") < F.col("work_hours_as_sourced"))
    over = ~(F.col("work_hours") <= limit)
    no_flag = ~(F.col("was_unit_converted") == 1)
    reason = (
        F.when(F.coalesce(not_shrunk, F.lit(True)), "not_shrunk")
        .when(F.coalesce(over, F.lit(True)), "over_24h")
        .when(F.coalesce(no_flag, F.lit(True)), "flag_missing")
    )
    return F.when(F.col("source_hours_unit") == "SEC", reason)


def check_unit_converted(labour: DataFrame, limit: float = 24.0) -> DataFrame:
    """Bookings sourced in seconds that did not shrink, exceed the limit, or lack the flag."""
    return labour.withColumn("reason", unit_fault(limit)).where(F.col("reason").isNotNull()).select(
        "company_key", "employee_code", "booked_at", "work_hours", "work_hours_as_sourced", "reason"
    )


def stray_variance() -> Column:
    """An unbooked operation that carries an hours variance percentage."""
    return (F.col("has_actual_booking") == 0) & F.col("hours_variance_pct").isNotNull()


def check_variance_null(variance: DataFrame) -> DataFrame:
    """Unbooked operations that still carry an hours variance percentage."""
    return variance.where(stray_variance()).select("company_key", "production_order", "operation_seq", "hours_variance_pct")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
