"""Join operators of the warehouse.

Broadcast hints are placed only on tables whose size is bounded by construction (the
company, warehouse and cost-component masters, the literal service-module table, the
calendar). Every other join is left to Spark: the optimizer broadcasts a side whose
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a
sort-merge join, where adaptive execution splits skewed partitions (one item can hold a
large share of all transactions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions import resolve_key
from starledger.settings import DEFAULT_SETTINGS


def attach_source_flags(
    rows: DataFrame, companies: DataFrame, row_key: str = "company_code"
) -> DataFrame:
    """Left-join each row to its company's ``stores_utc`` flag.

    Rows of companies absent from the master survive with a NULL flag. The master is
    reduced to one flag per company first, so a repeated company code cannot fan rows out.
    """
    flags = companies.groupBy(F.col("company_code").alias("_flag_company")).agg(
        F.max(F.col("stores_utc").cast("int")).alias("_stores_utc")
    )
    return rows.join(
        F.broadcast(flags), rows[row_key] == flags["_flag_company"], "left"
    ).drop("_flag_company")


def same_keys(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Equality of join keys and, which follows from it, of their hash.

    For joins to an aggregate on these keys: Spark would reuse the aggregate's partitioning,
    and adaptive execution can split a hot key only where the join has a shuffle of its
    own. The hash makes the join ask for one. It moves the (smaller) aggregate once more.
    """
    cond = F.hash(*left) == F.hash(*right)
    for a, b in zip(left, right):
        cond = cond & (a == b)
    return cond


def lookup_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[Column | str, str]],
    key: str,
    out_key: str | None = None,
    unresolved_flag: str | None = None,
    broadcast: bool = False,
    unknown_key: int = DEFAULT_SETTINGS.unknown_key,
) -> DataFrame:
    """Resolve a dimension key by a left equi-join on one or several natural-key columns.

    ``on`` pairs a fact expression with a dimension column. A failed lookup gives the
    unknown key and never drops the row; ``unresolved_flag`` (optional) is 1 when nothing
    matched. The dimension is reduced to distinct (natural key, key) pairs, so that the
    lookup can never multiply fact rows.
    """
    out_key = out_key or key
    dim_cols = [d for _, d in on]
    # one row per natural key (the key is a function of it), so the lookup can never
    # multiply fact rows, and Catalyst can drop the join when no query uses its output
    lookup = dim.groupBy(*[F.col(d).alias(f"_lk_{i}") for i, d in enumerate(dim_cols)]).agg(
        F.min(key).alias("_lk_key")
    )
    if broadcast:
        lookup = F.broadcast(lookup)
    natural = [F.col(f_expr) if isinstance(f_expr, str) else f_expr for f_expr, _ in on]
    joined = fact.join(lookup, same_keys(natural, [lookup[f"_lk_{i}"] for i in range(len(on))]), "left")
    if unresolved_flag:
        joined = joined.withColumn(
            unresolved_flag, F.when(F.col("_lk_key").isNull(), 1).otherwise(0).cast("int")
        )
    joined = joined.withColumn(out_key, resolve_key("_lk_key", unknown_key))
    return joined.drop(*[f"_lk_{i}" for i in range(len(dim_cols))], "_lk_key")


def aggregate_then_join(
    plan: DataFrame,
    actuals: DataFrame,
    plan_keys: Sequence[str],
    actual_keys: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Sum actuals to the plan's grain before a left join, so no plan row fans out.

    The aggregate is partial per partition first, so only one row per grain key and
    input partition crosses the shuffle.
    """
    agg = actuals.groupBy(
        *[F.col(a).alias(f"_agg_{p}") for p, a in zip(plan_keys, actual_keys)]
    ).agg(*measures)
    cond = None
    for p in plan_keys:
        part = plan[p] == agg[f"_agg_{p}"]
        cond = part if cond is None else cond & part
    return plan.join(agg, cond, "left").drop(*[f"_agg_{p}" for p in plan_keys])


def star_join(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Inner join a fact to a small dimension for reporting attributes."""
    small = dim.select(F.col(key).alias("_star_key"), *columns)
    return fact.join(F.broadcast(small), fact[key] == small["_star_key"], "inner").drop(
        "_star_key"
    )


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (global bounds, a threshold) to every row.

    The aggregate becomes a scalar subquery: Spark runs it once and uses its values as
    literals, so the large side is neither shuffled nor joined. An empty ``one_row``
    gives NULL values.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*names).alias("_scalars")).scalar()
    return df.withColumn("_scalars", packed).select(
        *[F.col(c) for c in df.columns], *[F.col("_scalars")[c].alias(c) for c in names]
    )


def densify(counts: DataFrame, entity: str, day: str, value: str) -> DataFrame:
    """Every observed entity on every date from the global first to the last date.

    Missing counts become 0. Counts are already one row per entity and day, so the
    spine (entities x days in the span) is small; it is generated per entity by
    exploding a date sequence, then left-joined to the counts.
    """
    bounds = counts.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    ents = attach_scalars(counts.select(entity).distinct(), bounds)
    spine = ents.select(entity, F.explode(F.sequence("_lo", "_hi")).alias(day))
    return spine.join(counts, [entity, day], "left").withColumn(
        value, F.coalesce(F.col(value), F.lit(0)).cast("long")
    )
