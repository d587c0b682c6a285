"""Per-item contextual features of inventory rows, and attaching known defect labels.

A price is judged against the same item's own history: robust z-scores (median and
median absolute deviation per item), the ratio to the item's median price, and the
group size. Medians are exact. An item with very many rows is ranked by ``group_quantile``,
which never gathers them into one task, so one holding a large share of all rows is fine.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions import round_to
from starledger.operators.joins import same_keys
from starledger.operators.stats import group_quantile
from starledger.sources.extracts import written_once

ID_COLUMNS = [
    "company_key", "item_code", "warehouse_code", "cost_component_code", "txn_timestamp", "line_seq",
]
FEATURE_COLUMNS = [
    "quantity", "unit_cost", "transaction_amount", "is_wip",
    "unit_cost_z_by_item", "unit_cost_ratio_to_item", "quantity_z_by_item",
    "amount_per_unit", "amount_z_by_item", "hour_of_day", "item_txn_count",
]
# Features that judge a row against its item, and so need the items' statistics.
ITEM_FEATURES = frozenset(
    ["unit_cost_z_by_item", "unit_cost_ratio_to_item", "quantity_z_by_item", "amount_z_by_item", "item_txn_count"]
)
# Columns that encode a detector's answer; a model fed with them would only echo the rule.
LEAKY_COLUMNS = ("is_quantity_reliable", "amount_if_recomputed")
MAD_SCALE = 1.4826
MIN_ITEM_ROWS = 20
LABEL_JOIN = ["company_key", "item_code", "warehouse_code", "cost_component_code", "line_seq", "quantity", "unit_cost"]
CLEAN = "CLEAN"


class LeakageError(ValueError):
    """A feature list names a column that leaks a detector's label."""


def refuse_leaky(features: Sequence[str]) -> None:
    leaked = [c for c in features if c in LEAKY_COLUMNS]
    if leaked:
        raise LeakageError(f"{leaked} must never be used as features: they encode the quantity rule")


def _finite(c) -> F.Column:
    """NULL, NaN and infinities become 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def _number(v: str) -> Column:
    """A value as a double; NaN counts as missing."""
    return F.nanvl(F.col(v).cast("double"), F.lit(None).cast("double"))


def _medians_in_place(rows: DataFrame, values: Sequence[str], n_rows: int, rows_at_once: int = 250_000) -> DataFrame:
    """Medians and deviations of groups (column ``_g``) that each fit into a task: one shuffle for all values.

    Groups are handled together, about ``rows_at_once`` rows at a time, since most hold few rows.
    """
    columns = [f"{v}_{statistic}" for v in values for statistic in ("median", "mad")]

    def medians(x: np.ndarray, group: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The median of each group's values; without values it is NaN."""
        x = np.append(x[np.lexsort((x, group))], np.nan)
        first = np.cumsum(sizes) - sizes
        low, high = (np.where(sizes > 0, first + k, -1) for k in ((sizes - 1) // 2, sizes // 2))
        return np.where(x[low] == x[high], x[low], 0.5 * x[low] + 0.5 * x[high])

    def judge(part: pa.Table) -> pa.Table:
        groups = part["_g"].combine_chunks().dictionary_encode()
        number, count = groups.indices.to_numpy(), len(groups.dictionary)
        found = [groups.dictionary, pa.array(np.bincount(number, minlength=count), pa.int64())]
        for v in values:
            x, group = part[v].drop_null().to_numpy(), number[part[v].is_valid().to_numpy()]
            sizes = np.bincount(group, minlength=count)
            middle = medians(x, group, sizes)
            with np.errstate(invalid="ignore"):
                spread = medians(np.abs(x - middle[group]), group, sizes)
            found += [pa.array(m, pa.float64(), mask=sizes == 0) for m in (middle, spread)]
        return pa.table(found, names=["_g", "_rows", *columns])

    together = F.pmod(F.xxhash64("_g"), F.lit(max(64, n_rows // rows_at_once)))
    numbers = rows.select("_g", *[_number(v).alias(v) for v in values], together.alias("_part"))
    schema = T.StructType([numbers.schema["_g"], T.StructField("_rows", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in columns]])
    return numbers.groupBy("_part").applyInArrow(judge, schema)


def _medians_by_ranking(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """The same for a few groups of any size: each is ranked in pieces by many tasks."""
    pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("_m"), F.col(v).cast("double").alias("_x")) for v in values]))
    # ranking passes over the values several times, and they may be a small part of all rows
    long = written_once(rows.select("_g", pairs.alias("_p")).select("_g", "_p._m", "_p._x"), "large-group-values")
    # medians are one row per group and value: small, written once and reused twice
    med = written_once(
        group_quantile(long, ["_g", "_m"], "_x", 0.5, out="_med", few_groups=True).select("_g", "_m", "_med"), "item-medians"
    )
    dev = long.join(F.broadcast(med), ["_g", "_m"], "left").select(
        "_g", "_m", F.abs(F.col("_x") - F.col("_med")).alias("_d")
    )
    mad = group_quantile(dev, ["_g", "_m"], "_d", 0.5, out="_mad", few_groups=True)
    stats = med.join(mad.select("_g", "_m", "_mad"), ["_g", "_m"], "left")
    wide = written_once(stats, "item-statistics").groupBy("_g").pivot("_m", list(values)).agg(
        F.first("_med").alias("median"), F.first("_mad").alias("mad")
    )
    sizes = rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_rows"))
    return sizes.join(wide, "_g", "left")


def robust_z_by_group(rows: DataFrame, group: str, values: Sequence[str], most_in_task: int = 1_000_000) -> DataFrame:
    """Per group and value column: median, MAD and row count, exact and skew-safe.

    Returns one row per group with ``<v>_median`` and ``<v>_mad`` for each value and
    ``_rows`` (rows in the group, NULL values included). Rows without a group are left out.
    Groups of up to ``most_in_task`` rows are handled whole within a task; larger ones are ranked
    by many. Both ways are exact.
    """
    rows = rows.select(F.col(group).alias("_g"), *values).where("_g IS NOT NULL")
    sizes = rows.groupBy("_g").count()
    n_rows, most = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    if most <= most_in_task:
        return _medians_in_place(rows, values, n_rows)
    large = F.broadcast(written_once(sizes.where(F.col("count") > most_in_task).select("_g"), "large-groups"))
    usual, hot = rows.join(large, "_g", "left_anti"), rows.join(large, "_g", "left_semi")
    return _medians_in_place(usual, values, n_rows).unionByName(_medians_by_ranking(hot, values), allowMissingColumns=True)


def live_measures(fact: DataFrame) -> DataFrame:
    """Live inventory rows with their source codes and measures: what all features are made of."""
    return fact.where(F.col("is_deleted") == 0).select(
        "company_key",
        F.col("source_item_code").alias("item_code"),
        F.col("source_warehouse_code").alias("warehouse_code"),
        F.col("source_cost_component_code").alias("cost_component_code"),
        "txn_timestamp", "line_seq", "quantity", "unit_cost", "transaction_amount",
        F.col("is_wip").cast("double").alias("is_wip"),
    )


def item_statistics(live: DataFrame) -> DataFrame:
    """Per item, the number of rows and the medians and deviations its rows are judged by."""
    return robust_z_by_group(live, "item_code", ["unit_cost", "quantity", "transaction_amount"])


def build_features(fact: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """The per-row features of live inventory rows, with identifying columns.

    Refuses a feature list naming the quantity-reliability flag or the recomputed amount.
    Items' medians are computed only if a feature judges a row against its item.
    """
    refuse_leaky(features)
    live = live_measures(fact)
    if not ITEM_FEATURES.intersection(features):
        return live.select(*ID_COLUMNS, *features_of(features))
    # the narrow live rows are read by several passes (medians, deviations, sizes, output):
    # compute them once
    live = written_once(live, "live-inventory")
    return features_by_item(live, written_once(item_statistics(live), "item-statistics"), features)


def features_by_item(
    live: DataFrame, statistics: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS), keep: Sequence[str] = ()
) -> DataFrame:
    """Features of rows from ``live_measures``, judged by statistics that may come from other rows.

    A row without an item code, or whose item has no statistics, has 0 transactions, z-scores
    of 0 and a price ratio of 1. ``keep`` names further columns of ``live`` to pass on.
    """
    refuse_leaky(features)
    joined = live.join(statistics, same_keys([live["item_code"]], [statistics["_g"]]), "left").drop("_g")
    return joined.select(*ID_COLUMNS, *keep, *features_of(features))


def features_of(features: Sequence[str]) -> list[Column]:
    """The expression of each feature over live measures, joined to item statistics where it needs them."""

    def z(v: str) -> F.Column:
        med, mad = F.col(f"{v}_median"), F.col(f"{v}_mad")
        usable = (mad != 0) & mad.isNotNull() & (F.col("_rows") >= MIN_ITEM_ROWS)
        return F.when(usable, (F.col(v) - med) / (F.lit(MAD_SCALE) * mad)).otherwise(F.lit(0.0))

    cost_med = F.col("unit_cost_median")
    values = {
        "unit_cost_z_by_item": z("unit_cost"),
        "unit_cost_ratio_to_item": F.when(cost_med > 0, F.col("unit_cost") / cost_med).otherwise(F.lit(1.0)),
        "quantity_z_by_item": z("quantity"),
        "amount_per_unit": F.when(F.col("quantity") > 0, F.col("transaction_amount") / F.col("quantity")),
        "amount_z_by_item": z("transaction_amount"),
        "hour_of_day": F.hour("txn_timestamp").cast("double"),
        "item_txn_count": F.col("_rows").cast("double"),
    }
    return [_finite(values.get(f, F.col(f))).alias(f) for f in features]


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join known defect labels without using the timestamp; unmatched rows are CLEAN.

    Codes are trimmed, quantity rounded to 3 places and unit cost to 4 on both sides (the
    rounded values are carried on); NULL quantities match NULL. Rows equal in the join
    columns and the timestamp are then kept once, the alphabetically first label winning.
    The de-duplication partitions by the full key including the timestamp, so no group
    is large. A hash of the key comes first, so that sorting rarely compares whole keys.
    """
    f = features.withColumn("quantity", round_to("quantity", 3)).withColumn("unit_cost", round_to("unit_cost", 4))
    lab = labels.select(
        F.col("company_code").cast("int").alias("_l_company"),
        F.trim(F.col("item_code")).alias("_l_item"),
        F.trim(F.col("warehouse_code")).alias("_l_wh"),
        F.trim(F.col("cost_component_code")).alias("_l_cc"),
        F.col("line_seq").cast("long").alias("_l_line"),
        round_to("quantity", 3).alias("_l_qty"),
        round_to("unit_cost", 4).alias("_l_cost"),
        F.col("defect_type").alias("_l_type"),
    ).distinct()
    cond = (
        (f["company_key"] == lab["_l_company"])
        & (f["item_code"] == lab["_l_item"])
        & (f["warehouse_code"] == lab["_l_wh"])
        & (f["cost_component_code"] == lab["_l_cc"])
        & (f["line_seq"] == lab["_l_line"])
        & f["quantity"].eqNullSafe(lab["_l_qty"])
        & (f["unit_cost"] == lab["_l_cost"])
    )
    joined = f.join(lab, cond, "left").withColumn("defect_type", F.coalesce(F.col("_l_type"), F.lit(CLEAN)))
    joined = joined.drop(*[c for c in joined.columns if c.startswith("_l_")])
    keep = LABEL_JOIN + ["txn_timestamp"]
    others = [c for c in joined.columns if c not in keep and c != "defect_type"]
    w = Window.partitionBy("_key", *keep).orderBy("defect_type", *others)
    # the first row of a key has none before it; asked for by number, Spark would sort all rows twice
    hashed = joined.withColumn("_key", F.xxhash64(*keep))
    return hashed.withColumn("_earlier", F.lag(F.lit(1)).over(w)).where("_earlier IS NULL").drop("_earlier", "_key")

