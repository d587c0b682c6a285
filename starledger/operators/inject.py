"""Plant known defects into an inventory table so that detectors can be scored.

Every choice is a seeded hash of the row's own values, so a row's fate does not depend
on partitioning or order, a rerun with the same seed gives the same table, and exact
repeats share a fate. Nothing is collected: row selection is by hash, and the one
top-n selection (duplicated rows) keeps n rows per partition before merging them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions import round_to
from starledger.operators.joins import same_keys

CLEAN = "CLEAN"
CORRUPT_QUANTITY = "CORRUPT_QUANTITY"
CONTEXTUAL_PRICE = "CONTEXTUAL_PRICE"
EPOCH_DATE = "EPOCH_DATE"
SOURCE_DUPLICATE = "SOURCE_DUPLICATE"

# Absurd quantities a broken unit conversion writes.
CORRUPT_QUANTITIES = (256_000_000.0, 891_200_000.0, 1_000_000_000.0)
TXN_COLUMNS = [
    "company_code", "item_code", "warehouse_code", "cost_component_code", "txn_timestamp", "line_seq",
    "quantity", "unit_cost", "total_amount", "is_wip", "is_deleted",
]
_SCALE = float(1 << 53)


def uniform(seed: int, tag: str, cols: Sequence[Column | str]) -> Column:
    """A number in [0, 1) fixed by the seed, a tag and the given values."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def inject_value_defects(
    txn: DataFrame,
    items: DataFrame,
    seed: int = 20260917,
    corrupt_rate: float = 0.00025,
    price_rate: float = 0.0008,
    epoch_rate: float = 0.0015,
) -> DataFrame:
    """Corrupt quantities, contextual prices and epoch dates at set rates, each row labelled.

    A corrupt quantity keeps a plausible amount; a contextual price is 2-9 times the
    item's standard cost (the row's own cost for unknown items) with a matching amount;
    an epoch date is labelled only when the row is otherwise clean.
    """
    cols = TXN_COLUMNS
    costs = items.groupBy(F.trim("item_code").alias("_item")).agg(F.max("standard_cost").alias("_std"))
    rows = txn.join(costs, same_keys([F.trim(txn["item_code"])], [costs["_item"]]), "left")
    u_class = uniform(seed, "class", cols)
    u_epoch = uniform(seed, "epoch", cols)
    u_pick = uniform(seed, "pick", cols)
    u_amount = uniform(seed, "amount", cols)
    corrupt = u_class < corrupt_rate
    price = ~corrupt & (u_class < corrupt_rate + price_rate)
    pick = F.floor(u_pick * len(CORRUPT_QUANTITIES)).cast("int")
    bad_qty = F.element_at(F.array(*[F.lit(q) for q in CORRUPT_QUANTITIES]), pick + 1)
    factor = F.lit(2.0) + u_pick * F.lit(7.0)
    new_cost = round_to(factor * F.coalesce(F.col("_std"), F.col("unit_cost")), 4)
    out = rows.select(
        *[c for c in cols if c not in ("quantity", "unit_cost", "total_amount", "txn_timestamp")],
        F.when(u_epoch < epoch_rate, F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
        .otherwise(F.col("txn_timestamp")).alias("txn_timestamp"),
        F.when(corrupt, bad_qty).otherwise(F.col("quantity")).alias("quantity"),
        F.when(price, new_cost).otherwise(F.col("unit_cost")).alias("unit_cost"),
        F.when(corrupt, round_to(F.lit(500.0) + u_amount * F.lit(39_500.0), 2))
        .when(price, round_to(F.col("quantity") * new_cost, 2))
        .otherwise(F.col("total_amount")).alias("total_amount"),
        F.when(corrupt, F.lit(CORRUPT_QUANTITY))
        .when(price, F.lit(CONTEXTUAL_PRICE))
        .when(u_epoch < epoch_rate, F.lit(EPOCH_DATE))
        .otherwise(F.lit(CLEAN)).alias("defect_type"),
    )
    return out.select(*cols, "defect_type")


def inject_duplicates(txn: DataFrame, company: int = 600, n: int = 9) -> DataFrame:
    """Repeat the first n rows of one company, as a double extract would; label both copies.

    The first n rows come from a top-n (n rows per partition, merged); only input rows
    equal to a chosen row are then ranked, so no large group is ever sorted.
    """
    order = [
        F.col("txn_timestamp").asc_nulls_last(), F.col("item_code").asc(), F.col("warehouse_code").asc(),
        F.col("cost_component_code").asc(), F.col("line_seq").asc(), F.col("quantity").asc_nulls_last(),
        F.col("unit_cost").asc(), F.col("total_amount").asc(), F.col("is_wip").asc(), F.col("is_deleted").asc(),
    ]
    rows = txn.select(*TXN_COLUMNS)
    chosen = rows.where(F.col("company_code") == company).orderBy(*order).limit(n)
    picks = chosen.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_picked"))
    marked = _mark_picked(rows, picks)
    same = Window.partitionBy(*TXN_COLUMNS).orderBy(F.lit(1))
    hit = marked.where(F.col("_picked").isNotNull())
    hit = hit.withColumn(
        "defect_type",
        F.when(F.row_number().over(same) <= F.col("_picked"), F.lit(SOURCE_DUPLICATE)).otherwise(F.lit(CLEAN)),
    ).drop("_picked")
    miss = marked.where(F.col("_picked").isNull()).drop("_picked").withColumn("defect_type", F.lit(CLEAN))
    copies = chosen.withColumn("defect_type", F.lit(SOURCE_DUPLICATE))
    return miss.unionByName(hit).unionByName(copies)


def _mark_picked(rows: DataFrame, picks: DataFrame) -> DataFrame:
    """Attach the pick count to input rows equal (NULLs equal) to a picked row."""
    p = picks.select(*[F.col(c).alias(f"_p_{c}") for c in TXN_COLUMNS], "_picked")
    cond = None
    for c in TXN_COLUMNS:
        part = rows[c].eqNullSafe(p[f"_p_{c}"])
        cond = part if cond is None else cond & part
    return rows.join(F.broadcast(p), cond, "left").drop(*[f"_p_{c}" for c in TXN_COLUMNS])


def inject_volume_incidents(
    txn: DataFrame,
    seed: int = 20260917,
    outage_company: int = 100,
    outage_start: dt.date = dt.date(2024, 3, 4),
    outage_days: int = 3,
    spike_company: int = 300,
    spike_date: dt.date = dt.date(2024, 10, 1),
    copies: int = 5,
    max_shift_seconds: int = 80_000,
) -> DataFrame:
    """Remove an outage window of one company and repeat one day of another several times.

    Each extra copy is shifted by a whole number of seconds (1 to ``max_shift_seconds``)
    fixed by the seed, the row and the copy number, so some copies land on the next day.
    Rows without a timestamp are neither removed nor copied.
    """
    rows = txn.select(*TXN_COLUMNS)
    ts = F.col("txn_timestamp")
    start = F.lit(dt.datetime.combine(outage_start, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(outage_start + dt.timedelta(days=outage_days), dt.time())).cast("timestamp_ntz")
    in_outage = (F.col("company_code") == outage_company) & (ts >= start) & (ts < end)
    kept = rows.where(~F.coalesce(in_outage, F.lit(False)))
    day_rows = rows.where((F.col("company_code") == spike_company) & (F.to_date(ts) == F.lit(spike_date)))
    extra = day_rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    shift = (F.floor(uniform(seed, "shift", TXN_COLUMNS + ["_copy"]) * max_shift_seconds) + 1).cast("long")
    extra = extra.withColumn("txn_timestamp", ts + F.make_dt_interval(secs=shift)).drop("_copy")
    return kept.unionByName(extra.select(*TXN_COLUMNS))


def split_labels(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(data without labels, row for row; label table keyed without the timestamp)."""
    data = labelled.drop("defect_type")
    labels = (
        labelled.where(F.col("defect_type") != CLEAN)
        .select(
            "company_code", "item_code", "warehouse_code", "cost_component_code", "line_seq", "quantity",
            "unit_cost", "defect_type",
        )
        .distinct()
    )
    return data, labels
