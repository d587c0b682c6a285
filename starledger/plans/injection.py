"""Queries that plant known defects into the inventory extract, for scoring detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.operators import inject as I
from starledger.sources.extracts import read_extract, work_folder, write_table


def inject_value_defects(spark: SparkSession, folder: str, seed: int = 20260917) -> DataFrame:
    """The inventory extract with corrupt quantities, contextual prices and epoch dates planted."""
    return I.inject_value_defects(
        read_extract(spark, folder, "inventory_cost_txn"), read_extract(spark, folder, "item_master"), seed
    )


def inject_duplicates(spark: SparkSession, folder: str, company: int = 600, n: int = 9) -> DataFrame:
    """The inventory extract with the first n rows of one company repeated, both copies labelled."""
    return I.inject_duplicates(read_extract(spark, folder, "inventory_cost_txn"), company, n)


def inject_volume_incidents(spark: SparkSession, folder: str, seed: int = 20260917) -> DataFrame:
    """The inventory extract with a three-day outage and a five-fold repeated day planted."""
    return I.inject_volume_incidents(read_extract(spark, folder, "inventory_cost_txn"), seed)


def split_labels_to(labelled: DataFrame, out_folder: str) -> tuple[str, str]:
    """Write the data without labels and the label table to their own tables; return both paths."""
    data, labels = I.split_labels(labelled)
    data_path = f"{out_folder}/inventory_cost_txn"
    labels_path = f"{out_folder}/labels/defect_labels"
    write_table(data, data_path)
    write_table(labels, labels_path)
    return data_path, labels_path


def split_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label table of the duplicated extract, keyed without the timestamp (both parts written)."""
    labelled = inject_duplicates(spark, folder)
    _, labels_path = split_labels_to(labelled, work_folder(spark, "split-labels"))
    return spark.read.parquet(labels_path)
