"""Runtime settings the warehouse plans are written for.

The plans leave join strategies to Spark: a growing dimension (items) is joined by a
sort-merge join whose skewed partitions (one item can hold a large share of all rows)
adaptive execution splits at run time. These settings turn that on and size Arrow
batches for the isolation forest's Python workers. They are runtime SQL settings, so
they can be applied to an existing session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings on ``spark`` and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark
