"""The current state of material issue lines, kept from a stream of changes.

Changes arrive late, repeated and out of order. Each carries the whole line, so the one with
the highest change number is the line's state, whenever it arrives. The latest change of each
line, deletions included, is kept in buckets of lines. A micro-batch adds a run of its own lines
to the buckets that they fall into. Every eighth batch merges the last eight runs there, every
64th the last 64, and so on: a line is rewritten a few times, however many batches there are, and
a bucket never has many runs. A replayed batch writes the same run again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.staging import stg_material_issues
from starledger.sources.extracts import batch_folders, is_folder, list_folders, read_extract, read_stream, remove_own_folder, work_folder
from starledger.sources.schemas import FEED_SCHEMAS


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest number of each line; equal numbers are copies."""
    values = F.struct(*[c for c in changes.columns if c != "line_id"])
    return changes.groupBy("line_id").agg(F.max_by(values, "change_no").alias("_latest")).select("line_id", "_latest.*")


def merges_from(batch_id: int, runs: int = 8) -> int:
    """The first of the batches whose runs a batch merges into its own; itself if it merges none."""
    span = 1
    while (batch_id + 1) % (span * runs) == 0:
        span *= runs
    return batch_id + 1 - span


def current_runs(spark: SparkSession, bucket: str, before: float = math.inf) -> dict[int, str]:
    """A bucket's runs from batches earlier than ``before``, without those merged into later ones."""
    current, reach = {}, before
    for batch, path in batch_folders(spark, bucket, before).items():
        if batch < reach:
            current[batch], reach = path, merges_from(batch)
    return current


def run_material_issues(spark: SparkSession, folder: str, state: str, files_per_batch: int | None = 1, buckets: int = 64) -> DataFrame:
    """Take in every change file that is there now and return the latest change of each line.

    ``state`` holds the stream's checkpoint and the buckets; a call with the same ``state`` (and
    as many ``buckets``) goes on where the last one stopped.
    """
    entity = read_extract(spark, folder, "company_entity")
    lines = f"{state}/lines"
    own: set[int] = set()
    merged: list[str] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # the batch that merged these runs has ended, so no replay needs them
        while merged:
            remove_own_folder(spark, merged.pop())
        own.add(batch_id)
        changes = stg_material_issues(batch, entity)
        bucket = F.pmod(F.xxhash64("line_id"), F.lit(buckets)).cast("int")
        if (first := merges_from(batch_id)) < batch_id:
            touched = changes.select(bucket.alias("bucket")).distinct().collect()
            known = {path: n for r in touched for n, path in current_runs(spark, f"{lines}/bucket={r.bucket}", batch_id).items() if n >= first}
            if known:
                changes = changes.unionByName(batch.sparkSession.read.schema(changes.schema).parquet(*known))
            merged.extend(path for path, n in known.items() if n in own)
        latest_changes(changes).withColumns({"bucket": bucket, "batch_id": F.lit(batch_id)}).repartition("bucket").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("bucket", "batch_id").parquet(lines)

    stream = read_stream(spark, folder, "material_issue_changes", FEED_SCHEMAS["material_issue_changes"], files_per_batch)
    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    nothing = stg_material_issues(spark.createDataFrame([], FEED_SCHEMAS["material_issue_changes"]), entity)
    runs = [list(current_runs(spark, b).values()) for b in list_folders(spark, lines, "bucket=")] if is_folder(spark, lines) else []
    if not runs:
        return nothing
    found = spark.read.schema(nothing.schema).parquet(*[path for bucket in runs for path in bucket])
    return latest_changes(found) if max(map(len, runs)) > 1 else found


def current_material_issues(spark: SparkSession, folder: str) -> DataFrame:
    """One row per material issue line that is not deleted, as its latest change left it."""
    lines = run_material_issues(spark, folder, work_folder(spark, "material-issues"), files_per_batch=None)
    return lines.where("is_deleted = 0").drop("is_deleted")
