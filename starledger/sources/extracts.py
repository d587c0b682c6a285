"""Reading, checking and landing raw extracts.

An extract is one Parquet file (or folder) per source table, its stem naming the table.
Everything here goes through ``spark.read`` / ``DataFrame.write``; file listing uses the
Hadoop file system of the session so that the same code reads local, HDFS or object-store
folders.
"""

from __future__ import annotations

import atexit
import contextlib
import math
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.schemas import FEED_SCHEMAS, LABEL_SCHEMAS, RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract's columns or types differ from its declaration."""


#: How many bytes of an extract a stream reads at a time, if it isn't told a number of files.
BATCH_SIZE = 256 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _hadoop_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names an existing folder, such as a table of several part files."""
    fs, target = _hadoop_fs(spark, path)
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def list_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The folders in ``path`` whose names begin with ``prefix``, in order of name."""
    fs, target = _hadoop_fs(spark, path)
    found = [s.getPath() for s in fs.listStatus(target) if s.isDirectory()]
    return sorted(p.toString() for p in found if p.getName().startswith(prefix))


def batch_folders(spark: SparkSession, path: str, before: float = math.inf) -> dict[int, str]:
    """What micro-batches earlier than ``before`` have written to ``path``: their folders by batch, newest first."""
    found = list_folders(spark, path, "batch_id=") if is_folder(spark, path) else []
    batches = {int(folder.rsplit("=", 1)[1]): folder for folder in found}
    return {batch: batches[batch] for batch in sorted(batches, reverse=True) if batch < before}


def read_totals(spark: SparkSession, path: str, schema: str, before: float = math.inf) -> DataFrame:
    """The running totals that the last micro-batch earlier than ``before`` has left in ``path``."""
    newest = next(iter(batch_folders(spark, path, before).values()), None)
    return spark.read.schema(schema).parquet(newest) if newest else spark.createDataFrame([], schema)


def read_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """An extract as a stream, in order of its files; it may be a single file or a folder of several.

    Without ``files_per_batch`` a micro-batch takes as many files as make up ``BATCH_SIZE``, so an
    extract of very many small files is read in few batches.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_SIZE)
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def list_extracts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map of table name (file stem, lower case) to path for every ``*.parquet`` in a folder."""
    fs, path = _hadoop_fs(spark, folder)
    if not fs.exists(path):
        return {}
    found = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            found[name[: -len(".parquet")].lower()] = status.getPath().toString()
    return found


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail when the columns or their types differ from the declaration; order is free."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in declared.fields}
    if actual != expected:
        missing = sorted(set(expected) - set(actual))
        extra = sorted(set(actual) - set(expected))
        retyped = sorted(
            f"{c}: {actual[c].simpleString()} (declared {expected[c].simpleString()})"
            for c in set(actual) & set(expected)
            if actual[c] != expected[c]
        )
        raise SchemaMismatch(
            f"extract {name!r} differs from its declaration: missing {missing}, "
            f"unexpected {extra}, retyped {retyped}"
        )
    return df.select(*[f.name for f in declared.fields])


def conform_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """The declared columns in declared order, cast where the stored type differs.

    Extra columns are ignored; a missing declared column is an error.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"extract {name!r} lacks declared columns {missing}")
    return df.select(
        *[
            F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def read_extract(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None, strict: bool = False
) -> DataFrame:
    """Read one extract against its declared schema (default: the known one).

    ``strict`` fails on any difference in columns or types (as landing requires);
    otherwise the declared columns are selected and cast where needed.
    """
    declared = schema or RAW_SCHEMAS.get(name) or LABEL_SCHEMAS.get(name) or FEED_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(folder, name))
    if declared is None:
        return df
    return check_schema(df, declared, name) if strict else conform_schema(df, declared, name)


def read_labels(spark: SparkSession, folder: str, name: str = "defect_labels") -> DataFrame:
    """Ground-truth labels, or an empty table with the declared columns when there are none."""
    if name in list_extracts(spark, folder):
        return read_extract(spark, folder, name)
    return spark.createDataFrame([], LABEL_SCHEMAS[name])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` in full and return the number of rows written.

    The count is taken with ``observe`` during the write, so the data is read once.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_document(df: DataFrame, path: str, field: str = "rows") -> None:
    """Write all rows of a small result (a metrics table) as one JSON document.

    The rows are gathered by one ``collect_list`` aggregate; callers pass results whose
    size is fixed by their definition (a few detector rows), never data-sized tables.
    """
    doc = df.agg(F.to_json(F.struct(F.collect_list(F.struct(*df.columns)).alias(field))).alias("json"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's outputs, under the session's shared checkpoint folder.

    The session setting ``spark.checkpoint.dir`` names the folder the cluster shares. Only a
    local session without that setting gets a private temporary folder, which is then also
    registered as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; set from ``spark.checkpoint.dir`` when needed.

    Only a local session without any setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="starledger-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and continue from the written table.

    Unlike a checkpoint the copy is columnar and compressed, later reads load only the
    columns they use, and Spark knows its size when it picks a join. The folder is removed
    when the application ends, since any result may still read it until then.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    atexit.register(remove_own_folder, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made; a gateway that is already closed leaves it."""
    with contextlib.suppress(Exception):
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)
