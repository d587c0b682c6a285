"""From raw documents to token ids for training, in five stages.

1. quality rules: documents that are too short, repeat themselves or are mostly symbols go;
2. line dedup: passages of three lines or more that an earlier document has are cut out;
3. near dedup: of documents whose fingerprints nearly agree, the first one stays;
4. decontamination: documents with passages of the benchmark go, so that it can still be used;
5. encoding: what is left becomes token ids.

Each stage is a function of the session, the documents so far and the folder of tables.
``run`` writes every stage's result as Parquet and reads it back for the next, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import byte_pairs, decontamination, line_dedup, repetition, simhash
from starledger.sources.extracts import table_path, written_once


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the rules on length, repetition and symbols."""
    return repetition.keep_varied(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later occurrences of repeated passages; ``n_chars`` follows the new text. No document goes."""
    cut = line_dedup.drop_repeated_lines(docs)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids (binary, 32 bits each) and their number."""
    ids = byte_pairs.encode(spark, F.col("text"), byte_pairs.default_vocabulary())
    encoded = docs.withColumn("token_ids", ids).drop("text", "n_chars")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", deduplicate_lines),
    ("near dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the encoded ones."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
