"""Named corpus queries: each applies one operator, with production settings, to a whole table.

Every query is a function of the session and the folder that holds the tables, and returns
one row per document (or page, or message).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import (
    byte_pairs, decontamination, language_id, licenses, line_dedup, main_text, repetition, secret_scan, simhash, token_files,
)
from starledger.sources.extracts import table_path, work_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and symbol measures of every document, and whether it is fit for training."""
    docs = _read(spark, folder, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("m"))
    return docs.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        repetition.breaks_base_rules(F.col("m")).alias("base_failed"),
        repetition.is_varied(F.col("m")).alias("kept"),
        *[F.col("m")[c].alias(c) for c in repetition.SHARES],
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier three-line passage of any document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id among its near copies."""
    groups = simhash.near_copies(_read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _read(spark, folder, "benchmark")).select("doc_id", "found.*")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def byte_pair_encoding(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary or byte_pairs.default_vocabulary()
    docs = _read(spark, folder, "documents").select("doc_id", byte_pairs.round_trip(spark, F.col("text"), path).alias("both"))
    return docs.select("doc_id", "both.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from files written for training."""
    target = work_folder(spark, "token-files")
    docs = _read(spark, folder, "documents")
    token_files.write_tokens(docs, target, tokenizer or byte_pairs.default_vocabulary(), end_id=2)
    tokens = token_files.read_tokens(spark, target)
    return tokens.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return licenses.find_licenses(_read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document has, and where."""
    found = _read(spark, folder, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones.

    The other quarter (``held_out``, by a checksum of the document's id) shows how well it works.
    """
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_id.predict(F.col("text"), language_id.learn_profiles(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
