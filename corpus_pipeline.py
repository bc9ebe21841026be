"""From a raw ``documents`` table to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last returns the packed pieces.
:func:`run` writes every stage's result to shared storage and reads it back, so
a lost executor repeats at most one stage.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import decontamination, language_id, line_dedup, near_dedup, packing
from keyfold.llm.documents import fold, read_documents, small_side
from keyfold.session import frees_shuffle_files, scratch_dir


def _row() -> Column:
    """What tells a document from others with the same id; repeated rows are one document."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def _without(docs: DataFrame, dropped: DataFrame, key: str = "_key") -> DataFrame:
    """The documents that ``dropped`` (one column, ``key``) does not name."""
    return docs.join(small_side(dropped.checkpoint(), 24), key, "left_anti")


@frees_shuffle_files
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Drops documents without text or without a letter, and with ``languages`` those in any other language.

    A missing ``lang`` is filled with the predicted language.  Without labels to
    learn from no language is known, and all documents with a letter stay as they are.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    keyed = docs.withColumn("_key", F.struct(_row().alias("row"), "lang"))
    found = language_id.identify_languages(keyed, keyed.where(fold("doc_id", 5) != 0), id_column="_key").where(
        F.col("lang_pred") != language_id.UNDETERMINED).select(F.col("id.row").alias("_row"), F.col("id.lang").alias("lang"), "lang_pred").checkpoint()
    missing = small_side(found.where("lang is null").select("_row", "lang_pred").distinct().checkpoint(), 32)
    filled = (docs.withColumn("_row", _row()).join(missing, "_row", "left")
              .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))
    if languages is None:
        return filled
    other = found.where(~F.col("lang_pred").isin(*languages)).select(F.col("_row").alias("_key"))
    return _without(filled.withColumn("_key", _row()), other).select(*docs.columns)


@frees_shuffle_files
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deletes later copies of long line runs; a document made of such copies alone goes altogether."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return (cleaned.where((F.size("removed_runs") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns))


def _own_ids(docs: DataFrame) -> DataFrame:
    """Every row once, with a number of its own as ``_key``.

    That is its id; of different texts with one id, all but one get a high number made from id and text.
    """
    own = docs.withColumn("_key", F.col("doc_id").cast("long"))
    shared = small_side(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id").checkpoint(), 16)
    if shared.isEmpty():
        return own
    again = docs.join(shared, "doc_id", "left_semi").withColumn("_digest", F.xxhash64("doc_id", "text"))
    least = small_side(again.groupBy("doc_id").agg(F.min("_digest").alias("_least")).checkpoint(), 24)
    made = F.shiftrightunsigned("_digest", 2).bitwiseOR(F.lit(1 << 62))
    again = (again.join(least, "doc_id").withColumn("_key", F.when(F.col("_digest") == F.col("_least"), F.col("doc_id").cast("long")).otherwise(made))
             .drop("_digest", "_least").dropDuplicates(["_key"]))
    return own.join(shared, "doc_id", "left_anti").unionByName(again)


@frees_shuffle_files
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates, that with the smallest id, and repeated rows once."""
    own = _own_ids(docs)
    copies = near_dedup.near_duplicate_groups(own, id_column="_key").where("not kept").select(F.col("id").alias("_key"))
    return _without(own, copies).select(*docs.columns)


@frees_shuffle_files
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which at least one word in twenty is benchmark text."""
    keyed = docs.withColumn("_key", _row())
    found = decontamination.contamination(keyed.select(F.col("_key").alias("doc_id"), "text"), read_documents(spark, tables_dir, "benchmark"))
    return _without(keyed, found.where("contaminated").select(F.col("doc_id").alias("_key"))).select(*docs.columns)


@frees_shuffle_files
def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return packing.pack(docs, packing.default_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored ``documents`` table; returns the packed pieces."""
    docs = read_documents(spark, tables_dir)
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
