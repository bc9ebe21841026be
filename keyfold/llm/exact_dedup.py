"""Exact duplicates by skew-safe combining, comparing whole texts at every stage.

A digest first tells which texts can have a copy at all, so only those are
shuffled.  Copies are then combined three times: within each input partition
(partial aggregation), within each salted share of a digest, and over the
shares.  A text that a third of the corpus repeats costs one row per
partition and share, never one group in one task.  To mark the copies, a
large group is dealt to many tasks and its one result row is copied to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents, small_side
from keyfold.session import ensure_checkpoint_dir

SALTS = 16
#: Copies of one text that a task marks on average, in groups larger than that.
COPIES_PER_SHARE = 1000


def exact_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row.

    Rows are equal when their texts are identical; a null text equals an empty
    one.  Of equal rows the one with the largest id stays.  Rows that repeat an
    id count as copies like any others, and all rows with the winning id are
    marked ``kept``.  Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.sha2("text", 256))
    repeated = small_side(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                          .select("digest", F.ceil(F.col("n") / COPIES_PER_SHARE).alias("parts")).checkpoint(), 100)

    copies = texts.join(repeated, "digest").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    shares = (copies.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))).groupBy("digest", "salt", "text")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.first("parts").alias("parts")))
    winners = (shares.groupBy("digest", "text")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.first("parts").alias("parts"))
               .checkpoint())

    dealt = winners.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    grouped = copies.join(dealt, ["digest", "part", "text"]).select("id", "keep_id", "group_size", "digest")
    single = texts.join(repeated, "digest", "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return grouped.union(single).select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                                        F.col("digest").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-duplicate groups of the whole ``documents`` table."""
    return exact_duplicate_groups(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
