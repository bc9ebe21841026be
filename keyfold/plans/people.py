"""Repairs of the logs themselves: people split over several ids, and people who were deleted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import normal_id
from keyfold.model import FOLD, LOG_DDL, LOG_TABLES, PROFILE_FIELDS
from keyfold.operators.fold import fold_by_key
from keyfold.operators.latest import latest_records
from keyfold.operators.records import distinct_records, merge_logs, rekey
from keyfold.session import scratch_dir
from keyfold.sources.logs import read_logs, read_table, table_path

KEY = ["person_id"]


def write_logs(logs: Mapping[str, DataFrame], out_dir: str) -> None:
    """Store the three logs as tables in ``out_dir``, one row per record."""
    for kind, log in logs.items():
        columns = [c.split()[0] for c in LOG_DDL[kind].split(", ")]
        distinct_records(log.select(*columns)).write.parquet(table_path(out_dir, LOG_TABLES[kind]))


def merge_people(logs: Mapping[str, DataFrame], out_dir: str) -> None:
    """Give all ids with one normal form to one person.

    Writes to ``out_dir`` the re-keyed logs, ``person_ids`` (the map from
    ``original_id`` to ``person_id``), and ``profiles`` keyed by the new id with
    ``merged_ids``, the number of original ids.
    """
    spark = next(iter(logs.values())).sparkSession
    ids = [log.select(F.col("person_id").alias("original_id")) for log in logs.values()]
    (ids[0].unionByName(ids[1]).unionByName(ids[2]).distinct().withColumn("person_id", normal_id(F.col("original_id")))
     .write.parquet(f"{out_dir}/person_ids"))
    write_logs({kind: rekey(log, person_id=normal_id(F.col("person_id"))) for kind, log in logs.items()}, out_dir)
    merged_ids = spark.read.parquet(f"{out_dir}/person_ids").groupBy(*KEY).agg(F.count(F.lit(1)).alias("merged_ids"))
    (fold_by_key(merge_logs(read_logs(spark, out_dir)), KEY, FOLD).join(merged_ids, KEY)
     .select(*KEY, "merged_ids", *PROFILE_FIELDS).write.parquet(f"{out_dir}/profiles"))


def merge_split_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile for all ids that differ only by case or outer white space."""
    out = scratch_dir(spark, "merged_people")
    merge_people(read_logs(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/profiles")


def purge_people(logs: Mapping[str, DataFrame], people: DataFrame, out_dir: str) -> None:
    """Write the logs to ``out_dir`` without any record of ``people`` (person_id, each once).

    ``purged`` there is the receipt: records removed per person and log.
    """
    write_logs({kind: log.join(people, KEY, "left_anti") for kind, log in logs.items()}, out_dir)
    removed = distinct_records(merge_logs(logs).select("kind", "seq", "person_id")).join(people, KEY, "left_semi")
    removed.groupBy(*KEY, "kind").agg(F.count(F.lit(1)).alias("records")).write.parquet(f"{out_dir}/purged")


def deleted_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(person_id) of everyone whose last row in the stored ``profile_batches`` is a deletion."""
    stored = read_table(spark, tables_dir, "profile_batches").select(*KEY, "batch_id", "is_delete")
    return latest_records(stored, KEY, order="batch_id").where("is_delete").select(*KEY)


def purge_deleted_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that remain once everyone whose stored profile is a deletion has left all three logs."""
    out = scratch_dir(spark, "purged_logs")
    purge_people(read_logs(spark, tables_dir), deleted_people(spark, tables_dir), out)
    return merge_logs(read_logs(spark, out))
