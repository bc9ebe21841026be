"""Jobs on a profile table that earlier runs stored, one partition per merge.

Each row is a person's whole profile after that merge, or its deletion; the
row in the highest ``batch_id`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import FOLD, PROFILE_FIELDS
from keyfold.operators.latest import latest_records
from keyfold.operators.records import merge_logs
from keyfold.plans.incremental import KEY, slot_state
from keyfold.session import scratch_dir
from keyfold.sources.logs import PROFILE_BATCHES_DDL, read_logs, read_table

COLUMNS = [*KEY, "is_delete", *PROFILE_FIELDS]


def current(stored: DataFrame) -> DataFrame:
    """The profiles that a stored table holds now."""
    latest = latest_records(stored.select("batch_id", *COLUMNS), KEY, order="batch_id")
    return latest.where(~F.col("is_delete")).select(*KEY, *PROFILE_FIELDS)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one merge as its own partition; writing it again replaces it."""
    (rows.select(*COLUMNS, F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def last_batch(stored: DataFrame) -> int:
    return stored.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]


def write_snapshot(stored: DataFrame, path: str) -> None:
    """Store the current profiles at ``path`` as one partition with the number of the last batch.

    Later merges continue there, so readers of ``path`` scan the snapshot and what came after it.
    """
    append_batch(current(stored).withColumn("is_delete", F.lit(False)), path, last_batch(stored))


def merged_profiles(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The new rows of every person that ``records``, arrived after the stored ones, touch.

    A slot with a new record takes its payload, even null; other slots keep the
    stored value.  Tombstones are ignored.
    """
    old = current(stored).select(*KEY, *[F.col(f).alias(f"_old_{f}") for f in PROFILE_FIELDS])
    fields = [F.when(F.col(f"_s_{s.name}").isNotNull(), F.col(f"_s_{s.name}.{f}")).otherwise(F.col(f"_old_{f}")).alias(f)
              for s in FOLD.slots for f in s.fields]
    return slot_state(records, FOLD).join(old, KEY, "left").select(*KEY, F.lit(False).alias("is_delete"), *fields)


def resume(spark: SparkSession, path: str, records: DataFrame) -> None:
    """Open the stored table at ``path`` and merge later records in as its next batch."""
    stored = spark.read.schema(PROFILE_BATCHES_DDL).parquet(path)
    append_batch(merged_profiles(stored, records), path, last_batch(stored) + 1)


def profile_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored ``profile_batches`` table into one snapshot partition and read it back."""
    path = scratch_dir(spark, "profile_snapshot")
    write_snapshot(read_table(spark, tables_dir, "profile_batches"), path)
    return current(spark.read.schema(PROFILE_BATCHES_DDL).parquet(path))


def resume_profile_table(spark: SparkSession, tables_dir: str, from_seq: int = 4_000_000_000_000_000) -> DataFrame:
    """Carry the stored ``profile_batches`` table on with the log records after ``from_seq``.

    The stored table is not changed: its snapshot goes to a new place, and the
    merge continues there.
    """
    path = scratch_dir(spark, "profile_table")
    write_snapshot(read_table(spark, tables_dir, "profile_batches"), path)
    resume(spark, path, merge_logs(read_logs(spark, tables_dir)).where(F.col("seq") > F.lit(from_seq)))
    return current(spark.read.schema(PROFILE_BATCHES_DDL).parquet(path))
