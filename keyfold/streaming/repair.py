"""Reading the live fold's saved state, and repairing a stored profile table by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import FOLD, PROFILE_FIELDS, Preset
from keyfold.operators.fold import FoldSpec
from keyfold.plans.stored import KEY, append_batch, current, last_batch, write_snapshot
from keyfold.session import scratch_dir
from keyfold.sources.logs import PROFILE_BATCHES_DDL, read_table
from keyfold.streaming.jobs import run_profiles


def live_profiles(spark: SparkSession, out_dir: str, preset: Preset = FOLD) -> DataFrame:
    """The profiles in the saved state of :func:`keyfold.streaming.jobs.run_profiles`, as of its last finished micro-batch.

    The state holds, per person, each slot's latest record and its position, in
    the order in which the fold lists its aggregates.
    """
    spec = FoldSpec(preset)
    parts = [f"`_f_{s.name}`: struct<_del: boolean, {', '.join(f'{f}: string' for f in s.fields)}>, `_at_{s.name}`: bigint" for s in preset.slots]
    if preset.unmatched_creates_row:
        parts.append("_f__other: boolean")
    state = spark.read.format("statestore").load(f"{out_dir}/_checkpoints/profiles")
    held = state.select(F.col("key.person_id").alias("person_id"), F.col("value").cast(f"struct<{', '.join(parts)}>").alias("v"))
    return held.select("person_id", "v.*").where(spec.exists()).select(*KEY, *spec.fields())


def profile_repairs(live: DataFrame, stored: DataFrame) -> DataFrame:
    """(person_id, change, fields...) of everyone whose profiles differ: ``added``, ``deleted`` or ``changed``, with the live fields."""
    side = lambda df, name: df.select(*KEY, F.struct(*PROFILE_FIELDS).alias(name))
    both = side(live, "live").join(side(stored, "stored"), KEY, "full_outer").where(~F.col("live").eqNullSafe(F.col("stored")))
    change = F.when(F.col("stored").isNull(), "added").when(F.col("live").isNull(), "deleted").otherwise("changed")
    return both.select(*KEY, change.alias("change"), *[F.col(f"live.{f}").alias(f) for f in PROFILE_FIELDS])


def repair(spark: SparkSession, out_dir: str, path: str) -> DataFrame:
    """Bring the stored table at ``path`` in line with the live fold in ``out_dir``; returns the repairs.

    They are stored as the table's next batch, deletions included.  Without a
    difference nothing is written.
    """
    stored = spark.read.schema(PROFILE_BATCHES_DDL).parquet(path)
    repairs = profile_repairs(live_profiles(spark, out_dir), current(stored)).checkpoint()
    if not repairs.isEmpty():
        append_batch(repairs.withColumn("is_delete", F.col("change") == "deleted"), path, last_batch(stored) + 1)
    return repairs


def repair_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the logs as a stream, and repair a copy of the stored ``profile_batches`` table by its state."""
    out, path = scratch_dir(spark, "live_profiles"), scratch_dir(spark, "repaired_profiles")
    run_profiles(spark, tables_dir, out, FOLD)
    write_snapshot(read_table(spark, tables_dir, "profile_batches"), path)
    return repair(spark, out, path)
