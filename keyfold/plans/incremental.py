"""Stored profile tables kept current by merging new records instead of recomputing.

The stored table holds, per person, each slot's latest record as a struct
led by its ``seq``, so merging is exact: a slot keeps whichever of the
stored and the new record has the higher ``seq`` (``greatest`` of the two
structs), which makes merges idempotent and independent of how new records
are split.  The table is log-structured: every merge writes the rows of the
people it touched into a new ``batch_id`` partition, and readers take each
person's row from the latest partition, so a merge never rewrites people it
did not touch.  The table is bucketed by person, so neither reading nor
merging shuffles the stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import FOLD, PROFILE_FIELDS, Preset
from keyfold.operators.fold import slot_condition, unmatched_condition
from keyfold.operators.latest import latest_records
from keyfold.operators.records import merge_logs
from keyfold.session import scratch_dir
from keyfold.sources.logs import read_logs

KEY = ["person_id"]


def slot_state(merged: DataFrame, preset: Preset = FOLD) -> DataFrame:
    """Per person: each slot's latest record as struct(seq, _del, fields...), and ``_other``."""
    df = merged.where(F.expr(preset.keep))
    aggs = [F.max_by(F.struct(F.col("seq"), F.col("is_delete").alias("_del"),
                              *[F.col(src).alias(out) for out, src in s.fields.items()]),
                     F.when(slot_condition(s), F.col("seq"))).alias(f"_s_{s.name}")
            for s in preset.slots]
    aggs.append(F.coalesce(F.bool_or(unmatched_condition(preset)), F.lit(False)).alias("_other"))
    return df.groupBy(*KEY).agg(*aggs)


def merge_state(stored: DataFrame, new: DataFrame, preset: Preset = FOLD) -> DataFrame:
    """The state of every person in ``new``, combined with what ``stored`` holds for them."""
    cols = [f"_s_{s.name}" for s in preset.slots] + ["_other"]
    old = stored.select(*KEY, *[F.col(c).alias(f"_old{c}") for c in cols])
    joined = new.join(old, KEY, "left")
    merged = [F.greatest(F.col(f"_s_{s.name}"), F.col(f"_old_s_{s.name}")).alias(f"_s_{s.name}")
              for s in preset.slots]
    other = (F.col("_other") | F.coalesce(F.col("_old_other"), F.lit(False))).alias("_other")
    return joined.select(*KEY, *merged, other)


def state_rows(state: DataFrame, preset: Preset = FOLD) -> DataFrame:
    """State plus the visible profile columns and ``is_delete`` (no row for the person)."""
    live = {s.name: F.col(f"_s_{s.name}").isNotNull() & ~F.col(f"_s_{s.name}._del") for s in preset.slots}
    exists = F.col("_other")
    for c in live.values():
        exists = exists | c
    fields = [F.when(live[s.name], F.col(f"_s_{s.name}.{f}")).alias(f) for s in preset.slots for f in s.fields]
    return state.select("*", *fields, (~exists).alias("is_delete"))


class ProfileTable:
    """A stored fold-profile table at ``path`` that accepts merges of later records.

    The table is registered in the session catalog, partitioned by
    ``batch_id`` and bucketed by ``person_id`` into ``buckets`` buckets
    (default: ``spark.sql.shuffle.partitions``).  Reading the latest row per
    person then needs no shuffle, and a merge shuffles only the new records
    to meet the stored buckets.  Give the ``name`` of a table that the catalog
    knows to open it and merge on; its bucket count must then be the same.
    """

    def __init__(self, spark: SparkSession, path: str, preset: Preset = FOLD, buckets: int | None = None,
                 name: str | None = None):
        self.spark, self.path, self.preset = spark, path, preset
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = name or f"keyfold_profiles_{uuid.uuid4().hex[:12]}"
        self._next = 0
        if name and spark.catalog.tableExists(name):
            self._next = spark.table(name).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] + 1

    def _state_columns(self) -> list[str]:
        return [f"_s_{s.name}" for s in self.preset.slots] + ["_other"]

    def _append(self, rows: DataFrame) -> None:
        (rows.withColumn("batch_id", F.lit(self._next).cast("long"))
             .write.mode("append" if self._next else "errorifexists")
             .partitionBy("batch_id").bucketBy(self.buckets, "person_id").sortBy("person_id")
             .option("path", self.path).saveAsTable(self.name))
        self._next += 1

    def create(self, merged: DataFrame) -> None:
        """Store the table built from ``merged`` as the first partition; fails if the table exists."""
        if self._next:
            raise ValueError(f"{self.name} exists already; merge into it")
        self._append(state_rows(slot_state(merged, self.preset), self.preset))

    def state(self) -> DataFrame:
        """Each person's slots from their latest partition."""
        stored = self.spark.table(self.name).select(*KEY, *self._state_columns(), "batch_id")
        return latest_records(stored, KEY, order="batch_id").select(*KEY, *self._state_columns())

    def merge(self, merged: DataFrame) -> None:
        """Merge later records in place: only the people they touch get a new row."""
        new = slot_state(merged, self.preset)
        rows = state_rows(merge_state(self.state(), new, self.preset), self.preset)
        self._append(rows)

    def read(self) -> DataFrame:
        stored = self.spark.table(self.name).select(*KEY, *PROFILE_FIELDS, "is_delete", "batch_id")
        latest = latest_records(stored, KEY, order="batch_id")
        return latest.where(~F.col("is_delete")).select(*KEY, *PROFILE_FIELDS)


def upsert_profiles_incremental(spark: SparkSession, tables_dir: str,
                                cut_seq: int = 4_000_000_000_000_000) -> DataFrame:
    """Build the stored table from records up to ``cut_seq``, merge the rest in, read it back."""
    merged = merge_logs(read_logs(spark, tables_dir))
    table = ProfileTable(spark, scratch_dir(spark, "profile_table"))
    table.create(merged.where(F.col("seq") <= F.lit(cut_seq)))
    table.merge(merged.where(F.col("seq") > F.lit(cut_seq)))
    return table.read()
