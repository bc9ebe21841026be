"""Streams that keep stored tables current: compacted logs, profiles from requests, published frames.

Like the other streaming jobs, each takes an output folder for its tables and
checkpoints, and resumes there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import FOLD, JOIN, KINDS, LOG_DDL, LOG_KEYS, LOG_TABLES, MERGED_COLUMNS
from keyfold.operators.fold import fold_by_key
from keyfold.operators.latest import compact_log, latest_records
from keyfold.operators.records import merge_logs
from keyfold.plans.ingest import Positions, append_batch_requests, last_position, read_requests
from keyfold.plans.profiles import COMPACTION_AS_OF, RETENTION
from keyfold.plans.requested import KEY, accepted_records
from keyfold.plans.stored import COLUMNS, append_batch, current, merged_profiles
from keyfold.plans.wire import published_frames
from keyfold.session import scratch_dir
from keyfold.sources.kafka import write_topic
from keyfold.sources.logs import read_logs, read_written
from keyfold.streaming.changes import PHONES, SNAPSHOT_EVERY, batch_changes
from keyfold.streaming.jobs import _run_ordered_changes, _trigger, run_batches
from keyfold.streaming.sinks import read_live, run_until_done, write_batch_partition, write_levelled


def _run_batches(df: DataFrame, write, checkpoint: str, available_now: bool):
    q = _trigger(df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now).start()
    if available_now:
        run_until_done(q)
    return q


# -- Compacted logs --------------------------------------------------------------------

def _log_columns(kind: str) -> list[str]:
    return [c.split()[0] for c in LOG_DDL[kind].split(", ")]


def _compacted_parts(spark: SparkSession, out_dir: str, kind: str, upto: int | None = None) -> DataFrame:
    """What counts of a compacted log: the last whole snapshot (before batch ``upto``) and the batches after it."""
    stored = read_written(spark, f"{out_dir}/{LOG_TABLES[kind]}", [*_log_columns(kind), "batch_id"])
    last = stored.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0] if upto is None else max(0, upto - 1)
    return stored.where(F.col("batch_id").between(last // SNAPSHOT_EVERY * SNAPSHOT_EVERY, last)).drop("batch_id")


def run_compact_logs(spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.datetime = COMPACTION_AS_OF,
                     retention: dt.timedelta = RETENTION, options=None, available_now=True,
                     records_per_batch: int | None = None):
    """Keep each log compacted in its own folder: the last record of every key, one partition per micro-batch.

    Every so many micro-batches a partition holds the whole compacted log,
    without tombstones that have expired, and older partitions are not read
    again.  Input comes in rising ``seq`` ranges, so a value whose tombstone
    expired never returns.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for kind in KINDS:
            new = batch.where(F.col("kind") == kind).select(*_log_columns(kind))
            if batch_id and batch_id % SNAPSHOT_EVERY == 0:
                whole = new.unionByName(_compacted_parts(batch.sparkSession, out_dir, kind, batch_id))
                kept = compact_log(whole, LOG_KEYS[kind], as_of, retention)
            else:
                kept = latest_records(new, LOG_KEYS[kind])
            write_batch_partition(kept, batch_id, f"{out_dir}/{LOG_TABLES[kind]}")
        batch.unpersist()

    return run_batches(spark, tables_dir, write, f"{out_dir}/_checkpoints/compacted", options, available_now, records_per_batch)


def read_compacted_logs(spark: SparkSession, out_dir: str, as_of: dt.datetime = COMPACTION_AS_OF,
                        retention: dt.timedelta = RETENTION) -> DataFrame:
    """The three compacted logs as they stand, tagged by kind."""
    logs = {k: compact_log(_compacted_parts(spark, out_dir, k), LOG_KEYS[k], as_of, retention) for k in KINDS}
    return merge_logs(logs).select(*MERGED_COLUMNS)


def stream_compact_contact_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted logs kept by a stream over the three logs."""
    out = scratch_dir(spark, "stream_compact_contact_logs")
    run_compact_logs(spark, tables_dir, out)
    return read_compacted_logs(spark, out)


# -- Profiles from requests ------------------------------------------------------------

def run_profiles_from_requests(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True):
    """Append requests to the logs in ``out_dir`` as they arrive and update the profiles of the people they name.

    The first start stores the profiles that the logs in ``tables_dir`` give;
    each micro-batch then adds a partition with the profiles it changed.
    Micro-batches follow (received_at, request_id).  ``out_dir`` may be
    ``tables_dir`` itself.
    """
    path = f"{out_dir}/profiles"
    positions = Positions(spark, out_dir, last_position(spark, tables_dir))
    if read_written(spark, path, ["batch_id"]).where("batch_id = 0").isEmpty():
        first = fold_by_key(merge_logs(read_logs(spark, tables_dir)), KEY, FOLD)
        append_batch(first.withColumn("is_delete", F.lit(False)), path, 0)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        requests = {k: batch.where(F.col("kind") == k).drop("kind") for k in KINDS}
        append_batch_requests(batch, out_dir, positions)
        records = accepted_records(requests)
        stored = read_live(batch.sparkSession, path, COLUMNS, batch_id)
        touched = stored.join(records.select(*KEY).distinct(), KEY, "left_semi")
        write_levelled(merged_profiles(touched, records), batch_id + 1, path, KEY)
        batch.unpersist()

    parts = [read_requests(spark, tables_dir, k, streaming=True, **(options or {})).withColumn("kind", F.lit(k))
             for k in KINDS]
    return _run_batches(parts[0].unionByName(parts[1]).unionByName(parts[2]), write,
                        f"{out_dir}/_checkpoints/profiles_from_requests", available_now)


def read_requested_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    return current(read_live(spark, f"{out_dir}/profiles", COLUMNS))


def stream_profiles_from_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles kept current by a stream over the three request tables."""
    out = scratch_dir(spark, "stream_profiles_from_requests")
    run_profiles_from_requests(spark, tables_dir, out)
    return read_requested_profiles(spark, out)


# -- Published frames ------------------------------------------------------------------

def run_publish_person_records(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True,
                               bootstrap_servers: str | None = None, records_per_batch: int | None = None):
    """Publish profile changes and phone aggregates as framed records, partitioned by person.

    With ``bootstrap_servers`` the records also go to the broker's topics, each
    person's in ``seq`` order; a replayed micro-batch sends them there again.
    """
    def rows(batch: DataFrame, batch_id: int, held: list[DataFrame]) -> DataFrame:
        frames = published_frames(batch_changes(batch, JOIN, f"{out_dir}/profile_slots", batch_id, held),
                                  batch_changes(batch, PHONES, f"{out_dir}/phone_slots", batch_id, held))
        if bootstrap_servers:
            write_topic(frames.repartition("person_id").sortWithinPartitions("seq"), bootstrap_servers)
        return frames
    return _run_ordered_changes(spark, tables_dir, out_dir, "published", rows, options, available_now, records_per_batch)


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, f"{out_dir}/published", ["topic", "seq", "key", "value"])


def stream_publish_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The framed records that a stream over the three logs publishes."""
    out = scratch_dir(spark, "stream_publish_person_records")
    run_publish_person_records(spark, tables_dir, out)
    return read_published(spark, out)
