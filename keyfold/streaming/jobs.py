"""Streaming jobs: each reads its inputs as streams and runs until the available input is done.

Every job takes an output folder; its sinks and checkpoints live below it,
so running the job again resumes from the checkpoint and picks up only new
input.  ``options`` are passed to the stream sources (for example
``maxFilesPerTrigger``) and ``available_now`` chooses between processing
what is there and stopping, or running on a processing-time trigger.
Jobs whose rows depend on earlier records also take ``records_per_batch``: they
then read the logs in arrival order, about so many records at a time, whatever
the order of the files, and stop when the stored records are done.  A job
keeps to one of the two ways, since its checkpoint belongs to it.
Readers (``read_*``) return the current content of what a job wrote.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import FOLD, JOIN, KINDS, LOG_TABLES, MERGED_COLUMNS, PROFILE_FIELDS, Preset
from keyfold.operators.fold import FoldSpec
from keyfold.operators.records import distinct_records, merge_logs
from keyfold.plans.audit import log_json
from keyfold.plans.history import ROUTED_COLUMNS, routed_directly
from keyfold.plans.ingest import RECORD_COLUMNS, Positions, append_batch_requests, read_requests, validated
from keyfold.plans.wire import DECODED_ORDER, MERGED_TOPIC
from keyfold.sources.logs import read_logs, read_table, read_written, table_path
from keyfold.sources.positions import run_in_order
from keyfold.sources.wire import decode_records, load_registry
from keyfold.streaming.changes import PHONES, batch_changes, changes_sink
from keyfold.streaming.sinks import materialize, read_upserts, run_until_done, write_batch_partition

PERSON = ["person_id"]
#: Records that a job reading in arrival order takes at a time, unless told otherwise.
RECORDS_PER_BATCH = 50_000_000


def _trigger(writer, available_now: bool, interval: str = "10 seconds"):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _run_upserts(df: DataFrame, out_dir: str, name: str, finish, available_now: bool, wait: bool = True, keys=PERSON):
    return materialize(df, f"{out_dir}/{name}", f"{out_dir}/_checkpoints/{name}", finish,
                       available_now, wait=wait, keys=keys)


def _run_append(df: DataFrame, out_dir: str, name: str, available_now: bool, partition_by=(), wait: bool = True):
    w = (df.writeStream.outputMode("append").format("parquet")
           .option("path", f"{out_dir}/{name}")
           .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = _trigger(w, available_now).start()
    if available_now and wait:
        run_until_done(q)
    return q


def _together(queries: list, available_now: bool) -> list:
    """Wait for queries that were started side by side (when they stop on their own)."""
    if available_now:
        for q in queries:
            run_until_done(q)
    return queries


def merged_stream(spark: SparkSession, tables_dir: str, options: Mapping[str, str] | None = None) -> DataFrame:
    return merge_logs(read_logs(spark, tables_dir, streaming=True, **(options or {})))


def run_batches(spark: SparkSession, tables_dir: str, write, checkpoint: str, options=None, available_now=True,
                records_per_batch: int | None = None):
    """Call ``write(batch, batch_id)`` for the records of the three logs, file by file or in arrival order."""
    if records_per_batch:
        return run_in_order(merge_logs(read_logs(spark, tables_dir)), "seq", records_per_batch, write, checkpoint)
    q = _trigger(merged_stream(spark, tables_dir, options).writeStream.foreachBatch(write)
                 .option("checkpointLocation", checkpoint), available_now).start()
    if available_now:
        run_until_done(q)
    return q


# -- Merged log ----------------------------------------------------------------------

def run_merge_logs(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True):
    """Append every distinct record of the three logs to the mixed log, partitioned by person.

    Copies (same ``seq``) are told by what is written already, so no state
    grows with the log, and a copy arriving in a later batch is dropped too.
    """
    return _run_changes(merged_stream(spark, tables_dir, options), out_dir, "merged_log", _distinct, available_now)


def _distinct(batch: DataFrame, batch_id: int, held: list[DataFrame]) -> DataFrame:
    return distinct_records(batch)


def read_merged_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, f"{out_dir}/merged_log", MERGED_COLUMNS)


# -- Profiles ------------------------------------------------------------------------

def fold_updates(stream: DataFrame, preset: Preset, keys=PERSON, order="seq") -> tuple[DataFrame, FoldSpec]:
    spec = FoldSpec(preset, "_f", order=order)
    return stream.where(F.expr(preset.keep)).groupBy(*keys).agg(*spec.aggregates()), spec


def _profile_rows(spec: FoldSpec, keys=PERSON):
    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(*keys, *spec.fields(), (~spec.exists()).alias("is_delete"))
    return finish


def run_profiles(spark: SparkSession, tables_dir: str, out_dir: str, preset: Preset, options=None,
                 available_now=True, with_merged_log=False):
    """Keep a profile table current as records stream in; emits upserts and deletions by person.

    One update-mode aggregate per person with a latest record per slot.  A
    lower ``seq`` arriving later never wins, copies change nothing, and the
    state never expires, so no record is dropped as late.
    """
    updates, spec = fold_updates(merged_stream(spark, tables_dir, options), preset)
    queries = [_run_upserts(updates, out_dir, "profiles", _profile_rows(spec), available_now, wait=False)]
    if with_merged_log:
        queries.append(_run_changes(merged_stream(spark, tables_dir, options), out_dir, "merged_log", _distinct,
                                    available_now, wait=False))
    return _together(queries, available_now)


def read_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserts(spark, f"{out_dir}/profiles", PERSON, PROFILE_FIELDS, levelled=True)


def run_pivot_phones(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True):
    """Keep each person's latest cell and landline numbers current; phone tombstones are ignored."""
    phones = read_logs(spark, tables_dir, streaming=True, **(options or {}))["phone"].where(~F.col("is_delete"))
    agg = phones.groupBy(*PERSON).agg(*[
        F.max_by(F.struct("seq", "phone_number"), F.when(F.col("type") == t, F.col("seq"))).alias(c)
        for c, t in (("_cell", "CELL"), ("_land", "LANDLINE"))])

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(*PERSON, F.col("_cell.phone_number").alias("cell_number"),
                            F.col("_land.phone_number").alias("landline_number"))
    return _run_upserts(agg, out_dir, "phones", finish, available_now)


def read_pivot_phones(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserts(spark, f"{out_dir}/phones", PERSON, ["cell_number", "landline_number"], deletions=False, levelled=True)


LATEST_KEYS = ["kind", "person_id", "type"]
LATEST_FIELDS = ["seq", "address", "phone_number", "first_name", "last_name", "ts"]


def run_latest_by_key(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True):
    """Keep the latest record of every log key current; a tombstone emits a deletion of the key."""
    merged = merged_stream(spark, tables_dir, options)
    agg = merged.groupBy(*LATEST_KEYS).agg(
        F.max_by(F.struct("is_delete", *LATEST_FIELDS), F.col("seq")).alias("_r"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(*LATEST_KEYS, *[F.col(f"_r.{c}").alias(c) for c in LATEST_FIELDS],
                            F.col("_r.is_delete").alias("is_delete"))
    return _run_upserts(agg, out_dir, "latest", finish, available_now, keys=LATEST_KEYS)


def read_latest_by_key(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserts(spark, f"{out_dir}/latest", LATEST_KEYS, LATEST_FIELDS, levelled=True).select(
        "kind", "person_id", "type", "seq", "address", "phone_number", "first_name", "last_name", "ts")


# -- Exports -------------------------------------------------------------------------

def run_export_json_tail(spark: SparkSession, tables_dir: str, out_dir: str,
                         after_seq: int = 4_000_000_000_000_000, options=None, available_now=True):
    """Emit every record after ``after_seq`` once as JSON key and value text."""
    merged = merged_stream(spark, tables_dir, options).where(F.col("seq") > F.lit(after_seq))
    return _run_changes(merged, out_dir, "json", lambda batch, *_: log_json(distinct_records(batch)), available_now)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, f"{out_dir}/json", ["kind", "seq", "key_json", "value_json"])


# -- Requests ------------------------------------------------------------------------

INGESTED = ("kind", "request_id", "person_id", "type", "address", "phone_number", "first_name", "last_name")


def run_ingest_requests(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True):
    """Append accepted requests to the three logs in ``out_dir`` and rejects beside them, exactly once.

    Each micro-batch goes through :func:`keyfold.plans.ingest.append_batch_requests`,
    which leaves out requests that a broken-off run of the batch appended.
    """
    parts = [read_requests(spark, tables_dir, k, streaming=True, **(options or {})).withColumn("kind", F.lit(k))
             for k in KINDS]

    positions = Positions(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch_requests(batch, out_dir, positions)

    q = _trigger(parts[0].unionByName(parts[1]).unionByName(parts[2]).writeStream.foreachBatch(write)
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/requests"), available_now).start()
    if available_now:
        run_until_done(q)
    return q


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log records that came from requests, with the request each came from."""
    null = F.lit(None).cast("string")
    parts = []
    for k in KINDS:
        own = RECORD_COLUMNS[k]
        log = read_written(spark, table_path(out_dir, LOG_TABLES[k]), own).where(F.col("request_id").isNotNull())
        parts.append(log.select(F.lit(k).alias("kind"), *[F.col(c) if c in own else null.alias(c) for c in INGESTED[1:]]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_reject_summary(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True):
    """Keep reject counts per endpoint and reason current; counts live in the checkpointed state."""
    parts = [validated(read_requests(spark, tables_dir, k, streaming=True, **(options or {})), k)
             .select(F.lit(k).alias("kind"), F.explode("reasons").alias("reason")) for k in KINDS]
    reasons = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = reasons.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("requests"))
    return _run_upserts(counts, out_dir, "reject_counts", None, available_now, keys=["kind", "reason"])


def read_reject_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upserts(spark, f"{out_dir}/reject_counts", ["kind", "reason"], ["requests"], deletions=False, levelled=True)


# -- Wire records --------------------------------------------------------------------

def _wire_stream(spark: SparkSession, tables_dir: str, options=None) -> tuple[DataFrame, dict]:
    schemas, _ = load_registry(read_table(spark, tables_dir, "schema_registry"))
    return read_table(spark, tables_dir, "wire_records", streaming=True, **(options or {})), schemas


def run_decode_wire(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True):
    """Decode broker records as they arrive: all rows to ``decoded``, undecodable ones with bytes to ``rejects``."""
    wire, schemas = _wire_stream(spark, tables_dir, options)
    distinct = wire.dropDuplicates(["topic", "partition", "offset"])
    decoded = decode_records(distinct, schemas, keep_frames=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_partition(batch.select(*DECODED_ORDER), batch_id, f"{out_dir}/decoded")
        write_batch_partition(batch.where(~F.col("ok")), batch_id, f"{out_dir}/rejects")
        batch.unpersist()

    q = _trigger(decoded.writeStream.foreachBatch(write)
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/decoded"), available_now).start()
    if available_now:
        run_until_done(q)
    return q


def read_decoded(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, f"{out_dir}/decoded", DECODED_ORDER)


def run_profiles_from_wire(spark: SparkSession, tables_dir: str, out_dir: str, options=None, available_now=True):
    """Fold profiles straight from the merged topic; undecodable records are written apart."""
    wire, schemas = _wire_stream(spark, tables_dir, options)
    decoded = decode_records(wire.where(F.col("topic") == MERGED_TOPIC), schemas, keep_frames=True)
    usable = (decoded.where(F.col("ok") & ~F.col("is_delete"))
                     .withColumn("_pos", F.struct("partition", "offset")))
    updates, spec = fold_updates(usable, FOLD, order="_pos")
    bad = decoded.where(~F.col("ok"))
    return _together([_run_upserts(updates, out_dir, "profiles", _profile_rows(spec), available_now, wait=False),
                      _run_append(bad, out_dir, "rejects", available_now, wait=False)], available_now)


# -- Registered stream queries: run on the stored tables, return what the sink holds --

def _scratch(spark: SparkSession, name: str) -> str:
    from keyfold.session import scratch_dir
    return scratch_dir(spark, name)


def stream_profiles_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold profiles maintained by a stream over the three logs (merged log written too)."""
    out = _scratch(spark, "stream_profiles_by_fold")
    run_profiles(spark, tables_dir, out, FOLD, with_merged_log=True)
    return read_profiles(spark, out)


def stream_profiles_by_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join profiles maintained by a stream, people with no live side deleted."""
    out = _scratch(spark, "stream_profiles_by_join")
    run_profiles(spark, tables_dir, out, JOIN)
    return read_profiles(spark, out)


def stream_pivot_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_pivot_phones")
    run_pivot_phones(spark, tables_dir, out)
    return read_pivot_phones(spark, out)


def stream_latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_latest_by_key")
    run_latest_by_key(spark, tables_dir, out)
    return read_latest_by_key(spark, out)


def stream_merge_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_merge_logs")
    run_merge_logs(spark, tables_dir, out)
    return read_merged_log(spark, out)


def stream_export_json_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_export_json_tail")
    run_export_json_tail(spark, tables_dir, out)
    return read_export(spark, out)


def stream_ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_ingest_requests")
    run_ingest_requests(spark, tables_dir, out)
    return read_ingested(spark, out)


def stream_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_reject_summary")
    run_reject_summary(spark, tables_dir, out)
    return read_reject_summary(spark, out)


def stream_decode_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_decode_wire_records")
    run_decode_wire(spark, tables_dir, out)
    return read_decoded(spark, out)


def stream_profiles_from_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_profiles_from_wire")
    run_profiles_from_wire(spark, tables_dir, out)
    return read_profiles(spark, out)


# -- Live changelogs and routing -------------------------------------------------------

def _run_changes(merged: DataFrame, out_dir: str, name: str, rows, available_now: bool, inner=(), wait: bool = True):
    """Append ``rows(batch, batch_id, held)`` of every micro-batch to the log ``name``."""
    q = _trigger(merged.writeStream.foreachBatch(changes_sink(f"{out_dir}/{name}", rows, inner))
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"), available_now).start()
    if available_now and wait:
        run_until_done(q)
    return q


def _run_ordered_changes(spark: SparkSession, tables_dir: str, out_dir: str, name: str, rows, options, available_now: bool,
                         records_per_batch: int | None, inner=()):
    """Append ``rows(batch, batch_id, held)``, which depend on earlier records, to the log ``name``."""
    return run_batches(spark, tables_dir, changes_sink(f"{out_dir}/{name}", rows, inner), f"{out_dir}/_checkpoints/{name}",
                       options, available_now, records_per_batch)


def run_profile_changes(spark: SparkSession, tables_dir: str, out_dir: str, preset: Preset, options=None,
                        available_now=True, records_per_batch: int | None = None):
    """Append the profile after every accepted record (deletions for the join preset), person-partitioned."""
    def rows(batch: DataFrame, batch_id: int, held: list[DataFrame]) -> DataFrame:
        return batch_changes(batch, preset, f"{out_dir}/slots", batch_id, held)
    return _run_ordered_changes(spark, tables_dir, out_dir, "changes", rows, options, available_now, records_per_batch)


def read_changes(spark: SparkSession, out_dir: str, preset: Preset) -> DataFrame:
    """The changelog; only the join preset has deletions, and a column that flags them."""
    flag = ["is_delete"] if preset is JOIN else []
    return read_written(spark, f"{out_dir}/changes", ["seq", "person_id", "ts", *flag, *PROFILE_FIELDS])


def run_route_to_person_topics(spark: SparkSession, tables_dir: str, out_dir: str, options=None,
                               available_now=True, records_per_batch: int | None = None):
    """Route the three logs into the four person-keyed logs as records stream in.

    HOME, OFFICE and name records pass through (copies dropped); each phone
    record carries the person's phone aggregate right after it.  All four
    logs share one partition count and are partitioned by person.
    """
    def rows(batch: DataFrame, batch_id: int, held: list[DataFrame]) -> DataFrame:
        phones = batch_changes(batch, PHONES, f"{out_dir}/slots", batch_id, held)
        return routed_directly(batch).unionByName(
            phones.drop("ts").withColumn("target", F.lit("phone")), allowMissingColumns=True)
    return _run_ordered_changes(spark, tables_dir, out_dir, "routed", rows, options, available_now, records_per_batch, ["target"])


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_written(spark, f"{out_dir}/routed", ROUTED_COLUMNS)


def stream_profile_changes_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fold profile after every accepted record, appended live."""
    out = _scratch(spark, "stream_profile_changes_by_fold")
    run_profile_changes(spark, tables_dir, out, FOLD)
    return read_changes(spark, out, FOLD)


def stream_profile_changes_by_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join profile or a deletion after every record that reaches the joins, appended live."""
    out = _scratch(spark, "stream_profile_changes_by_join")
    run_profile_changes(spark, tables_dir, out, JOIN)
    return read_changes(spark, out, JOIN)


def replay_profile_changes(spark: SparkSession, tables_dir: str, records_per_batch: int = RECORDS_PER_BATCH) -> DataFrame:
    """The fold profile after every accepted record, from stored logs read in arrival order, a bounded number at a time."""
    out = _scratch(spark, "replay_profile_changes")
    run_profile_changes(spark, tables_dir, out, FOLD, records_per_batch=records_per_batch)
    return read_changes(spark, out, FOLD)


def stream_route_to_person_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _scratch(spark, "stream_route_to_person_topics")
    run_route_to_person_topics(spark, tables_dir, out)
    return read_routed(spark, out)


def materialize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored latest-row profile table kept by the streaming fold, read back after the input is done.

    Each micro-batch's upserts go to their own partition (replays rewrite it),
    the checkpoint resumes the fold after a stop, and the reader takes each
    person's row from the latest batch.
    """
    out = _scratch(spark, "materialize_profiles")
    run_profiles(spark, tables_dir, out, FOLD)
    return read_profiles(spark, out)
