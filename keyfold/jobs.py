"""Standalone jobs: read the stored tables from an input folder, write results to an output folder.

Run one with ``python -m keyfold.jobs NAME --input DIR --output DIR``.  Each
job writes the tables a data team would keep, not only its final answer:
the profile jobs also write the person-keyed logs they build, the ingest
jobs write log records and rejects apart, and so on.  Outputs are Parquet
folders named after what they hold; person-keyed logs are partitioned by a
hash of the person, so every log shares one partition layout.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import KINDS
from keyfold.operators.records import distinct_records, merge_logs
from keyfold.plans import audit, clusters, history, incremental, ingest, layout, lookup, people, profiles, requested, wire
from keyfold.session import ensure_checkpoint_dir
from keyfold.sources.logs import read_logs, read_table, write_keyed_log
from keyfold.streaming import jobs as streams
from keyfold.streaming import repair
from keyfold.streaming import stored as stored_streams



def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def run_profiles_by_fold(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Fold strategy: write the merged person-keyed log and the profile table."""
    logs = read_logs(spark, input_dir)
    write_keyed_log(distinct_records(merge_logs(logs)), f"{output_dir}/merged_log", mode="errorifexists")
    merged = spark.read.parquet(f"{output_dir}/merged_log").drop("partition")
    folded = profiles.fold_by_key(merged, ["person_id"], profiles.FOLD)
    _write(folded, f"{output_dir}/profiles")


def run_profiles_by_join(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Join strategy: write HOME, OFFICE and name records re-keyed by person, the phone
    aggregate, and the profile table joined from the latest-value tables."""
    logs = read_logs(spark, input_dir)
    routed = history.routed_records(merge_logs(logs))
    for target in ("home_email", "office_email", "name"):
        write_keyed_log(routed.where(F.col("target") == target).drop("target"), f"{output_dir}/{target}_by_person",
                        mode="errorifexists")
    phones = profiles.phone_aggregate(logs["phone"])
    _write(phones, f"{output_dir}/phone_aggregate")
    _write(profiles.join_profiles(logs), f"{output_dir}/profiles")


def _ingest(kind: str):
    def run(spark: SparkSession, input_dir: str, output_dir: str) -> None:
        """Append accepted requests to the log in ``output_dir`` in arrival order; rejects apart."""
        ingest.append_requests(ingest.read_requests(spark, input_dir, kind), kind, output_dir)
    return run


def run_merge_logs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the mixed log of all three kinds, partitioned by person."""
    write_keyed_log(profiles.merged_log(spark, input_dir), f"{output_dir}/merged_log", mode="errorifexists")


def run_route_to_person_topics(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the four person-keyed logs, all with the same partition count."""
    ensure_checkpoint_dir(spark)
    routed = history.route_to_person_topics(spark, input_dir).checkpoint()
    for target in ("home_email", "office_email", "name", "phone"):
        write_keyed_log(routed.where(F.col("target") == target).drop("target"), f"{output_dir}/{target}",
                        mode="errorifexists")


def run_compact_contact_logs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write each compacted log to its own folder, with the log's own schema."""
    logs = read_logs(spark, input_dir)
    for kind, df in profiles.compacted_logs(logs).items():
        _write(df, f"{output_dir}/{kind}_log")


def _person_log(fn: Callable[[SparkSession, str], DataFrame], name: str):
    def run(spark: SparkSession, input_dir: str, output_dir: str) -> None:
        write_keyed_log(fn(spark, input_dir), f"{output_dir}/{name}", mode="errorifexists")
    return run


def run_audit_contact_logs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the flagged records, whole and with their reasons, apart from the logs."""
    merged = distinct_records(merge_logs(read_logs(spark, input_dir)))
    flagged = merged.withColumn("reasons", audit.audit_reasons(merged)).where(F.size("reasons") > 0)
    flagged.write.mode("errorifexists").partitionBy("kind").parquet(f"{output_dir}/flagged_records")


def _validate(kind: str):
    def run(spark: SparkSession, input_dir: str, output_dir: str) -> None:
        """Write valid requests and rejected requests with their reasons apart."""
        ensure_checkpoint_dir(spark)
        judged = ingest.validated(ingest.read_requests(spark, input_dir, kind), kind).checkpoint()
        _write(judged.where("is_valid").select("request_id", "received_at", "body"), f"{output_dir}/valid")
        _write(ingest.rejects_of(judged), f"{output_dir}/rejected")
    return run


def run_parse_requests(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write parsed requests, and malformed bodies apart with their raw text."""
    parsed = ingest.parse_requests(spark, input_dir)
    _write(parsed.where(~F.col("is_malformed")), f"{output_dir}/parsed")
    raw = [ingest.read_requests(spark, input_dir, k).withColumn("kind", F.lit(k)) for k in KINDS]
    bodies = raw[0].unionByName(raw[1]).unionByName(raw[2])
    from keyfold.sources.requests import is_malformed
    _write(bodies.where(is_malformed(F.col("body"))), f"{output_dir}/malformed")


def run_decode_wire_records(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write decoded records, and undecodable ones apart with their raw bytes."""
    from keyfold.sources.wire import decode_records, load_registry
    schemas, _ = load_registry(read_table(spark, input_dir, "schema_registry"))
    wire_df = read_table(spark, input_dir, "wire_records").dropDuplicates(["topic", "partition", "offset"])
    ensure_checkpoint_dir(spark)
    decoded = decode_records(wire_df, schemas, keep_frames=True).checkpoint()
    _write(decoded.select(*wire.DECODED_ORDER), f"{output_dir}/decoded")
    _write(decoded.where(~F.col("ok")), f"{output_dir}/undecodable")


def run_publish_person_records(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the framed records of both person topics, partitioned by person."""
    write_keyed_log(wire.person_frames(spark, input_dir), f"{output_dir}/published", mode="errorifexists")


def run_stream(runner: Callable, **kw):
    def run(spark: SparkSession, input_dir: str, output_dir: str) -> None:
        runner(spark, input_dir, output_dir, **kw)
    return run


def run_query(fn: Callable[[SparkSession, str], DataFrame]):
    def run(spark: SparkSession, input_dir: str, output_dir: str) -> None:
        _write(fn(spark, input_dir), f"{output_dir}/result")
    return run


def run_merge_split_persons(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the re-keyed logs, the map from original to merged ids, and the merged profiles."""
    people.merge_people(read_logs(spark, input_dir), output_dir)


def run_purge_deleted_people(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the three logs without the deleted people, and the receipt."""
    people.purge_people(read_logs(spark, input_dir), people.deleted_people(spark, input_dir), output_dir)


JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "merge_split_persons": run_merge_split_persons,
    "purge_deleted_people": run_purge_deleted_people,
    "profiles_by_fold": run_profiles_by_fold,
    "profiles_by_join": run_profiles_by_join,
    **{f"ingest_{k}_requests": _ingest(k) for k in KINDS},
    **{f"validate_{k}_requests": _validate(k) for k in KINDS},
    "merge_logs": run_merge_logs,
    "route_to_person_topics": run_route_to_person_topics,
    "compact_contact_logs": run_compact_contact_logs,
    "profile_history_by_fold": _person_log(history.profile_history_by_fold, "profile_changelog"),
    "profile_history_by_join": _person_log(history.profile_history_by_join, "profile_changelog"),
    "compact_profile_changelog": _person_log(history.compact_profile_changelog, "compacted_profile_log"),
    "audit_contact_logs": run_audit_contact_logs,
    "parse_requests": run_parse_requests,
    "decode_wire_records": run_decode_wire_records,
    "profiles_from_requests": requested.ingest_and_refresh,
    "publish_person_records": run_publish_person_records,
    "stream_compact_contact_logs": run_stream(stored_streams.run_compact_logs),
    "stream_profiles_from_requests": run_stream(stored_streams.run_profiles_from_requests),
    "stream_publish_person_records": run_stream(stored_streams.run_publish_person_records),
    "stream_profiles_by_fold": run_stream(streams.run_profiles, preset=profiles.FOLD, with_merged_log=True),
    "stream_profiles_by_join": run_stream(streams.run_profiles, preset=profiles.JOIN),
    "materialize_profiles": run_stream(streams.run_profiles, preset=profiles.FOLD),
    "stream_pivot_phones": run_stream(streams.run_pivot_phones),
    "stream_latest_by_key": run_stream(streams.run_latest_by_key),
    "stream_merge_logs": run_stream(streams.run_merge_logs),
    "stream_export_json_tail": run_stream(streams.run_export_json_tail),
    "stream_ingest_requests": run_stream(streams.run_ingest_requests),
    "stream_reject_summary": run_stream(streams.run_reject_summary),
    "stream_decode_wire_records": run_stream(streams.run_decode_wire),
    "stream_profiles_from_wire": run_stream(streams.run_profiles_from_wire),
    "stream_profile_changes_by_fold": run_stream(streams.run_profile_changes, preset=profiles.FOLD),
    "stream_profile_changes_by_join": run_stream(streams.run_profile_changes, preset=profiles.JOIN),
    "replay_profile_changes": run_stream(streams.run_profile_changes, preset=profiles.FOLD,
                                         records_per_batch=streams.RECORDS_PER_BATCH),
    "stream_route_to_person_topics": run_stream(streams.run_route_to_person_topics),
}

# Jobs whose whole output is one table.
for _name, _fn in {
    "merge_logs": profiles.merged_log, "latest_records_by_key": profiles.latest_records_by_key,
    "profiles_by_join_chain": profiles.profiles_by_join_chain, "profiles_by_bucketed_join": layout.profiles_by_bucketed_join,
    "pivot_phones": profiles.pivot_phones, "join_emails": profiles.join_emails,
    "join_email_phone": profiles.join_email_phone, "compact_contact_logs": profiles.compact_contact_logs,
    "profiles_as_of": profiles.profiles_as_of, "profile_changes_between": profiles.profile_changes_between,
    "strategy_disagreements": profiles.strategy_disagreements, "compaction_drift": profiles.compaction_drift,
    "ts_order_drift": profiles.ts_order_drift, "slot_fill_summary": profiles.slot_fill_summary,
    "shared_contact_values": profiles.shared_contact_values, "export_profiles_json": profiles.export_profiles_json,
    "dispatch_contact_slots": profiles.dispatch_contact_slots,
    "profile_history_by_fold": history.profile_history_by_fold,
    "profile_history_by_join": history.profile_history_by_join, "deleted_profiles": history.deleted_profiles,
    "compact_profile_changelog": history.compact_profile_changelog,
    "route_to_person_topics": history.route_to_person_topics, "noop_updates": history.noop_updates,
    "slot_validity_intervals": history.slot_validity_intervals,
    "redelivered_records": history.redelivered_records,
    "out_of_order_timestamps": history.out_of_order_timestamps, "orphan_tombstones": history.orphan_tombstones,
    "audit_contact_logs": audit.audit_contact_logs, "person_id_variants": audit.person_id_variants,
    "top_active_persons": audit.top_active_persons, "person_activity_by_day": audit.person_activity_by_day,
    "approx_distinct_persons": audit.approx_distinct_persons, "approx_top_persons": audit.approx_top_persons,
    "approx_changes_per_person_quantiles": audit.approx_changes_per_person_quantiles,
    "export_log_json": audit.export_log_json, "export_log_json_after": audit.export_log_json_after,
    "parse_requests": ingest.parse_requests, "validate_email_requests": ingest.validate_email_requests,
    "validate_phone_requests": ingest.validate_phone_requests,
    "validate_name_requests": ingest.validate_name_requests, "reject_summary": ingest.reject_summary,
    "retried_requests": ingest.retried_requests, "decode_wire_records": wire.decode_wire_records,
    "encode_contact_logs": wire.encode_contact_logs, "profiles_from_wire": wire.profiles_from_wire,
    "upsert_profiles_incremental": incremental.upsert_profiles_incremental,
    "follow_up_rejected_requests": lookup.follow_up_rejected_requests,
    "publish_contact_aggregates": wire.publish_contact_aggregates, "upgrade_wire_records": wire.upgrade_wire_records,
    "repair_profile_table": repair.repair_profile_table,
    "co_partition_by_person": layout.co_partition_by_person, "contact_clusters": clusters.contact_clusters,
}.items():
    JOBS.setdefault(_name, run_query(_fn))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyfold.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder the job writes into")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keyfold-{args.job}").getOrCreate()
    try:
        JOBS[args.job](spark, args.input, args.output)
    finally:
        spark.stop()


__all__ = ["JOBS", "main", "read_table"]

if __name__ == "__main__":
    main()
