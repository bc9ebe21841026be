"""Streams equal their batch jobs, over several micro-batches and across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyfold.model import FOLD, JOIN
from keyfold.plans import audit, history, ingest, profiles, wire
from keyfold.operators.records import merge_logs
from keyfold.streaming import jobs, stored
from keyfold.streaming.changes import batch_changes, changes_sink
from keyfold.sources.logs import TABLE_DDL, read_logs


def _rows(df):
    return sorted(map(repr, df.collect()))


def _staged(spark, src: str, tables, parts: int, upto: int | None = None, into: str | None = None) -> str:
    """Copy tables into a fresh folder as ``parts`` files each, split by position.

    With ``upto`` only the first ``upto`` parts are written, so a later call
    with the same ``into`` adds the rest, as new input arriving after a stop.
    """
    into = into or tempfile.mkdtemp(prefix="keyfold-stream-in-")
    logs = [t for t in tables if t.endswith("_log")]
    cuts = None
    if logs:
        # The logs share cut points, so every micro-batch covers one seq range of all three.
        seqs = None
        for t in logs:
            one = spark.read.parquet(f"{src}/{t}.parquet").select("seq")
            seqs = one if seqs is None else seqs.unionByName(one)
        cuts = seqs.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    for t in tables:
        df = spark.read.schema(TABLE_DDL[t]).parquet(f"{src}/{t}.parquet")
        if t in logs:
            part = F.lit(parts)
            for i in reversed(range(len(cuts))):
                part = F.when(F.col("seq") <= F.lit(cuts[i]), F.lit(i + 1)).otherwise(part)
            tagged = df.withColumn("_part", part)
        else:
            order = {"wire_records": "offset"}.get(t, "request_id")
            tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
        marker = f"{into}/_staged_{t}"
        done = int(open(marker).read()) if os.path.exists(marker) else 0
        for i in range(done + 1, (upto or parts) + 1):
            (tagged.where(F.col("_part") == i).drop("_part").coalesce(1)
                   .write.mode("append").parquet(f"{into}/{t}.parquet"))
        with open(marker, "w") as fh:
            fh.write(str(upto or parts))
    return into


def _run(spark, runner, src, **kw):
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    runner(spark, src, out, **kw)
    return out


LOGS = ["email_log", "phone_log", "name_log"]


@pytest.mark.parametrize("preset,batch", [(FOLD, profiles.fold_profiles), (JOIN, profiles.join_profiles)])
def test_stream_profiles_equal_batch_across_restart(spark, sf0001, preset, batch):
    src = _staged(spark, sf0001, LOGS, parts=4, upto=2)
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    jobs.run_profiles(spark, src, out, preset, options={"maxFilesPerTrigger": "1"})
    _staged(spark, sf0001, LOGS, parts=4, into=src)
    jobs.run_profiles(spark, src, out, preset, options={"maxFilesPerTrigger": "2"})
    from keyfold.sources.logs import read_logs
    assert _rows(jobs.read_profiles(spark, out)) == _rows(batch(read_logs(spark, sf0001)))


@pytest.mark.parametrize("runner,read,batch,checkpoint", [
    (jobs.run_pivot_phones, jobs.read_pivot_phones, profiles.pivot_phones, "phones"),
    (jobs.run_latest_by_key, jobs.read_latest_by_key, profiles.latest_records_by_key, "latest"),
    (jobs.run_merge_logs, jobs.read_merged_log, profiles.merged_log, "merged_log"),
    (jobs.run_export_json_tail, jobs.read_export, audit.export_log_json_after, "json"),
    (jobs.run_route_to_person_topics, jobs.read_routed, history.route_to_person_topics, "routed")])
def test_streams_equal_batch_across_restart_and_replay(spark, sf0001, runner, read, batch, checkpoint):
    src = _staged(spark, sf0001, LOGS, parts=3, upto=2)
    out = _run(spark, runner, src, options={"maxFilesPerTrigger": "1"})
    _staged(spark, sf0001, LOGS, parts=3, into=src)
    runner(spark, src, out, options={"maxFilesPerTrigger": "1"})
    _forget_last_commit(f"{out}/_checkpoints/{checkpoint}")
    runner(spark, src, out, options={"maxFilesPerTrigger": "1"})
    assert _rows(read(spark, out)) == _rows(batch(spark, sf0001))


def test_stream_requests(spark, sf0001):
    tables = ["email_requests", "phone_requests", "name_requests"]
    src = _staged(spark, sf0001, tables, parts=3, upto=1)
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    jobs.run_ingest_requests(spark, src, out, options={"maxFilesPerTrigger": "1"})
    jobs.run_reject_summary(spark, src, out, options={"maxFilesPerTrigger": "1"})
    _staged(spark, sf0001, tables, parts=3, into=src)
    jobs.run_ingest_requests(spark, src, out, options={"maxFilesPerTrigger": "1"})
    _forget_last_commit(f"{out}/_checkpoints/requests")
    jobs.run_ingest_requests(spark, src, out, options={"maxFilesPerTrigger": "1"})
    jobs.run_reject_summary(spark, src, out, options={"maxFilesPerTrigger": "1"})
    want = []
    for k, fn in (("email", ingest.ingest_email_requests), ("phone", ingest.ingest_phone_requests),
                  ("name", ingest.ingest_name_requests)):
        df = fn(spark, sf0001)
        want += [(k, r.request_id) for r in df.collect()]
    got = [(r.kind, r.request_id) for r in jobs.read_ingested(spark, out).collect()]
    assert sorted(got) == sorted(want)
    assert _rows(jobs.read_reject_summary(spark, out)) == _rows(ingest.reject_summary(spark, sf0001))


def test_stream_wire(spark, sf0001):
    src = _staged(spark, sf0001, ["wire_records"], parts=3, upto=2)
    for t in ("schema_registry",):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{src}/{t}.parquet")
    out = _run(spark, jobs.run_decode_wire, src, options={"maxFilesPerTrigger": "1"})
    folded = _run(spark, jobs.run_profiles_from_wire, src, options={"maxFilesPerTrigger": "1"})
    _staged(spark, sf0001, ["wire_records"], parts=3, into=src)
    jobs.run_decode_wire(spark, src, out)
    jobs.run_profiles_from_wire(spark, src, folded)
    assert _rows(jobs.read_decoded(spark, out)) == _rows(wire.decode_wire_records(spark, sf0001))
    assert _rows(jobs.read_profiles(spark, folded)) == _rows(wire.profiles_from_wire(spark, sf0001))


@pytest.mark.parametrize("preset,batch", [(FOLD, "profile_history_by_fold"), (JOIN, "profile_history_by_join")])
def test_live_changes_equal_history_across_restart(spark, sf0001, preset, batch):
    src = _staged(spark, sf0001, LOGS, parts=4, upto=2)
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    jobs.run_profile_changes(spark, src, out, preset, options={"maxFilesPerTrigger": "1"})
    _staged(spark, sf0001, LOGS, parts=4, into=src)
    jobs.run_profile_changes(spark, src, out, preset, options={"maxFilesPerTrigger": "1"})
    want = getattr(history, batch)(spark, sf0001)
    assert _rows(jobs.read_changes(spark, out, preset).select(*want.columns)) == _rows(want)


def _shuffled(spark, src: str, into: str, older: bool, border: int) -> str:
    """Store the records on one side of ``border``, newest files first, each log cut at places of its own."""
    for i, t in enumerate(LOGS):
        log = spark.read.schema(TABLE_DDL[t]).parquet(f"{src}/{t}.parquet")
        log = log.where(F.col("seq") <= border if older else F.col("seq") > border).withColumn(
            "_part", F.ntile(2 + i).over(Window.orderBy(F.desc("seq"))))
        for part in range(1, 3 + i):
            log.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{into}/{t}.parquet")
    return into


@pytest.mark.parametrize("runner,read,batch,name", [
    (lambda *a, **k: jobs.run_profile_changes(*a, FOLD, **k), lambda *a: jobs.read_changes(*a, FOLD),
     history.profile_history_by_fold, "changes"),
    (lambda *a, **k: jobs.run_profile_changes(*a, JOIN, **k), lambda *a: jobs.read_changes(*a, JOIN),
     history.profile_history_by_join, "changes"),
    (jobs.run_route_to_person_topics, jobs.read_routed, history.route_to_person_topics, "routed"),
    (stored.run_compact_logs, stored.read_compacted_logs, profiles.compact_contact_logs, "compacted")])
def test_logs_are_read_in_arrival_order_whatever_the_order_of_files(spark, sf0001, runner, read, batch, name):
    seqs = spark.read.parquet(f"{sf0001}/email_log.parquet").select("seq")
    border, total = int(seqs.approxQuantile("seq", [0.5], 0.0)[0]), seqs.count()
    src = _shuffled(spark, sf0001, tempfile.mkdtemp(prefix="keyfold-stream-in-"), True, border)
    out = _run(spark, runner, src, records_per_batch=total // 3)
    checkpoint = f"{out}/_checkpoints/{name}"
    before = len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()])
    _forget_last_commit(checkpoint)
    _shuffled(spark, sf0001, src, False, border)
    runner(spark, src, out, records_per_batch=total // 3)
    assert len([f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()]) > before > 1
    want = batch(spark, sf0001)
    assert _rows(read(spark, out).select(*want.columns)) == _rows(want)
    runner(spark, src, out, records_per_batch=total // 3)  # nothing new: nothing is added
    assert _rows(read(spark, out).select(*want.columns)) == _rows(want)


def test_live_changes_survive_replays_snapshots_and_late_records(spark, sf0001, monkeypatch):
    from keyfold.streaming import changes
    monkeypatch.setattr(changes, "SNAPSHOT_EVERY", 2)
    src = _staged(spark, sf0001, LOGS, parts=5)
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    options = {"maxFilesPerTrigger": "1"}
    jobs.run_profile_changes(spark, src, out, JOIN, options=options)
    _forget_last_commit(f"{out}/_checkpoints/changes")
    jobs.run_profile_changes(spark, src, out, JOIN, options=options)
    want = history.profile_history_by_join(spark, sf0001)
    assert _rows(jobs.read_changes(spark, out, JOIN).select(*want.columns)) == _rows(want)
    # A copy of the first record and a made-up record older than all others arrive last.
    log = spark.read.schema(TABLE_DDL["name_log"]).parquet(f"{src}/name_log.parquet").where("NOT is_delete")
    first = log.orderBy("seq").limit(1)
    late = first.withColumn("seq", F.lit(1).cast("long")).withColumn("person_id", F.lit("late"))
    first.unionByName(late).coalesce(1).write.mode("append").parquet(f"{src}/name_log.parquet")
    jobs.run_profile_changes(spark, src, out, JOIN, options=options)
    got = jobs.read_changes(spark, out, JOIN)
    assert got.count() == want.count() + 1 and got.where("person_id = 'late' AND seq = 1").count() == 1


def test_a_micro_batch_is_read_from_its_source_once(spark, sf0001):
    log = merge_logs(read_logs(spark, sf0001))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    write = changes_sink(f"{out}/changes", lambda batch, batch_id, held: batch_changes(batch, JOIN, f"{out}/slots", batch_id, held))
    write(log.mapInArrow(counted, log.schema), 0)
    assert seen.value == log.count()
    # A later batch that brings copies is read once too, and adds nothing.
    copies = log.where("kind = 'name'")
    write(copies.mapInArrow(counted, log.schema), 1)
    assert seen.value == log.count() + copies.count()
    want = history.profile_history_by_join(spark, sf0001)
    assert _rows(jobs.read_changes(spark, out, JOIN).select(*want.columns)) == _rows(want)


def test_earlier_slot_records_are_looked_up_once_and_released(spark, sf0001):
    log, plans = merge_logs(read_logs(spark, sf0001)), []
    middle = int(log.approxQuantile("seq", [0.5], 0.0)[0])
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()

    def rows(batch, batch_id, *held):
        changes = batch_changes(batch, FOLD, f"{out}/slots", batch_id, *held)
        plans.append(changes._jdf.queryExecution().optimizedPlan().toString())
        return changes

    write = changes_sink(f"{out}/changes", rows)
    write(log.where(F.col("seq") <= middle), 0)
    write(log.where(F.col("seq") > middle), 1)
    # The lookup is a semi join; persisted, it is no longer part of the plan that reads it.
    assert [plan.count("Join LeftSemi") for plan in plans] == [0, 0]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == persisted
    want = history.profile_history_by_fold(spark, sf0001)
    assert _rows(jobs.read_changes(spark, out, FOLD).select(*want.columns)) == _rows(want)


def test_streams_without_input_rows_read_back_empty(spark, sf0001):
    src = tempfile.mkdtemp(prefix="keyfold-stream-in-")
    for table, ddl in TABLE_DDL.items():
        spark.createDataFrame([], ddl).write.parquet(f"{src}/{table}.parquet")
    for query in (jobs.stream_reject_summary, jobs.stream_ingest_requests, jobs.stream_profile_changes_by_fold,
                  jobs.stream_route_to_person_topics, jobs.stream_export_json_tail, jobs.stream_profiles_by_join,
                  jobs.replay_profile_changes):
        assert query(spark, src).count() == 0


def _forget_last_commit(checkpoint: str) -> None:
    """As after a crash between the sink's write and the commit: the restart runs the last batch again."""
    commits = f"{checkpoint}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def test_replayed_micro_batch_leaves_the_table_unchanged(spark, sf0001):
    src = _staged(spark, sf0001, LOGS, parts=3)
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    jobs.run_profiles(spark, src, out, FOLD, options={"maxFilesPerTrigger": "1"})
    commits = f"{out}/_checkpoints/profiles/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Forget that the last batch committed, as after a crash between the sink write and the commit;
    # the restart runs that batch again with the same id.
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    jobs.run_profiles(spark, src, out, FOLD, options={"maxFilesPerTrigger": "1"})
    assert os.path.exists(f"{commits}/{last}")
    from keyfold.sources.logs import read_logs
    assert _rows(jobs.read_profiles(spark, out)) == _rows(profiles.fold_profiles(read_logs(spark, sf0001)))
