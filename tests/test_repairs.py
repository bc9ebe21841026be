"""Lookups, repairs, purges, levelled tables and positions of appended requests, on small made-up tables and across restarts."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from keyfold.model import FOLD, JOIN, KINDS, LOG_TABLES
from keyfold.operators.records import merge_logs
from keyfold.plans import history, ingest, lookup, people, profiles, stored
from keyfold.sources.logs import PROFILE_BATCHES_DDL, TABLE_DDL, read_logs, read_table
from keyfold.streaming import changes, jobs, repair, sinks
from tests.test_streaming import LOGS, _staged


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_lookups_open_few_files(spark, sf0001):
    table = lookup.ProfileLookup.write(profiles.profiles_by_fold(spark, sf0001), tempfile.mkdtemp(prefix="keyfold-lookup-") + "/t", 16)
    everyone = profiles.profiles_by_fold(spark, sf0001).orderBy("person_id").collect()
    wanted = [everyone[3].person_id, everyone[90].person_id, "nobody"]
    found = table.find(wanted)
    assert _rows(found) == sorted(map(repr, [everyone[3], everyone[90]]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    buckets = re.search(r"PartitionFilters: \[.*?bucket#\d+ IN \(([\d,]+)\)", plan).group(1).split(",")
    assert 1 <= len(buckets) <= 3 and re.search(r"PushedFilters: \[[^\]]*In\(person_id", plan)
    assert table.read().select("bucket").distinct().count() > 10


def test_a_repaired_table_equals_the_fold_and_needs_no_second_repair(spark, sf0001):
    out, path = (tempfile.mkdtemp(prefix="keyfold-repair-") for _ in range(2))
    jobs.run_profiles(spark, sf0001, out, FOLD)
    assert _rows(repair.live_profiles(spark, out)) == _rows(profiles.profiles_by_fold(spark, sf0001))
    stored.write_snapshot(read_table(spark, sf0001, "profile_batches"), f"{path}/t")
    assert repair.repair(spark, out, f"{path}/t").select("change").distinct().count() > 1
    read = lambda: spark.read.schema(PROFILE_BATCHES_DDL).parquet(f"{path}/t")
    assert _rows(stored.current(read())) == _rows(profiles.profiles_by_fold(spark, sf0001))
    assert repair.repair(spark, out, f"{path}/t").isEmpty()


def test_purged_people_do_not_return(spark, sf0001):
    out = tempfile.mkdtemp(prefix="keyfold-purge-")
    gone = people.deleted_people(spark, sf0001)
    people.purge_people(read_logs(spark, sf0001), gone, f"{out}/1")
    people.purge_people(read_logs(spark, f"{out}/1"), gone, f"{out}/2")
    once, twice = (merge_logs(read_logs(spark, f"{out}/{n}")) for n in (1, 2))
    assert _rows(once) == _rows(twice)
    left = profiles.profiles_by_fold(spark, sf0001).join(gone, "person_id", "left_anti")
    assert _rows(profiles.profiles_by_fold(spark, f"{out}/1")) == _rows(left)
    receipt = spark.read.parquet(f"{out}/1/purged").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    assert receipt == profiles.merged_log(spark, sf0001).count() - once.count() > 0


def test_levelled_partitions_stay_few(spark, monkeypatch):
    for last in range(2000):
        live = sinks.live_batches(last)
        assert len(live) <= 7 * 4 and sum(map(sinks.merged_batches, live)) == last + 1
    monkeypatch.setattr(sinks, "LEVEL", 2)
    path, want = tempfile.mkdtemp(prefix="keyfold-levels-") + "/t", {}
    sink = sinks.upsert_sink(path, keys=["k"])
    for batch in range(16):
        rows = [] if batch in (5, 7) else [(f"k{batch % 5}", f"v{batch}", batch % 4 == 3), (f"own{batch}", None, False)]
        for _ in range(2 if batch in (6, 11) else 1):  # replayed after a failure
            sink(spark.createDataFrame(rows, "k string, v string, is_delete boolean").coalesce(1), batch)
        want |= {k: None if gone else (k, v) for k, v, gone in rows}
        if batch in (6, 7, 14, 15):
            got = sinks.read_upserts(spark, path, ["k"], ["v"], levelled=True)
            assert _rows(got) == sorted(f"Row(k={r[0]!r}, v={r[1]!r})" for r in want.values() if r)
    assert {r[0] for r in sinks.read_live(spark, path, ["k"]).select("batch_id").collect()} == {15}


def test_appends_do_not_read_the_logs_again(spark, monkeypatch):
    """Positions go on from the ledger after a restart; a batch that was broken off is appended once."""
    out, t0 = tempfile.mkdtemp(prefix="keyfold-append-"), dt.datetime(2025, 1, 1)
    # Made-up requests: three a batch, one of them invalid.
    body = '{"key":{"personId":"p%d"},"value":{"firstName":"A","lastName":"B"}}'
    batch = lambda n: spark.createDataFrame([(3 * n + i, t0 + dt.timedelta(minutes=3 * n + i), body % i if i else "{oops", "name") for i in range(3)],
                                            TABLE_DDL["name_requests"] + ", kind string")
    ingest.append_batch_requests(batch(0), out, ingest.Positions(spark, out))
    monkeypatch.setattr(ingest, "last_position", lambda *_: 1 / 0)
    searched = []
    plain = ingest._append
    monkeypatch.setattr(ingest, "_append", lambda *a: searched.append(a[-1] is not None) or plain(*a))
    for n in (1, 2, 2, 3):
        ingest.append_batch_requests(batch(n), out, ingest.Positions(spark, out))
    assert searched == [False, False, True, False]
    log = spark.read.parquet(f"{out}/name_log.parquet").orderBy("seq").collect()
    assert [r.request_id for r in log] == [1, 2, 4, 5, 7, 8, 10, 11] and len({r.seq for r in log}) == 8
    assert spark.read.parquet(f"{out}/name_rejects").count() == 4


def test_an_empty_file_does_not_make_live_changelogs_forget(spark, sf0001, monkeypatch):
    """An empty micro-batch falls on one that stores the whole state."""
    monkeypatch.setattr(changes, "SNAPSHOT_EVERY", 2)
    src = tempfile.mkdtemp(prefix="keyfold-stream-in-")
    _staged(spark, sf0001, LOGS, parts=2, upto=1, into=src)
    outs = [(JOIN, history.profile_history_by_join, tempfile.mkdtemp(prefix="keyfold-out-")),
            (FOLD, history.profile_history_by_fold, tempfile.mkdtemp(prefix="keyfold-out-"))]

    def run():
        for preset, _, out in outs:
            jobs.run_profile_changes(spark, src, out, preset)

    run()
    for _ in range(2):  # batches 1 and 2
        for kind in KINDS:
            spark.createDataFrame([], TABLE_DDL[LOG_TABLES[kind]]).coalesce(1).write.mode("append").parquet(f"{src}/{LOG_TABLES[kind]}.parquet")
        run()
    _staged(spark, sf0001, LOGS, parts=2, into=src)
    run()
    for preset, batch, out in outs:
        want = batch(spark, sf0001)
        assert _rows(jobs.read_changes(spark, out, preset).select(*want.columns)) == _rows(want)
