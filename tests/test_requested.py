"""Requests carried through to profiles, compacted logs kept by a stream, and published frames."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from keyfold import jobs as batch_jobs
from keyfold.model import KINDS, LOG_TABLES
from keyfold.plans import history, profiles, requested, stored, wire
from keyfold.plans.sql import load
from keyfold.sources.logs import TABLE_DDL
from keyfold.sources.wire import decode_published
from keyfold.streaming import stored as streams
from tests.oracle import assert_same, duck
from tests.test_streaming import LOGS, _forget_last_commit, _rows, _staged

REQUESTS = ["email_requests", "phone_requests", "name_requests"]
STEP = {"maxFilesPerTrigger": "1"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_from_requests_match_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(requested.profiles_from_requests(spark, d), duck(d), load("profiles_from_requests"))


def test_requests_reach_logs_and_profiles_once(spark):
    # Made-up people and requests; the log record carries a later time than the requests.
    out, t0 = tempfile.mkdtemp(prefix="keyfold-req-"), dt.datetime(2025, 1, 1)
    tables = {"email_log": [("p", "HOME", "old", False, 50, dt.datetime(2025, 6, 1))], "phone_log": [],
              "name_log": [("q", "Ada", "Lund", False, 60, t0)],
              "email_requests": [(2, t0, '{"key":{"personId":"p","type":"HOME"},"value":{"address":"new"}}'), (3, t0, "{oops")],
              "phone_requests": [(4, t0, '{"key":{"personId":"r","type":"LANDLINE"},"value":{"phoneNumber":"5"}}')],
              "name_requests": []}
    for table, rows in tables.items():
        spark.createDataFrame(rows, TABLE_DDL[table]).write.parquet(f"{out}/{table}.parquet")
    want = [("p", None, None, None, "new", None), ("q", "Ada", "Lund", None, None, None), ("r", None, None, None, None, None)]
    assert sorted(map(tuple, requested.profiles_from_requests(spark, out).collect())) == want
    for _ in range(2):
        batch_jobs.JOBS["profiles_from_requests"](spark, out, out)
        table = spark.read.parquet(f"{out}/profiles")
        assert sorted(map(tuple, stored.current(table).collect())) == want and table.count() == 3
        assert [spark.read.parquet(f"{out}/{LOG_TABLES[k]}.parquet").count() for k in KINDS] == [2, 1, 1]


def test_stream_profiles_from_requests_across_restart_and_replay(spark, sf0001):
    src = _staged(spark, sf0001, REQUESTS, parts=3, upto=2)
    for t in LOGS:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{src}/{t}.parquet")
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    streams.run_profiles_from_requests(spark, src, out, options=STEP)
    _staged(spark, sf0001, REQUESTS, parts=3, into=src)
    streams.run_profiles_from_requests(spark, src, out, options=STEP)
    _forget_last_commit(f"{out}/_checkpoints/profiles_from_requests")
    streams.run_profiles_from_requests(spark, src, out, options=STEP)
    assert _rows(streams.read_requested_profiles(spark, out)) == _rows(requested.profiles_from_requests(spark, sf0001))


def test_stream_compacted_logs_across_snapshots_and_replay(spark, sf0001, monkeypatch):
    monkeypatch.setattr(streams, "SNAPSHOT_EVERY", 2)
    src = _staged(spark, sf0001, LOGS, parts=6, upto=4)
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    streams.run_compact_logs(spark, src, out, options=STEP)
    _forget_last_commit(f"{out}/_checkpoints/compacted")
    streams.run_compact_logs(spark, src, out, options=STEP)
    _staged(spark, sf0001, LOGS, parts=6, into=src)
    streams.run_compact_logs(spark, src, out, options=STEP)
    want = profiles.compact_contact_logs(spark, sf0001)
    assert _rows(streams.read_compacted_logs(spark, out).select(*want.columns)) == _rows(want)


def test_published_frames_restore_every_change(spark, odd):
    frames = wire.publish_person_records(spark, odd)
    decoded = decode_published(frames)
    assert decoded.where("NOT ok").count() == frames.where("key IS NULL").count()
    want = history.profile_history_by_join(spark, odd).where("person_id IS NOT NULL").drop("ts")
    got = decoded.where(f"ok AND topic = '{wire.PROFILE_TOPIC}'")
    assert _rows(got.select(*want.columns)) == _rows(want) and want.count() > 0
    phones = (history.route_to_person_topics(spark, odd).where("target = 'phone' AND person_id IS NOT NULL")
              .select("seq", "person_id", "cell_number", "landline_number"))
    assert _rows(decoded.where(f"ok AND topic = '{wire.PHONE_TOPIC}'").select(*phones.columns)) == _rows(phones)


def test_published_frame_bytes(spark):
    profile = spark.createDataFrame([(1, "p1", False, "A", None, None, None, "é"), (2, "p1", True, *[None] * 5)],
                                    "seq long, person_id string, is_delete boolean, first_name string, last_name string, "
                                    "cell_phone_number string, home_email string, office_email string")
    phone = spark.createDataFrame([(3, "p1", False, None, "55")],
                                  "seq long, person_id string, is_delete boolean, cell_number string, landline_number string")
    got = {r.seq: (r.key.hex(), r.value and r.value.hex()) for r in wire.published_frames(profile, phone).collect()}
    key = "00000000cf" + "047031"
    assert got == {1: (key, "000000012d" + "020241" + "000000" + "0204c3a9"), 2: (key, None),
                   3: (key, "000000012e" + "00" + "02043535")}


def test_stream_published_records_equal_batch(spark, sf0001):
    src = _staged(spark, sf0001, LOGS, parts=3, upto=2)
    out = tempfile.mkdtemp(prefix="keyfold-stream-out-")
    streams.run_publish_person_records(spark, src, out, options=STEP)
    _staged(spark, sf0001, LOGS, parts=3, into=src)
    streams.run_publish_person_records(spark, src, out, options=STEP)
    _forget_last_commit(f"{out}/_checkpoints/published")
    streams.run_publish_person_records(spark, src, out, options=STEP)
    assert _rows(streams.read_published(spark, out)) == _rows(wire.publish_person_records(spark, sf0001))
