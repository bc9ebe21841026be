"""Every report on one small made-up log, with the rows it must return written out."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from keyfold.plans import audit, history, ingest, profiles
from keyfold.sources.logs import TABLE_DDL

D = lambda month, day: dt.datetime(2025, month, day)
N = None
TABLES = {
    "email_log": [("a", "HOME", "x@h", False, 1, D(1, 1)), ("a", "HOME", "x@h", False, 2, D(1, 1)),
                  ("b", "OFFICE", "x@h", False, 4, D(1, 3)), ("b", "OFFICE", "stale", True, 5, D(6, 28)),
                  ("A", "ALTERNATE", " ", False, 11, D(1, 8)), ("A", "ALTERNATE", " ", False, 11, D(1, 8))],
    "phone_log": [("a", "CELL", "1", False, 3, D(1, 2)), ("a", "LANDLINE", "2", False, 8, D(1, 4)),
                  ("a", "CELL", "3", False, 9, D(1, 1)), ("d", "CELL", N, True, 10, D(1, 7))],
    "name_log": [("c", "Cy", "Fox", False, 6, D(1, 5)), ("c", N, N, True, 7, D(1, 6))],
    "email_requests": [(1, D(1, 1), "{}"), (2, D(1, 1), "[]"), (3, D(1, 1), N)],
    "phone_requests": [(4, D(1, 1), '{"key":{"personId":"a","type":"HOME"},"value":{"phoneNumber":" "}}')],
    "name_requests": [(5, D(1, 1), '{"key":{"personId":"a"},"value":{"firstName":"A","lastName":"B"}}')],
}
CASES = {
    profiles.pivot_phones: [("a", "3", "2")],
    profiles.join_emails: [("a", "x@h", N)],
    profiles.join_email_phone: [("a", ("x@h", N), ("3", "2"))],
    profiles.latest_records_by_key: [
        ("email", "A", "ALTERNATE", 11, " ", N, N, N, D(1, 8)), ("email", "a", "HOME", 2, "x@h", N, N, N, D(1, 1)),
        ("phone", "a", "CELL", 9, N, "3", N, N, D(1, 1)), ("phone", "a", "LANDLINE", 8, N, "2", N, N, D(1, 4))],
    (lambda s, d: profiles.profiles_as_of(s, d, 3)): [("a", N, N, "1", "x@h", N)],
    (lambda s, d: profiles.profile_changes_between(s, d, 3, 9)): [
        ("a", "changed", ["cell_phone_number"], N, N, "3", "x@h", N), ("b", "added", ["office_email"], N, N, N, N, "x@h"),
        ("c", "added", ["first_name", "last_name"], "Cy", "Fox", N, N, N)],
    profiles.strategy_disagreements: [("A", True, False, []), ("b", True, False, []), ("c", True, False, [])],
    profiles.compaction_drift: [("b", True, False, []), ("c", True, False, [])],
    profiles.ts_order_drift: [("a", ["cell_phone_number"])],
    profiles.slot_fill_summary: [(False,) * 5 + (1,), (False, False, False, False, True, 1),
                                 (False, False, True, True, False, 1), (True, True, False, False, False, 1)],
    profiles.shared_contact_values: [("email", "x@h", 2, ["a", "b"])],
    history.deleted_profiles: [("b", 5, D(6, 28)), ("c", 7, D(1, 6))],
    history.compact_profile_changelog: [(5, "b", D(6, 28), True, N, N, N, N, N), (9, "a", D(1, 1), False, N, N, "3", "x@h", N)],
    history.route_to_person_topics: [
        ("home_email", 1, "a", False, "x@h", N, N, N, N), ("home_email", 2, "a", False, "x@h", N, N, N, N),
        ("name", 6, "c", False, N, "Cy", "Fox", N, N), ("name", 7, "c", True, N, N, N, N, N),
        ("office_email", 4, "b", False, "x@h", N, N, N, N), ("office_email", 5, "b", True, N, N, N, N, N),
        ("phone", 3, "a", False, N, N, N, "1", N), ("phone", 8, "a", False, N, N, N, "1", "2"),
        ("phone", 9, "a", False, N, N, N, "3", "2")],
    history.noop_updates: [("email", 2, "a", "home_email", 1)],
    history.slot_validity_intervals: [
        ("a", "cell_phone_number", "1", 3, 9), ("a", "cell_phone_number", "3", 9, N), ("a", "home_email", "x@h", 1, N),
        ("b", "office_email", "x@h", 4, N)],
    history.redelivered_records: [("email", 2, "a", "HOME", 1)],
    history.out_of_order_timestamps: [("phone", 9, "a", "CELL", D(1, 1), 3, D(1, 2), 86400.0)],
    history.orphan_tombstones: [("phone", 10, "d", "CELL")],
    audit.audit_contact_logs: [("email", 11, "A", ["blank_payload"])],
    audit.person_id_variants: [("A", "a", 2, 1), ("a", "a", 2, 5)],
    audit.top_active_persons: [(1, "a", 5), (2, "b", 2), (3, "c", 2), (4, "A", 1), (5, "d", 1)],
    audit.person_activity_by_day: [
        ("email", dt.date(2025, 1, 1), 2, 0, 1), ("email", dt.date(2025, 1, 3), 1, 0, 1), ("email", dt.date(2025, 1, 8), 1, 0, 1),
        ("email", dt.date(2025, 6, 28), 1, 1, 1), ("name", dt.date(2025, 1, 5), 1, 0, 1), ("name", dt.date(2025, 1, 6), 1, 1, 1),
        ("phone", dt.date(2025, 1, 1), 1, 0, 1), ("phone", dt.date(2025, 1, 2), 1, 0, 1), ("phone", dt.date(2025, 1, 4), 1, 0, 1),
        ("phone", dt.date(2025, 1, 7), 1, 1, 1)],
    ingest.reject_summary: [("email", "malformed_json", 2), ("email", "missing_key", 1), ("email", "missing_value", 1),
                            ("phone", "blank_phone_number", 1), ("phone", "unknown_type", 1)],
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="keyfold-reports-")
    for table, rows in TABLES.items():
        spark.createDataFrame(rows, TABLE_DDL[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("number", range(len(CASES)))
def test_report(spark, tables, number):
    report, want = list(CASES.items())[number]
    assert sorted(map(repr, map(_plain, report(spark, tables).collect()))) == sorted(map(repr, want))


def _plain(value):
    return tuple(map(_plain, value)) if isinstance(value, tuple) else value


def test_profiles_as_json(spark, tables):
    got = {r.person_id: (json.loads(r.key_json), json.loads(r.value_json)) for r in profiles.export_profiles_json(spark, tables).collect()}
    assert set(got) == {"a", "b", "c", "A"}
    assert got["a"] == ({"person_id": "a"}, {"first_name": N, "last_name": N, "cell_phone_number": "3", "home_email": "x@h",
                                             "office_email": N})
