"""Hand-written scenarios with every emitted row spelled out, and properties of the folds.

All people, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.model import LOG_DDL
from keyfold.operators.latest import compact_log, latest_records
from keyfold.operators.records import merge_logs
from keyfold.plans import history, profiles

T0 = dt.datetime(2025, 1, 1)
OLD = dt.datetime(2024, 12, 1)


def _logs(spark, records):
    """records: (seq, person, kind, type, payload or None for a tombstone, ts)."""
    email, phone, name = [], [], []
    for seq, person, kind, typ, payload, ts in records:
        dele = payload is None
        if kind == "email":
            email.append((person, typ, payload, dele, seq, ts))
        elif kind == "phone":
            phone.append((person, typ, payload, dele, seq, ts))
        else:
            first, last = payload if payload else (None, None)
            name.append((person, first, last, dele, seq, ts))
    return {"email": spark.createDataFrame(email, LOG_DDL["email"]),
            "phone": spark.createDataFrame(phone, LOG_DDL["phone"]),
            "name": spark.createDataFrame(name, LOG_DDL["name"])}


# Two people whose records interleave, with overwrites and a tombstone.
MIXED = [
    (1, "kim", "phone", "CELL", "555-0142", T0),
    (2, "ola", "email", "OFFICE", "ola@work.test", T0),
    (3, "kim", "phone", "CELL", "555-0199", T0),
    (4, "ola", "name", None, ("Ola", "Berg"), T0),
    (5, "ola", "email", "OFFICE", None, T0),
    (6, "kim", "email", "HOME", "kim@home.test", T0),
]

EDGE = [
    (1, "p1", "email", "HOME", "h1", T0),
    (2, "p1", "email", "HOME", "h2", OLD),
    (3, "p2", "email", "ALTERNATE", "alt", T0),
    (4, "p3", "phone", "LANDLINE", "555-0100", T0),
    (5, "p4", "name", None, ("Ada", "Lane"), T0),
    (6, "p4", "name", None, None, T0),
    (7, "p1", "name", None, ("Bo", "Reed"), T0),
    (8, "p1", "name", None, None, T0),
    (9, "p5", "phone", "CELL", "555-0101", T0),
    (10, "p5", "phone", "CELL", "555-0101", T0),
    (11, "p5", "phone", "CELL", None, T0),
    (12, "p6", "email", "OFFICE", "o1", T0),
    (13, "p6", "email", "OFFICE", None, T0),
]
N = None


def _history(df, with_delete):
    out = []
    for r in df.orderBy("seq").collect():
        fields = (r.first_name, r.last_name, r.cell_phone_number, r.home_email, r.office_email)
        out.append((r.seq, r.is_delete, fields) if with_delete else (r.seq, fields))
    return out


def test_mixed_histories(spark):
    merged = merge_logs(_logs(spark, MIXED))
    start = [(1, (N, N, "555-0142", N, N)), (2, (N, N, N, N, "ola@work.test")), (3, (N, N, "555-0199", N, N)),
             (4, ("Ola", "Berg", N, N, "ola@work.test"))]
    end = (6, (N, N, "555-0199", "kim@home.test", N))
    assert _history(history.fold_history(merged), False) == [*start, end]
    assert _history(history.join_history(merged), True) == [
        (seq, False, fields) for seq, fields in [*start, (5, ("Ola", "Berg", N, N, N)), end]]


def test_edge_histories(spark):
    merged = merge_logs(_logs(spark, EDGE))
    assert _history(history.join_history(merged), True) == [
        (1, False, (N, N, N, "h1", N)), (2, False, (N, N, N, "h2", N)), (4, False, (N, N, N, N, N)),
        (5, False, ("Ada", "Lane", N, N, N)), (6, True, (N, N, N, N, N)), (7, False, ("Bo", "Reed", N, "h2", N)),
        (8, False, (N, N, N, "h2", N)), (9, False, (N, N, "555-0101", N, N)),
        (10, False, (N, N, "555-0101", N, N)), (12, False, (N, N, N, N, "o1")), (13, True, (N, N, N, N, N))]
    assert _history(history.fold_history(merged), False) == [
        (1, (N, N, N, "h1", N)), (2, (N, N, N, "h2", N)), (3, (N, N, N, N, N)), (4, (N, N, N, N, N)),
        (5, ("Ada", "Lane", N, N, N)), (7, ("Bo", "Reed", N, "h2", N)), (9, (N, N, "555-0101", N, N)),
        (10, (N, N, "555-0101", N, N)), (12, (N, N, N, N, "o1"))]


def test_edge_final_tables(spark):
    logs = _logs(spark, EDGE)
    join = {r.person_id for r in profiles.join_profiles(logs).collect()}
    fold = {r.person_id for r in profiles.fold_profiles(logs).collect()}
    assert join == {"p1", "p3", "p5"}
    assert fold == {"p1", "p2", "p3", "p4", "p5", "p6"}


RECORD = st.tuples(
    st.sampled_from(["a", "b", "c", "A", "a "]),
    st.sampled_from([("email", "HOME"), ("email", "OFFICE"), ("email", "ALTERNATE"),
                     ("phone", "CELL"), ("phone", "LANDLINE"), ("name", None)]),
    st.one_of(st.none(), st.sampled_from(["x", "y", "", " "])),
)


def _as_records(items, tombstones: bool):
    out = []
    for i, (person, (kind, typ), value) in enumerate(items):
        payload = value if kind != "name" else ((value, value) if value is not None else None)
        if payload is None and not tombstones:
            payload = "z" if kind != "name" else ("z", "z")
        out.append((i + 1, person, kind, typ, payload, T0 + dt.timedelta(seconds=i)))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=1, max_size=25), st.randoms())
def test_order_and_copies_do_not_matter(spark, items, rnd):
    records = _as_records(items, tombstones=True)
    shuffled = records + records[: len(records) // 2]
    rnd.shuffle(shuffled)
    a, b = _logs(spark, records), _logs(spark, shuffled)
    for fn in (profiles.fold_profiles, profiles.join_profiles):
        assert sorted(map(repr, fn(a).collect())) == sorted(map(repr, fn(b).collect()))
    ha = history.join_history(merge_logs(a)).collect()
    hb = history.join_history(merge_logs(b).repartition(3)).collect()
    assert sorted(map(repr, ha)) == sorted(map(repr, hb))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=1, max_size=25))
def test_last_history_row_is_the_snapshot(spark, items):
    logs = _logs(spark, _as_records(items, tombstones=True))
    merged = merge_logs(logs)
    for hist, snap in ((history.fold_history(merged), profiles.fold_profiles(logs)),
                       (history.join_history(merged), profiles.join_profiles(logs))):
        last = latest_records(hist, ["person_id"])
        if "is_delete" in last.columns:
            last = last.where("NOT is_delete")
        cols = ["person_id", "first_name", "last_name", "cell_phone_number", "home_email", "office_email"]
        assert sorted(map(repr, last.select(*cols).collect())) == sorted(map(repr, snap.select(*cols).collect()))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=1, max_size=25))
def test_strategies_agree_without_tombstones_or_alternates(spark, items):
    items = [i for i in items if i[1][1] != "ALTERNATE"] or [("a", ("email", "HOME"), "x")]
    logs = _logs(spark, _as_records(items, tombstones=False))
    assert (sorted(map(repr, profiles.fold_profiles(logs).collect()))
            == sorted(map(repr, profiles.join_profiles(logs).collect())))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=1, max_size=25))
def test_compaction_is_idempotent_and_keeps_latest_values(spark, items):
    email = _logs(spark, _as_records(items, tombstones=True))["email"]
    keys, as_of = ["person_id", "type"], dt.datetime(2025, 1, 1, 0, 0, 10)
    once = compact_log(email, keys, as_of, dt.timedelta(seconds=5))
    twice = compact_log(once, keys, as_of, dt.timedelta(seconds=5))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))

    def live(df):
        return sorted(map(repr, latest_records(df, keys).where("NOT is_delete").collect()))
    assert live(once) == live(email)
