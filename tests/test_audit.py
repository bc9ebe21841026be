"""Approximate reports stay within their stated error; JSON exports round-trip."""

from __future__ import annotations

import json
import math

from keyfold.plans import audit
from keyfold.plans.sql import load
from tests.oracle import duck


def test_approx_distinct_persons_within_five_percent(spark, sf001):
    got = {(r.kind, r.day): r.persons_estimate for r in audit.approx_distinct_persons(spark, sf001).collect()}
    want = {(k, d): n for k, d, n, *_ in duck(sf001).sql(
        f"SELECT kind, day, persons FROM ({load('person_activity_by_day')})").fetchall()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_quantiles_within_rank_error(spark, sf001):
    rows = audit.approx_changes_per_person_quantiles(spark, sf001).collect()
    counts = {}
    for kind, c in duck(sf001).sql(
            "SELECT kind, count(DISTINCT seq) FROM merged_log GROUP BY kind, person_id".replace(
                "merged_log", f"({load('merge_logs')})")).fetchall():
        counts.setdefault(kind, []).append(c)
    assert len(rows) == 3 * 4
    for r in rows:
        cs = sorted(counts[r.kind])
        n = len(cs)
        target = math.ceil(r.q * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert r.records_at_q in cs[lo - 1:hi], (r.kind, r.q)


def test_export_log_json_round_trips(spark, odd):
    got = {r.seq: r for r in audit.export_log_json(spark, odd).collect()}
    recs = duck(odd).sql(load("merge_logs")).fetchall()
    assert len(got) == len({r[1] for r in recs})
    for kind, seq, person_id, type_, address, phone, first, last, is_delete, _ in recs:
        row = got[seq]
        key = json.loads(row.key_json)
        assert key == ({"person_id": person_id} if kind == "name" else {"person_id": person_id, "type": type_})
        if is_delete:
            assert row.value_json is None
            continue
        value = json.loads(row.value_json)
        want = {"email": {"address": address, "type": type_}, "phone": {"phone_number": phone, "type": type_},
                "name": {"first_name": first, "last_name": last}}[kind]
        assert value == want


def test_export_after_position(spark, sf001):
    rows = audit.export_log_json_after(spark, sf001, after_seq=4_000_000_000_000_000).collect()
    n = duck(sf001).sql(f"SELECT count(*) FROM ({load('merge_logs')}) WHERE seq > 4000000000000000").fetchall()[0][0]
    assert len(rows) == n and all(r.seq > 4_000_000_000_000_000 for r in rows)


def test_heavy_hitters_have_exact_shares(spark, sf001):
    exact = {(r.kind, r.person_id): r.share_estimate for r in audit.approx_top_persons(spark, sf001).collect()}
    all_shares = {(k, p): s for k, p, s in duck(sf001).sql(
        f"""SELECT kind, person_id, count(DISTINCT seq) / sum(count(DISTINCT seq)) OVER (PARTITION BY kind)
            FROM ({load('merge_logs')}) GROUP BY kind, person_id""").fetchall()}
    assert exact and set(exact) == {key for key, share in all_shares.items() if share >= 0.01}
    for key, share in exact.items():
        assert abs(share - all_shares[key]) < 1e-12, key
