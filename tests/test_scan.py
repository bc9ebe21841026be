"""The ordered scan gives the same answer however hot keys are split into chunks."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.operators.records import merge_logs
from keyfold.operators.scan import ordered_scan
from keyfold.plans import history
from keyfold.sources.logs import read_logs


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


@pytest.mark.parametrize("job", ["fold_history", "join_history", "routed_records", "noop_updates_of",
                                 "slot_intervals", "with_previous_record"])
def test_chunked_scan_equals_unchunked(spark, odd, job):
    merged = merge_logs(read_logs(spark, odd))
    fn = getattr(history, job)
    _same(fn(merged, chunk_rows=3), fn(merged, chunk_rows=10**12))


def test_scan_previous_and_running_last_by_brute_force(spark):
    rows = [
        # key, seq, value (null values are skipped by the running last)
        ("k", 1, "a"), ("k", 2, None), ("k", 2, None), ("k", 5, "b"), ("k", 7, None),
        ("k", 9, "c"), ("k", 11, None), ("j", 3, "x"), ("j", 4, None),
    ]
    df = spark.createDataFrame(rows, "key string, seq long, v string")
    track = {"_v": F.when(F.col("v").isNotNull(), F.struct("v")), "_r": F.struct("seq")}
    for chunk_rows in (1, 2, 100):
        out = ordered_scan(df, ["key"], ["seq"], track, chunk_rows=chunk_rows)
        got = {(r.key, r.seq): (r._v_upto and r._v_upto.v, r._v_before and r._v_before.v,
                                r._r_before and r._r_before.seq) for r in out.collect()}
        want = {}
        for key in {"k", "j"}:
            recs = sorted({(s, v) for k, s, v in rows if k == key})
            last = None
            prev_seq = None
            for s, v in recs:
                before = last
                if v is not None:
                    last = v
                want[(key, s)] = (last, before, prev_seq)
                prev_seq = s
        assert got == want, chunk_rows



ROWS = st.lists(st.tuples(st.sampled_from(["k", "j", "h"]), st.integers(0, 40),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.sampled_from([1, 2, 5, 10**9]), st.booleans())
def test_scan_matches_brute_force(spark, rows, chunk_rows, descending):
    # Copies share key, position and value; give repeated positions one value.
    first = {}
    rows = [(k, s, first.setdefault((k, s), v)) for k, s, v in rows]
    df = spark.createDataFrame(rows, "key string, seq long, v string")
    track = {"_v": F.when(F.col("v").isNotNull(), F.struct("v")), "_r": F.struct("seq")}
    out = ordered_scan(df, ["key"], ["seq"], track, chunk_rows=chunk_rows, descending=descending)
    got = sorted((r.key, r.seq, r._v_upto and r._v_upto.v, r._v_before and r._v_before.v,
                  r._r_before and r._r_before.seq) for r in out.collect())
    want = []
    for key in {k for k, _, _ in rows}:
        recs = sorted({(s, v) for k, s, v in rows if k == key}, reverse=descending)
        last = prev = None
        for s, v in recs:
            before = last
            if v is not None:
                last = v
            want.append((key, s, last, before, prev))
            prev = s
    assert got == sorted(want)


def test_hot_keys_flags_only_the_dominant_key_and_is_repeatable(spark):
    from keyfold.operators.scan import hot_keys
    # Made-up rows: key "hot" holds 6,000 of 6,300 rows, spread over positions 0..59,999.
    df = spark.range(0, 6000).select(F.lit("hot").alias("key"), (F.col("id") * 10).alias("seq")).unionByName(
        spark.range(0, 300).select((F.col("id") % 30).cast("string").alias("key"), F.col("id").alias("seq")))
    first = hot_keys(df, ["key"], "seq", chunk_rows=1000).collect()
    again = hot_keys(df, ["key"], "seq", chunk_rows=1000).collect()
    assert [r.key for r in first] == ["hot"] and first == again
    # About 6 chunks of 1,000 rows.
    assert 5 <= len(first[0]._starts) + 1 <= 8


def test_a_burst_is_split_like_an_even_stream(spark):
    from keyfold.operators.scan import _chunk_at, hot_keys
    # Made-up rows: 6,000 of the key's 6,400 rows arrive within a sliver of its position range.
    df = spark.range(0, 400).select(F.lit("k").alias("key"), (F.col("id") * 10**9).alias("seq")).unionByName(
        spark.range(0, 6000).select(F.lit("k").alias("key"), (F.col("id") + 5 * 10**9 + 1).alias("seq")))
    chunks = (df.join(hot_keys(df, ["key"], "seq", chunk_rows=1000), "key")
                .groupBy(_chunk_at("seq").alias("chunk")).count().collect())
    assert len(chunks) >= 6 and max(r["count"] for r in chunks) <= 2000
