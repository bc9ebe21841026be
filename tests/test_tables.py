"""Stored tables: incremental merges, materialized streams, bucketed layouts and clusters."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from keyfold.operators.records import merge_logs
from keyfold.plans import incremental, profiles
from keyfold.sources.logs import read_logs


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_incremental_merges_equal_full_fold_however_split(spark, odd):
    merged = merge_logs(read_logs(spark, odd))
    want = _rows(profiles.fold_profiles(read_logs(spark, odd)))
    for cuts in ([4_000_000_000_000_000], [2_000_000_000_000_000, 5_000_000_000_000_000, 7_000_000_000_000_000]):
        table = incremental.ProfileTable(spark, tempfile.mkdtemp(prefix="keyfold-table-") + "/t")
        table.create(merged.where(F.col("seq") <= cuts[0]))
        bounds = cuts + [None]
        for lo, hi in zip(bounds, bounds[1:]):
            part = merged.where(F.col("seq") > lo)
            table.merge(part if hi is None else part.where(F.col("seq") <= hi))
        assert _rows(table.read()) == want
        # Merging the same later records again changes nothing.
        table.merge(merged.where(F.col("seq") > cuts[0]))
        assert _rows(table.read()) == want


def test_buckets_agree_across_tables(spark, sf0001):
    from keyfold.plans import layout
    got = layout.co_partition_by_person(spark, sf0001, buckets=5).collect()
    by_person = {}
    for r in got:
        assert 0 <= r.bucket < 5
        by_person.setdefault(r.person_id, set()).add(r.bucket)
    assert all(len(b) == 1 for b in by_person.values())
    tables = layout.person_tables(spark, sf0001)
    want = sorted((name, r.person_id) for name, df in tables.items() for r in df.select("person_id").collect())
    assert sorted((r.table, r.person_id) for r in got) == want


def test_clusters_equal_a_brute_force_union_find(spark, sf001):
    from keyfold.plans import clusters
    prof = profiles.profiles_by_fold(spark, sf001).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = {}
    for r in prof:
        for k, v in (("email", r.home_email), ("email", r.office_email), ("phone", r.cell_phone_number)):
            if v is not None:
                holders.setdefault((k, v), set()).add(r.person_id)
    for people in holders.values():
        people = sorted(people)
        for p in people[1:]:
            parent[find(p)] = find(people[0])
    comps = {}
    for p in {p for ps in holders.values() if len(ps) > 1 for p in ps}:
        comps.setdefault(find(p), []).append(p)
    want = sorted((p, min(ps), len(ps)) for ps in comps.values() if len(ps) > 1 for p in ps)
    got = sorted((r.person_id, r.cluster_id, r.cluster_size)
                 for r in clusters.contact_clusters(spark, sf001).collect())
    assert got == want


def test_materialized_batches_are_idempotent_on_replay(spark):
    from keyfold.streaming.sinks import read_upserts, upsert_sink
    path = tempfile.mkdtemp(prefix="keyfold-upserts-") + "/t"
    sink = upsert_sink(path)
    b0 = spark.createDataFrame([("p1", "a", False), ("p2", "b", False)], "person_id string, v string, is_delete boolean")
    b1 = spark.createDataFrame([("p1", "c", False), ("p2", None, True)], "person_id string, v string, is_delete boolean")
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)  # the same batch replayed after a failure
    assert _rows(read_upserts(spark, path, ["person_id"], ["v"])) == _rows(
        spark.createDataFrame([("p1", "c")], "person_id string, v string"))


def test_join_of_co_partitioned_tables(spark, sf0001):
    from keyfold.plans import layout
    root = tempfile.mkdtemp(prefix="keyfold-buckets-")
    tables = layout.person_tables(spark, sf0001)
    names = layout.co_partition(tables | {"person": layout.all_people(tables)}, root, 4, prefix="t_join_check")
    got = layout.profiles_from_buckets(spark, names)
    assert _rows(got) == _rows(profiles.profiles_by_join(spark, sf0001))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = layout.profiles_from_buckets(spark, names)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan


def test_person_tables_from_one_aggregate_equal_the_separate_tables(spark, odd):
    from keyfold.plans import layout
    from keyfold.sources.logs import read_logs
    logs = read_logs(spark, odd)
    home, office = profiles.email_tables(logs["email"])
    want = {"home_email": home, "office_email": office, "phone": profiles.phone_aggregate(logs["phone"]),
            "name": profiles.name_table(logs["name"])}
    got = layout.person_tables(spark, odd)
    for name, df in want.items():
        assert _rows(got[name].select(*df.columns)) == _rows(df), name
