"""Stored profile tables, long chains of shared values, and the layout of keyed logs."""

from __future__ import annotations

import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyfold.functions.text import normal_id
from keyfold.model import LOG_DDL
from keyfold.operators import components
from keyfold.operators.records import merge_logs
from keyfold.plans import incremental, stored
from keyfold.sources.logs import PROFILE_BATCHES_DDL, write_keyed_log

BATCHES = [(1, "a", False, "Ann", "Lee", "1", "h", "o"), (1, "b", False, "Bo", "Ray", None, None, None),
           (1, "c", False, "Cy", "Fox", None, None, None), (4, "a", False, "Ann", None, None, "h2", None),
           (4, "a", False, "Ann", None, None, "h2", None), (7, "b", True, "stale", None, None, None, None)]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_snapshot_and_resumed_merges(spark):
    path = tempfile.mkdtemp(prefix="keyfold-stored-") + "/t"
    table = spark.createDataFrame(BATCHES, PROFILE_BATCHES_DDL)
    want = [("a", "Ann", None, None, "h2", None), ("c", "Cy", "Fox", None, None, None)]
    assert _rows(stored.current(table)) == want
    stored.write_snapshot(table, path)
    read = lambda: spark.read.schema(PROFILE_BATCHES_DDL).parquet(path)
    assert _rows(stored.current(read())) == want and {r[0] for r in read().select("batch_id").collect()} == {7}
    email = [("a", "HOME", None, False, 20, None), ("b", "ALTERNATE", "x", False, 21, None), ("c", "OFFICE", "gone", True, 22, None),
             ("d", "OFFICE", "d1", False, 23, None), ("d", "OFFICE", "d2", False, 24, None)]
    logs = {"email": spark.createDataFrame(email, LOG_DDL["email"]), "phone": spark.createDataFrame([], LOG_DDL["phone"]),
            "name": spark.createDataFrame([], LOG_DDL["name"])}
    for _ in range(2):  # merging the same records again changes nothing
        stored.resume(spark, path, merge_logs(logs))
        assert _rows(stored.current(read())) == [
            ("a", "Ann", None, None, None, None), ("b", None, None, None, None, None), want[1], ("d", None, None, None, None, "d2")]


def test_a_stored_profile_table_is_opened_again_by_name(spark):
    path = tempfile.mkdtemp(prefix="keyfold-stored-") + "/t"
    log = lambda *rows: merge_logs({"email": spark.createDataFrame([(*r, None) for r in rows], LOG_DDL["email"])})
    first = incremental.ProfileTable(spark, path, name="reopened_profiles")
    first.create(log(("a", "HOME", "a1", False, 1), ("b", "HOME", "b1", False, 2)))
    for _ in range(2):  # merging the same records again changes nothing
        again = incremental.ProfileTable(spark, path, name="reopened_profiles")
        again.merge(log(("a", "OFFICE", "a3", False, 3), ("b", "HOME", "b4", False, 4)))
        assert _rows(again.read()) == [("a", None, None, None, "a1", "a3"), ("b", None, None, None, "b4", None)]
    with pytest.raises(ValueError):
        again.create(log())


def test_long_chains_settle_in_few_rounds(spark, monkeypatch):
    rounds = []
    plain = components._state
    monkeypatch.setattr(components, "_state", lambda edges: rounds.append(1) or plain(edges))
    edges = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components.connected_components(edges).agg(F.count("*"), F.max("component")).first()
    assert tuple(got) == (1001, 0) and len(rounds) < 30


def test_keyed_logs_are_sorted_and_written_by_many_tasks(spark):
    path = tempfile.mkdtemp(prefix="keyfold-log-") + "/t"
    write_keyed_log(spark.range(20_000).select(F.lit("hot").alias("person_id"), F.col("id").alias("seq")).repartition(4), path, 2)
    files = glob.glob(path + "/partition=*/*.parquet")
    assert len(files) > 2
    for f in files:
        seq = pq.read_table(f)["seq"].to_pylist()
        assert seq == sorted(seq)


def test_ids_are_lower_cased_one_character_at_a_time(spark):
    df = spark.createDataFrame([(" ΟΔΟΣ\t",), ("İX",), ("Ann ",), (None,)], "p string")
    assert [r[0] for r in df.select(normal_id(F.col("p"))).collect()] == ["οδοσ", "ix", "ann", None]
