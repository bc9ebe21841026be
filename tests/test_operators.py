"""Record operators on small hand-made logs (all values made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyfold.model import LOG_DDL
from keyfold.operators.joins import flatten, nest, outer_join_tables
from keyfold.operators.records import branch, dispatch, merge_logs, rekey

T0 = dt.datetime(2025, 1, 1)


def test_branch_routes_to_first_match_and_drops_the_rest(spark):
    df = spark.createDataFrame([("p", t, "a", False, i, T0) for i, t in
                                enumerate(["HOME", "OFFICE", "ALTERNATE", None, "HOME"])], LOG_DDL["email"])
    home, office = branch(df, [F.col("type") == "HOME", F.col("type").isin("HOME", "OFFICE")])
    assert sorted(r.seq for r in home.collect()) == [0, 4]
    assert sorted(r.seq for r in office.collect()) == [1]


def test_rekey_replaces_only_keys(spark):
    df = spark.createDataFrame([("p", "HOME", "a", False, 1, T0)], LOG_DDL["email"])
    out = rekey(df, person_id=F.upper("person_id")).first()
    assert (out.person_id, out.type, out.address) == ("P", "HOME", "a")


def test_nest_and_flatten_keep_absent_sides_null(spark):
    a = spark.createDataFrame([("p1", "x", None)], "person_id string, f string, g string")
    b = spark.createDataFrame([("p2", "y")], "person_id string, h string")
    joined = outer_join_tables([nest(a, ["person_id"], "left", ["f", "g"]),
                                nest(b, ["person_id"], "right", ["h"])], ["person_id"])
    rows = {r.person_id: r for r in joined.collect()}
    assert rows["p1"].right is None and rows["p1"].left.g is None and rows["p1"].left is not None
    flat = {r.person_id: tuple(r)[1:] for r in
            flatten(joined, ["person_id"], {"f": "left.f", "h": "right.h"}).collect()}
    assert flat == {"p1": ("x", None), "p2": (None, "y")}


def test_dispatch_keeps_records_without_slot(spark):
    logs = {
        "email": spark.createDataFrame([("p", "ALTERNATE", "a", False, 1, T0), ("p", "HOME", "h", True, 2, T0)],
                                       LOG_DDL["email"]),
        "phone": spark.createDataFrame([("p", "LANDLINE", "1", False, 3, T0), ("p", "CELL", "2", False, 4, T0)],
                                       LOG_DDL["phone"]),
        "name": spark.createDataFrame([("p", "A", "B", False, 5, T0)], LOG_DDL["name"]),
    }
    got = {r.seq: r.slot for r in dispatch(merge_logs(logs)).collect()}
    assert got == {1: None, 2: "home_email", 3: None, 4: "cell_phone_number", 5: "name"}
