"""Standalone jobs write what they promise, and their tables read back as the queries."""

from __future__ import annotations

import tempfile

from keyfold import jobs
from keyfold.plans import ingest, profiles


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_fold_job_writes_merged_log_and_profiles(spark, sf0001):
    out = tempfile.mkdtemp(prefix="keyfold-job-")
    jobs.JOBS["profiles_by_fold"](spark, sf0001, out)
    assert _rows(spark.read.parquet(f"{out}/profiles")) == _rows(profiles.profiles_by_fold(spark, sf0001))
    merged = spark.read.parquet(f"{out}/merged_log")
    assert merged.count() == profiles.merged_log(spark, sf0001).count()
    from pyspark.sql import functions as F
    spread = merged.groupBy("person_id").agg(F.count_distinct("partition").alias("n"))
    assert spread.where("n > 1").count() == 0


def test_join_job_writes_person_logs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="keyfold-job-")
    jobs.JOBS["profiles_by_join"](spark, sf0001, out)
    assert _rows(spark.read.parquet(f"{out}/profiles")) == _rows(profiles.profiles_by_join(spark, sf0001))
    for t in ("home_email_by_person", "office_email_by_person", "name_by_person", "phone_aggregate"):
        assert spark.read.parquet(f"{out}/{t}").count() > 0


def test_ingest_job_appends_log_and_rejects(spark, sf0001):
    out = tempfile.mkdtemp(prefix="keyfold-job-")
    jobs.JOBS["ingest_email_requests"](spark, sf0001, out)
    log = spark.read.parquet(f"{out}/email_log.parquet")
    rejects = spark.read.parquet(f"{out}/email_rejects")
    judged = ingest.validate_email_requests(spark, sf0001)
    assert log.count() == judged.where("is_valid").count()
    assert rejects.count() == judged.where("NOT is_valid").count()
    assert set(log.columns) >= {"person_id", "type", "address", "is_delete", "seq", "ts"}


def test_ingested_requests_reach_the_profiles_once(spark):
    # Made-up people and requests: p has a HOME email in the log, and a request brings a newer one.
    import datetime as dt

    from keyfold.sources.logs import TABLE_DDL
    out, t0 = tempfile.mkdtemp(prefix="keyfold-job-"), dt.datetime(2025, 1, 1)
    logs = {"email_log": [("p", "HOME", "old", False, 9_000_000_000_000, t0)], "phone_log": [],
            "name_log": [("p", "Ada", "Lund", False, 9_000_000_000_005, t0)]}
    for table, rows in logs.items():
        spark.createDataFrame(rows, TABLE_DDL[table]).write.parquet(f"{out}/{table}.parquet")
    body = '{"key":{"personId":"p","type":"HOME"},"value":{"address":"%s"}}'
    requests = [(3, t0, body % "new"), (7, t0, body % "newest"), (5, t0, body % "newer"), (8, t0, "{oops")]
    spark.createDataFrame(requests, TABLE_DDL["email_requests"]).write.parquet(f"{out}/email_requests.parquet")
    for _ in range(2):
        jobs.JOBS["ingest_email_requests"](spark, out, out)
        assert [tuple(r) for r in profiles.profiles_by_fold(spark, out).collect()] == [
            ("p", "Ada", "Lund", None, "newest", None)]
        assert spark.read.parquet(f"{out}/email_log.parquet").count() == 4
        assert spark.read.parquet(f"{out}/email_rejects").count() == 1


def test_every_job_writes_its_tables(spark, sf0001):
    from pyspark.sql import functions as F
    out = tempfile.mkdtemp(prefix="keyfold-jobs-")
    for name in ("merge_logs", "route_to_person_topics", "compact_contact_logs", "profile_history_by_join",
                 "audit_contact_logs", "validate_name_requests", "parse_requests", "decode_wire_records",
                 "top_active_persons"):
        jobs.JOBS[name](spark, sf0001, f"{out}/{name}")
    routed = {t: spark.read.parquet(f"{out}/route_to_person_topics/{t}") for t in
              ("home_email", "office_email", "name", "phone")}
    assert {df.select(F.max("partition")).first()[0] for df in routed.values()} <= set(range(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    for kind in ("email", "phone", "name"):
        spark.read.parquet(f"{out}/compact_contact_logs/{kind}_log").first()
    assert spark.read.parquet(f"{out}/parse_requests/malformed").count() > 0
    assert spark.read.parquet(f"{out}/top_active_persons/result").count() == 100
