"""Request validation on small hand-made bodies, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest

from keyfold.plans.ingest import records_of, retries_of, validated

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)

# Made-up request bodies for the test; none is real traffic.
EMAIL_CASES = [
    ('{"key":{"personId":"p1","type":"HOME"},"value":{"address":"not-an-email"}}', []),
    ('{"key":{"personId":"p1","type":"HOME"},"value":{"address":" a "}}', []),
    ('{"key":{"personId":"p1","type":"HOME"},"value":{"address":""}}', ["blank_address"]),
    ('{"key":{"personId":"p1","type":"HOME"},"value":{"address":"  "}}', ["blank_address"]),
    ('{"key":{"personId":"p1","type":"HOME"},"value":{"address":"\\t"}}', ["blank_address"]),
    ('{"key":{"personId":"p1","type":"HOME"},"value":{}}', ["blank_address"]),
    ('{"key":{"personId":" ","type":"HOME"},"value":{"address":"a"}}', ["blank_person_id"]),
    ('{"key":{"type":"HOME"},"value":{"address":"a"}}', ["blank_person_id"]),
    ('{"key":{"personId":"p1"},"value":{"address":"a"}}', ["missing_type"]),
    ('{"key":{"personId":"p1","type":null},"value":{"address":"a"}}', ["missing_type"]),
    ('{"key":{"personId":"p1","type":"home"},"value":{"address":"a"}}', ["unknown_type"]),
    ('{"key":{"personId":"p1","type":"CELL"},"value":{"address":"a"}}', ["unknown_type"]),
    ('{}', ["missing_key", "missing_value"]),
    ('{"key":"p1","value":null}', ["missing_key", "missing_value"]),
    ('{"value":{"address":"a"},"key":{"personId":"\\u0070\\u0031","type":"OFFICE"},"extra":1}', []),
    ('{"key":{"personId":"","type":"x"},"value":{"address":null}}', ["blank_address", "blank_person_id", "unknown_type"]),
    ('{oops', ["malformed_json"]),
    ('', ["malformed_json"]),
    ('null', ["malformed_json"]),
    ('[]', ["malformed_json"]),
    ('{"key": {"personId": "p1", "type": "HOME"}, "value": {"addr', ["malformed_json"]),
    (None, ["malformed_json"]),
    ('{"key":{"personId":"p1","type":"HOME"},"value":{"address":"a"}} xyz', ["malformed_json"]),
    ('{"key":{"personId":"p1","type":"HOME"},"value":{"address":"a"}}{"b":1}', ["malformed_json"]),
    ('{"key":{"personId":"p1","type":"HOME"},"value":{"address":"a"}}, {"b":1}', ["malformed_json"]),
    ("{'key':{'personId':'p1','type':'HOME'},'value':{'address':'a'}}", ["malformed_json"]),
    ('{"key":{"personId":"p\t1","type":"HOME"},"value":{"address":"a"}}', ["malformed_json"]),
]


def _requests(spark, bodies):
    rows = [(i, T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")


def test_email_validation_cases(spark):
    judged = validated(_requests(spark, [b for b, _ in EMAIL_CASES]), "email")
    got = {r.request_id: (r.reasons, r.is_valid) for r in judged.collect()}
    for i, (_, want) in enumerate(EMAIL_CASES):
        assert got[i] == (want, not want), EMAIL_CASES[i][0]


def test_valid_requests_become_untrimmed_records(spark):
    judged = validated(_requests(spark, [b for b, _ in EMAIL_CASES]), "email")
    recs = {r.request_id: r for r in records_of(judged, "email").collect()}
    assert recs[1].address == " a " and recs[1].is_delete is False
    assert recs[14].person_id == "p1" and recs[14].type == "OFFICE"


@pytest.mark.parametrize("body,want", [
    ('{"key":{"personId":"p"},"value":{"firstName":"A","lastName":"\\t"}}', ["blank_last_name"]),
    ('{"key":{"personId":"p","type":"HOME"},"value":{"firstName":"A","lastName":"B"}}', []),
    ('{"key":{"personId":"p"}}', ["missing_value"]),
])
def test_name_validation_cases(spark, body, want):
    assert validated(_requests(spark, [body]), "name").first().reasons == want


def test_retries_within_window_only(spark):
    # Made-up bodies: the same text again after 5 s and 100 s, and a re-spaced copy.
    b = '{"key":{"personId":"p"},"value":{"firstName":"A","lastName":"B"}}'
    rows = [(1, T0, b), (2, T0 + dt.timedelta(seconds=5), b), (3, T0 + dt.timedelta(seconds=105), b),
            (4, T0 + dt.timedelta(seconds=106), b.replace(":", ": ")), (5, T0, None), (6, T0, None)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    from pyspark.sql import functions as F
    got = {(r.request_id, r.original_request_id, r.seconds_after)
           for r in retries_of(df.withColumn("kind", F.lit("name")), chunk_rows=1).collect()}
    assert got == {(2, 1, 5.0)}
