"""Framed binary records: golden bytes, malformed frames, round trips and wire profiles."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyfold.plans import profiles, wire
from keyfold.sources.frames import Frames
from keyfold.sources.logs import read_logs, read_table
from keyfold.sources.wire import (RecordSchema, decode_contacts, decode_frame_bytes, decode_records, encode_frame,
                                  load_registry, parse_schema, upgrade_records)

EMAIL_KEY = parse_schema(201, '{"type":"record","name":"EmailKey","namespace":"n","fields":[{"name":"personId",'
                              '"type":"string"},{"name":"type","type":{"type":"enum","name":"EmailType",'
                              '"symbols":["ALTERNATE","HOME","OFFICE"]}}]}')
EMAIL_V2 = parse_schema(212, '{"type":"record","name":"Email","namespace":"n","fields":[{"name":"address",'
                             '"type":"string"},{"name":"type","type":{"type":"enum","name":"EmailType",'
                             '"symbols":["ALTERNATE","HOME","OFFICE"]}},{"name":"source","type":["null","string"],'
                             '"default":null}]}')
NAME = parse_schema(206, '{"type":"record","name":"PersonName","namespace":"n","fields":[{"name":"firstName",'
                         '"type":"string"},{"name":"lastName","type":"string"}]}')
EMAIL_V1 = parse_schema(202, '{"type":"record","name":"Email","namespace":"n","fields":[{"name":"address",'
                             '"type":"string"},{"name":"type","type":{"type":"enum","name":"EmailType",'
                             '"symbols":["ALTERNATE","HOME","OFFICE"]}}]}')
PROFILE = parse_schema(208, '{"type":"record","name":"Person","namespace":"n","fields":['
                            + ",".join('{"name":"%s","type":["null","string"],"default":null}' % f for f in
                                       ("firstName", "lastName", "cellPhoneNumber", "homeEmail", "officeEmail"))
                            + ']}')
PERSON_KEY = parse_schema(207, '{"type":"record","name":"PersonKey","namespace":"n","fields":[{"name":"personId",'
                               '"type":"string"}]}')
SCHEMAS = {s.schema_id: s for s in (EMAIL_KEY, EMAIL_V1, EMAIL_V2, NAME, PERSON_KEY)}


def _encode(spark, schema: RecordSchema, **values):
    cols = {k: F.lit(v).cast("string") for k, v in values.items()}
    return spark.range(1).select(encode_frame(schema, cols).alias("b")).first().b


@pytest.mark.parametrize("schema,values,body", [
    (EMAIL_KEY, {"personId": "p1", "type": "ALTERNATE"}, "04703100"),
    (EMAIL_V1, {"address": "a@b", "type": "HOME"}, "0661406202"),
    (NAME, {"firstName": "Zoë", "lastName": "Li"}, "085A6FC3AB044C69"),
    (PERSON_KEY, {"personId": "x" * 64}, "8001" + "78" * 64),
    (EMAIL_V2, {"address": "a@b", "type": "HOME", "source": None}, "066140620200"),
    (EMAIL_V2, {"address": "a@b", "type": "HOME", "source": "s"}, "06614062020202" + "73"),
])
def test_golden_bytes_both_ways(spark, schema, values, body):
    frame = bytes.fromhex("00" + format(schema.schema_id, "08X") + body)
    assert bytes(_encode(spark, schema, **values)) == frame
    name, fields = decode_frame_bytes(frame, SCHEMAS)
    assert name == schema.name
    from keyfold.sources.wire import FIELD_COLUMNS
    assert {FIELD_COLUMNS[k]: v for k, v in values.items()} == {k: v for k, v in fields.items()}


@pytest.mark.parametrize("frame", [
    "01000000C9" + "04703100",        # wrong first byte
    "00000003E7" + "04703100",        # unregistered id
    "000000C9" ,                      # shorter than the header
    "00000000C9" + "047031",          # truncated enum
    "00000000C9" + "0470310000",      # trailing byte
    "00000000C9" + "04703106",        # enum index out of range
    "00000000C9" + "03703100",        # negative string length
    "00000000C9" + "04FF3100",        # not UTF-8
    "00000000D4" + "066140620204",    # union branch 2
])
def test_malformed_frames_do_not_decode(frame):
    assert decode_frame_bytes(bytes.fromhex(frame), SCHEMAS) is None


def test_tombstones_and_bad_values_in_batches(spark):
    key = bytes.fromhex("00000000C9" + "04703102")           # EmailKey p1 HOME
    good = bytes.fromhex("00000000D4" + "066140620200")      # Email v2 a@b HOME, no source
    bad = bytes.fromhex("00000000D4" + "0661406202")         # Email v2 missing its union
    rows = [("t", 0, 1, key, good), ("t", 0, 2, key, None), ("t", 0, 3, key, bad), ("t", 0, 4, bad, good)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    got = {r.offset: r for r in decode_records(df, SCHEMAS).collect()}
    assert (got[1].ok, got[1].kind, got[1].person_id, got[1].type, got[1].address) == (True, "email", "p1", "HOME", "a@b")
    assert (got[2].ok, got[2].is_delete, got[2].kind, got[2].address) == (True, True, "email", None)
    assert (got[3].ok, got[3].address, got[3].person_id) == (False, None, "p1")
    assert (got[4].ok, got[4].person_id) == (False, None)


def test_encode_then_decode_restores_every_record(spark, odd):
    logs = read_logs(spark, odd)
    registry = read_table(spark, odd, "schema_registry")
    encoded = wire.encoded_logs(logs, registry)
    schemas, _ = load_registry(registry)
    framed = encoded.where("ok").select("seq", F.col("topic"), F.lit(0).alias("partition"),
                                        F.col("seq").alias("offset"), "key", "value")
    decoded = {r.seq: r for r in decode_records(framed, schemas).collect()}
    assert all(r.ok for r in decoded.values())
    for kind, df in logs.items():
        for r in df.dropDuplicates(["seq"]).collect():
            d = decoded.get(r.seq)
            if d is None:
                # Only records with a null payload field cannot be encoded.
                assert not r.is_delete and any(r[c] is None for c in df.columns if c not in
                                               ("person_id", "type", "is_delete", "seq", "ts"))
                continue
            assert (d.kind, d.person_id, d.is_delete) == (kind, r.person_id, r.is_delete)
            if kind != "name":
                assert d.type == r.type
            if not r.is_delete:
                for c in ("address", "phone_number", "first_name", "last_name"):
                    if c in df.columns:
                        assert d[c] == r[c]


def test_profiles_from_wire_equal_a_brute_force_fold(spark, odd):
    got = {r.person_id: tuple(r)[1:] for r in wire.profiles_from_wire(spark, odd).collect()}
    decoded = wire.decode_wire_records(spark, odd).where("topic = 'contact-merged' AND ok AND NOT is_delete")
    recs = sorted(decoded.collect(), key=lambda r: (r.partition, r.offset))
    want: dict[str, list] = {}
    for r in recs:
        p = want.setdefault(r.person_id, [None] * 5)
        if r.kind == "name":
            p[0], p[1] = r.first_name, r.last_name
        elif r.kind == "phone" and r.type == "CELL":
            p[2] = r.phone_number
        elif r.kind == "email" and r.type == "HOME":
            p[3] = r.address
        elif r.kind == "email" and r.type == "OFFICE":
            p[4] = r.address
    assert got == {k: tuple(v) for k, v in want.items()}


def test_profile_record_with_optional_fields(spark):
    values = {"firstName": "A", "lastName": None, "cellPhoneNumber": None, "homeEmail": None, "officeEmail": None}
    assert bytes(_encode(spark, PROFILE, **values)) == bytes.fromhex("00000000D0" + "02024100000000")


def test_nested_records_restore_both_sides(spark, odd):
    contacts = profiles.join_email_phone(spark, odd)
    frames = wire.publish_contact_aggregates(spark, odd)
    got = decode_contacts(frames)
    assert got.where("NOT ok").isEmpty()
    assert sorted(map(repr, got.select(*contacts.columns).collect())) == sorted(map(repr, contacts.collect()))


def test_nested_record_bytes(spark):
    schema = ("person_id string, email struct<home_email: string, office_email: string>, "
              "phone struct<cell_number: string, landline_number: string>")
    rows = [("p1", ("é", None), None), ("p2", (None, None), ("5", "6")), ("p3", None, (None, None))]
    got = {r.person_id: r.value.hex()[10:] for r in wire.contact_frames(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"p1": "02" + "00" + "0204c3a9" + "00" + "00", "p2": "02" + "000000" + "02" + "020235" + "020236",
                   "p3": "00" + "02" + "0000"}


def test_records_move_to_the_newest_schema(spark):
    """Email gains two fields, loses one symbol and reorders the rest; names drop a field; keys have no newer schema."""
    registry = [("t-n.Email", 1, EMAIL_V1), ("t-n.Email", 2, None), ("t-n.PersonName", 1, NAME), ("t-n.PersonName", 3, None)]
    texts = {"t-n.Email": '{"type":"record","name":"Email","namespace":"n","fields":[{"name":"source","type":["null","string"],"default":null},'
                          '{"name":"type","type":{"type":"enum","name":"T","symbols":["OFFICE","HOME"]}},{"name":"address","type":["null","string"]},'
                          '{"name":"note","type":"string","default":"é"}]}',
             "t-n.PersonName": '{"type":"record","name":"PersonName","namespace":"n","fields":[{"name":"lastName","type":"string"}]}'}
    newest = {s: parse_schema(400 + v, texts[s]) for s, v, old in registry if old is None}
    key, email, name = "00000000CF047031", "00000000CA066140620", "00000000CE024102" + "42"
    rows = [(1, "t", key, email + "2"), (2, "t", key, email + "4"), (3, "t", key, email + "0"), (4, "t", key, name), (5, "u", key, name),
            (6, "t", key, None), (7, "t", name, name), (8, "t", key, name + "00")]
    df = spark.createDataFrame([(o, t, bytes.fromhex(k), v and bytes.fromhex(v)) for o, t, k, v in rows],
                               "offset int, topic string, key binary, value binary")
    got = {r.offset: (r.ok, r.value and r.value.hex().upper()) for r in upgrade_records(df, SCHEMAS, newest).collect()}
    head = "0000000192"  # schema 402
    assert got[1] == (True, head + "00" + "02" + "0206614062" + "04C3A9") and got[2] == (True, head + "00" + "00" + "0206614062" + "04C3A9")
    assert got[3] == (False, email + "0")  # the newest schema does not know the symbol
    assert got[4] == (True, "0000000193" + "0242") and got[5] == (True, name) and got[6] == (True, None)
    assert got[7] == (False, name) and got[8] == (False, name + "00")


def test_upgraded_topics_decode_to_the_same_rows(spark, odd):
    registry = read_table(spark, odd, "schema_registry")
    once = wire.upgrade_wire_records(spark, odd)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(wire.decoded_wire(once.drop("ok"), registry)) == rows(wire.decode_wire_records(spark, odd))
    again = wire.upgraded_wire(once.drop("ok"), registry)
    assert rows(again) == rows(once) and once.where("NOT ok").count() > 0
    ids = {int.from_bytes(r.value[1:5], "big") for r in once.where("ok AND value IS NOT NULL").select("value").collect()}
    assert 202 not in ids and 212 in ids


def test_batches_decode_like_single_frames(spark):
    """Random bytes and random cuts of good frames: a batch gives what each frame gives alone."""
    r = random.Random(4)
    good = ["00000000D4066140620202" + "0273", "00000000CE085A6FC3AB044C69", "00000000CA0661406202", "00000000D4066140620200"]
    frames = []
    for _ in range(600):
        f = bytearray(bytes.fromhex(r.choice(good)))
        for _ in range(r.randrange(3)):
            f[r.randrange(len(f))] = r.randrange(256)
        frames.append(bytes(f[:r.randrange(len(f) + 1)] if r.random() < 0.3 else f))
    known = list(SCHEMAS.values())
    found = Frames(pa.array([*frames, None], pa.binary()).slice(0), known)
    address = found.strings("address", found.record >= 0).to_pylist()
    for i, frame in enumerate(frames):
        alone = decode_frame_bytes(frame, SCHEMAS)
        assert (alone is None) == (found.record[i] < 0) and (alone is None or alone[1].get("address") == address[i])
    assert found.record[-1] == -1 and 100 < (found.record >= 0).sum() < 500
