"""Framed binary broker records, decoded and encoded.

A frame is byte 0x00, a 4-byte big-endian schema id, then the record body
in the compact binary record encoding of that (writer) schema: a string is
its UTF-8 byte length as a zig-zag variable-length integer followed by the
bytes, an enum is its symbol index the same way, and an optional field is a
branch index (0 for null) followed by the value.

Encoding is made of ordinary column expressions (hex text of UTF-8 bytes
and variable-length integers, concatenated and turned into binary), so it
runs in generated JVM code.  Decoding walks variable-length fields whose
offsets depend on each other; it runs as a ``mapInArrow`` step that reads
whole batches column by column (:mod:`keyfold.sources.frames`).  The schema
registry is a small fixed table (a dozen rows that do not grow), read once on
the driver.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.session import ship_with_tasks
from keyfold.sources import frames

# Record fields and the column each one fills.
FIELD_COLUMNS = {
    "personId": "person_id",
    "type": "type",
    "address": "address",
    "phoneNumber": "phone_number",
    "firstName": "first_name",
    "lastName": "last_name",
    "source": "source",
}
DECODED_COLUMNS = ("person_id", "type", "address", "phone_number", "first_name", "last_name", "source")
# Record kind of each record name; key records tell the kind of a tombstone.
KIND_OF_RECORD = {
    "Email": "email", "Phone": "phone", "PersonName": "name",
    "EmailKey": "email", "PhoneKey": "phone", "PersonNameKey": "name", "PersonKey": None,
}
VALUE_RECORDS = ("Email", "Phone", "PersonName")
MAX_VARINT_BYTES = 5


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "enum" or "record"; "optional_string" and "optional_record" may be null
    symbols: tuple[str, ...] = ()
    fields: tuple[Field, ...] = ()
    has_default: bool = False
    default: str | None = None


@dataclass(frozen=True)
class RecordSchema:
    schema_id: int
    name: str
    full_name: str
    fields: tuple[Field, ...]

    def all_symbols(self) -> Iterator[str]:
        pending = list(self.fields)
        while pending:
            field = pending.pop()
            yield from field.symbols
            pending.extend(field.fields)


# Records published under a person: their schema ids, and the column behind each field.
PROFILE_FIELD_COLUMNS = {"firstName": "first_name", "lastName": "last_name", "cellPhoneNumber": "cell_phone_number",
                         "homeEmail": "home_email", "officeEmail": "office_email"}
PHONE_FIELD_COLUMNS = {"cellNumber": "cell_number", "landlineNumber": "landline_number"}
PUBLISHED_COLUMNS = {"personId": "person_id", **PROFILE_FIELD_COLUMNS, **PHONE_FIELD_COLUMNS}
PERSON_KEY = RecordSchema(207, "PersonKey", "PersonKey", (Field("personId", "string"),))
PROFILE_RECORD = RecordSchema(301, "Person", "Person", tuple(Field(f, "optional_string") for f in PROFILE_FIELD_COLUMNS))
PHONE_RECORD = RecordSchema(302, "PhoneAggregate", "PhoneAggregate",
                            tuple(Field(f, "optional_string") for f in PHONE_FIELD_COLUMNS))
# A person's e-mail and phone sides as nested records, either of which may be absent.
CONTACT_FIELDS = {"email": {"alternateEmail": None, "homeEmail": "home_email", "officeEmail": "office_email"}, "phone": PHONE_FIELD_COLUMNS}
CONTACT_RECORD = RecordSchema(303, "EmailPhoneAggregate", "EmailPhoneAggregate", tuple(
    Field(side, "optional_record", fields=tuple(Field(f, "optional_string") for f in columns)) for side, columns in CONTACT_FIELDS.items()))


def _parse_field(doc: Mapping, schema_id: int) -> Field:
    kind, symbols, fields = doc["type"], (), ()
    optional = isinstance(kind, list) and len(kind) == 2 and kind[0] == "null"
    if optional:
        kind = kind[1]
    if isinstance(kind, dict):
        symbols = tuple(kind.get("symbols", ()))
        fields = tuple(_parse_field(f, schema_id) for f in kind.get("fields", ()))
        kind = kind["type"]
    if kind not in ("string", "record") and (kind != "enum" or optional):
        raise ValueError(f"unsupported field type in schema {schema_id}: {doc['type']!r}")
    return Field(doc["name"], f"optional_{kind}" if optional else kind, symbols, fields, "default" in doc, doc.get("default"))


def parse_schema(schema_id: int, text: str) -> RecordSchema:
    """A registered record schema of strings, enums and nested records, each but the enums also optional."""
    doc = json.loads(text)
    ns = doc.get("namespace")
    full = f"{ns}.{doc['name']}" if ns else doc["name"]
    return RecordSchema(schema_id, doc["name"], full, tuple(_parse_field(f, schema_id) for f in doc["fields"]))


def newest_schemas(registry: DataFrame) -> dict[str, RecordSchema | None]:
    """The schema with the highest version of every subject; None where it has fields of unsupported types."""
    newest: dict[str, RecordSchema | None] = {}
    for r in registry.select("subject", "version", "schema_id", "schema").distinct().orderBy("version").collect():
        try:
            newest[r.subject] = parse_schema(r.schema_id, r.schema)
        except ValueError:
            newest[r.subject] = None
    return newest


def load_registry(registry: DataFrame) -> tuple[dict[int, RecordSchema], dict[tuple[str, int], int]]:
    """Schemas by id, and schema id by (subject, version).

    The registry is a fixed table of about a dozen rows, so it is read on
    the driver; the rows only shape the decoding expressions.  A schema with
    fields that no log column holds is left out, so its records alone count as
    not decodable.
    """
    by_id: dict[int, RecordSchema] = {}
    by_subject: dict[tuple[str, int], int] = {}
    for r in registry.select("subject", "version", "schema_id", "schema").distinct().collect():
        try:
            schema = parse_schema(r.schema_id, r.schema)
        except ValueError:
            continue
        if all(f.name in FIELD_COLUMNS for f in schema.fields):
            by_id.setdefault(r.schema_id, schema)
            by_subject[(r.subject, r.version)] = r.schema_id
    return by_id, by_subject


# -- Decoding ----------------------------------------------------------------------

def _ship() -> None:
    ship_with_tasks(frames)
    ship_with_tasks(sys.modules[__name__])


def decode_frame_bytes(frame: bytes, schemas: Mapping[int, RecordSchema], columns: Mapping[str, str] = FIELD_COLUMNS,
                       ) -> tuple[str, dict[str, str | None]] | None:
    """(record name, column values) of one frame without nested records, or None when it does not decode exactly."""
    known = list(schemas.values())
    found = frames.Frames(pa.array([frame], pa.binary()), known)
    if found.record[0] < 0:
        return None
    schema = known[found.record[0]]
    return schema.name, {columns[f.name]: found.strings(f.name, np.ones(1, bool))[0].as_py() for f in schema.fields}


def _roles(batch: pa.RecordBatch, schemas: Sequence[RecordSchema]) -> tuple[frames.Frames, frames.Frames, np.ndarray, np.ndarray, np.ndarray]:
    """(keys, values, which keys decode, which values do, tombstones); a key must be a key record and a value a value record."""
    keys, values = (frames.Frames(batch.column(c), schemas) for c in ("key", "value"))
    holds_value = np.array([s.name in VALUE_RECORDS for s in schemas] + [False])  # the last one stands for frames that do not decode
    tombstones = np.asarray(batch.column("value").is_null())
    return (keys, values, (keys.record >= 0) & ~holds_value[keys.record], tombstones | holds_value[values.record], tombstones)


def _decode_batches(schemas: Mapping[int, RecordSchema], passthrough: Sequence[str]):
    known = list(schemas.values())
    kinds = pa.array([KIND_OF_RECORD.get(s.name) for s in known], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = {column: name for name, column in FIELD_COLUMNS.items()}
        for batch in batches:
            keys, values, key_ok, value_ok, tombstones = _roles(batch, known)
            ok, with_value = key_ok & value_ok, value_ok & ~tombstones
            record = np.where(with_value, values.record, np.where(tombstones & key_ok, keys.record, -1))
            columns = {c: batch.column(c) for c in passthrough}
            columns["kind"] = kinds.take(pa.array(record, mask=record < 0))
            columns["person_id"] = keys.strings(field["person_id"], key_ok)
            columns["type"] = pa.compute.coalesce(keys.strings("type", key_ok), values.strings("type", with_value))
            for c in DECODED_COLUMNS[2:]:
                columns[c] = values.strings(field[c], ok & ~tombstones)
            yield pa.RecordBatch.from_pydict({**columns, "is_delete": pa.array(tombstones), "ok": pa.array(ok)})
    return run


def decode_records(wire: DataFrame, schemas: Mapping[int, RecordSchema], keep_frames: bool = False) -> DataFrame:
    """Typed rows from framed key and value columns.

    The key gives person_id and, for email and phone keys, type; the value
    gives kind, payload and type when the key has none.  A null value is a
    tombstone whose kind comes from the key.  When the key or value does not
    decode, ``ok`` is false and the payload is null.  Decoding runs on Arrow
    batches inside the tasks; the schemas travel with the function (a dozen
    small records).  With ``keep_frames`` the raw key and value stay, so
    undecodable records can be kept apart with their bytes.
    """
    _ship()
    passthrough = [c for c in wire.columns if keep_frames or c not in ("key", "value")]
    fields = [f for f in wire.schema.fields if f.name in passthrough]
    out_schema = T.StructType(fields + [T.StructField("kind", T.StringType())]
                              + [T.StructField(c, T.StringType()) for c in DECODED_COLUMNS]
                              + [T.StructField("is_delete", T.BooleanType()), T.StructField("ok", T.BooleanType())])
    return wire.mapInArrow(_decode_batches(dict(schemas), passthrough), out_schema)


def _decode_published(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = frames.Frames(batch.column("key"), [PERSON_KEY])
        values = frames.Frames(batch.column("value"), [PROFILE_RECORD, PHONE_RECORD])
        deleted = np.asarray(batch.column("value").is_null())
        ok = (keys.record >= 0) & (deleted | (values.record >= 0))
        columns = {c: batch.column(c) for c in ("topic", "seq")}
        columns |= {c: (keys if c == "person_id" else values).strings(f, ok) for f, c in PUBLISHED_COLUMNS.items()}
        yield pa.RecordBatch.from_pydict({**columns, "is_delete": pa.array(deleted), "ok": pa.array(ok)})


def decode_published(published: DataFrame) -> DataFrame:
    """Typed rows from published profile and phone-aggregate frames (topic, seq, key, value).

    A null value is a deletion.  When the key or value does not decode, ``ok``
    is false and all fields are null.
    """
    _ship()
    fields = ", ".join(f"{c} string" for c in PUBLISHED_COLUMNS.values())
    return published.select("topic", "seq", "key", "value").mapInArrow(
        _decode_published, f"topic string, seq bigint, {fields}, is_delete boolean, ok boolean")


def _decode_contacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, values = frames.Frames(batch.column(0), [PERSON_KEY]), frames.Frames(batch.column(1), [CONTACT_RECORD])
        ok = (keys.record >= 0) & (values.record >= 0)
        columns = {"person_id": keys.strings("personId", ok), "ok": pa.array(ok)}
        for side, fields in CONTACT_FIELDS.items():
            columns[side] = pa.array(ok & values.present[side])
            columns |= {c: values.strings(f"{side}.{f}", ok) for f, c in fields.items() if c}
        yield pa.RecordBatch.from_pydict(columns)


def decode_contacts(published: DataFrame) -> DataFrame:
    """(person_id, email, phone, ok) from frames (key, value) of contact aggregates; an absent side is null."""
    _ship()
    sides = {side: [c for c in fields.values() if c] for side, fields in CONTACT_FIELDS.items()}
    schema = "person_id string, ok boolean, " + ", ".join(
        f"{side} boolean, " + ", ".join(f"{c} string" for c in columns) for side, columns in sides.items())
    return published.select("key", "value").mapInArrow(_decode_contacts, schema).select(
        "person_id", *[F.when(F.col(side), F.struct(*columns)).alias(side) for side, columns in sides.items()], "ok")


def _upgrade_batches(schemas: Sequence[RecordSchema], newest: Mapping[str, RecordSchema | None]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values, key_ok, value_ok, tombstones = _roles(batch, schemas)
            new, ok, topics = {}, key_ok & value_ok, batch.column("topic")
            for name, found in (("key", keys), ("value", values)):
                new[name], held = frames.upgraded(found, schemas, batch.column(name), topics, newest)
                ok &= held | tombstones if name == "value" else held
            for name, column in new.items():
                new[name] = pa.compute.if_else(pa.array(ok), column, batch.column(name))
            yield pa.RecordBatch.from_pydict({c: new.get(c, batch.column(c)) for c in batch.schema.names} | {"ok": pa.array(ok)})
    return run


def upgrade_records(wire: DataFrame, schemas: Mapping[int, RecordSchema], newest: Mapping[str, RecordSchema | None]) -> DataFrame:
    """Every record's frames in the newest schema of their subject, and ``ok``.

    Where the key or value does not decode, or the newest schema cannot hold
    it, ``ok`` is false and both keep their bytes.
    """
    _ship()
    return wire.mapInArrow(_upgrade_batches(list(schemas.values()), dict(newest)), T.StructType([*wire.schema.fields, T.StructField("ok", T.BooleanType())]))


# -- Encoding ----------------------------------------------------------------------

def _varint_hex(z: Column) -> Column:
    """Hex text of a non-negative integer as a variable-length integer (7 bits per byte)."""
    parts = []
    for i in range(MAX_VARINT_BYTES):
        low = F.shiftright(z, 7 * i).bitwiseAND(F.lit(127))
        more = z >= F.lit(1 << (7 * (i + 1)))
        byte = F.when(more, low.bitwiseOR(F.lit(128))).otherwise(low)
        present = F.lit(True) if i == 0 else z >= F.lit(1 << (7 * i))
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.concat(*parts)


def _zigzag(n: Column) -> Column:
    """Zig-zag of a non-negative integer."""
    return n.cast("long") * 2


def _field_hex(value: Column, field: Field) -> Column:
    if field.kind == "enum":
        idx = F.array_position(F.array(*[F.lit(s) for s in field.symbols]), value) - 1
        return F.when(idx >= 0, _varint_hex(_zigzag(idx)))
    if field.kind == "optional_record":
        nested = [_field_hex(value.getField(f.name), f) for f in field.fields]
        return F.when(value.isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), *nested))
    if field.kind == "optional_string":
        return F.when(value.isNull(), F.lit("00")).otherwise(
            F.concat(F.lit("02"), _varint_hex(_zigzag(F.octet_length(value))), F.hex(F.encode(value, "UTF-8"))))
    return F.concat(_varint_hex(_zigzag(F.octet_length(value))), F.hex(F.encode(value, "UTF-8")))


def encode_frame(schema: RecordSchema, values: Mapping[str, Column]) -> Column:
    """A framed record for ``schema``; null when a required field is null or an enum symbol is unknown."""
    header = F.lit("00" + format(schema.schema_id, "08X"))
    return F.unhex(F.concat(header, *[_field_hex(values[f.name], f) for f in schema.fields]))


def schema_for(by_subject: Mapping[tuple[str, int], int], schemas: Mapping[int, RecordSchema],
               topic: str, record: str, version: int = 1) -> RecordSchema:
    """The schema registered for ``record`` (a plain record name) under ``topic``."""
    for (subject, ver), sid in by_subject.items():
        s = schemas[sid]
        if ver == version and s.name == record and subject == f"{topic}-{s.full_name}":
            return s
    raise KeyError(f"no version {version} of {record} registered for {topic}")


def field_values(mapping: Mapping[str, str]) -> dict[str, Column]:
    return {field: F.col(col) for field, col in mapping.items()}


def encode_log(log: DataFrame, topic: str, key_schema: RecordSchema, value_schema: RecordSchema,
               key_fields: Mapping[str, str], value_fields: Mapping[str, str],
               required: Sequence[str]) -> DataFrame:
    """Key and value frames for every row of a log; tombstones get a null value.

    A non-tombstone with a null field among ``required`` cannot be encoded:
    its value is null and ``ok`` false.
    """
    encodable = F.lit(True)
    for c in required:
        encodable = encodable & F.col(c).isNotNull()
    key = encode_frame(key_schema, field_values(key_fields))
    value = encode_frame(value_schema, field_values(value_fields))
    return log.select("seq", F.lit(topic).alias("topic"), key.alias("key"),
                      F.when(~F.col("is_delete") & encodable, value).alias("value"),
                      (F.col("is_delete") | (encodable & value.isNotNull())).alias("ok"))
