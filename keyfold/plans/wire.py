"""Jobs over framed binary broker records: decode, encode, and profiles from the merged topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import FOLD, PROFILE_FIELDS
from keyfold.operators.fold import fold_by_key
from keyfold.operators.records import distinct_records, merge_logs
from keyfold.plans.history import join_history, phone_history
from keyfold.plans.profiles import email_phone_aggregate
from keyfold.session import scratch_dir
from keyfold.sources.logs import read_logs, read_table, read_written
from keyfold.sources.wire import (
    CONTACT_FIELDS,
    CONTACT_RECORD,
    PERSON_KEY,
    PHONE_FIELD_COLUMNS,
    PHONE_RECORD,
    PROFILE_FIELD_COLUMNS,
    PROFILE_RECORD,
    decode_records,
    encode_frame,
    encode_log,
    field_values,
    load_registry,
    newest_schemas,
    schema_for,
    upgrade_records,
)

MERGED_TOPIC = "contact-merged"
PROFILE_TOPIC, PHONE_TOPIC = "person-topic", "phone-by-person-topic"
LOG_TOPICS = {"email": "email-changes", "phone": "phone-changes", "name": "name-changes"}
# Per log: key record, value record, and the log column behind each record field.
LOG_RECORDS = {
    "email": ("EmailKey", "Email", {"personId": "person_id", "type": "type"}, {"address": "address", "type": "type"}),
    "phone": ("PhoneKey", "Phone", {"personId": "person_id", "type": "type"},
              {"phoneNumber": "phone_number", "type": "type"}),
    "name": ("PersonNameKey", "PersonName", {"personId": "person_id"},
             {"firstName": "first_name", "lastName": "last_name"}),
}
DECODED_ORDER = ("topic", "partition", "offset", "ts", "kind", "person_id", "type", "address", "phone_number",
                 "first_name", "last_name", "source", "is_delete", "ok")


def decoded_wire(wire: DataFrame, registry: DataFrame) -> DataFrame:
    """One decoded row per distinct (topic, partition, offset)."""
    schemas, _ = load_registry(registry)
    distinct = wire.dropDuplicates(["topic", "partition", "offset"])
    return decode_records(distinct, schemas).select(*DECODED_ORDER)


def decode_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed broker records decoded by the writer schema named in each frame."""
    return decoded_wire(read_table(spark, tables_dir, "wire_records"),
                        read_table(spark, tables_dir, "schema_registry"))


def encoded_logs(logs: dict[str, DataFrame], registry: DataFrame) -> DataFrame:
    """The three logs as framed key and value columns, one row per record."""
    schemas, by_subject = load_registry(registry)
    parts = []
    for kind, df in logs.items():
        key_rec, value_rec, key_fields, value_fields = LOG_RECORDS[kind]
        topic = LOG_TOPICS[kind]
        parts.append(encode_log(df, topic,
                                schema_for(by_subject, schemas, topic, key_rec),
                                schema_for(by_subject, schemas, topic, value_rec),
                                key_fields, value_fields,
                                required=[c for c in value_fields.values()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Copies of a record share seq and encode alike: one deduplication over the union.
    return distinct_records(out)


def encode_contact_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three logs exported as framed key and value columns; tombstones have null values."""
    return encoded_logs(read_logs(spark, tables_dir), read_table(spark, tables_dir, "schema_registry"))


def wire_profiles(decoded: DataFrame) -> DataFrame:
    """Fold profiles from decoded merged-topic records, the last by (partition, offset) winning."""
    usable = decoded.where(F.col("ok") & ~F.col("is_delete") & (F.col("topic") == MERGED_TOPIC))
    ordered = usable.withColumn("_pos", F.struct("partition", "offset"))
    return fold_by_key(ordered, ["person_id"], FOLD, order="_pos").select("person_id", *PROFILE_FIELDS)


def profiles_from_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold-strategy profiles straight from the binary merged topic.

    Exact repeats of a frame fold to the same profile, so no deduplication
    (and no extra shuffle) is needed before the fold.
    """
    wire = read_table(spark, tables_dir, "wire_records").where(F.col("topic") == MERGED_TOPIC)
    schemas, _ = load_registry(read_table(spark, tables_dir, "schema_registry"))
    return wire_profiles(decode_records(wire, schemas))


def published_frames(profile_changes: DataFrame, phone_changes: DataFrame) -> DataFrame:
    """(topic, seq, person_id, key, value): each change framed under its person; a deletion has a null value."""
    parts = [changes.select(F.lit(topic).alias("topic"), "seq", "person_id",
                            encode_frame(PERSON_KEY, field_values({"personId": "person_id"})).alias("key"),
                            F.when(~F.col("is_delete"), encode_frame(record, field_values(columns))).alias("value"))
             for changes, topic, record, columns in (
                 (profile_changes, PROFILE_TOPIC, PROFILE_RECORD, PROFILE_FIELD_COLUMNS),
                 (phone_changes, PHONE_TOPIC, PHONE_RECORD, PHONE_FIELD_COLUMNS))]
    return parts[0].unionByName(parts[1])


def person_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile change and phone aggregate of the join strategy as a framed record, with its person."""
    merged = merge_logs(read_logs(spark, tables_dir))
    return published_frames(join_history(merged), phone_history(merged))


def publish_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The framed records of both topics; :func:`keyfold.sources.wire.decode_published` reads them back."""
    return person_frames(spark, tables_dir).drop("person_id")


def contact_frames(contacts: DataFrame) -> DataFrame:
    """(person_id, key, value): each person's e-mail and phone sides framed as nested records.

    :func:`keyfold.sources.wire.decode_contacts` reads them back.
    """
    sides = {side: F.when(F.col(side).isNotNull(), F.struct(*[
        (F.col(f"{side}.{c}") if c else F.lit(None).cast("string")).alias(f) for f, c in fields.items()])) for side, fields in CONTACT_FIELDS.items()}
    return contacts.select("person_id", encode_frame(PERSON_KEY, field_values({"personId": "person_id"})).alias("key"),
                           encode_frame(CONTACT_RECORD, sides).alias("value"))


def publish_contact_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every person's contact aggregate as framed records, and return what was written."""
    logs, path = read_logs(spark, tables_dir), scratch_dir(spark, "contact_aggregates")
    contact_frames(email_phone_aggregate(logs["email"], logs["phone"])).write.parquet(path)
    return read_written(spark, path, ["person_id", "key", "value"])


UPGRADED_ORDER = ("topic", "partition", "offset", "ts", "key", "value", "ok")


def upgraded_wire(wire: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset), its frames in the newest schemas where they can be."""
    schemas, _ = load_registry(registry)
    distinct = wire.dropDuplicates(["topic", "partition", "offset"])
    return upgrade_records(distinct, schemas, newest_schemas(registry)).select(*UPGRADED_ORDER)


def upgrade_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the topics in the newest registered schemas, one folder a topic; records that cannot be upgraded lie apart, as they were."""
    path = scratch_dir(spark, "upgraded_topics")
    (upgraded_wire(read_table(spark, tables_dir, "wire_records"), read_table(spark, tables_dir, "schema_registry"))
     .write.partitionBy("ok", "topic").parquet(path))
    return read_written(spark, path, UPGRADED_ORDER)
