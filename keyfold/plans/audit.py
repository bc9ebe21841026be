"""Log quality and activity reports, exact and approximate, and JSON exports of the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions import is_blank, is_untrimmed, normal_id, reason_codes
from keyfold.model import EMAIL_TYPES, PHONE_TYPES
from keyfold.operators.records import distinct_records, merge_logs
from keyfold.sources.logs import read_logs

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_logs(read_logs(spark, tables_dir))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def audit_reasons(merged: DataFrame) -> Column:
    """Reasons a log record breaks the log conventions (distinct, alphabetical)."""
    kind, live = F.col("kind"), ~F.col("is_delete")
    known = (F.when(kind == "email", F.col("type").isin(*EMAIL_TYPES))
              .when(kind == "phone", F.col("type").isin(*PHONE_TYPES))
              .otherwise(F.lit(True)))
    payload = {"email": ["address"], "phone": ["phone_number"], "name": ["first_name", "last_name"]}
    null_payload = F.lit(False)
    blank_payload = F.lit(False)
    for k, cols in payload.items():
        for c in cols:
            null_payload = null_payload | ((kind == k) & live & F.col(c).isNull())
            blank_payload = blank_payload | ((kind == k) & live & F.col(c).isNotNull() & is_blank(F.col(c)))
    return reason_codes(
        ("blank_person_id", is_blank(F.col("person_id"))),
        ("untrimmed_person_id", is_untrimmed(F.col("person_id"))),
        ("unknown_type", ~F.coalesce(known, F.lit(False))),
        ("null_payload", null_payload),
        ("blank_payload", blank_payload),
    )


def audit_contact_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records with odd keys, unknown types, or missing or blank payloads."""
    merged = distinct_records(_merged(spark, tables_dir))
    flagged = merged.select("kind", "seq", "person_id", audit_reasons(merged).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def records_per_person(merged: DataFrame, by_kind: bool = False) -> DataFrame:
    """Distinct records per person (and kind); copies of a record count once.

    Counting distinct ``seq`` plans as two combining aggregates, first on
    (person, seq) and then on person, so a hot person is summed map-side.
    """
    keys = ["kind", "person_id"] if by_kind else ["person_id"]
    return merged.groupBy(*keys).agg(F.count_distinct("seq").alias("records"))


def person_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids that differ only by case or surrounding blanks."""
    per_id = records_per_person(_merged(spark, tables_dir)).withColumn("normal_id", normal_id(F.col("person_id")))
    # Each window partition holds the distinct ids of one normal form, a handful of rows.
    variants = F.count(F.lit(1)).over(Window.partitionBy("normal_id"))
    return (per_id.withColumn("variants", variants).where(F.col("variants") > 1)
                  .select("person_id", "normal_id", "variants", "records"))


def top_active_persons(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k people with the most records across the three logs.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only k rows per partition move.
    """
    top = (records_per_person(_merged(spark, tables_dir))
           .orderBy(F.col("records").desc(), F.col("person_id").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("person_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "person_id", "records")


def person_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, tombstones and distinct people per log and UTC day of producer time."""
    merged = distinct_records(_merged(spark, tables_dir).select("kind", "seq", "person_id", "is_delete", "ts"))
    return (merged.groupBy("kind", utc_day(F.col("ts")).alias("day"))
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.count(F.when(F.col("is_delete"), F.lit(1))).alias("tombstones"),
                       F.count_distinct("person_id").alias("persons")))


def approx_distinct_persons(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct people per log and UTC day, estimated with a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small and switches to
    2^lg_config_k registers (relative standard error about 0.8% at 14) once
    it grows, so an estimate leaves the 5% band only beyond six standard
    errors.  Sketches combine map-side; the shuffle carries one bounded
    sketch per group and partition.  Copies of a record do not change the
    set of people, so no deduplication is needed.  The sketch skips empty strings, so
    every id gets a character in front.
    """
    merged = _merged(spark, tables_dir)
    return (merged.groupBy("kind", utc_day(F.col("ts")).alias("day"))
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "person_id"), lg_config_k))
                       .cast("double").alias("persons_estimate")))


def approx_top_persons(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """People holding at least ``threshold`` of a log's records, with their shares.

    Every record is counted, with one combining aggregate per person, so the
    shares are exact.
    """
    merged = _merged(spark, tables_dir).select("kind", "person_id", "seq")
    per = merged.groupBy("kind", "person_id").agg(F.count_distinct("seq").alias("records"))
    totals = per.groupBy("kind").agg(F.sum("records").alias("_total"))
    # One row per kind: three rows at most.
    shares = per.join(F.broadcast(totals), "kind").withColumn("share_estimate", F.col("records") / F.col("_total"))
    return shares.where(F.col("share_estimate") >= threshold).select("kind", "person_id", "share_estimate")


def approx_changes_per_person_quantiles(spark: SparkSession, tables_dir: str, quantiles=QUANTILES,
                                        accuracy: int = 10_000) -> DataFrame:
    """Quantiles of records per person for each log, with rank error at most 1/accuracy."""
    per = records_per_person(_merged(spark, tables_dir), by_kind=True)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = per.groupBy("kind").agg(F.percentile_approx("records", qs, accuracy).alias("_v"))
    return est.select("kind", F.posexplode("_v").alias("_i", "records_at_q")).select(
        "kind", qs.getItem(F.col("_i")).alias("q"), F.col("records_at_q").cast("long"))


def log_json(merged: DataFrame) -> DataFrame:
    """Records as JSON key and value text; a tombstone's value is null whatever payload it stores."""
    opts = {"ignoreNullFields": "false"}
    kind = F.col("kind")
    key = F.when(kind == "name", F.to_json(F.struct("person_id"), opts)).otherwise(
        F.to_json(F.struct("person_id", "type"), opts))
    value = (F.when(kind == "email", F.to_json(F.struct("address", "type"), opts))
              .when(kind == "phone", F.to_json(F.struct("phone_number", "type"), opts))
              .otherwise(F.to_json(F.struct("first_name", "last_name"), opts)))
    return merged.select("kind", "seq", key.alias("key_json"),
                         F.when(~F.col("is_delete"), value).alias("value_json"))


def export_log_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the three logs as JSON key and value text."""
    return log_json(distinct_records(_merged(spark, tables_dir)))


def export_log_json_after(spark: SparkSession, tables_dir: str,
                          after_seq: int = 4_000_000_000_000_000) -> DataFrame:
    """Records that arrived after a log position, as JSON; the filter reaches the Parquet scan."""
    merged = _merged(spark, tables_dir).where(F.col("seq") > F.lit(after_seq))
    return log_json(distinct_records(merged))
