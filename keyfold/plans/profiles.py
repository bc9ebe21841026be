"""Current profiles by both strategies, and the tables and comparisons built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import diff_fields
from keyfold.model import CLEAR, FOLD, JOIN, LOG_KEYS, PROFILE_FIELDS, Preset, Slot
from keyfold.operators.fold import FoldSpec, fold_by_key, fold_many, pivot_latest
from keyfold.operators.joins import flatten, nest, outer_join_tables
from keyfold.operators.latest import compact_log, latest_by_key, latest_records
from keyfold.operators.records import dispatch, distinct_records, merge_logs
from keyfold.sources.logs import read_logs

KEY = ["person_id"]
UTC = dt.timezone.utc
COMPACTION_AS_OF = dt.datetime(2025, 7, 1, tzinfo=UTC)
RETENTION = dt.timedelta(days=7)


# -- DataFrame-level building blocks -------------------------------------------------

def fold_profiles(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Fold strategy: merge the logs and fold every record into the person's profile."""
    return fold_by_key(merge_logs(logs), KEY, FOLD)


def join_profiles(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Join strategy, planned as one aggregate.

    The joins are one-to-one on the person key, so the full outer joins of
    the latest-value tables equal one grouped aggregate with a latest record
    per side: one shuffle instead of one per table and join.
    """
    return fold_by_key(merge_logs(logs), KEY, JOIN)


def email_tables(email: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest live HOME and OFFICE email per person (ALTERNATE emails are dropped)."""
    latest = latest_by_key(email.where(F.col("type").isin("HOME", "OFFICE")), ["person_id", "type"])
    home = latest.where(F.col("type") == "HOME").select("person_id", F.col("address").alias("home_email"))
    office = latest.where(F.col("type") == "OFFICE").select("person_id", F.col("address").alias("office_email"))
    return home, office


def phone_aggregate(phone: DataFrame) -> DataFrame:
    """Latest cell and landline number per person; phone tombstones are ignored."""
    return pivot_latest(phone, KEY, "type", {"cell_number": "CELL", "landline_number": "LANDLINE"},
                        "phone_number")


def name_table(name: DataFrame) -> DataFrame:
    return latest_by_key(name, KEY).select("person_id", "first_name", "last_name")


def email_aggregate_by_joins(email: DataFrame) -> DataFrame:
    """Office emails full-outer-joined with home emails, as written."""
    home, office = email_tables(email)
    return outer_join_tables([office, home], KEY).select("person_id", "home_email", "office_email")


def email_phone_aggregate_by_joins(email: DataFrame, phone: DataFrame) -> DataFrame:
    """The email aggregate full-outer-joined with the phone aggregate, each side nested, as written."""
    emails = nest(email_aggregate_by_joins(email), KEY, "email", ["home_email", "office_email"])
    phones = nest(phone_aggregate(phone), KEY, "phone", ["cell_number", "landline_number"])
    return outer_join_tables([emails, phones], KEY)


# The email and phone sides of the join strategy as slots of one aggregate:
# HOME and OFFICE are latest-value tables (a tombstone clears), the phone
# aggregate ignores tombstones, and any other phone record creates its side.
CONTACT_SIDES = Preset(
    "contact_sides",
    keep="(kind = 'email' AND type IN ('HOME', 'OFFICE')) OR (kind = 'phone' AND NOT is_delete)",
    slots=(
        Slot("home_email", "kind = 'email' AND type = 'HOME'", {"home_email": "address"}, CLEAR),
        Slot("office_email", "kind = 'email' AND type = 'OFFICE'", {"office_email": "address"}, CLEAR),
        Slot("cell_number", "kind = 'phone' AND type = 'CELL'", {"cell_number": "phone_number"}),
        Slot("landline_number", "kind = 'phone' AND type = 'LANDLINE'", {"landline_number": "phone_number"}),
    ),
)


def _contact_sides(logs: Mapping[str, DataFrame]) -> tuple[DataFrame, FoldSpec]:
    spec = FoldSpec(CONTACT_SIDES)
    merged = merge_logs(logs).where(F.expr(CONTACT_SIDES.keep))
    return merged.groupBy(*KEY).agg(*spec.aggregates()), spec


def email_aggregate(email: DataFrame) -> DataFrame:
    """Latest live HOME and OFFICE email per person, one row per person with either.

    Equal to the full outer join of the two latest-value tables; the join is
    one-to-one on the person, so it is planned as one aggregate.
    """
    sides, spec = _contact_sides({"email": email})
    home, office = CONTACT_SIDES.slots[0], CONTACT_SIDES.slots[1]
    f = dict(zip(CONTACT_SIDES.fields, spec.fields()))
    return sides.where(spec.live(home) | spec.live(office)).select(*KEY, f["home_email"], f["office_email"])


def email_phone_aggregate(email: DataFrame, phone: DataFrame) -> DataFrame:
    """The email aggregate and the phone aggregate per person, each side a nested record.

    A side that is absent is a null struct; one that exists with null fields
    is a struct of nulls.  Planned as one aggregate over both logs.
    """
    sides, spec = _contact_sides({"email": email, "phone": phone})
    home, office, cell, land = CONTACT_SIDES.slots
    has_email = spec.live(home) | spec.live(office)
    has_phone = spec.live(cell) | spec.live(land) | F.coalesce(F.col("_f__other"), F.lit(False))
    f = dict(zip(CONTACT_SIDES.fields, spec.fields()))
    return (sides.where(has_email | has_phone)
                 .select(*KEY,
                         F.when(has_email, F.struct(f["home_email"], f["office_email"])).alias("email"),
                         F.when(has_phone, F.struct(f["cell_number"], f["landline_number"])).alias("phone")))


def join_profiles_by_joins(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Join strategy as written: three full outer joins of latest-value tables."""
    contacts = email_phone_aggregate_by_joins(logs["email"], logs["phone"])
    joined = outer_join_tables([contacts, name_table(logs["name"])], KEY)
    return flatten(joined, KEY, {
        "first_name": "first_name", "last_name": "last_name",
        "cell_phone_number": "phone.cell_number",
        "home_email": "email.home_email", "office_email": "email.office_email",
    })


def compare_profiles(left: DataFrame, right: DataFrame, left_flag: str, right_flag: str) -> DataFrame:
    """People present in only one profile table, or in both with differing fields."""
    lhs = left.select(*KEY, F.struct(*PROFILE_FIELDS).alias("_l"))
    rhs = right.select(*KEY, F.struct(*PROFILE_FIELDS).alias("_r"))
    both = lhs.join(rhs, KEY, "full_outer")
    return _diff_rows(both, "_l", "_r", left_flag, right_flag)


def _diff_rows(df: DataFrame, left: str, right: str, left_flag: str, right_flag: str) -> DataFrame:
    in_l, in_r = F.col(left).isNotNull(), F.col(right).isNotNull()
    diffs = F.when(in_l & in_r, diff_fields(left, right, PROFILE_FIELDS)).otherwise(F.array().cast("array<string>"))
    return (df.select(*KEY, in_l.alias(left_flag), in_r.alias(right_flag), diffs.alias("diff_fields"))
              .where(~(F.col(left_flag) & F.col(right_flag)) | (F.size("diff_fields") > 0)))


def fold_profiles_as_of(logs: Mapping[str, DataFrame], as_of_seq: int) -> DataFrame:
    merged = merge_logs(logs).where(F.col("seq") <= F.lit(as_of_seq))
    return fold_by_key(merged, KEY, FOLD)


# -- Jobs --------------------------------------------------------------------------

def profiles_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per person by the fold strategy."""
    return fold_profiles(read_logs(spark, tables_dir))


def profiles_by_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per person by the join strategy."""
    return join_profiles(read_logs(spark, tables_dir))


def profiles_by_join_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join-strategy profiles computed as written: latest-value tables and three full outer joins.

    Gives the same rows as :func:`profiles_by_join`, which plans the joins as
    one aggregate; kept to check that plan.  To join tables already bucketed
    by person, see :func:`keyfold.plans.layout.profiles_from_buckets`.
    """
    return join_profiles_by_joins(read_logs(spark, tables_dir))


def pivot_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cell and landline number per person."""
    return phone_aggregate(read_logs(spark, tables_dir)["phone"])


def join_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest office and home email per person, full-outer-joined."""
    return email_aggregate(read_logs(spark, tables_dir)["email"])


def join_email_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email aggregate joined with phone aggregate, each side nested."""
    logs = read_logs(spark, tables_dir)
    return email_phone_aggregate(logs["email"], logs["phone"])


def latest_records_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log read as a table: the latest live record per log key, all kinds in one aggregate."""
    merged = merge_logs(read_logs(spark, tables_dir))
    latest = latest_records(merged, ["kind", "person_id", "type"]).where(~F.col("is_delete"))
    return latest.select("kind", "person_id", "type", "seq", "address", "phone_number",
                         "first_name", "last_name", "ts")


def merged_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three logs as one person-keyed mixed log, one row per record."""
    return distinct_records(merge_logs(read_logs(spark, tables_dir)))


def dispatch_contact_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile slot each record overwrites (null for records that set none)."""
    return dispatch(merged_log(spark, tables_dir)).select("kind", "seq", "person_id", "is_delete", "slot")


def compacted_logs(logs: Mapping[str, DataFrame], as_of: dt.datetime = COMPACTION_AS_OF,
                   retention: dt.timedelta = RETENTION) -> dict[str, DataFrame]:
    """Each log compacted on its own key."""
    return {k: compact_log(df, LOG_KEYS[k], as_of, retention).select(*df.columns) for k, df in logs.items()}


def compacted_merged(logs: Mapping[str, DataFrame], as_of: dt.datetime = COMPACTION_AS_OF,
                     retention: dt.timedelta = RETENTION) -> DataFrame:
    """The three logs compacted in one aggregate over the merged log, keyed by (kind, person_id, type)."""
    return compact_log(merge_logs(logs), ["kind", "person_id", "type"], as_of, retention)


def compact_contact_logs(spark: SparkSession, tables_dir: str, as_of: dt.datetime = COMPACTION_AS_OF,
                         retention: dt.timedelta = RETENTION) -> DataFrame:
    """The three logs compacted, as one table tagged by kind."""
    kept = compacted_merged(read_logs(spark, tables_dir), as_of, retention)
    return kept.select("kind", "seq", "person_id", "type", "address", "phone_number", "first_name", "last_name",
                       "is_delete", "ts")


def profiles_as_of(spark: SparkSession, tables_dir: str, as_of_seq: int = 4_000_000_000_000_000) -> DataFrame:
    """Fold-strategy profiles as they stood at a past log position."""
    return fold_profiles_as_of(read_logs(spark, tables_dir), as_of_seq)


def profile_changes_between(spark: SparkSession, tables_dir: str, from_seq: int = 3_000_000_000_000_000,
                            to_seq: int = 6_000_000_000_000_000) -> DataFrame:
    """People whose fold profile was created or changed between two positions.

    Both snapshots come from one grouped aggregate over the records up to
    ``to_seq``, so this costs a single shuffle.
    """
    merged = merge_logs(read_logs(spark, tables_dir)).where(F.col("seq") <= F.lit(to_seq))
    both = fold_many(merged, KEY, [FoldSpec(FOLD, "_a", within=F.col("seq") <= F.lit(from_seq)),
                                   FoldSpec(FOLD, "_b")])
    added = F.array_compact(F.array(*[F.when(F.col(f"b.{f}").isNotNull(), F.lit(f)) for f in PROFILE_FIELDS]))
    out = both.where(F.col("b").isNotNull()).select(
        *KEY,
        F.when(F.col("a").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.when(F.col("a").isNull(), added).otherwise(diff_fields("a", "b", PROFILE_FIELDS)).alias("changed_fields"),
        *[F.col(f"b.{f}").alias(f) for f in PROFILE_FIELDS])
    return out.where((F.col("change") == "added") | (F.size("changed_fields") > 0))


def strategy_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose fold and join profiles differ; both folds share one aggregate."""
    merged = merge_logs(read_logs(spark, tables_dir))
    both = fold_many(merged, KEY, [FoldSpec(FOLD, "_fold"), FoldSpec(JOIN, "_join")])
    both = both.where(F.col("fold").isNotNull() | F.col("join").isNotNull())
    return _diff_rows(both, "fold", "join", "in_fold", "in_join")


def compaction_drift(spark: SparkSession, tables_dir: str, as_of: dt.datetime = COMPACTION_AS_OF,
                     retention: dt.timedelta = RETENTION) -> DataFrame:
    """Fold profiles that change when rebuilt from the compacted logs."""
    logs = read_logs(spark, tables_dir)
    full = fold_profiles(logs)
    compacted = fold_by_key(compacted_merged(logs, as_of, retention), KEY, FOLD)
    return (compare_profiles(full, compacted, "in_full", "in_compacted")
            .select("person_id", "in_full", "in_compacted", "diff_fields"))


def ts_order_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold profiles that differ when producer time, not arrival, orders records."""
    merged = merge_logs(read_logs(spark, tables_dir))
    both = fold_many(merged, KEY, [FoldSpec(FOLD, "_by_seq"),
                                   FoldSpec(FOLD, "_by_ts", order=F.struct("ts", "seq"))])
    both = both.where(F.col("by_seq").isNotNull())
    return (both.select(*KEY, diff_fields("by_seq", "by_ts", PROFILE_FIELDS).alias("diff_fields"))
                .where(F.size("diff_fields") > 0))


def slot_fill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold profiles counted by which fields are filled."""
    flags = [F.col(f).isNotNull().alias(f"has_{f}") for f in PROFILE_FIELDS]
    return (profiles_by_fold(spark, tables_dir).select(*flags)
            .groupBy(*[f"has_{f}" for f in PROFILE_FIELDS]).agg(F.count(F.lit(1)).alias("persons")))


def shared_contact_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses and cell numbers that several people currently hold."""
    prof = profiles_by_fold(spark, tables_dir)
    values = prof.select("person_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.col("home_email").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.col("office_email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.col("cell_phone_number").alias("value")),
    )).alias("v")).select("v.kind", "v.value", "person_id").where(F.col("value").isNotNull())
    held = values.distinct()
    return (held.groupBy("kind", "value")
                .agg(F.count(F.lit(1)).alias("persons"), F.sort_array(F.collect_list("person_id")).alias("person_ids"))
                .where(F.col("persons") >= 2))


def export_profiles_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current fold profiles as JSON key and value text, nulls written out."""
    prof = profiles_by_fold(spark, tables_dir)
    opts = {"ignoreNullFields": "false"}
    return prof.select("person_id",
                       F.to_json(F.struct("person_id"), opts).alias("key_json"),
                       F.to_json(F.struct(*PROFILE_FIELDS), opts).alias("value_json"))
