"""Change histories and per-key sequence reports.

All of these need each record's predecessor within a key, so they run on
:func:`keyfold.operators.scan.ordered_scan`, which keeps a hot key from
landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import CLEAR, FOLD, JOIN, PROFILE_FIELDS, SLOT_OF_RECORD
from keyfold.operators.fold import FoldSpec, slot_condition
from keyfold.operators.history import change_history
from keyfold.operators.records import distinct_records, merge_logs, slot_of
from keyfold.operators.scan import DEFAULT_CHUNK_ROWS, ordered_scan
from keyfold.plans.profiles import COMPACTION_AS_OF, RETENTION
from keyfold.session import ensure_checkpoint_dir
from keyfold.sources.logs import read_logs

PAYLOAD_COLUMNS = ("address", "phone_number", "first_name", "last_name")


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_logs(read_logs(spark, tables_dir))


def fold_history(merged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The fold profile after every distinct non-tombstone record."""
    return (change_history(merged, FOLD, chunk_rows=chunk_rows)
            .select("seq", "person_id", "ts", *PROFILE_FIELDS))


def join_history(merged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The join profile, or a deletion, after every record that reaches the joins."""
    return (change_history(merged, JOIN, chunk_rows=chunk_rows)
            .select("seq", "person_id", "ts", "is_delete", *PROFILE_FIELDS))


def profile_history_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of the fold profile: the whole profile after every accepted record."""
    return fold_history(_merged(spark, tables_dir))


def profile_history_by_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of the join profile, deletions included."""
    return join_history(_merged(spark, tables_dir))


def _join_state(merged: DataFrame) -> tuple[DataFrame, FoldSpec]:
    """Per person: the join fold, the last record that reached it, and each clearable slot's last live position."""
    spec = FoldSpec(JOIN)
    live = [F.max(F.when(slot_condition(s) & ~F.col("is_delete"), F.col("seq"))).alias(f"_live_{s.name}")
            for s in JOIN.slots if s.on_delete == CLEAR]
    state = merged.where(F.expr(JOIN.keep)).groupBy("person_id").agg(
        F.max(F.struct("seq", "ts")).alias("_last"), *spec.aggregates(), *live)
    return state, spec


def profile_deletions(merged: DataFrame) -> DataFrame:
    """(person_id, seq, ts) of the tombstone that deleted the profile of each person who has none now.

    A slot ends with its first tombstone after its last live record, and the
    profile with the last slot to end.  Only tombstones of such people are read again.
    """
    state, spec = _join_state(merged)
    slots = [s for s in JOIN.slots if s.on_delete == CLEAR]
    lives = [F.col(f"_live_{s.name}") for s in slots]
    gone = state.where(~spec.exists() & F.coalesce(*lives).isNotNull()).select("person_id", *lives)
    tombstones = merged.where(F.expr(JOIN.keep) & F.col("is_delete")).join(gone, "person_id")
    ends = tombstones.groupBy("person_id").agg(*[
        F.min(F.when(slot_condition(s) & (F.col("seq") > live), F.struct("seq", "ts"))).alias(f"_end_{s.name}")
        for s, live in zip(slots, lives, strict=True)])
    return (ends.select("person_id", F.greatest(*[F.col(f"_end_{s.name}") for s in slots]).alias("_end"))
                .select("person_id", "_end.seq", "_end.ts"))


def deleted_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose join profile existed and whose last change deleted it."""
    return profile_deletions(_merged(spark, tables_dir)).select(
        "person_id", F.col("seq").alias("deleted_seq"), F.col("ts").alias("deleted_ts"))


def compact_profile_changelog(spark: SparkSession, tables_dir: str, as_of: dt.datetime = COMPACTION_AS_OF,
                              retention: dt.timedelta = RETENTION) -> DataFrame:
    """The join changelog compacted to its last row per person, old deletions expired.

    The last row is the person's profile now, at the last record that reached
    it, or its deletion, so the changelog itself is not built.
    """
    merged = _merged(spark, tables_dir)
    state, spec = _join_state(merged)
    current = state.where(spec.exists()).select("_last.seq", "person_id", "_last.ts",
                                                F.lit(False).alias("is_delete"), *spec.fields())
    recent = profile_deletions(merged).where(F.col("ts") >= F.lit(as_of - retention).cast("timestamp"))
    return current.unionByName(recent.withColumn("is_delete", F.lit(True)), allowMissingColumns=True)


ROUTED_COLUMNS = ("target", "seq", "person_id", "is_delete", "address", "first_name", "last_name",
                  "cell_number", "landline_number")


def routed_directly(merged: DataFrame) -> DataFrame:
    """HOME and OFFICE emails and all name records, each with its target; payloads of tombstones are nulled."""
    null = F.lit(None).cast("string")
    live = ~F.col("is_delete")
    target = (F.when((F.col("kind") == "email") & (F.col("type") == "HOME"), F.lit("home_email"))
               .when((F.col("kind") == "email") & (F.col("type") == "OFFICE"), F.lit("office_email"))
               .when(F.col("kind") == "name", F.lit("name")))
    return (distinct_records(merged.where(target.isNotNull()))
            .select(target.alias("target"), "seq", "person_id", "is_delete",
                    F.when(live, F.col("address")).alias("address"),
                    F.when(live, F.col("first_name")).alias("first_name"),
                    F.when(live, F.col("last_name")).alias("last_name"),
                    null.alias("cell_number"), null.alias("landline_number")))


def phone_history(merged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The person's phone aggregate right after each distinct non-tombstone phone record."""
    phones = merged.where((F.col("kind") == "phone") & ~F.col("is_delete"))
    tracks = {"_cell": F.when(F.col("type") == "CELL", F.struct("phone_number")),
              "_land": F.when(F.col("type") == "LANDLINE", F.struct("phone_number"))}
    scanned = ordered_scan(phones, ["person_id"], ["seq"], tracks, chunk_rows=chunk_rows)
    return scanned.select("seq", "person_id", "is_delete", F.col("_cell_upto.phone_number").alias("cell_number"),
                          F.col("_land_upto.phone_number").alias("landline_number"))


def routed_records(merged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Re-key and route the logs into the four person-keyed logs of the join strategy.

    Emails and names are routed as they are; each non-tombstone phone record
    carries the person's phone aggregate right after it.  ALTERNATE emails and
    phone tombstones go nowhere.
    """
    phones = phone_history(merged, chunk_rows).withColumn("target", F.lit("phone"))
    return routed_directly(merged).unionByName(phones, allowMissingColumns=True)


def route_to_person_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four person-keyed logs of the join strategy, tagged by target."""
    return routed_records(_merged(spark, tables_dir))


def noop_updates_of(merged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Records that rewrite a slot with the value its previous record already holds."""
    slotted = merged.where(~F.col("is_delete")).withColumn("slot", slot_of(SLOT_OF_RECORD))
    slotted = slotted.where(F.col("slot").isNotNull())
    tracks = {"_rec": F.struct("seq", "address", "phone_number", "first_name", "last_name")}
    scanned = ordered_scan(slotted, ["person_id", "slot"], ["seq"], tracks, chunk_rows=chunk_rows)
    same = F.col("_rec_before").isNotNull()
    for c in PAYLOAD_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_rec_before.{c}"))
    return scanned.where(same).select("kind", "seq", "person_id", "slot",
                                      F.col("_rec_before.seq").alias("previous_seq"))


def noop_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that change nothing in their profile slot."""
    return noop_updates_of(_merged(spark, tables_dir))


def slot_intervals(merged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Validity intervals of each person's email and cell values over arrival positions."""
    slots = [s for s in SLOT_OF_RECORD if s[0] != "name"]
    values = (merged.where(~F.col("is_delete"))
                    .withColumn("slot", slot_of(slots))
                    .where(F.col("slot").isNotNull())
                    .withColumn("value", F.when(F.col("kind") == "email", F.col("address"))
                                          .otherwise(F.col("phone_number"))))
    keys = ["person_id", "slot"]
    scanned = ordered_scan(values, keys, ["seq"], {"_prev": F.struct("value")}, chunk_rows=chunk_rows)
    starts = scanned.where(F.col("_prev_before").isNull()
                           | ~F.col("value").eqNullSafe(F.col("_prev_before.value")))
    # The second scan reads the starts three times (sample, rows, hot-key summaries);
    # a checkpoint in the shared folder computes the first scan once and cuts the lineage.
    ensure_checkpoint_dir(merged.sparkSession)
    starts = starts.select(*keys, "value", "seq").checkpoint()
    ends = ordered_scan(starts, keys, ["seq"], {"_next": F.struct("seq")}, chunk_rows=chunk_rows,
                        descending=True, drop_copies=False)
    return ends.select("person_id", "slot", "value", F.col("seq").alias("valid_from_seq"),
                       F.col("_next_before.seq").alias("valid_to_seq"))


def slot_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of each person's email and cell values as validity intervals."""
    logs = read_logs(spark, tables_dir)
    return slot_intervals(merge_logs({"email": logs["email"], "phone": logs["phone"]}))


def with_previous_record(merged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every distinct record with the record before it on the same log key (``_rec_before``)."""
    keyed = merged.withColumn("_type_key", F.coalesce(F.col("type"), F.lit("")))
    tracks = {"_rec": F.struct("seq", "is_delete", *PAYLOAD_COLUMNS, "ts")}
    return ordered_scan(keyed, ["kind", "person_id", "_type_key"], ["seq"], tracks,
                        chunk_rows=chunk_rows).drop("_type_key", "_rec_upto")


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records equal in flag, payload and time to the record just before them on their key."""
    df = with_previous_record(_merged(spark, tables_dir))
    same = F.col("_rec_before").isNotNull() & (F.col("is_delete") == F.col("_rec_before.is_delete"))
    for c in (*PAYLOAD_COLUMNS, "ts"):
        same = same & F.col(c).eqNullSafe(F.col(f"_rec_before.{c}"))
    return df.where(same).select("kind", "seq", "person_id", "type",
                                 F.col("_rec_before.seq").alias("previous_seq"))


def out_of_order_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose producer time is earlier than that of the record before them on their key."""
    df = with_previous_record(_merged(spark, tables_dir))
    prev_ts = F.col("_rec_before.ts")
    return df.where(F.col("ts") < prev_ts).select(
        "kind", "seq", "person_id", "type", "ts",
        F.col("_rec_before.seq").alias("previous_seq"), prev_ts.alias("previous_ts"),
        ((F.unix_micros(prev_ts) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)).alias("lag_seconds"))


def orphan_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tombstones on a key that holds no value at that moment."""
    df = with_previous_record(_merged(spark, tables_dir))
    orphan = F.col("is_delete") & (F.col("_rec_before").isNull() | F.col("_rec_before.is_delete"))
    return df.where(orphan).select("kind", "seq", "person_id", "type")
