"""From raw requests to profiles: accepted requests continue the logs, and the profiles follow."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import ALL_PAYLOADS, FOLD, KINDS, LOG_DDL, LOG_TABLES
from keyfold.operators.fold import fold_by_key
from keyfold.operators.records import merge_logs
from keyfold.plans.ingest import append_requests, read_requests, validated
from keyfold.plans.stored import COLUMNS, append_batch, current, last_batch
from keyfold.sources.logs import read_logs, read_written, table_path

KEY = ["person_id"]


def accepted_records(requests: Mapping[str, DataFrame]) -> DataFrame:
    """Valid requests of all kinds as records of the merged log; ``seq`` is their arrival order."""
    parts = [validated(df, kind).where("is_valid").select(
        F.lit(kind).alias("kind"), F.struct("received_at", "request_id").alias("seq"), "person_id", "type", *ALL_PAYLOADS,
        F.lit(False).alias("is_delete")) for kind, df in requests.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profiles_after(logs: Mapping[str, DataFrame], requests: Mapping[str, DataFrame]) -> DataFrame:
    """Fold profiles over the logs followed by the accepted requests, in one aggregate.

    Every request comes after every stored record, whatever its time.
    """
    arrival = "struct<received_at: timestamp, request_id: bigint>"
    columns = ["kind", *KEY, "type", *ALL_PAYLOADS, "is_delete"]
    stored = merge_logs(logs).select(*columns, F.struct(F.col("seq").alias("stored"), F.lit(None).cast(arrival).alias("new"))
                                     .alias("position"))
    new = accepted_records(requests).select(*columns, F.struct(F.lit((1 << 63) - 1).alias("stored"), F.col("seq").alias("new"))
                                            .alias("position"))
    return fold_by_key(stored.unionByName(new), KEY, FOLD, order="position")


def profiles_from_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles as they are once the waiting requests have been appended to the logs."""
    return profiles_after(read_logs(spark, tables_dir), {k: read_requests(spark, tables_dir, k) for k in KINDS})


def ingest_and_refresh(spark: SparkSession, tables_dir: str, logs_dir: str) -> None:
    """Append accepted requests to the logs in ``logs_dir`` and bring its ``profiles`` table up to date.

    Rejects go to ``<kind>_rejects`` there.  The table gets one partition with
    the profiles that changed; :func:`keyfold.plans.stored.current` reads it.
    Running the same requests again changes neither logs nor profiles.
    """
    for kind in KINDS:
        append_requests(read_requests(spark, tables_dir, kind), kind, logs_dir)
    path = f"{logs_dir}/profiles"
    stored = read_written(spark, path, ["batch_id", *COLUMNS])
    logs = {k: read_written(spark, table_path(logs_dir, LOG_TABLES[k]), [c.split()[0] for c in LOG_DDL[k].split(", ")]) for k in KINDS}
    folded = fold_by_key(merge_logs(logs), KEY, FOLD)
    changed = folded.exceptAll(current(stored)).withColumn("is_delete", F.lit(False))
    append_batch(changed, path, last_batch(stored) + 1)
