"""Ingestion of raw requests into the change logs, with validation and rejects.

Each endpoint's requests are parsed with the declared request schema,
checked for required, non-blank and enumerated fields, and turned into log
records; rejected and malformed requests are kept apart with every reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import is_blank, reason_codes
from keyfold.model import EMAIL_TYPES, KINDS, LOG_TABLES, PHONE_TYPES
from keyfold.operators.scan import DEFAULT_CHUNK_ROWS, ordered_scan
from keyfold.sources.logs import read_table, read_written, table_path
from keyfold.sources.requests import parse_bodies

REQUEST_TABLES = {"email": "email_requests", "phone": "phone_requests", "name": "name_requests"}
ENUMS = {"email": EMAIL_TYPES, "phone": PHONE_TYPES}
# Value members each endpoint requires, and the reason code when one is blank.
REQUIRED_VALUES = {
    "email": (("address", "blank_address"),),
    "phone": (("phone_number", "blank_phone_number"),),
    "name": (("first_name", "blank_first_name"), ("last_name", "blank_last_name")),
}
RECORD_COLUMNS = {
    "email": ("request_id", "person_id", "type", "address", "is_delete"),
    "phone": ("request_id", "person_id", "type", "phone_number", "is_delete"),
    "name": ("request_id", "person_id", "first_name", "last_name", "is_delete"),
}
RETRY_WINDOW_SECONDS = 60


def request_reasons(kind: str) -> Column:
    """Every reason a parsed request of ``kind`` is rejected, distinct and alphabetical."""
    has_key, has_value = F.col("_req.key").isNotNull(), F.col("_req.value").isNotNull()
    checks = [("missing_key", ~has_key), ("missing_value", ~has_value),
              ("blank_person_id", has_key & is_blank(F.col("person_id")))]
    if kind in ENUMS:
        checks += [("missing_type", has_key & F.col("type").isNull()),
                   ("unknown_type", has_key & F.col("type").isNotNull() & ~F.col("type").isin(*ENUMS[kind]))]
    checks += [(code, has_value & is_blank(F.col(field))) for field, code in REQUIRED_VALUES[kind]]
    judged = reason_codes(*checks)
    return F.when(F.col("is_malformed"), F.array(F.lit("malformed_json"))).otherwise(judged)


def validated(requests: DataFrame, kind: str) -> DataFrame:
    """Parsed requests with ``reasons`` and ``is_valid``."""
    parsed = parse_bodies(requests)
    return (parsed.withColumn("reasons", request_reasons(kind))
                  .withColumn("is_valid", F.size("reasons") == 0))


def read_requests(spark: SparkSession, tables_dir: str, kind: str, streaming: bool = False,
                  **options: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUEST_TABLES[kind], streaming, **options)


def records_of(valid: DataFrame, kind: str) -> DataFrame:
    """Accepted requests as log records of ``kind``."""
    return valid.where(F.col("is_valid")).withColumn("is_delete", F.lit(False)).select(*RECORD_COLUMNS[kind])


def rejects_of(judged: DataFrame) -> DataFrame:
    """Rejected and malformed requests with their reasons and raw body."""
    return judged.where(~F.col("is_valid")).select("request_id", "received_at", "reasons", "is_malformed", "body")


def last_position(spark: SparkSession, logs_dir: str) -> int:
    """The highest ``seq`` in any of the three logs, 0 when they are empty."""
    seqs = [read_written(spark, table_path(logs_dir, LOG_TABLES[k]), ["seq"]) for k in KINDS]
    return seqs[0].unionByName(seqs[1]).unionByName(seqs[2]).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]


class Positions:
    """Where the next record of the three logs in a folder goes, without reading them.

    ``log_positions`` there holds, per kind, the last position given out and the
    latest request time appended.  It is written before every append, in turn to
    one of two partitions, so a broken-off run leaves a state that covers what it
    may have appended.  Only the first use reads the logs.  Records that come
    into the logs by other ways than appended requests are not seen afterwards.
    """

    def __init__(self, spark: SparkSession, logs_dir: str, after: int = 0):
        self.spark, self.path, self.turn = spark, f"{logs_dir}/log_positions", 0
        known = read_written(spark, self.path, ["kind", "last_seq", "last_at"]).groupBy("kind").agg(F.max("last_seq"), F.max("last_at")).collect()
        self.latest: dict[str, int | None] = {kind: at for kind, _, at in known}
        self.last = max([after, *(seq for _, seq, _ in known)] if known else [after, last_position(spark, logs_dir)])
        if not known and self.last:
            self.latest = {kind: FAR for kind in KINDS}  # the logs may hold any request already

    def take(self, sizes: dict[str, int], times: dict[str, int]) -> dict[str, int]:
        """The first position for each kind's records, with room for so many of them."""
        first = {}
        for kind, size in sizes.items():
            first[kind], self.last = self.last + 1, self.last + size
            self.latest[kind] = max(times[kind], self.latest.get(kind) or 0)
        rows = [(kind, self.last, at) for kind, at in self.latest.items()]
        self.turn = 1 - self.turn
        (self.spark.createDataFrame(rows, "kind string, last_seq long, last_at long").withColumn("turn", F.lit(self.turn)).coalesce(1)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("turn").parquet(self.path))
        return first


#: Later than any request.
FAR = (1 << 63) - 1


def _append(requests: DataFrame, kind: str, logs_dir: str, first: int, count: int, since: int | None) -> None:
    """Append ``count`` requests from position ``first`` on; with ``since``, those appended from that time on are left out."""
    spark = requests.sparkSession
    judged = validated(requests, kind).persist()  # sorted, written and rejected from one parse

    def new(rows: DataFrame, path: str, time: str) -> DataFrame:
        if since is None:
            return rows
        earlier = F.coalesce(F.col(time) < F.timestamp_micros(F.lit(since)), F.lit(False))
        done = read_written(spark, path, ["request_id", time]).where(~earlier & F.col("request_id").isNotNull())
        return rows.join(done, "request_id", "left_anti")

    log = table_path(logs_dir, LOG_TABLES[kind])
    accepted = judged.where("is_valid").select(F.col("received_at").alias("ts"), F.lit(False).alias("is_delete"),
                                               *[c for c in RECORD_COLUMNS[kind] if c != "is_delete"])
    # The number tells the task (upper bits) and the row in it; a task has at most all rows.
    row = F.monotonically_increasing_id()
    place = F.shiftright(row, 33) * F.lit(count) + row.bitwiseAND(F.lit((1 << 33) - 1))
    new(accepted, log, "ts").orderBy("ts", "request_id").withColumn("seq", F.lit(first) + place).write.mode("append").parquet(log)
    rejects = f"{logs_dir}/{kind}_rejects"
    new(rejects_of(judged), rejects, "received_at").write.mode("append").parquet(rejects)
    judged.unpersist()


def append_batch_requests(requests: DataFrame, logs_dir: str, positions: Positions) -> None:
    """Append accepted requests of all kinds (tagged by ``kind``) to their logs, and rejects beside them.

    Records take positions after all given out before, in arrival order
    (received_at, then request_id) per kind; positions grow but leave gaps.  The
    logs also keep the request number.  Only requests no later than some
    appended before can be repeats, so only then are the logs searched for
    them; running the same input again adds nothing.
    """
    at = F.unix_micros("received_at")
    found = {r["kind"]: r for r in requests.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last")).collect()}
    if not found:
        return
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = dict(positions.latest)
    start = positions.take({k: r["n"] * (tasks + 1) for k, r in found.items()}, {k: r["last"] or 0 for k, r in found.items()})
    for kind, r in found.items():
        repeats = before.get(kind) is not None and (r["first"] or 0) <= before[kind]
        _append(requests.where(F.col("kind") == kind).drop("kind"), kind, logs_dir, start[kind], r["n"], (r["first"] or 0) if repeats else None)


def append_requests(requests: DataFrame, kind: str, logs_dir: str) -> None:
    """Append accepted requests to the log of ``kind`` in ``logs_dir``, and rejects to ``<kind>_rejects`` there.

    See :func:`append_batch_requests`.  A log must be a folder.
    """
    append_batch_requests(requests.withColumn("kind", F.lit(kind)), logs_dir, Positions(requests.sparkSession, logs_dir))


# -- Jobs --------------------------------------------------------------------------

def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request bodies of all three kinds parsed into typed columns, malformed ones flagged."""
    parts = []
    for kind in KINDS:
        parsed = parse_bodies(read_requests(spark, tables_dir, kind))
        parts.append(parsed.select(F.lit(kind).alias("kind"), "request_id", "is_malformed",
                                   "person_id", "type", "address", "phone_number", "first_name", "last_name"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _validate(kind: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return validated(read_requests(spark, tables_dir, kind), kind).select("request_id", "is_valid", "reasons")
    job.__name__ = f"validate_{kind}_requests"
    job.__doc__ = f"Every reason each {kind} request is rejected (empty when valid)."
    return job


validate_email_requests = _validate("email")
validate_phone_requests = _validate("phone")
validate_name_requests = _validate("name")


def _ingest(kind: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return records_of(validated(read_requests(spark, tables_dir, kind), kind), kind)
    job.__name__ = f"ingest_{kind}_requests"
    job.__doc__ = f"Valid {kind} requests as {kind} log records, one per request (retries included)."
    return job


ingest_email_requests = _ingest("email")
ingest_phone_requests = _ingest("phone")
ingest_name_requests = _ingest("name")


def reject_counts(judged_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Requests per (kind, reason); a request with several reasons counts under each."""
    parts = [df.select(F.lit(k).alias("kind"), F.explode("reasons").alias("reason"))
             for k, df in judged_by_kind.items()]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("requests"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests counted per endpoint and reason."""
    return reject_counts({k: validated(read_requests(spark, tables_dir, k), k) for k in KINDS})


def retries_of(requests: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS,
               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Requests whose body repeats, byte for byte, the previous request of the same kind and body
    within the window.  One scan over all kinds, keyed by (kind, body); a hot body is split."""
    bodies = (requests.where(F.col("body").isNotNull())
                      .withColumn("_at", F.unix_micros("received_at")))
    scanned = ordered_scan(bodies, ["kind", "body"], ["received_at", "request_id"],
                           {"_prev": F.struct("request_id", "_at")}, position="_at",
                           chunk_rows=chunk_rows, drop_copies=False)
    gap = (F.col("_at") - F.col("_prev_before._at")) / F.lit(1_000_000.0)
    return (scanned.where(F.col("_prev_before").isNotNull() & (gap <= F.lit(float(window_seconds))))
                   .select("kind", "request_id", F.col("_prev_before.request_id").alias("original_request_id"),
                           gap.alias("seconds_after")))


def retried_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client retries in the three request tables."""
    parts = [read_requests(spark, tables_dir, k).withColumn("kind", F.lit(k)) for k in KINDS]
    return retries_of(parts[0].unionByName(parts[1]).unionByName(parts[2]))
