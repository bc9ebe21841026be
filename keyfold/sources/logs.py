"""Typed access to the change logs and the other stored tables.

Every table is read with its declared schema; nothing is inferred.  A
*tables folder* holds one Parquet file or folder per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import ALL_PAYLOADS, KINDS, LOG_DDL, LOG_TABLES, MERGED_COLUMNS

REQUEST_DDL = "request_id BIGINT, received_at TIMESTAMP, body STRING"
WIRE_DDL = "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY"
PROFILE_BATCHES_DDL = ("batch_id BIGINT, person_id STRING, is_delete BOOLEAN, first_name STRING, last_name STRING, "
                       "cell_phone_number STRING, home_email STRING, office_email STRING")
REGISTRY_DDL = "subject STRING, version INT, schema_id INT, schema STRING"

TABLE_DDL = {
    **{LOG_TABLES[k]: LOG_DDL[k] for k in KINDS},
    "email_requests": REQUEST_DDL,
    "phone_requests": REQUEST_DDL,
    "name_requests": REQUEST_DDL,
    "wire_records": WIRE_DDL,
    "schema_registry": REGISTRY_DDL,
    "profile_batches": PROFILE_BATCHES_DDL,
}


# Types of the columns that jobs write, wherever they occur; all others are strings.
WRITTEN_TYPES = {"seq": "BIGINT", "ts": "TIMESTAMP", "is_delete": "BOOLEAN", "request_id": "BIGINT",
                 "received_at": "TIMESTAMP", "requests": "BIGINT", "batch_id": "BIGINT", "partition": "INT",
                 "offset": "BIGINT", "ok": "BOOLEAN", "key": "BINARY", "value": "BINARY", "bucket": "INT",
                 "last_seq": "BIGINT", "last_at": "BIGINT"}


def read_written(spark: SparkSession, path: str, columns: Iterable[str], types: Mapping[str, str] = WRITTEN_TYPES) -> DataFrame:
    """The named columns of what a job has written at ``path`` so far; no rows if that is nothing yet."""
    columns = list(columns)
    schema = ", ".join(f"{c} {types.get(c, 'STRING')}" for c in columns)
    try:
        return spark.read.schema(schema).parquet(path).select(*columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def stream_source_path(path: str) -> str:
    """A path the streaming file source accepts.

    The file source wants a folder or a glob; a single Parquet file becomes a
    glob that matches exactly that file.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_table(spark: SparkSession, tables_dir: str, table: str, streaming: bool = False,
               **options: str) -> DataFrame:
    """Read one stored table with its declared schema, as a batch or a stream."""
    path = table_path(tables_dir, table)
    if streaming:
        return spark.readStream.schema(TABLE_DDL[table]).options(**options).parquet(stream_source_path(path))
    return spark.read.schema(TABLE_DDL[table]).parquet(path)


def read_log(spark: SparkSession, tables_dir: str, kind: str, streaming: bool = False,
             **options: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_TABLES[kind], streaming, **options)


def read_logs(spark: SparkSession, tables_dir: str, streaming: bool = False,
              **options: str) -> dict[str, DataFrame]:
    """The three change logs keyed by kind."""
    return {k: read_log(spark, tables_dir, k, streaming, **options) for k in KINDS}


def person_partition(n: int, person: str = "person_id") -> Column:
    """The partition a person's records go to, like a keyed topic with n partitions."""
    return F.pmod(F.xxhash64(F.col(person)), F.lit(n)).cast("int")


def with_person_partition(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``partition``; the count defaults to ``spark.sql.shuffle.partitions``, one for all logs."""
    return df.withColumn("partition", person_partition(
        partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def write_keyed_log(df: DataFrame, path: str, partitions: int | None = None, mode: str = "append") -> None:
    """Append records to a log folder partitioned by person.

    ``partition`` is a hash of ``person_id`` modulo ``partitions``, so every
    log written with the same count places a person in the same partition.
    Tasks take ranges of (partition, seq): a partition with a very active
    person is written by several tasks, and each file is in ``seq`` order.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (with_person_partition(df, partitions)
       .repartitionByRange(tasks, "partition", "seq")
       .sortWithinPartitions("partition", "seq")
       .write.mode(mode).partitionBy("partition").parquet(path))


def merged_columns(df: DataFrame) -> DataFrame:
    """Select the merged-log columns, adding the ones a kind lacks as nulls."""
    cols = []
    for c in MERGED_COLUMNS:
        if c in df.columns:
            cols.append(F.col(c))
        elif c in ALL_PAYLOADS or c == "type":
            cols.append(F.lit(None).cast("string").alias(c))
        else:
            raise ValueError(f"log is missing column {c}")
    return df.select(*cols)
