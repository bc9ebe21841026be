"""Reading the stored corpus, and small steps that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import ensure_checkpoint_dir

#: A side of a join is broadcast only up to this many bytes; beyond, Spark shuffles both.
BROADCAST_BYTES = 8 << 20


def read_documents(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """The checkpointed frame, marked for broadcast if its counted rows fit the bound."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def fold(column: str, parts: int) -> Column:
    """The row's share in a fixed split: crc32 of the value as text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts

