"""Logs read as tables: the latest record per key, and log compaction."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_records(log: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """The highest-``order`` record of every key, tombstones included.

    A single aggregate with ``max_by``; it combines map-side, so a hot key
    costs one row per input partition in the shuffle.
    """
    rest = [c for c in log.columns if c not in keys]
    return (log.groupBy(*keys)
               .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_r"))
               .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def latest_by_key(log: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Read a changelog as a table: latest record per key, and a tombstone deletes the key.

    The latest record is chosen first and tombstones dropped second, so an
    older value never comes back.
    """
    return latest_records(log, keys, order).where(~F.col("is_delete"))


def compact_log(log: DataFrame, keys: Sequence[str], as_of: dt.datetime,
                retention: dt.timedelta = dt.timedelta(days=7), order: str = "seq") -> DataFrame:
    """Keep each key's last record; drop tombstones older than ``as_of - retention``.

    Compacting the output again changes nothing, and the latest value of
    every key is unchanged.
    """
    horizon = F.lit(as_of - retention).cast("timestamp")
    return latest_records(log, keys, order).where(~F.col("is_delete") | (F.col("ts") >= horizon))
