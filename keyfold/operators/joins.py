"""Joins of keyed tables: one-to-one full outer joins, and many-to-one joins that stay balanced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest(df: DataFrame, keys: Sequence[str], name: str, fields: Sequence[str]) -> DataFrame:
    """Pack fields into one struct column, built before a join so an absent side is a null struct."""
    return df.select(*keys, F.struct(*[F.col(f) for f in fields]).alias(name))


def flatten(df: DataFrame, keys: Sequence[str], paths: Mapping[str, str]) -> DataFrame:
    """Flatten nested fields null-safely: a null struct gives null fields."""
    return df.select(*keys, *[F.col(p).alias(out) for out, p in paths.items()])


def outer_join_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join of tables that have one row per key, left-deep in the given order."""
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, on=list(keys), how="full_outer")
    return out


#: A key is hot from this share of the rows on; there are never more hot keys than its inverse.
HOT_SHARE = 1 / 1000
#: Tasks among which a hot key is dealt.
HOT_PARTS = 32


def join_to_one(many: DataFrame, one: DataFrame, key: str, counted: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Join ``many`` rows to the row that ``one`` has for their ``key``, whatever share of them one key holds.

    Keys with more than ``HOT_SHARE`` of the rows are dealt to ``HOT_PARTS``
    tasks each, and only their rows of ``one`` are copied.  The broadcast list
    of hot keys has at most ``1 / HOT_SHARE`` entries.  Rows are counted in
    ``counted`` (default ``many``), which should be stored, since it is read twice.
    """
    counted = many if counted is None else counted
    least = max(HOT_PARTS, counted.count() * HOT_SHARE)
    hot = (counted.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > least) & F.col(key).isNotNull())
           .select(key, F.lit(True).alias("_hot")).checkpoint())
    if hot.isEmpty():
        return many.join(one, key, how)
    hot, others = F.broadcast(hot), [c for c in many.columns if c != key]
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(*others), F.lit(HOT_PARTS)).cast("int")).otherwise(0)
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return (many.join(hot, key, "left").withColumn("_part", part).drop("_hot")
            .join(one.join(hot, key, "left").withColumn("_part", F.explode(parts)).drop("_hot"), [key, "_part"], how).drop("_part"))
