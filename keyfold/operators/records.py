"""Record-level operators: merge, re-key, route and dispatch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.model import SLOT_OF_RECORD
from keyfold.sources.logs import merged_columns


def distinct_records(log: DataFrame, record_id: str = "seq") -> DataFrame:
    """One row per record: rows that share ``seq`` are copies of one record."""
    return log.dropDuplicates([record_id])


def merge_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """UNION ALL of differently typed logs into one log tagged by ``kind``.

    Columns a kind lacks are null.  Copies are kept; callers that need one
    row per record apply :func:`distinct_records` (or an aggregate that does
    not care about copies).
    """
    parts = [merged_columns(df.withColumn("kind", F.lit(kind))) for kind, df in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rekey(log: DataFrame, **key_exprs: Column) -> DataFrame:
    """Replace key columns by new expressions, leaving the payload alone."""
    return log.withColumns(key_exprs)


def branch(log: DataFrame, predicates: Sequence[Column]) -> list[DataFrame]:
    """Route each record to the first predicate it matches; unmatched records are dropped."""
    idx = F.lit(None).cast("int")
    for i in reversed(range(len(predicates))):
        idx = F.when(F.coalesce(predicates[i], F.lit(False)), F.lit(i)).otherwise(idx)
    tagged = log.withColumn("_branch", idx)
    return [tagged.where(F.col("_branch") == i).drop("_branch") for i in range(len(predicates))]


def slot_of(slots: Sequence[tuple[str, str]] = SLOT_OF_RECORD) -> Column:
    """The name of the first slot whose condition a merged-log record meets, else null."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(slots):
        out = F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(name)).otherwise(out)
    return out


def dispatch(merged: DataFrame, slots: Sequence[tuple[str, str]] = SLOT_OF_RECORD) -> DataFrame:
    """Tag each record of a merged log with the slot it overwrites; records matching none keep a null slot."""
    return merged.withColumn("slot", slot_of(slots))
