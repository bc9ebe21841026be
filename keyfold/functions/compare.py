"""Null-safe comparison of two wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def diff_fields(left: str, right: str, fields: Sequence[str]) -> Column:
    """Names of the fields that differ between two struct columns, in field order.

    Nulls compare equal to each other and differ from any string; strings
    compare exactly.
    """
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")), F.lit(f)) for f in fields
    ]))


def rows_differ(left: str, right: str, fields: Sequence[str]) -> Column:
    out = F.lit(False)
    for f in fields:
        out = out | ~F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}"))
    return out
