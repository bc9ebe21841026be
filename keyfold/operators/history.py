"""Table to changelog: the whole folded row after every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.model import Preset
from keyfold.operators.fold import slot_condition, slot_payload, unmatched_condition
from keyfold.operators.scan import DEFAULT_CHUNK_ROWS, ordered_scan


def change_history(log: DataFrame, preset: Preset, keys: Sequence[str] = ("person_id",),
                   order: str = "seq", carry: Sequence[str] = ("ts",),
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The folded row of the record's key right after each record, or a deletion.

    For every distinct record kept by the preset, each slot holds the latest
    record of that slot at or before it (the same rule as
    :func:`keyfold.operators.fold.fold_by_key`).  A record after which the key
    has a row gives that row with ``is_delete`` false.  A record after which
    the key has no row gives a deletion (``is_delete`` true, fields null) if
    the key had a row just before, and nothing otherwise.  Records that
    change nothing still give a row.
    """
    df = log.where(F.expr(preset.keep))
    tracks = {f"_s_{s.name}": F.when(slot_condition(s), slot_payload(s)) for s in preset.slots}
    if preset.unmatched_creates_row:
        tracks["_other"] = F.when(unmatched_condition(preset), F.lit(True))
    scanned = ordered_scan(df, keys, [order], tracks, chunk_rows=chunk_rows)

    def live(s_name: str, when: str):
        c = f"_s_{s_name}_{when}"
        return F.col(c).isNotNull() & ~F.col(f"{c}._del")

    def exists(when: str):
        out = F.lit(False)
        for s in preset.slots:
            out = out | live(s.name, when)
        if preset.unmatched_creates_row:
            out = out | F.col(f"_other_{when}").isNotNull()
        return out

    after, before = exists("upto"), exists("before")
    fields = [F.when(after & live(s.name, "upto"), F.col(f"_s_{s.name}_upto.{f}")).alias(f)
              for s in preset.slots for f in s.fields]
    return (scanned.where(after | before)
                   .select(order, *keys, *carry, (~after).alias("is_delete"), *fields))
