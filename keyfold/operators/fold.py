"""Per-key folds: overwrite slots from the latest matching record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.model import IGNORE, Preset, Slot


def _match(slot: Slot) -> Column:
    return F.coalesce(F.expr(slot.match), F.lit(False))


def slot_payload(slot: Slot) -> Column:
    """The slot's value as a struct carrying the tombstone flag."""
    return F.struct(F.col("is_delete").alias("_del"),
                    *[F.col(src).alias(out) for out, src in slot.fields.items()])


def slot_condition(slot: Slot) -> Column:
    """Records that reach the slot: tombstones only when they clear it."""
    m = _match(slot)
    return m & ~F.col("is_delete") if slot.on_delete == IGNORE else m


def unmatched_condition(preset: Preset) -> Column:
    """Non-tombstone records that match no slot; they create the row only."""
    cond = ~F.col("is_delete")
    for s in preset.slots:
        cond = cond & ~_match(s)
    return cond


@dataclass(frozen=True)
class FoldSpec:
    """One fold inside a grouped aggregate.

    ``within`` restricts the records it sees (for example ``seq <= n``);
    ``order`` is the column or expression whose highest value wins;
    ``prefix`` names its aggregate columns so several folds can share one
    ``groupBy``.
    """

    preset: Preset
    prefix: str = "_f"
    order: Column | str = "seq"
    within: Column | None = None

    def _cond(self, c: Column) -> Column:
        c = c & F.coalesce(F.expr(self.preset.keep), F.lit(False))
        return c if self.within is None else c & F.coalesce(self.within, F.lit(False))

    def aggregates(self) -> list[Column]:
        order = F.col(self.order) if isinstance(self.order, str) else self.order
        out = [F.max_by(slot_payload(s), F.when(self._cond(slot_condition(s)), order))
                .alias(f"{self.prefix}_{s.name}") for s in self.preset.slots]
        if self.preset.unmatched_creates_row:
            out.append(F.bool_or(self._cond(unmatched_condition(self.preset))).alias(f"{self.prefix}__other"))
        return out

    def live(self, slot: Slot) -> Column:
        c = f"{self.prefix}_{slot.name}"
        return F.col(c).isNotNull() & ~F.col(f"{c}._del")

    def exists(self) -> Column:
        out = F.lit(False)
        for s in self.preset.slots:
            out = out | self.live(s)
        if self.preset.unmatched_creates_row:
            out = out | F.coalesce(F.col(f"{self.prefix}__other"), F.lit(False))
        return out

    def fields(self) -> list[Column]:
        """The folded fields, null where the slot is not live, named as in the preset."""
        return [F.when(self.live(s), F.col(f"{self.prefix}_{s.name}.{f}")).alias(f)
                for s in self.preset.slots for f in s.fields]

    def row(self) -> Column:
        """The folded row as a struct, null when the key has no row."""
        return F.when(self.exists(), F.struct(*self.fields()))


def fold_by_key(log: DataFrame, keys: Sequence[str], preset: Preset, order: str = "seq") -> DataFrame:
    """Fold a merged log into one row per key.

    Each slot takes its fields from the highest-``order`` record that reaches
    it; a slot in ``clear`` mode is empty when that record is a tombstone.  A
    row exists while any slot is live, or, when the preset says so, while a
    non-tombstone record matched no slot.  One grouped aggregate, so the
    whole fold is a single shuffle with map-side combining; copies of a
    record do not change the result.
    """
    spec = FoldSpec(preset, order=order)
    folded = log.where(F.expr(preset.keep)).groupBy(*keys).agg(*spec.aggregates())
    return folded.where(spec.exists()).select(*keys, *spec.fields())


def fold_many(log: DataFrame, keys: Sequence[str], specs: Sequence[FoldSpec]) -> DataFrame:
    """Several folds of the same log in one grouped aggregate.

    Returns the keys and one struct column per spec (named by its prefix
    without the leading underscore), null where that fold has no row.
    """
    aggs = [a for s in specs for a in s.aggregates()]
    folded = log.groupBy(*keys).agg(*aggs)
    return folded.select(*keys, *[s.row().alias(s.prefix.lstrip("_")) for s in specs])


def pivot_latest(log: DataFrame, keys: Sequence[str], pivot: str, values: Mapping[str, str],
                 value_col: str, order: str = "seq") -> DataFrame:
    """Group by key and pivot to the latest ``value_col`` per pivot value.

    ``values`` maps output column names to pivot values.  Tombstones are
    ignored entirely; a key appears once it has any non-tombstone record.
    """
    live = log.where(~F.col("is_delete"))
    return live.groupBy(*keys).agg(*[
        F.max_by(F.col(value_col), F.when(F.col(pivot) == F.lit(v), F.col(order))).alias(out)
        for out, v in values.items()
    ])
