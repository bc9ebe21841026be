"""Ordered scans within a key that stay balanced when one key is very hot.

A scan gives every row, for each *track* column (a struct or null), the last
non-null value of that column over the earlier rows of its key (``_before``)
and over the rows up to and including it (``_upto``).  With a track that is
never null this is the previous row of the key; with a track that is null
except on the rows of one slot it is the slot's value as of each row.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task.
Here a key with more than about ``chunk_rows`` rows is split into chunks of
consecutive positions.  Each chunk is scanned in its own window partition,
which begins with a seed row holding the last values of all earlier chunks.

The positions where chunks start are taken from the rows themselves, so a
burst of records is split like an even stream.  They come from a sample of
about ``SAMPLE_PER_CHUNK / chunk_rows`` of the rows, chosen by a hash of the
position, so the sample (and therefore every chunk) is the same whenever a
task is retried.  Only these start positions are broadcast: one number per
``chunk_rows`` rows, 4 MB for a million million rows.  The full data is
shuffled once, by (key, chunk).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 2_000_000
SAMPLE_PER_CHUNK = 100
_HASH_BUCKETS = 1 << 30
# Powers of two that a binary search over one key's chunk starts steps through.
_STEPS = [1 << b for b in reversed(range(24))]


def hot_keys(df: DataFrame, keys: Sequence[str], position: str, chunk_rows: int) -> DataFrame:
    """Keys estimated to hold more than ``chunk_rows`` rows, with the ascending positions (``_starts``)
    at which their second and later chunks start.

    Every chunk holds about ``chunk_rows`` rows, unless more share one position.
    """
    fraction = min(1.0, SAMPLE_PER_CHUNK / chunk_rows)
    sample = df
    if fraction < 1.0:
        sample = df.where(F.pmod(F.xxhash64(F.col(position)), F.lit(_HASH_BUCKETS)) < F.lit(int(fraction * _HASH_BUCKETS)))
    ranked = sample.select(*keys, F.col(position).alias("_start")).select(
        *keys, "_start", F.row_number().over(Window.partitionBy(*keys).orderBy("_start")).alias("_rank"))
    step = max(1, round(fraction * chunk_rows))
    return (ranked.where((F.col("_rank") > 1) & ((F.col("_rank") - 1) % F.lit(step) == 0))
                  .groupBy(*keys).agg(F.sort_array(F.collect_set("_start")).alias("_starts")))


def _chunk_at(position: str) -> Column:
    """How many of the key's ``_starts`` are at or below the position, by binary search."""
    found = F.aggregate(F.array(*map(F.lit, _STEPS)), F.lit(0), lambda at, step: F.when(
        F.get("_starts", at + step - 1) <= F.col(position), at + step).otherwise(at))
    return F.when(F.col("_starts").isNotNull(), found).otherwise(F.lit(0))


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], tracks: Mapping[str, Column],
                 *, position: str | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                 drop_copies: bool = True, descending: bool = False) -> DataFrame:
    """Scan each key's rows in ``order`` and add ``<track>_before`` / ``<track>_upto`` columns.

    ``keys`` must not be null.  ``position`` is a numeric column that grows
    with ``order`` (default: the first order column); chunks are ranges of it.
    With ``drop_copies`` rows that repeat the full ``order`` value of the row
    before them are removed first, so copies of one record count once.
    ``descending`` scans from the end: ``_before`` then means *after*.
    """
    keys, order = list(keys), list(order)
    pos = position or order[0]
    tracked = df.withColumns(dict(tracks))

    hot = hot_keys(tracked, keys, pos, chunk_rows)
    chunked = (tracked.join(F.broadcast(hot), keys, "left")
                      .withColumn("_hot", F.col("_starts").isNotNull())
                      .withColumn("_chunk", _chunk_at(pos))
                      .drop("_starts"))

    # Last value of each track per chunk of a hot key, combined map-side, then handed to the next chunk.
    ordering_key = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if descending else F.max_by
    summary = (chunked.where(F.col("_hot")).groupBy(*keys, "_chunk")
               .agg(*[pick(F.col(t), F.when(F.col(t).isNotNull(), ordering_key)).alias(t) for t in tracks]))
    chunk_order = F.col("_chunk").desc() if descending else F.col("_chunk").asc()
    wc = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    seeds = summary.select(*keys, "_chunk", F.lit(True).alias("_seed"),
                           *[F.last(t, ignorenulls=True).over(wc).alias(t) for t in tracks])

    ordering = [F.col("_seed").desc_nulls_last(), *[F.col(c).desc() if descending else F.col(c).asc() for c in order]]
    w = Window.partitionBy(*keys, "_chunk").orderBy(*ordering)
    scanned = chunked.drop("_hot").unionByName(seeds, allowMissingColumns=True)
    if drop_copies:
        same = F.lit(True)
        for c in order:
            same = same & (F.lag(c).over(w) == F.col(c))
        scanned = (scanned.withColumn("_copy", F.coalesce(same, F.lit(False)))
                          .where(~F.col("_copy")).drop("_copy"))

    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols: dict[str, Column] = {}
    for t in tracks:
        cols[f"{t}_upto"] = F.last(t, ignorenulls=True).over(upto)
        cols[f"{t}_before"] = F.last(t, ignorenulls=True).over(before)
    return scanned.withColumns(cols).where(F.col("_seed").isNull()).drop("_seed", "_chunk", *tracks)
