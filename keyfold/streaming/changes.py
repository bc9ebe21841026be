"""Live changelogs: the whole folded row after every record, one appended row per record.

Every micro-batch runs the batch change history over its own records and the
stored slot records of the people it touches.  The state is the latest record
of each person and slot, stored as log rows in one ``batch_id`` partition per
micro-batch, so a replayed batch reads what it read the first time and writes
the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import MERGED_COLUMNS, Preset, Slot
from keyfold.operators.fold import slot_condition, unmatched_condition
from keyfold.operators.history import change_history
from keyfold.operators.latest import latest_records
from keyfold.sources.logs import read_written, with_person_partition
from keyfold.streaming.sinks import write_batch_partition

# Every so many micro-batches the state is stored whole, and older partitions are not read again.
SNAPSHOT_EVERY = 20

PHONES = Preset(
    "phones", keep="kind = 'phone' AND NOT is_delete",
    slots=(Slot("cell", "type = 'CELL'", {"cell_number": "phone_number"}),
           Slot("landline", "type = 'LANDLINE'", {"landline_number": "phone_number"})),
)


def _slot_reached(preset: Preset) -> Column:
    """The slot a record overwrites, ``other`` if it only creates the row, null if it does nothing."""
    reached = F.when(unmatched_condition(preset), F.lit("other")) if preset.unmatched_creates_row else F.lit(None)
    for slot in reversed(preset.slots):
        reached = F.when(slot_condition(slot), F.lit(slot.name)).otherwise(reached)
    return reached


def slot_records(log: DataFrame, preset: Preset) -> DataFrame:
    """The latest record of each person and slot, as merged-log rows: all that later rows depend on."""
    reached = log.where(F.expr(preset.keep)).withColumn("slot", _slot_reached(preset))
    return latest_records(reached.where(F.col("slot").isNotNull()), ["person_id", "slot"]).select(*MERGED_COLUMNS)


def stored_slots(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The slot records as they stood before a micro-batch; an older one may follow a newer one."""
    snapshot = max(0, batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    stored = read_written(spark, path, [*MERGED_COLUMNS, "batch_id"])
    return stored.where(F.col("batch_id").between(snapshot, batch_id - 1)).drop("batch_id")


def unwritten(batch: DataFrame, first: int, path: str, batch_id: int) -> DataFrame:
    """The batch without records whose row an earlier micro-batch wrote; ``first`` is its lowest ``seq``.

    Copies are told from late records by ``seq``.  Input normally comes in
    rising ``seq`` ranges; then no written row is in range and nothing is joined.
    """
    written = read_written(batch.sparkSession, path, ["seq", "batch_id"])
    earlier = written.where((F.col("seq") >= F.lit(first)) & (F.col("batch_id") < batch_id)).select("seq")
    return batch if earlier.isEmpty() else batch.join(earlier.distinct(), "seq", "left_anti").select(*batch.columns)


def batch_changes(batch: DataFrame, preset: Preset, state: str, batch_id: int, held: list[DataFrame]) -> DataFrame:
    """(seq, person_id, ts, is_delete, fields...) right after each record of a micro-batch.

    Stores the batch's own slot records in ``state``.  A late record gives a row
    too, and never overwrites a slot that holds a higher ``seq``.  The history
    reads the earlier slot records of the people in the batch several times, so
    they are persisted and added to ``held``, for the caller to release.
    """
    kept = batch.where(F.expr(preset.keep))
    before = stored_slots(batch.sparkSession, state, batch_id)
    snapshot = batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0
    write_batch_partition(slot_records(kept.unionByName(before) if snapshot else kept, preset), batch_id, state)
    log = kept.withColumn("is_new", F.lit(True))
    if batch_id:  # nothing comes before the first
        touched = latest_records(before.join(kept.select("person_id").distinct(), "person_id", "left_semi")
                                 .withColumn("slot", _slot_reached(preset)), ["person_id", "slot"]).drop("slot").persist()
        held.append(touched)
        log = log.unionByName(touched.withColumn("is_new", F.lit(False)).select(*MERGED_COLUMNS, "is_new"))
    return change_history(log, preset, carry=("ts", "is_new")).where("is_new").drop("is_new")


def changes_sink(path: str, rows: Callable[[DataFrame, int, list[DataFrame]], DataFrame], inner: Sequence[str] = ()):
    """A ``foreachBatch`` function that appends ``rows(batch, batch_id, held)`` to a log, partitioned by person if named.

    Persisted frames that ``rows`` adds to ``held`` are released once the log is written.

    The log is grouped by its partitions before it is written; Spark splits large ones among tasks.
    The batch is read from its source once and kept while it is worked on, since its rows are needed several times.
    An empty batch gives no rows, but still stores the whole state when that is due.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        held = [batch.persist()]
        first = batch.agg(F.min("seq")).first()[0]
        if first is None and batch_id % SNAPSHOT_EVERY:
            batch.unpersist()
            return
        new = batch if first is None else unwritten(batch, first, path, batch_id)
        if new is not batch:
            held.append(new.persist())
        out, columns = rows(new, batch_id, held), list(inner)
        if "person_id" in out.columns:
            out, columns = with_person_partition(out), [*inner, "partition"]
        write_batch_partition(out.hint("rebalance", *map(F.col, columns)), batch_id, path, *columns)
        for frame in reversed(held):
            frame.unpersist()
    return write
