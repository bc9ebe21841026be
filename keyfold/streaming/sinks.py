"""Stream sinks that survive replays and restarts, and readers for them.

*Upsert tables* store every micro-batch's changed rows in their own
``batch_id=N`` partition.  A replayed batch rewrites exactly that partition
(dynamic partition overwrite), so each batch's write is idempotent, and a
reader takes each key's row from the latest batch, which orders updates by
arrival rather than by any value inside the row.  Deletions are rows with
``is_delete`` true and vanish from the read table.

Where the keys are known, partitions are merged by level: every eighth
micro-batch stores the latest rows of its eight, every 64th those of its 64, and
so on.  Which partitions count follows from the number of the last one, so
readers open at most seven for each level, however long the stream has run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators.latest import latest_records
from keyfold.sources.logs import WRITTEN_TYPES, read_written


def write_batch_partition(batch: DataFrame, batch_id: int, path: str, *inner: str) -> None:
    """Write one micro-batch into its own partition, replacing it if the batch is replayed.

    With ``inner`` columns the batch is partitioned further by them.
    """
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("batch_id", *inner).parquet(path))


#: So many partitions of one level are merged into one of the next.
LEVEL = 8


def merged_batches(batch_id: int) -> int:
    """How many micro-batches, itself included, the partition of a batch stands for."""
    size = 1
    while (batch_id + 1) % (size * LEVEL) == 0:
        size *= LEVEL
    return size


def live_batches(last: int) -> list[int]:
    """The partitions that together stand for all micro-batches up to ``last``."""
    live = []
    while last >= 0:
        live.append(last)
        last -= merged_batches(last)
    return live


def last_written(stored: DataFrame) -> int:
    """The highest ``batch_id`` among the files of a table, told from their names; -1 if there is none."""
    return max((int(n) for f in stored.inputFiles() for n in re.findall(r"/batch_id=(\d+)/", f)), default=-1)


def read_live(spark: SparkSession, path: str, columns: Sequence[str], upto: int | None = None,
              types: Mapping[str, str] = WRITTEN_TYPES) -> DataFrame:
    """The rows of the partitions that count (with ``batch_id``), as of micro-batch ``upto`` if given."""
    stored = read_written(spark, path, [*columns, "batch_id"], types)
    return stored.where(F.col("batch_id").isin(live_batches(last_written(stored) if upto is None else upto)))


def write_levelled(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> None:
    """Write one micro-batch's upserts, together with those before it that its partition stands for."""
    first = batch_id + 1 - merged_batches(batch_id)
    if first < batch_id:
        before = read_live(batch.sparkSession, path, batch.columns, batch_id - 1, {**WRITTEN_TYPES, **dict(batch.dtypes)})
        both = before.where(F.col("batch_id") >= first).unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
        batch = latest_records(both, keys, order="batch_id").drop("batch_id")
    write_batch_partition(batch, batch_id, path)


def upsert_sink(path: str, finish: Callable[[DataFrame], DataFrame] | None = None, keys: Sequence[str] = ()):
    """A ``foreachBatch`` function that stores each batch's rows (after ``finish``) as upserts, levelled if ``keys`` are named."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        write_levelled(rows, batch_id, path, keys) if keys else write_batch_partition(rows, batch_id, path)
    return write


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str],
                 deletions: bool = True, levelled: bool = False) -> DataFrame:
    """The current table behind an upsert folder: each key's row from its latest batch."""
    columns_ = [*keys, *columns, *(["is_delete"] if deletions else [])]
    stored = read_live(spark, path, columns_) if levelled else read_written(spark, path, [*columns_, "batch_id"])
    latest = latest_records(stored, keys, order="batch_id")
    if deletions:
        latest = latest.where(~F.col("is_delete"))
    return latest.select(*keys, *columns)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def materialize(updates: DataFrame, path: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None,
                available_now: bool = True, interval: str = "10 seconds", wait: bool = True, keys: Sequence[str] = ()) -> StreamingQuery:
    """Keep a queryable latest-row table at ``path`` from an update-mode stream.

    Each micro-batch's rows (after ``finish``) go to their own ``batch_id``
    partition, replays rewrite that partition, and the checkpoint resumes
    the stream after a stop.  Read the table with :func:`read_upserts`,
    ``levelled`` if ``keys`` are named here.
    With ``available_now`` (and ``wait``) the call returns once the available
    input is processed; otherwise it returns the running query.
    """
    writer = (updates.writeStream.outputMode("update").foreachBatch(upsert_sink(path, finish, keys))
                     .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now and wait:
        run_until_done(query)
    return query
