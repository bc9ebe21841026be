"""A stream of position ranges, to read a stored log in arrival order however its files are laid out.

File streams hand out files by their age, so a micro-batch may hold records
that are newer than those of the next one.  Here the offsets of a stream are
positions in the log instead.  A micro-batch gets one row, the range it stands
for, and reads the records of that range from the stored log, where the range
reaches the Parquet scan as a filter.  The checkpoint keeps the ranges, so a
replayed micro-batch reads the same records again.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from keyfold.session import ship_with_tasks

#: The position before all records.
START = -(2**63)


class _RangeReader(DataSourceStreamReader):
    """Moves from one planned end to the next, one for each micro-batch."""

    def __init__(self, ends: list[int]):
        self.ends = ends
        self.reached = START

    def initialOffset(self) -> dict:
        return {"position": START}

    def latestOffset(self) -> dict:
        return {"position": next((e for e in self.ends if e > self.reached), self.reached)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # A restarted stream says here how far it had come, before it asks for the next end.
        self.reached = end["position"]
        return [InputPartition((start["position"], end["position"]))] if start != end else []

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield partition.value


class PositionRanges(DataSource):
    """Ranges ``after < position <= upto`` between the comma-separated positions of the option ``ends``."""

    @classmethod
    def name(cls) -> str:
        return "position_ranges"

    def schema(self) -> str:
        return "after BIGINT, upto BIGINT"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _RangeReader([int(e) for e in self.options.get("ends", "").split(",") if e])


def range_ends(log: DataFrame, position: str, records: int) -> list[int]:
    """Ends of ranges that hold about ``records`` records each; the last one is the highest position."""
    count, highest = log.agg(F.count(position), F.max(position)).first()
    if not count:
        return []
    shares = [i / math.ceil(count / records) for i in range(1, math.ceil(count / records))]
    inner = log.agg(F.percentile_approx(position, shares, 10 * len(shares) + 10_000)).first()[0] if shares else []
    return sorted({*inner, highest})


def run_in_order(log: DataFrame, position: str, records: int, write: Callable[[DataFrame, int], None],
                 checkpoint: str) -> StreamingQuery:
    """Call ``write(batch, batch_id)`` for the stored records after those of earlier runs, in rising ranges of ``position``.

    Every range holds about ``records`` records, more only where one position
    has more copies.  Returns once the records stored at the start are done.
    Like offsets of a broker, positions must rise from one append to the next:
    a record stored later below a position already passed is not read.
    ``position`` must not be null.
    """
    spark = log.sparkSession
    ship_with_tasks(sys.modules[__name__])
    spark.dataSource.register(PositionRanges)

    def read_range(ranges: DataFrame, batch_id: int) -> None:
        after, upto = ranges.first() or (START, START)
        write(log.where((F.col(position) > F.lit(after)) & (F.col(position) <= F.lit(upto))), batch_id)

    ends = ",".join(map(str, range_ends(log, position, records)))
    query = (spark.readStream.format(PositionRanges.name()).option("ends", ends).load()
             .writeStream.foreachBatch(read_range).trigger(processingTime="0 seconds")
             .option("checkpointLocation", checkpoint).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query
