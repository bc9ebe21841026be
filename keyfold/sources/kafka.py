"""Broker topics as wire-record tables, through Spark's ``kafka`` source and sink.

Spark's Kafka source yields (key, value, topic, partition, offset,
timestamp, ...), the shape of the stored ``wire_records`` table, so the
decoding and profile jobs run unchanged on live topics.  The connector
package must be on the cluster's classpath; where it is missing these
functions fail when the query starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], streaming: bool = True,
                starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Records of ``topics`` from the start (by default) as (topic, partition, offset, ts, key, value)."""
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", starting_offsets)
                .options(**options)
                .load())
    return df.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value")


def write_topic(frames: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Write framed key and value columns to a topic; a row's own ``topic`` column wins when present."""
    writer = frames.select(*[c for c in ("topic", "key", "value") if c in frames.columns]).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None and "topic" not in frames.columns:
        writer = writer.option("topic", topic)
    writer.save()
