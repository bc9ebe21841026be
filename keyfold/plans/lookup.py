"""Stored profiles kept for lookups by person, and the follow-up of rejected requests."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import KINDS, PROFILE_FIELDS
from keyfold.plans.ingest import read_requests, validated
from keyfold.plans.stored import current
from keyfold.session import scratch_dir
from keyfold.sources.logs import person_partition, read_table, read_written

KEY = "person_id"


class ProfileLookup:
    """Profiles at ``path``, partitioned by a hash of the person and sorted by person in every file.

    A search for given people opens only the partitions that can hold them, and
    skips the parts of their files whose range or Bloom filter rules the people
    out.  ``buckets`` is the number of partitions the table was written with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets

    @classmethod
    def write(cls, profiles: DataFrame, path: str, buckets: int | None = None) -> ProfileLookup:
        """Store profiles; ``buckets`` defaults to ``spark.sql.shuffle.partitions``."""
        spark = profiles.sparkSession
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        (profiles.withColumn("bucket", person_partition(buckets)).repartition("bucket").sortWithinPartitions("bucket", KEY)
                 .write.option(f"parquet.bloom.filter.enabled#{KEY}", "true").partitionBy("bucket").parquet(path))
        return cls(spark, path, buckets)

    def read(self) -> DataFrame:
        return read_written(self.spark, self.path, [KEY, *PROFILE_FIELDS, "bucket"])

    def find(self, people: Collection[str]) -> DataFrame:
        """The profiles of the named people."""
        people = sorted(set(people))
        named = self.spark.createDataFrame([(p,) for p in people], f"{KEY} string").select(person_partition(self.buckets)).distinct()
        return self.read().where(F.col("bucket").isin([r[0] for r in named.collect()]) & F.col(KEY).isin(people)).drop("bucket")

    def join(self, rows: DataFrame) -> DataFrame:
        """Every row with ``has_profile`` and the fields of its person's profile, null if there is none."""
        stored = self.read().withColumn("has_profile", F.lit(True))
        return (rows.withColumn("bucket", person_partition(self.buckets)).join(stored, ["bucket", KEY], "left").drop("bucket")
                .withColumn("has_profile", F.coalesce("has_profile", F.lit(False))))


def follow_up_rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected request with its reasons and the sender's stored profile, so that someone can ask again."""
    profiles = ProfileLookup.write(current(read_table(spark, tables_dir, "profile_batches")), scratch_dir(spark, "profile_lookup"))
    parts = [validated(read_requests(spark, tables_dir, kind), kind).where("NOT is_valid")
             .select(F.lit(kind).alias("kind"), "request_id", "received_at", "reasons", KEY) for kind in KINDS]
    return profiles.join(parts[0].unionByName(parts[1]).unionByName(parts[2])).select(
        "kind", "request_id", "received_at", "reasons", KEY, "has_profile", *PROFILE_FIELDS)
