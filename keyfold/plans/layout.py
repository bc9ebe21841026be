"""Person-keyed tables stored bucketed alike, so later joins on the person need no shuffle."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.model import CLEAR, Preset, Slot
from keyfold.operators.fold import FoldSpec
from keyfold.operators.records import merge_logs
from keyfold.session import ensure_checkpoint_dir, scratch_dir
from keyfold.sources.logs import read_logs

# The bucket number Spark writes into each bucket file's name.
_BUCKET_IN_FILE = r"_(\d+)(?:\.c\d+)?\.[^/]*$"


def co_partition(tables: dict[str, DataFrame], root: str, buckets: int, prefix: str = "keyfold") -> dict[str, str]:
    """Store each table bucketed and sorted by ``person_id`` into the same number of buckets.

    Tables are registered in the session catalog as external tables under
    ``root``; returns the catalog name of each.
    """
    names = {}
    for name, df in tables.items():
        table = f"{prefix}_{name}"
        (df.write.bucketBy(buckets, "person_id").sortBy("person_id")
           .option("path", f"{root}/{name}").mode("errorifexists").saveAsTable(table))
        names[name] = table
    return names


# The four sides of the join strategy as slots of one aggregate: HOME, OFFICE and
# name are latest-value tables (a tombstone clears), the phone aggregate ignores
# tombstones, and a phone record of any other type still creates the phone side.
PERSON_SIDES = Preset(
    "person_sides",
    keep="(kind = 'email' AND type IN ('HOME', 'OFFICE')) OR (kind = 'phone' AND NOT is_delete) OR kind = 'name'",
    slots=(
        Slot("home_email", "kind = 'email' AND type = 'HOME'", {"home_email": "address"}, CLEAR),
        Slot("office_email", "kind = 'email' AND type = 'OFFICE'", {"office_email": "address"}, CLEAR),
        Slot("cell_number", "kind = 'phone' AND type = 'CELL'", {"cell_number": "phone_number"}),
        Slot("landline_number", "kind = 'phone' AND type = 'LANDLINE'", {"landline_number": "phone_number"}),
        Slot("name", "kind = 'name'", {"first_name": "first_name", "last_name": "last_name"}, CLEAR),
    ),
)


def person_sides(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per person with each side's fields and whether the side exists, from one aggregate."""
    spec = FoldSpec(PERSON_SIDES)
    home, office, cell, land, name = PERSON_SIDES.slots
    agg = merge_logs(logs).where(F.expr(PERSON_SIDES.keep)).groupBy("person_id").agg(*spec.aggregates())
    has_phone = spec.live(cell) | spec.live(land) | F.coalesce(F.col("_f__other"), F.lit(False))
    return agg.select("person_id", *spec.fields(), spec.live(home).alias("_home"),
                      spec.live(office).alias("_office"), has_phone.alias("_phone"), spec.live(name).alias("_name"))


def person_tables(spark: SparkSession, tables_dir: str, sides: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four person-keyed latest-value tables of the join strategy, split from one aggregate."""
    sides = sides if sides is not None else person_sides(read_logs(spark, tables_dir))
    return {
        "home_email": sides.where("_home").select("person_id", "home_email"),
        "office_email": sides.where("_office").select("person_id", "office_email"),
        "phone": sides.where("_phone").select("person_id", "cell_number", "landline_number"),
        "name": sides.where("_name").select("person_id", "first_name", "last_name"),
    }


def all_people(tables: dict[str, DataFrame]) -> DataFrame:
    """Every person of any of the tables, once."""
    return reduce(DataFrame.union, [t.select("person_id") for t in tables.values()]).distinct()


def buckets_of(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """One row per (table, person_id) with the bucket file that holds it."""
    parts = [spark.table(t).select(F.lit(name).alias("table"), "person_id",
                                   F.regexp_extract(F.input_file_name(), _BUCKET_IN_FILE, 1).cast("int")
                                   .alias("bucket"))
             for name, t in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def co_partition_by_person(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Write the four person-keyed tables bucketed alike and read back each person's bucket."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefix = f"keyfold_{uuid.uuid4().hex[:8]}"
    # The four writes read one aggregate from shared storage, so a lost executor does not repeat it.
    ensure_checkpoint_dir(spark)
    sides = person_sides(read_logs(spark, tables_dir)).checkpoint()
    names = co_partition(person_tables(spark, tables_dir, sides), scratch_dir(spark, "co_partition"), n, prefix)
    return buckets_of(spark, names)


def profiles_from_buckets(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Join-strategy profiles joined from the co-partitioned tables, ``person`` (see :func:`all_people`) among them.

    Every table is left-joined to the list of all people.  Such a join keeps
    the bucketing by ``person_id``, so the whole chain reads bucket by bucket
    with no shuffle.  Full outer joins of the four tables give the same rows,
    but their coalesced key has no known partitioning.
    """
    joined = spark.table(names["person"])
    for side in ("office_email", "home_email", "phone", "name"):
        joined = joined.join(spark.table(names[side]), "person_id", "left")
    return joined.select("person_id", "first_name", "last_name", F.col("cell_number").alias("cell_phone_number"),
                         "home_email", "office_email")


def profiles_by_bucketed_join(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Store the person-keyed tables and the list of all people bucketed alike, and join the profiles from them."""
    ensure_checkpoint_dir(spark)
    sides = person_sides(read_logs(spark, tables_dir)).checkpoint()
    tables = person_tables(spark, tables_dir, sides)
    names = co_partition(tables | {"person": all_people(tables)}, scratch_dir(spark, "bucketed_join"),
                         buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), f"keyfold_{uuid.uuid4().hex[:8]}")
    return profiles_from_buckets(spark, names)
