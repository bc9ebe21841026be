"""People linked by shared contact values, grouped into connected clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.components import connected_components
from keyfold.plans.profiles import profiles_by_fold
from keyfold.session import ensure_checkpoint_dir


def shared_holdings(prof: DataFrame) -> DataFrame:
    """(person_id, value) pairs for e-mail addresses and cell numbers held by two or more people.

    Both e-mail fields share one value space; cell numbers have their own.
    """
    held = prof.select("person_id", F.explode(F.array(
        F.struct(F.lit("email").alias("k"), F.col("home_email").alias("v")),
        F.struct(F.lit("email").alias("k"), F.col("office_email").alias("v")),
        F.struct(F.lit("phone").alias("k"), F.col("cell_phone_number").alias("v")),
    )).alias("h")).where(F.col("h.v").isNotNull()).select("person_id", F.col("h").alias("value")).distinct()
    shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("value")
    return held.join(shared, "value", "left_semi")


def connected_clusters(holdings: DataFrame) -> DataFrame:
    """Clusters of people linked by the values they hold; ``cluster_id`` is the smallest person_id.

    Every holder of a value is linked to its smallest holder, so a value held
    by very many people costs one edge each.
    """
    ensure_checkpoint_dir(holdings.sparkSession)
    holdings = holdings.checkpoint()
    first = holdings.groupBy("value").agg(F.min("person_id").alias("b"))
    edges = holdings.join(first, "value").select(F.col("person_id").alias("a"), "b")
    labels = connected_components(edges).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("cluster_id"), "cluster_size")


def contact_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who currently share an e-mail address or cell number, in connected clusters."""
    return connected_clusters(shared_holdings(profiles_by_fold(spark, tables_dir)))
