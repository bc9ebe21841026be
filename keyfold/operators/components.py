"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, to tell whether a round changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node reachable.

    Alternates the large-star and the small-star step: each node hands its
    larger neighbours, then its smaller ones, to the smallest node it sees.
    The rounds grow with the logarithm of the longest chain, and the loop ends
    only when a round changes nothing.  Minima combine before the shuffle and
    adaptive execution splits the joins of a node with very many neighbours.
    Self-loops and repeated edges are allowed; edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    alone = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("hi"), F.col("b").alias("lo"))
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint())
    before, now = None, _state(links)
    while now != before:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").select(F.explode(F.array(
            F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        )).alias("e")).select("e.*").where(F.col("hi") != F.col("lo")).distinct()
        links = small.checkpoint()
        before, now = now, _state(links)
    roots = links.select(F.col("lo").alias("hi"), "lo")
    return (links.union(roots).union(alone).groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component")))
