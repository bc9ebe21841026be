"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Every text becomes its set of distinct five-word shingles and a MinHash
   signature of ``COORDINATES`` values.  Texts with equal sets form one node,
   stood for by the smallest id.
2. Two nodes at or above the similarity share at least ``MATCHES`` coordinates
   (all but about one pair in 100,000 at the limit itself).  So each
   node is posted only under the ``COORDINATES - MATCHES + 1`` rarest of its
   coordinate-value pairs: two such nodes must meet in one of them.  Values no
   other node has fill that prefix first, so a node that shares fewer than
   ``MATCHES`` values is never posted, and long lists are mostly skipped.
3. Within a list, members are first compared with up to three hubs: the node
   with the most common values, and two fixed by a hash.  Pairs with enough
   matching coordinates are confirmed on their full shingle sets, and confirmed
   links merge nodes into groups.
4. Lists whose members are still in different groups are finished by the exact
   prefix rule on full shingle sets, which compares only pairs of different
   groups.  So a group of thousands of copies costs a few comparisons per copy,
   and no link between groups is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import textbytes
from keyfold.llm.documents import read_documents, small_side
from keyfold.operators.components import connected_components
from keyfold.session import ensure_checkpoint_dir, ship_with_tasks

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 64
MATCHES = 32

_SEEDS = textbytes.mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS, _SHIFTS = _SEEDS[:COORDINATES] | np.uint64(1), _SEEDS[COORDINATES:]


def _shingle_sets(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, set sizes, all sets one after the other, each sorted) for blocks of texts."""
    for first, _, data, offsets in textbytes.blocks(column):
        hashes, _, _, word_at = textbytes.words(data, offsets, textbytes.NOT_SPACE)
        shingles = textbytes.grams(hashes, SHINGLE_WORDS)
        sets = []
        for a, b in zip(word_at[:-1], word_at[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                s = np.sort(shingles[a:b - SHINGLE_WORDS + 1])
                sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
            else:
                sets.append(textbytes.grams(hashes[a:b], b - a) if b > a else hashes[:0])
        yield first, np.array([len(s) for s in sets]), np.concatenate(sets)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, sizes, members in _shingle_sets(batch.column(1)):
            n = len(sizes)
            filled = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[filled]
            values = np.zeros((COORDINATES + 2, n), np.uint64)
            if len(filled):
                for k in range(COORDINATES):
                    values[k, filled] = np.minimum.reduceat(members * _FACTORS[k] + _SHIFTS[k], starts)
                values[:COORDINATES] = textbytes.mix(values[:COORDINATES] ^ _SHIFTS[:, None])
                values[-2, filled] = np.add.reduceat(members, starts)
                values[-1, filled] = np.add.reduceat(textbytes.mix(members), starts)
            signature = pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * COORDINATES),
                pa.array(np.ascontiguousarray(values[:COORDINATES].T).view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, n), pa.array(sizes.astype(np.int64)), pa.array(values[-2].view(np.int64)),
                 pa.array(values[-1].view(np.int64)), signature],
                names=["id", "n_shingles", "set_a", "set_b", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sizes, members in _shingle_sets(batch.column(1)):
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sizes)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(members.view(np.int64)))], names=["id", "members"])


def _postings(nodes: DataFrame) -> DataFrame:
    """(value, id, weight) for the prefix of every node that can have a partner.

    ``weight`` says how common a node's values are; the highest in a list is the
    one that most members resemble.
    """
    values = nodes.select("id", F.explode("signature").alias("value"))
    shared = (values.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)
              .checkpoint())
    skipped = F.greatest(F.lit(0), F.size("met") - F.lit(MATCHES - 1))
    return (values.join(shared, "value")
            .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("holders", "value"))).alias("met"))
            .where(F.size("met") >= MATCHES)
            .select("id", F.aggregate("met", F.lit(0.0), lambda s, m: s + F.log2(m["holders"])).alias("weight"),
                    F.explode(F.slice("met", F.lit(1), skipped)).alias("m"))
            .select(F.col("m.value").alias("value"), "id", "weight"))


def _alike(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose signatures agree in enough coordinates and whose sizes allow the similarity."""
    side = lambda s: nodes.select(F.col("id").alias(s), F.col("signature").alias(f"s{s}"),
                                  F.col("n_shingles").alias(f"n{s}"))
    collisions = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 * F.least("na", "nb") >= SIMILARITY_PERCENT * F.greatest("na", "nb"))
                   & (collisions >= MATCHES))
            .select("a", "b"))


def _full_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, members) with the whole shingle set of the documents named in ``ids``."""
    wanted = small_side(ids.distinct().checkpoint(), 16)
    return (documents.join(wanted, "id", "left_semi").select("id", "text")
            .mapInArrow(_sets, "id long, members array<long>").checkpoint())


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that reach the similarity on their full shingle sets."""
    both = F.size(F.array_intersect("ma", "mb"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("ma")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("mb")), "b")
            .where(100 * both >= SIMILARITY_PERCENT * (F.size("ma") + F.size("mb") - both))
            .select("a", "b"))


def _set_prefix_pairs(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different groups that may reach the similarity, by their rarest shingles.

    The exact form of the prefix rule: of two sets at or above the
    similarity t, the smaller one (size n) has a common shingle among its
    rarest n - ceil(2t/(1+t) n) + 1, and the larger one among its rarest
    n - ceil(t n) + 1; and from their first common shingle on, both must have
    enough shingles left.  A passage that very many documents share is never
    rare enough to join documents that differ in the rest.
    """
    t = SIMILARITY_PERCENT
    shingles = sets.select("id", F.size("members").alias("n"), F.explode("members").alias("shingle"))
    shared = (shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)
              .checkpoint())
    probe = F.col("n") - F.ceil(t * F.col("n") / 100) + 1
    index = F.col("n") - F.ceil(2 * t * F.col("n") / (100 + t)) + 1
    posted = (shingles.join(shared, "shingle").groupBy("id", "n")
              .agg(F.sort_array(F.collect_set(F.struct("holders", "shingle"))).alias("met"))
              .withColumn("alone", F.col("n") - F.size("met"))
              .withColumn("met", F.slice("met", F.lit(1), F.greatest(F.lit(0), probe - F.col("alone")).cast("int")))
              .join(groups, "id")
              .select("id", "n", "component", "alone", index.alias("index"), F.posexplode("met"))
              .select("id", "n", "component", F.col("col.shingle").alias("shingle"),
                      (F.col("n") - F.col("alone") - F.col("pos")).alias("left"),
                      (F.col("alone") + F.col("pos") < F.col("index")).alias("indexed")).checkpoint())
    needed = F.ceil(t * (F.col("s.n") + F.col("l.n")) / (100 + t))
    return (posted.where("indexed").alias("s").join(posted.alias("l"), "shingle")
            .where((F.struct("s.n", "s.id") < F.struct("l.n", "l.id")) & (F.col("s.component") != F.col("l.component"))
                   & (F.least("s.left", "l.left") >= needed))
            .select(F.col("s.id").alias("a"), F.col("l.id").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    ``n_shingles`` is the size of the document's shingle set; ``component_id``
    the smallest id reachable over near-duplicate links, itself included;
    ``kept`` is true for that document alone.  A text of fewer than five words
    is one shingle; a null text, or one without words, has none and is linked
    with nothing.  Rows with a null id are left out.  Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_with_tasks(textbytes)
    ship_with_tasks(sys.modules[__name__])
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        F.col("id").isNotNull())
    signed = documents.mapInArrow(
        _signatures, "id long, n_shingles long, set_a long, set_b long, signature array<long>").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (signed.where("n_shingles > 0").groupBy(*same_set)
               .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint())
    nodes = signed.join(classes.select(F.col("node").alias("id")), "id", "left_semi")
    posted = _postings(nodes).checkpoint()

    by_hash = F.struct(F.xxhash64("id"), "id")
    hubs = (posted.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("weight", "id")).getField("id").alias("h1"),
        F.max(by_hash).getField("id").alias("h2"), F.min(by_hash).getField("id").alias("h3"))
        .where("n > 1").select("value", "n", F.array_distinct(F.array("h1", "h2", "h3")).alias("hubs")).checkpoint())
    to_hub = (posted.join(hubs, "value").select("id", F.explode("hubs").alias("hub")).where("id != hub")
              .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    likely = _alike(to_hub, nodes).checkpoint()
    links = _confirmed(likely, _full_sets(documents, likely.select(F.explode(F.array("a", "b")).alias("id"))))
    links = links.checkpoint()

    merged = connected_components(links).withColumnRenamed("node", "id")
    members = (posted.join(hubs.where("n > 3"), "value").join(merged, "id", "left")
               .select("value", "id", F.coalesce("component", "id").alias("component"))).checkpoint()
    still_open = (members.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                  .where("x != y").select("value").checkpoint())
    groups = members.join(still_open, "value", "left_semi").select("id", "component").distinct().checkpoint()
    sets = _full_sets(documents, groups.select("id"))
    links = links.union(_confirmed(_set_prefix_pairs(groups, sets), sets)).checkpoint()

    merged = connected_components(links)
    classes = (classes.join(merged.withColumnRenamed("node", "id"), classes["node"] == F.col("id"), "left")
               .select(*same_set, F.coalesce("component", "node").alias("component")).checkpoint())
    return (signed.select("id", *same_set).join(classes, same_set, "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
