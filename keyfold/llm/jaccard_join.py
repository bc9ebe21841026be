"""Groups documents whose sets of three-word shingles agree in 90 of 100 parts.

1. Every text becomes its sorted set of distinct shingles.  Texts with equal sets
   form one node, stood for by the smallest id.
2. Sizes fall into bands.  In a band, linked sets differ in at most d shingles, so
   the range of shingle hashes is cut into slots of which some must hold the same
   shingles in both.  Each slot's content is a *tile*: only nodes that share one are
   compared.  A passage that many documents share fills no slot alone, so it brings
   no unlike documents together.
3. Within a tile every node is first compared with the tile's smallest id, which
   joins a group of near copies with one comparison each.  Tiles that still hold
   several groups draw another node to compare with, as long as that links many.
4. Tiles whose nodes are still in different groups are worked off in square
   blocks: only pairs of different groups are compared, by bitmaps.
5. Bitmaps hold the parity of the shingles in each bucket of hashes.  Every bit in
   which two of them differ stands for a shingle that one set lacks, so the count of
   such bits bounds the overlap from above, however full the buckets are.  Large sets
   are cut into pieces with a bitmap each: linked sets have a piece that holds no more
   than its share of the differences, and they share a tile there.  Pairs that pass
   are settled on their sorted sets.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import textbytes
from keyfold.llm.documents import read_documents, small_side
from keyfold.operators.components import connected_components
from keyfold.operators.joins import join_to_one
from keyfold.session import ensure_checkpoint_dir, ship_with_tasks

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 90
BITMAP_WORDS = 16
#: Linked sets share this many slots more than one, so that so few empty slots need no tile.
SPARE_SLOTS = 2
#: Larger sets have a bitmap for each piece of about this size, up to so many pieces.
PIECE_SHINGLES = 2048
MOST_PIECES = 256
#: The low bits of a tile name the part of a set (all of it, or a piece) that its slot lies in.
PART_BITS = 10
#: Nodes on each side of a block.
BLOCK_NODES = 2048
#: Tiles draw further nodes to compare with while that links more than this share of the nodes still apart.
WORTHWHILE_SHARE = 1 / 100

_T = SIMILARITY_PERCENT


def _apart(larger: int) -> int:
    """The most shingles in which two linked sets can differ, neither larger than ``larger``."""
    return 2 * larger * (100 - _T) // (100 + _T)


def _bands() -> np.ndarray:
    """Upper ends of the size bands; sets up to the first end are linked only if equal."""
    ends = [next(n for n in range(1, 1000) if _apart(n + 1))]
    while ends[-1] < 1 << 40:
        ends.append(ends[-1] * 3 // 2 + 1)
    return np.array(ends)


_ENDS = _bands()


def _shingle_sets(column) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, the sorted shingle set of each text) for blocks of texts."""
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
        yield first, sets


def _cuts(members: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(band, part of each piece, borders of the slots by piece) for every band in which a set can meet a partner."""
    n = len(members)
    for band in range(max(1, np.searchsorted(_ENDS, n)), np.searchsorted(_ENDS, n * 100 // _T) + 1):
        pieces = min(-(-int(_ENDS[band]) // PIECE_SHINGLES), MOST_PIECES)
        slots = pieces * (_apart(int(_ENDS[band])) // pieces + 1 + SPARE_SLOTS)
        borders = np.arange(slots, dtype=np.uint64) * np.uint64((1 << 64) // slots)
        parts = 1 + 2 * np.arange(pieces) + band % 2 if pieces > 1 else np.zeros(1, int)
        yield band, parts, np.append(np.searchsorted(members, borders), n)


def _tiles(members: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The tiles of one set: its slots' contents in every band in which it can meet a partner."""
    found = []
    for band, parts, at in _cuts(members):
        slots = len(at) - 1
        filled = (at[1:] > at[:-1]).reshape(len(parts), -1)
        filled[np.count_nonzero(~filled, axis=1) > SPARE_SLOTS] = True
        content = (sums[at[1:]] - sums[at[:-1]]) ^ textbytes.mix(np.arange(slots, dtype=np.uint64) + np.uint64(band << 40))
        part = np.repeat(parts, slots // len(parts)).astype(np.uint64)
        found.append((textbytes.mix(content) << np.uint64(PART_BITS) | part)[filled.ravel()])
    return np.concatenate(found) if found else members[:0]


def _parities(members: np.ndarray) -> np.ndarray:
    """One bit for each bucket of shingle hashes: whether the set holds an odd number of them."""
    buckets = (members & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=64 * BITMAP_WORDS) & 1).view(np.uint64)


def _parts(members: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(part, number of pieces, bitmap) for the whole set and for the pieces of a large one."""
    found = [(0, 1, _parities(members))]
    for _, parts, at in _cuts(members):
        if len(parts) > 1:
            ends = at[::(len(at) - 1) // len(parts)]
            found += [(int(p), len(parts), _parities(members[a:b])) for p, a, b in zip(parts, ends[:-1], ends[1:], strict=True)]
    return found


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _shingle_sets(batch.column(1)):
            prints, parts, tiles = np.zeros((2, len(sets)), np.uint64), [], []
            for i, members in enumerate(sets):
                sums = np.concatenate((members[:0], [np.uint64(0)], np.cumsum(textbytes.mix(members), dtype=np.uint64)))
                prints[:, i] = sums[-1], members.sum(dtype=np.uint64)
                parts.append(_parts(members))
                tiles.append(_tiles(members, sums))
            part, pieces, bitmaps = zip(*[p for of_set in parts for p in of_set], strict=True)
            ends = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
            parts = pa.StructArray.from_arrays([pa.array(part, pa.int64()), pa.array(pieces, pa.int64()), _lists(bitmaps)], ["part", "pieces", "bitmap"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                 *[pa.array(p.view(np.int64)) for p in prints], pa.ListArray.from_arrays(pa.array(ends), parts), _lists(tiles)],
                names=["id", "n_shingles", "set_a", "set_b", "parts", "tiles"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), _lists(sets)], names=["id", "members"])


def _intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs (a, b) whose sorted sets reach the similarity."""
    for batch in batches:
        left, right = batch.column(2), batch.column(3)
        sides = [(c.values.to_numpy(zero_copy_only=False).view(np.uint64), c.offsets.to_numpy()) for c in (left, right)]
        linked = np.zeros(len(batch), bool)
        for i in range(len(batch)):
            a, b = (values[ends[i]:ends[i + 1]] for values, ends in sides)
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            both = np.count_nonzero(b[at] == a)
            linked[i] = 100 * both >= _T * (len(a) + len(b) - both)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _may_reach(a: str, b: str) -> Column:
    """Whether sizes and bitmaps of the same part of two nodes (structs) leave room for the similarity."""
    size = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.bitmap")[k].bitwiseXOR(F.col(f"{b}.bitmap")[k])) for k in range(BITMAP_WORDS)), F.lit(0))
    close = 100 * F.least(f"{a}.n_shingles", f"{b}.n_shingles") >= _T * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return close & ((100 + _T) * F.col(f"{a}.pieces") * differ <= (100 - _T) * size)


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b), named by id and part, that may reach the similarity."""
    node = lambda name: nodes.select(F.struct("id", "part").alias(name), F.struct("n_shingles", "pieces", "bitmap").alias(f"node_{name}"))
    pairs = pairs.distinct().checkpoint()
    return (join_to_one(pairs, node("a"), "a").join(node("b"), "b").where(_may_reach("node_a", "node_b"))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def _linked(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the similarity on their whole sets."""
    pairs = pairs.select("a", "b").distinct().checkpoint()
    wanted = small_side(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint(), 16)
    sets = documents.join(wanted, "id", "left_semi").mapInArrow(_sets, "id long, members array<long>").checkpoint()
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("members").alias("mb")), "b")
    both = join_to_one(both, sets.select(F.col("id").alias("a"), F.col("members").alias("ma")), "a", pairs)
    return both.select("a", "b", "ma", "mb").mapInArrow(_intersect, "a long, b long").checkpoint()


def _apart_in_tiles(posted: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes of the tiles that hold several groups.

    In each tile the group of its smallest id is the main one; ``rest`` marks
    the nodes outside it.
    """
    members = (posted.join(groups, "id", "left").join(groups.select(F.col("id").alias("hub"), F.col("component").alias("main")), "hub", "left")
               .select("tile", "part", "id", F.coalesce("component", "id").alias("component"), F.coalesce("main", "hub").alias("main"))
               .withColumn("rest", F.col("component") != F.col("main")).checkpoint())
    return members.join(members.where("rest").select("tile").distinct(), "tile", "left_semi").checkpoint()


def _drawn_pairs(members: DataFrame) -> DataFrame:
    """Pairs of one node drawn from the rest of each tile with the tile's nodes of other groups."""
    drawn = members.where("rest").groupBy("tile").agg(F.min_by(F.struct("id", "component"), F.xxhash64("tile", "id")).alias("drawn"))
    return (members.join(drawn, "tile").where(F.col("component") != F.col("drawn.component"))
            .select(F.struct("drawn.id", "part").alias("a"), F.struct("id", "part").alias("b")))


def _open_pairs(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of different groups that share a tile and may reach the similarity.

    Members of a tile's main group are compared with the rest only, never with
    one another.  Of tiles with the same nodes, one is worked off.
    """
    blocks = lambda n: F.ceil(n / F.lit(BLOCK_NODES)).cast("int")
    digest = F.xxhash64("id", "part")
    same = [F.sum(F.shiftright(digest, 32)).alias("high"), F.sum(digest.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]
    still_open = (members.groupBy("tile").agg(F.count_if("rest").alias("others"), F.count_if(~F.col("rest")).alias("own"), *same)
                  .groupBy("others", "own", "high", "low").agg(F.min("tile").alias("tile"))
                  .select("tile", blocks(F.col("others")).alias("others"), blocks(F.col("own")).alias("own")).checkpoint())
    side = (members.join(still_open, "tile").join(nodes.select("id", "part", F.struct("id", "n_shingles", "pieces", "bitmap").alias("node")), ["id", "part"])
            .withColumn("block", F.when(F.col("rest"), F.pmod(F.xxhash64("id"), "others"))
                        .otherwise(F.col("others") + F.pmod(F.xxhash64("id"), "own")).cast("int")))
    # Row blocks hold the rest; column blocks hold the rest and, after it, the main group.
    rows = side.where("rest").select("tile", F.col("block").alias("row"), F.explode(F.sequence("block", F.col("others") + F.col("own") - 1)).alias("column"),
                                     F.col("node").alias("l"), F.col("component").alias("lc"))
    columns = side.select("tile", F.explode(F.sequence(F.lit(0), F.least("block", F.col("others") - 1))).alias("row"), F.col("block").alias("column"),
                          F.col("node").alias("r"), F.col("component").alias("rc"))
    return (rows.join(columns, ["tile", "row", "column"]).where((F.col("lc") != F.col("rc")) & _may_reach("l", "r"))
            .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")))


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    ``n_shingles`` is the size of the document's shingle set; ``component_id``
    the smallest id reachable over links, itself included.  A text of one or two
    words is one shingle; a null text, or one without words, has none and is
    linked with nothing.  Ids must be whole numbers; rows with a null id are left
    out, and rows that repeat an id are nodes of their own if their texts differ.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_with_tasks(textbytes)
    ship_with_tasks(sys.modules[__name__])
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        F.col("id").isNotNull())
    signed = documents.mapInArrow(_signatures, "id long, n_shingles long, set_a long, set_b long, "
                                  "parts array<struct<part: long, pieces: long, bitmap: array<long>>>, tiles array<long>").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("node")).checkpoint()
    nodes = signed.join(classes.select(F.col("node").alias("id")), "id", "left_semi").select("id", "n_shingles", "parts", "tiles")

    postings = nodes.select("id", F.explode("tiles").alias("tile"))
    shared = (postings.groupBy("tile").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("tile", "hub").checkpoint())
    posted = postings.join(shared, "tile").withColumn("part", F.col("tile").bitwiseAND(F.lit((1 << PART_BITS) - 1))).checkpoint()
    nodes = nodes.select("id", "n_shingles", F.inline("parts"))
    to_hub = posted.where("id != hub").select(F.struct(F.col("hub").alias("id"), "part").alias("a"), F.struct("id", "part").alias("b"))
    links = _linked(documents, _likely(to_hub, nodes))
    while True:
        members = _apart_in_tiles(posted, connected_components(links).withColumnRenamed("node", "id").checkpoint())
        found = _linked(documents, _likely(_drawn_pairs(members), nodes))
        links = links.union(found)
        if found.count() <= WORTHWHILE_SHARE * members.where("rest").select("id").distinct().count():
            break
    links = links.union(_linked(documents, _open_pairs(members, nodes)))

    groups = connected_components(links)
    classes = classes.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component")).checkpoint()
    return (signed.select("id", *same_set).join(classes, same_set, "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents in the whole ``documents`` table."""
    return similar_groups(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
