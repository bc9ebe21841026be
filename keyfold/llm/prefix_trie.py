"""The prefix trie of conversations: which openings they share, and what caching those would save.

A conversation is a path of turns.  Paths are sorted by range among shards, so
every subtree that no border between two shards cuts through lies in one shard,
which finishes it alone, one path at a time.  The nodes on the paths at the
borders form the *skeleton*, a trie of at most one path for each border.  It
travels with the tasks, each shard gives its partial aggregates for skeleton
nodes, and these are added up.  So an opening, or a whole conversation, that
very many conversations share is spread over as many shards as its paths.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import ensure_checkpoint_dir, ship_with_tasks

#: Bytes that stand for one turn in a path.
SYMBOL = 16
#: Ids of ended conversations that one row carries at most.
ENDS_PER_ROW = 4096
ROWS_PER_BATCH = 20_000

FOUND = ("node int, parent int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, words long, shard int, part long, ends string")
_SCHEMA = pa.schema([(c.split()[0], {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[c.split()[1]])
                     for c in FOUND.split(", ")])
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv, path, words): the turns of each conversation as fixed-length digests, and the words of each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("symbol"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)))
    return (rows.where(F.col("conv").isNotNull()).groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv", F.unhex(F.array_join("turns.symbol", "")).alias("path"), F.col("turns.words").alias("words")))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    most = min(len(a), len(b)) // SYMBOL
    if a[:most * SYMBOL] == b[:most * SYMBOL]:
        return most
    low, high = 0, most  # the first `low` turns are equal, the first `high` are not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * SYMBOL:middle * SYMBOL] == b[low * SYMBOL:middle * SYMBOL]:
            low = middle
        else:
            high = middle
    return low


def skeleton(borders: list[tuple[bytes, bytes]]) -> dict[tuple[int, bytes], int]:
    """The trie of what the last path of each shard shares with the first of the next: node by (parent, turn); 0 is the root."""
    trie: dict[tuple[int, bytes], int] = {}
    for last, first in borders:
        node = 0
        for depth in range(shared_turns(last, first)):
            node = trie.setdefault((node, first[depth * SYMBOL:(depth + 1) * SYMBOL]), len(trie) + 1)
    return trie


class _Node:
    __slots__ = ("skeleton", "words", "least", "convs", "children", "leaves", "saved", "ends", "part", "finished")

    def __init__(self, skeleton: int | None, words: int):
        self.skeleton, self.words = skeleton, words
        self.least, self.convs, self.children, self.leaves, self.saved, self.part = None, 0, 0, 0, 0, 0
        self.ends: list[str] | object = [] if skeleton is not None else None
        self.finished: list[tuple] = []  # children that wait for this node's smallest conversation


def _shard_nodes(broadcast):
    """Per shard, paths in order: finished nodes, and partial aggregates and ended conversations of skeleton nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, out, stack = broadcast.value, [], []
        shard = None

        def give_ends(node: _Node) -> None:
            out.append((node.skeleton, None, None, None, None, None, None, None, None, None, shard, node.part, ",".join(node.ends)))
            node.ends, node.part = [], node.part + 1

        def close() -> None:
            node, depth = stack.pop(), len(stack)
            above = stack[-1] if stack else None
            if above:
                above.convs += node.convs
                above.least = node.least if above.least is None else min(above.least, node.least)
            if node.skeleton is not None:
                if node.ends:
                    give_ends(node)
                out.append((node.skeleton, None, node.least, depth, None, node.convs, node.children, node.leaves, node.saved, node.words,
                            shard, None, None))
                return
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words
            out.extend((*row[:4], node.least, *row[5:]) for row in node.finished)
            ends = (node.ends or hashlib.sha256()).hexdigest()
            row = (None, above.skeleton, node.least, depth, None, node.convs, node.children, node.leaves, node.saved, None, None, None, ends)
            (out if above.skeleton is not None else above.finished).append(row)
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved

        def written() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _SCHEMA.types, strict=True)], schema=_SCHEMA)
            out.clear()
            return batch

        before = b""
        for batch in batches:
            shards, convs, paths, counts = (batch.column(k) for k in range(4))
            for i in range(len(batch)):
                shard, conv, path, words = shards[i].as_py(), convs[i].as_py(), paths[i].as_py(), counts[i].as_py()
                if not stack:
                    stack.append(_Node(0, 0))
                for _ in range(len(stack) - 1 - shared_turns(before, path)):
                    close()
                for depth in range(len(stack) - 1, len(words)):
                    above = stack[-1].skeleton
                    known = None if above is None else trie.get((above, path[depth * SYMBOL:(depth + 1) * SYMBOL]))
                    stack.append(_Node(known, words[depth]))
                end = stack[-1]
                end.convs += 1
                end.least = conv if end.least is None else min(end.least, conv)
                if end.skeleton is not None:
                    end.ends.append(str(conv))
                    if len(end.ends) == ENDS_PER_ROW:
                        give_ends(end)
                elif end.ends is None:
                    end.ends = hashlib.sha256(str(conv).encode())
                else:
                    end.ends.update(f",{conv}".encode())
                before = path
                if len(out) >= ROWS_PER_BATCH:
                    yield written()
        while stack:
            close()
        if out:
            yield written()

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) from rows (node, ends) in order; a node's text is never held whole."""
    node, digest, done = None, None, []
    for batch in batches:
        for own, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if own == node:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(ends.encode())
    if digest:
        done.append((node, digest.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int32()), pa.array([d for _, d in done], pa.string())],
                                     names=["node", "ends_sha256"])


def _skeleton_rows(trie: dict[tuple[int, bytes], int], partial: dict, ends: dict) -> list[tuple]:
    """The skeleton's finished nodes, summed from the deepest up: (node, values of ``NODES``...)."""
    above = {node: parent for (parent, _), node in trie.items()}
    sums = {node: [r.n_children, r.n_leaves, r.saved_tokens] for node, r in partial.items()}
    for node in sorted(partial, reverse=True):  # a node has a higher number than its parent
        own, r = sums[node], partial[node]
        own[1] = own[1] or 1
        own[2] += (r.n_convs - 1) * r.words
        if node:
            up = sums[above[node]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + own[1], up[2] + own[2]
    nothing = hashlib.sha256().hexdigest()
    return [(node, r.conv_id, r.depth, partial[above[node]].conv_id if node else None, r.n_convs, *sums[node], ends.get(node, nothing))
            for node, r in partial.items()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256).

    ``turns`` has the columns conv_id, turn, role and text.  Turns are ordered by
    ``turn``, null first, and turns of equal number by their content; a null role or text
    counts as empty, and repeated rows are turns of their own.  ``conversations`` may name
    further conversations (conv_id), which have no turn.  Rows with a null conv_id
    are left out, and so are other columns.

    A node is the first ``depth`` turns of ``n_convs`` conversations, of which
    ``conv_id`` is the smallest; the root has no turn and no parent.
    ``n_leaves`` and ``saved_tokens`` cover the whole subtree: each node saves
    the words of its last turn once for every conversation but one.
    ``ends_sha256`` digests the ids of the conversations that end there, in
    rising order with commas between them.  Without conversations there is no node.

    The driver holds the skeleton only: one path for each border between shards.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    ship_with_tasks(sys.modules[__name__])
    paths = _paths(turns, conversations).checkpoint()
    shards = (paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv").checkpoint()
              .select(F.spark_partition_id().alias("shard"), "conv", "path", "words"))
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    trie = skeleton([(bytes(a.last), bytes(b.first)) for a, b in zip(edges, edges[1:])])

    found = shards.mapInArrow(_shard_nodes(spark.sparkContext.broadcast(trie)), FOUND).checkpoint()
    partial = (found.where("node is not null and part is null").groupBy("node")
               .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
                    *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect())
    ends = (found.where("part is not null").repartition("node").sortWithinPartitions("node", "shard", "part").select("node", "ends")
            .mapInArrow(_digests, "node int, ends_sha256 string").collect())
    rows = _skeleton_rows(trie, {r.node: r for r in partial}, {r.node: r.ends_sha256 for r in ends})
    top = spark.createDataFrame(rows, f"node int, {NODES}")
    columns = [c.split()[0] for c in NODES.split(", ")]
    known = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    finished = (found.where("node is null").join(known, "parent", "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).withColumnRenamed("ends", "ends_sha256"))
    return finished.select(*columns).union(top.select(*columns))
