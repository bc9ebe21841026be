"""Packs tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized, closed with an end id, and cut only if longer than a
sequence.  Pieces are dealt at random to shards of about ``SHARD_PIECES``,
and each shard is packed on its own: best fit by decreasing length, then a
local search that empties bins.  A shard loses less than one sequence against
packing everything at once, and only lengths are shuffled.
"""

from __future__ import annotations

import base64
import math
import os
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.documents import read_documents
from keyfold.session import ensure_checkpoint_dir, ship_with_tasks

SEQUENCE_TOKENS = 2048
END_ID = 0
SHARD_PIECES = 16_384

#: How the vocabulary's texts are split before merging, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


def token_encoder(ranks_file: str):
    """A function from a text to its token ids as little-endian 32-bit bytes.

    The splitting pattern gives up on very long runs of blanks; such texts are
    encoded from the same vocabulary's ``.json`` file instead, which takes longer.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
    patient: list[Tokenizer] = []

    def encode(text: str) -> bytes:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            if not patient:
                patient.append(Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json"))
            return np.array(patient[0].encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return encode


def _pieces(ranks_file: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(ranks_file)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                ids = encode(batch.column(1)[i].as_py() or "") + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    rows.append((i, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start, piece = start + length, piece + 1
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crc)], names=["id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still has room."""
    bins = np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms, used = 0, 0  # bit r of rooms: some bin has r free
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, b, used = capacity, used, used + 1
        bins[i] = b
        if room > size:
            open_bins[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins


def empty_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Improves a packing by exchanges that raise the sum of squared fills, until no bin can be emptied.

    Starting from the emptiest bin, each of its items is moved to a bin with
    room, exchanged for one smaller item of a fuller bin, or for two items of one
    bin that are smaller together.  Each exchange makes the fuller bin fuller, so
    the search ends.
    """
    bins = bins.copy()
    fill = np.bincount(bins, sizes).astype(np.int64)
    members: list[list[int]] = [[] for _ in fill]
    for i, b in enumerate(bins):
        members[b].append(i)
    for source in np.argsort(fill, kind="stable"):
        if fill[source] == capacity or fill[source] > capacity * len(fill) - fill.sum() - (capacity - fill[source]):
            continue
        under = np.flatnonzero((fill < capacity) & (fill > 0) & (fill >= fill[source]))
        under = under[under != source]
        if not len(under):
            continue
        items = np.array([i for b in under for i in members[b]])
        moved = True
        while moved and members[source]:
            moved = False
            items = items[np.lexsort((sizes[items], bins[items]))]
            places = bins[items] * (capacity + 1) + sizes[items]
            for x in sorted(members[source], key=lambda i: -sizes[i]):
                room = np.where(fill[under] > 0, capacity - fill[under], 0)
                best = np.argmin(np.where(room >= sizes[x], room, capacity + 1))
                if room[best] >= sizes[x]:
                    target, back = under[best], []
                else:
                    gain = sizes[x] - sizes[items]
                    gain[(gain > capacity - fill[bins[items]]) | (bins[items] == source)] = 0
                    one = int(np.argmax(gain))
                    target, back, most = bins[items[one]], [int(items[one])], gain[one]
                    # For each item, the smallest other one of its bin that makes room enough.
                    least = np.maximum(sizes[x] - (capacity - fill[bins[items]]) - sizes[items], 0)
                    other = np.searchsorted(places, bins[items] * (capacity + 1) + least)
                    other = np.minimum(other + (other == np.arange(len(items))), len(items) - 1)
                    gain = sizes[x] - sizes[items] - sizes[items[other]]
                    gain[(gain > capacity - fill[bins[items]]) | (bins[items[other]] != bins[items]) | (bins[items] == source)
                         | (other == np.arange(len(items)))] = 0
                    two = int(np.argmax(gain))
                    if gain[two] > most:
                        target, back, most = bins[items[two]], [int(items[two]), int(items[other[two]])], gain[two]
                    if most <= 0:
                        continue
                for i, a, b in [(x, source, target), *((y, target, source) for y in back)]:
                    members[a].remove(i)
                    members[b].append(i)
                    bins[i] = b
                    fill[a] -= sizes[i]
                    fill[b] += sizes[i]
                moved = True
                break
    return np.unique(bins, return_inverse=True)[1]


def _pack_shard(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["id", "piece"], ignore_index=True)
        sizes = pieces["length"].to_numpy(np.int64)
        bins = empty_bins(sizes, best_fit(sizes, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        opens = np.concatenate(([True], bins[order][1:] != bins[order][:-1]))
        offset = np.empty(len(sizes), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(opens, before, 0))
        return pieces.assign(sequence_id=pieces["shard"].astype(np.int64) * 2**32 + bins, offset=offset).drop(columns="shard")

    return run


def pack(documents: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: (id, piece, start, length, ids_crc32, sequence_id, offset).

    ``start`` is the piece's first id within its document, ``offset`` its place in
    the sequence; sequences are filled without gaps.  Only documents longer than
    a sequence are cut, and then only their first piece may be shorter than one.
    A null or empty text is the end id alone.  Rows that repeat an id are
    packed like any others.  Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_with_tasks(sys.modules[__name__])
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    columns = "id long, piece int, start long, length long, ids_crc32 long"
    pieces = documents.mapInArrow(_pieces(ranks_file, capacity), columns).checkpoint()
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))
    return (pieces.withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)).cast("int"))
            .groupBy("shard").applyInPandas(_pack_shard(capacity), columns + ", sequence_id long, offset long"))


def default_tokenizer() -> str:
    """The ranks of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The whole ``documents`` table packed."""
    return pack(read_documents(spark, tables_dir), ranks_file or default_tokenizer()).withColumnRenamed("id", "doc_id")
