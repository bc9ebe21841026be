"""Finds benchmark passages in documents by winnowing and extending the hits.

Of every ``WINDOW - GRAM + 1`` neighbouring word k-grams, the one with the
smallest hash is a fingerprint.  Any ``WINDOW`` equal words therefore have a
fingerprint in common, on both sides.  Documents join the benchmark on these
fingerprints, and every hit is extended word by word in both directions, so
what is reported are exact shared spans.

The benchmark is the small side: it is cut into blocks of at most
``BLOCK_CHARACTERS`` of text, and each block goes to the documents in turn.
Documents are never shuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import textbytes
from keyfold.llm.documents import read_documents
from keyfold.session import ship_with_tasks

WINDOW = 13
GRAM = 7
BLOCK_CHARACTERS = 16_000_000


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Positions of the k-grams that are smallest in some window, for words without text borders."""
    grams = textbytes.grams(hashes, GRAM)
    span = WINDOW - GRAM + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    least, width = grams, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = np.zeros(len(grams), bool)
    for i in range(span):
        chosen[i:i + len(least)] |= grams[i:i + len(least)] == least
    return np.flatnonzero(chosen)


class Benchmark:
    """One block of benchmark items as word hashes, fingerprints and short whole items."""

    def __init__(self, rows: list[tuple]):
        ids, texts = [str(r[0]) for r in rows], pa.array([r[1] for r in rows], pa.string())
        self.ids, parts, lengths = ids, [], []
        for _, _, data, offsets in textbytes.blocks(texts):
            hashes, _, _, at = textbytes.words(data, offsets, textbytes.ALPHANUMERIC)
            parts.append(hashes)
            lengths.append(np.diff(at))
        self.words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        lengths = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        prints, places, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.short: dict[int, dict[int, set]] = {}
        for i, (a, b) in enumerate(zip(self.starts, self.ends, strict=True)):
            if b - a >= WINDOW:
                at = _fingerprints(self.words[a:b])
                prints.append(textbytes.grams(self.words[a:b], GRAM)[at])
                places.append(at + a)
                owners.append(np.full(len(at), i))
            elif b > a:
                whole = int(textbytes.grams(self.words[a:b], int(b - a))[0])
                self.short.setdefault(int(b - a), {}).setdefault(whole, set()).add(i)
        prints, places, owners = map(np.concatenate, (prints, places, owners))
        order = np.argsort(prints, kind="stable")
        self.prints, self.places, self.owners = prints[order], places[order], owners[order]

    def find(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, end word, item) of every span of the text that holds a benchmark window."""
        for size, wholes in self.short.items():
            grams = textbytes.grams(words, size)
            for at in np.flatnonzero(np.isin(grams, np.fromiter(wholes, np.uint64))):
                for item in wholes[int(grams[at])]:
                    yield int(at), int(at) + size, item
        at = _fingerprints(words)
        if not len(at) or not len(self.prints):
            return
        prints = textbytes.grams(words, GRAM)[at]
        low, high = np.searchsorted(self.prints, prints, "left"), np.searchsorted(self.prints, prints, "right")
        done: dict[int, int] = {}  # by the distance between text and benchmark: where the last span ended
        for k in np.flatnonzero(high > low):
            p = int(at[k])
            for j in range(low[k], high[k]):
                q, item = int(self.places[j]), self.owners[j]
                if done.get(p - q, -1) > p:
                    continue
                back = min(p, q - int(self.starts[item]))
                on = min(len(words) - p, int(self.ends[item]) - q)
                unlike = np.flatnonzero(words[p - back:p] != self.words[q - back:q])
                first = p - back + (int(unlike[-1]) + 1 if len(unlike) else 0)
                unlike = np.flatnonzero(words[p:p + on] != self.words[q:q + on])
                end = p + (int(unlike[0]) if len(unlike) else on)
                done[p - q] = max(end, p + 1)
                if end - first >= WINDOW:
                    yield first, end, item


def _scan(benchmark: Benchmark):
    """An Arrow step that adds the block's spans and items to those found so far."""
    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for first, end, data, offsets in textbytes.blocks(batch.column(1)):
                words, _, _, at = textbytes.words(data, offsets, textbytes.ALPHANUMERIC)
                counts.append(np.diff(at))
                for row, a, b in zip(range(first, end), at[:-1], at[1:], strict=True):
                    if found := list(benchmark.find(words[a:b])):
                        spans[row] = _merged([(s["first"], s["end"]) for s in spans[row]] + [f[:2] for f in found])
                        items[row] = sorted({*items[row], *(benchmark.ids[f[2]] for f in found)})
            counts = pa.array(np.concatenate(counts).astype(np.int64) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), counts, pa.array(spans, spans_type), pa.array(items, pa.list_(pa.string()))],
                names=["id", "text", "n_words", "spans", "items"])

    return run


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """The union of spans, as separate spans in order."""
    out: list[dict] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """(id, text, n_words, spans, items) for every document.

    ``spans`` lists the word ranges [first, end) that hold 13 or more words of
    a benchmark item in its order, or a whole item of fewer words.  ``items``
    lists the ids of those items as strings.  Words are runs of letters and
    digits, lower-cased A-Z.  A text without words, a null text and an empty
    benchmark give no spans.
    """
    ship_with_tasks(textbytes)
    ship_with_tasks(sys.modules[__name__])
    items = benchmark.select(F.col(item_column).alias("item"), F.col("text").alias("item_text")).where(
        F.col("item").isNotNull() & F.col("item_text").isNotNull())
    size = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    parts = max(1, math.ceil(size / BLOCK_CHARACTERS))
    found = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:int,end:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = f"id {dict(found.dtypes)['id']}, text string, n_words long, spans array<struct<first:int,end:int>>, items array<string>"
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(parts)) == part).collect()
        found = found.mapInArrow(_scan(Benchmark(block)), schema)
    return found


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items, contaminated): how much of each document is benchmark text.

    A document is contaminated when at least one word in twenty lies in a shared span.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return (benchmark_overlaps(documents, benchmark)
            .select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), "items")
            .withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` table, with a digest of the items."""
    found = contamination(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")
