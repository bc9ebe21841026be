"""Scores documents for quality from simple statistics of their text.

Random Fourier features stand in for a Gaussian kernel over the statistics.
Each partition sums its part of the normal equations, Spark adds the parts, and
a ridge solution of fixed size comes out.  Isotonic regression on the binned
training scores then turns them into probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import textbytes
from keyfold.llm.documents import fold, read_documents
from keyfold.session import ensure_checkpoint_dir, ship_with_tasks

FEATURES = 160
RIDGE = 1e-3
BINS = 1000

#: Byte classes whose share of the text is a statistic.
CLASSES = {
    "lower": range(0x61, 0x7B), "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "blank": [0x20],
    "line": [0x0A], "stop": b".,;:?'\"()-", "mark": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "other": range(0x80, 0x100),
}
_CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _i, _members in enumerate(CLASSES.values()):
    _CLASS_OF[list(_members)] = _i
STATISTICS = len(CLASSES) + 7


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, stats) of whole texts: byte shares, lengths, and how much their words repeat."""
    for batch in batches:
        for first, end, data, offsets in textbytes.blocks(batch.column(1)):
            words, starts, ends, at = textbytes.words(data, offsets, textbytes.NOT_SPACE)
            kinds, lengths = _CLASS_OF[data], ends - starts
            stats = np.zeros((end - first, STATISTICS))
            for i, (a, b, u, v) in enumerate(zip(offsets[:-1], offsets[1:], at[:-1], at[1:], strict=True)):
                stats[i, :len(CLASSES)] = np.bincount(kinds[a:b], minlength=len(CLASSES) + 1)[:len(CLASSES)] / max(1, b - a)
                stats[i, len(CLASSES):len(CLASSES) + 2] = np.log1p([b - a, v - u])
                if v > u:
                    own = np.sort(words[u:v])
                    runs = np.diff(np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True]))))
                    stats[i, len(CLASSES) + 2:] = (
                        lengths[u:v].mean() / 10, lengths[u:v].std() / 10, len(runs) / (v - u), runs.max() / (v - u),
                        (words[u:v][1:] == words[u:v][:-1]).mean() if v - u > 1 else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first),
                 pa.ListArray.from_arrays(pa.array(np.arange(end - first + 1, dtype=np.int32) * STATISTICS), pa.array(stats.ravel()))],
                names=["id", "stats"])


class Kernel:
    """Standardises statistics and maps them to random Fourier features."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(11)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = random.normal(0, 1 / np.sqrt(len(mean)), (len(mean), FEATURES - 1))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES - 1)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])


def _matrix(column) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, STATISTICS)


def _normal_equations(kernel: Kernel):
    """Sums one partition's products of features with one another and with the label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            z = kernel(_matrix(batch.column(1)))
            total += z.T @ np.column_stack([z, np.asarray(batch.column(2), np.float64)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "part"])

    return run


def _raw_scores(kernel: Kernel, weights: np.ndarray, levels: np.ndarray | None = None):
    """Adds the bin of each ridge score, or the calibrated score once ``levels`` are known."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.clip((kernel(_matrix(batch.column(1))) @ weights + 0.5) / 2, 0, 1) * (BINS - 1)
            score = np.round(place) if levels is None else np.interp(place, np.arange(BINS), levels)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(score.astype(np.float64))], names=["id", "label", "score"])

    return run


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to positives / counts, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for p, n, width in zip(positives, counts, np.ones(len(counts), int), strict=True):
        pools.append([float(p), float(n), int(width)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(width, p / n) for p, n, width in pools])


def quality_scores(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality") -> DataFrame:
    """(id, score) for every document: the probability that its label is 1.

    Learns from all documents that ``labels`` names with a label of 0 or 1; a
    null label teaches nothing, and without any label every score is 0.5.
    Null and empty texts are scored as texts of length 0.  Other columns are
    ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_with_tasks(textbytes)
    ship_with_tasks(sys.modules[__name__])
    id_type = dict(documents.dtypes)[id_column]
    stats = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .mapInArrow(_statistics, f"id {id_type}, stats array<double>").checkpoint())
    taught = stats.join(labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
                        .where(F.col("label").isin(0, 1)), "id").checkpoint()
    value = lambda i: F.element_at("stats", i + 1)
    summary = taught.agg(F.count(F.lit(1)), *[F.mean(value(i)) for i in range(STATISTICS)],
                         *[F.stddev_pop(value(i)) for i in range(STATISTICS)]).first()
    if not summary[0]:
        return stats.select("id", F.lit(0.5).alias("score"))
    kernel = Kernel(np.array(summary[1:STATISTICS + 1]), np.array(summary[STATISTICS + 1:]))
    cells = np.zeros(FEATURES * (FEATURES + 1))
    for cell, total in (taught.mapInArrow(_normal_equations(kernel), "cell int, part double")
                        .groupBy("cell").agg(F.sum("part")).collect()):
        cells[cell] = total
    cells = cells.reshape(FEATURES, FEATURES + 1) / summary[0]
    weights = np.linalg.solve(cells[:, :-1] + RIDGE / FEATURES * np.eye(FEATURES), cells[:, -1])

    scored = f"id {id_type}, label double, score double"
    positives, counts = np.zeros(BINS), np.zeros(BINS)
    for place, p, n in (taught.mapInArrow(_raw_scores(kernel, weights), scored)
                        .groupBy("score").agg(F.sum("label"), F.count(F.lit(1))).collect()):
        positives[int(place)], counts[int(place)] = p, n
    filled = np.flatnonzero(counts)
    levels = np.interp(np.arange(BINS), filled, isotonic(positives[filled], counts[filled]))
    return (stats.select("id", "stats", F.lit(None).cast("double").alias("label"))
            .mapInArrow(_raw_scores(kernel, weights, levels), scored).select("id", "score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table; a third of the labels, by id, is held out from learning."""
    labels = read_documents(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    return quality_scores(read_documents(spark, tables_dir), labels).select(
        F.col("id").alias("doc_id"), (fold("id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
