"""Predicts a document's language from its character n-grams.

A sparse multinomial logistic regression over hashed TF-IDF n-grams, trained
with the follow-the-regularised-leader rule and an elastic-net penalty, then
calibrated with one temperature.  Document frequencies cover every training
document; the weights are fitted on about ``ROWS_PER_LANGUAGE`` different whole
documents of each language, or fewer.  Prediction is one pass over the texts with no
shuffle.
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

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 1500
SIZES = (1, 2, 3)
BUCKETS = 1 << 15
EPOCHS, BATCH = 3, 32
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.01

#: Lower-cased letters stay; every other ASCII character is a blank.
_LETTERS = np.where(textbytes.ALPHANUMERIC[textbytes.LOWER], textbytes.LOWER, 0x20).astype(np.uint32)
_LETTERS[0x30:0x3A] = 0x20
#: The bits that the first byte of a character adds to its code point, and how many bytes follow.
_LEAD = np.array([b if b < 0x80 else b & 0x3F if b < 0xC0 else b & 0x1F if b < 0xE0 else b & 0x0F if b < 0xF0 else b & 0x07
                  for b in range(256)], np.uint32)
_FOLLOWING = np.array([0 if b < 0xC0 else 1 if b < 0xE0 else 2 if b < 0xF0 else 3 for b in range(256)])


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a block's texts, ASCII ones lower-cased or blank, and where each text starts among them."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[starts]
    codes, following = _LEAD[lead], _FOLLOWING[lead]
    for k in range(1, 4):
        longer = np.flatnonzero(following >= k)
        codes[longer] = (codes[longer] << np.uint32(6)) | _LEAD[data[np.minimum(starts[longer] + k, len(data) - 1)]]
    return np.where(lead < 0x80, _LETTERS[lead], codes), np.searchsorted(starts, offsets)


def _buckets(characters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(n, bucket of the n-gram starting at each character) for every n-gram size."""
    total = np.uint32(0)
    for size in range(1, SIZES[-1] + 1):
        total = characters if size == 1 else (total[:-1] * np.uint32(0x01000193) + characters[size - 1:])
        yield size, ((total + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _document_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of each text of a block."""
    characters, offsets = _characters(data, offsets)
    grams = list(_buckets(characters))
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield np.concatenate([g[a:max(a, b - size + 1)] for size, g in grams])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    holders, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for _, _, data, offsets in textbytes.blocks(batch.column(0)):
            texts += len(offsets) - 1
            for buckets in _document_buckets(data, offsets):
                present = np.zeros(BUCKETS, bool)
                present[buckets] = True
                holders += present
    found = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(found, -1).astype(np.int32)), pa.array(np.append(holders[found], texts))], names=["bucket", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, buckets, shares): relative n-gram counts of whole texts."""
    for batch in batches:
        for first, end, data, offsets in textbytes.blocks(batch.column(0)):
            found, shares = [], []
            for buckets in _document_buckets(data, offsets):
                counts = np.bincount(buckets, minlength=BUCKETS)
                at = np.flatnonzero(counts)
                found.append(at.astype(np.int32))
                shares.append((counts[at] / max(1, len(buckets))).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(first, end - first), pa.array(found, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], names=["label", "buckets", "shares"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _logits(weights: np.ndarray, rows: list, picked: np.ndarray) -> np.ndarray:
    return np.stack([rows[i][1] @ weights[rows[i][0]] for i in picked])


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> tuple[np.ndarray, float]:
    """(weights, temperature) from sparse rows; every fifth row only sets the temperature."""
    held = np.arange(len(rows)) % 5 == 4
    z = np.zeros((BUCKETS, classes))
    n = np.zeros((BUCKETS, classes))
    leader = lambda at: -np.where(np.abs(z[at]) > L1, z[at] - np.sign(z[at]) * L1, 0) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)
    random = np.random.default_rng(7)
    for _ in range(EPOCHS):
        order = random.permutation(np.flatnonzero(~held))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            if not len(batch):
                continue
            at, place = np.unique(np.concatenate([rows[i][0] for i in batch]), return_inverse=True)
            values = np.concatenate([rows[i][1] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            dense = np.zeros((len(batch), len(at)))
            dense[owner, place] = values
            weights = leader(at)
            error = _softmax(dense @ weights)
            error[np.arange(len(batch)), labels[batch]] -= 1
            slope = dense.T @ error
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / RATE * weights
            n[at] += slope**2
    weights = leader(slice(None))
    picked = np.flatnonzero(held)
    if not len(picked):
        return weights, 1.0
    scores, right = _logits(weights, rows, picked), labels[picked]
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(picked)), right] + 1e-12).mean()
    return weights, float(min(np.geomspace(0.05, 20, 60), key=loss))


def _predict(languages: list[str], weights: np.ndarray):
    weights = np.ascontiguousarray(weights.T.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in textbytes.blocks(batch.column(1)):
                logits, grams = np.zeros((end - first, len(languages))), np.zeros(end - first)
                characters, at = _characters(data, offsets)
                for size, buckets in _buckets(characters):
                    stops = np.clip(np.maximum(at[1:] - size + 1, at[:-1]), 0, len(buckets))
                    starts = np.minimum(at[:-1], len(buckets))
                    grams += stops - starts
                    for c, own in enumerate(weights):
                        sums = np.concatenate(([0.0], np.cumsum(own[buckets], dtype=np.float64)))
                        logits[:, c] += sums[stops] - sums[starts]
                chances = _softmax(logits / np.maximum(grams, 1)[:, None]) if languages else np.zeros((end - first, 1))
                best = chances.argmax(1)
                ascii_letters = np.concatenate(([0], np.cumsum((_LETTERS[data] != 0x20) & (data < 0x80))))
                lettered = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, bytes(data[offsets[i]:offsets[i + 1]]).decode("utf-8", "replace")))
                known = lettered & bool(languages)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     pa.array([languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], pa.string()),
                     pa.array(np.where(known, chances[np.arange(end - first), best], 0.0))], names=["id", "lang_pred", "score"])

    return run


def identify_languages(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "lang") -> DataFrame:
    """(id, lang_pred, score) for every document, learned from the text and label of ``labelled``.

    ``score`` is the calibrated probability of the predicted language.  A null
    text, one without a letter, and every text when there is nothing to learn
    from get ``und`` with score 0.  Labelled rows with a null text or label are
    not used.  Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_with_tasks(textbytes)
    ship_with_tasks(sys.modules[__name__])
    known = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).where(
        F.col("text").isNotNull() & F.col("label").isNotNull())
    # Copies count once: a text that fills most of its language must not lower the rate of the others.
    counts = dict(known.select("label", F.xxhash64("text").alias("digest")).distinct().groupBy("label").count().collect())
    languages = sorted(counts)
    weights = np.zeros((BUCKETS, 0))
    if languages:
        frequencies = np.zeros(BUCKETS + 1)
        for bucket, n in (known.select("text").mapInArrow(_document_frequencies, "bucket int, n long")
                          .groupBy("bucket").agg(F.sum("n")).collect()):
            frequencies[bucket] = n  # -1 holds the number of texts
        rarity = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
        share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, ROWS_PER_LANGUAGE / n))])
        drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("label")) * (1 << 20)
        # Copies of a text are drawn together, so one stands for all; the order makes training repeatable.
        distinct = known.where(drawn).dropDuplicates(["text", "label"]).orderBy(F.xxhash64("text"), "label")
        sample = distinct.mapInArrow(_features, "label string, buckets array<int>, shares array<float>").toArrow()
        rows = [(np.asarray(b.values), np.asarray(s.values) * rarity[np.asarray(b.values)] * 10)
                for b, s in zip(sample["buckets"], sample["shares"], strict=True)]
        labels = np.array([languages.index(x) for x in sample["label"].to_pylist()], np.int64)
        order = np.random.default_rng(3).permutation(len(rows))
        weights, temperature = train([rows[i] for i in order], labels[order], len(languages))
        weights = weights * rarity[:, None] * 10 / temperature
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _predict(languages, weights), f"id {dict(documents.dtypes)[id_column]}, lang_pred string, score double")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table; a fifth of the labels, by id, is held out from learning."""
    documents = read_documents(spark, tables_dir)
    return (identify_languages(documents, documents.where(fold("doc_id", 5) != 0))
            .select(F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "lang_pred", "score"))
