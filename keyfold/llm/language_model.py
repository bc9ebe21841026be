"""Scores texts with a log-bilinear language model learned from the corpus.

The model predicts each symbol from those before it.  Symbols are the end of a
text, the most common words, and groups of all other words by their last
letters; there are more of them the larger the counted vocabulary is.  Within a
group a word has its add-one share of the group's counts, so the probabilities of
all words sum to one.

A context is the weighted sum of the vectors of the last two symbols and of the
mean over the last ``WINDOW``.  Symbols with like endings form a class, and a
symbol's probability is that of its class times its own within the class.  Both
are trained with noise-contrastive estimation: a whole batch shares its noise, so
a step is a few matrix products.  For scoring both are normalised
exactly, again by matrix products.  Every partition trains on all its texts;
Spark averages the models by row.

The words that fill most text travel with the tasks in a table; all others are
looked up by a shuffle join.
"""

from __future__ import annotations

import copy
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import textbytes
from keyfold.llm.documents import fold, read_documents
from keyfold.session import ensure_checkpoint_dir, ship_with_tasks

#: Endings by which words without a symbol of their own are grouped, at most.
ENDINGS = 1024
#: Classes of symbols: so many, and the fourth root of the number of different words more.
LEAST_CLASSES = 24
COMMON_WORDS = 200_000
END_TOKEN = np.uint64(1)
DIMENSIONS, WINDOW = 16, 64
NOISE = 8
FIRST_BATCH, BATCH = 256, 8192
VALUES = [f"v{i}" for i in range(DIMENSIONS)]
RATE, DAMPING = 0.2, 0.1
#: The share of the texts, in 64ths, that each round trains on: a start that all partitions have in common, then everything.
ROUNDS = (8, 64)
_LEAST_SHARE = 1e-30

def _tokens(column) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, tokens, endings, end of each text) for blocks of texts; each text closes with the end token."""
    for first, _, data, offsets in textbytes.blocks(column):
        hashes, starts, ends, at = textbytes.words(data, offsets, textbytes.NOT_SPACE)
        low = textbytes.LOWER[data].astype(np.uint32)
        if len(hashes):
            tail = low[ends - 1] * 257 + np.where(ends - starts > 1, low[ends - 2], 0)
        else:
            tail = np.zeros(0, np.uint32)
        own = ((tail.astype(np.uint64) * np.uint64(0x9E3779B1)) >> np.uint64(7)) % np.uint64(ENDINGS)
        closes = np.arange(1, len(offsets)) + at[1:]
        tokens = np.full(len(hashes) + len(offsets) - 1, END_TOKEN)
        endings = np.zeros(len(tokens), np.int64)
        words = np.ones(len(tokens), bool)
        words[closes - 1] = False
        tokens[words], endings[words] = hashes, own
        yield first, tokens, endings, closes


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(token, ending, n), combined over about four million tokens at a time."""
    held, size = [], 0

    def combined():
        tokens, at, counts = np.unique(np.concatenate([t for t, _ in held]), return_index=True, return_counts=True)
        endings = np.concatenate([c for _, c in held])[at]
        return pa.RecordBatch.from_arrays(
            [pa.array(tokens.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(counts)], names=["token", "ending", "n"])

    for batch in batches:
        for _, tokens, endings, _ in _tokens(batch.column(0)):
            held.append((tokens, endings.astype(np.int16)))
            size += len(tokens)
            if size >= 4_000_000:
                yield combined()
                held, size = [], 0
    if held:
        yield combined()


class Vocabulary:
    """The most common words with their counts, and the symbol of every word.

    ``own`` common words have a symbol to themselves; ``symbols`` then lists the
    group of each ending, the end of a text, and those words.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, endings: np.ndarray, own: int, totals: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]
        words = np.flatnonzero(self.tokens != END_TOKEN)
        words = words[np.argsort(-self.counts[words], kind="stable")[:own]]
        totals = totals.astype(np.float64)
        np.subtract.at(totals, endings[order][words], self.counts[words] + 1)
        self.group_totals = totals
        ends = self.counts[self.tokens == END_TOKEN].sum() + 1
        shares = np.concatenate((totals, [ends], self.counts[words]))
        ending = np.concatenate((np.arange(len(totals)), [-1], endings[order][words]))
        place = np.empty(len(shares), np.int64)
        place[np.lexsort((-shares, ending))] = np.arange(len(shares))  # like endings side by side
        self.groups, self.end = place[:len(totals)], int(place[len(totals)])
        self.symbols = np.full(len(tokens), -1, np.int64)
        self.symbols[words] = place[len(totals) + 1:]
        self.shares = np.empty(len(shares))
        self.shares[place] = shares / shares.sum()

    def look_up(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(symbols, counts, groups); the count is -1 for words outside the table, the group -1 for tokens with a symbol to themselves."""
        groups = np.where(tokens == END_TOKEN, -1, endings % len(self.groups))
        counts = np.full(len(tokens), -1)
        symbols = np.where(groups < 0, self.end, self.groups[groups])
        if len(self.tokens):
            at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
            found = self.tokens[at] == tokens
            counts[found] = self.counts[at[found]]
            own = np.where(found, self.symbols[at], -1)
            symbols, groups = np.where(own >= 0, own, symbols), np.where(own >= 0, -1, groups)
        return symbols, counts, groups


def _small(symbols: np.ndarray) -> np.ndarray:
    """As 16-bit numbers where possible, which sort much faster."""
    return symbols.astype(np.uint16) if len(symbols) and symbols.max() < 1 << 16 else symbols


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct rows, how often each occurs, sum of its values) for rows in order."""
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    return rows[starts].astype(np.int64), np.diff(np.append(starts, len(rows))), np.add.reduceat(values, starts, axis=0)


def _log_sum(scores: np.ndarray) -> np.ndarray:
    most = scores.max(1)
    return most + np.log(np.exp(scores - most[:, None]).sum(1))


class Model:
    """P(symbol) = P(class) P(symbol in class), each from products of vectors with the context's vector.

    ``rows`` holds the vectors of all symbols as context, those of all symbols
    and of all classes as outcome, and three rows of weights.  The last
    component of a context is always 1, so an outcome's last component is its
    bias.  Untrained, the model gives every symbol its share.
    """

    def __init__(self, shares: np.ndarray, end: int = 0):
        self.symbols, self.end = len(shares), end
        self.classes = k = math.ceil(math.sqrt(len(shares)))
        self.shares = np.full((k, k), _LEAST_SHARE)
        self.shares.reshape(-1)[:len(shares)] = np.maximum(shares, _LEAST_SHARE)
        self.class_shares = self.shares.sum(1)
        n = self.outcomes = k * k
        self.rows = np.zeros((2 * n + k + 3, DIMENSIONS), np.float32)
        self.rows[:n] = np.random.default_rng(5).normal(0, 0.3, (n, DIMENSIONS))
        self.rows[n:2 * n, -1] = np.log(self.shares / self.class_shares[:, None]).ravel()
        self.rows[2 * n:-3, -1] = np.log(self.class_shares)
        self.rows[-3:] = [[1], [0.5], [1]]

    def contexts(self, symbols: np.ndarray, first: np.ndarray, a: int, b: int) -> tuple[np.ndarray, tuple]:
        """The context vectors of places a to b, and their parts; ``first`` is where each place's text starts."""
        base, t = max(0, a - WINDOW), np.arange(a, b)
        near = self.rows.take(symbols[base:b], 0)
        sums = np.zeros((len(near) + 1, DIMENSIONS))
        np.cumsum(near, 0, dtype=np.float64, out=sums[1:])
        begin = first[a:b]
        low = np.maximum(begin, t - WINDOW)
        size = np.maximum(t - low, 1)[:, None].astype(np.float32)
        parts = []
        for back in (1, 2):
            part = near.take(np.maximum(t - back - base, 0), 0)
            part[t - back < begin] = self.rows[self.end]  # a text starts as if others had just ended
            parts.append(part)
        parts.append(((sums[t - base] - sums[low - base]) / size).astype(np.float32))
        vectors = sum(part * weight for part, weight in zip(parts, self.rows[-3:], strict=True))
        vectors[:, -1] = 1
        return vectors, (parts, size)

    def by_class(self, symbols: np.ndarray) -> Iterator[tuple[int, slice]]:
        """(class, its places) for symbols in order."""
        borders = np.searchsorted(symbols, np.arange(self.classes + 1) * self.classes)
        for c in np.flatnonzero(borders[1:] > borders[:-1]):
            yield int(c), slice(borders[c], borders[c + 1])

    def log10_of(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol after those before it in its text."""
        n, k, out = self.outcomes, self.classes, np.zeros(len(symbols))
        for a in range(0, len(symbols), BATCH):
            own = _small(symbols[a:a + BATCH])
            order = np.argsort(own, kind="stable")
            own = own[order].astype(np.int64)
            v = self.contexts(symbols, first, a, a + len(own))[0].take(order, 0)
            scores = v @ self.rows[2 * n:2 * n + k].T
            logs = scores[np.arange(len(own)), own // k] - _log_sum(scores)
            for c, at in self.by_class(own):
                scores = v[at] @ self.rows[n + c * k:n + c * k + k].T
                logs[at] += scores[np.arange(len(scores)), own[at] - c * k] - _log_sum(scores)
            out[a + order] = logs / np.log(10)
        return out

    def train(self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray, a: int, b: int, past: np.ndarray, visits: np.ndarray) -> None:
        """One AdaGrad step on places a to b against noise; ``past`` and ``visits`` are kept by row.

        Every place must tell its class from ``NOISE`` classes drawn by share, and its
        symbol from as many of its class.  All places share the noise, which counts
        with its expected number: every outcome of the choice, weighted by its share.
        """
        n, k = self.outcomes, self.classes
        own = _small(symbols[a:b])
        order = np.argsort(own, kind="stable")
        own = own[order].astype(np.int64)
        contexts, (parts, size) = self.contexts(symbols, first, a, b)
        v = contexts.take(order, 0)
        dv = np.empty_like(v)
        classes = own // k

        def told(at: slice, outcomes: np.ndarray, right: np.ndarray, expected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """(pull on the contexts, pull on the outcomes) of one choice."""
            against = outcomes.copy()
            against[:, -1] -= np.log(expected)
            pull = v[at] @ against.T  # the log of the odds that it is data, not noise
            np.negative(pull, out=pull)
            np.exp(np.minimum(pull, 60, out=pull), out=pull)
            pull += 1
            np.divide(-expected, pull, out=pull)
            places = np.arange(len(pull))
            pull[places, right] += 1 + pull[places, right] / expected[right]
            return pull @ outcomes, pull.T @ v[at]

        expected = (NOISE * self.class_shares).astype(np.float32)
        dv[:], slope = told(slice(None), self.rows[2 * n:2 * n + k], classes, expected)
        slopes = [(np.arange(2 * n, 2 * n + k), b - a, slope)]
        expected = (NOISE * self.shares / self.class_shares[:, None]).astype(np.float32)
        for c, at in self.by_class(own):
            block = n + c * k
            pull, slope = told(at, self.rows[block:block + k], own[at] - c * k, expected[c])
            dv[at] += pull
            slopes.append((np.arange(block, block + k), at.stop - at.start, slope))
        slopes = [(np.concatenate([x[0] for x in slopes]), np.repeat([x[1] for x in slopes], k), np.concatenate([x[2] for x in slopes]))]

        back = np.empty_like(dv)
        back[order] = dv
        back[:, -1] = 0
        slopes.append((np.arange(-3, 0), np.full(3, b - a), np.stack([np.einsum("ij,ij->j", back, part) for part in parts])))
        slopes.append(self._context_slopes(symbols, first, last, a, b, back, size))
        for rows, times, slope in slopes:
            visits[rows] += times
            past[rows] += np.einsum("ij,ij->i", slope, slope) / DIMENSIONS
            self.rows[rows] += slope * (RATE / np.sqrt(past[rows]))[:, None]

    def _context_slopes(self, symbols, first, last, a, b, back, size):
        """What places a to b pull their contexts' symbols by; ``last`` is where each place's text ends."""
        base, t = max(0, a - WINDOW), np.arange(a, b)
        pulls, at_end = np.zeros((b - base + 1, DIMENSIONS), np.float32), np.zeros(DIMENSIONS, np.float32)
        for distance, weight in ((1, self.rows[-3]), (2, self.rows[-2])):
            inside = t - distance >= first[a:b]
            pulls[t[inside] - distance - base] += back[inside] * weight
            at_end += (back[~inside] * weight).sum(0)
        sums = np.zeros((b - a + 1, DIMENSIONS))
        np.cumsum(back * self.rows[-1] / size, 0, dtype=np.float64, out=sums[1:])
        j = np.arange(base, b)
        low = np.maximum(j + 1, a)
        high = np.maximum(np.minimum(np.minimum(j + WINDOW + 1, last[base:b]), b), low)
        pulls[:-1] += sums[high - a] - sums[low - a]
        pulls[-1] = at_end
        rows = _small(np.append(symbols[base:b], self.end))
        order = np.argsort(rows, kind="stable")
        return _summed(rows[order], pulls.take(order, 0))


def _texts(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of its text for every token."""
    sizes = np.diff(closes, prepend=0)
    return np.repeat(closes - sizes, sizes), np.repeat(closes, sizes)


def _train_partition(vocabulary: Vocabulary, model: Model):
    """Trains a copy of the model on all texts of a partition: (row, visits, values times visits) of what it changed.

    Batches grow with what has been seen, so that a small partition makes enough steps.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        past, visits = np.full(len(model.rows), DAMPING, np.float32), np.zeros(len(model.rows), np.int64)
        own = copy.copy(model)
        own.rows = model.rows.copy()
        for batch in batches:
            for _, tokens, endings, closes in _tokens(batch.column(0)):
                symbols, _, _ = vocabulary.look_up(tokens, endings)
                first, last = _texts(closes)
                a = 0
                while a < len(symbols):
                    b = min(len(symbols), a + min(BATCH, max(FIRST_BATCH, seen // 8)))
                    own.train(symbols, first, last, a, b, past, visits)
                    seen, a = seen + b - a, b
        changed = np.flatnonzero(visits)
        for rows in np.array_split(changed, len(changed) // 50_000 + 1):
            values = own.rows[rows] * visits[rows, None]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(visits[rows]), *[pa.array(c.astype(np.float32)) for c in values.T]],
                                             names=["row", "n", *VALUES])

    return run


def fit(training: DataFrame, vocabulary: Vocabulary) -> Model:
    """Trains on every text (text); each round averages the models of all partitions, by how often each used a row."""
    model = Model(vocabulary.shares, vocabulary.end)
    schema = "row long, n long, " + ", ".join(f"{c} float" for c in VALUES)
    for share in ROUNDS:
        texts = training.where(F.pmod(F.xxhash64("text"), F.lit(64)) < share)
        found = (texts.mapInArrow(_train_partition(vocabulary, model), schema).groupBy("row")
                 .agg(*[(F.sum(c) / F.sum("n")).cast("float").alias(c) for c in VALUES]).toArrow())
        model.rows[np.asarray(found["row"])] = np.stack([np.asarray(found[c]) for c in VALUES], 1)
    return model


def _score(vocabulary: Vocabulary, model: Model):
    """Per text: what is known within the task, and the words that must be looked up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_logs = np.log10(vocabulary.group_totals)
        for batch in batches:
            for first, tokens, endings, closes in _tokens(batch.column(1)):
                symbols, counts, groups = vocabulary.look_up(tokens, endings)
                starts = np.concatenate(([0], closes[:-1]))
                rest = counts < 0
                logs = np.log10(np.maximum(counts, 0) + 1)
                total = lambda x: np.add.reduceat(x, starts)
                in_group = np.where(groups >= 0, logs - group_logs[groups], 0)
                places = np.concatenate(([0], np.cumsum(total(rest.astype(np.int64))))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(closes)), pa.array(closes - starts),
                     pa.array(total((counts > 0).astype(np.int64))), pa.array(total(logs)),
                     pa.array(total(model.log10_of(symbols, _texts(closes)[0]) + in_group)),
                     pa.ListArray.from_arrays(pa.array(places), pa.array(tokens[rest].view(np.int64)))],
                    names=["id", "n_tokens", "n_known", "logs", "score", "rest"])

    return run


def _common(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest count, in steps of an eighth of a doubling, that at most ``most`` words reach; and the end of texts."""
    step = F.floor(8 * F.log2("n"))
    wanted, held = 1 << 20, 0
    for at, words in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1))).collect(), reverse=True):
        held += words
        if held > most:
            break
        wanted = at
    return counts.where((step >= wanted) | (F.col("token") == int(END_TOKEN)))


def score_texts(documents: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    ``score`` is the model's log10 probability of the text and its end;
    ``base_score`` that of an add-one unigram model over the same training
    texts.  ``n_known`` counts tokens seen in training.  A null or empty text
    is its end alone.  Without training texts all counts are 0 and every text
    scores by the untrained model.  Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ship_with_tasks(textbytes)
    ship_with_tasks(sys.modules[__name__])
    training = training.select(F.col(text_column).alias("text"))
    counts = (training.mapInArrow(_count_tokens, "token long, ending int, n long")
              .groupBy("token", "ending").agg(F.sum("n").alias("n")).checkpoint())
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    symbols = (LEAST_CLASSES + math.ceil(distinct ** 0.25)) ** 2
    groups = min(ENDINGS, symbols // 4)
    common = _common(counts, COMMON_WORDS).toArrow()
    totals = np.ones(groups)  # one unseen word for each group
    for ending, total in counts.where(F.col("token") != int(END_TOKEN)).groupBy("ending").agg(F.sum(F.col("n") + 1)).collect():
        totals[ending % groups] += total
    vocabulary = Vocabulary(np.asarray(common["token"], np.int64).view(np.uint64), np.asarray(common["n"], np.int64),
                            np.asarray(common["ending"], np.int64) % groups, symbols - groups - 1, totals)
    model = fit(training, vocabulary)

    id_type = dict(documents.dtypes)[id_column]
    scored = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .mapInArrow(_score(vocabulary, model), f"id {id_type}, n_tokens long, n_known long, logs double, score double, rest array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("rest").alias("token")).join(counts.select("token", "n"), "token")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("rest").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * F.log10(F.lit(float(n + distinct + 1)))).alias("base_score"),
        (F.col("score") + more).alias("score"))


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a seventh of the texts, by id, is held out from learning."""
    documents = read_documents(spark, tables_dir)
    scored = score_texts(documents, documents.where(fold("doc_id", 7) != 2))
    return scored.select(F.col("id").alias("doc_id"), (fold("id", 7) == 2).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
