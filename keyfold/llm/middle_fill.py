"""Turns texts into fill-in-the-middle training examples, and back.

A text is cut twice at token borders into prefix, middle and suffix, and the
parts are written in another order behind markers, so that a model learns to
fill a gap from both sides.  All texts of a batch are moved at once: every part
has one displacement between its place in the text and in the output.  The
changes of displacement are noted where parts start, their running sum gives
every byte its shift, and one scatter writes all outputs.  Restoring finds the
markers, sums the inverse shifts and gathers the bytes back.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import textbytes
from keyfold.llm.documents import read_documents
from keyfold.session import ship_with_tasks

SEED = 1
#: Of 100 texts so many stay plain, and of 100 others so many put the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

PLAIN, SUFFIX_FIRST, PREFIX_FIRST = 0, 1, 2
FORMS = pa.array(["plain", "spm", "psm"])
#: Markers ahead of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
_MARKS = np.array([list(m.encode()) for m in MARKERS], np.uint8)
WIDTH = _MARKS.shape[1]

_LETTER = textbytes.byte_set([*range(0x41, 0x5B), *range(0x61, 0x7B)])


def _running(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place, and in all."""
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


def _shifts(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of every byte, for parts that start at ``starts`` in order; of empty parts the last counts."""
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, starts, np.diff(shifts, prepend=0))
    return np.cumsum(changes[:size])


def _markers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, text, kind) of every marker that lies within one text."""
    at = np.flatnonzero(data[:max(0, len(data) - WIDTH + 1)] == _MARKS[0, 0])
    kind = np.full(len(at), -1)
    for k, mark in enumerate(_MARKS):
        kind[(data[at + 1] == mark[1]) & (data[at + 2] == mark[2])] = k
    text = np.searchsorted(offsets, at, "right") - 1
    found = (kind >= 0) & (at + WIDTH <= offsets[text + 1])
    return at[found], text[found], kind[found]


def _part_shifts(first: np.ndarray, second: np.ndarray, offsets: np.ndarray, form: np.ndarray,
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts and shifts of prefix, middle and suffix of every text, places of its markers, output offsets)."""
    begin, end = offsets[:-1], offsets[1:]
    moved = form != PLAIN
    out = np.concatenate(([0], np.cumsum(end - begin + np.where(moved, 3 * WIDTH, 0))))
    lengths = np.stack([first - begin, end - second, second - first])  # prefix, suffix, middle as the markers are listed
    spm = form == SUFFIX_FIRST
    places = np.empty_like(lengths)
    places[0] = out[:-1] + np.where(spm, lengths[1] + WIDTH, 0)
    places[1] = out[:-1] + np.where(spm, 0, lengths[0] + WIDTH)
    places[2] = out[:-1] + lengths[0] + lengths[1] + 2 * WIDTH
    starts = np.stack([begin, first, second])
    shifts = np.where(moved, places[[0, 2, 1]] + WIDTH, out[:-1] + starts - begin) - starts
    return starts.T.ravel(), shifts.T.ravel(), places[:, moved], out


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        draws = np.stack([np.asarray(batch.column(c)) for c in range(2, 6)])
        for row, end, data, offsets in textbytes.blocks(batch.column(1)):
            one, two, plain, order = draws[:, row:end]
            character = (data & 0xC0) != 0x80
            letter = _LETTER[data]
            follows = np.concatenate(([False], letter[:-1]))[:len(data)]
            follows[offsets[:-1][offsets[:-1] < len(data)]] = False
            unit = character & ~(letter & follows)
            units, characters = _running(unit), _running(character)
            n = units[offsets[1:]] - units[offsets[:-1]]
            places = np.append(np.flatnonzero(unit), len(data))
            cuts = []
            for k in (np.minimum(one % (n + 1), two % (n + 1)), np.maximum(one % (n + 1), two % (n + 1))):
                cuts.append(np.minimum(places[units[offsets[:-1]] + k], offsets[1:]))
            form = np.where(order % 100 < SUFFIX_FIRST_PERCENT, SUFFIX_FIRST, PREFIX_FIRST)
            form[(n == 0) | (plain % 100 >= 100 - PLAIN_PERCENT)] = PLAIN
            form[_markers(data, offsets)[1]] = PLAIN
            starts, shifts, marks, out = _part_shifts(*cuts, offsets, form)
            written = np.empty(out[-1], np.uint8)
            written[np.arange(len(data)) + _shifts(starts, shifts, len(data))] = data
            for mark, at in zip(_MARKS, marks, strict=True):
                written[at[:, None] + np.arange(WIDTH)] = mark
            known = lambda a, b: pa.array(characters[b] - characters[a], mask=form == PLAIN)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(n), FORMS.take(pa.array(form)),
                 known(offsets[:-1], cuts[0]), known(*cuts), _strings(written, out)],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``restored`` as the last column; the last two columns hold form and output."""
    for batch in batches:
        forms = batch.column(batch.num_columns - 2)
        form = np.zeros(len(batch), np.int64)
        for k, name in enumerate(FORMS.to_pylist()):
            form[np.asarray(pa.compute.equal(forms, name).fill_null(False))] = k
        for row, end, data, offsets in textbytes.blocks(batch.column(batch.num_columns - 1)):
            own = form[row:end]
            at, text, kind = _markers(data, offsets)
            used = own[text] != PLAIN
            marks = np.zeros((3, end - row), np.int64)
            marks[kind[used], text[used]] = at[used]
            prefix, suffix, middle = marks
            spm = own == SUFFIX_FIRST
            lengths = np.stack([np.where(spm, middle, suffix) - prefix, offsets[1:] - middle,
                                np.where(spm, prefix, middle) - suffix]) - WIDTH
            begins = np.concatenate(([0], np.cumsum(np.diff(offsets) - np.where(own == PLAIN, 0, 3 * WIDTH))))
            starts = np.stack([begins[:-1], begins[:-1] + lengths[0], begins[:-1] + lengths[0] + lengths[1]])
            sources = np.stack([prefix, middle, suffix]) + WIDTH
            starts[:, own == PLAIN] = begins[:-1][own == PLAIN]
            sources[:, own == PLAIN] = offsets[:-1][own == PLAIN]
            back = np.arange(begins[-1]) + _shifts(starts.T.ravel(), (sources - starts).T.ravel(), int(begins[-1]))
            part = batch.slice(row, end - row)
            yield pa.RecordBatch.from_arrays([*part.columns, _strings(data[back], begins)], names=[*part.schema.names, "restored"])


def fill_in_middle(documents: DataFrame, seed: int = SEED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output) for every document.

    A token is a run of the letters A to Z in either case, or any other single
    character; ``n`` counts them.  Both cuts fall on token borders and are drawn
    from a hash of seed and id, so a document always gives the same example.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``.  Empty texts and texts that hold a marker are always plain, a
    null text counts as empty, and a null id as the empty text.  The lengths are
    in characters, null for plain texts.  Rows that repeat an id are cut by the
    same draws.  Other columns are ignored.
    """
    ship_with_tasks(textbytes)
    ship_with_tasks(sys.modules[__name__])
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *draws).mapInArrow(
        _transform, f"id {dict(documents.dtypes)[id_column]}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(examples: DataFrame) -> DataFrame:
    """Adds ``restored``, the text rebuilt from ``form`` and ``output`` alone; a null output gives an empty text.

    All other columns stay; one called ``restored`` is replaced.
    """
    ship_with_tasks(textbytes)
    ship_with_tasks(sys.modules[__name__])
    kept = [c for c in examples.columns if c not in ("form", "output", "restored")]
    ordered = examples.select(*kept, "form", "output")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in ordered.dtypes)
    return ordered.mapInArrow(_restore, f"{fields}, restored string")


def middle_fill_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the example made of every text of ``documents`` and of the text restored from it."""
    examples = restore_texts(fill_in_middle(read_documents(spark, tables_dir)))
    return examples.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
