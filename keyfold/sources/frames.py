"""Reads framed binary records column by column, a whole Arrow batch at a time.

All frames written in one schema are walked together: a variable-length
integer, a string or a branch is read at every frame's own position in one step
of numpy, so the work grows with the number of fields, not of records, in Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

if TYPE_CHECKING:
    from keyfold.sources.wire import Field, RecordSchema

HEADER = 5  # a zero byte and the schema id


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The named ranges of ``data`` one after the other, and where each begins and ends there."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)], np.concatenate(([0], ends)).astype(np.int32)


def _with_nulls(kind, values: np.ndarray, offsets: np.ndarray, valid: np.ndarray) -> pa.Array:
    return kind.from_buffers(len(valid), pa.py_buffer(offsets), pa.py_buffer(values), pa.array(valid).buffers()[1])


def _bad_text(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of the ranges are not UTF-8; only a batch that has such a range looks at single ones."""
    values, offsets = gather(data, starts, sizes)
    bad = np.zeros(len(starts), bool)
    if not len(values) or values.max() < 0x80:
        return bad
    try:
        pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.string())
    except pa.ArrowInvalid:
        wide = np.add.reduceat(np.append(values >= 0x80, False), np.minimum(offsets[:-1], len(values))) > 0
        for i in np.flatnonzero(wide & (sizes > 0)):
            try:
                values[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8")
            except UnicodeDecodeError:
                bad[i] = True
    return bad


class Walk:
    """The frames of one schema, read field by field; ``good`` says which still decode."""

    def __init__(self, data: np.ndarray, rows: np.ndarray, at: np.ndarray, end: np.ndarray, symbols: Mapping[str, tuple[int, int]]):
        self.data, self.rows, self.at, self.end, self.symbols = data, rows, at, end, symbols
        self.good = np.ones(len(rows), bool)
        self.values: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.present: dict[str, np.ndarray] = {}
        self.spans: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.indexes: dict[str, np.ndarray] = {}

    def integer(self, on: np.ndarray) -> np.ndarray:
        """The next zig-zag integer of the frames in ``on``; 0 elsewhere."""
        total, open_ = np.zeros(len(self.at), np.uint64), on & self.good
        for shift in range(0, 64, 7):
            cut = open_ & (self.at >= self.end)
            self.good &= ~cut
            open_ &= ~cut
            if not open_.any():
                break
            byte = np.where(open_, self.data[np.minimum(self.at, len(self.data) - 1)], 0).astype(np.uint64)
            total |= (byte & np.uint64(0x7F)) << np.uint64(shift)
            self.at = self.at + open_
            open_ &= byte >= 0x80
        self.good &= ~open_
        return (total >> np.uint64(1)).astype(np.int64) ^ -(total & np.uint64(1)).astype(np.int64)

    def read(self, fields: Sequence[Field], on: np.ndarray, prefix: str = "") -> None:
        for f in fields:
            path, begin, inside = prefix + f.name, self.at, on
            if f.kind.startswith("optional"):
                branch = self.integer(on)
                self.good &= ~on | (branch == 0) | (branch == 1)
                inside = on & (branch == 1)
                self.present[path] = inside
            if f.kind == "enum":
                index = self.integer(inside)
                self.good &= ~inside | ((index >= 0) & (index < len(f.symbols)))
                known = np.array([self.symbols[s] for s in f.symbols]).reshape(-1, 2)[np.where(self.good & inside, index, 0)]
                self.indexes[path] = index
                self.values[path] = known[:, 0], np.where(inside, known[:, 1], -1)
            elif f.fields:
                self.read(f.fields, inside, path + ".")
            else:
                size = self.integer(inside)
                self.good &= ~inside | ((size >= 0) & (size <= self.end - self.at))
                used = self.good & inside
                size = np.where(used, size, 0)
                self.good[used] &= ~_bad_text(self.data, self.at[used], size[used])
                self.values[path] = self.at, np.where(used, size, -1)
                self.at = self.at + size
            self.spans[path] = begin, self.at


class Frames:
    """The decoded frames of a binary column.

    ``record`` is the place of each frame's schema in ``schemas``, -1 where the
    frame is null or does not decode exactly.
    """

    def __init__(self, column: pa.Array, schemas: Sequence[RecordSchema]):
        column, n = column.cast(pa.binary()), len(column)
        _, ends, data = column.buffers()
        ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + n + 1].astype(np.int64) if n else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
        start, end = ends[:-1] - ends[0], ends[1:] - ends[0]
        names, symbols, place = [], {}, len(data)
        for name in {s for schema in schemas for s in schema.all_symbols()}:
            names.append(np.frombuffer(name.encode(), np.uint8))
            symbols[name] = place, len(names[-1])
            place += len(names[-1])
        self.data = np.concatenate([data, *names, np.zeros(HEADER, np.uint8)])
        head = self.data[start[:, None] + np.arange(HEADER)].astype(np.int64)
        ids = np.where((end - start >= HEADER) & (head[:, 0] == 0), head[:, 1:] @ (1 << np.array([24, 16, 8, 0])), -1)
        self.record, self.values, self.present, self.walks = np.full(n, -1), {}, {}, []
        self.start, self.end = start, end
        for k, schema in enumerate(schemas):
            rows = np.flatnonzero(ids == schema.schema_id)
            walk = Walk(self.data, rows, start[rows] + HEADER, end[rows], symbols)
            walk.read(schema.fields, np.ones(len(rows), bool))
            walk.good &= walk.at == walk.end
            self.record[rows[walk.good]] = k
            self.walks.append(walk)
            for path, (at, size) in walk.values.items():
                own = self.values.setdefault(path, (np.zeros(n, np.int64), np.full(n, -1)))
                own[0][rows], own[1][rows] = at, np.where(walk.good, size, -1)
            for path, present in walk.present.items():
                self.present.setdefault(path, np.zeros(n, bool))[rows] = present & walk.good

    def strings(self, path: str, rows: np.ndarray) -> pa.Array:
        """The text of a field in ``rows`` (flags); null elsewhere, and where the field is null or missing."""
        if path not in self.values:
            return pa.nulls(len(rows), pa.string())
        at, size = self.values[path]
        valid = rows & (size >= 0)
        return _with_nulls(pa.StringArray, *gather(self.data, at, np.where(valid, size, 0)), valid)


# -- Newer schemas -------------------------------------------------------------------

def varint(n: int) -> bytes:
    """A non-negative integer as a zig-zag variable-length integer."""
    n, out = 2 * n, bytearray()
    while n >= 0x80:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _default(field: Field) -> bytes | None:
    """The encoded default of a field; None if it has none."""
    if not field.has_default:
        return None
    if field.kind.startswith("optional"):  # the default of such a field is that of its first branch, null
        return b"\x00"
    if field.kind == "enum":
        return varint(field.symbols.index(field.default))
    return varint(len(field.default.encode())) + field.default.encode()


def rewritten(frames: Frames, k: int, writer: RecordSchema, reader: RecordSchema) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(rows, values, offsets, whether each can be held) of the frames of schema ``k``, written in another schema.

    Fields and enum symbols match by name.  A field new to the schema takes its
    default, and a dropped one disappears.
    """
    walk, written = frames.walks[k], {f.name: f for f in writer.fields}
    held, extra, place, pieces = walk.good.copy(), [], len(frames.data), []

    def constant(value: bytes) -> int:
        nonlocal place
        extra.append(np.frombuffer(value, np.uint8))
        place += len(value)
        return place - len(value)

    def same(value: bytes) -> None:
        pieces.append((np.full(len(held), constant(value)), np.full(len(held), len(value))))

    same(b"\x00" + reader.schema_id.to_bytes(4, "big"))
    for field in reader.fields:
        old = written.get(field.name)
        if old is None:
            value = _default(field)
            if value is None:
                held[:] = False
            else:
                same(value)
            continue
        begin, end = walk.spans[field.name]
        if old.kind == field.kind == "enum":
            codes = [varint(field.symbols.index(s)) if s in field.symbols else b"" for s in old.symbols]
            known = np.array([(constant(c), len(c)) for c in codes])[np.where(held, walk.indexes[field.name], 0)]
            held &= known[:, 1] > 0
            pieces.append((known[:, 0], known[:, 1]))
            continue
        if (old.kind, field.kind) == ("string", "optional_string"):
            same(varint(1))
        elif (old.kind, field.kind) == ("optional_string", "string"):
            held &= walk.present[field.name]
            begin = begin + 1
        elif (old.kind, old.fields) != (field.kind, field.fields):
            held[:] = False
        pieces.append((begin, np.maximum(end - begin, 0)))
    at, sizes = (np.stack(x, 1) for x in zip(*pieces, strict=True))
    sizes[~held] = 0
    values, offsets = gather(np.concatenate([frames.data, *extra]), at.ravel(), sizes.ravel())
    return walk.rows, values, offsets[::len(pieces)], held


def upgraded(frames: Frames, schemas: Sequence[RecordSchema], column: pa.Array, topics: pa.Array, newest: Mapping[str, RecordSchema | None],
             ) -> tuple[pa.Array, np.ndarray]:
    """(frames, ok): every frame in the newest schema of its subject, a topic, a hyphen and the record's full name.

    Frames already in that schema, or without such a subject, stay as they are;
    so do those that do not decode or that the schema cannot hold, which are not ok.
    """
    out, ok = column.cast(pa.binary()), frames.record >= 0
    for topic in topics.unique():
        own = np.asarray(pa.compute.equal(topics, topic))
        for k, writer in enumerate(schemas):
            subject = f"{topic}-{writer.full_name}"
            rows = own & (frames.record == k)
            if subject not in newest or not rows.any():
                continue
            reader = newest[subject]
            if reader is None:
                ok &= ~rows
            elif reader.schema_id != writer.schema_id:
                places, values, offsets, held = rewritten(frames, k, writer, reader)
                fits, sizes, starts = np.zeros(len(out), bool), np.zeros(len(out), np.int64), np.zeros(len(out), np.int64)
                fits[places[held]] = True
                starts[places], sizes[places] = offsets[:-1], np.diff(offsets)
                ok &= ~rows | fits
                use = rows & fits
                values, offsets = gather(values, starts, np.where(use, sizes, 0))
                new = pa.Array.from_buffers(pa.binary(), len(out), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
                out = pa.compute.if_else(pa.array(use), new, out)
    return out, ok
