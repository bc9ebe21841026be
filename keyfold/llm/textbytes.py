"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

Used inside Arrow batch steps.  A batch is worked through in blocks of about a
megabyte of text, so memory stays bounded by the block (or by one text that is
longer than a block), whatever the batch holds.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(pattern_bytes) -> np.ndarray:
    """A table of 256 flags, true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Bytes of a word that white space ends.
NOT_SPACE = ~byte_set([0x20, *range(0x09, 0x0E)])
#: Bytes of a word of letters and digits; all non-ASCII characters count as letters.
ALPHANUMERIC = byte_set([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below n."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def blocks(column, block_bytes: int = BLOCK_BYTES):
    """Yield (first row, end row, bytes, offsets) for runs of rows of an Arrow string column.

    ``offsets`` has one entry more than the run has rows; a null text is empty.
    """
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    width = np.int64 if str(column.type) in ("large_string", "large_utf8") else np.int32
    ends = np.frombuffer(ends, width)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + block_bytes, "right")) - 1)
        yield at, end, data[ends[at]:ends[end]], ends[at:end + 1] - ends[at]
        at = end


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Lower-cased words of a block: (hashes, starts, ends, first word of each text).

    ``starts`` and ``ends`` are byte positions in the block.  The last array has
    one entry more than the block has texts.
    """
    n = len(data)
    low = LOWER[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[low]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word never runs over the end of a text
    opens[joined] = closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = _power_table(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[low] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words, by the position of their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= _BASE
        total += hashes[i:i + n]
    return mix(total + np.uint64(size))
