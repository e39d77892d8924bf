"""Words and hashes of Arrow text columns, computed with numpy over whole blocks of text.

Text is handled as UTF-8 bytes.  A-Z counts as a-z; nothing else is folded.  Null
text is empty text.  Hashes are 64-bit, the same in every process, and travel in
Spark as signed longs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass covers (small enough for the CPU's cache).
BLOCK = 1 << 18
#: Bytes of text handed on at once; a longer text comes alone.
SLICE = 1 << 22

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
#: Words end at space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = ~np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[FOLD]
_STEP = 0xD1342543DE82EF95
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's odd multiplier and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, x, np.uint64)])
                        for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    return _powers


class Words(NamedTuple):
    """Words of a text column: hash, first byte and end byte of each; row i has words first[i]:first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its rows in them."""
    if column.null_count:
        column = pc.fill_null(column, "")
    _, places, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return text, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text, without copying."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def _pieces(is_word: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the text into blocks that end where no word goes on."""
    at, total = 0, len(is_word)
    while at < total:
        size = BLOCK
        while True:
            end = min(at + size, total)
            if end == total:
                break
            row = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            gaps = np.flatnonzero(~is_word[at:end])
            end = max(row, at + int(gaps[-1]) + 1 if len(gaps) else 0)
            if end > at:
                break
            size *= 2
        yield at, end
        at = end


def split_words(text: np.ndarray, offsets: np.ndarray, word: np.ndarray = SPACED) -> Words:
    """Every word of every row; ``word`` tells of each byte value whether it belongs to words."""
    is_word, parts = word[text], []
    for a, b in _pieces(is_word, offsets):
        inside = is_word[a:b]
        rows = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b)] - a
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[rows] = inside[rows]
        last = rows[rows > 0] - 1
        closes[last] = inside[last]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = powers(b - a)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE[text[a:b]] * up[:b - a], out=total[1:])
        parts.append((mix((total[ends] - total[starts]) * down[starts]), starts + a, ends + a))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (
        np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def as_long(x: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's signed longs."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))
