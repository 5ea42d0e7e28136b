"""Whole columns of text cut into words with array operations, for use inside Spark tasks.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Those six are single bytes in UTF-8 and never part of another character,
so words are found on the bytes of a whole Arrow column at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that one array pass works on; a longer text is a pass of its own.
PASS_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of several texts: ``text i`` owns words ``starts[i]`` to ``starts[i + 1]``."""

    words: pa.LargeBinaryArray
    starts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text begins (a null is empty)."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Every word of every text; ``lower`` turns A-Z (and nothing else) to a-z."""
    data, offsets = text_bytes(texts)
    inside = ~is_space(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    kept = data[inside]
    if lower:
        kept = np.where((kept >= 65) & (kept <= 90), kept + 32, kept).astype(np.uint8)
    ends = np.append(np.flatnonzero(begins[inside]), len(kept)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    return Words(words, np.searchsorted(np.flatnonzero(begins), offsets))


def passes(batch: pa.RecordBatch, column: str, most_bytes: int = PASS_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a record batch that hold about ``most_bytes`` of text, or one longer text."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def ragged_take(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows end to end, and where each row's begin."""
    lengths = (starts[1:] - starts[:-1])[rows]
    out = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(out[-1]) + np.repeat(starts[:-1][rows] - out[:-1], lengths)
    return values[at], out


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole number."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: An odd multiplier and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def polynomial(values: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[firsts[i]:lasts[i]]`` for every ``i``.

    The values are the coefficients of a polynomial modulo 2^64, so each hash costs two look-ups in
    a running sum, however long the stretch is.
    """
    powers = np.full(len(values) + 1, BASE, np.uint64)
    inverse = np.full(len(values) + 1, UNBASE, np.uint64)
    powers[0] = inverse[0] = 1
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(powers)[:-1], out=total[1:])
    return mix((total[lasts] - total[firsts]) * np.cumprod(inverse)[firsts])


BYTE_VALUES = mix(np.arange(1, 257))


def word_hashes(words: pa.LargeBinaryArray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return polynomial(BYTE_VALUES[data], offsets[:-1], offsets[1:])


def window_starts(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every run of ``size`` words within one text, and the texts' bounds in them."""
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(bounds[-1]) + np.repeat(starts[:-1] - bounds[:-1], counts), bounds


def covered(firsts: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a run of ``size`` words that starts at one of ``firsts``."""
    steps = np.zeros(words + 1, np.int64)
    np.add.at(steps, firsts, 1)
    np.add.at(steps, firsts + size, -1)
    return np.cumsum(steps)[:-1] > 0


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words within one text, and the texts' bounds in them."""
    first, bounds = window_starts(starts, size)
    return polynomial(hashes, first, first + size), bounds
