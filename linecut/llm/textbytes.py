"""Whole Arrow string columns as flat byte arrays: words, lines and their hashes.

Arrow keeps a string column as one UTF-8 buffer with row offsets. Working on that
buffer with numpy finds and hashes every word of a batch of documents without
making a Python object for each. Words are maximal runs of ``[^\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once, so that a worker's arrays stay small whatever the batch size; a longer document comes alone.
CHUNK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Hash of a span: sum of CODES[byte] * BASE**i over its bytes, modulo 2**64. BASE is odd, so it has an inverse.
CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with at most ``size`` bytes of text, or one row; each with its bytes and row offsets. Null counts as empty."""
    text = batch.column(column)
    text = text.cast(pa.large_binary() if pa.types.is_binary(text.type) else pa.large_string())
    text = text.fill_null(pa.scalar("" if pa.types.is_large_string(text.type) else b"", text.type))
    if not len(text):
        return
    _, ends, data = text.buffers()
    ends = np.frombuffer(ends, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(text):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield batch.slice(row, to - row), data[ends[row] : ends[to]], ends[row : to + 1] - ends[row]
        row = to


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(base, have, 2**64))
        have += more
    return out[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can be used as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * _powers(BASE, len(data)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _powers(INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * back[start] + (end - start).astype(np.uint64))


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _TABLES.get(base)
    if n > CHUNK_BYTES + 1:  # a single very long document: not worth keeping
        return powers(base, n)
    if have is None:
        have = _TABLES[base] = powers(base, CHUNK_BYTES + 1)
    return have[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words come before each row (one entry more than rows)."""
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]  # a word never runs on into the next document
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words that stays in its row, and the index of its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k : k + n]
    room = np.repeat(first_word[1:], np.diff(first_word))[:n]
    at = np.flatnonzero(np.arange(n) + width <= room)
    return mix(total[at]), at
