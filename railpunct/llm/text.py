"""Vectorised word and shingle hashing of Arrow text columns.

Words are runs of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``)
with A-Z lower-cased. Hashes depend on the words alone, never on the batch,
the task or the position, so they can be compared across executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
"""Text hashed at once; a longer document is a chunk of its own."""

_SPACES = [9, 10, 11, 12, 13, 32]

WORD_BYTES = np.arange(256, dtype=np.uint8)
"""Each byte as it counts in a word; 0 separates words."""
WORD_BYTES[65:91] += 32
WORD_BYTES[_SPACES] = 0
WORD_BYTES[0] = 255  # a NUL byte is part of a word; 255 never occurs in UTF-8

PLAIN_WORD_BYTES = WORD_BYTES.copy()
"""As WORD_BYTES, with ASCII punctuation separating words too."""
PLAIN_WORD_BYTES[[c for c in range(33, 127) if not chr(c).isalnum()]] = 0

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about CHUNK_BYTES; null is empty."""
    if len(column) == 0:
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the place in ``data`` where it begins."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    x = fold[data]
    solid = x != 0
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    power, inverse = power_tables(len(data))
    terms = x * power
    sums = np.cumsum(terms, dtype=np.uint64)
    hashes = (sums[ends] - sums[begins] + terms[begins]) * inverse[begins]
    return mix(hashes + (ends - begins).astype(np.uint64)), begins


def hash_words(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and each row's range in them as offsets."""
    hashes, begins = find_words(data, offsets, fold)
    return hashes, np.searchsorted(begins, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring words; ranges that cross rows are the caller's to drop."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = mix(total + words[k : k + n])
    return total


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its ``width``-word shingles).

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    for first, data, offsets in text_chunks(column):
        words, ranges = hash_words(data, offsets)
        windows = window_hashes(words, width)
        for row, (a, b) in enumerate(zip(ranges[:-1].tolist(), ranges[1:].tolist()), first):
            if b - a >= width:
                yield row, np.unique(windows[a : b - width + 1])
            else:
                yield row, window_hashes(words[a:b], b - a) if b > a else windows[:0]
