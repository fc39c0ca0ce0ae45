"""Simple-8b: word-aligned packing of integers into 64-bit words.

The top four bits of a word select how many integers of which width fill the
other 60. Integers are packed in blocks of 256 whose first words are listed, so
blocks can be decoded alone and all words at once. A value of 60 bits or more
is kept apart; its word holds its place in that list.

Layout, little-endian: counts of integers, blocks, words and escapes (u32
each), first word of each block (u32), words (u64), escaped values (u64).
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 240, 1])
WIDTHS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 60])
ESCAPE = 15
_LIMIT = np.uint64(1 << 60)


def encode(values: np.ndarray) -> bytes:
    """Pack unsigned integers."""
    values = values.astype(np.uint64)
    n = len(values)
    escaped = values >= _LIMIT
    escapes = values[escaped]
    if len(escapes):
        values = values.copy()
        values[escaped] = np.arange(len(escapes))
    # One row a block, with room after it for windows that reach over its end.
    rows, room = -(-n // BLOCK), BLOCK + COUNTS.max()
    padded = np.zeros((rows, room), np.uint64)
    padded[:, :BLOCK] = np.pad(values, (0, rows * BLOCK - n)).reshape(rows, BLOCK)
    widths = np.zeros((rows, room), np.uint8)
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    bits[escaped] = 255
    widths[:, :BLOCK] = np.pad(bits, (0, rows * BLOCK - n)).reshape(rows, BLOCK)
    selector = np.zeros((rows, BLOCK), np.uint8)
    for s in range(1, ESCAPE):
        fits, span = widths[:, : BLOCK + COUNTS[s] - 1] <= WIDTHS[s], 1
        while span < COUNTS[s]:
            step = min(span, COUNTS[s] - span)
            fits, span = fits[:, :-step] & fits[:, step:], span + step
        np.maximum(selector, fits * np.uint8(s), out=selector)
    selector = selector.ravel()[:n]
    selector[escaped] = ESCAPE
    step = COUNTS[selector]
    starts = np.zeros(n, bool)
    here = np.arange(0, n, BLOCK)
    ends = np.minimum(here + BLOCK, n)
    while len(here):
        starts[here] = True
        here = here + step[here]
        open_ = here < ends
        here, ends = here[open_], ends[open_]
    starts = np.flatnonzero(starts)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    flat, place = padded.ravel(), starts // BLOCK * room + starts % BLOCK
    for s in np.flatnonzero(np.bincount(chosen, minlength=16)):
        if WIDTHS[s]:
            mine = np.flatnonzero(chosen == s)
            packed, first = words[mine], place[mine]
            for k in range(COUNTS[s]):
                packed |= flat[first + k] << np.uint64(k * WIDTHS[s])
            words[mine] = packed
    blocks = np.searchsorted(starts, np.arange(0, n, BLOCK))
    head = np.array([n, len(blocks), len(words), len(escapes)], "<u4")
    return b"".join([head.tobytes(), blocks.astype("<u4").tobytes(), words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()])


def decode(data: bytes) -> np.ndarray:
    """The integers packed by ``encode``."""
    n, n_blocks, n_words, n_escapes = np.frombuffer(data, "<u4", 4).tolist()
    blocks = np.frombuffer(data, "<u4", n_blocks, 16).astype(np.int64)
    words = np.frombuffer(data, "<u8", n_words, 16 + 4 * n_blocks)
    escapes = np.frombuffer(data, "<u8", n_escapes, 16 + 4 * n_blocks + 8 * n_words)
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(n_blocks), np.diff(np.append(blocks, n_words)))
    first = before - before[blocks][block] + block * BLOCK
    out = np.zeros(n, np.uint64)
    last = np.minimum((block + 1) * BLOCK, n)
    for s in np.unique(selector):
        if WIDTHS[s]:
            mine = np.flatnonzero(selector == s)
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            for k in range(COUNTS[s]):
                at = first[mine] + k
                inside = at < last[mine]
                found = (words[mine] >> np.uint64(k * WIDTHS[s])) & mask
                out[at[inside]] = (escapes[found.astype(np.int64)] if s == ESCAPE else found)[inside]
    return out
