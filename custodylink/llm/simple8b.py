"""Simple-8b: as many integers in each 64-bit word as fit.

The top four bits select how many values the word holds and how wide they are;
the other sixty hold the values, first value lowest. Values of sixty bits or
more escape: the word holds their place in a side list. Every block of 4,096
values starts a new word whose position is kept, so a reader can start at any
block, and whole arrays of words are decoded at once.
"""

from __future__ import annotations

import numpy as np

# (values, bits each) by selector; selector 0 is the escape.
LAYOUTS = [(1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
           (3, 20), (2, 30), (1, 60)]
COUNTS = np.array([count for count, _ in LAYOUTS], np.int64)
BLOCK = 4096


def block_ends(lengths: np.ndarray) -> np.ndarray:
    """Where blocks end if sequences of these lengths follow each other and each starts a block."""
    blocks = -(-lengths // BLOCK)
    start = np.repeat(np.cumsum(lengths) - lengths, blocks)
    place = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.minimum(start + (place + 1) * BLOCK, np.repeat(np.cumsum(lengths), blocks))


def pack(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the escaped values, for ``values`` in blocks with these ends."""
    values = values.astype(np.uint64, copy=False)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    # No word runs past its block.
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
    selector = np.full(n, len(LAYOUTS) - 1, np.int8)
    selector[values >> np.uint64(60) > 0] = 0
    # highest[i] is the largest of the values a layout would take from i on;
    # each layout takes at most twice as many as the one after it.
    highest, taken = np.minimum(values, 1 << 31).astype(np.uint32), 1
    for s in range(len(LAYOUTS) - 2, 0, -1):
        count, bits = LAYOUTS[s]
        if count > n:
            break
        step, taken = count - taken, count
        highest = np.maximum(highest[:-step], highest[step:])
        fits = (highest < 1 << bits) & (room[:len(highest)] >= count)
        if not fits.any():
            break  # layouts of more and narrower values cannot fit either
        selector[:len(fits)][fits] = s
    jumps, starts, at = memoryview(COUNTS[selector]), [], 0
    while at < n:
        starts.append(at)
        at += jumps[at]
    starts = np.array(starts)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        at, (count, bits) = np.flatnonzero(chosen == s), LAYOUTS[s]
        if s == 0:
            words[at] |= np.arange(len(at), dtype=np.uint64)
            continue
        first, packed = starts[at], words[at]
        for k in range(count):
            packed |= values[first + k] << np.uint64(k * bits)
        words[at] = packed
    return words, np.searchsorted(starts, np.concatenate([[0], ends[:-1]])), values[starts[chosen == 0]]


def unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The values of any run of whole words, with the values that escape in it."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    start = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), np.uint64)
    for s in np.unique(selector):
        at, (count, bits) = np.flatnonzero(selector == s), LAYOUTS[s]
        if s == 0:
            out[start[at]] = escaped
            continue
        packed, first = words[at], start[at]
        for k in range(count):
            out[first + k] = (packed >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return out
