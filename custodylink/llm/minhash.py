"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once. The top bits of the hash choose a bin, the lowest
rest in each bin stands for it, and an empty bin takes from a full one chosen by
its own random sequence (optimal densification). What it takes is mixed with its
own number first, so that bins of a short text agree or differ one by one. Only a
few low bits of each bin are stored; equal bits by chance are taken out of the
likeness again.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from custodylink.llm.words import word_blocks

BINS_LOG2 = 8
BINS = 1 << BINS_LOG2
STORED_BITS = 4
WIDTH = 5


def _mix(x: np.ndarray) -> np.ndarray:
    """The finishing step of a 64-bit hash: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# For each bin all bins in the order in which its random sequence first meets them.
_NUMBERS = np.arange(BINS, dtype=np.uint64)
SEQUENCES = np.argsort(_mix(_NUMBERS[:, None] << np.uint64(32) | _NUMBERS + np.uint64(1)), axis=1)


def _shingles(data: bytes, width: int) -> np.ndarray:
    """One hash per run of ``width`` words, from one hash per word. Fewer words: one for all of them."""
    blocks = [np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) for words in word_blocks(data)]
    words = np.concatenate([*blocks, np.empty(0, np.uint64)])
    width = min(width, len(words)) or 1
    if not len(words):
        return np.zeros(1, np.uint64)
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - width + 1 + i]
    return _mix(mixed)


def sketch(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The stored bits of every bin. Null and empty texts share one sketch; equal texts have equal ones."""
    hashes = np.sort(_shingles((text or "").encode(), width))
    shift = np.uint64(64 - BINS_LOG2)
    bins = (hashes >> shift).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    lowest, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    lowest[bins[first]], full[bins[first]] = hashes[first], True
    empty = np.flatnonzero(~full)
    chosen = SEQUENCES[empty, full[SEQUENCES[empty]].argmax(axis=1)]
    lowest[empty] = _mix(lowest[chosen] + (_NUMBERS[empty] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return (lowest & np.uint64((1 << STORED_BITS) - 1)).astype(np.uint8)


def pack(bins: np.ndarray) -> str:
    """Two bins a byte, in hexadecimal."""
    return (bins[::2] << STORED_BITS | bins[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles: equal bins, less those equal by chance."""
    chance = 2.0 ** -STORED_BITS
    return float(max(0.0, (np.mean(a == b) - chance) / (1 - chance)))
