"""Words and shingles of UTF-8 text, read in blocks so that a very long text
never becomes one list of words."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from itertools import accumulate

import numpy as np
from xxhash import xxh64_intdigest

# A word is a run of anything but ASCII white space. ``bytes.split()`` cuts at
# the same characters.
WORD = r"[^\x20\x09-\x0D]+"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK = 1 << 20


def word_blocks(data: bytes, block: int = BLOCK) -> Iterator[list[bytes]]:
    """The words of ``data`` in lists, cut between words about every ``block`` bytes."""
    start = 0
    while start < len(data):
        end = start + block
        if end < len(data):
            space = _SPACE.search(data, end)
            end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def shingle_hashes(data: bytes, width: int, seed: int = 42) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``width`` words joined by a space, repeats included.

    A text with fewer words has one shingle, all its words; one without words
    has none.
    """
    carry: list[bytes] = []
    whole = True
    for words in word_blocks(data):
        words = carry + words
        if len(words) < width:
            carry = words
            continue
        line = b" ".join(words)
        starts = [0, *accumulate(len(word) + 1 for word in words)]
        ends = starts[width:]
        yield np.fromiter(
            (xxh64_intdigest(line[a:b - 1], seed) for a, b in zip(starts, ends)), dtype=np.uint64, count=len(ends)
        )
        carry = words[len(words) - width + 1:]
        whole = False
    if whole and carry:
        yield np.array([xxh64_intdigest(b" ".join(carry), seed)], dtype=np.uint64)


class Remembered(dict):
    """Codes of words met before; only new words go through ``encode``.

    Two generations bound the memory: when the recent one is full it becomes
    the earlier one, and words not met again by the next change are forgotten.
    """

    def __init__(self, encode: Callable[[Hashable], bytes], limit: int = 700_000, longest: int = 64):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest
        self.earlier: dict[Hashable, bytes] = {}

    def __missing__(self, word: Hashable) -> bytes:
        code = self.earlier.get(word)
        if code is None:
            code = self.encode(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.earlier = dict(self)
                self.clear()
            self[word] = code
        return code

    def join(self, words: list) -> bytes:
        """The codes of all words, one after the other."""
        return b"".join(map(self.__getitem__, words))
