"""Encoding with the tokenizers library, word by word.

Words recur far more often than they are new. Each worker process remembers
the ids of the words it has met and sends only new ones through the library.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from custodylink.llm.words import Remembered

# The byte-level split pattern gives a single space before a word to that word,
# so encoding can restart at every such space.
_CUT = re.compile(r" (?=\S)")
# Spaces that end the text or stand before more white space.
_GAP = re.compile(r" (?:\s|$)")
# Signs that the pattern always parts from the letters before them.
_MARKS = ".,;:!?"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; its folder defaults to TOKENIZER_DIR. Read once, then sent along to the tasks."""
    return tokenizer_bytes(name, folder).decode()


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """As ``tokenizer_file``, for files that are not text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in printable else next(hidden)) for byte in range(256)]


class WordEncoder:
    """Ids of byte-level BPE without special tokens added, as little-endian 32-bit integers."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.symbols = self.tokenizer.model, byte_symbols()
        self.space = self.symbols[ord(" ")]
        self.known = Remembered(self._word)
        self.marks, self.first = Remembered(self._text, 10_000), Remembered(self._first, 100_000)

    def _text(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, symbols: str) -> bytes:
        """Letters are never split, so they can go to the model at once."""
        return array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()

    def _word(self, word: str) -> bytes:
        """A word and the space before it."""
        if word.isalpha():
            if word.isascii():
                return self._letters(self.space + word)
            return self._letters("".join([self.symbols[byte] for byte in (" " + word).encode()]))
        letters = word.rstrip(_MARKS)
        if letters != word and letters.isalpha():
            return self.known[letters] + self.marks[word[len(letters):]]
        # A single line break between two words stands for itself.
        line, broken, rest = word.partition("\n")
        if broken and line and rest and not line[-1].isspace() and not rest[0].isspace():
            return self.known[line] + self.marks[broken] + self.first[rest]
        return self._text(" " + word)

    def _first(self, word: str) -> bytes:
        """A word without a space before it, at the start of a text or line."""
        letters = word.rstrip(_MARKS)
        if letters.isascii() and letters.isalpha():
            return self._letters(letters) + (self.marks[word[len(letters):]] if letters != word else b"")
        return self._text(word)

    def encode(self, text: str) -> np.ndarray:
        first, *words = text.split(" ") if _GAP.search(text) is None else _CUT.split(text)
        return np.frombuffer(self.first[first] + self.known.join(words), "<u4")


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return WordEncoder(spec)
