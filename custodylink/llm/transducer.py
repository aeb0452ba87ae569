"""BPE as a stream: text in, token ids out, ids in, text out, in constant memory.

Text is read word by word. Within a word, merges are applied to a window of
symbols. How far text to the right can still change a token follows from the
merge list alone: a merge is only disturbed by an earlier merge that takes its
last symbols away, and that one only by a still earlier one. The longest such
chain is the sufficient lookahead. Tokens that end at least that far before the
window's end are final and leave it. Before that, a word is cut wherever no
token of the merge list holds the two neighbouring bytes, so scripts written
without spaces fall into short runs.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex

from custodylink.llm.vocabulary import byte_symbols
from custodylink.llm.words import Remembered, word_blocks

NO_RANK = 1 << 60
MARKS = b".,;:!?"
# Words up to this many bytes are merged at once: looking for cuts, which change no token, would take longer.
SHORT = 64


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """How many symbols right of a token can still change it.

    ``reach[x]`` is the longest disturbance that starts by taking ``x`` away
    from what stands left of it, over the merges so far. A merge can itself be
    disturbed only by an earlier one that takes away an end of its right part.
    """

    def length(token: str) -> int:
        return len(token.removesuffix(suffix) if suffix else token)

    def taken_end(token: str) -> int:
        return max((reach.get(token[i:], 0) for i in range(len(token))), default=0)

    reach: dict[str, int] = {}
    for left, right in merges:
        reach[left] = max(reach.get(left, 0), length(right) + taken_end(right))
    return max(reach.values(), default=0)


class Transducer:
    """Encoder and decoder for one tokenizer file with word-end BPE."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in model["merges"]]
        self.ranks = {merge: rank for rank, merge in enumerate(merges)}
        self.joined = [left + right for left, right in merges]
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.longest = max(map(len, self.vocab))
        self.symbols = byte_symbols()
        codes = {symbol: code for code, symbol in enumerate(self.symbols)}
        # Pairs of neighbouring bytes that some token holds; between others no merge can happen.
        self.neighbours = np.zeros((256, 256), bool)
        for token in self.joined:
            stem = [codes[symbol] for symbol in token.removesuffix(self.suffix)]
            self.neighbours[stem[:-1], stem[1:]] = True
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.names = {number: token for token, number in {**self.vocab, **self.special}.items()}
        self.known = Remembered(self._new_word)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Join the pair of lowest rank, the leftmost first, until none is left."""
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) != NO_RANK:
            i = ranks.index(best)
            symbols[i] = self.joined[best]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), NO_RANK)
        return symbols

    def _tokens(self, piece: str) -> Iterator[str]:
        """The tokens of one word, each as soon as it is final."""
        data = piece.encode()
        if len(data) <= SHORT:
            yield from self._run_tokens(data, self.suffix)
            return
        codes = np.frombuffer(data, np.uint8)
        cuts = np.flatnonzero(~self.neighbours[codes[:-1], codes[1:]]) + 1
        start = 0
        for end in [*cuts.tolist(), len(data)]:
            yield from self._run_tokens(data[start:end], self.suffix if end == len(data) else "")
            start = end

    def _run_tokens(self, data: bytes, suffix: str) -> Iterator[str]:
        window = 2 * self.lookahead + self.longest
        held: list[str] = []
        at = 0
        while at < len(data):
            room = window - len(held)
            held += [self.symbols[byte] for byte in data[at:at + room]]
            at += room
            if at >= len(data):
                held[-1] += suffix
                yield from self._merge(held)
                return
            done = 0
            for token in self._merge(held.copy()):
                if done + len(token) > window - self.lookahead:
                    break
                done += len(token)
                yield token
            held = held[done:]

    def _new_word(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        plain = letters.lower()
        if plain != word and plain.isalpha():
            # The split parts signs from letters, so both have their own codes.
            return self.known[plain] + (self.known[word[len(letters):]] if letters != word else b"")
        ids: list[int] = []
        text = word.decode()
        for part in self.specials.split(text) if any(special in text for special in self.special) else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Letter by letter: a final sigma has no form of its own here.
            part = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            ids += [self.vocab[token] for piece in self.split.findall(part) for token in self._tokens(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The ids of a text, block by block."""
        for words in word_blocks(text.encode()):
            yield np.frombuffer(self.known.join(words), "<u4")

    def decoder(self, readable: bool = False) -> Decoder:
        return Decoder(self, readable)


class Decoder:
    """Turns ids into text as they come.

    As the library does for a file that names no decoder, tokens are written
    out with one space between them. ``readable`` gives text instead: bytes
    wait until they complete a character, and a word's end becomes a space.
    """

    def __init__(self, table: Transducer, readable: bool):
        self.table, self.readable, self.begun = table, readable, False
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self.bytes = {symbol: byte for byte, symbol in enumerate(table.symbols)}

    def feed(self, ids: list[int]) -> str:
        names = self.table.names
        if self.readable:
            return self.utf8.decode(b"".join(map(self._bytes, [names[i] for i in ids])))
        text = " ".join([names[i] for i in ids])
        gap = " " if self.begun and ids else ""
        self.begun = self.begun or bool(ids)
        return gap + text

    def _bytes(self, token: str) -> bytes:
        if token in self.table.special:
            return token.encode() + b" "
        stem = token.removesuffix(self.table.suffix)
        return bytes(self.bytes[symbol] for symbol in stem) + (b" " if stem != token else b"")

    def end(self) -> str:
        return self.utf8.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(spec: str) -> Transducer:
    """One transducer per worker process and tokenizer file."""
    return Transducer(spec)
