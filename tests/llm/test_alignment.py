"""Aligned vocabularies against whole-text encoding and plain counting."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from custodylink.llm import alignment
from custodylink.llm.vocabulary import byte_symbols, tokenizer_bytes, tokenizer_file

ODD = [
    "<|endoftext|> and <s> </s> <unk> <0x41> stay text", "a▁b has a sign of its own", " lead", "trail ", " ", "  ", "\n", "a  b   c\n\n d",
    "日本語の文章と English", "naïve café ﬁ ①² é", "x\x00y \x85z\xa0 w", "🙂👍🏽 end", "isn't it's WE'RE", "tab\tand\r\nline",
]


@pytest.fixture(scope="module")
def table():
    return alignment.Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def whole(table, library, text):
    """Groups and links from whole encodings: byte ends that both sides share."""
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    a = library.encode(" " + text, add_special_tokens=False)
    b = table.b.encode(text)
    pieces = [table.b.id_to_piece(i) for i in b]
    sides = []
    for ids, tokens in (
        (a.ids, [bytes(byte_of[symbol] for symbol in token) for token in a.tokens]),
        (b, [bytes([int(p[3:5], 16)]) if table.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]),
    ):
        if not text or b"".join(tokens) != (" " + text).encode():
            return None
        ends, at = [], 0
        for token in tokens:
            at += len(token)
            ends.append(at)
        sides.append(list(zip(ids, ends)))
    shared = sorted({end for _, end in sides[0]} & {end for _, end in sides[1]})
    groups = [([], []) for _ in shared]
    for side, ids in enumerate(sides):
        for number, end in ids:
            groups[bisect_left(shared, end)][side].append(number)
    last = [{end: number for number, end in side} for side in sides]
    links = [(last[0][end], last[1][end]) for end in shared]
    groups = ["|".join(",".join(map(str, one)) for one in group) for group in groups]
    return len(sides[0]), len(sides[1]), ";".join(groups), links


def brute_force(table, library, rows):
    aligned = [whole(table, library, row.text or "") for row in rows]
    counts = Counter(link for one in aligned if one for link in one[3])
    highest = defaultdict(int)
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    for row, one in zip(rows, aligned):
        if one is None:
            yield row.doc_id, 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups, links = one
        yield (row.doc_id, n_a, n_b, groups.count(";") + 1, len(links), sum(counts[link] == highest[link[1]] for link in links),
               sum(counts[link] for link in links), hashlib.sha256(groups.encode()).hexdigest())


def test_words_align_like_the_whole_text(table, library, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 20)
    pick = random.Random(4)
    texts = ODD + ["".join(pick.choices("aeZ9 's \n\t.,!日ひé²\xa0▁<>", k=60)) for _ in range(400)]
    for text in texts:
        n_a, n_b, written, pairs = table.align(text)
        want = whole(table, library, text)
        if want is None:
            assert (n_a, n_b, written, len(pairs)) == (0, 0, "", 0)
        else:
            assert (n_a, n_b, written) == (*want[:2], hashlib.sha256(want[2].encode()).hexdigest())
            assert [(pair & 0xFFFFFF, pair >> 24 & 0xFFFFFF) for pair in pairs.tolist()] == want[3]
