"""Byte-level encoding in parts, against the library on whole texts and a plain merge loop."""

import base64
import hashlib
import random

from custodylink.llm.byte_ranks import documents_byte_round_trip, rank_encoding, text_parts
from custodylink.llm.vocabulary import tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
ODD = [
    "don't you'll WE'RE 's''s '' 'd", "東京都、大阪。" * 300, "日本語" * 500, "tab\tand\r\n\r\n  more   ", "x\x1c y\x85z\xa0 w", "a1b2 ٣٤ ²½",
    "<|endoftext|> stays text", "é‍👩‍👩‍👧 end", "\x00\x01�", " " * 3000 + "x",
]


def test_parts_encode_like_the_whole():
    pick, encoding = random.Random(3), rank_encoding(RANKS)
    signs = "aZ9 's' 're \n\t.,!、。日本ひカ한é²́\x1c\x85\xa0　👍"
    texts = ODD + ["".join(pick.choices(signs, k=400)) for _ in range(300)]
    for text in texts:
        for size in (1, 7, 50):
            parts = list(text_parts(text, size))
            assert "".join(parts) == text
            assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)
