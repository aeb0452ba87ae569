"""Byte-level BPE with the tiktoken library and a local rank file.

A long text is encoded part by part, so that its ids never exist all at once.
Parts end only where the split pattern ends a piece whatever stands around it,
which leaves the ids as they are for the whole text. Decoding joins raw bytes:
a character may be spread over several ids, and over two parts' output.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodylink.llm.vocabulary import tokenizer_file

# The split pattern the rank file was made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space after anything else, and a sign after a letter or digit, always start a piece.
# Only letters that every version of Unicode knows count here.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z0-9ぁ-ゖァ-ヺ一-龥가-힣])(?=[!-/:-@、。])")
PART = 1 << 16


def text_parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters that can be encoded one by one."""
    start = 0
    while len(text) - start > size:
        cut = BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def rank_encoding(ranks: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """One encoding per worker process and rank file (a token in base64 and its rank on each line)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )


def byte_round_trip(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the ids and of the bytes decoded from them.

    ``ids_sha256`` is over the decimal ids joined by commas. Null texts count as
    empty and have no ids. Special tokens are plain text. Every row gives a row,
    repeated ones too; other columns are ignored.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        for batch in batches:
            counts, numbers, texts = [], [], []
            for text in batch.column(1):
                count, joined, decoded = 0, hashlib.sha256(), hashlib.sha256()
                for part in text_parts(text.as_py()):
                    ids = encoding.encode_ordinary(part)
                    if ids:
                        joined.update(("," * bool(count) + ",".join(map(str, ids))).encode())
                        decoded.update(encoding.decode_bytes(ids))
                        count += len(ids)
                counts.append(count)
                numbers.append(joined.hexdigest())
                texts.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(numbers, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def documents_byte_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return byte_round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
