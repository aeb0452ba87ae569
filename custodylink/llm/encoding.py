"""Encode a corpus with the streaming transducer and decode it again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodylink.llm.transducer import transducer
from custodylink.llm.vocabulary import tokenizer_file


def round_trip(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the ids and of the text decoded from them.

    ``ids_sha256`` is over the decimal ids joined by spaces. Null texts count as
    empty and have no ids. Every row gives a row; other columns are ignored.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = transducer(spec)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                count, numbers, decoded, decoder = 0, hashlib.sha256(), hashlib.sha256(), table.decoder()
                for block in table.encode(text.as_py()):
                    ids = block.tolist()
                    if ids:
                        numbers.update((" " * bool(count) + " ".join(map(str, ids))).encode())
                        decoded.update(decoder.feed(ids).encode())
                        count += len(ids)
                rows.append({"doc_id": doc_id, "n_tokens": count, "ids_sha256": numbers.hexdigest(), "decoded_sha256": decoded.hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())
            ]))

    return docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``ids`` of every row; null texts have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = transducer(spec)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = [np.concatenate([np.empty(0, "<u4"), *table.encode(text.as_py() or "")]).astype(np.int32) for text in part.column(3)]
                lengths = pa.array([len(one) for one in ids], pa.int64())
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], lengths, lists], ["doc_id", "lang", "source", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInArrow(
        encode, "doc_id long, lang string, source string, n_tokens long, ids array<int>"
    )


def documents_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the word-end BPE vocabulary."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
