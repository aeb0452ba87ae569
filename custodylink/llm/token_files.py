"""Token ids of a corpus in files, packed and in document order.

A row holds one document: its ids packed by Simple-8b, the first word of every
block, and how many ids come before it in its file part. Parts follow each
other in id order, so a reader finds any document's place in the whole stream
from the parts' sizes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodylink.llm import simple8b
from custodylink.llm.vocabulary import tokenizer_file, word_encoder
from custodylink.session import work_dir

END_ID = 2
STORED = "doc_id long, before long, n_tokens long, words binary, blocks array<int>, escaped binary"
AT_ONCE = 1 << 20


def write_tokens(docs: DataFrame, folder: str, spec: str, end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every document, add ``end_id`` and write the ids to ``folder``, which must be new.

    Documents follow each other by id, null ids first; rows of one id by text.
    A null text is stored as ``end_id`` alone. Other columns are ignored.
    """
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = word_encoder(spec), 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            doc_ids, ids, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(np.concatenate([encoder.encode(text.as_py()), end]))
                held += len(ids[-1])
                if held >= AT_ONCE:
                    yield _stored(doc_ids, ids, before)
                    doc_ids, ids, before, held = [], [], before + held, 0
            if ids:
                yield _stored(doc_ids, ids, before)
                before += held

    ordered.mapInArrow(encode, STORED).withColumn("part", F.spark_partition_id()).write.parquet(folder)


def _stored(doc_ids: list, ids: list[np.ndarray], before: int) -> pa.RecordBatch:
    lengths = np.array([len(one) for one in ids])
    words, first_words, escaped = simple8b.pack(np.concatenate(ids), simple8b.block_ends(lengths))
    blocks = np.cumsum(-(-lengths // simple8b.BLOCK))
    cuts = np.append(first_words, len(words))[np.append(0, blocks)]
    # Escapes are numbered within the batch; each document keeps its own.
    escapes = np.searchsorted(np.flatnonzero(words >> np.uint64(60) == 0), cuts)
    columns = [
        pa.array(doc_ids, pa.int64()), pa.array(before + np.cumsum(lengths) - lengths), pa.array(lengths), _slices(words, cuts),
        pa.ListArray.from_arrays(
            pa.array(np.append(0, blocks), pa.int32()), pa.array(first_words - np.repeat(cuts[:-1], np.diff(blocks, prepend=0)), pa.int32())
        ),
        _slices(escaped, escapes),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "before", "n_tokens", "words", "blocks", "escaped"])


def _slices(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value per stretch of 64-bit words between the cuts."""
    data = [pa.py_buffer((8 * cuts).astype(np.int32)), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, *data])


def read_ids(rows: list[dict]) -> list[np.ndarray]:
    """The ids of stored documents, decoded together."""
    words = np.frombuffer(b"".join(row["words"] for row in rows), np.uint64)
    escaped = np.frombuffer(b"".join(row["escaped"] for row in rows), np.uint64)
    return np.split(simple8b.unpack(words, escaped), np.cumsum([row["n_tokens"] for row in rows])[:-1])


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` from the files."""
    stored = spark.read.parquet(folder)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file part, so one task can sum them and every task hold them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("n_tokens").to_numpy())
            cuts = np.searchsorted(sizes, np.arange(AT_ONCE, (sizes[-1] if len(sizes) else 0) + AT_ONCE, AT_ONCE), "right")
            for low, high in zip([0, *cuts], [*cuts, len(sizes)]):
                if high > low:
                    rows = batch.slice(low, high - low).to_pylist()
                    sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in read_ids(rows)]
                    yield pa.RecordBatch.from_pylist([
                        {"part": row["part"], "doc_id": row["doc_id"], "before": row["before"], "n_tokens": row["n_tokens"], "ids_crc32": crc}
                        for row, crc in zip(rows, sums)
                    ], pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))

    read = stored.mapInArrow(check, "part int, doc_id long, before long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def documents_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to packed files and read their places and checksums back."""
    files = work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), files, tokenizer_file("byte_bpe_50k.json"))
    return read_positions(spark, files)
