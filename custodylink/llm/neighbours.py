"""Compare every document with its edited text and with the next document.

Documents are dealt into ranges of their id. The first document of each range
is copied to the range before it, so every document meets its successor without
a global order in one task and every text is shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodylink.llm.minhash import likeness, pack, sketch

RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """``range``, ``following``, ``doc_id`` and ``text``: each range in order, then its successor (``following``)."""
    share = [i / ranges for i in range(1, ranges)]
    row = docs.agg(F.min("doc_id").alias("low"), F.percentile_approx("doc_id", share, 10000).alias("cuts")).first()
    starts = sorted({row["low"], *(row["cuts"] or [])} - {None})
    if not starts:
        return docs.select(F.lit(0).alias("range"), F.lit(False).alias("following"), "doc_id", "text")
    bounds = F.array(*[F.lit(start).cast("long") for start in starts])
    own = F.when(F.col("doc_id").isNull(), len(starts) - 1).otherwise(
        F.size(F.filter(bounds, lambda start: start <= F.col("doc_id"))) - 1
    )
    dealt = docs.select("doc_id", "text", own.alias("own"))
    before = F.pmod(F.col("own") - 1, F.lit(len(starts)))
    starts_range = F.coalesce(F.col("doc_id") == F.get(bounds, F.col("own")), F.lit(False))
    places = F.when(
        starts_range,
        F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("following")),
                F.struct(before.alias("range"), F.lit(True).alias("following"))),
    ).otherwise(F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("following"))))
    return dealt.select(F.inline(places), "doc_id", "text")


def compare_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The edited text has its second half replaced by as many characters from the
    start of the next document (by id; rows of one id by text, null ids last;
    after the last comes the first). Null texts count as empty. A table with one
    row compares it with itself.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = in_ranges(rows, ranges).repartition("range").sortWithinPartitions(
        "range", "following", F.col("doc_id").asc_nulls_last(), "text"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        range_no, first, held, done = None, None, None, False
        for batch in batches:
            for now, following, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if now != range_no:
                    if held and not done:
                        out.append(_compared(held, first))
                    range_no, first, held, done = now, None, None, False
                if done:
                    continue
                current = (doc_id, text, sketch(text))
                if held:
                    out.append(_compared(held, current))
                first, held, done = first or current, current, following
            if out:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if held and not done:
            yield pa.RecordBatch.from_pylist([_compared(held, first)])

    return ordered.mapInArrow(compare, RESULT)


def _compared(document: tuple, following: tuple) -> dict:
    doc_id, text, own = document
    half = len(text) // 2
    edited = text[:len(text) - half] + following[1][:half]
    changed = sketch(edited)
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": pack(own), "edited_fingerprint": pack(changed),
        "near_edited": likeness(own, changed), "near_next": likeness(own, following[2]),
    }


def documents_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprint every document and its edited text and compare both with it."""
    return compare_neighbours(spark.read.parquet(f"{folder}/documents.parquet"))
