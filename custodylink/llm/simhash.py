"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint is cut into segments, so few that two fingerprints within the
maximum distance differ in at most one bit of some segment. Each fingerprint is
stored once under every segment's value and looked up under that value and
under every value reached by setting one of its zero bits: of two values that
differ in one bit, exactly one has a zero there, so each pair is found from one
side. The full distance is checked on every pair found.

Copies collapse to one row per distinct fingerprint before any lookup, and
links join distinct fingerprints only. Rows with one fingerprint, however many,
never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.llm.words import shingle_hashes
from custodylink.operators.components import component_roots
from custodylink.session import materialize

BITS = 64


def simhash(text: str | None, width: int = 3) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; 0 for a text without words."""
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    for hashes in shingle_hashes((text or "").encode().lower(), width):
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer (null text: as the empty text)."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, width) for text in texts], dtype="int64")

    return hashed(text)


def similar_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``fingerprint`` values at most ``max_distance`` bits apart."""
    count = max_distance // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    segments = F.array(*[
        F.struct(
            F.lit(i).alias("segment"),
            F.lit(high - low).alias("width"),
            F.expr(f"shiftrightunsigned(fingerprint, {low}) & {(1 << (high - low)) - 1 if high - low < 64 else -1}L").alias("value"),
        )
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ])
    cut = distinct.select("fingerprint", F.inline(segments))
    stored = cut.select("segment", F.col("value").alias("key"), F.col("fingerprint").alias("b"))
    ball = F.expr(
        "concat(array(value), transform(filter(sequence(0, width - 1), i -> (shiftrightunsigned(value, i) & 1L) = 0),"
        " i -> value | shiftleft(1L, i)))"
    )
    looked_up = cut.select("segment", F.explode(ball).alias("key"), "value", F.col("fingerprint").alias("a"))
    return (
        looked_up.join(stored, ["segment", "key"])
        .where((F.col("key") != F.col("value")) | (F.col("a") < F.col("b")))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint``, ``component`` and ``component_id`` for every row.

    ``component`` is the smallest fingerprint of the group and names it even
    where ids are null or repeated. ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits. Null texts count as empty; all texts
    without words share the fingerprint zero and are linked like any other.
    Repeated rows and ids stay, each with its own result; a null id is never
    the smallest unless its component has no other. ``text_key`` is a hash of
    the text that tells rows with a repeated id apart. Other columns are
    ignored. An empty table gives an empty result.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), fingerprint(F.col(text_col), width).alias("fingerprint")
    ))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(similar_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = materialize(rooted.join(smallest, "root").select(
        "fingerprint", F.col("root").alias("component"), "component_id"
    ))
    return rows.join(classes, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Of repeated rows one stays. Columns are unchanged.
    """
    groups = near_duplicates(docs, width=width, max_distance=max_distance)
    kept = materialize(
        groups.groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    )
    repeated = materialize(
        groups.groupBy("doc_id", "text_key").count().where("count > 1")
        .select(F.col("doc_id").alias("again_id"), F.col("text_key").alias("again_key"))
    )
    here = docs.join(
        kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_key")), "left_semi"
    )
    again = F.col("doc_id").eqNullSafe(F.col("again_id")) & (F.xxhash64("text") == F.col("again_key"))
    once = here.join(repeated, again, "left_anti")
    return once.unionByName(here.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def documents_near_duplicates(spark, folder: str) -> DataFrame:
    """SimHash groups of every document: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
