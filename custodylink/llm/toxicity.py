"""Toxicity by a weighted lexicon.

Text is folded first: look-alike letters and digits become the letters they
stand for, invisible characters go, everything else separates words. The
lexicon holds words and word beginnings that are far more frequent in documents
labelled toxic, each weighted by its log-odds. An Aho-Corasick automaton finds
all of them in one pass. Words inside an exception phrase, given or learned from
clean documents, do not count, and a document's sum is set against its length.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digits, signs, Cyrillic and Greek letters that are read as a Latin letter.
LOOKALIKES = dict(zip("013457@$аеорсухіјѕԁαεικνορτυχ", "oieastasaeopcyxijsdaeikvoptux", strict=True))
# Harmless phrases around words that are insults elsewhere; more are learned.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clown car", "scum line", "idiot proof", "stupid question")
STEMS = (4, 5, 6)
THRESHOLD = 0.7


class _Folding(dict):
    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = LOOKALIKES.get(char, char)
        folded = char if char.isalpha() else "" if unicodedata.category(char[0]) in ("Cf", "Mn") else " "
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> list[str]:
    """The words of a text after folding."""
    return (text or "").translate(_FOLDING).split()


def _patterns(word: str) -> list[str]:
    """A word between spaces, and its beginnings after a space."""
    return [f" {word} ", *(f" {word[:n]}" for n in STEMS if len(word) > n)]


def count_terms(labelled: DataFrame) -> DataFrame:
    """Documents with each pattern by label, from ``text`` and ``toxic``.

    ``contexts`` has one of 64 bits set for each following word, so a passage
    that copies share does not pass for a widespread word. The empty pattern
    counts all documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, seen = fold(text), {"": 0}
                for word, following in zip(words, [*words[1:], ""]):
                    bit = 1 << crc32(following.encode()) % 63
                    for pattern in _patterns(word):
                        seen[pattern] = seen.get(pattern, 0) | bit
                for pattern, bits in seen.items():
                    row = counts.setdefault(pattern, [0, 0, 0])
                    row[0 if toxic else 1] += 1
                    row[2] |= bits if toxic else 0
            toxic, clean, bits = np.array(list(counts.values()), np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(toxic), pa.array(clean), pa.array(bits)],
                                             ["pattern", "toxic", "clean", "contexts"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "pattern string, toxic long, clean long, contexts long")
    return counted.groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_or("contexts").alias("contexts"))


def labelled_texts(docs: DataFrame, labels: DataFrame, train_rows: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``train_rows`` labelled documents, those with the smallest hashes of their id.

    Null labels and ids are ignored; of contradicting labels the toxic one holds.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def learn_lexicon(labelled: DataFrame, min_contexts: int = 3, min_share: float = 0.005) -> dict[str, float]:
    """Weights of patterns, learned from ``text`` and ``toxic``.

    A pattern must occur in ``min_share`` of the toxic documents, which bounds
    the lexicon, in ``min_contexts`` different contexts, and at least fifty times
    as often as in the clean ones. Without toxic or clean documents the lexicon
    is empty.
    """
    counts = count_terms(labelled).persist()
    total = counts.where("pattern = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        counts.unpersist()
        return {}
    weight = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (total["clean"] + 1))
    support = max(3, min_share * total["toxic"])
    rows = (
        counts.where((F.col("pattern") != "") & (F.bit_count("contexts") >= min_contexts) & (F.col("toxic") >= support))
        .select("pattern", weight.alias("weight")).where(F.col("weight") >= math.log(50)).collect()
    )
    counts.unpersist()
    return {row["pattern"]: row["weight"] for row in rows}


def learn_exceptions(labelled: DataFrame, lexicon: dict[str, float], min_contexts: int = 3) -> tuple[str, ...]:
    """Harmless phrases of two words, at least one of them in the lexicon.

    No toxic document has such a phrase, and clean ones have it between
    ``min_contexts`` different pairs of words, so copies of one passage don't
    count as several. Words of the lexicon are rare in clean documents, so the
    phrases are few.
    """

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], int] = {}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = fold(text)
                listed = {word for word in set(words) if any(pattern in lexicon for pattern in _patterns(word))}
                for at, pair in enumerate(zip(words, words[1:])):
                    if not listed.isdisjoint(pair):
                        around = " ".join(words[max(0, at - 1):at] + ["-"] + words[at + 2:at + 3])
                        key = (" ".join(pair), int(toxic))
                        found[key] = found.get(key, 0) | 1 << crc32(around.encode()) % 63
            yield pa.RecordBatch.from_pylist(
                [{"phrase": phrase, "toxic": toxic, "contexts": bits} for (phrase, toxic), bits in found.items()],
                pa.schema([("phrase", pa.string()), ("toxic", pa.int64()), ("contexts", pa.int64())]),
            )

    found = labelled.select("text", "toxic").mapInArrow(phrases, "phrase string, toxic long, contexts long")
    clean = found.groupBy("phrase").agg(F.max("toxic").alias("toxic"), F.bit_or("contexts").alias("contexts"))
    rows = clean.where((F.col("toxic") == 0) & (F.bit_count("contexts") >= min_contexts)).select("phrase").collect()
    return tuple(sorted(row["phrase"] for row in rows))


@lru_cache(maxsize=2)
def _automaton(lexicon: tuple, exceptions: tuple) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, weight in lexicon:
        automaton.add_word(pattern, (len(pattern), weight))
    for phrase in exceptions:
        pattern = f" {' '.join(fold(phrase))} "
        automaton.add_word(pattern, (len(pattern), None))
    automaton.make_automaton()
    return automaton


def toxicity(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Score from 0 to 1. A text without words of the lexicon gets the lowest score."""
    words = fold(text)
    found: dict[int, float] = {}
    exempt: list[tuple[int, int]] = []
    if len(automaton):
        for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight is None:
                exempt.append((start, end))
            else:
                # A word and its beginnings start at the same place and count once.
                found[start] = max(found.get(start, 0.0), weight)
    # An exception covers a word if one that starts before it reaches beyond it.
    exempt.sort()
    starts, reach = [a for a, _ in exempt], [0, *accumulate((b for _, b in exempt), max)]
    total = sum(w for start, w in found.items() if start >= reach[bisect_right(starts, start)])
    return 1 / (1 + math.exp(min(50.0, 5 - 2 * total / math.log10(10 + len(words)))))


def toxicity_score(text: Column, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> Column:
    """The score of a text column; null texts score as empty ones."""
    entries = tuple(sorted(lexicon.items()))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(entries, exceptions)
        for texts in batches:
            yield pd.Series([toxicity(text, automaton) for text in texts], dtype="float64")

    return score(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The toxicity of ``text``, by a lexicon and exceptions learned from the labels that are not held out."""
    labelled = labelled_texts(docs, labels.where(~held_out())).persist()
    lexicon = learn_lexicon(labelled)
    exceptions = learn_exceptions(labelled, lexicon) if lexicon else ()
    labelled.unpersist()
    return toxicity_score(F.col("text"), lexicon, EXCEPTIONS + exceptions)


def documents_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document, with the fold it belongs to."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), document_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
