"""Prepare a document corpus for training: each stage works on what the one before it kept.

Toxic documents go, one document of each near-duplicate group stays, secrets are
replaced in the text, sources are brought to their target shares, and the rest is
encoded. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodylink.llm.credentials import redact_secrets
from custodylink.llm.encoding import encode_documents
from custodylink.llm.mixing import repeat_to_mix
from custodylink.llm.simhash import drop_near_duplicates
from custodylink.llm.toxicity import THRESHOLD, document_score
from custodylink.llm.vocabulary import tokenizer_file
from custodylink.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the lexicon comes from ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.where(document_score(docs, labels) < THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return repeat_to_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("secret_scans", hide_secrets),
    ("mix_sources", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents``, each result written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        kept = work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
