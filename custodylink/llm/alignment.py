"""Which tokens of two vocabularies stand for each other, counted over a corpus.

Both tokenizers read the same bytes. Where a token of each ends at the same
byte, the two are linked. How good a link is depends on how often the corpus
links the same two ids, which no single document can tell, so counting runs
outside memory:

1. Each task encodes documents and stores runs: the links of some documents, and
   how often the run holds each pair of ids, sorted with the second vocabulary's
   id first and dealt into parts by that id.
2. Per part, a heap merges all runs in order. One id's pairs arrive together, so
   their sums and the highest of them are known before the next id comes.
3. The sums go back to the runs, which add them up for their documents.

Only pairs are exchanged, once for each run, never one row per link or document.
So an id that stands in every document costs no more than any other.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custodylink.llm.byte_ranks import PATTERN
from custodylink.llm.vocabulary import byte_symbols, tokenizer_bytes, tokenizer_file
from custodylink.session import materialize, work_dir

# Links in a run, parts of the second vocabulary's ids, and runs that one task merges at a time.
RUN = 1 << 20
PARTS = 256
FAN_IN = 512
# Both tokenizers start a new token at a single space between two words.
CUT = re.compile(r"(?<=\S) (?=\S)")
BLOCK = 1 << 18

DOCUMENT = pa.struct([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
])
SLICE = pa.struct([("part", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())])
RUNS = pa.schema([("run", pa.int64()), ("documents", pa.list_(DOCUMENT)), ("links", pa.binary()), ("slices", pa.list_(SLICE))])
STORED = (
    "run long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, groups_sha256: string>>, links binary, "
    "slices array<struct<part: int, pairs: binary, counts: binary>>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _pack(values: np.ndarray, kind: str = "<i8") -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpack(data: bytes, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


class Aligner:
    """Tokens of a text by both vocabularies, side by side."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        tokens = {
            bytes(byte_of[symbol] for symbol in token): number
            for token, number in json.loads(byte_spec)["model"]["vocab"].items() if set(token) <= byte_of.keys()
        }
        # Ids follow the merges, so they serve as ranks.
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, number in tokens.items():
            self.a_bytes[number] = token
        self.b_bytes = pieces
        self.a_length, self.b_length = (np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes))
        # Every id in writing, after each of the signs that can stand before it.
        self.signs = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [b"%c%d" % (sign, number) for sign in b",|;" for number in range(self.signs)]

    def _block(self, text: str) -> tuple[bytes, np.ndarray, int, int] | None:
        """Written groups, the pair of every link and numbers of tokens of some words, with a space before them.

        None if a vocabulary doesn't give the text's bytes back.
        """
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text, num_threads=1)
        data = f" {text}".encode()
        if self.a.decode_bytes(a) != data or b"".join([self.b_bytes[i] for i in b]) != data:
            return None
        a, b = np.array(a), np.array(b)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        at = np.searchsorted(b_end, a_end)
        last_a = np.flatnonzero(b_end[at] == a_end)
        last_b = at[last_a]
        # Groups in order: first the tokens of A, then those of B.
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = a
        order[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = b
        starts = (last_a + 1 - n_a) + (last_b + 1 - n_b)
        order[starts] += 2 * self.signs
        order[starts + n_a] += self.signs
        written = b"".join([self.written[i] for i in order.tolist()])
        return written, b[last_b] % PARTS << 48 | b[last_b] << 24 | a[last_a], len(a), len(b)

    def align(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """Numbers of tokens, hash of the written groups, and the pair of every link."""
        n_a, n_b, written, pairs, start = 0, 0, hashlib.sha256(), [], 0 if text else None
        while start is not None:
            cut = CUT.search(text, start + BLOCK)
            block = self._block(text[start:cut.start() if cut else len(text)])
            if block is None:
                return 0, 0, "", np.empty(0, np.int64)
            written.update(block[0] if pairs else block[0][1:])
            pairs.append(block[1])
            n_a, n_b, start = n_a + block[2], n_b + block[3], cut.end() if cut else None
        return n_a, n_b, written.hexdigest() if pairs else "", np.concatenate([*pairs, np.empty(0, np.int64)])


@lru_cache(maxsize=2)
def aligner(byte_spec: str, piece_model: bytes) -> Aligner:
    """One aligner per worker process and pair of files."""
    return Aligner(byte_spec, piece_model)


def _run(number: int, documents: list[dict], links: list[np.ndarray]) -> pa.RecordBatch:
    """A run as one row. Its links are stored as places in its sorted pairs."""
    pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    parts, starts = np.unique(pairs >> 48, return_index=True)
    slices = [
        {"part": int(part), "pairs": _pack(own), "counts": _pack(held)}
        for part, own, held in zip(parts, np.split(pairs, starts[1:]), np.split(counts, starts[1:]))
    ]
    return pa.RecordBatch.from_pylist([{"run": number, "documents": documents, "links": _pack(places, "<i4"), "slices": slices}], RUNS)


def write_runs(docs: DataFrame, folder: str, byte_spec: str, piece_model: bytes) -> None:
    """Encode every document with both vocabularies and store the runs in ``folder``, which must be new."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, number = aligner(byte_spec, piece_model), TaskContext.get().partitionId() << 32
        documents, links, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_a, n_b, written, pairs = table.align(text.as_py())
                documents.append({"doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": len(pairs), "groups_sha256": written})
                links.append(pairs)
                held += len(pairs)
                if held >= RUN:
                    yield _run(number, documents, links)
                    documents, links, held, number = [], [], 0, number + 1
        if documents:
            yield _run(number, documents, links)

    docs.mapInArrow(encode, STORED).write.parquet(folder)


def merge_slices(slices: pa.Table) -> pa.Table:
    """Add up the pairs of one part over all given runs."""

    def by_id(row: int, pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        starts = np.flatnonzero(np.diff(pairs >> 24, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(pairs)]):
            yield pairs[start] >> 24, row, pairs[start:end], counts[start:end]

    runs = [by_id(row, _unpack(pairs), _unpack(counts)) for row, (pairs, counts) in enumerate(zip(
        slices["pairs"].to_pylist(), slices["counts"].to_pylist()))]
    pairs, sums = [], []
    for _, same in groupby(heapq.merge(*runs), itemgetter(0)):
        same = list(same)
        own, places = np.unique(np.concatenate([one[2] for one in same]), return_inverse=True)
        total = np.zeros(len(own), np.int64)
        np.add.at(total, places, np.concatenate([one[3] for one in same]))
        pairs.append(own)
        sums.append(total)
    return pa.table({
        "part": slices["part"][:1], "run": pa.array([-1], pa.int64()),
        "pairs": pa.array([_pack(np.concatenate(pairs))]), "counts": pa.array([_pack(np.concatenate(sums))]),
    })


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run's slice, the corpus counts of its pairs and whether each is its id's highest."""
    pairs = counts = best = np.empty(0, np.int64)
    for batch in batches:
        rows = []
        for part, run, own, held in zip(*(column.to_pylist() for column in batch.columns)):
            own = _unpack(own)
            if run < 0:  # the part's sums come before its runs
                pairs, counts = own, _unpack(held)
                starts = np.flatnonzero(np.diff(pairs >> 24, prepend=-1))
                highest = np.maximum.reduceat(counts, starts)
                best = counts == np.repeat(highest, np.diff(starts, append=len(pairs)))
            else:
                places = np.searchsorted(pairs, own)
                rows.append({"run": run, "part": part, "counts": _pack(counts[places]), "best": _pack(best[places], "?")})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("run", pa.int64()), ("part", pa.int32()), ("counts", pa.binary()), ("best", pa.binary())]))


def _settle(run: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up the counts of each document's links."""
    answers = answers.sort_by("part")
    places = _unpack(run["links"][0].as_py(), "<i4")
    documents = pa.Table.from_pylist(run["documents"][0].as_py(), pa.schema(list(DOCUMENT)))
    ends = np.cumsum(documents["n_groups"].to_numpy())

    def per_document(column: str, kind: str) -> pa.Array:
        values = np.concatenate([np.empty(0, kind), *(_unpack(one, kind) for one in answers[column].to_pylist())])
        sums = np.append(0, np.cumsum(values[places], dtype=np.int64))
        return pa.array(np.diff(sums[ends], prepend=0))

    return pa.table({
        "doc_id": documents["doc_id"], "n_a": documents["n_a"], "n_b": documents["n_b"], "n_groups": documents["n_groups"],
        "n_links": documents["n_groups"], "n_best": per_document("best", "?"), "count_sum": per_document("counts", "<i8"),
        "groups_sha256": documents["groups_sha256"],
    })


def align_vocabularies(docs: DataFrame, byte_spec: str, piece_model: bytes, id_col: str = "doc_id",
                       text_col: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """How the tokens of every document link two vocabularies.

    ``byte_spec`` is a byte-level BPE file (A), ``piece_model`` one with pieces
    (B); A reads a space before the text, as B adds one. Returns ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    that no other of their B id outdoes in the corpus), ``count_sum`` (corpus
    counts of the links' pairs) and ``groups_sha256`` over ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that a vocabulary can't give back (B writes
    U+2581 for a space), have no tokens: zeros and an empty string. Repeated rows
    each count and give a row. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "alignment")
    write_runs(docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))), folder, byte_spec, piece_model)
    runs = spark.read.parquet(folder)
    slices = runs.select("run", F.inline("slices")).select("part", "run", "pairs", "counts")
    merged, left = slices, runs.count()
    while True:
        # One task holds the slices of about ``fan_in`` runs; more are merged in several rounds.
        left = -(-left // fan_in)
        merged = merged.groupBy("part", F.pmod(F.xxhash64("run", "pairs"), F.lit(max(left, 1)))).applyInArrow(
            merge_slices, "part int, run long, pairs binary, counts binary"
        )
        if left <= 1:
            break
        merged = materialize(merged)
    answers = merged.unionByName(slices).repartition("part").sortWithinPartitions("part", "run").mapInArrow(
        _answer, "run long, part int, counts binary, best binary"
    )
    return runs.select("run", "documents", "links").groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(_settle, RESULT)


def documents_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary over all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_vocabularies(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model"))
