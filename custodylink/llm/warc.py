"""WARC archives as a table of payload chunks.

Writing: a payload that another page already has is stored once and referred to
(a revisit). A payload beyond one chunk is written as a segmented record: a
first segment and continuation records, so no writer or reader ever holds more
than one chunk of it. Spark writes the archives itself, one gzip file per task:
records end in an empty line, which is the writer's line separator.

Reading: the archives come back as rows of record id and chunk number, each with
the digest of the payload up to there. gzip files are read from start to end by
one task, so the digest runs along; lengths in the headers, not the separators,
decide where a payload ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodylink.session import work_dir

CHUNK = 1 << 20
MIN_SHARED = 100
END = "\r\n\r\n"
CHUNKS = (
    "record_id string, page_id string, record_type string, refers_to string, chunk_no int, chunk binary,"
    " bytes_so_far long, digest_so_far string, payload_bytes long, payload_digest string, last boolean"
)


def mark_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                  min_shared: int = MIN_SHARED) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``digest`` with ``first_id``: the page whose equal payload is stored, or null.

    Payloads under ``min_shared`` bytes are always stored. Rows repeated under
    the smallest id are each stored. A null id refers to the smallest id of its
    payload; where all ids are null, each row is stored.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col("url"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    # Only payloads that more than one page has take part in the join's other side.
    firsts = (
        rows.where(F.octet_length("payload") >= min_shared).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    )
    return rows.join(firsts, "digest", "left").withColumn(
        "first_id", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    )


def write_archives(marked: DataFrame, folder: str, chunk_bytes: int = CHUNK) -> None:
    """Write one record per row of ``mark_revisits`` to gzip WARC files in ``folder``, which must be new."""

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    size = F.octet_length("payload")
    revisit = F.col("first_id").isNotNull()
    stored = F.when(revisit, 0).otherwise(size)
    chunk = F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})")
    # An HTTP head tells the length of the whole payload, also where a revisit stores none.
    http = F.when(F.col("chunk_no") > 0, "").otherwise(F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END)
    ))
    # Line breaks in a URL would end its header.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    last = (F.col("chunk_no") + 1) * chunk_bytes >= stored
    segmented = stored > chunk_bytes
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(F.col("chunk_no") > 0, "continuation").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.when(F.col("chunk_no") > 0, F.concat(F.lit("<urn:segment:"), F.col("chunk_no"), F.lit(":"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))).otherwise(name(F.col("page_id")))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(segmented, F.concat(F.lit("WARC-Segment-Number: "), F.col("chunk_no") + 1)),
        F.when(segmented & (F.col("chunk_no") > 0), F.concat(F.lit("WARC-Segment-Origin-ID: "), name(F.col("page_id")))),
        F.when(segmented & last, F.concat(F.lit("WARC-Segment-Total-Length: "), stored)),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.octet_length("body")),
    )
    count = F.greatest(F.lit(1), F.ceil(stored / chunk_bytes)).cast("int")
    records = (
        marked.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumn("http", http)
        .withColumn("body", F.when(revisit, F.lit("").cast("binary")).otherwise(chunk))
        .select(F.concat(header.cast("binary"), F.lit(END).cast("binary"), F.col("http").cast("binary"), F.col("body")).cast("string").alias("value"))
    )
    records.write.option("lineSep", END).option("compression", "gzip").text(folder)


class RecordReader:
    """Turns the pieces of one archive, in order, into chunk rows.

    A piece is what lies between two empty lines. Memory holds one record, which
    the writer keeps to one chunk, and the running digest.
    """

    def __init__(self):
        self.header: dict[str, str] | None = None
        self.block: list[bytes] = []
        self.missing = 0
        self.overlap = 0
        self.origin: dict = {}

    def feed(self, piece: bytes) -> Iterator[dict]:
        piece, self.overlap = piece[self.overlap:], 0
        if self.header is None:
            if not piece.startswith(b"WARC/"):
                if piece:
                    raise ValueError("archive is damaged: a record does not start where the one before it ends")
                return
            self.header = _fields(piece)
            self.block, self.missing = [], int(self.header["content-length"])
            if self.missing:
                return
            piece = b""
        self.block.append(piece)
        self.missing -= len(piece)
        if self.missing > 0:
            # The separator belonged to the payload, or its first bytes did: a
            # payload may end in a line break. The next piece then starts with
            # the rest of the record's own separator.
            own = END.encode()[:self.missing]
            self.block.append(own)
            self.missing -= len(own)
            if self.missing > 0:
                return
            self.overlap = len(own) % len(END)
        yield self._row(b"".join(self.block))
        self.header = None

    def _row(self, block: bytes) -> dict:
        header = self.header
        number = int(header.get("warc-segment-number", 1))
        if number == 1:
            http, _, chunk = block.partition(END.encode())
            self.origin = {
                "record_id": header["warc-record-id"], "page_id": _page(header["warc-record-id"]),
                "record_type": header["warc-type"], "refers_to": _page(header.get("warc-refers-to")),
                "payload_bytes": int(_fields(http)["content-length"]),
                "payload_digest": header["warc-payload-digest"].removeprefix("sha256:"),
            }
            self.digest, self.size = hashlib.sha256(), 0
        else:
            chunk = block
            if header["warc-segment-origin-id"] != self.origin.get("record_id"):
                raise ValueError("archive is damaged: a continuation does not follow its record")
        self.digest.update(chunk)
        self.size += len(chunk)
        return self.origin | {
            "chunk_no": number - 1, "chunk": chunk, "bytes_so_far": self.size, "digest_so_far": self.digest.copy().hexdigest(),
            "last": "warc-segment-number" not in header or "warc-segment-total-length" in header,
        }


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {key.lower(): value for key, _, value in (line.partition(": ") for line in lines)}


def _page(record_id: str | None) -> str | None:
    return record_id.removeprefix("<urn:page:").removesuffix(">") or None if record_id else None


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of the archives in ``folder``: one row per record and chunk (a revisit has one empty chunk)."""
    pieces = (
        spark.read.option("lineSep", END).text(folder)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    )
    schema = pa.schema([
        ("record_id", pa.string()), ("page_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
        ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()),
    ])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, reader = None, RecordReader()
        for batch in batches:
            rows, held = [], 0
            for name, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name != file:
                    file, reader = name, RecordReader()
                for row in reader.feed(piece.as_py()):
                    rows.append(row)
                    held += len(row["chunk"])
                if held > 16 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return pieces.mapInArrow(chunks, CHUNKS)


def archive_summary(chunks: DataFrame) -> DataFrame:
    """One row per record, with the digest computed from the chunks checked against the one stored.

    A record whose payload does not give its stored digest raises an error.
    """
    whole = (F.col("record_type") == "revisit") | (
        (F.col("digest_so_far") == F.col("payload_digest")) & (F.col("bytes_so_far") == F.col("payload_bytes"))
    )
    digest = F.when(whole, F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest: "), F.col("record_id")))
    )
    return chunks.where("last").select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def pages_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and say what each record holds."""
    archives = work_dir(spark, "warc")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archives(mark_revisits(pages), archives)
    return archive_summary(read_chunks(spark, archives)).withColumns(
        {"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")}
    )
