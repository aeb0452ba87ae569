"""Credentials in text, judged by how many owners hold the same value.

Every candidate value is hashed and counted over distinct repositories and
owners of the whole corpus. A value that many owners hold is a copied example
(a key from a tutorial); one that few hold looks like a live credential of
theirs. Everything runs as built-in column expressions: spans come from the
lengths of the pieces between matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.session import materialize

# What each kind looks like. Access keys and hexadecimal runs are whole runs of
# their characters, so their least length is part of the pattern; an assignment
# that is too short still uses up its text, so its length is checked afterwards.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
RUN = r"[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "token")
MIN_VALUE = 12
# Matches that are placed together.
BLOCK = 128
# A value held by at least this many owners is a copied example.
EXAMPLE_OWNERS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Array of spans: ``start``, ``kind_no``, ``end``, ``value_start`` (0-based code points, end exclusive) and ``value``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    # The text between matches: one piece more than there are matches.
    between = F.split(text, pattern, -1)
    empty = F.expr("cast(array() as array<struct<start:int,kind_no:int,end:int,value_start:int,value:string>>)")
    steps = F.arrays_zip(between.alias("gap"), found.alias("hit"), values.alias("value"))

    def length(step: Column) -> Column:
        return F.length(step["gap"]) + F.coalesce(F.length(step["hit"]), F.lit(0))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.length(step["hit"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"),
            (end - F.length(step["value"])).alias("value_start"), step["value"].alias("value"),
        )
        return F.when(step["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        )

    def placed(blocks: Column) -> Column:
        """Spans block by block: adding to a list copies it, so no list may grow with the text."""
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda at, step: at + length(step)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda ats, size: F.concat(ats, F.array(F.element_at(ats, -1) + size)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda block, start: F.aggregate(
            block, F.struct(start.alias("at"), empty.alias("spans")), add, lambda state: state["spans"]
        )))

    def blocks(steps: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(steps, i * BLOCK + 1, BLOCK))

    spans = _let(_let(steps, blocks), placed)
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(empty)


def candidate_spans(text: Column) -> Column:
    """All spans of a text, by start and then kind.

    Base kinds are assignments with a value of at least 12 characters, access
    keys and hexadecimal runs. ``token`` adds runs of 20 characters or more that
    mix capitals, small letters and digits and touch no base span.
    """
    text = F.coalesce(text, F.lit(""))
    base = F.concat(
        F.filter(_spans(text, ASSIGN, "assign", 2), lambda s: F.length(s["value"]) >= MIN_VALUE),
        _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"),
    )
    mixed = F.filter(
        _spans(text, RUN, "token"),
        lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[0-9]"),
    )

    def with_tokens(known: Column) -> Column:
        apart = F.filter(mixed, lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"])))
        return F.array_sort(F.concat(known, apart))

    return _let(base, with_tokens)


def _key(docs: DataFrame, *cols: str) -> Column:
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def find_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Spans of every row and how widely each value is held.

    Returns ``repository``, ``row_key`` (a hash of repository, owner and text)
    and ``spans``, an array of ``start``, ``kind``, ``end``, ``value_start``,
    ``owners`` and ``repositories`` (how many hold the value) and ``shared``.
    ``shared`` marks copied examples and goes by owners alone, as one owner may
    keep a live value in many repositories. A span of kind ``token`` is
    kept only where it looks live; base spans always stay. Null texts have no
    spans; a null owner counts as one owner of its own. Repeated rows each give
    their result and count once. Values leave this function as hashes only in
    the counts, never in the result.
    """
    spans = F.transform(
        candidate_spans(F.col(text_col)),
        lambda s: F.struct(
            s["start"].alias("start"), s["kind_no"].alias("kind_no"), s["end"].alias("end"),
            s["value_start"].alias("value_start"), F.xxhash64(s["value"]).alias("value_hash"),
        ),
    )
    found = materialize(docs.select(
        F.col(repository_col).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        _key(docs, repository_col, owner_col, text_col).alias("row_key"), spans.alias("spans"),
    ))
    held = found.select("row_key", "repository", "owner", F.explode("spans.value_hash").alias("value_hash"))
    # Distinct owners are counted in two grouped steps, so a value found in a
    # large share of all rows is reduced before every shuffle.
    frequency = (
        held.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("n"))
        .groupBy("value_hash", "owner").agg(F.sum("n").alias("repositories"))
        .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    # Most values stand in one repository; only the others need their counts looked up.
    of_row = (
        held.select("row_key", "value_hash").join(frequency.where("repositories > 1"), "value_hash")
        .groupBy("row_key").agg(F.map_from_entries(
            F.collect_set(F.struct("value_hash", F.struct("owners", "repositories").alias("held")))
        ).alias("holders"))
    )
    once = F.struct(F.lit(1).cast("long").alias("owners"), F.lit(1).cast("long").alias("repositories"))
    counted = F.transform("spans", lambda s: F.struct(
        s.alias("span"), F.coalesce(F.element_at("holders", s["value_hash"]), once).alias("held")
    ))
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    judged = F.transform(counted, lambda s: F.struct(
        s["span"]["start"].alias("start"), F.get(kinds, s["span"]["kind_no"]).alias("kind"), s["span"]["end"].alias("end"),
        s["span"]["value_start"].alias("value_start"), s["held"]["owners"].alias("owners"),
        s["held"]["repositories"].alias("repositories"), (s["held"]["owners"] >= example_owners).alias("shared"),
    ))
    return found.join(of_row, "row_key", "left").select(
        "repository", "row_key",
        F.filter(judged, lambda s: (s["kind"] != "token") | ~s["shared"]).alias("spans"),
    )


def redact_secrets(docs: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``docs`` with every live-looking value replaced by ``<secret>`` and ``n_chars`` brought up to date.

    Copied examples get ``<example>``: they are public, yet training on them
    teaches keys. Columns and rows stay as they were; texts without spans too.
    """
    found = (
        find_secrets(docs, example_owners=example_owners).where(F.size("spans") > 0)
        .dropDuplicates(["row_key"]).select("row_key", "spans")
    )

    def write(text: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

        def step(state: Column, s: Column) -> Column:
            gap = F.substring(text, state["at"] + 1, F.greatest(s["value_start"] - state["at"], F.lit(0)))
            mark = F.when(s["shared"], F.lit("<example>")).otherwise(F.lit("<secret>"))
            # A span inside one already replaced adds no second mark.
            mark = F.when(s["value_start"] < state["at"], F.lit("")).otherwise(mark)
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

        return F.aggregate(
            F.array_sort(F.transform("spans", lambda s: F.struct(
                s["value_start"].alias("value_start"), s["end"].alias("end"), s["shared"].alias("shared")))),
            start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
        )

    # The document travels as one column, so its own columns may have any name.
    marked = docs.select(_key(docs, "doc_id", "source", "text").alias("row_key"), F.struct("*").alias("doc")).join(
        found, "row_key", "left"
    )
    changed = {"text": write(F.col("doc.text")), "n_chars": F.length(write(F.col("doc.text"))).cast("long")}
    return marked.select(*[
        F.when(F.col("spans").isNull(), F.col("doc")[name]).otherwise(changed[name]).alias(name) if name in changed
        else F.col("doc")[name].alias(name) for name in docs.columns
    ])


def documents_secrets(spark, folder: str) -> DataFrame:
    """Secret spans of every document, with counts per kind and of copied examples.

    ``holders`` gives ``owners:repositories`` for each of ``spans``, in their order.
    """
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def joined(spans: Column, *fields: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", *[s[field] for field in fields])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("repository").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "token"), "kind", "start", "end"), 256).alias("base_sha256"),
        joined(F.col("spans"), "kind", "start", "end").alias("spans"), count("token"),
        F.size(F.filter("spans", lambda s: s["shared"])).cast("long").alias("n_shared"),
        joined(F.col("spans"), "owners", "repositories").alias("holders"),
    )
