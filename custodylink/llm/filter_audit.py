"""How filters of a corpus interact: what each one removes in every possible order.

A filter that runs late seems to remove little, because others were there first.
Each document is reduced to the set of filters it fails. There are at most 32
such sets, so all 120 orders are played through on their counts, not on the
documents: one set folds along every order into 600 weighted steps, and the
steps of all sets are added up place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COPY = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

# One set of failed filters along every order. A document that is gone counts as redundant where it fails again.
STEPS = """
flatten(transform(orders, filters -> aggregate(
    transform(split(filters, ''), (filter, i) -> named_struct('filter', filter, 'step', i + 1, 'fails', contains(failed, filter))),
    named_struct('gone', false, 'steps', cast(array() as array<struct<
        filter_order: string, step: int, filter: string, kept: bigint, removed: bigint, redundant: bigint,
        unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)),
    (state, now) -> named_struct(
        'gone', state.gone or now.fails,
        'steps', array_append(state.steps, named_struct(
            'filter_order', filters, 'step', now.step, 'filter', now.filter,
            'kept', if(state.gone or now.fails, 0L, n),
            'removed', if(now.fails and not state.gone, n, 0L),
            'redundant', if(now.fails and state.gone, n, 0L),
            'unique_fails', if(failed = now.filter, n, 0L),
            'good_lost', if(now.fails and not state.gone, good, 0L),
            'toxic_lost', if(now.fails and not state.gone, toxic, 0L)))),
    state -> state.steps)))
"""
# The steps of all sets, added place by place.
TOTALS = f"""
aggregate(sets, cast(null as array<struct<
        filter_order: string, step: int, filter: string, {', '.join(f'{name}: bigint' for name in COUNTS)}>>),
    (total, steps) -> if(total is null, steps, zip_with(total, steps, (a, b) -> named_struct(
        'filter_order', a.filter_order, 'step', a.step, 'filter', a.filter,
        {', '.join(f"'{name}', a.{name} + b.{name}" for name in COUNTS)}))))
"""
# What a filter removes over all orders, wherever it stands in them.
SHARE = "aggregate(filter(totals, other -> other.filter = now.filter), 0L, (sum, other) -> sum + other.removed)"


def failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text, by letter: true where it fails.

    A: fewer than 100 words. B: under 80% different words. C: over 10% capital
    letters. D: a sign of code or markup. An empty text fails only A.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * (F.length(text) - F.length(F.translate(text, CAPITALS, ""))) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``failed`` (letters of the filters they fail), counted in ``n``, ``good`` and ``toxic``.

    Filter E fails documents whose text a smaller ``doc_id`` holds too, in any
    part. Rows of one id are not copies of each other, and null ids come after
    all others. Copies are counted by their text's hash before any of them meet,
    so a text that very many documents share never gathers in one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select(
        "doc_id", F.coalesce(F.col("lang"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in failures(text).items()]).alias("failed"),
    )
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = marked.join(judged, "doc_id", "left").fillna(0, ["good", "toxic"])
    by_text = ["digest", "part", "failed", "good", "toxic"]
    counted = (
        rows.groupBy("doc_id", *by_text).agg(F.count("*").alias("n"))
        .groupBy(*by_text).agg(
            F.sum("n").alias("n"), F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "n")).alias("first"),
        )
    )
    # A text has few rows left here: one for each part and label.
    earliest = F.min(F.struct("first.unnamed", "first.doc_id")).over(Window.partitionBy("digest"))
    originals = F.when(F.struct("first.unnamed", "first.doc_id") == F.col("earliest"), F.col("first.n")).otherwise(0)
    return (
        counted.withColumn("earliest", earliest)
        .select("part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("failed"), originals.alias("n")),
            F.struct(F.concat("failed", F.lit(COPY)).alias("failed"), (F.col("n") - originals).alias("n")),
        )))
        .groupBy("part", "failed").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every filter order, for each ``part`` (``lang``; null counts as '').

    Returns ``part``, ``filter_order``, ``step``, what the step's filter did there
    (``kept``, ``removed``, ``redundant``, ``unique_fails``, ``good_lost``,
    ``toxic_lost``) and ``shapley``, what it removes over all orders. Null texts
    count as empty, documents without a label as neither good nor toxic; of
    several labels any 1 holds. An empty table has no parts. Columns other than
    ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations("ABCDE")])
    folded = failure_sets(docs, labels).withColumn("orders", orders).select("part", F.expr(STEPS).alias("steps"))
    # At most 32 sets a part.
    totals = folded.groupBy("part").agg(F.collect_list("steps").alias("sets")).select("part", F.expr(TOTALS).alias("totals"))
    return totals.select("part", F.expr(f"inline(transform(totals, now -> struct(now, {SHARE} as shapley)))").alias("now", "shapley")).select(
        "part", "now.filter_order", "now.step", *[F.col(f"now.{name}") for name in COUNTS], "shapley"
    )


def documents_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five common filters do to the corpus in each of their 120 orders."""
    return audit_filters(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
