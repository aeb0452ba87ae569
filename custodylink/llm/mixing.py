"""Mix sources to target weights by Pareto order sampling.

A source whose target is f times its size gives every document floor(f) whole
copies. The rest is a sample: documents are ranked by the odds of a random
number divided by their inclusion odds, and the mix takes them in that order
until the source's words are spent. A document's preference multiplies its
odds, so samples are unequal but their size is fixed.

No source is ever sorted in one task. Ranks are binned, bins are summed, and
only the documents of the one bin in which a source's words run out are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodylink.functions.ranking import sequence_rank
from custodylink.llm.words import WORD
from custodylink.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BINS = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order (null last) take the weights in turn and share
    the total. A target stops at ``most`` times its source's size; the excess
    goes to the others by weight until no target is above its limit.
    """
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sequence_rank(summed, [F.col("source").asc_nulls_last()], "place")
    turn = F.get(F.array(*[F.lit(w) for w in weights]), ((F.col("place") - 1) % len(weights)).cast("int"))
    sources = materialize(ranked.select("source", "source_size", turn.alias("weight")))
    limit, share = most * F.col("source_size"), 0.0
    while True:
        full = limit <= share * F.col("weight")
        left = sources.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(full, limit).otherwise(0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        following = (left["total"] - left["fixed"]) / left["open"] if left["open"] else share
        if following <= share:
            break
        share = following
    return sources.select("source", "source_size", F.least(limit, share * F.col("weight")).cast("double").alias("target"))


def _random(*cols: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the values alone, so reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) + 0.5) / float(1 << 53)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                preference: Column | None = None, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 17) -> DataFrame:
    """How often the mix takes every document.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``size`` (words; null
    text: 0), ``source_size``, ``target`` and ``copies``. ``preference`` is a
    positive column over ``size`` that multiplies a document's odds of being
    drawn beyond its whole copies; by default documents of under 100 words are
    drawn less, in proportion. Repeated rows share one random number. Null sources form
    one source. Documents without words are never taken.
    """
    if preference is None:
        preference = F.greatest(F.lit(0.1), F.least(F.lit(1.0), F.col("size") / 100))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(text).alias("text_key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
    ))
    targets = source_targets(rows, weights, most)

    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(factor + 1e-9)
    rest = F.greatest(F.lit(0.0), F.col("target") - whole * F.col("source_size"))
    chance = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), rest / F.greatest("source_size", F.lit(1))))
    number = _random(F.col("doc_id"), F.col("text_key"), seed=seed)
    order = (number / (1 - number)) / (chance / (1 - chance) * preference)
    drawn = materialize(
        rows.withColumn("row", F.monotonically_increasing_id())
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumns({"whole": whole, "rest": rest, "order": order})
        .withColumn("bin", F.floor(F.col("order") / (1 + F.col("order")) * BINS).cast("int"))
    )

    # The bin in which each source's words run out, and the words before it.
    so_far = Window.partitionBy("source").orderBy("bin")
    cut = (
        drawn.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("words_left"))
        .withColumn("until", F.sum("words").over(so_far))
        .where("until > words_left").groupBy("source")
        .agg(F.min(F.struct("bin", (F.col("until") - F.col("words")).alias("before"))).alias("cut"))
        .select(F.col("source").alias("of"), F.col("cut.bin").alias("cut_bin"), F.col("cut.before").alias("before"))
    )
    placed = drawn.join(materialize(cut), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    in_cut = F.col("bin") == F.col("cut_bin")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("order", "row"))
    edge = placed.where(in_cut).withColumn("taken", F.col("before") + running <= F.col("rest"))
    clear = placed.where(~in_cut | F.col("cut_bin").isNull()).withColumn(
        "taken", F.col("cut_bin").isNull() & (F.col("rest") > 0) | (F.col("bin") < F.col("cut_bin"))
    )
    sampled = materialize(clear.unionByName(edge).select(
        "doc_id", "text_key", "row", "source", "size", "source_size", "target", "whole", "rest", "order", "taken"
    ))

    # Whole documents leave a gap of less than one document; the one outside
    # the sample that fits the gap best closes it.
    gaps = materialize(
        sampled.groupBy("source")
        .agg((F.first("rest") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))).alias("gap"))
        .where("gap >= 1").withColumnRenamed("source", "of")
    )
    misfit = F.abs(F.col("size") - F.col("gap"))
    last = materialize(
        sampled.where(~F.col("taken") & (F.col("size") > 0)).join(gaps, F.col("source").eqNullSafe(F.col("of")))
        .where(misfit < F.col("gap")).select("source", F.struct(misfit.alias("misfit"), "order", "row").alias("fit"))
    ).groupBy("source").agg(F.min("fit.row").alias("unused"), F.min("fit").alias("fit")).select(
        F.col("fit.row").alias("row"), F.lit(1).alias("closing")
    )
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("taken").cast("int") + F.coalesce("closing", F.lit(0)))
    return sampled.join(last, "row", "left").select(
        "doc_id", "text_key", "size", "source_size", "target", F.coalesce(copies, F.lit(0)).cast("int").alias("copies")
    )


def repeat_to_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; columns are unchanged."""
    # Repeated rows have one key: one of them is written as often as all are taken.
    taken = mix_sources(docs, **options).groupBy("doc_id", "text_key").agg(
        F.sum("copies").cast("int").alias("copies"), F.count("*").alias("rows")
    ).where("copies > 0")
    # The document travels as one column, so its own columns may have any name.
    keyed = docs.select(F.struct("*").alias("doc")).join(
        taken,
        F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.coalesce("doc.text", F.lit(""))) == F.col("text_key")),
    )
    again = keyed.where("rows > 1").dropDuplicates(["doc_id", "text_key"])
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return keyed.where("rows = 1").unionByName(again).withColumn("time", times).select("doc.*")


def documents_mix(spark, folder: str) -> DataFrame:
    """Words the mix takes of every document; sources weigh 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
