"""Even shards that keep linked documents together, by balanced label propagation.

Every document starts with the shard its hash gives it. Then linked documents move
to where most of their neighbours are, as far as the shards' quotas allow. Links
part the documents into groups whose members are all neighbours, so a group moves
as one. In each round all groups bid for the shard with room that holds most of
them, every shard takes what fits, and the others bid again. Larger groups go
first, while there is room for them. Where no shard has room for a group, which
can only happen to fewer groups than there are shards, it is divided over as few
as possible. Documents without links fill the gaps, which makes the counts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodylink.functions.ranking import sequence_rank
from custodylink.session import materialize

SHARDS = 40
# Groups whose sizes differ by less than this factor move in the same rounds.
STEP = 4


def _accept(bids: dict[tuple[int, int], int], free: list[int]) -> list[tuple[int, int, int, int]]:
    """Let every shard take the largest bidders that fit into ``free``, which is brought up to date.

    ``bids`` counts the groups by shard and size. Returns shard, size and the range
    of accepted ranks, where the bidders are numbered from 1 by shard and falling size.
    """
    taken, at = [], 1
    for shard, size in sorted(bids, key=lambda bid: (bid[0], -bid[1])):
        fits = min(bids[shard, size], free[shard] // size)
        free[shard] -= fits * size
        taken.append((shard, size, at, at + fits))
        at += bids[shard, size]
    return taken


def _move_groups(cells: DataFrame, groups: DataFrame, free: list[int]) -> tuple[list[DataFrame], list[tuple[int, int]]]:
    """Move groups of similar size until none is left that fits anywhere.

    ``cells`` counts the members of each ``link`` by ``shard``. Returns the moved
    groups (``link``, ``shard``) and those that no shard has room for.
    """
    spark, moved = cells.sparkSession, []
    while True:
        room = F.broadcast(spark.createDataFrame(list(enumerate(free)), "shard int, room long"))
        open_shards = F.array(*[F.struct(F.lit(shard).alias("shard"), F.lit(left).cast("long").alias("room")) for shard, left in enumerate(free)])
        # A group none of whose shards has room goes to any other that has.
        elsewhere = F.transform(F.filter(open_shards, lambda s: s["room"] >= F.col("copies")), lambda s: s["shard"])
        favourite = (
            cells.join(groups, "link").join(room, "shard").where("room >= copies")
            .groupBy("link").agg(F.max(F.struct("members", F.xxhash64("link", "shard"), "shard"))["shard"].alias("favourite"))
        )
        other = F.get(elsewhere, F.pmod(F.xxhash64("link"), F.greatest(F.size(elsewhere), F.lit(1))).cast("int"))
        bids = materialize(groups.join(favourite, "link", "left").select("link", "copies", F.coalesce("favourite", other).alias("shard")))
        counts = {(row["shard"], row["copies"]): row["count"] for row in bids.groupBy("shard", "copies").count().collect()}
        left_over = sum(n for (shard, _), n in counts.items() if shard is None)
        counts = {bid: n for bid, n in counts.items() if bid[0] is not None}
        if not counts:
            # Together they fit into what is free, and each is larger than any gap: fewer than there are shards.
            return moved, [(row["copies"], row["link"]) for row in bids.collect()] if left_over else []
        ranked = sequence_rank(bids.where("shard is not null"), ["shard", F.desc("copies"), "link"], "place", "long")
        taken = F.broadcast(spark.createDataFrame(_accept(counts, free), "shard int, copies long, first long, after long"))
        settled = materialize(ranked.join(taken, ["shard", "copies"]).where("place >= first and place < after").select("link", "shard"))
        moved.append(settled)
        groups = groups.join(settled, "link", "left_anti")


def _divide(size: int, free: list[int]) -> list[tuple[int, int]]:
    """Parts of a group as (shard, rows), in as few shards as possible."""
    parts = []
    while size:
        shard = min(range(len(free)), key=lambda s: (free[s] < size, free[s] if free[s] >= size else -free[s]))
        rows = min(size, free[shard])
        free[shard] -= rows
        size -= rows
        parts.append((shard, rows))
    return parts


def balanced_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: counts differ by one at most, slots run from 0 without gaps.

    ``rows`` needs ``doc_id`` and ``link``; rows of equal ``link`` are neighbours
    and null links have none. A group larger than a shard spans several. Null
    and repeated ids are dealt like any others. The result is the same on every
    run, up to which of several equal rows gets which slot.
    """
    spark = rows.sparkSession
    # A row's first shard also parts its link, so that a link of very many rows is not joined in one task.
    placed = materialize(rows.withColumn("start", F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int")))
    cells = placed.where("link is not null").groupBy("link", F.col("start").alias("shard")).agg(F.count("*").alias("members"))
    groups = materialize(cells.groupBy("link").agg(F.sum("members").alias("copies")).where("copies > 1"))
    cells = materialize(cells.join(groups.select("link"), "link", "left_semi"))
    total = placed.count()
    free = [total // shards + (shard < total % shards) for shard in range(shards)]
    quotas = list(free)

    largest = groups.agg(F.max("copies")).first()[0] or 0
    moved, divided, below = [], [], largest + 1
    while below > 2:
        size = F.col("copies")
        low = max(2, -(-below // STEP))
        some, rest = _move_groups(cells, groups.where((size >= low) & (size < below)), free)
        for copies, link in sorted(rest, reverse=True):
            divided += [(link, *part) for part in _divide(copies, free)]
        moved, below = moved + some, low

    homes = spark.createDataFrame([], "link long, shard int")
    for some in moved:
        homes = homes.unionByName(some)
    settled = placed.join(cells.select("link", F.col("shard").alias("start")).join(homes, "link"), ["link", "start"], "left")
    # What has no home yet fills the gaps in order: first the divided groups, then rows without neighbours.
    order = {link: i for i, link in enumerate(dict.fromkeys(link for link, _, _ in divided))}
    gaps, at = [], 1
    for shard, size in [(shard, size) for _, shard, size in divided] + list(enumerate(free)):
        gaps.append((shard, at, at + size))
        at += size
    known = spark.createDataFrame(list(order.items()), "link long, turn int")
    waiting = settled.where("shard is null").drop("shard").join(F.broadcast(known), "link", "left")
    filled = sequence_rank(waiting, [F.col("turn").asc_nulls_last(), "link", "doc_id"], "place", "long").join(
        F.broadcast(spark.createDataFrame(gaps, "shard int, first long, after long")), F.expr("place >= first and place < after")
    )
    everyone = settled.where("shard is not null").select(*rows.columns, "shard").unionByName(filled.select(*rows.columns, "shard"))
    before = F.array(*[F.lit(sum(quotas[:shard])).cast("long") for shard in range(shards)])
    return sequence_rank(everyone, ["shard", "link", "doc_id"], "slot", "long").withColumn("slot", F.col("slot") - 1 - F.get(before, F.col("shard")))


def documents_shards(spark, folder: str) -> DataFrame:
    """Deal every document into 40 shards of equal counts, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    )
    return balanced_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
