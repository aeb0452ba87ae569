"""Following pointer chains: merged offender numbers and consecutive terms.

Chains are followed by pointer doubling: every row knows how far it has come
and joins the row of the place it has reached, which has come as far again. A
chain of a thousand merges takes ten joins. Rows that lead into a cycle never
end; once a round closes no row, only they are left, and the same doubling finds
the cycles, their lengths and the ways into them. Lineage is cut with
``checkpoint()`` in the shared checkpoint folder every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodylink.session import materialize


def _double(jumps: DataFrame, keys: list[str]) -> tuple[DataFrame, bool]:
    """Double every open jump until all have ended or the rest runs in circles.

    ``jumps`` has the keys, ``node``, the node ``at`` reached from it, the
    ``steps`` taken, the ``least`` node met on the way and ``end``, null while
    open. Every ``at`` is a node. Returns the jumps and whether any is circling;
    those have gone at least once around their cycle.
    """
    jumps = materialize(jumps)
    still_open, before, reach = jumps.filter("end is null").count(), None, 1
    # While an open chain has an end, a node further on reaches it in the next round. So a
    # round that closes nothing leaves only cycles, none longer than the rows in them.
    while still_open and (still_open != before or reach < still_open):
        onward = jumps.select(*keys, F.col("node").alias("at"), F.struct("at", "steps", "least", "end").alias("onward"))
        moved = jumps.filter("end is null").join(onward, [*keys, "at"]).select(
            *keys, "node", "onward.at", (F.col("steps") + F.col("onward.steps")).alias("steps"),
            F.least("least", "onward.least").alias("least"), "onward.end",
        )
        jumps = materialize(jumps.filter("end is not null").unionByName(moved))
        before, still_open, reach = still_open, jumps.filter("end is null").count(), 2 * reach
    return jumps, still_open > 0


def _cycle_steps(edges: DataFrame, circling: DataFrame, keys: list[str]) -> DataFrame:
    """``node`` and ``steps`` of nodes that lead into a cycle: the moves before one would be visited again."""
    on_cycle = circling.select(*keys, F.col("at").alias("node")).distinct()
    members = circling.join(on_cycle, [*keys, "node"]).select(*keys, "node", "least")
    lengths = members.groupBy(*keys, "least").agg(F.count("*").alias("length"))
    entries = materialize(members.join(lengths, [*keys, "least"]).select(*keys, F.col("node").alias("at"), "length"))
    entered = F.col("length").isNotNull()
    ways_in, _ = _double(
        edges.join(circling.select(*keys, "node"), [*keys, "node"])
        .join(entries.withColumnRenamed("at", "node"), [*keys, "node"], "left")
        .select(
            *keys, "node", F.when(entered, F.col("node")).otherwise(F.col("next")).alias("at"),
            (~entered).cast("bigint").alias("steps"), F.col("node").alias("least"), F.when(entered, "cycle").alias("end"),
        ), keys,
    )
    return ways_in.join(entries, [*keys, "at"]).select(*keys, "node", (F.col("steps") + F.col("length") - 1).alias("steps"))


def follow_chains(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Where every node's chain ends.

    ``edges``: the key columns plus ``node`` and ``next`` (null where a chain
    ends), one row per node. Returns the keys and ``node`` with ``last`` (the
    final node, null in a cycle), ``steps`` (moves made) and ``end``: 'root'
    (a node without a next), 'missing' (the next node is absent) or 'cycle' (the
    next node was already visited).
    """
    nodes = edges.select(*keys, F.col("node").alias("next"), F.lit(True).alias("exists"))
    end = F.when(F.col("next").isNull(), "root").when(F.col("exists").isNull(), "missing")
    jumps, circling = _double(edges.join(nodes, [*keys, "next"], "left").select(
        *keys, "node", F.when(end.isNull(), F.col("next")).otherwise(F.col("node")).alias("at"),
        end.isNull().cast("bigint").alias("steps"), F.col("node").alias("least"), end.alias("end"),
    ), keys)
    ended = jumps.filter("end is not null").select(*keys, "node", F.col("at").alias("last"), "steps", "end")
    if not circling:
        return ended
    looped = _cycle_steps(edges, jumps.filter("end is null"), keys)
    return ended.unionByName(looped.withColumn("end", F.lit("cycle")), allowMissingColumns=True)


def resolve_merge_chains(pairs: DataFrame) -> DataFrame:
    """Follow each former offender number to the number now in use.

    ``pairs`` is (booking_id, old_offender_no, new_offender_no); when one old
    number has several targets, the largest booking_id's wins. Returns one
    row per old number with ``final_offender_no`` (null on a cycle) and
    ``hops``, the edges followed before reaching the end or meeting a node
    already visited.
    """
    edges = pairs.groupBy("old_offender_no").agg(
        F.max(F.struct("booking_id", "new_offender_no")).alias("_w")
    ).select(F.col("old_offender_no").alias("node"), F.col("_w.new_offender_no").alias("next"))
    # Every target is a node too; one with no edge of its own ends a chain.
    targets = edges.select(F.col("next").alias("node")).join(edges.select("node"), "node", "left_anti").distinct()
    all_nodes = edges.unionByName(targets.select("node", F.lit(None).cast("string").alias("next")))
    return follow_chains(all_nodes, []).join(edges.select("node"), "node", "left_semi").select(
        F.col("node").alias("old_offender_no"),
        F.when(F.col("end") == "root", F.col("last")).alias("final_offender_no"),
        F.col("steps").cast("int").alias("hops"),
    )


def consecutive_term_chains(terms: DataFrame) -> DataFrame:
    """For each sentence term, the primary term its consecutive chain leads
    back to (``root_sequence``) and the pointers followed (``depth``). A
    pointer to a missing term or into a cycle gives a null root and the
    number of valid steps taken."""
    nodes = terms.select(
        "booking_id", F.col("sentence_sequence").alias("node"), F.col("consecutive_to").alias("next")
    ).dropDuplicates(["booking_id", "node"])
    return follow_chains(nodes, ["booking_id"]).select(
        "booking_id",
        F.col("node").alias("sentence_sequence"),
        F.when(F.col("end") == "root", F.col("last")).alias("root_sequence"),
        F.col("steps").cast("int").alias("depth"),
    )
