"""Connected components by alternating star contractions.

Every round points each node's larger neighbours at its smallest one, first
across all neighbours and then across the smaller ones only. A component of n
nodes becomes a star in about log(n) rounds. Each step is a grouped minimum
and a join, so no neighbour list is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodylink.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node but the roots.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; repeats, both
    directions and self-links are allowed, null ends are ignored.
    """
    pairs = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = _state(pairs)
    while state[0]:
        pairs = materialize(_small_star(_large_star(pairs)))
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("root", "node"))
    lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("node").agg(F.min("root").alias("low"))
    moved = (
        pairs.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    )
    return moved.union(lowest).distinct()


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
