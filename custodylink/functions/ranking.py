"""Global row numbering that never funnels the rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Instead we range-sort (parallel), record each row's partition and
position, materialise that once in the shared checkpoint folder, and add a
per-partition offset. The offsets table has one row per partition, so it is
bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodylink.session import checkpoint_root


def sequence_rank(df: DataFrame, order: list[Column | str], name: str = "rank",
                  kind: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... of type ``kind`` following ``order``, which must be a total order."""
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast(kind))
        .drop("_part", "_pos", "_first", "_offset")
    )
