"""Keyed lookups that keep every row and flag misses.

A lookup never drops the looked-up row: a miss is a flag, not an inner-join
loss. Tables are never copied whole to every machine: Spark estimates a few
columns of a compressed table at a fraction of the memory that their rows take,
and the driver would have to hold them all. Joins name their strategy instead
(``keyed``, ``spread``), and both sides are dealt out by key. A hot key
on the preserved side (the busiest booking, or null keys, which cannot match)
is split into several tasks by adaptive execution's skew-join handling, which
supports the preserved side of a left outer join.

A date band join (rows whose dates lie within a number of days of each other,
under an equal key) is turned into an equi-join on the key plus a date
bucket, so a key with very many dates is spread over buckets and each row is
compared with a bounded number of dates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(table: DataFrame) -> DataFrame:
    """``table`` as the right side of a join on keys that it holds about once.

    Each task keeps its share of ``table`` in memory; the left rows, however many
    or large, pass by unsorted.
    """
    return table.hint("shuffle_hash")


def spread(table: DataFrame) -> DataFrame:
    """``table`` as the right side of a join where many of its rows may share a key; sorted, on disk if need be."""
    return table.hint("merge")


def lookup(df: DataFrame, table: DataFrame, keys: list[str], found: str) -> DataFrame:
    """Left-join ``table`` (unique on ``keys``) and add boolean ``found``.

    The columns of ``table`` other than the keys must not clash with ``df``.
    """
    marked = table.withColumn(found, F.lit(True))
    return df.join(keyed(marked), keys, "left").withColumn(found, F.coalesce(F.col(found), F.lit(False)))


def band_join(left: DataFrame, right: DataFrame, keys: list[str], left_date: str, right_date: str,
              days: int, how: str = "inner") -> DataFrame:
    """Join rows equal on ``keys`` whose dates are at most ``days`` apart.

    ``how`` is ``inner`` or ``left_semi``. Days are cut into buckets of
    ``2 * days + 1``: a left row sits in the bucket of its date, and a right
    row is copied into the one or two buckets its band of ``±days`` touches.
    Every matching pair then shares exactly one bucket, so the result holds
    each pair once (each left row once for a semi-join), and a right side
    holding very many dates for one key is spread over that key's buckets
    instead of being compared with each left row. Null dates match nothing.
    The date columns must be dates and must not clash between the sides.
    """
    width = 2 * days + 1

    def bucket(day_number):
        return F.floor(day_number / F.lit(width))

    right_keys = {k: f"_right_{k}" for k in keys}
    right_day = F.unix_date(F.col(right_date))
    banded_right = right.withColumnsRenamed(right_keys).withColumn(
        "_right_band",
        F.explode(F.array_distinct(F.array(bucket(right_day - days), bucket(right_day + days)))),
    )
    banded_left = left.withColumn("_band", bucket(F.unix_date(F.col(left_date))))
    condition = [F.col(k) == F.col(right_keys[k]) for k in keys] + [
        F.col("_band") == F.col("_right_band"),
        F.abs(F.datediff(F.col(right_date), F.col(left_date))) <= days,
    ]
    joined = banded_left.join(spread(banded_right), condition, how).drop("_band")
    if how == "left_semi":
        return joined
    return joined.drop("_right_band", *right_keys.values())
