"""Inbound traffic and coverage analytics for operations.

All are single aggregations over decoded envelopes or bookings; distinct
counts use Spark's two-level distinct aggregation or HyperLogLog sketches,
and quantiles use the streaming quantile summary of ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodylink.operators.joins import lookup

UNDECODABLE = "undecodable"


def duplicate_deliveries(decoded_rows: DataFrame) -> DataFrame:
    """Messages delivered more than once: copies, distinct deliveries and the
    spread of arrival times. Every delivery row counts, exact repeats too; bodies
    without a message id are left out."""
    return (
        decoded_rows.groupBy("message_id")
        .agg(
            # Tested after the grouping: a filter before it would decode every body again.
            F.bool_or(F.col("message_id").isNotNull()).alias("_named"),
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("delivery_id").alias("distinct_deliveries"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .filter(F.col("_named") & (F.col("deliveries") > 1))
        .drop("_named")
    )


def arrival_lag_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival delay (seconds)
    per event type, with the exact count. ``accuracy`` bounds the rank error
    at 1/accuracy of the row count. Exact repeats of a delivery count once;
    they are told by a hash of the body, so no body is shuffled."""
    lag = F.timestamp_diff("MICROSECOND", F.col("event_datetime"), F.col("received_at")) / F.lit(1e6)
    timed = decoded.filter(
        F.col("ok") & F.col("event_type").isNotNull() & F.col("event_datetime").isNotNull()
    ).select(
        "event_type", lag.alias("lag_seconds"), "delivery_id", "received_at", F.sha2("body", 256).alias("body_hash")
    ).dropDuplicates(["delivery_id", "received_at", "body_hash"])
    quantiles = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q")).select(
        "event_type", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )


def approx_bookings_per_day(decoded_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per arrival day: exact delivery count and approximate distinct bookings
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (
        decoded_rows.groupBy(F.to_date("received_at").alias("day"))
        .agg(F.count("booking_id").alias("events"), F.approx_count_distinct("booking_id", rsd).alias("bookings"))
        .filter(F.col("events") > 0)
    )


def daily_event_volume(decoded_rows: DataFrame) -> DataFrame:
    """Deliveries and distinct messages per (arrival day, event type); bodies
    that do not decode count under 'undecodable'."""
    return per_message_volume(decoded_rows).transform(volume_from_partials)


def per_message_volume(decoded_rows: DataFrame) -> DataFrame:
    """Partial counts per (day, type, message id): the mergeable state of
    ``daily_event_volume``. Summing partials and counting their distinct
    message ids gives the final figures, whatever batches they came from."""
    event_type = F.when(~F.col("ok"), F.lit(UNDECODABLE)).otherwise(F.col("event_type"))
    return decoded_rows.groupBy(
        F.to_date("received_at").alias("day"), event_type.alias("event_type"), "message_id"
    ).agg(F.count(F.lit(1)).alias("n"))


def volume_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day", "event_type").agg(
        F.sum("n").cast("bigint").alias("n"), F.countDistinct("message_id").alias("messages")
    )


def linkage_coverage_by_prison(bookings: DataFrame, cases: DataFrame) -> DataFrame:
    """Per prison, active bookings and how many belong to a person whose
    offender number is already on a probation case."""
    linked_numbers = cases.filter(F.col("noms_number").isNotNull()).select(
        F.col("noms_number").alias("offender_no")
    ).distinct()
    active = bookings.filter(F.coalesce(F.col("active_flag"), F.lit(False))).select("agency_id", "offender_no")
    flagged = lookup(active, linked_numbers, ["offender_no"], "_linked")
    return flagged.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("_linked")).alias("linked")
    ).withColumn("share", F.col("linked") / F.col("bookings"))
