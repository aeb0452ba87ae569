"""Streaming counters: processing metrics and daily inbound volume.

``metrics_stream`` is one streaming aggregation (complete mode) of the same
``count_if`` columns the batch metrics use, so its latest snapshot always
equals the batch result over everything seen. ``daily_volume_stream`` keeps
per-(day, type, message) partial counts per micro-batch; summing them gives
exact delivery counts and distinct message counts without holding a set of
ids per day in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodylink.functions.columns import epoch_seconds, whole_days_between
from custodylink.operators.metrics import AGE_EDGES, RETRY_EDGES
from custodylink.operators.traffic import per_message_volume, volume_from_partials
from custodylink.policy import ERROR, STATUS
from custodylink.sources.envelopes import decode_envelopes
from custodylink.sources.appended import append_batch, read_batches

VOLUME_PARTIAL_SCHEMA = "day DATE, event_type STRING, message_id STRING, n BIGINT"


def metrics_aggregate(attempts: DataFrame, retry_edges: Sequence[int] = RETRY_EDGES,
                      age_edges: Sequence[int] = AGE_EDGES,
                      last_retry_window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Counters and cumulative histogram buckets as one aggregation row.

    Works on a batch or a streaming frame of attempts.
    """
    window = int(last_retry_window.total_seconds())
    rows = attempts.filter((F.col("event_type") == STATUS) & ~F.col("status").eqNullSafe(ERROR))
    done = F.col("done")
    failed = ~done & ((F.col("delete_by") - window) < epoch_seconds(F.col("attempted_at")))
    age = whole_days_between(F.col("created_date"), F.col("attempted_at")) + 1
    columns = [
        F.count_if(done).alias("success"),
        F.count_if(failed).alias("fail"),
        F.count_if(done).alias("retries_count"),
        F.sum(F.when(done, F.col("retry_count"))).alias("retries_sum"),
        F.max(F.when(done, F.col("retry_count"))).alias("retries_max"),
        F.sum(F.when(done, age)).alias("age_sum"),
        F.max(F.when(done, age)).alias("age_max"),
    ]
    columns += [F.count_if(done & (F.col("retry_count") <= e)).alias(f"retries_le_{e}") for e in retry_edges]
    columns += [F.count_if(done & (age <= e)).alias(f"age_le_{e}") for e in age_edges]
    return rows.agg(*columns).withColumn("total", F.col("success") + F.col("fail"))


def metrics_stream(attempts_stream: DataFrame, snapshot_root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the metrics row up to date; each micro-batch stores the current
    snapshot in its own folder under ``snapshot_root``."""
    aggregated = metrics_aggregate(attempts_stream)
    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: append_batch(batch, snapshot_root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_metrics(spark, snapshot_root: str) -> DataFrame:
    """The metrics row after the last micro-batch."""
    rows = spark.read.parquet(snapshot_root)
    return rows.orderBy(F.desc("batch")).limit(1).drop("batch", "run")


def daily_volume_stream(envelope_stream: DataFrame, partial_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Count arriving deliveries per day and type as envelopes stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials = per_message_volume(decode_envelopes(batch, distinct=False))
        append_batch(partials, partial_root, batch_id)

    writer = envelope_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_volume(spark, partial_root: str) -> DataFrame:
    """(day, event_type, n, messages) over every micro-batch."""
    return volume_from_partials(read_batches(spark, partial_root, VOLUME_PARTIAL_SCHEMA).drop("batch"))
