"""Processing metrics as aggregates over attempts.

Attempts (one row per processing attempt, with the ledger row as it was
before the update) carry ``event_type, attempted_at, done, status,
retry_count, created_date, delete_by``. Counters and histograms are single
aggregations of ``count_if`` columns, so they stay one partial-plus-final
aggregate however large the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.functions.columns import epoch_seconds, ntz, whole_days_between
from custodylink.policy import ERROR, STATUS

RETRY_EDGES = tuple(range(0, 51))
AGE_EDGES = tuple(range(1, 21))


def _status_attempts(attempts: DataFrame) -> DataFrame:
    """Status-change attempts that recorded an outcome (an error records none)."""
    return attempts.filter((F.col("event_type") == STATUS) & ~F.col("status").eqNullSafe(ERROR))


def _failed(window_seconds: int) -> Column:
    """A retry counts as a failure only once it is inside its last window
    before expiry."""
    return ~F.col("done") & ((F.col("delete_by") - window_seconds) < epoch_seconds(F.col("attempted_at")))


def status_change_counters(attempts: DataFrame, last_retry_window: timedelta = timedelta(hours=24)) -> DataFrame:
    """One row: success (done attempts), fail (retries in their last window
    before expiry) and their total."""
    window = int(last_retry_window.total_seconds())
    rows = _status_attempts(attempts)
    counted = rows.agg(
        F.count_if(F.col("done")).alias("success"),
        F.count_if(_failed(window)).alias("fail"),
    )
    return counted.select((F.col("success") + F.col("fail")).alias("total"), "success", "fail")


def cumulative_histogram(values: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Cumulative histogram: one row per edge (and +Infinity) with
    ``n = count(value <= le)``, plus count, sum and max of the values.

    All edges are counted in one pass and then unpivoted.
    """
    value = F.col(column)
    all_edges = [float(e) for e in edges] + [float("inf")]
    aggregates = [F.count_if(value <= F.lit(e)).alias(f"_n{i}") for i, e in enumerate(all_edges[:-1])]
    aggregates.append(F.count(value).alias(f"_n{len(all_edges) - 1}"))
    aggregates += [F.count(value).alias("count"), F.sum(value).alias("sum"), F.max(value).alias("max")]
    wide = values.agg(*aggregates)
    pairs = F.array(*[
        F.struct(F.lit(e).cast("double").alias("le"), F.col(f"_n{i}").alias("n")) for i, e in enumerate(all_edges)
    ])
    return wide.select(F.inline(pairs), "count", F.coalesce(F.col("sum"), F.lit(0)).cast("bigint").alias("sum"), "max")


def retries_histogram(attempts: DataFrame, edges: Sequence[int] = RETRY_EDGES) -> DataFrame:
    """Retry counts at successful status-change processing."""
    values = _status_attempts(attempts).filter(F.col("done")).select("retry_count")
    return cumulative_histogram(values, "retry_count", edges)


def age_histogram(attempts: DataFrame, edges: Sequence[int] = AGE_EDGES) -> DataFrame:
    """Days to success: elapsed whole 24-hour periods plus 1 (36 hours is 2)."""
    values = _status_attempts(attempts).filter(F.col("done")).select(
        (whole_days_between(F.col("created_date"), F.col("attempted_at")) + 1).alias("days")
    )
    return cumulative_histogram(values, "days", edges)


def movement_counters(outcomes: DataFrame) -> DataFrame:
    """Received, succeeded and failed movement events, counted independently."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("succeeded")).alias("succeeded"),
        F.count_if(~F.col("succeeded")).alias("failed"),
    )


def metric_increments(attempts: DataFrame, last_retry_window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Every counter increment an attempt makes, as (ts, metric, type, amount).

    Counters: status-change total, success and fail; histogram observations
    add to ``count`` and ``sum`` of the retry and age histograms.
    """
    window = int(last_retry_window.total_seconds())
    rows = _status_attempts(attempts)
    age = whole_days_between(F.col("created_date"), F.col("attempted_at")) + 1
    candidates = F.array(
        F.struct(F.lit("status_change_total").alias("metric"), F.lit("counter").alias("type"),
                 F.when(F.col("done") | _failed(window), F.lit(1.0)).alias("amount")),
        F.struct(F.lit("status_change_success").alias("metric"), F.lit("counter").alias("type"),
                 F.when(F.col("done"), F.lit(1.0)).alias("amount")),
        F.struct(F.lit("status_change_fail").alias("metric"), F.lit("counter").alias("type"),
                 F.when(_failed(window), F.lit(1.0)).alias("amount")),
        F.struct(F.lit("retries_at_success").alias("metric"), F.lit("count").alias("type"),
                 F.when(F.col("done"), F.lit(1.0)).alias("amount")),
        F.struct(F.lit("retries_at_success").alias("metric"), F.lit("sum").alias("type"),
                 F.when(F.col("done"), F.col("retry_count").cast("double")).alias("amount")),
        F.struct(F.lit("days_to_success").alias("metric"), F.lit("count").alias("type"),
                 F.when(F.col("done"), F.lit(1.0)).alias("amount")),
        F.struct(F.lit("days_to_success").alias("metric"), F.lit("sum").alias("type"),
                 F.when(F.col("done"), age.cast("double")).alias("amount")),
    )
    return (
        rows.select(F.col("attempted_at").alias("ts"), F.inline(candidates))
        .filter(F.col("amount").isNotNull())
    )


def metric_range_totals(increments: DataFrame, end: datetime, start: datetime | None = None) -> DataFrame:
    """How much each (metric, type) grew in (start, end]; by default the last
    24 hours. Exact sums of the increments, with no extrapolation."""
    start = start or end - timedelta(hours=24)
    in_range = increments.filter((F.col("ts") > ntz(start)) & (F.col("ts") <= ntz(end)))
    return in_range.groupBy("metric", "type").agg(F.sum("amount").alias("n"))
