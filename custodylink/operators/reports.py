"""Backlog and service-level reports over the ledger.

Summaries are single aggregations (partial then final), so they scale with
the ledger. Row reports number their rows with ``sequence_rank``, which sorts
in parallel instead of through one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodylink.functions.columns import epoch_seconds, from_epoch_seconds, ntz
from custodylink.functions.ranking import sequence_rank
from custodylink.policy import (
    FAILURE_CATEGORIES,
    NO_LONGER_VALID,
    NO_MATCH,
    NO_MATCH_WITH_SENTENCE_DATE,
    STATUS,
    TOO_MANY_MATCHES,
)

COMPLETED_BUCKET = "completed"
WAITING_BUCKET = "waiting"
EXCEEDED_BUCKET = "exceeded-sla"
OTHER_CATEGORY = "other"

REPORT_COLUMNS = [
    "booking_id", "booking_no", "created_date", "crns", "delete_by", "event_type", "legal_status",
    "location", "location_id", "offender_no", "recall", "status",
]


def _status_rows(ledger: DataFrame, location_id: str | None, created_after: datetime | None,
                 created_before: datetime | None) -> DataFrame:
    rows = ledger.filter(F.col("event_type") == STATUS)
    if location_id is not None:
        rows = rows.filter(F.col("location_id") == location_id)
    if created_after is not None:
        rows = rows.filter(F.col("created_date") > ntz(created_after))
    if created_before is not None:
        rows = rows.filter(F.col("created_date") < ntz(created_before))
    return rows


def _buckets(as_of: datetime, sla_days: int) -> tuple[Column, Column, Column]:
    finished = F.col("processed_date").isNotNull()
    exceeded = ~finished & (F.col("created_date") < ntz(as_of - timedelta(days=sla_days)))
    waiting = ~finished & ~exceeded
    return finished, waiting, exceeded


def match_summary(ledger: DataFrame, as_of: datetime, location_id: str | None = None,
                  created_after: datetime | None = None, created_before: datetime | None = None,
                  sla_days: int = 7) -> DataFrame:
    """One row of counters over status-change rows: completed (success and
    rejected), waiting (new and retry) and past the SLA, with the failure
    categories of the waiting and exceeded buckets. Bounds are strict; a
    processed row with a null state counts as a success."""
    rows = _status_rows(ledger, location_id, created_after, created_before)
    finished, waiting, exceeded = _buckets(as_of, sla_days)
    status = F.col("status")
    rejected = status.eqNullSafe(NO_LONGER_VALID)
    counters = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(finished).alias("completed_total"),
        F.count_if(finished & ~rejected).alias("completed_success"),
        F.count_if(finished & rejected).alias("completed_rejected"),
        F.count_if(waiting).alias("waiting_total"),
        F.count_if(waiting & (F.col("retry_count") == 0)).alias("waiting_new"),
        F.count_if(waiting & ~(F.col("retry_count") == 0)).alias("waiting_retry"),
    ]
    counters += [
        F.count_if(waiting & status.eqNullSafe(state)).alias(f"waiting_{stem}")
        for stem, _, state in FAILURE_CATEGORIES
    ]
    counters.append(F.count_if(exceeded).alias("exceeded_total"))
    counters += [
        F.count_if(exceeded & status.eqNullSafe(state)).alias(f"exceeded_{stem}")
        for stem, _, state in FAILURE_CATEGORIES
    ]
    return rows.agg(*counters)


def summary_json(summary: DataFrame) -> DataFrame:
    """The summary as one JSON document with hyphenated keys, e.g.
    ``{"total": 17, "completed": {...}, "waiting": {...}, "exceeded-sla": {...}}``."""
    def categories(prefix: str) -> list[Column]:
        return [F.col(f"{prefix}_{stem}").alias(key) for stem, key, _ in FAILURE_CATEGORIES]

    document = F.struct(
        F.col("total").alias("total"),
        F.struct(
            F.col("completed_total").alias("total"),
            F.col("completed_success").alias("success"),
            F.col("completed_rejected").alias("rejected"),
        ).alias("completed"),
        F.struct(
            F.col("waiting_total").alias("total"),
            F.col("waiting_new").alias("new"),
            F.col("waiting_retry").alias("retry"),
            *categories("waiting"),
        ).alias("waiting"),
        F.struct(F.col("exceeded_total").alias("total"), *categories("exceeded")).alias("exceeded-sla"),
    )
    return summary.select(F.to_json(document).alias("json"))


def summary_by_prison(ledger: DataFrame, as_of: datetime, sla_days: int = 7) -> DataFrame:
    """The match summary's counters per prison (``location_id``; null is its
    own group): one grouped aggregation, so prisons are counted in parallel."""
    rows = _status_rows(ledger, None, None, None)
    finished, waiting, exceeded = _buckets(as_of, sla_days)
    status = F.col("status")
    rejected = status.eqNullSafe(NO_LONGER_VALID)
    counters = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(finished & ~rejected).alias("completed_success"),
        F.count_if(finished & rejected).alias("completed_rejected"),
        F.count_if(waiting).alias("waiting_total"),
        F.count_if(exceeded).alias("exceeded_total"),
        F.min(F.when(~finished, F.col("created_date"))).alias("oldest_unfinished"),
    ]
    return rows.groupBy("location_id").agg(*counters)


def expiring_unfinished(ledger: DataFrame, as_of: datetime, within_days: int = 7) -> DataFrame:
    """Unfinished rows that will expire (and so be removed unprocessed) within
    ``within_days`` after ``as_of``, per prison, event type and state."""
    start = epoch_seconds(ntz(as_of))
    end = epoch_seconds(ntz(as_of + timedelta(days=within_days)))
    soon = ledger.filter(
        F.col("processed_date").isNull() & (F.col("delete_by") >= start) & (F.col("delete_by") < end)
    )
    return soon.groupBy("location_id", "event_type", "status").agg(
        F.count(F.lit(1)).alias("n"),
        from_epoch_seconds(F.min("delete_by")).alias("first_expiry"),
    )


def sla_breakdown(ledger: DataFrame, as_of: datetime, sla_days: int = 7) -> DataFrame:
    """(bucket, category, n) over status-change rows, only where n > 0."""
    finished, waiting, exceeded = _buckets(as_of, sla_days)
    bucket = (
        F.when(finished, F.lit(COMPLETED_BUCKET))
        .when(exceeded, F.lit(EXCEEDED_BUCKET))
        .otherwise(F.lit(WAITING_BUCKET))
    )
    category = None
    for _, key, state in FAILURE_CATEGORIES:
        test = F.col("status") == state
        category = F.when(test, F.lit(key)) if category is None else category.when(test, F.lit(key))
    category = category.otherwise(F.lit(OTHER_CATEGORY))
    rows = ledger.filter(F.col("event_type") == STATUS)
    return rows.groupBy(bucket.alias("bucket"), category.alias("category")).agg(F.count(F.lit(1)).alias("n"))


def daily_backlog(ledger: DataFrame, sla_days: int = 7) -> DataFrame:
    """Status changes created, finished, open and past their SLA at the end of every day.

    Days run from the first row's to the last one created or finished, without
    gaps. Each row adds to the day it becomes open or late and takes away from
    the day that ends it; running totals over the days, one row each, do the
    rest, so no row is compared with every day it was open.
    """
    rows = ledger.filter(F.col("event_type") == STATUS).select(
        F.to_date("created_date").alias("created"), F.to_date("processed_date").alias("finished")
    )
    late = F.date_add("created", sla_days)
    # greatest() skips nulls, which must stay: an unfinished row never closes.
    closed = F.when(F.col("finished").isNotNull() & F.col("created").isNotNull(), F.greatest("created", "finished"))
    closed_late = F.when(closed.isNotNull(), F.greatest(late, "finished"))
    kinds = ("created", "finished", "opened", "late")

    def change(day: Column, **by: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(by.get(kind, 0)).alias(kind) for kind in kinds])

    changes = rows.select(F.inline(F.array(
        change(F.col("created"), created=1, opened=1), change(F.col("finished"), finished=1),
        change(closed, opened=-1), change(late, late=1), change(closed_late, late=-1),
    ))).filter(F.col("day").isNotNull())
    per_day = changes.groupBy("day").agg(*[F.sum(kind).alias(kind) for kind in kinds])
    days = rows.agg(F.min("created").alias("low"), F.greatest(F.max("created"), F.max("finished")).alias("high")).filter(
        F.col("low").isNotNull()
    ).select(F.explode(F.sequence("low", "high")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce("created", F.lit(0)).alias("created"), F.coalesce("finished", F.lit(0)).alias("finished"),
        F.coalesce(F.sum("opened").over(so_far), F.lit(0)).alias("open"),
        F.coalesce(F.sum("late").over(so_far), F.lit(0)).alias("past_sla"),
    )


def _report_rows(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    selected = rows.select(
        "id", "booking_id", "booking_no", "created_date",
        F.col("matching_crns").alias("crns"),
        from_epoch_seconds(F.col("delete_by")).alias("delete_by"),
        "event_type", "legal_status",
        F.col("location_description").alias("location"),
        "location_id", "offender_no", "recall", "status", *(extra or []),
    )
    ranked = sequence_rank(selected, [F.col("created_date"), F.col("id")])
    return ranked.select(*REPORT_COLUMNS, "rank", *(extra or []))


def in_progress_report(ledger: DataFrame) -> DataFrame:
    """Every unfinished row, oldest first, whatever ``reportable`` says."""
    return _report_rows(ledger.filter(F.col("processed_date").isNull()))


def not_matched_report(ledger: DataFrame, as_of: datetime, days_old: int = 7) -> DataFrame:
    """Unfinished rows stuck in a no-match or too-many state for over ``days_old``."""
    stuck = ledger.filter(
        F.col("processed_date").isNull()
        & F.col("status").isin(NO_MATCH, NO_MATCH_WITH_SENTENCE_DATE, TOO_MANY_MATCHES)
        & (F.col("created_date") < ntz(as_of - timedelta(days=days_old)))
    )
    return _report_rows(stuck)


def processed_report(ledger: DataFrame, location_id: str | None = None, event_type: str | None = None,
                     processed_after: datetime | None = None, processed_before: datetime | None = None,
                     created_after: datetime | None = None, created_before: datetime | None = None) -> DataFrame:
    """Processed rows under optional filters (strict bounds), sorted by created date."""
    rows = ledger.filter(F.col("processed_date").isNotNull())
    if location_id is not None:
        rows = rows.filter(F.col("location_id") == location_id)
    if event_type is not None:
        rows = rows.filter(F.col("event_type") == event_type)
    if processed_after is not None:
        rows = rows.filter(F.col("processed_date") > ntz(processed_after))
    if processed_before is not None:
        rows = rows.filter(F.col("processed_date") < ntz(processed_before))
    if created_after is not None:
        rows = rows.filter(F.col("created_date") > ntz(created_after))
    if created_before is not None:
        rows = rows.filter(F.col("created_date") < ntz(created_before))
    return _report_rows(rows, ["processed_date"])


def report_lines(report: DataFrame) -> DataFrame:
    """A row report as CSV: ``line`` by ``position``, the header at 0.

    Headers are the column names upper-cased without underscores, in
    alphabetical order; every field is quoted (a quote inside doubled), nulls
    are written as "", and timestamps always print seconds
    (``yyyy-MM-ddTHH:mm:ss``). An empty report has no lines at all.
    """
    columns = sorted((c for c in report.columns if c != "rank"), key=lambda c: c.replace("_", "").upper())
    types = dict(report.dtypes)

    def field(name: str) -> Column:
        value = F.col(name)
        if types[name].startswith("timestamp"):
            value = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss")
        text = F.coalesce(value.cast("string"), F.lit(""))
        return F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))

    header = ",".join(f'"{c.replace("_", "").upper()}"' for c in columns)
    position = F.col("rank") if "rank" in report.columns else F.lit(1)
    body = report.select(position.cast("long").alias("position"), F.concat_ws(",", *[field(c) for c in columns]).alias("line"))
    # The header comes from the first row found, so an empty report has none.
    return report.limit(1).select(F.lit(0).cast("long").alias("position"), F.lit(header).alias("line")).unionByName(body)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the lines of a row report in order.

    The part files read in name order make one document with a single header
    (Spark's CSV writer would repeat it in every part).
    """
    lines = report_lines(report).orderBy("position").select(F.col("line").alias("value"))
    lines.write.mode("errorifexists").text(path)


def report_documents(ledger: DataFrame, as_of: datetime, days_old: int = 7, sla_days: int = 7) -> DataFrame:
    """All standard reports as text: ``report``, ``position`` and ``line``.

    ``match_summary`` is one JSON line; ``in_progress``, ``not_matched`` and
    ``processed`` are CSV.
    """
    summary = summary_json(match_summary(ledger, as_of, sla_days=sla_days))
    documents = summary.select(F.lit("match_summary").alias("report"), F.lit(0).cast("long").alias("position"), F.col("json").alias("line"))
    tables = {
        "in_progress": in_progress_report(ledger),
        "not_matched": not_matched_report(ledger, as_of, days_old),
        "processed": processed_report(ledger),
    }
    for name, table in tables.items():
        documents = documents.unionByName(report_lines(table).withColumn("report", F.lit(name)))
    return documents


def backlog_by_prison(ledger: DataFrame) -> DataFrame:
    """Unfinished rows per (prison, state) with the oldest creation time and
    how many are already retrying."""
    return (
        ledger.filter(F.col("processed_date").isNull())
        .groupBy("location_id", "status")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("created_date").alias("oldest"),
            F.count_if(F.col("retry_count") >= 1).alias("retrying"),
        )
    )


def busiest_bookings(ledger: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` bookings with the most unfinished ledger rows, for triage.

    Per booking: unfinished and retrying rows, distinct event types, the
    highest retry count, the oldest and newest creation times, and ``rank``
    (most unfinished first, ties by booking id). The per-booking counts
    combine map-side, and the top rows are picked in each partition before
    they are merged, so a hot booking is never gathered in one task and only
    ``top`` rows per partition move.
    """
    per_booking = (
        ledger.filter(F.col("processed_date").isNull())
        .groupBy("booking_id")
        .agg(
            F.count(F.lit(1)).alias("unfinished"),
            F.count_if(F.col("retry_count") >= 1).alias("retrying"),
            F.count_distinct("event_type").alias("event_types"),
            F.max("retry_count").alias("max_retries"),
            F.min("created_date").alias("oldest"),
            F.max("created_date").alias("newest"),
        )
    )
    order = [F.col("unfinished").desc(), F.col("booking_id")]
    # The window runs over the ``top`` rows the limit kept, never the table.
    return per_booking.orderBy(*order).limit(top).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def recent_log_entries(entries: DataFrame, ts: str = "received_at", tiebreak: str = "delivery_id") -> DataFrame:
    """Entries newest first, numbered by ``rank`` (ties by ``tiebreak``)."""
    return sequence_rank(entries, [F.col(ts).desc(), F.col(tiebreak)])
