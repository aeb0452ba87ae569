"""The ledger: one tracked row per admitted message, updated by keyed change sets.

Attempts are the outcome rows of a processing pass, in this layout:
``id, attempted_at, done, status, matching_crns, retry_until, error_reason``.
``done`` attempts become processed rows; the others are retries.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodylink.functions.columns import epoch_seconds, from_epoch_seconds, ntz
from custodylink.operators.joins import keyed, lookup
from custodylink.policy import ERROR, Policy

BAD_MESSAGE = "bad_message"
BOOKING_NOT_FOUND = "booking_not_found"

_MESSAGE_SCHEMA = T.StructType([
    T.StructField("bookingId", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])


def load_ledger(ledger: DataFrame) -> DataFrame:
    """Typed ledger rows plus ``finished`` and the expiry as a timestamp.

    A row is finished when it has a processed date, whatever its state.
    """
    return ledger.withColumns({
        "finished": F.col("processed_date").isNotNull(),
        "expires_at": from_epoch_seconds(F.col("delete_by")),
    })


def retry_tier(retry_count: Column, policy: Policy = Policy()) -> Column:
    expr = None
    for name, low, high in policy.retry_tiers:
        test = retry_count >= low if high is None else retry_count.between(low, high)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def retry_candidates(ledger: DataFrame, tier: str | None = None, policy: Policy = Policy()) -> DataFrame:
    """Unfinished rows with their retry tier; one tier only when ``tier`` is given."""
    rows = ledger.filter(F.col("processed_date").isNull()).withColumn(
        "tier", retry_tier(F.col("retry_count"), policy)
    ).filter(F.col("tier").isNotNull())
    return rows if tier is None else rows.filter(F.col("tier") == tier)


def find_messages(ledger: DataFrame, booking_id: int | None = None, event_type: str | None = None,
                  retry_count: int | None = None, processed: bool | None = None) -> DataFrame:
    """Equality and processed-state finders as one filter; absent terms pass all."""
    condition = F.lit(True)
    if booking_id is not None:
        condition = condition & (F.col("booking_id") == F.lit(booking_id))
    if event_type is not None:
        condition = condition & (F.col("event_type") == F.lit(event_type))
    if retry_count is not None:
        condition = condition & (F.col("retry_count") == F.lit(retry_count))
    if processed is not None:
        finished = F.col("processed_date").isNotNull()
        condition = condition & (finished if processed else ~finished)
    return ledger.filter(condition)


def _attempted(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    cols = attempts.select(
        "id",
        F.col("done").alias("_done"),
        F.col("attempted_at").alias("_at"),
        F.col("status").alias("_status"),
        F.col("matching_crns").alias("_crns"),
        F.col("retry_until").alias("_retry_until"),
    )
    return ledger.join(keyed(cols), "id")


def _record(attempted: DataFrame, policy: Policy) -> DataFrame:
    """Ledger rows joined to their attempt, with its outcome: processed if it is done, else one more retry."""
    at, done, until = F.col("_at"), F.col("_done"), F.col("_retry_until")
    retry_until = F.unix_date(until).cast("bigint") * 86400 + epoch_seconds(at) % 86400
    return attempted.withColumns({
        "retry_count": F.when(done, F.col("retry_count")).otherwise(F.col("retry_count") + 1),
        "processed_date": F.when(done, at).otherwise(F.col("processed_date")),
        "status": F.col("_status"),
        "matching_crns": F.coalesce(F.col("_crns"), F.col("matching_crns")),
        "delete_by": F.when(done, epoch_seconds(at) + F.lit(policy.retention_days * 86400))
        .when(until.isNotNull(), retry_until).otherwise(F.col("delete_by")),
    }).drop("_done", "_at", "_status", "_crns", "_retry_until")


def mark_retry(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Ledger upserts for failed attempts.

    One more retry, the new state; CRNs are overwritten only when the attempt
    supplies them ('' overwrites, null keeps). A retry-until date replaces the
    expiry with that date at the attempt's time of day.
    """
    return _record(_attempted(ledger, attempts.withColumn("done", F.lit(False))), Policy())


def mark_processed(ledger: DataFrame, attempts: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Ledger upserts for finished attempts: processed date, final state, and
    expiry reset to ``retention_days`` after processing; retry count unchanged."""
    return _record(_attempted(ledger, attempts.withColumn("done", F.lit(True))), policy)


def apply_attempts(ledger: DataFrame, attempts: DataFrame, policy: Policy = Policy(),
                   honour_retry_until: bool = True) -> DataFrame:
    """Upserts for a whole pass, as ``mark_processed`` for done attempts and
    ``mark_retry`` for the others, in one join with the ledger."""
    if not honour_retry_until:
        attempts = attempts.withColumn("retry_until", F.lit(None).cast("date"))
    return _record(_attempted(ledger, attempts.filter(F.col("done").isNotNull())), policy)


def isolate_errors(rows: DataFrame, bookings: DataFrame) -> DataFrame:
    """Flag rows that cannot be processed so that the rest carry on.

    A row whose message is not a JSON object with an integer ``bookingId``, or
    whose booking does not exist, becomes a retry in state ERROR.
    """
    parsed = F.from_json("message", _MESSAGE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    staged = rows.select("id", "booking_id", "message").withColumn("_m", parsed)
    good_message = (
        F.col("_m").isNotNull()
        & F.col("_m._corrupt").isNull()
        & F.coalesce(F.ltrim("message").startswith("{"), F.lit(False))
        & F.coalesce(F.col("_m.bookingId").rlike(r"^-?[0-9]+$"), F.lit(False))
    )
    looked = lookup(staged, bookings.select("booking_id"), ["booking_id"], "_found")
    error_reason = (
        F.when(~good_message, F.lit(BAD_MESSAGE))
        .when(~F.col("_found"), F.lit(BOOKING_NOT_FOUND))
    )
    return looked.withColumn("error_reason", error_reason).select(
        "id",
        F.col("error_reason").isNotNull().alias("error"),
        F.when(F.col("error_reason").isNotNull(), F.lit(False)).alias("done"),
        F.when(F.col("error_reason").isNotNull(), F.lit(ERROR)).alias("status"),
        "error_reason",
    )


def merge_ledger(ledger: DataFrame, upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Apply whole-row upserts and deletes by id; a deleted id never reappears.

    Expressed as anti-joins and a union on the unique ``id``, which spreads
    evenly however skewed the bookings are.
    """
    gone = deletes.select("id").distinct()
    replaced = upserts.select("id").unionByName(gone).distinct()
    kept = ledger.join(keyed(replaced), "id", "left_anti")
    fresh = upserts.join(keyed(gone), "id", "left_anti").select(*ledger.columns)
    return kept.unionByName(fresh)


def expire_ledger(ledger: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into (kept, expired): expired rows have ``delete_by`` before ``as_of``."""
    cutoff = epoch_seconds(ntz(as_of))
    expired = F.col("delete_by") < cutoff
    return ledger.filter(~F.coalesce(expired, F.lit(False))), ledger.filter(F.coalesce(expired, F.lit(False)))


# Admitted rows are version 0 of their message and exported rows version 1; every change is one more.
ADMITTED, EXPORTED = 0, 1


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per message from all its row versions (ledger columns, ``version`` and ``deleted``).

    A deletion is final: neither a later admission nor the outcome of a run that
    worked on the message meanwhile brings it back. Otherwise the highest version
    holds. Runs that start from the same row write the same version; then a
    finished outcome comes before an open one and equal ones are settled by their
    values, so it doesn't matter which run ends first. Of repeated admissions
    the earliest creation holds.
    """
    age = F.timestamp_diff("MICROSECOND", F.col("created_date"), ntz("2100-01-01 00:00:00"))
    row = F.struct(*[c for c in versions.columns if c != "id"]).alias("row")
    newest = F.max(F.struct("deleted", "version", "processed_date", age.alias("age"), row)).alias("newest")
    return versions.groupBy("id").agg(newest).select("id", "newest.row.*").select(*versions.columns)


def admitted_versions(rows: DataFrame) -> DataFrame:
    """New ledger rows as first versions of their messages."""
    return rows.withColumns({"version": F.lit(ADMITTED), "deleted": F.lit(False)})


def pass_versions(upserts: DataFrame, superseded: DataFrame) -> DataFrame:
    """What a pass changed in the ledger, as row versions. Both frames carry the ``version`` that the pass read."""
    changed = upserts.withColumn("deleted", F.lit(False)).unionByName(superseded.withColumn("deleted", F.lit(True)))
    return changed.withColumn("version", F.col("version") + 1)


def message_fates(added: DataFrame, attempts: DataFrame, after: DataFrame) -> DataFrame:
    """What a pass did with each row of ``added``, given its ``attempts`` and the ledger ``after`` it.

    ``fate`` is processed (attempted), superseded (no longer in the ledger) or
    waiting (its booking was not due).
    """
    outcome = attempts.select("id", F.struct("done", "status", "matching_crns").alias("_outcome"))
    found = lookup(lookup(added.select("id", "booking_id", "event_type", "status"), outcome, ["id"], "_tried"),
                   after.select("id"), ["id"], "_kept")
    waiting = ~F.col("_tried") & F.col("_kept")
    return found.select(
        "id", "booking_id", "event_type",
        F.when(F.col("_tried"), "processed").when(F.col("_kept"), "waiting").otherwise("superseded").alias("fate"),
        F.when(waiting, False).otherwise(F.col("_outcome.done")).alias("done"),
        F.when(waiting, F.col("status")).otherwise(F.col("_outcome.status")).alias("status"),
        F.col("_outcome.matching_crns").alias("matching_crns"),
    )
