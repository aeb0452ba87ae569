"""Admission: route events, validate them against prison data, quarantine and enqueue.

Validation reasons are an ordered ``when`` chain, so the first failing check
wins whatever order Catalyst runs the joins in. A failed lookup is a reason of
its own, never a silently dropped row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.functions.columns import epoch_seconds
from custodylink.operators.joins import lookup
from custodylink.policy import BOOKING, STATUS, VALIDATED, Policy
from custodylink.session import materialize

ROUTE_STATUS = "status"
ROUTE_BOOKING = "booking"
ROUTE_DONE = "done"
ROUTE_NO_TYPE = "no_type"

# Admission verdict reasons, in the order they are checked.
NON_ZERO_SEQUENCE = "Non zero sequence"
LOOKUP_FAILED = "Lookup failed"
NO_SENTENCE_START_DATE = "No sentence start date"
NOT_ACTIVE = "Not an active booking"
NOT_INTERESTED_PRISON = "Not at an interested prison"
NO_MERGED_IDENTIFIER = "No merged identifier"

# Quarantine reasons, in the order they are checked.
BAD_JSON = "bad_json"
NO_TYPE = "no_type"
BAD_BOOKING_ID = "bad_booking_id"
BOOKING_NOT_FOUND = "booking_not_found"
SENTENCE_DETAIL_NOT_FOUND = "sentence_detail_not_found"

LEDGER_COLUMNS = [
    "id", "booking_id", "retry_count", "created_date", "delete_by", "event_type", "message",
    "processed_date", "reportable", "offender_no", "booking_no", "location_id",
    "location_description", "recall", "legal_status", "status", "matching_crns",
]

ADMITTED_COLUMNS = [
    "id", "booking_id", "event_type", "created_date", "retry_count", "delete_by", "status",
    "offender_no", "booking_no", "location_id", "location_description", "recall", "legal_status",
]


def allowed_prison(agency: Column, allowed: Sequence[str]) -> Column:
    """An empty list passes everything, null included; otherwise null fails."""
    if not allowed:
        return F.lit(True)
    return F.coalesce(agency.isin(list(allowed)), F.lit(False))


def route_events(messages: DataFrame, subscribed: Sequence[str] | None = None) -> DataFrame:
    """Route each message: status and booking-number changes to their handlers,
    every other type (movements included) done at once, a missing type apart."""
    event_type = F.col("event_type")
    handled = F.lit(True) if subscribed is None else event_type.isin(list(subscribed))
    route = (
        F.when(event_type.isNull(), F.lit(ROUTE_NO_TYPE))
        .when(handled & (event_type == STATUS), F.lit(ROUTE_STATUS))
        .when(handled & (event_type == BOOKING), F.lit(ROUTE_BOOKING))
        .otherwise(F.lit(ROUTE_DONE))
    )
    return messages.select("message_id", "event_type", route.alias("route"))


def significant_changes(messages: DataFrame) -> DataFrame:
    """Status changes with sequence 0: the one significant event of a sentence."""
    return messages.filter(
        (F.col("event_type") == STATUS) & F.col("status_seq").eqNullSafe(0)
    ).select("message_id", "booking_id")


def active_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.filter(F.coalesce(F.col("active_flag"), F.lit(False)))


def in_allowed_prisons(bookings: DataFrame, allowed: Sequence[str] | DataFrame) -> DataFrame:
    """Bookings at an allowed prison. ``allowed`` is a list of codes (empty
    passes everything) or a table of codes in ``agency_id`` (semi-joined, so
    a long list never goes through the driver)."""
    if isinstance(allowed, DataFrame):
        return bookings.join(allowed.select("agency_id").distinct(), "agency_id", "left_semi")
    return bookings.filter(allowed_prison(F.col("agency_id"), allowed))


def _booking_snapshot(bookings: DataFrame) -> DataFrame:
    return bookings.select(
        "booking_id", "active_flag", "agency_id", "offender_no", "booking_no",
        "location_description", "recall", "legal_status",
    )


def status_verdicts(messages: DataFrame, bookings: DataFrame, sentence_details: DataFrame,
                    allowed: Sequence[str] = ()) -> DataFrame:
    """Status-change messages with their verdict and the booking's snapshot."""
    status = messages.filter(F.col("event_type") == STATUS)
    with_booking = lookup(status, _booking_snapshot(bookings), ["booking_id"], "_booking_found")
    with_detail = lookup(
        with_booking,
        sentence_details.select("booking_id", "sentence_start_date"),
        ["booking_id"],
        "_detail_found",
    )
    reason = (
        F.when(~F.col("status_seq").eqNullSafe(0), F.lit(NON_ZERO_SEQUENCE))
        .when(~F.col("_booking_found") | ~F.col("_detail_found"), F.lit(LOOKUP_FAILED))
        .when(F.col("sentence_start_date").isNull(), F.lit(NO_SENTENCE_START_DATE))
        .when(~F.coalesce(F.col("active_flag"), F.lit(False)), F.lit(NOT_ACTIVE))
        .when(~allowed_prison(F.col("agency_id"), allowed), F.lit(NOT_INTERESTED_PRISON))
    )
    return with_detail.withColumn("reason", reason).withColumn("admitted", F.col("reason").isNull())


def merged_bookings(identifiers: DataFrame) -> DataFrame:
    """Bookings having at least one identifier of type exactly MERGED."""
    return identifiers.filter(F.col("type") == "MERGED").select("booking_id").distinct()


def booking_verdicts(messages: DataFrame, bookings: DataFrame, identifiers: DataFrame,
                     allowed: Sequence[str] = ()) -> DataFrame:
    """Booking-number-changed messages with verdict; the booking need not be active."""
    changes = messages.filter(F.col("event_type") == BOOKING)
    with_booking = lookup(changes, _booking_snapshot(bookings), ["booking_id"], "_booking_found")
    with_merged = lookup(with_booking, merged_bookings(identifiers), ["booking_id"], "_has_merged")
    reason = (
        F.when(~F.col("_booking_found"), F.lit(LOOKUP_FAILED))
        .when(~allowed_prison(F.col("agency_id"), allowed), F.lit(NOT_INTERESTED_PRISON))
        .when(~F.col("_has_merged"), F.lit(NO_MERGED_IDENTIFIER))
    )
    return with_merged.withColumn("reason", reason).withColumn("admitted", F.col("reason").isNull())


def validate_status_changes(messages: DataFrame, bookings: DataFrame, sentence_details: DataFrame,
                            allowed: Sequence[str] = ()) -> DataFrame:
    return status_verdicts(messages, bookings, sentence_details, allowed).select(
        "message_id", "booking_id", "admitted", "reason"
    )


def validate_booking_changes(messages: DataFrame, bookings: DataFrame, identifiers: DataFrame,
                             allowed: Sequence[str] = ()) -> DataFrame:
    return booking_verdicts(messages, bookings, identifiers, allowed).select(
        "message_id", "booking_id", "admitted", "reason"
    )


def needed_texts(decoded: DataFrame) -> DataFrame:
    """Decoded deliveries without the texts that admission never reads.

    Only a handled type can become a ledger row, and only a handled type, a
    missing type or an unreadable body a dead letter; the other deliveries, such as
    movements, go through joins and storage without their body and payload.
    """
    handled = F.col("event_type").isin(STATUS, BOOKING)
    return decoded.withColumns({
        # A body without a message id is identified by its hash.
        "body": F.when(handled | F.col("event_type").isNull() | F.col("message_id").isNull(), F.col("body")),
        "payload": F.when(handled, F.col("payload")),
    })


def quarantine_events(decoded: DataFrame, bookings: DataFrame, sentence_details: DataFrame) -> DataFrame:
    """Deliveries that cannot be admitted safely, with the first reason and raw text.

    Exact repeats of a delivery give one row. They are removed last, so only
    the few failing bodies are shuffled for it, and found by the hash of the body, so
    that no task keeps bodies that the caller doesn't read.

    Only status and booking-number types are looked up; any other type, a
    lower-case spelling included, is unhandled rather than failed.
    """
    event_type = F.col("event_type")
    handled = event_type.isin(STATUS, BOOKING)
    # The bookings are put together first, so that the deliveries are joined and moved once.
    known = lookup(bookings.select("booking_id"), sentence_details.select("booking_id"), ["booking_id"], "_detail_found")
    looked = lookup(needed_texts(decoded), known, ["booking_id"], "_booking_found").fillna(False, ["_detail_found"])
    reason = (
        F.when(~F.col("ok"), F.lit(BAD_JSON))
        .when(event_type.isNull(), F.lit(NO_TYPE))
        .when(handled & F.col("booking_id").isNull(), F.lit(BAD_BOOKING_ID))
        .when(handled & ~F.col("_booking_found"), F.lit(BOOKING_NOT_FOUND))
        .when(
            (event_type == STATUS) & F.col("status_seq").eqNullSafe(0) & ~F.col("_detail_found"),
            F.lit(SENTENCE_DETAIL_NOT_FOUND),
        )
    )
    return (
        looked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("delivery_id", "received_at", "reason", F.sha2("body", 256).alias("_body"))
        .agg(F.first("body").alias("raw"))
        .drop("_body")
    )


def enqueue(admitted: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """New ledger rows for admitted messages carrying their booking snapshot.

    Retry count 0, state VALIDATED, reportable, and expiry ``retention_days``
    after creation in epoch seconds. The id is the message id, so a
    redelivered message maps to the same ledger row.
    """
    return admitted.select(
        F.col("message_id").alias("id"),
        "booking_id",
        F.lit(0).alias("retry_count"),
        "created_date",
        (epoch_seconds(F.col("created_date")) + F.lit(policy.retention_days * 86400)).alias("delete_by"),
        "event_type",
        F.col("payload").alias("message"),
        F.lit(None).cast("timestamp_ntz").alias("processed_date"),
        F.lit(True).alias("reportable"),
        "offender_no",
        "booking_no",
        F.col("agency_id").alias("location_id"),
        "location_description",
        "recall",
        "legal_status",
        F.lit(VALIDATED).alias("status"),
        F.lit(None).cast("string").alias("matching_crns"),
    )


def admit(messages: DataFrame, bookings: DataFrame, sentence_details: DataFrame,
          identifiers: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Validate status and booking-number messages and enqueue the admitted ones
    as full ledger rows. Every other type is dropped.

    Both types are judged in one pass over the messages (one lookup of each
    table), with the same rules as ``validate_status_changes`` and
    ``validate_booking_changes``.
    """
    handled = messages.filter(F.col("event_type").isin(STATUS, BOOKING))
    # The bookings are put together first, so that the messages are joined and moved once.
    known = lookup(_booking_snapshot(bookings), sentence_details.select("booking_id", "sentence_start_date"), ["booking_id"], "_detail_found")
    known = lookup(known, merged_bookings(identifiers), ["booking_id"], "_has_merged")
    judged = lookup(handled, known, ["booking_id"], "_booking_found")
    is_status = F.col("event_type") == STATUS
    status_ok = (
        F.col("status_seq").eqNullSafe(0)
        & F.col("_booking_found") & F.col("_detail_found")
        & F.col("sentence_start_date").isNotNull()
        & F.coalesce(F.col("active_flag"), F.lit(False))
    )
    booking_ok = F.col("_booking_found") & F.col("_has_merged")
    admitted = judged.filter(
        F.when(is_status, status_ok).otherwise(booking_ok) & allowed_prison(F.col("agency_id"), policy.allowed)
    )
    return enqueue(admitted, policy)


ADMITTED = "admitted"
DROPPED = "dropped"
STILL_DEAD = "still_dead"
PURGED = "purged"


def replay_dead_letters(dead: DataFrame, bookings: DataFrame, sentence_details: DataFrame,
                        identifiers: DataFrame, purge: bool = False,
                        policy: Policy = Policy()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feed dead letters (delivery_id, received_at, reason, raw) back through
    admission, or purge them.

    Returns (one outcome per letter: admitted / dropped / still_dead /
    purged, with the message id of admitted letters; the new ledger rows; the
    letters that are still dead, with their new reason).
    """
    from custodylink.sources.envelopes import decode_envelopes, decoded_messages

    letters = dead.select("delivery_id", "received_at", F.col("raw").alias("body"))
    if purge:
        outcomes = letters.select(
            "delivery_id", "received_at", F.lit(PURGED).alias("outcome"), F.lit(None).cast("string").alias("message_id")
        )
        nothing = decoded_messages(decode_envelopes(letters.limit(0)))
        return outcomes, admit(nothing, bookings, sentence_details, identifiers, policy), dead.limit(0)
    decoded = materialize(needed_texts(decode_envelopes(letters)))
    still_dead = quarantine_events(decoded, bookings, sentence_details)
    ledger_rows = admit(decoded_messages(decoded), bookings, sentence_details, identifiers, policy)
    admitted_ids = ledger_rows.select(F.col("id").alias("message_id"), F.lit(True).alias("_admitted"))
    judged = lookup(
        lookup(decoded.select("delivery_id", "received_at", "message_id"), admitted_ids, ["message_id"], "_in_ledger"),
        still_dead.select("delivery_id", "received_at", F.lit(True).alias("_dead_again")),
        ["delivery_id", "received_at"], "_still_dead",
    )
    outcome = (
        F.when(F.col("_still_dead"), F.lit(STILL_DEAD))
        .when(F.col("_in_ledger"), F.lit(ADMITTED))
        .otherwise(F.lit(DROPPED))
    )
    outcomes = judged.select(
        "delivery_id", "received_at", outcome.alias("outcome"),
        F.when(F.col("_in_ledger") & ~F.col("_still_dead"), F.col("message_id")).alias("message_id"),
    )
    return outcomes, ledger_rows, still_dead
