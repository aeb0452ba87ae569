"""Reference-data lookups for ledger rows and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodylink.operators.joins import keyed, lookup
from custodylink.policy import MOVEMENT, STATUS
from custodylink.sources.tables import one_copy


def with_booking(ledger: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each ledger row with the booking's current number, activity and prison.

    Uses the current booking, not the snapshot taken at admission.
    """
    current = bookings.select("booking_id", "offender_no", "active_flag", "agency_id")
    return lookup(ledger.select("id", "booking_id"), current, ["booking_id"], "found").select(
        "id", "booking_id", "found", "offender_no", "active_flag", "agency_id"
    )


def with_sentence_detail(ledger: DataFrame, sentence_details: DataFrame) -> DataFrame:
    """Status-change ledger rows with the sentence start date.

    A missing detail row (``found`` false) is an error for processing; a null
    start date is a rejection.
    """
    rows = ledger.filter(F.col("event_type") == STATUS).select("id", "booking_id")
    joined = lookup(rows, sentence_details.select("booking_id", "sentence_start_date"), ["booking_id"], "found")
    return joined.select(
        "id", "booking_id", "found", "sentence_start_date",
        (F.col("found") & F.col("sentence_start_date").isNotNull()).alias("has_start_date"),
    )


def merged_identifiers(bookings: DataFrame, identifiers: DataFrame) -> DataFrame:
    """(booking, former number, current number) for each MERGED identifier.

    The type compares exactly; the value is stripped of surrounding white
    space; repeated identifier rows give one pair.
    """
    merged = (
        identifiers.filter(F.col("type") == "MERGED")
        .select("booking_id", F.regexp_replace("value", r"^\s+|\s+$", "").alias("old_offender_no"))
        .distinct()
    )
    return merged.join(
        keyed(bookings.select("booking_id", F.col("offender_no").alias("new_offender_no"))), "booking_id"
    )


def with_movement(messages: DataFrame, movements: DataFrame) -> DataFrame:
    """Each movement event with its movement record; a miss gives nulls."""
    events = messages.filter(F.col("event_type") == MOVEMENT).select("message_id", "booking_id", "movement_seq")
    records = one_copy(movements, "movements").select(
        "booking_id", "movement_seq", "movement_type", "direction_code", "from_agency", "to_agency"
    )
    return lookup(events, records, ["booking_id", "movement_seq"], "found").select(
        "message_id", "booking_id", "movement_seq", "found",
        "movement_type", "direction_code", "from_agency", "to_agency",
    )
