"""Bookings that could be synchronised but that no pending message will repair."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodylink.functions.columns import ntz
from custodylink.operators.admission import enqueue
from custodylink.operators.joins import keyed, spread
from custodylink.operators.linkage import LINKED, NEW_LINK
from custodylink.operators.updates import number_targets
from custodylink.policy import STATUS, Policy


def missed_bookings(bookings: DataFrame, classified: DataFrame, booking_dates: DataFrame, cases: DataFrame,
                    convictions: DataFrame, pending: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """Active bookings that a new status change would link or number.

    ``classified`` holds the match decisions on active bookings
    (``linkage.classify_matches``) and ``pending`` the bookings with an unfinished
    status change of sequence 0. Each booking is judged by itself, as if it were
    the only one to be processed. Returns ``crn``, ``new_link``, the booking
    number and the one that the custody record holds now.
    """
    matched = (
        classified.filter(F.col("outcome").isin(LINKED, NEW_LINK)).select("booking_id", "crn", (F.col("outcome") == NEW_LINK).alias("new_link"))
        .join(keyed(bookings.select("booking_id", "offender_no", "booking_no")), "booking_id")
        .join(keyed(booking_dates.filter(F.col("start_date").isNotNull())), "booking_id")
        .join(keyed(pending), "booking_id", "left_anti")
    )
    holders = cases.filter(F.col("noms_number").isNotNull()).select("crn", F.col("noms_number").alias("offender_no"))
    # The cases that carry the offender number once the link is made.
    searched = matched.drop("crn").join(spread(holders), "offender_no").select("booking_id", "start_date", "crn").unionByName(
        matched.filter("new_link").select("booking_id", "start_date", "crn")
    ).distinct()
    single = number_targets(searched, convictions, tolerance_days).filter(F.col("_n") == 1)
    return (
        matched.join(keyed(single), "booking_id").filter(F.col("new_link") | ~F.col("_one.previous").eqNullSafe(F.col("booking_no")))
        .select("booking_id", "crn", "new_link", "booking_no", F.col("_one.previous").alias("old_booking_number"))
    )


def resync_messages(missed: DataFrame, bookings: DataFrame, as_of: datetime, policy: Policy = Policy()) -> DataFrame:
    """A new status-change ledger row for each missed booking. Run again at the same time, it gives the same ids."""
    payload = F.to_json(F.struct(F.lit(STATUS).alias("eventType"), "booking_id", F.lit(0).alias("imprisonmentStatusSeq")))
    return enqueue(bookings.join(keyed(missed.select("booking_id")), "booking_id", "left_semi").select(
        "*", F.concat_ws("-", F.lit("resync"), "booking_id", F.lit(as_of.strftime("%Y%m%dT%H%M%S"))).alias("message_id"),
        F.lit(STATUS).alias("event_type"), ntz(as_of).alias("created_date"),
        F.replace(payload, F.lit("booking_id"), F.lit("bookingId")).alias("payload"),
    ), policy)
