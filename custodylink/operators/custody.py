"""Keeping probation custody records up to date with the prison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.operators.joins import keyed, lookup, spread
from custodylink.operators.updates import ALREADY_SET, DUPLICATES, UPDATED

OFFENDER_NOT_FOUND = "OFFENDER_NOT_FOUND"
BOOKING_NUMBER_NOT_FOUND = "BOOKING_NUMBER_NOT_FOUND"
KEY_DATES = [
    "confirmed_release_date", "conditional_release_date", "conditional_release_override_date", "licence_expiry_date",
    "parole_eligibility_date", "sentence_expiry_date", "topup_supervision_expiry_date", "release_date",
    "home_detention_curfew_eligibility_date",
]


def _location(text: Column) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def sync_custody_records(bookings: DataFrame, sentence_details: DataFrame, cases: DataFrame,
                         convictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write each active booking's prison and key dates onto its custody record.

    The record is the one active custodial conviction, of a case with the
    booking's offender number, that carries the booking number; ``convictions``
    holds one row per conviction, with the numbers assigned. Bookings without a
    location are left out. Returns (convictions with the new prison and a struct
    ``key_dates``, one result per booking). Should several bookings share a
    record, the largest booking id writes it.
    """
    located = bookings.filter(F.coalesce(F.col("active_flag"), F.lit(False))).select(
        "booking_id", "offender_no", "booking_no", _location(F.col("location_description")).alias("location")
    ).filter(F.col("location").isNotNull())
    holders = cases.filter(F.col("noms_number").isNotNull()).select("crn", F.col("noms_number").alias("offender_no"))
    custodial = convictions.filter(F.coalesce(F.col("active"), F.lit(False)) & F.col("custody").isNotNull()).select(
        "crn", "conviction_index", F.col("custody.booking_number").alias("booking_no"),
        _location(F.col("custody.institution.description")).alias("named"),
    )
    records = located.join(spread(holders), "offender_no").join(spread(custodial), ["crn", "booking_no"]).groupBy("booking_id").agg(
        F.count("*").alias("n"), F.min(F.struct("crn", "conviction_index", "named")).alias("record")
    )
    found = lookup(
        lookup(located, holders.select("offender_no").distinct(), ["offender_no"], "known"), records, ["booking_id"], "carried"
    ).join(keyed(sentence_details.select("booking_id", F.struct(*KEY_DATES).alias("dates"))), "booking_id", "left")
    single = F.coalesce(F.col("n") == 1, F.lit(False))
    result = (
        F.when(~F.col("known"), OFFENDER_NOT_FOUND).when(~F.col("carried"), BOOKING_NUMBER_NOT_FOUND)
        .when(~single, DUPLICATES).when(F.col("record.named") == F.col("location"), ALREADY_SET).otherwise(UPDATED)
    )
    results = found.select(
        "booking_id", "location", result.alias("result"),
        *[F.when(single, F.col(f"record.{name}")).alias(name) for name in ("crn", "conviction_index")],
        *[F.when(single, F.col(f"dates.{name}")).alias(name) for name in KEY_DATES],
    )
    writes = results.filter(F.col("crn").isNotNull()).groupBy("crn", "conviction_index").agg(
        F.max(F.struct("booking_id", "location", F.struct(*KEY_DATES).alias("dates"))).alias("new")
    )
    prison = F.col("custody").withField("institution", F.struct(F.col("new.location").alias("description")))
    updated = lookup(convictions, writes, ["crn", "conviction_index"], "written").select(
        *[F.when(F.col("written"), prison).otherwise(F.col("custody")).alias(c) if c == "custody" else F.col(c) for c in convictions.columns],
        F.col("new.dates").alias("key_dates"),
    )
    return updated, results


