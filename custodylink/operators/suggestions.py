"""Probation cases for bookings that no identifier matches, by similar name.

Comparing everyone with the same birth date would pair very many people under a
placeholder date. Names at most two edits apart in total always agree in one of
three ways: the first names are equal, the surnames are, or each differs by one
edit. Each way is an equi-join. First names one edit apart are equal after
leaving out one character on both sides; surnames one edit apart still begin or
end with the same two letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.functions.columns import blank_to_null
from custodylink.operators.joins import keyed, spread
from custodylink.operators.linkage import sentence_date_matches
from custodylink.policy import NOTHING

MOST_EDITS = 2


def _one_left_out(name: Column) -> Column:
    """The name itself and the name without each of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.overlay(name, F.lit(""), i, F.lit(1)))
    return F.array_distinct(F.concat(F.array(name), shorter))


def _ends(name: Column) -> Column:
    """Texts of which names one edit apart share at least one: both ends, and the same text for all short names."""
    ends = F.array(F.concat(F.lit("<"), F.left(name, F.lit(2))), F.concat(F.lit(">"), F.right(name, F.lit(2))))
    return F.when(F.length(name) <= 4, F.concat(ends, F.array(F.lit("")))).otherwise(ends)


def _people(table: DataFrame, key: str, first: Column, surname: Column, born: Column) -> DataFrame:
    """``key``, cleaned names, birth date and a row for each way in which a similar person would agree."""
    named = table.select(key, blank_to_null(first).alias("first"), blank_to_null(surname).alias("surname"), born.alias("born")).dropna()
    both = F.flatten(F.transform(_one_left_out(F.col("first")), lambda a: F.transform(
        _ends(F.col("surname")), lambda b: F.xxhash64(F.lit(0), a, b))))
    ways = F.concat(F.array(F.xxhash64(F.lit(1), "first"), F.xxhash64(F.lit(2), "surname")), both)
    return named.distinct().withColumn("way", F.explode(F.array_distinct(ways)))


def suggest_matches(bookings: DataFrame, candidates: DataFrame, cases: DataFrame, booking_dates: DataFrame,
                    custodial: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """Cases whose person has the booking's birth date and a name at most two edits away.

    Looks at the bookings that ``candidates`` labels NOTHING, and at every case
    under its own name and its aliases. ``edits`` is the smallest number of
    inserted, deleted or replaced characters over both names; case and
    surrounding spaces don't count, and blank names or dates never fit.
    ``sentence_confirmed`` tells whether a custodial sentence of the case starts
    within the tolerance of the booking's.
    """
    unmatched = bookings.join(keyed(candidates.filter(F.col("matched_by") == NOTHING)), "booking_id", "left_semi")
    wanted = _people(unmatched, "booking_id", F.col("first_name"), F.col("last_name"), F.col("date_of_birth"))
    own = F.array(F.struct("first_name", "surname", "date_of_birth"))
    identities = cases.select("crn", F.explode(F.concat(own, F.coalesce("aliases", F.array()))).alias("person"))
    # A birth date that no such booking has needs no comparison.
    identities = identities.join(keyed(unmatched.select(F.col("date_of_birth").alias("_born"))), F.col("person.date_of_birth") == F.col("_born"), "left_semi")
    known = _people(identities, "crn", F.col("person.first_name"), F.col("person.surname"), F.col("person.date_of_birth"))
    edits = sum(F.levenshtein(F.col(name), F.col(f"known_{name}")) for name in ("first", "surname"))
    close = (
        wanted.join(spread(known.withColumnsRenamed({"first": "known_first", "surname": "known_surname"})), ["born", "way"])
        .select("booking_id", "crn", edits.alias("edits")).filter(F.col("edits") <= MOST_EDITS)
        .groupBy("booking_id", "crn").agg(F.min("edits").alias("edits"))
    )
    confirmed = sentence_date_matches(close, booking_dates, custodial, tolerance_days).withColumn("confirmed", F.lit(True))
    return close.join(keyed(cases.select("crn", "noms_number")), "crn").join(keyed(confirmed), ["booking_id", "crn"], "left").select(
        "booking_id", "crn", "edits", "noms_number", F.coalesce("confirmed", F.lit(False)).alias("sentence_confirmed")
    )
