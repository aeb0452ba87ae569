"""Linking prison bookings to probation cases.

A search request per booking carries the person's names, birth date and
numbers. Candidates are found by one equi-join per identifier (never a cross
join), labelled by the best tier they reach, then confirmed by a custodial
sentence starting within ``tolerance_days`` of the booking's latest primary
sentence (a band condition on an equi-join by CRN).

The tier rules stand in for a search service whose inner rule is not
specified; they are kept in one place so they can be replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.functions.columns import blank_to_null, join_sorted
from custodylink.operators.admission import allowed_prison
from custodylink.operators.joins import band_join, keyed, lookup, spread
from custodylink.session import materialize
from custodylink.policy import (
    ALL_SUPPLIED,
    ALL_SUPPLIED_ALIAS,
    EXTERNAL_KEY,
    NO_MATCH,
    NO_MATCH_WITH_SENTENCE_DATE,
    NOT_VALID,
    NOTHING,
    NUMBER_KEY,
    TOO_MANY_MATCHES,
    Policy,
)

LINKED = "LINKED"
NEW_LINK = "NEW_LINK"

# Tier order, best first.
TIERS = (ALL_SUPPLIED, ALL_SUPPLIED_ALIAS, NUMBER_KEY, EXTERNAL_KEY)


def latest_primary_sentence(terms: DataFrame) -> DataFrame:
    """Per booking, the latest start date of terms not consecutive to another.

    A term pointing at a missing term still counts as consecutive. Null when a
    booking has no such dated term.
    """
    primary_start = F.when(F.col("consecutive_to").isNull(), F.col("start_date"))
    return terms.groupBy("booking_id").agg(F.max(primary_start).alias("start_date"))


def match_requests(bookings: DataFrame, prisoners: DataFrame) -> DataFrame:
    """One search request per booking; PNC and CRO from the first prisoner record.

    ``found`` is false when the offender number has no prisoner record, which
    is an error for processing rather than a dropped row.
    """
    first = prisoners.groupBy("offender_no").agg(
        F.min(F.struct("ordinal", "pnc_number", "cro_number")).alias("_first")
    ).select(
        "offender_no",
        F.col("_first.pnc_number").alias("pnc_number"),
        F.col("_first.cro_number").alias("cro_number"),
    )
    people = bookings.select(
        "booking_id", "first_name", F.col("last_name").alias("surname"), "date_of_birth", "offender_no"
    )
    return lookup(people, first, ["offender_no"], "found").select(
        "booking_id", "first_name", "surname", "date_of_birth",
        F.col("offender_no").alias("noms_number"), "pnc_number", "cro_number",
        F.lit(True).alias("active_sentence"), "found",
    )


def _same(a: Column, b: Column) -> Column:
    """Trimmed, case-folded equality; null or blank on either side never matches."""
    return F.coalesce(blank_to_null(a) == blank_to_null(b), F.lit(False))


def _same_date(a: Column, b: Column) -> Column:
    return F.coalesce(a == b, F.lit(False))


def match_candidates(requests: DataFrame, cases: DataFrame) -> DataFrame:
    """Candidate cases per request, labelled with the best tier reached.

    Tiers: ALL_SUPPLIED (number, names, birth date and every supplied PNC or
    CRO agree), ALL_SUPPLIED_ALIAS (the same through one alias), NUMBER_KEY
    (the number agrees), EXTERNAL_KEY (PNC or CRO agrees). The first non-empty
    tier gives all its cases; a request with none gets one NOTHING row with a
    null CRN. Only active cases (``current_disposal = '1'``) are searched.
    """
    req = requests.select(
        "booking_id",
        F.col("first_name").alias("r_first"),
        F.col("surname").alias("r_surname"),
        F.col("date_of_birth").alias("r_dob"),
        blank_to_null(F.col("noms_number")).alias("r_noms"),
        blank_to_null(F.col("pnc_number")).alias("r_pnc"),
        blank_to_null(F.col("cro_number")).alias("r_cro"),
    )
    active = cases.filter(F.col("current_disposal") == "1").select(
        "crn",
        F.col("first_name").alias("c_first"),
        F.col("surname").alias("c_surname"),
        F.col("date_of_birth").alias("c_dob"),
        "aliases",
        blank_to_null(F.col("noms_number")).alias("c_noms"),
        blank_to_null(F.col("pnc_number")).alias("c_pnc"),
        blank_to_null(F.col("cro_number")).alias("c_cro"),
    )

    ids_agree = (
        (F.col("r_pnc").isNull() | F.coalesce(F.col("r_pnc") == F.col("c_pnc"), F.lit(False)))
        & (F.col("r_cro").isNull() | F.coalesce(F.col("r_cro") == F.col("c_cro"), F.lit(False)))
    )
    names_agree = (
        _same(F.col("r_first"), F.col("c_first"))
        & _same(F.col("r_surname"), F.col("c_surname"))
        & _same_date(F.col("r_dob"), F.col("c_dob"))
    )
    alias_agrees = F.exists(
        F.coalesce(F.col("aliases"), F.array()),
        lambda a: _same(F.col("r_first"), a["first_name"])
        & _same(F.col("r_surname"), a["surname"])
        & _same_date(F.col("r_dob"), a["date_of_birth"]),
    )
    by_number = (
        req.filter(F.col("r_noms").isNotNull())
        .join(spread(active.filter(F.col("c_noms").isNotNull())), F.col("r_noms") == F.col("c_noms"))
        .select(
            "booking_id", "crn",
            F.when(names_agree & ids_agree, 1).when(alias_agrees & ids_agree, 2).otherwise(3).alias("tier"),
        )
    )
    by_pnc = (
        req.filter(F.col("r_pnc").isNotNull())
        .join(spread(active.filter(F.col("c_pnc").isNotNull())), F.col("r_pnc") == F.col("c_pnc"))
        .select("booking_id", "crn", F.lit(4).alias("tier"))
    )
    by_cro = (
        req.filter(F.col("r_cro").isNotNull())
        .join(spread(active.filter(F.col("c_cro").isNotNull())), F.col("r_cro") == F.col("c_cro"))
        .select("booking_id", "crn", F.lit(4).alias("tier"))
    )
    pairs = (
        by_number.unionByName(by_pnc).unionByName(by_cro)
        .groupBy("booking_id", "crn").agg(F.min("tier").alias("tier"))
    )
    # Best tier per request as an aggregate joined back (a join that adaptive
    # execution can split), not a window that would hold a request's every
    # candidate in one task.
    best = pairs.groupBy("booking_id").agg(F.min("tier").alias("_best"))
    winners = pairs.join(keyed(best), "booking_id").filter(F.col("tier") == F.col("_best"))
    label = F.element_at(F.array(*[F.lit(t) for t in TIERS]), F.col("tier"))
    found = winners.select("booking_id", label.alias("matched_by"), "crn")
    nothing = requests.select("booking_id").join(keyed(pairs.select("booking_id")), "booking_id", "left_anti").select(
        "booking_id", F.lit(NOTHING).alias("matched_by"), F.lit(None).cast("string").alias("crn")
    )
    return found.unionByName(nothing)


def custodial_sentence_dates(convictions: DataFrame) -> DataFrame:
    """(crn, start date) of convictions with a custody record and a sentence
    start date, active or not. A custody struct whose fields are all null
    still counts as custodial."""
    return (
        convictions.filter(
            F.col("custody").isNotNull() & F.col("sentence").isNotNull() & F.col("sentence.start_date").isNotNull()
        )
        .select("crn", F.col("sentence.start_date").alias("start_date"))
        .distinct()
    )


def sentence_date_matches(candidates: DataFrame, booking_dates: DataFrame, custodial: DataFrame,
                          tolerance_days: int = 7) -> DataFrame:
    """Candidates confirmed by a custodial sentence within the tolerance, inclusive.

    ``booking_dates`` is (booking_id, start_date); bookings without a date
    confirm nothing. A band semi-join on CRN and date bucket: no pairs are
    materialised, and a CRN with very many sentences is compared per bucket.
    """
    dated = (
        candidates.filter(F.col("crn").isNotNull())
        .select("booking_id", "crn")
        .distinct()
        .join(
            keyed(booking_dates.filter(F.col("start_date").isNotNull()).select(
                "booking_id", F.col("start_date").alias("_booking_date")
            )),
            "booking_id",
        )
    )
    dates = custodial.select("crn", F.col("start_date").alias("_conviction_date"))
    return band_join(
        dated, dates, ["crn"], "_booking_date", "_conviction_date", tolerance_days, "left_semi"
    ).select("booking_id", "crn")


def tolerance_effect(candidates: DataFrame, booking_dates: DataFrame, custodial: DataFrame,
                     widest_days: int = 30) -> DataFrame:
    """Requests that fail, link or match too often at every tolerance from 0 to ``widest_days``.

    Only requests found through a PNC or CRO depend on a sentence date. What
    decides at any tolerance is how far the nearest and the second nearest
    candidate are, so each request is compared once, not once per tolerance.
    """
    dependent = candidates.filter(F.col("matched_by") == EXTERNAL_KEY).select("booking_id", "crn").distinct()
    dated = dependent.join(
        keyed(booking_dates.select("booking_id", F.col("start_date").alias("_booking_date"))), "booking_id"
    )
    near = band_join(
        dated, custodial.select("crn", F.col("start_date").alias("_conviction_date")), ["crn"],
        "_booking_date", "_conviction_date", widest_days,
    )
    apart = near.groupBy("booking_id", "crn").agg(
        F.min(F.abs(F.datediff("_conviction_date", "_booking_date"))).alias("days")
    )
    # At most one entry per day of the widest tolerance.
    at = F.array_sort(F.collect_list(F.struct("days", "n")))
    nearest = apart.groupBy("booking_id", "days").agg(F.count(F.lit(1)).alias("n")).groupBy("booking_id").agg(at.alias("at"))
    first = F.get("at", F.lit(0))
    pairs = (
        dependent.select("booking_id").distinct().join(keyed(nearest), "booking_id", "left")
        .select(
            first["days"].alias("first"),
            F.when(first["n"] > 1, first["days"]).otherwise(F.get("at", F.lit(1))["days"]).alias("second"),
        )
        .groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    )
    none = candidates.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("second"), F.lit(0).cast("bigint").alias("n")
    )
    tolerance = F.explode(F.sequence(F.lit(0), F.lit(widest_days))).alias("tolerance_days")
    enough = F.coalesce(F.col("first") <= F.col("tolerance_days"), F.lit(False))
    several = F.coalesce(F.col("second") <= F.col("tolerance_days"), F.lit(False))

    def total(test: Column) -> Column:
        return F.sum(F.when(test, F.col("n")).otherwise(0))

    return pairs.unionByName(none).select("first", "second", "n", tolerance).groupBy("tolerance_days").agg(
        total(~enough).alias("unconfirmed"), total(enough & ~several).alias("new_links"), total(several).alias("too_many")
    )


def match_statistics(candidates: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Per request: label, candidate and confirmed counts and sorted CRN lists.

    Candidates keep duplicate CRNs; confirmed CRNs are a set. One aggregation
    over the union of both, so a single shuffle by booking.
    """
    tagged = candidates.select("booking_id", "matched_by", "crn", F.lit(False).alias("_confirmed")).unionByName(
        confirmed.select(
            "booking_id", F.lit(None).cast("string").alias("matched_by"), "crn", F.lit(True).alias("_confirmed")
        )
    )
    candidate_crn = F.when(~F.col("_confirmed"), F.col("crn"))
    confirmed_crn = F.when(F.col("_confirmed"), F.col("crn"))
    stats = tagged.groupBy("booking_id").agg(
        F.max("matched_by").alias("matched_by"),
        F.count(candidate_crn).alias("matches"),
        join_sorted(F.collect_list(candidate_crn)).alias("crns"),
        F.size(F.collect_set(confirmed_crn)).cast("bigint").alias("filtered_matches"),
        join_sorted(F.collect_set(confirmed_crn)).alias("filtered_crns"),
        F.min(candidate_crn).alias("first_crn"),
        F.min(confirmed_crn).alias("confirmed_crn"),
    )
    return stats.filter(F.col("matched_by").isNotNull())


def classify_matches(stats: DataFrame, policy: Policy = Policy(), agency: str | None = None) -> DataFrame:
    """Decide each request from its statistics.

    A trusted label is already linked, to the smallest candidate CRN, without
    a date check. Otherwise by confirmed count: none without candidates is
    NO_MATCH, none with candidates NO_MATCH_WITH_SENTENCE_DATE, two or more
    TOO_MANY_MATCHES, exactly one a NEW_LINK. With an allow-list and an
    ``agency`` column, a booking outside it is NOT_VALID instead of linking.
    """
    trusted = F.col("matched_by").isin(list(policy.trusted))
    in_prison = allowed_prison(F.col(agency), policy.allowed) if agency else F.lit(True)
    n_confirmed = F.col("filtered_matches")
    outcome = (
        F.when(trusted & ~in_prison, F.lit(NOT_VALID))
        .when(trusted, F.lit(LINKED))
        .when((n_confirmed == 0) & (F.col("matches") == 0), F.lit(NO_MATCH))
        .when(n_confirmed == 0, F.lit(NO_MATCH_WITH_SENTENCE_DATE))
        .when(n_confirmed >= 2, F.lit(TOO_MANY_MATCHES))
        .when(~in_prison, F.lit(NOT_VALID))
        .otherwise(F.lit(NEW_LINK))
    )
    staged = stats.withColumn("outcome", outcome)
    crn = (
        F.when(F.col("outcome") == LINKED, F.col("first_crn"))
        .when(F.col("outcome") == NEW_LINK, F.col("confirmed_crn"))
    )
    matching = (
        F.when(F.col("outcome") == NO_MATCH, F.lit(""))
        .when(F.col("outcome") == NO_MATCH_WITH_SENTENCE_DATE, F.col("crns"))
        .when(F.col("outcome") == TOO_MANY_MATCHES, F.col("filtered_crns"))
        .when(F.col("outcome") == NEW_LINK, F.col("confirmed_crn"))
    )
    return staged.withColumn("crn", crn).withColumn("matching_crns", matching)


def linkage_statistics(bookings: DataFrame, prisoners: DataFrame, cases: DataFrame, terms: DataFrame,
                       convictions: DataFrame, policy: Policy = Policy(),
                       only_bookings: DataFrame | None = None,
                       known_candidates: DataFrame | None = None) -> dict[str, DataFrame]:
    """The matching chain for active bookings with a prisoner record.

    Returns the intermediate frames by name (requests, candidates, dates,
    confirmed, stats) so callers can reuse them in one plan.
    ``only_bookings`` (booking_id) restricts the work to those bookings.
    ``known_candidates`` (booking_id, matched_by, crn), the answers of a matching
    service, replace the search; a request without any has no match.
    """
    scope = bookings if only_bookings is None else bookings.join(keyed(only_bookings), "booking_id", "left_semi")
    requests = match_requests(scope.filter(F.coalesce(F.col("active_flag"), F.lit(False))), prisoners).filter("found")
    if known_candidates is None:
        candidates = materialize(match_candidates(requests, cases))
    else:
        candidates = requests.select("booking_id").join(
            spread(known_candidates.select("booking_id", "matched_by", "crn")), "booking_id", "left"
        ).withColumn("matched_by", F.coalesce("matched_by", F.lit(NOTHING)))
    dates = latest_primary_sentence(terms)
    if only_bookings is not None:
        convictions = convictions.join(keyed(candidates.select("crn")), "crn", "left_semi")
    confirmed = sentence_date_matches(candidates, dates, custodial_sentence_dates(convictions), policy.tolerance_days)
    stats = match_statistics(candidates, confirmed)
    return {"requests": requests, "candidates": candidates, "dates": dates, "confirmed": confirmed, "stats": stats}
