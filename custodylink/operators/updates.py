"""Keyed updates to the probation side: links, booking numbers, re-keying.

Each update is a set operation over the whole table as read, with the
collision rule stated in its docstring; results are returned alongside the
updated table so they can be counted and published. These rules stand in
for the probation service's own and are kept replaceable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodylink.operators.joins import band_join, keyed, lookup, spread
from custodylink.sources.tables import one_copy

INSERTED = "INSERTED"
UPDATED = "UPDATED"
ALREADY_SET = "ALREADY_SET"
NOT_FOUND = "NOT_FOUND"
DUPLICATES = "DUPLICATES"
CONFLICT = "CONFLICT"


def winning_links(links: DataFrame, prefer: list[str]) -> DataFrame:
    """One link per CRN: the one with the greatest ``prefer`` columns."""
    keys = [F.col(c).alias(f"_p{i}") for i, c in enumerate(prefer)]
    best = F.max(F.struct(*keys, "offender_no", "booking_id")).alias("_best")
    return links.groupBy("crn").agg(best).select(
        "crn",
        F.col("_best.offender_no").alias("offender_no"),
        F.col("_best.booking_id").alias("booking_id"),
    )


def link_offender_numbers(cases: DataFrame, links: DataFrame, prefer: list[str] | None = None) -> DataFrame:
    """Write the linked offender number onto each matched case.

    ``links`` holds (crn, offender_no, booking_id, ...). When several links
    name one CRN, the greatest ``prefer`` columns win (booking_id by
    default). Returns every case with ``linked`` and the winning link's
    ``linked_booking_id``.
    """
    winners = winning_links(links, prefer or ["booking_id"]).select(
        "crn", F.col("offender_no").alias("_linked_no"), F.col("booking_id").alias("linked_booking_id")
    )
    joined = lookup(cases, winners, ["crn"], "linked")
    return joined.withColumn("noms_number", F.coalesce(F.col("_linked_no"), F.col("noms_number"))).drop("_linked_no")


def number_writes(results: DataFrame) -> DataFrame:
    """The booking numbers that ``assign_booking_numbers`` wrote: ``crn``,
    ``conviction_index`` and ``booking_number``; the largest booking id wins."""
    return results.filter(F.col("result").isin(INSERTED, UPDATED)).groupBy("crn", "conviction_index").agg(
        F.max(F.struct("booking_id", "booking_no"))["booking_no"].alias("booking_number")
    )


def apply_conviction_changes(convictions: DataFrame, writes: DataFrame) -> DataFrame:
    """``convictions`` with the booking numbers of ``writes`` on their custody records.

    With a column ``replaced``, as for ``apply_case_changes``.
    """
    written = writes.withColumnRenamed("booking_number", "_new_number")
    number = F.col("custody").withField("booking_number", F.col("_new_number"))
    changed = F.col("_written") & _still_stands(writes, F.col("custody.booking_number"))
    return lookup(convictions, written, ["crn", "conviction_index"], "_written").withColumn(
        "custody", F.when(changed, number).otherwise(F.col("custody"))
    ).drop("_written", "_new_number", "replaced")


def apply_case_changes(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """``cases`` with the offender numbers of ``changes`` (``crn``, ``noms_number``).

    Where ``changes`` says which numbers it ``replaced``, it holds only for cases
    that still carry one of them: another number comes from a newer export.
    """
    changed = changes.withColumnRenamed("noms_number", "_new")
    return lookup(cases, changed, ["crn"], "_changed").withColumn(
        "noms_number", F.when(F.col("_changed") & _still_stands(changes, F.col("noms_number")), F.col("_new")).otherwise(F.col("noms_number"))
    ).drop("_changed", "_new", "replaced")


def newest_changes(earlier: DataFrame | None, later: DataFrame, keys: list[str]) -> DataFrame:
    """The changes of two passes as one: where both change a row, the later one holds."""
    return later if earlier is None else later.unionByName(earlier.join(keyed(later.select(*keys)), keys, "left_anti"))


def _still_stands(changes: DataFrame, number: Column) -> Column:
    return F.array_contains("replaced", F.coalesce(number, F.lit(""))) if "replaced" in changes.columns else F.lit(True)


def latest_changes(changes: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The last ``value`` that runs gave each key, and all values that they ``replaced`` ('' for none).

    ``changes`` has the keys, ``value``, the one ``replaced`` and ``changed_at``.
    Of changes at the same time the greatest value holds, whichever run ended first.
    """
    return changes.groupBy(*keys).agg(
        F.max(F.struct("changed_at", value))[value].alias(value), F.collect_set(F.coalesce("replaced", F.lit(""))).alias("replaced")
    )


def number_targets(requests: DataFrame, convictions: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """The custody records that a booking number could belong to: how many (``_n``) and the first (``_one``).

    ``requests`` has a row for each case of a booking: ``booking_id``,
    ``start_date`` and ``crn``. Targets are the cases' active custodial
    convictions that start within the tolerance. Bookings without one are left out.
    """
    # Only the cases in question reach the shuffles below.
    custodial = one_copy(
        convictions.filter(
            F.col("custody").isNotNull() & F.coalesce(F.col("active"), F.lit(False)) & F.col("sentence.start_date").isNotNull()
        ).join(spread(requests.select("crn")), "crn", "left_semi"), "convictions",
    ).select(
        "crn", "conviction_index",
        F.col("sentence.start_date").alias("_conviction_date"),
        F.col("custody.booking_number").alias("previous"),
    )
    return band_join(requests, custodial, ["crn"], "start_date", "_conviction_date", tolerance_days).groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("crn", "conviction_index", "previous")).alias("_one")
    )


def assign_booking_numbers(convictions: DataFrame, cases: DataFrame, requests: DataFrame,
                           tolerance_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Write the booking number onto the custody record it belongs to.

    ``requests`` is (booking_id, offender_no, booking_no, start_date). Targets
    are active custodial convictions, starting within the tolerance, of cases
    whose number equals the offender number exactly. No target is NOT_FOUND,
    several DUPLICATES; one is INSERTED, ALREADY_SET or UPDATED by its previous
    booking number. Returns (updated convictions, one result per request).
    """
    holders = cases.filter(F.col("noms_number").isNotNull()).select("crn", F.col("noms_number").alias("offender_no"))
    dated = requests.filter(F.col("start_date").isNotNull() & F.col("offender_no").isNotNull())
    per_request = number_targets(dated.join(spread(holders), "offender_no"), convictions, tolerance_days)
    results = lookup(
        dated.select("booking_id", "booking_no"), per_request, ["booking_id"], "_has_target"
    )
    single = F.col("_n") == 1
    result = (
        F.when(~F.col("_has_target"), F.lit(NOT_FOUND))
        .when(~single, F.lit(DUPLICATES))
        .when(F.col("_one.previous").isNull(), F.lit(INSERTED))
        .when(F.col("_one.previous") == F.col("booking_no"), F.lit(ALREADY_SET))
        .otherwise(F.lit(UPDATED))
    )
    results = results.select(
        "booking_id", "booking_no", result.alias("result"),
        F.when(single, F.col("_one.crn")).alias("crn"),
        F.when(single, F.col("_one.conviction_index")).alias("conviction_index"),
    )
    return apply_conviction_changes(one_copy(convictions, "convictions"), number_writes(results)), results


def replace_offender_numbers(cases: DataFrame, pairs: DataFrame,
                             claim: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Re-key every case holding a former offender number to the current one.

    ``pairs`` holds ``old_offender_no``, ``new_offender_no`` and ``booking_id``
    (and any further columns, such as a message ``id``). When several pairs
    claim one old number, the pair with the smallest ``claim`` wins (by
    default the largest booking_id) and the others are NOT_FOUND. For a
    winning pair: no case holding the old number is NOT_FOUND, a case already
    holding the new one makes every holder a CONFLICT, otherwise each holder
    is UPDATED. Judged on the table as read, one hop per pass.

    Returns (cases with ``changed``, one result per pair, one result per
    case: pair columns plus ``crn`` and ``result``).
    """
    claim = claim if claim is not None else -F.col("booking_id")
    payload = [c for c in pairs.columns if c != "old_offender_no"]
    winners = pairs.withColumn("_claim", claim).groupBy("old_offender_no").agg(
        F.min(F.struct("_claim", *payload)).alias("_w")
    ).select("old_offender_no", *[F.col(f"_w.{c}").alias(c) for c in payload])
    losers = pairs.join(keyed(winners), ["old_offender_no", *payload], "left_anti")

    held = cases.filter(F.col("noms_number").isNotNull())
    holders = held.groupBy(F.col("noms_number").alias("old_offender_no")).agg(F.count(F.lit(1)).alias("_holders"))
    taken = held.select(F.col("noms_number").alias("new_offender_no")).distinct()
    judged = lookup(lookup(winners, holders, ["old_offender_no"], "_held"), taken, ["new_offender_no"], "_taken")
    pair_result = (
        F.when(~F.col("_held"), F.lit(NOT_FOUND)).when(F.col("_taken"), F.lit(CONFLICT)).otherwise(F.lit(UPDATED))
    )
    pair_results = judged.select("old_offender_no", *payload, pair_result.alias("result")).unionByName(
        losers.select("old_offender_no", *payload, F.lit(NOT_FOUND).alias("result"))
    )
    per_case = held.select("crn", F.col("noms_number").alias("old_offender_no")).join(
        spread(pair_results.filter(F.col("result") != NOT_FOUND)), "old_offender_no"
    )
    case_results = per_case.unionByName(
        pair_results.filter(F.col("result") == NOT_FOUND).withColumn("crn", F.lit(None).cast("string"))
    )
    rekeys = per_case.filter(F.col("result") == UPDATED).select(
        "crn",
        F.col("new_offender_no").alias("_new"),
        F.col("old_offender_no").alias("previous_offender_no"),
        F.col("booking_id").alias("rekey_booking_id"),
    )
    updated = lookup(cases, rekeys, ["crn"], "changed").withColumn(
        "noms_number", F.when(F.col("changed"), F.col("_new")).otherwise(F.col("noms_number"))
    ).drop("_new")
    return updated, pair_results, case_results


def stale_offender_numbers(cases: DataFrame, pairs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Probation cases still holding an offender number that a prison merge
    replaced, with the number now in use: the re-keying backlog.

    ``pairs`` is (booking_id, old_offender_no, new_offender_no), one per
    booking and former number. A held number is stale when it is the former
    number of a merge into another number and no booking uses it any more.
    One row per (case, number now in use); ``bookings`` counts the bookings
    whose merges point that way, and ``current_already_held`` says whether
    some case already holds the number now in use (re-keying would then be
    a conflict). Every step is an aggregate or an equi-join on a number.
    """
    in_use = bookings.select(F.col("offender_no").alias("held_offender_no")).distinct()
    replaced = (
        pairs.filter(
            (F.length("old_offender_no") > 0) & ~F.col("old_offender_no").eqNullSafe(F.col("new_offender_no"))
        )
        .groupBy(
            F.col("old_offender_no").alias("held_offender_no"),
            F.col("new_offender_no").alias("current_offender_no"),
        )
        .agg(F.count(F.lit(1)).alias("bookings"))
        .join(spread(in_use), "held_offender_no", "left_anti")
    )
    held = cases.filter(F.col("noms_number").isNotNull()).select(
        "crn", F.col("noms_number").alias("held_offender_no")
    )
    holders = cases.filter(F.col("noms_number").isNotNull()).select(
        F.col("noms_number").alias("current_offender_no")
    ).distinct()
    stale = held.join(spread(replaced), "held_offender_no")
    return lookup(stale, holders, ["current_offender_no"], "current_already_held").select(
        "crn", "held_offender_no", "current_offender_no", "bookings", "current_already_held"
    )
