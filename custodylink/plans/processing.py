"""Processing passes over the ledger.

``process_status_changes`` is the whole linkage job for status-change rows
and ``process_booking_changes`` the re-keying job for booking-number changes.
``first_pass`` releases held-back bookings, drops superseded rows and runs
both; ``retry_pass`` reprocesses one retry tier. Each pass builds one
``decisions`` frame (one outcome per ledger row); ledger upserts, case and
conviction updates, outbound events and audit rows are all projections of
it.

Matching is done once per distinct booking and joined back to the ledger
rows, so a booking with many pending rows is matched once. Writes happen
in phases over the whole pass: links first, then booking numbers on the
linked cases, then re-keying; each phase sees the table the previous one
produced.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodylink.functions.columns import EPOCH, ntz
from custodylink.operators import coalesce as co
from custodylink.operators.admission import in_allowed_prisons
from custodylink.operators.joins import keyed, lookup, spread
from custodylink.operators.ledger import BOOKING_NOT_FOUND, apply_attempts, merge_ledger, retry_candidates
from custodylink.operators.linkage import (
    LINKED,
    NEW_LINK,
    classify_matches,
    latest_primary_sentence,
    linkage_statistics,
)
from custodylink.operators.lookups import merged_identifiers
from custodylink.operators.outbox import identifier_added_events, identifier_updated_events
from custodylink.operators.updates import (
    DUPLICATES,
    NOT_FOUND,
    apply_case_changes,
    apply_conviction_changes,
    assign_booking_numbers,
    link_offender_numbers,
    number_writes,
    replace_offender_numbers,
    winning_links,
)
from custodylink.policy import (
    BOOKING,
    BOOKING_NUMBER_NOT_ASSIGNED,
    COMPLETED,
    ERROR,
    NO_LONGER_VALID,
    NO_MATCH,
    NO_MATCH_WITH_SENTENCE_DATE,
    NOT_VALID,
    STATUS,
    TOO_MANY_MATCHES,
    Policy,
)
from custodylink.session import materialize
from custodylink.sources.tables import Tables

_PAYLOAD = T.StructType([
    T.StructField("bookingId", T.StringType()),
    T.StructField("imprisonmentStatusSeq", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

ATTEMPT_COLUMNS = [
    "id", "booking_id", "event_type", "created_date", "retry_count", "delete_by", "attempted_at",
    "done", "status", "matching_crns", "retry_until", "error_reason",
]


# What a pass reads of the ledger rows it works on.
_ROW_COLUMNS = ["id", "booking_id", "event_type", "created_date", "retry_count", "delete_by", "message"]


@dataclass
class Refs:
    """Reference tables a pass reads."""

    bookings: DataFrame
    prisoners: DataFrame
    sentence_details: DataFrame
    sentence_terms: DataFrame
    booking_identifiers: DataFrame
    probation_cases: DataFrame
    convictions: DataFrame
    # Candidates a matching service found (booking_id, matched_by, crn); without
    # them the pass searches the cases itself.
    candidates: DataFrame | None = None

    @classmethod
    def read(cls, tables: Tables) -> Refs:
        return cls(
            tables.bookings(), tables.prisoners(), tables.sentence_details(), tables.sentence_terms(),
            tables.booking_identifiers(), tables.probation_cases(), tables.convictions(),
        )

    def for_bookings(self, rows: DataFrame) -> Refs:
        """Only what concerns the bookings of ``rows``, so a pass costs as much as the bookings it works on."""
        due = materialize(rows.select("booking_id").distinct())

        def of_due(table: DataFrame) -> DataFrame:
            return table.join(keyed(due), "booking_id", "left_semi")

        bookings = of_due(self.bookings)
        return replace(
            self, bookings=bookings, prisoners=self.prisoners.join(spread(bookings.select("offender_no")), "offender_no", "left_semi"),
            sentence_details=of_due(self.sentence_details), sentence_terms=of_due(self.sentence_terms),
            booking_identifiers=of_due(self.booking_identifiers),
        )

    def after(self, case_changes: DataFrame, conviction_changes: DataFrame) -> Refs:
        """The tables as a pass left them, for the pass after it."""
        return replace(
            self, probation_cases=apply_case_changes(self.probation_cases, case_changes),
            convictions=apply_conviction_changes(self.convictions, conviction_changes),
        )


def _parse_status_rows(rows: DataFrame) -> DataFrame:
    parsed = F.from_json("message", _PAYLOAD, {"columnNameOfCorruptRecord": "_corrupt"})
    staged = rows.withColumn("_m", parsed)
    good = (
        F.col("_m").isNotNull()
        & F.col("_m._corrupt").isNull()
        & F.coalesce(F.ltrim("message").startswith("{"), F.lit(False))
        & F.coalesce(F.col("_m.bookingId").rlike(r"^-?[0-9]+$"), F.lit(False))
    )
    seq_text = F.col("_m.imprisonmentStatusSeq")
    seq = F.when(seq_text.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.when(seq_text.rlike(r"^-?[0-9]+$"), seq_text.try_cast("bigint"))
    )
    return staged.withColumn("_good_message", good).withColumn("status_seq", seq).drop("_m")


def pending_status_changes(ledger: DataFrame) -> DataFrame:
    """Bookings with an unfinished status change that a pass would act on (sequence 0)."""
    rows = co.unfinished(ledger).filter(F.col("event_type") == STATUS)
    return _parse_status_rows(rows).filter(F.col("status_seq") == 0).select("booking_id").distinct()


def _outcome(rule_col: str = "rule") -> dict[str, F.Column]:
    rule = F.col(rule_col)
    done = rule.isin(1, 2, 3, 8, 10)
    status = (
        F.when(rule.isin(1, 2, 8), F.lit(NO_LONGER_VALID))
        .when(rule.isin(3, 10), F.lit(COMPLETED))
        .when(rule == 4, F.lit(NO_MATCH))
        .when(rule == 5, F.lit(NO_MATCH_WITH_SENTENCE_DATE))
        .when(rule == 6, F.lit(TOO_MANY_MATCHES))
        .when(rule == 7, F.lit(NOT_VALID))
        .when(rule == 9, F.lit(BOOKING_NUMBER_NOT_ASSIGNED))
        .otherwise(F.lit(ERROR))
    )
    crns = (
        F.when(rule == 4, F.lit(""))
        .when(rule == 5, F.col("crns"))
        .when(rule == 6, F.col("filtered_crns"))
        .when(rule.isin(9, 10), F.col("crn"))
    )
    return {"done": F.coalesce(done, F.lit(False)), "status": status, "matching_crns": crns}


def process_status_changes(rows: DataFrame, refs: Refs, as_of: datetime, policy: Policy = Policy()) -> dict[str, DataFrame]:
    """Decide every status-change ledger row (one outcome each).

    Rules, first match wins: sequence not 0 (1), no primary sentence date
    (2) and inactive booking (3) finish the row; otherwise the booking is
    matched and either retried as no match (4), unconfirmed (5), too many (6)
    or outside the prisons of interest (7), finished as no longer valid for a
    trusted match outside them (8), retried when the booking number could not
    be assigned (9), or completed (10). A bad message, a missing booking or
    a missing prisoner record is an ERROR retry. When several bookings would
    link one case, the one with the latest message does; ``linked_now`` marks
    the oldest of its rows, which made the link.

    Returns frames: ``decisions`` (per row), ``cases`` and ``convictions``
    (updated), ``links`` (applied), ``booking_results`` and ``outbox``.
    """
    rows = rows.filter(F.col("event_type") == STATUS)
    refs = refs.for_bookings(rows)
    staged = _parse_status_rows(rows.select(*_ROW_COLUMNS)).drop("message")
    booking_cols = refs.bookings.select(
        "booking_id", "active_flag", "agency_id", F.col("offender_no").alias("current_offender_no"),
        F.col("booking_no").alias("current_booking_no"),
    )
    staged = lookup(staged, booking_cols, ["booking_id"], "_booking_found")
    dates = latest_primary_sentence(refs.sentence_terms).select(
        "booking_id", F.col("start_date").alias("sentence_start_date")
    )
    staged = lookup(staged, dates, ["booking_id"], "_has_terms")
    staged = lookup(staged, refs.prisoners.select(F.col("offender_no").alias("current_offender_no")).distinct(), ["current_offender_no"], "_prisoner")
    pre_rule = (
        F.when(~F.col("_good_message"), F.lit("bad_message"))
        .when(~F.col("status_seq").eqNullSafe(0), F.lit("1"))
        .when(~F.col("_booking_found"), F.lit(BOOKING_NOT_FOUND))
        .when(F.col("sentence_start_date").isNull(), F.lit("2"))
        .when(~F.coalesce(F.col("active_flag"), F.lit(False)), F.lit("3"))
        .when(~F.col("_prisoner"), F.lit("prisoner_not_found"))
        .otherwise(F.lit("match"))
    )
    staged = materialize(staged.withColumn("_pre", pre_rule))

    # Of a booking's rows the oldest makes the link; its latest message decides between bookings.
    to_match = staged.filter(F.col("_pre") == "match").groupBy("booking_id").agg(
        F.min(F.struct("created_date", "id"))["id"].alias("link_row"), F.max("created_date").alias("claimed_at")
    )
    chain = linkage_statistics(
        refs.bookings, refs.prisoners, refs.probation_cases, refs.sentence_terms, refs.convictions,
        policy, only_bookings=to_match, known_candidates=refs.candidates,
    )
    stats = chain["stats"].join(keyed(refs.bookings.select("booking_id", "agency_id", "offender_no", "booking_no")), "booking_id")
    classified = materialize(classify_matches(stats, policy, agency="agency_id"))

    links = classified.filter(F.col("outcome") == NEW_LINK).join(keyed(to_match), "booking_id").select(
        "crn", "offender_no", "booking_id", "booking_no", "link_row", "claimed_at"
    )
    applied = materialize(
        links.join(keyed(winning_links(links, ["claimed_at", "booking_id"]).select("crn", "booking_id")), ["crn", "booking_id"])
        .select("booking_id", "offender_no", "booking_no", "crn", "link_row")
    )
    cases = link_offender_numbers(refs.probation_cases, applied)

    needs_number = classified.filter(F.col("outcome").isin(LINKED, NEW_LINK)).join(
        keyed(dates.select("booking_id", F.col("sentence_start_date").alias("start_date"))), "booking_id"
    ).select("booking_id", "offender_no", "booking_no", "start_date")
    convictions, booking_results = assign_booking_numbers(
        refs.convictions, cases.drop("linked", "linked_booking_id"), needs_number, policy.tolerance_days
    )
    booking_results = materialize(booking_results)
    per_booking = lookup(
        classified,
        booking_results.select("booking_id", F.col("result").alias("booking_number_result")),
        ["booking_id"], "_numbered",
    ).join(keyed(applied.select("booking_id", "link_row")), "booking_id", "left")
    trusted = F.col("matched_by").isin(list(policy.trusted))
    rule = (
        F.when(F.col("outcome") == NO_MATCH, 4)
        .when(F.col("outcome") == NO_MATCH_WITH_SENTENCE_DATE, 5)
        .when(F.col("outcome") == TOO_MANY_MATCHES, 6)
        .when((F.col("outcome") == NOT_VALID) & ~trusted, 7)
        .when(F.col("outcome") == NOT_VALID, 8)
        .when(F.col("booking_number_result").isin(NOT_FOUND, DUPLICATES), 9)
        .otherwise(10)
    )
    per_booking = per_booking.select(
        "booking_id", rule.alias("_match_rule"), "matched_by", "matches", "crns", "filtered_matches",
        "filtered_crns", "crn", "link_row", "booking_number_result",
    )
    decided = staged.join(keyed(per_booking), "booking_id", "left")
    rule_col = (
        F.when(F.col("_pre").isin("1", "2", "3"), F.col("_pre").cast("int"))
        .when(F.col("_pre") == "match", F.col("_match_rule"))
    )
    error_reason = F.when(~F.col("_pre").isin("1", "2", "3", "match"), F.col("_pre"))
    decided = decided.withColumn("rule", rule_col).withColumn("error_reason", error_reason)
    decided = decided.withColumns(_outcome("rule")).withColumn("attempted_at", ntz(as_of))
    decisions = decided.select(
        *[c for c in ATTEMPT_COLUMNS if c not in ("retry_until",)],
        F.lit(None).cast("date").alias("retry_until"),
        "rule", "status_seq", "active_flag", "agency_id",
        F.col("current_offender_no").alias("offender_no"), F.col("current_booking_no").alias("booking_no"),
        "sentence_start_date", "matched_by", "matches", "crns", "filtered_matches", "filtered_crns", "crn",
        F.coalesce(F.col("id") == F.col("link_row"), F.lit(False)).alias("linked_now"), "booking_number_result",
    )
    outbox = identifier_added_events(applied, as_of)
    return {
        "decisions": decisions,
        "cases": cases,
        "convictions": convictions,
        "links": applied.drop("link_row"),
        "booking_results": booking_results,
        "outbox": outbox,
    }


def process_booking_changes(rows: DataFrame, refs: Refs, as_of: datetime,
                            cases: DataFrame | None = None, policy: Policy = Policy()) -> dict[str, DataFrame]:
    """Re-key probation cases for booking-number-changed ledger rows.

    Rows whose booking is at an allowed prison yield (old, new) pairs from the booking's MERGED
    identifiers. When several rows claim one old number, the latest
    ``created_date`` wins, then the smallest id; the others are NOT_FOUND.
    A row whose booking does not exist is an ERROR retry; every other row
    completes, also where the prison is not allowed. ``cases`` defaults to the table as read; pass the
    cases updated earlier in the pass to chain the phases.

    Returns frames: ``results`` (id, old_offender_no, new_offender_no, crn,
    result), ``decisions``, ``cases``, ``pair_results`` and ``outbox``.
    """
    cases = refs.probation_cases if cases is None else cases
    changes = rows.filter(F.col("event_type") == BOOKING)
    refs = refs.for_bookings(changes)
    allowed = in_allowed_prisons(refs.bookings, policy.allowed)
    existing = changes.join(keyed(allowed.select("booking_id")), "booking_id", "left_semi")
    pairs = merged_identifiers(refs.bookings, refs.booking_identifiers).join(
        spread(existing.select("id", "booking_id", "created_date")), "booking_id"
    ).dropDuplicates(["id", "old_offender_no"])
    micros = F.timestamp_diff("MICROSECOND", ntz(EPOCH), F.col("created_date"))
    claim = F.struct((-micros).alias("newest"), F.col("id").alias("id"))
    updated, pair_results, case_results = replace_offender_numbers(cases, pairs, claim)
    results = case_results.select("id", "old_offender_no", "new_offender_no", "crn", "result")
    found = F.col("_found")
    decisions = lookup(changes, refs.bookings.select("booking_id"), ["booking_id"], "_found").withColumns({
        "attempted_at": ntz(as_of),
        "done": found,
        "status": F.when(found, COMPLETED).otherwise(ERROR),
        "matching_crns": F.lit(None).cast("string"),
        "retry_until": F.lit(None).cast("date"),
        "error_reason": F.when(~found, BOOKING_NOT_FOUND),
    })
    changed = case_results.filter(F.col("result") == "UPDATED").join(
        keyed(refs.bookings.select("booking_id", "booking_no")), "booking_id"
    )
    outbox = identifier_updated_events(changed, as_of)
    return {
        "results": results,
        "decisions": decisions.select(*ATTEMPT_COLUMNS),
        "cases": updated,
        "pair_results": pair_results,
        "case_results": case_results,
        "outbox": outbox,
    }


def _other_decisions(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of unhandled types (movements included) complete as a no-op."""
    others = rows.filter(~F.col("event_type").isin(STATUS, BOOKING) | F.col("event_type").isNull())
    return others.select(*[c for c in ATTEMPT_COLUMNS if c in rows.columns]).withColumns({
        "attempted_at": ntz(as_of),
        "done": F.lit(True),
        "status": F.lit(COMPLETED),
        "matching_crns": F.lit(None).cast("string"),
        "retry_until": F.lit(None).cast("date"),
        "error_reason": F.lit(None).cast("string"),
    }).select(*ATTEMPT_COLUMNS)


def process_rows(rows: DataFrame, refs: Refs, as_of: datetime, policy: Policy = Policy()) -> dict[str, DataFrame]:
    """Status changes first, then booking-number changes on the cases the
    status phase updated, then every other type; one attempt per row."""
    status = process_status_changes(rows, refs, as_of, policy)
    linked_cases = status["cases"].drop("linked_booking_id")
    booking = process_booking_changes(rows, refs, as_of, linked_cases, policy)
    changed = booking["cases"].filter(F.col("linked") | F.col("changed")).select("crn", "noms_number")
    attempts = (
        status["decisions"].select(*ATTEMPT_COLUMNS)
        .unionByName(booking["decisions"])
        .unionByName(_other_decisions(rows, as_of))
    )
    return {
        "attempts": attempts,
        "status_decisions": status["decisions"],
        "booking_results": status["booking_results"],
        "links": status["links"],
        "replace_results": booking["pair_results"],
        "case_results": booking["case_results"],
        "cases": booking["cases"].drop("linked", "changed", "previous_offender_no", "rekey_booking_id"),
        "case_changes": changed,
        "convictions": status["convictions"],
        "conviction_changes": number_writes(status["booking_results"]),
        "outbox": status["outbox"].unionByName(booking["outbox"]),
    }


def first_pass(ledger: DataFrame, refs: Refs, as_of: datetime, policy: Policy = Policy()) -> dict[str, DataFrame]:
    """A processing tick: release due bookings, delete superseded rows,
    process the survivors in priority order and record the outcomes.

    The first pass ignores any retry-until date. Returns the new ``ledger``
    plus the pass's frames (``order`` numbers each booking's survivors).
    """
    due = co.due_first_attempts(ledger, as_of, policy.hold_back)
    pending = co.pending_for_due_bookings(ledger, co.due_bookings(due))
    survivors = co.coalesce_latest(pending)
    superseded = co.superseded_messages(pending, survivors)
    rows = materialize(ledger.select(*_ROW_COLUMNS).join(keyed(survivors.select("id")), "id", "left_semi"))
    out = process_rows(rows, refs, as_of, policy)
    out["attempts"] = materialize(out["attempts"])
    out["upserts"] = apply_attempts(ledger, out["attempts"], policy, honour_retry_until=False)
    out["ledger"] = merge_ledger(ledger, out["upserts"], superseded.select("id"))
    out["order"] = co.processing_order(survivors, policy)
    out["superseded"] = superseded
    return out


def retry_pass(ledger: DataFrame, refs: Refs, tier: str, as_of: datetime, policy: Policy = Policy()) -> dict[str, DataFrame]:
    """A retry tick for one tier: no hold-back, coalescing or ordering; a
    retry-until date, when an outcome gives one, replaces the expiry."""
    rows = materialize(retry_candidates(ledger, tier, policy).select(*_ROW_COLUMNS))
    out = process_rows(rows, refs, as_of, policy)
    out["attempts"] = materialize(out["attempts"])
    out["upserts"] = apply_attempts(ledger, out["attempts"], policy, honour_retry_until=True)
    out["superseded"] = ledger.limit(0)
    out["ledger"] = merge_ledger(ledger, out["upserts"], out["superseded"].select("id"))
    return out
