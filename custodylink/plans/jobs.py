"""Standard jobs over a folder of input tables: ``job(spark, folder) -> DataFrame``.

Each job reads the tables it needs from ``folder`` and applies one operator
or pass with the standard settings of a processing tick at ``TICK``. These
are the entry points a scheduler (or a notebook) calls; the operators they
wrap take DataFrames and explicit parameters for any other setting.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodylink.operators import admission, audit, chains, coalesce, identifiers, ledger, linkage, lookups, metrics, reports, suggestions, traffic
from custodylink.operators import updates
from custodylink.operators.joins import keyed
from custodylink.operators.outbox import OUTBOX_COLUMNS, identifier_added_events, identifier_updated_events
from custodylink.plans import processing, runs
from custodylink.policy import STATUS, Policy
from custodylink.session import materialize, work_dir
from custodylink.sources.envelopes import DECODED_COLUMNS, decode_envelopes, decoded_messages
from custodylink.sources.tables import Tables

# The processing tick the standard jobs evaluate at (zone-free), and the
# retention tick of the expiry job.
TICK = datetime(2024, 4, 1)
RETENTION_TICK = datetime(2024, 4, 15)

# Hold-back of a live processing tick, and the longer one used to review
# which bookings a tick would release.
LIVE_HOLD_BACK = timedelta(minutes=60)
REVIEW_HOLD_BACK = timedelta(days=3)

# Window of the processed report.
PROCESSED_AFTER = datetime(2024, 2, 1)
PROCESSED_BEFORE = datetime(2024, 3, 1)

# The booking the ledger lookup job inspects (the busiest one).
INSPECTED_BOOKING = 1000000
# Bookings listed by the busiest-bookings report.
BUSIEST_TOP = 20

LIVE = Policy(hold_back=LIVE_HOLD_BACK)


def messages_of(t: Tables) -> DataFrame:
    """One row per distinct message id of the folder's decodable envelopes.

    Exact repeats of a delivery cannot change a message (it is taken from its
    earliest delivery), so the envelopes are not de-duplicated first: the
    per-message aggregation is the only shuffle.
    """
    return decoded_messages(decode_envelopes(t.envelopes(), distinct=False))


# Admission ---------------------------------------------------------------

def decode_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode_envelopes(Tables(spark, folder).envelopes()).select(*DECODED_COLUMNS)


def route_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return admission.route_events(messages_of(Tables(spark, folder)))


def significant_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return admission.significant_changes(messages_of(Tables(spark, folder)))


def active_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    bookings = Tables(spark, folder).bookings()
    return admission.active_bookings(bookings).select("booking_id", "offender_no", "agency_id")


def in_allowed_prisons_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-list: the prisons of the bookings table whose code starts A to M."""
    bookings = Tables(spark, folder).bookings()
    allowed = bookings.filter(F.col("agency_id").rlike("^[A-M]")).select("agency_id").distinct()
    return admission.in_allowed_prisons(bookings, allowed).select("booking_id", "agency_id")


def validate_status_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return admission.validate_status_changes(messages_of(t), t.bookings(), t.sentence_details())


def validate_booking_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return admission.validate_booking_changes(messages_of(t), t.bookings(), t.booking_identifiers())


def with_booking_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lookups.with_booking(t.ledger(), t.bookings())


def with_sentence_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lookups.with_sentence_detail(t.ledger(), t.sentence_details())


def merged_identifiers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lookups.merged_identifiers(t.bookings(), t.booking_identifiers())


def with_movement_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lookups.with_movement(messages_of(t), t.movements())


def admit_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    admitted = admission.admit(messages_of(t), t.bookings(), t.sentence_details(), t.booking_identifiers())
    return admitted.select(*admission.ADMITTED_COLUMNS)


def quarantine_events_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return admission.quarantine_events(decode_envelopes(t.envelopes(), distinct=False), t.bookings(), t.sentence_details())


def recent_log_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    dead = quarantine_events_job(spark, folder).select("delivery_id", "received_at", "reason")
    return reports.recent_log_entries(dead)


# Ledger ------------------------------------------------------------------

def load_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.load_ledger(Tables(spark, folder).ledger()).select(
        "id", "booking_id", "retry_count", "created_date", "delete_by", "event_type", "status",
        "processed_date", "finished", "expires_at",
    )


def expire_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    _, expired = ledger.expire_ledger(Tables(spark, folder).ledger(), RETENTION_TICK)
    return expired.select("id", "booking_id", "status", "processed_date", "delete_by")


def due_first_attempts_job(spark: SparkSession, folder: str) -> DataFrame:
    due = coalesce.due_first_attempts(Tables(spark, folder).ledger(), TICK, LIVE_HOLD_BACK)
    return due.select("id", "booking_id", "event_type", "created_date")


def _review_pending(t: Tables) -> DataFrame:
    rows = t.ledger()
    due = coalesce.due_bookings(coalesce.due_first_attempts(rows, TICK, REVIEW_HOLD_BACK))
    return coalesce.pending_for_due_bookings(rows, due)


def due_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    return coalesce.due_bookings(coalesce.due_first_attempts(Tables(spark, folder).ledger(), TICK, REVIEW_HOLD_BACK))


def pending_for_due_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    return _review_pending(Tables(spark, folder)).select("id", "booking_id", "event_type", "retry_count", "created_date")


def coalesce_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    return coalesce.coalesce_latest(_review_pending(Tables(spark, folder)))


def processing_order_job(spark: SparkSession, folder: str) -> DataFrame:
    survivors = coalesce.coalesce_latest(_review_pending(Tables(spark, folder)))
    return coalesce.processing_order(survivors).select("id", "booking_id", "event_type", "rank")


def superseded_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    pending = _review_pending(Tables(spark, folder))
    superseded = coalesce.superseded_messages(pending, coalesce.coalesce_latest(pending))
    return superseded.select("id", "booking_id", "event_type", "retry_count")


def retry_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.retry_candidates(Tables(spark, folder).ledger()).select("id", "retry_count", "tier")


def find_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    found = ledger.find_messages(
        Tables(spark, folder).ledger(), booking_id=INSPECTED_BOOKING, event_type=STATUS, processed=False
    )
    return found.select("id", "booking_id", "event_type", "retry_count", "status")


def isolate_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rows = t.ledger().filter(F.col("processed_date").isNull())
    return ledger.isolate_errors(rows, t.bookings())


# Linkage -----------------------------------------------------------------

def latest_primary_sentence_job(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.latest_primary_sentence(Tables(spark, folder).sentence_terms())


def match_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return linkage.match_requests(t.bookings(), t.prisoners())


def _chain(t: Tables) -> dict[str, DataFrame]:
    return linkage.linkage_statistics(
        t.bookings(), t.prisoners(), t.probation_cases(), t.sentence_terms(), t.convictions()
    )


def match_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return _chain(Tables(spark, folder))["candidates"]


def custodial_sentence_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.custodial_sentence_dates(Tables(spark, folder).convictions())


def sentence_date_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return _chain(Tables(spark, folder))["confirmed"]


def match_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    return _chain(Tables(spark, folder))["stats"].select(
        "booking_id", "matched_by", "matches", "crns", "filtered_matches", "filtered_crns"
    )


def _classified(t: Tables) -> DataFrame:
    return linkage.classify_matches(_chain(t)["stats"])


def classify_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return _classified(Tables(spark, folder)).select("booking_id", "outcome", "crn", "matching_crns")


def tolerance_effect_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that would link, fail or match too often at other date tolerances."""
    t = Tables(spark, folder)
    chain = _chain(t)
    return linkage.tolerance_effect(chain["candidates"], chain["dates"], linkage.custodial_sentence_dates(t.convictions()))


def suggest_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cases by similar name for bookings that no identifier matches."""
    t = Tables(spark, folder)
    chain = _chain(t)
    return suggestions.suggest_matches(
        t.bookings(), chain["candidates"], t.probation_cases(), chain["dates"], linkage.custodial_sentence_dates(t.convictions())
    )


def missed_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings to synchronise that no pending message will repair; each gets a new message."""
    root = work_dir(spark, "missed-bookings")
    return spark.read.parquet(runs.run_resync(spark, folder, f"{root}/out", f"{root}/ledger", TICK).path("missed_bookings"))


def sync_custody_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current prison and key dates onto probation custody records."""
    root = work_dir(spark, "custody-records")
    return spark.read.parquet(runs.run_custody_sync(spark, folder, f"{root}/out", f"{root}/ledger").path("results"))


def shared_identifiers_job(spark: SparkSession, folder: str) -> DataFrame:
    """PNC and CRO numbers, such as placeholders, that make matching return too many candidates."""
    t = Tables(spark, folder)
    return identifiers.shared_identifiers(t.prisoners(), t.probation_cases())


def duplicate_case_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Probation cases that are probably one person."""
    return identifiers.duplicate_case_groups(Tables(spark, folder).probation_cases())


def _new_links(t: Tables) -> DataFrame:
    return _classified(t).filter(F.col("outcome") == linkage.NEW_LINK).join(
        keyed(t.bookings().select("booking_id", "offender_no", "booking_no")), "booking_id"
    ).select("crn", "offender_no", "booking_id", "booking_no")


def link_offender_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return updates.link_offender_numbers(t.probation_cases(), _new_links(t)).select("crn", "noms_number", "linked")


def identifier_added_events_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    links = _new_links(t)
    cases = updates.link_offender_numbers(t.probation_cases(), links)
    applied = cases.filter("linked").select("crn", F.col("linked_booking_id").alias("booking_id")).join(
        keyed(links), ["crn", "booking_id"]
    )
    return identifier_added_events(applied, TICK).select(*OUTBOX_COLUMNS)


def _booking_number_requests(t: Tables) -> DataFrame:
    dates = linkage.latest_primary_sentence(t.sentence_terms())
    return admission.active_bookings(t.bookings()).select("booking_id", "offender_no", "booking_no").join(
        keyed(dates), "booking_id"
    ).filter(F.col("start_date").isNotNull())


def assign_booking_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, results = updates.assign_booking_numbers(t.convictions(), t.probation_cases(), _booking_number_requests(t))
    return results.select("booking_id", "result", "crn", "conviction_index")


def _replaced(t: Tables):
    pairs = lookups.merged_identifiers(t.bookings(), t.booking_identifiers())
    return updates.replace_offender_numbers(t.probation_cases(), pairs)


def replace_offender_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    cases, _, _ = _replaced(Tables(spark, folder))
    return cases.select("crn", "noms_number", "changed")


def identifier_updated_events_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, _, case_results = _replaced(t)
    changed = case_results.filter(F.col("result") == updates.UPDATED).join(
        keyed(t.bookings().select("booking_id", "booking_no")), "booking_id"
    )
    return identifier_updated_events(changed, TICK).select(*OUTBOX_COLUMNS)


def update_result_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    linked = updates.link_offender_numbers(t.probation_cases(), _new_links(t)).filter("linked").select(
        F.lit("link").alias("operation"), F.lit(linkage.LINKED).alias("result")
    )
    _, numbered = updates.assign_booking_numbers(t.convictions(), t.probation_cases(), _booking_number_requests(t))
    _, pair_results, _ = _replaced(t)
    results = linked.unionByName(
        numbered.select(F.lit("booking_number").alias("operation"), "result")
    ).unionByName(pair_results.select(F.lit("replace").alias("operation"), "result"))
    return audit.update_result_counts(results)


# Passes ------------------------------------------------------------------

def _unfinished(t: Tables) -> DataFrame:
    return t.ledger().filter(F.col("processed_date").isNull())


def process_status_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = processing.process_status_changes(_unfinished(t), processing.Refs.read(t), TICK, LIVE)
    return out["decisions"]


def process_booking_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    out = processing.process_booking_changes(_unfinished(t), processing.Refs.read(t), TICK)
    return out["results"]


def first_pass_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return processing.first_pass(t.ledger(), processing.Refs.read(t), TICK, LIVE)["attempts"]


def retry_pass_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return processing.retry_pass(t.ledger(), processing.Refs.read(t), "short", TICK, LIVE)["attempts"]


def _audit(t: Tables) -> DataFrame:
    out = processing.process_status_changes(_unfinished(t), processing.Refs.read(t), TICK, LIVE)
    return audit.audit_events(out["decisions"])


def audit_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(Tables(spark, folder))


def audit_event_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_event_counts(_audit(Tables(spark, folder)), TICK)


def successful_match_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit.successful_match_count(_audit(Tables(spark, folder)))


# Reports and metrics -----------------------------------------------------

def match_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.match_summary(Tables(spark, folder).ledger(), TICK)


def sla_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sla_breakdown(Tables(spark, folder).ledger(), TICK)


def in_progress_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.in_progress_report(Tables(spark, folder).ledger())


def not_matched_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.not_matched_report(Tables(spark, folder).ledger(), TICK, 7)


def processed_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.processed_report(
        Tables(spark, folder).ledger(), event_type=STATUS,
        processed_after=PROCESSED_AFTER, processed_before=PROCESSED_BEFORE,
    )


def summary_by_prison_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_by_prison(Tables(spark, folder).ledger(), TICK)


def expiring_unfinished_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.expiring_unfinished(Tables(spark, folder).ledger(), TICK)


def stale_offender_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cases still holding a merged-away offender number (the re-keying backlog)."""
    t = Tables(spark, folder)
    pairs = lookups.merged_identifiers(t.bookings(), t.booking_identifiers())
    return updates.stale_offender_numbers(t.probation_cases(), pairs, t.bookings())


def busiest_bookings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty bookings with the most unfinished ledger rows."""
    return reports.busiest_bookings(Tables(spark, folder).ledger(), BUSIEST_TOP)


def daily_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the matching backlog grows or shrinks, day by day."""
    return reports.daily_backlog(Tables(spark, folder).ledger())


def backlog_by_prison_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backlog_by_prison(Tables(spark, folder).ledger())


def recorded_attempts(rows: DataFrame) -> DataFrame:
    """The successful attempt each finished ledger row records: attempted at
    its processed date, with its retry count and creation time."""
    finished = rows.filter(F.col("processed_date").isNotNull())
    return finished.select(
        "id", "booking_id", "event_type", "created_date", "retry_count", "delete_by",
        F.col("processed_date").alias("attempted_at"), F.lit(True).alias("done"), "status",
    )


def retries_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    attempts = recorded_attempts(Tables(spark, folder).ledger()).withColumn("status", F.lit(None).cast("string"))
    return metrics.retries_histogram(attempts)


def age_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    attempts = recorded_attempts(Tables(spark, folder).ledger()).withColumn("status", F.lit(None).cast("string"))
    return metrics.age_histogram(attempts)


def metric_range_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    attempts = recorded_attempts(Tables(spark, folder).ledger())
    return metrics.metric_range_totals(metrics.metric_increments(attempts), TICK)


# Traffic -----------------------------------------------------------------

def duplicate_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.duplicate_deliveries(decode_envelopes(Tables(spark, folder).envelopes(), distinct=False))


def arrival_lag_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.arrival_lag_quantiles(decode_envelopes(Tables(spark, folder).envelopes(), distinct=False))


def approx_bookings_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.approx_bookings_per_day(decode_envelopes(Tables(spark, folder).envelopes(), distinct=False))


def linkage_coverage_by_prison_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return traffic.linkage_coverage_by_prison(t.bookings(), t.probation_cases())


def resolve_merge_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return chains.resolve_merge_chains(lookups.merged_identifiers(t.bookings(), t.booking_identifiers()))


def consecutive_term_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    return chains.consecutive_term_chains(Tables(spark, folder).sentence_terms())


# End to end --------------------------------------------------------------

def envelope_to_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Admit the envelopes into the ledger, run a first pass and every retry
    tier, and return the backlog summary and every report as text lines."""
    t = Tables(spark, folder)
    given = refs = processing.Refs.read(t)
    current = t.ledger()
    messages = decoded_messages(admission.needed_texts(decode_envelopes(t.envelopes(), distinct=False)))
    admitted = admission.admit(messages, refs.bookings, refs.sentence_details, refs.booking_identifiers)
    fresh = admitted.join(keyed(current.select("id")), "id", "left_anti").select(*current.columns)
    # No pass changes a finished row, so each works on what the previous one left
    # open; materialising that keeps every pass's plan one pass deep.
    finished = current.filter(F.col("processed_date").isNotNull())
    pending = materialize(coalesce.unfinished(current).unionByName(fresh))
    case_changes = conviction_changes = None
    for tier in [None, *[name for name, _, _ in LIVE.retry_tiers]]:
        done = (
            processing.first_pass(pending, refs, TICK, LIVE) if tier is None
            else processing.retry_pass(pending, refs, tier, TICK, LIVE)
        )
        after = materialize(done["ledger"])
        finished = finished.unionByName(after.filter(F.col("processed_date").isNotNull()))
        pending = coalesce.unfinished(after)
        # The changes so far are put together, so that the tables are joined with them once, not once per pass.
        case_changes = materialize(updates.newest_changes(case_changes, done["case_changes"], ["crn"]))
        conviction_changes = materialize(
            updates.newest_changes(conviction_changes, done["conviction_changes"], ["crn", "conviction_index"])
        )
        refs = given.after(case_changes, conviction_changes)
    return reports.report_documents(finished.unionByName(pending), TICK)


# Reference SQL ------------------------------------------------------------

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what some jobs return, over views named after the
    input tables; one file per job, named after it."""
    return {path.stem: path.read_text() for path in sorted(SQL_FOLDER.glob("*.sql"))}
