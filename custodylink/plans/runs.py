"""Scheduled runs that write their outputs.

Each run reads a folder of exported tables and writes its outputs (dead letters,
attempts, audit rows, reports) under ``out`` in a new folder. What later runs
need is appended to tables in the ledger folder (``sources.appended``): row
versions of the ledger, the numbers that runs changed on the probation side, and
events to publish. Runs may overlap: each adds its rows, and the newest version
of every message counts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodylink.functions.columns import ntz
from custodylink.operators import admission, audit, custody, ledger, linkage, missed, reports, updates
from custodylink.operators.coalesce import unfinished
from custodylink.operators.joins import keyed
from custodylink.operators.outbox import OUTBOX_COLUMNS, OUTBOX_SCHEMA, unpublished_events, write_outbox
from custodylink.plans import processing
from custodylink.policy import Policy
from custodylink.session import materialize
from custodylink.sources.appended import append, read_appended
from custodylink.sources.envelopes import decode_envelopes, decoded_messages
from custodylink.sources.tables import SCHEMAS, VERSIONS, Tables
from custodylink.streaming.ingest import ingest_stream


@dataclass
class RunOutput:
    """Where a run wrote its outputs; ``ledger`` holds the row versions it added."""

    root: str
    ledger: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _run_root(out: str, kind: str) -> RunOutput:
    return RunOutput(f"{out.rstrip('/')}/{kind}-{uuid.uuid4().hex[:12]}")


def known_messages(spark: SparkSession, folder: str, ledger_root: str | None) -> DataFrame:
    """The newest version of every message ever tracked, deleted ones included."""
    given = Tables(spark, folder).ledger().withColumns({"version": F.lit(ledger.EXPORTED), "deleted": F.lit(False)})
    if ledger_root is None:
        return given
    return ledger.newest_versions(given.unionByName(read_appended(spark, f"{ledger_root}/ledger", VERSIONS)))


def current_ledger(spark: SparkSession, folder: str, ledger_root: str | None) -> DataFrame:
    """The ledger as of now, each row with its ``version``."""
    return known_messages(spark, folder, ledger_root).filter(~F.col("deleted")).drop("deleted")


def _append_admitted(spark: SparkSession, folder: str, ledger_root: str, admitted: DataFrame) -> str:
    fresh = admitted.join(keyed(known_messages(spark, folder, ledger_root).select("id")), "id", "left_anti")
    return append(ledger.admitted_versions(fresh), f"{ledger_root}/ledger")


def run_admission(spark: SparkSession, folder: str, out: str, ledger_root: str,
                  policy: Policy = Policy()) -> RunOutput:
    """Admit the folder's envelopes: decoded deliveries and dead letters (raw body, arrival
    time and reason) to this run's folder, admitted rows to the ledger. A message that
    the ledger holds or ever held is not added again."""
    t = Tables(spark, folder)
    run = _run_root(out, "admission")
    # Both outputs read the decoded deliveries: as columns they take a fraction of the disk that whole rows would.
    admission.needed_texts(decode_envelopes(t.envelopes(), distinct=False)).write.parquet(run.path("deliveries"))
    decoded = spark.read.parquet(run.path("deliveries"))
    admission.quarantine_events(decoded, t.bookings(), t.sentence_details()).write.parquet(run.path("dead_letters"))
    admitted = admission.admit(decoded_messages(decoded), t.bookings(), t.sentence_details(), t.booking_identifiers(), policy)
    run.ledger = _append_admitted(spark, folder, ledger_root, admitted)
    return run


def run_stream(spark: SparkSession, folder: str, source: str, out: str, ledger_root: str,
               policy: Policy = Policy(), files_per_batch: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start admitting the envelopes that arrive as Parquet files in ``source``.

    Admitted rows go to ``ledger_root``, where the next tick finds them, and dead
    letters to ``out``. Started again, the stream carries on where it stopped;
    with ``available_now`` it ends when it has read what is there.
    """
    t = Tables(spark, folder)
    arriving = spark.readStream.schema(SCHEMAS["envelopes"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return ingest_stream(
        arriving, t.bookings(), t.sentence_details(), t.booking_identifiers(), f"{ledger_root}/ledger",
        f"{out.rstrip('/')}/streamed-dead-letters", f"{ledger_root}/stream-checkpoint", policy, available_now,
    )


@dataclass(frozen=True)
class NumberChanges:
    """A probation column that passes change: where the changes are kept, the row's keys and the column."""

    kept_in: str
    keys: tuple[str, ...]
    value: str

    def read(self, spark: SparkSession, ledger_root: str) -> DataFrame:
        keys = ", ".join(f"{key} STRING" for key in self.keys)
        schema = f"{keys}, {self.value} STRING, replaced STRING, changed_at TIMESTAMP_NTZ"
        return updates.latest_changes(read_appended(spark, f"{ledger_root}/{self.kept_in}", schema), list(self.keys), self.value)

    def keep(self, changes: DataFrame, before: DataFrame, ledger_root: str, as_of: datetime) -> None:
        """Append ``changes`` with the values they replaced, which ``before`` (keys and ``replaced``) holds."""
        rows = changes.join(keyed(before), list(self.keys), "left").withColumn("changed_at", ntz(as_of))
        append(rows.select(*self.keys, self.value, "replaced", "changed_at"), f"{ledger_root}/{self.kept_in}")


CASE_NUMBERS = NumberChanges("case-numbers", ("crn",), "noms_number")
CUSTODY_NUMBERS = NumberChanges("custody-numbers", ("crn", "conviction_index"), "booking_number")


def read_refs(spark: SparkSession, folder: str, ledger_root: str) -> processing.Refs:
    """The folder's tables with what earlier passes changed. A number that a newer export corrected stays corrected."""
    refs = processing.Refs.read(Tables(spark, folder))
    return refs.after(CASE_NUMBERS.read(spark, ledger_root), CUSTODY_NUMBERS.read(spark, ledger_root))


@dataclass
class TickInput:
    """What a tick works on, as it was when the tick started: unfinished messages and the reference tables."""

    ledger: DataFrame
    refs: processing.Refs

    @classmethod
    def read(cls, spark: SparkSession, folder: str, ledger_root: str) -> TickInput:
        return cls(materialize(unfinished(current_ledger(spark, folder, ledger_root))), read_refs(spark, folder, ledger_root))


def run_tick(spark: SparkSession, folder: str, out: str, ledger_root: str, as_of: datetime,
             tier: str | None = None, policy: Policy = Policy(), given: TickInput | None = None) -> RunOutput:
    """One processing tick: the first pass, or a retry pass when ``tier`` is given.

    Writes the attempts and audit rows, and appends the changed numbers of
    probation cases and convictions, the events to publish and, last, the changed
    ledger rows. A tick that fails before that is simply run again: it finds the
    cases linked. ``given`` is read when the tick starts; ticks that overlap lose
    none of each other's outcomes.
    """
    given = given or TickInput.read(spark, folder, ledger_root)
    run = _run_root(out, "tick" if tier is None else f"retry-{tier}")
    result = (
        processing.first_pass(given.ledger, given.refs, as_of, policy)
        if tier is None
        else processing.retry_pass(given.ledger, given.refs, tier, as_of, policy)
    )
    result["attempts"].write.parquet(run.path("attempts"))
    status_audit = audit.audit_events(result["status_decisions"])
    booking_audit = audit.booking_change_audit(result["case_results"], as_of)
    status_audit.unionByName(booking_audit).write.parquet(run.path("audit"))
    CASE_NUMBERS.keep(
        result["case_changes"], given.refs.probation_cases.select("crn", F.col("noms_number").alias("replaced")), ledger_root, as_of
    )
    CUSTODY_NUMBERS.keep(result["conviction_changes"], given.refs.convictions.groupBy("crn", "conviction_index").agg(
        F.max("custody.booking_number").alias("replaced")), ledger_root, as_of)
    append(result["outbox"].select(*OUTBOX_COLUMNS), f"{ledger_root}/events")
    run.ledger = append(ledger.pass_versions(result["upserts"], result["superseded"]), f"{ledger_root}/ledger")
    return run


def run_publish(spark: SparkSession, out: str, ledger_root: str) -> RunOutput:
    """Publish the events of all ticks since the last time, each once. Only one such run may work at a time."""
    events, published = (read_appended(spark, f"{ledger_root}/{name}", OUTBOX_SCHEMA) for name in ("events", "published-events"))
    run = _run_root(out, "publish")
    fresh = materialize(unpublished_events(events, published))
    write_outbox(fresh, run.path("outbox"))
    append(fresh, f"{ledger_root}/published-events")
    return run


def run_expiry(spark: SparkSession, folder: str, out: str, ledger_root: str, as_of: datetime) -> RunOutput:
    """Retention: write the expired rows and delete them from the ledger."""
    _, expired = ledger.expire_ledger(current_ledger(spark, folder, ledger_root), as_of)
    run = _run_root(out, "expiry")
    expired.drop("version").write.parquet(run.path("expired"))
    run.ledger = append(ledger.pass_versions(expired.limit(0), expired), f"{ledger_root}/ledger")
    return run


def run_resync(spark: SparkSession, folder: str, out: str, ledger_root: str, as_of: datetime,
               policy: Policy = Policy()) -> RunOutput:
    """Find bookings that no pending message will repair and queue a status change for each."""
    refs, current = read_refs(spark, folder, ledger_root), current_ledger(spark, folder, ledger_root)
    chain = linkage.linkage_statistics(
        refs.bookings, refs.prisoners, refs.probation_cases, refs.sentence_terms, refs.convictions, policy
    )
    classified = linkage.classify_matches(
        chain["stats"].join(keyed(refs.bookings.select("booking_id", "agency_id")), "booking_id"), policy, agency="agency_id"
    )
    found = missed.missed_bookings(
        refs.bookings, classified, chain["dates"], refs.probation_cases, refs.convictions,
        processing.pending_status_changes(current), policy.tolerance_days,
    )
    run = _run_root(out, "resync")
    found.write.parquet(run.path("missed_bookings"))
    queued = missed.resync_messages(spark.read.parquet(run.path("missed_bookings")), refs.bookings, as_of, policy)
    run.ledger = _append_admitted(spark, folder, ledger_root, queued)
    return run


def run_custody_sync(spark: SparkSession, folder: str, out: str, ledger_root: str) -> RunOutput:
    """Bring custody records up to date: write the convictions with their booking number, prison and key dates."""
    refs = read_refs(spark, folder, ledger_root)
    requests = refs.bookings.filter("active_flag").select("booking_id", "offender_no", "booking_no").join(
        keyed(linkage.latest_primary_sentence(refs.sentence_terms)), "booking_id"
    )
    numbered, _ = updates.assign_booking_numbers(refs.convictions, refs.probation_cases, requests)
    convictions, results = custody.sync_custody_records(refs.bookings, refs.sentence_details, refs.probation_cases, materialize(numbered))
    run = _run_root(out, "custody")
    convictions.write.parquet(run.path("convictions"))
    results.write.parquet(run.path("results"))
    return run


def run_reports(spark: SparkSession, folder: str, out: str, ledger_root: str | None, as_of: datetime,
                sla_days: int = 7, days_old: int = 7, location_id: str | None = None, event_type: str | None = None,
                processed_after: datetime | None = None, processed_before: datetime | None = None,
                created_after: datetime | None = None, created_before: datetime | None = None) -> RunOutput:
    """The in-progress, not-matched and processed reports as CSV and the
    match summary as a JSON document. The filters narrow the processed report;
    prison and creation dates also narrow the summary."""
    current = current_ledger(spark, folder, ledger_root)
    run = _run_root(out, "reports")
    reports.write_report_csv(reports.in_progress_report(current), run.path("in_progress"))
    reports.write_report_csv(reports.not_matched_report(current, as_of, days_old), run.path("not_matched"))
    reports.write_report_csv(reports.processed_report(
        current, location_id, event_type, processed_after, processed_before, created_after, created_before
    ), run.path("processed"))
    summary = reports.summary_json(reports.match_summary(
        current, as_of, location_id=location_id, created_after=created_after, created_before=created_before, sla_days=sla_days
    ))
    summary.select(F.col("json").alias("value")).write.text(run.path("match_summary"))
    return run


def run_replay(spark: SparkSession, folder: str, dead_letters: str, out: str, ledger_root: str,
               purge: bool = False, policy: Policy = Policy()) -> RunOutput:
    """Replay a dead-letter folder against the current tables: letters that
    fail again are written to this run's dead-letter folder, admitted rows are
    appended to the ledger; with ``purge`` nothing is admitted."""
    t = Tables(spark, folder)
    dead = spark.read.parquet(dead_letters)
    outcomes, admitted, still_dead = admission.replay_dead_letters(
        dead, t.bookings(), t.sentence_details(), t.booking_identifiers(), purge, policy
    )
    run = _run_root(out, "replay")
    outcomes.write.parquet(run.path("outcomes"))
    still_dead.write.parquet(run.path("dead_letters"))
    if not purge:
        run.ledger = _append_admitted(spark, folder, ledger_root, admitted)
    return run
