"""Physical plans: no cartesian products, nested-loop joins or Python in
batch jobs; filters and column pruning reach the Parquet scans; results do
not depend on the number of shuffle partitions."""

from __future__ import annotations

import os

import pytest

from custodylink.operators.admission import replay_dead_letters
from custodylink.operators.ledger import apply_attempts
from custodylink.operators.updates import newest_changes
from custodylink.plans import jobs
from custodylink.sources.tables import SCHEMAS, Tables
from tests.compare import as_multiset

BATCH = [
    "decode_envelopes", "admit_envelopes", "quarantine_events", "validate_status_changes", "with_booking",
    "coalesce_latest", "processing_order", "superseded_messages", "match_candidates", "sentence_date_matches",
    "match_statistics", "classify_matches", "assign_booking_numbers", "replace_offender_numbers", "match_summary",
    "sla_breakdown", "backlog_by_prison", "duplicate_deliveries", "linkage_coverage_by_prison",
    "stale_offender_numbers", "busiest_bookings",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_cartesian_nested_loop_or_python(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert not [op for op in FORBIDDEN if op in text]


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.match_summary_job(spark, os.path.join(data_dir, "sf0.001"))
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,IMPRISONMENT_STATUS-CHANGED)]" in scan
    assert "message" not in scan.split("ReadSchema:")[1]


@pytest.mark.parametrize("name", [
    "match_statistics", "coalesce_latest", "in_progress_report", "sentence_date_matches",
    "assign_booking_numbers", "busiest_bookings", "stale_offender_numbers",
])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(jobs, f"{name}_job")(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = getattr(jobs, f"{name}_job")(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert as_multiset(few) == as_multiset(many)


@pytest.mark.parametrize("name", ["sentence_date_matches", "assign_booking_numbers"])
def test_date_bands_join_on_key_and_bucket(spark, data_dir, name):
    """Without broadcasts, the date band is a sort-merge join keyed by the
    CRN and the date bucket, never a join on the CRN alone."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = plan_text(getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    band_joins = [line for line in text.split("\n") if "SortMergeJoin" in line and "_right_band" in line]
    assert band_joins
    assert all("_right_crn" in line for line in band_joins)


def test_quarantine_removes_repeats_last(spark, data_dir):
    """Only failing deliveries are shuffled to remove repeats, never every body."""
    df = jobs.quarantine_events_job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Aggregate [delivery_id")
    assert plan.count("Aggregate [delivery_id") == 1


def test_reasons_of_dead_letters_need_no_bodies(spark, data_dir):
    """A reader of the reasons alone keeps no body in memory to find repeats, and no task counts the bookings."""
    df = jobs.quarantine_events_job(spark, os.path.join(data_dir, "sf0.001")).select("delivery_id", "received_at", "reason")
    grouped = [line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate [" in line]
    assert len(grouped) == 1
    assert "raw#" not in grouped[0] and "body#" not in grouped[0]


def test_replay_reads_each_letter_once(spark):
    """The three results of a replay share one decoding of the letters (made up for the test)."""
    dead = spark.sql("SELECT 'd' AS delivery_id, TIMESTAMP_NTZ'2024-01-01 00:00:00' AS received_at, 'bad_json' AS reason, '{' AS raw")
    tables = [spark.createDataFrame([], SCHEMAS[name]) for name in ("bookings", "sentence_details", "booking_identifiers")]
    results = replay_dead_letters(dead, *tables)
    assert not [df for df in results if "from_json" in df._jdf.queryExecution().optimizedPlan().toString()]
    assert [tuple(r) for r in results[0].select("outcome", "message_id").collect()] == [("still_dead", None)]


def test_a_pass_is_recorded_in_one_join(spark, data_dir):
    ledger = Tables(spark, os.path.join(data_dir, "sf0.001")).ledger()
    attempts = spark.createDataFrame([], "id STRING, attempted_at TIMESTAMP_NTZ, done BOOLEAN, status STRING, matching_crns STRING, retry_until DATE")
    recorded = apply_attempts(ledger, attempts.union(attempts.sparkSession.sql(
        "SELECT 'x', TIMESTAMP_NTZ'2024-01-01 00:00:00', true, 'COMPLETED', CAST(NULL AS STRING), CAST(NULL AS DATE)"
    )))
    assert recorded._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1


def test_later_changes_hold(spark):
    schema = "crn STRING, noms_number STRING"
    earlier = spark.createDataFrame([("a", "1"), ("b", "2")], schema)
    later = spark.createDataFrame([("b", "3"), ("c", "4")], schema)
    assert sorted(map(tuple, newest_changes(earlier, later, ["crn"]).collect())) == [("a", "1"), ("b", "3"), ("c", "4")]
