"""Scheduled runs write every output, never twice, and never in place."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from custodylink.operators.ledger import message_fates, newest_versions
from custodylink.plans import runs
from custodylink.policy import MOVEMENT, STATUS, Policy
from custodylink.session import work_dir
from custodylink.sources.tables import VERSIONS

TICK = datetime(2024, 4, 1)


def test_admission_tick_retry_expiry_and_reports(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    out, ledger_root = str(tmp_path / "out"), str(tmp_path / "ledger")

    first = runs.run_admission(spark, folder, out, ledger_root)
    admitted = runs.current_ledger(spark, folder, ledger_root)
    fresh = spark.read.parquet(first.ledger)
    assert fresh.count() > 0 and admitted.join(fresh, "id", "left_semi").count() == fresh.count()
    assert admitted.count() == admitted.select("id").distinct().count()
    dead = spark.read.parquet(first.path("dead_letters"))
    assert set(dead.columns) == {"delivery_id", "received_at", "reason", "raw"} and dead.count() > 0

    again = runs.run_admission(spark, folder, out, ledger_root)
    assert spark.read.parquet(again.ledger).count() == 0
    assert runs.current_ledger(spark, folder, ledger_root).count() == admitted.count()

    tick = runs.run_tick(spark, folder, out, ledger_root, TICK)
    after = runs.current_ledger(spark, folder, ledger_root).checkpoint()
    attempts = spark.read.parquet(tick.path("attempts"))
    assert attempts.count() > 0
    finished = after.join(attempts.filter("done").select("id"), "id", "left_semi")
    assert finished.filter(F.col("processed_date").isNull()).count() == 0
    runs.run_publish(spark, out, ledger_root)
    outbox_types = {p.name for p in (tmp_path / "out").glob("publish-*/outbox/event_type=*")}
    assert outbox_types <= {"event_type=probation-case.prison-identifier.added",
                            "event_type=probation-case.prison-identifier.updated"}
    assert spark.read.parquet(tick.path("audit")).filter(~F.col("name").startswith("P2P")).count() == 0

    # Messages that the tick superseded are not new to a later admission.
    assert after.count() < admitted.count()
    late = runs.run_admission(spark, folder, out, ledger_root)
    assert spark.read.parquet(late.ledger).count() == 0

    runs.run_tick(spark, folder, out, ledger_root, TICK, tier="short")
    retried = runs.current_ledger(spark, folder, ledger_root).checkpoint()
    assert retried.count() == after.count()

    def report_lines(run) -> list[str]:
        parts = sorted((tmp_path / "out").glob(f"{run.root.rsplit('/', 1)[-1]}/in_progress/part-*"))
        return [line for part in parts for line in part.read_text().splitlines()]

    report = runs.run_reports(spark, folder, out, ledger_root, TICK)
    summary = spark.read.text(report.path("match_summary")).first()["value"]
    assert '"exceeded-sla"' in summary
    unfinished = retried.filter(F.col("processed_date").isNull()).count()
    lines = report_lines(report)
    assert unfinished > 0 and len(lines) == unfinished + 1
    assert lines[0].startswith('"BOOKINGID","BOOKINGNO","CREATEDDATE"')
    assert sum(line.startswith('"BOOKINGID"') for line in lines) == 1

    expiry = runs.run_expiry(spark, folder, out, ledger_root, datetime(2024, 6, 1))
    kept = runs.current_ledger(spark, folder, ledger_root)
    assert kept.count() + spark.read.parquet(expiry.path("expired")).count() == after.count()
    emptied = runs.run_reports(spark, folder, out, ledger_root, TICK)
    remaining = kept.filter(F.col("processed_date").isNull()).count()
    assert len(report_lines(emptied)) == (remaining + 1 if remaining else 0)


def test_replay_admits_letters_once_bookings_exist(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    from custodylink.operators import admission
    from custodylink.sources import Tables, decode_envelopes

    t = Tables(spark, folder)
    # Letters made for the test by hiding a third of the bookings.
    hidden = t.bookings().filter(F.col("booking_id") % 3 != 0)
    dead = admission.quarantine_events(decode_envelopes(t.envelopes()), hidden, t.sentence_details())
    dead.write.parquet(str(tmp_path / "dead"))
    run = runs.run_replay(spark, folder, str(tmp_path / "dead"), str(tmp_path / "out"), str(tmp_path / "ledger"))
    outcomes = spark.read.parquet(run.path("outcomes"))
    assert outcomes.count() == dead.count()
    admitted_ids = outcomes.filter(F.col("outcome") == "admitted").select(F.col("message_id").alias("id"))
    assert spark.read.parquet(run.ledger).join(admitted_ids, "id", "left_semi").count() == admitted_ids.distinct().count()
    purged = runs.run_replay(spark, folder, str(tmp_path / "dead"), str(tmp_path / "out"), str(tmp_path / "ledger"), purge=True)
    assert {r["outcome"] for r in spark.read.parquet(purged.path("outcomes")).collect()} == {"purged"}


def _versions(spark, *rows):
    """Versions of message m: created, version, deleted, processed, retry count and status."""
    empty = spark.createDataFrame([], VERSIONS)
    table = spark.createDataFrame(
        [("m", f"2024-01-{created:02d} 00:00:00", *rest) for created, *rest in rows],
        "id string, created string, version int, deleted boolean, processed string, retry_count int, status string",
    ).selectExpr("id", "version", "deleted", "retry_count", "status", "cast(created as timestamp_ntz) created_date",
                 "cast(processed as timestamp_ntz) processed_date")
    return empty.unionByName(table, allowMissingColumns=True)


def test_the_newest_version_does_not_depend_on_the_order_of_writes(spark):
    admitted, again = (3, 0, False, None, 0, "VALIDATED"), (9, 0, False, None, 0, "VALIDATED")
    retried, done = (3, 1, False, None, 1, "NO_MATCH"), (3, 1, False, "2024-02-01 00:00:00", 0, "COMPLETED")
    deleted, later = (3, 1, True, None, 0, "VALIDATED"), (3, 2, False, None, 2, "ERROR")
    for rows, want in [
        ([admitted, again], admitted), ([admitted, retried, again], retried), ([retried, done], done),
        ([admitted, done, deleted, retried], deleted), ([deleted, later, again], deleted), ([retried, done, later], later),
    ]:
        for order in (rows, rows[::-1]):
            (got,) = newest_versions(_versions(spark, *order)).collect()
            assert (got.created_date.day, got.version, got.deleted, got.retry_count, got.status) == (want[0], want[1], want[2], *want[4:])


def test_overlapping_runs_keep_each_others_outcomes(spark, data_dir, tmp_path):
    folder, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    ends, tried = [], []
    for order in ((None, "short"), ("short", None)):
        root = str(tmp_path / f"ledger-{order[0]}")
        runs.run_admission(spark, folder, out, root)
        before = {r["id"]: r for r in runs.current_ledger(spark, folder, root).collect()}
        given = runs.TickInput.read(spark, folder, root)
        ticks = {tier: runs.run_tick(spark, folder, out, root, TICK, tier, given=given) for tier in order}
        runs.run_admission(spark, folder, out, root)
        after = {r["id"]: r for r in runs.current_ledger(spark, folder, root).collect()}
        attempts = {tier: {r["id"]: r for r in spark.read.parquet(ticks[tier].path("attempts")).collect()} for tier in order}
        deleted = {r["id"] for r in spark.read.parquet(ticks[None].ledger).filter("deleted").collect()}
        assert deleted and not deleted & after.keys() and deleted | after.keys() == before.keys()
        for name, row in after.items():
            outcomes = [attempts[tier][name] for tier in order if name in attempts[tier]]
            if outcomes:
                assert row["status"] in {one["status"] for one in outcomes}
                assert row["retry_count"] == before[name]["retry_count"] + (row["processed_date"] is None)
            else:
                assert row == before[name]
        runs.run_publish(spark, out, root)
        assert runs.run_publish(spark, out, root) and spark.read.parquet(f"{root}/published-events").count() > 0
        ends.append(sorted(after.values(), key=str))
        tried.append(attempts["short"].keys() - attempts[None].keys())
    assert ends[0] == ends[1] and tried[0]


def test_a_number_corrected_in_a_newer_export_stays(spark, data_dir, tmp_path):
    given, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "ledger")
    runs.run_tick(spark, given, str(tmp_path / "out"), root, TICK, policy=Policy())
    before = {r["crn"]: r["noms_number"] for r in runs.processing.Refs.read(runs.Tables(spark, given)).probation_cases.collect()}
    after = {r["crn"]: r["noms_number"] for r in runs.read_refs(spark, given, root).probation_cases.collect()}
    changed = sorted(crn for crn in after if after[crn] != before[crn])
    assert len(changed) > 1
    # A newer export in which one of the changed cases was corrected by hand.
    newer = str(tmp_path / "newer")
    for path in os.listdir(given):
        table = spark.read.parquet(f"{given}/{path}")
        if path == "probation_cases.parquet":
            table = table.withColumn("noms_number", F.when(F.col("crn") == changed[0], "Z9999ZZ").otherwise(F.col("noms_number")))
        table.write.parquet(f"{newer}/{path}")
    latest = {r["crn"]: r["noms_number"] for r in runs.read_refs(spark, newer, root).probation_cases.collect()}
    assert latest == {**after, changed[0]: "Z9999ZZ"}


def test_ticks_process_streamed_messages_once_and_announce_each_link_once(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    source, out, root = (str(tmp_path / name) for name in ("source", "out", "ledger"))
    envelopes = spark.read.parquet(f"{folder}/envelopes.parquet")
    cut = envelopes.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    for part in (F.col("received_at") <= cut, F.col("received_at") > cut):
        # The second part arrives while the stream is stopped.
        envelopes.filter(part).write.mode("append").parquet(source)
        runs.run_stream(spark, folder, source, out, root).awaitTermination()
    given = runs.current_ledger(spark, folder, None).select("id")
    current = runs.current_ledger(spark, folder, root)
    streamed = current.join(given, "id", "left_anti")
    admission_root = str(tmp_path / "admission")
    runs.run_admission(spark, folder, out, admission_root)
    batch = runs.current_ledger(spark, folder, admission_root).join(given, "id", "left_anti")
    ids = {r["id"] for r in streamed.select("id").collect()}
    assert ids and ids == {r["id"] for r in batch.select("id").collect()} and streamed.count() == len(ids)

    tick = runs.run_tick(spark, folder, out, root, datetime(2024, 4, 10))
    fates = message_fates(streamed, spark.read.parquet(tick.path("attempts")), runs.current_ledger(spark, folder, root)).collect()
    assert {r["id"] for r in fates} == ids and any(r["fate"] == "processed" for r in fates)
    runs.run_tick(spark, folder, out, root, datetime(2024, 4, 10), tier="short")
    runs.run_publish(spark, out, root)
    added = [line for part in (tmp_path / "out").glob("*/outbox/event_type=*.added/part-*") for line in part.read_text().splitlines()]
    cases = [json.loads(line)["personReference"]["identifiers"][0]["value"] for line in added]
    assert cases and len(cases) == len(set(cases))
    assert all(json.loads(line)["description"] for line in added)


def test_admission_stores_only_texts_it_reads(spark, sf001):
    root = work_dir(spark, "texts")
    run = runs.run_admission(spark, sf001, f"{root}/out", f"{root}/ledger")
    stored = spark.read.parquet(run.path("deliveries")).filter("message_id IS NOT NULL").groupBy("event_type").agg(
        F.count("body").alias("bodies"), F.count("payload").alias("payloads"), F.count("*").alias("n")
    ).collect()
    found = {r["event_type"]: (r["bodies"], r["payloads"]) for r in stored}
    number = {r["event_type"]: r["n"] for r in stored}
    assert found[MOVEMENT] == (0, 0)
    assert found[STATUS] == (number[STATUS], number[STATUS])
