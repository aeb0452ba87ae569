"""The linkage pass: one built booking per rule of the decision table, plus
a booking-number change, checked through first_pass."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Row
from pyspark.sql import functions as F

from custodylink.plans.processing import Refs, first_pass, process_booking_changes, process_status_changes, retry_pass
from custodylink.policy import BOOKING, STATUS, Policy
from custodylink.sources.tables import SCHEMAS

AS_OF = datetime(2024, 4, 1)
DAY = date(2020, 1, 30)


def frame(spark, table, rows):
    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def build(spark):
    # Made-up people, cases and convictions for the test.
    ids = list(range(4, 14)) + [15, 20]
    bookings = [dict(booking_id=i, booking_no=f"B{i}", active_flag=i != 13, offender_no=f"A{i}",
                     agency_id="XXX" if i in (7, 8) else "MDI", first_name=f"F{i}", last_name=f"L{i}",
                     date_of_birth=date(1980, 1, 1)) for i in ids]
    prisoners = [dict(offender_no=f"A{i}", ordinal=0, pnc_number=f"P{i}") for i in ids if i != 15]
    terms = [dict(booking_id=i, sentence_sequence=1, start_date=DAY) for i in ids if i != 12]
    cases, convictions = [], []

    def case(crn, **kw):
        cases.append(dict(crn=crn, first_name="X", surname="Y", middle_names=[], aliases=[], current_disposal="1", **kw))

    def conviction(crn, start, number=None):
        convictions.append(dict(crn=crn, conviction_index="1", active=True, sentence=Row(start_date=start),
                                custody=Row(institution=None, booking_number=number)))

    case("C5", pnc_number="P5"); conviction("C5", date(1988, 1, 30))
    case("C6a", pnc_number="P6"); conviction("C6a", DAY)
    case("C6b", pnc_number="P6"); conviction("C6b", DAY)
    case("C7", pnc_number="P7"); conviction("C7", DAY)
    case("C8", noms_number="A8")
    case("C9", noms_number="A9")
    case("C10", pnc_number="P10"); conviction("C10", DAY + timedelta(days=7))
    case("C20", noms_number="OLD20")
    identifiers = [dict(booking_id=20, type="MERGED", value=" OLD20")]
    refs = Refs(
        frame(spark, "bookings", bookings), frame(spark, "prisoners", prisoners),
        frame(spark, "sentence_details", [dict(booking_id=i, sentence_start_date=DAY) for i in ids]),
        frame(spark, "sentence_terms", terms), frame(spark, "booking_identifiers", identifiers),
        frame(spark, "probation_cases", cases), frame(spark, "convictions", convictions),
    )
    created = AS_OF - timedelta(hours=2)
    rows = [dict(id=f"r{i}", booking_id=i, event_type=STATUS, retry_count=0, created_date=created, delete_by=0,
                 reportable=True, message=json.dumps({"bookingId": i, "imprisonmentStatusSeq": 88 if i == 11 else 0}))
            for i in list(range(4, 16))]
    rows.append(dict(id="r16", booking_id=16, event_type=STATUS, retry_count=0, created_date=created, delete_by=0,
                     reportable=True, message="{not json"))
    rows.append(dict(id="r20", booking_id=20, event_type=BOOKING, retry_count=0, created_date=created, delete_by=0,
                     reportable=True, message=json.dumps({"bookingId": 20})))
    return refs, frame(spark, "ledger", rows)


EXPECTED = {
    "r4": (False, "NO_MATCH", ""),
    "r5": (False, "NO_MATCH_WITH_SENTENCE_DATE", "C5"),
    "r6": (False, "TOO_MANY_MATCHES", "C6a, C6b"),
    "r7": (False, "NOT_VALID", None),
    "r8": (True, "NO_LONGER_VALID", None),
    "r9": (False, "BOOKING_NUMBER_NOT_ASSIGNED", "C9"),
    "r10": (True, "COMPLETED", "C10"),
    "r11": (True, "NO_LONGER_VALID", None),
    "r12": (True, "NO_LONGER_VALID", None),
    "r13": (True, "COMPLETED", None),
    "r14": (False, "ERROR", None),
    "r15": (False, "ERROR", None),
    "r16": (False, "ERROR", None),
}


def test_each_rule_of_the_decision_table(spark):
    refs, ledger = build(spark)
    policy = Policy(allowed=("MDI",), hold_back=timedelta(minutes=60))
    decisions = process_status_changes(ledger, refs, AS_OF, policy)["decisions"]
    got = {r["id"]: (r["done"], r["status"], r["matching_crns"]) for r in decisions.collect()}
    assert got == EXPECTED
    rules = {r["id"]: r["rule"] for r in decisions.collect()}
    assert [rules[f"r{i}"] for i in range(4, 14)] == [4, 5, 6, 7, 8, 9, 10, 1, 2, 3]


def test_first_pass_records_outcomes_links_and_rekeys(spark):
    refs, ledger = build(spark)
    policy = Policy(allowed=("MDI",), hold_back=timedelta(minutes=60))
    out = first_pass(ledger, refs, AS_OF, policy)
    after = {r["id"]: r for r in out["ledger"].collect()}
    assert after["r10"]["processed_date"] == AS_OF and after["r10"]["status"] == "COMPLETED"
    assert after["r4"]["processed_date"] is None and after["r4"]["retry_count"] == 1 and after["r4"]["matching_crns"] == ""
    assert after["r20"]["status"] == "COMPLETED"
    cases = {r["crn"]: r["noms_number"] for r in out["cases"].collect()}
    assert cases["C10"] == "A10" and cases["C20"] == "A20" and cases["C5"] is None
    numbers = {r["crn"]: r["custody"]["booking_number"] for r in out["convictions"].collect()}
    assert numbers["C10"] == "B10"
    events = {(r["event_type"], r["crn"]): dict(r["additional_information"]) for r in out["outbox"].collect()}
    assert events == {
        ("probation-case.prison-identifier.added", "C10"): {"bookingNumber": "B10"},
        ("probation-case.prison-identifier.updated", "C20"): {"bookingNumber": "B20", "previousNomsNumber": "OLD20"},
    }
    assert out["attempts"].filter(F.col("status") == "ERROR").count() == 3


def ledger_row(row_id, booking_id, event_type=STATUS, **changed):
    # A made-up message of the booking.
    return dict(id=row_id, booking_id=booking_id, event_type=event_type, retry_count=1, delete_by=0, reportable=True,
                created_date=AS_OF - timedelta(hours=2), message=json.dumps({"bookingId": booking_id, "imprisonmentStatusSeq": 0})) | changed


def test_the_latest_message_links_a_case_that_two_bookings_claim(spark):
    refs, _ = build(spark)
    twin = [dict(offender_no="A4", ordinal=0, pnc_number="P10")]
    others = refs.prisoners.filter("offender_no != 'A4'")
    refs = replace(refs, prisoners=others.unionByName(frame(spark, "prisoners", twin)))
    rows = frame(spark, "ledger", [ledger_row("late", 4, created_date=AS_OF - timedelta(hours=1)), ledger_row("early", 10)])
    links = process_status_changes(rows, refs, AS_OF)["links"].collect()
    assert [(row["crn"], row["booking_id"]) for row in links] == [("C10", 4)]


def test_known_candidates_replace_the_search(spark):
    refs, _ = build(spark)
    refs = replace(refs, candidates=spark.createDataFrame([(4, "EXTERNAL_KEY", "C10")], "booking_id long, matched_by string, crn string"))
    decisions = process_status_changes(frame(spark, "ledger", [ledger_row("a", 4), ledger_row("b", 10)]), refs, AS_OF)["decisions"]
    assert {r["id"]: (r["crn"], r["status"]) for r in decisions.collect()} == {"a": ("C10", "COMPLETED"), "b": (None, "NO_MATCH")}


def test_booking_change_outside_the_allowed_prisons_or_without_a_booking(spark):
    refs, _ = build(spark)
    rows = frame(spark, "ledger", [ledger_row("elsewhere", 20, BOOKING), ledger_row("unknown", 99, BOOKING)])
    out = process_booking_changes(rows, refs, AS_OF, policy=Policy(allowed=("XXX",)))
    assert out["cases"].filter("changed").count() == 0 and out["outbox"].count() == 0
    outcomes = {r["id"]: (r["done"], r["status"], r["error_reason"]) for r in out["decisions"].collect()}
    assert outcomes == {"elsewhere": (True, "COMPLETED", None), "unknown": (False, "ERROR", "booking_not_found")}


def test_retries_see_the_links_of_earlier_passes(spark):
    refs, _ = build(spark)
    # The case of booking 10 has no active conviction, so its booking number always fails.
    refs = replace(refs, convictions=refs.convictions.withColumn("active", F.lit(False)))
    ledger, events = frame(spark, "ledger", [ledger_row("r10", 10)]), []
    for _ in range(2):
        out = retry_pass(ledger, refs, "short", AS_OF)
        events += out["outbox"].collect()
        assert [r["status"] for r in out["attempts"].collect()] == ["BOOKING_NUMBER_NOT_ASSIGNED"]
        ledger, refs = out["ledger"], refs.after(out["case_changes"], out["conviction_changes"])
    assert [event["crn"] for event in events] == ["C10"]


def test_retry_pass_updates_only_its_tier(spark, sf001):
    from custodylink.sources.tables import Tables

    tables = Tables(spark, sf001)
    ledger = tables.ledger()
    out = retry_pass(ledger, Refs.read(tables), "short", AS_OF, Policy(hold_back=timedelta(minutes=60)))
    before = {r["id"]: r for r in ledger.collect()}
    after = {r["id"]: r for r in out["ledger"].collect()}
    attempts = {r["id"]: r for r in out["attempts"].collect()}

    tier = {i for i, r in before.items() if r["processed_date"] is None and 1 <= r["retry_count"] <= 4}
    assert tier and set(attempts) == tier
    assert len({a["status"] for a in attempts.values()}) > 2
    assert set(after) == set(before)
    for row_id, row in before.items():
        if row_id not in tier:
            assert after[row_id] == row
    for row_id, attempt in attempts.items():
        old, new = before[row_id], after[row_id]
        assert new["status"] == attempt["status"]
        if attempt["done"]:
            assert (new["processed_date"], new["retry_count"]) == (AS_OF, old["retry_count"])
        else:
            assert (new["processed_date"], new["retry_count"]) == (None, old["retry_count"] + 1)


def test_end_to_end_run_finishes_rows_and_reports_them(spark, data_dir):
    import json
    import os
    from collections import Counter

    from custodylink.operators.reports import match_summary
    from custodylink.plans import jobs
    from custodylink.sources.tables import Tables

    folder = os.path.join(data_dir, "sf0.001")
    before = match_summary(Tables(spark, folder).ledger(), jobs.TICK).first()
    lines = jobs.envelope_to_report_job(spark, folder).collect()
    after = json.loads(next(row["line"] for row in lines if row["report"] == "match_summary"))
    completed, waiting = after["completed"], after["waiting"]
    assert completed["total"] + waiting["total"] + after["exceeded-sla"]["total"] == after["total"]
    assert completed["success"] + completed["rejected"] == completed["total"]
    assert waiting["new"] + waiting["retry"] == waiting["total"]
    assert completed["total"] > before["completed_total"]
    # Every ledger row is in one of two reports; each report has one header.
    rows = Counter(row["report"] for row in lines if row["position"] > 0)
    headers = [row["report"] for row in lines if row["position"] == 0]
    assert rows["in_progress"] + rows["processed"] >= after["total"] > rows["not_matched"]
    assert sorted(headers) == ["in_progress", "match_summary", "not_matched", "processed"]
