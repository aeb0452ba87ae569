"""Suggested matches, missed bookings and custody records against plain loops over the tables."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from custodylink.operators.suggestions import suggest_matches
from custodylink.plans import jobs, runs
from custodylink.session import work_dir
from custodylink.sources.tables import Tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def clean(text):
    return (text or "").strip(" ").upper()


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_suggestions_list_every_similar_case(spark, folder):
    t = Tables(spark, folder)
    nothing = {r["booking_id"] for r in jobs.match_candidates_job(spark, folder).filter("matched_by = 'NOTHING'").collect()}
    dates = {r["booking_id"]: r["start_date"] for r in jobs.latest_primary_sentence_job(spark, folder).collect()}
    sentences = defaultdict(list)
    for r in jobs.custodial_sentence_dates_job(spark, folder).collect():
        sentences[r["crn"]].append(r["start_date"])
    born = defaultdict(list)
    for case in t.probation_cases().collect():
        for person in [case, *(case["aliases"] or [])]:
            born[person["date_of_birth"]].append((clean(person["first_name"]), clean(person["surname"]), case["crn"], case["noms_number"]))
    want = {}
    for b in t.bookings().collect():
        first, last = clean(b["first_name"]), clean(b["last_name"])
        if b["booking_id"] not in nothing or not first or not last or b["date_of_birth"] is None:
            continue
        for other, surname, crn, number in born[b["date_of_birth"]]:
            total = edits(first, other) + edits(last, surname)
            if other and surname and total <= 2 and total < want.get((b["booking_id"], crn), (3,))[0]:
                day = dates.get(b["booking_id"])
                near = day is not None and any(abs((day - one).days) <= 7 for one in sentences[crn])
                want[b["booking_id"], crn] = total, number, near
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.suggest_matches_job(spark, folder).collect()}
    assert got == want


def test_names_agree_up_to_two_edits(spark):
    names = [("ANNA", "SMITH"), ("ANA", "SMITH"), ("ANNA", "SMYTHE"), ("HANNA", "SMITT"), ("NANA", "SMITH"), ("ANNAB", "SMYTHE"), ("A", "B"), ("", "SMITH"), ("É", "B")]
    person = "first_name string, surname string, date_of_birth date"
    rows = [(f"X{i}", None, None, *name) for i, name in enumerate(names)]
    cases = spark.createDataFrame(rows, f"crn string, noms_number string, aliases array<struct<{person.replace(' ', ':').replace(',:', ',')}>>, first_name string, surname string")
    cases = cases.selectExpr("*", "date'1980-01-01' date_of_birth")
    bookings = cases.selectExpr("cast(substr(crn, 2) as long) booking_id", "first_name", "surname last_name", "date_of_birth")
    found = suggest_matches(
        bookings, bookings.selectExpr("booking_id", "'NOTHING' matched_by"), cases,
        bookings.selectExpr("booking_id", "date_of_birth start_date"), cases.selectExpr("crn", "date_of_birth start_date"),
    ).collect()
    want = {
        (i, f"X{j}"): total for i, a in enumerate(names) for j, b in enumerate(names)
        if all(a) and all(b) and (total := edits(a[0], b[0]) + edits(a[1], b[1])) <= 2
    }
    assert {(r["booking_id"], r["crn"]): r["edits"] for r in found} == want and all(r["sentence_confirmed"] for r in found)


def test_custody_records_follow_the_prison(spark, folder):
    t, root = Tables(spark, folder), work_dir(spark, "custody-test")
    run = runs.run_custody_sync(spark, folder, root, f"{root}/ledger")
    results = {r["booking_id"]: r for r in spark.read.parquet(run.path("results")).collect()}
    numbers = {(r["crn"], r["conviction_index"]): r for r in t.convictions().collect()}
    written = {}
    bookings = {b["booking_id"]: b for b in t.bookings().collect()}
    for r in jobs.assign_booking_numbers_job(spark, folder).collect():
        if r["result"] in ("INSERTED", "UPDATED"):
            key = r["crn"], r["conviction_index"]
            written[key] = max(written.get(key, 0), r["booking_id"])
    cases, records = defaultdict(set), defaultdict(list)
    for c in t.probation_cases().collect():
        cases[c["noms_number"]].add(c["crn"])
    for key, c in numbers.items():
        if c["active"] and c["custody"] is not None:
            number = bookings[written[key]]["booking_no"] if key in written else c["custody"]["booking_number"]
            institution = c["custody"]["institution"]
            records[key[0], number].append((*key, (institution["description"] if institution else None) or ""))
    active = {i: b for i, b in bookings.items() if b["active_flag"] and (b["location_description"] or "").strip(" ")}
    assert results.keys() == active.keys()
    for i, b in active.items():
        place = b["location_description"].strip(" ")
        mine = [record for crn in cases.get(b["offender_no"], ()) for record in records[crn, b["booking_no"]]]
        want = (
            "OFFENDER_NOT_FOUND" if b["offender_no"] not in cases else "BOOKING_NUMBER_NOT_FOUND" if not mine
            else "DUPLICATES" if len(mine) > 1 else "ALREADY_SET" if mine[0][2].strip(" ") == place else "UPDATED"
        )
        assert (results[i]["result"], results[i]["location"], results[i]["crn"]) == (want, place, mine[0][0] if len(mine) == 1 else None)
    after = {(r["crn"], r["conviction_index"]): r for r in spark.read.parquet(run.path("convictions")).collect()}
    assert after.keys() == numbers.keys()
    for r in results.values():
        if r["result"] == "UPDATED":
            assert after[r["crn"], r["conviction_index"]]["custody"]["institution"]["description"].strip(" ")


def test_a_new_message_repairs_each_missed_booking(spark, sf001):
    root = work_dir(spark, "missed-test")
    run = runs.run_resync(spark, sf001, root, f"{root}/ledger", jobs.TICK)
    missed = {r["booking_id"]: r for r in spark.read.parquet(run.path("missed_bookings")).collect()}
    queued = spark.read.parquet(run.ledger)
    assert missed and {r["booking_id"] for r in queued.collect()} == missed.keys() and queued.count() == len(missed)
    assert json.loads(queued.first()["message"])["bookingId"] in missed
    out = runs.processing.process_status_changes(queued, runs.read_refs(spark, sf001, f"{root}/ledger"), jobs.TICK)
    decided = {r["booking_id"]: r for r in out["decisions"].collect()}
    # Bookings that compete for one case are each missed, but only one of them gets it.
    contested = {i for i in missed if sum(r["crn"] == missed[i]["crn"] for r in missed.values()) > 1}
    for i in missed.keys() - contested:
        assert decided[i]["rule"] == 10 and decided[i]["matching_crns"] == missed[i]["crn"]
        assert decided[i]["linked_now"] == missed[i]["new_link"]
        assert missed[i]["new_link"] or decided[i]["booking_number_result"] in ("INSERTED", "UPDATED")
    again = runs.run_resync(spark, sf001, root, f"{root}/ledger", jobs.TICK)
    assert spark.read.parquet(again.path("missed_bookings")).count() == 0
