"""Operators on small rows built here, including odd rows, with expected
values worked out by hand or by a brute-force loop."""

from __future__ import annotations

import csv
import json
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from custodylink.functions.ranking import sequence_rank
from custodylink.operators import chains, joins, ledger, linkage, metrics, reports, updates
from custodylink.policy import BOOKING, STATUS
from custodylink.sources.envelopes import decode_envelopes, decoded_messages
from custodylink.sources.tables import SCHEMAS

AS_OF = datetime(2024, 4, 1)


def ledger_rows(spark, rows):
    """Ledger rows from dicts; unspecified columns are null or defaults."""
    defaults = dict(retry_count=0, delete_by=0, message="{}", reportable=True)
    full = []
    for i, row in enumerate(rows):
        values = {**defaults, "id": f"id{i:03d}", "booking_id": 1, "event_type": STATUS, **row}
        full.append(values)
    schema = spark.createDataFrame([], SCHEMAS["ledger"]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in full], schema)


def test_match_summary_counts_each_bucket(spark):
    day, eight = AS_OF - timedelta(days=1), AS_OF - timedelta(days=8)
    rows = [
        dict(processed_date=AS_OF, created_date=day, status="COMPLETED", retry_count=99),
        dict(processed_date=AS_OF, created_date=day, status="COMPLETED", retry_count=99),
        dict(processed_date=AS_OF, created_date=eight, status="COMPLETED", retry_count=99),
        dict(processed_date=AS_OF, created_date=day, status="NO_LONGER_VALID", retry_count=99),
        dict(created_date=day, status="VALIDATED", retry_count=0),
    ]
    for state in ["NO_MATCH", "NO_MATCH_WITH_SENTENCE_DATE", "TOO_MANY_MATCHES", "BOOKING_NUMBER_NOT_ASSIGNED",
                  "LOCATION_NOT_UPDATED", "ERROR"]:
        rows += [dict(created_date=day, status=state, retry_count=99), dict(created_date=eight, status=state, retry_count=99)]
    df = ledger_rows(spark, rows)
    week = reports.match_summary(df, AS_OF, sla_days=7).first().asDict()
    assert (week["total"], week["completed_total"], week["completed_success"], week["completed_rejected"]) == (17, 4, 3, 1)
    assert (week["waiting_total"], week["waiting_new"], week["waiting_retry"], week["exceeded_total"]) == (7, 1, 6, 6)
    assert week["waiting_no_match"] == 1 and week["exceeded_error_fail"] == 1
    nine = reports.match_summary(df, AS_OF, sla_days=9).first().asDict()
    assert (nine["waiting_total"], nine["waiting_retry"], nine["exceeded_total"], nine["waiting_error_fail"]) == (13, 12, 0, 2)
    empty = reports.match_summary(df.limit(0), AS_OF).first().asDict()
    assert set(empty.values()) == {0}
    document = json.loads(reports.summary_json(reports.match_summary(df, AS_OF)).first()["json"])
    assert document["exceeded-sla"]["no-match"] == 1 and document["completed"]["rejected"] == 1


def test_latest_primary_sentence_ignores_consecutive_terms(spark):
    terms = spark.createDataFrame(
        [(1, 1, date(2020, 2, 28), None, 2), (1, 2, date(2020, 1, 30), None, None),
         (1, 3, date(2019, 6, 23), None, None), (1, 4, None, None, None), (1, 4, None, None, None),
         (2, 1, date(2021, 1, 1), None, 9)],
        SCHEMAS["sentence_terms"],
    )
    got = {r["booking_id"]: r["start_date"] for r in linkage.latest_primary_sentence(terms).collect()}
    assert got == {1: date(2020, 1, 30), 2: None}


def cases_frame(spark, rows):
    schema = spark.createDataFrame([], SCHEMAS["probation_cases"]).schema
    full = []
    for row in rows:
        values = {"middle_names": [], "aliases": [], "first_name": "X", "surname": "Y", "current_disposal": "1", **row}
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_candidates_take_the_best_tier_and_confirm_by_date(spark):
    # Made-up people and cases for the test.
    requests = spark.createDataFrame(
        [(1, "ann", "SMITH ", date(1980, 1, 1), "A1", "P1", None), (2, "Bob", "Jones", date(1970, 5, 5), "B2", "P2", None),
         (3, "Cy", "Lee", None, "C3", None, None)],
        "booking_id BIGINT, first_name STRING, surname STRING, date_of_birth DATE, noms_number STRING, "
        "pnc_number STRING, cro_number STRING",
    )
    cases = cases_frame(spark, [
        dict(crn="X1", noms_number="A1", first_name="Ann", surname="smith", date_of_birth=date(1980, 1, 1), pnc_number="p1"),
        dict(crn="X2", noms_number="A1", first_name="Other", surname="smith", date_of_birth=date(1980, 1, 1)),
        dict(crn="X3", pnc_number="P2"), dict(crn="A3", pnc_number="P2 "), dict(crn="X4", pnc_number="P2", current_disposal="0"),
    ])
    got = {(r["booking_id"], r["crn"]): r["matched_by"] for r in linkage.match_candidates(requests, cases).collect()}
    assert got == {(1, "X1"): "ALL_SUPPLIED", (2, "X3"): "EXTERNAL_KEY", (2, "A3"): "EXTERNAL_KEY", (3, None): "NOTHING"}
    dates = spark.createDataFrame([(2, date(2020, 1, 30))], "booking_id BIGINT, start_date DATE")
    convictions = spark.createDataFrame(
        [("X3", date(2020, 2, 6)), ("A3", date(1970, 1, 1)), ("A3", date(2020, 2, 7))], "crn STRING, start_date DATE")
    candidates = linkage.match_candidates(requests, cases)
    confirmed = linkage.sentence_date_matches(candidates, dates, convictions)
    assert [tuple(r) for r in confirmed.collect()] == [(2, "X3")]
    stats = {r["booking_id"]: r for r in linkage.match_statistics(candidates, confirmed).collect()}
    assert (stats[2]["crns"], stats[2]["filtered_crns"], stats[2]["matches"]) == ("A3, X3", "X3", 2)
    assert (stats[3]["crns"], stats[3]["matches"]) == ("", 0)
    decided = {r["booking_id"]: (r["outcome"], r["crn"], r["matching_crns"])
               for r in linkage.classify_matches(linkage.match_statistics(candidates, confirmed)).collect()}
    assert decided == {1: ("LINKED", "X1", None), 2: ("NEW_LINK", "X3", "X3"), 3: ("NO_MATCH", None, "")}


def test_sequence_rank_matches_row_number(spark):
    rows = [(i % 7, f"k{(i * 37) % 101:03d}") for i in range(101)]
    df = spark.createDataFrame(rows, "t INT, id STRING").repartition(5)
    ranked = {r["id"]: r["rank"] for r in sequence_rank(df, [F.col("t").desc(), F.col("id")]).collect()}
    brute = {r["id"]: r["rank"] for r in df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("t").desc(), "id"))).collect()}
    assert ranked == brute


def brute_chain(edges, start):
    seen, current, hops = {start}, start, 0
    while current in edges:
        nxt = edges[current]
        if nxt in seen:
            return None, hops
        seen.add(nxt)
        current, hops = nxt, hops + 1
    return current, hops


def test_merge_chains_follow_to_the_end_and_stop_at_cycles(spark):
    pairs = [(1, "A", "B"), (2, "B", "C"), (3, "X", "Y"), (4, "Y", "X"), (5, "P", "P"), (6, "A", "Z"), (7, "Q", "X")]
    frame = spark.createDataFrame(pairs, "booking_id BIGINT, old_offender_no STRING, new_offender_no STRING")
    got = {r["old_offender_no"]: (r["final_offender_no"], r["hops"]) for r in chains.resolve_merge_chains(frame).collect()}
    edges = {}
    for booking, old, new in sorted(pairs):
        edges[old] = new
    assert got == {old: brute_chain(edges, old) for old in edges}


def test_long_chains_and_cycles(spark):
    """A chain of 1,000 merges, a cycle of 37 with a way in of 50, and random pointers, against a walk."""
    pick = random.Random(3)
    edges = {f"a{i:04}": f"a{i + 1:04}" for i in range(1000)}
    edges |= {f"c{i}": f"c{(i + 1) % 37}" for i in range(37)} | {f"t{i}": f"t{i + 1}" if i < 49 else "c5" for i in range(50)}
    edges |= {f"r{i}": f"r{pick.randrange(330)}" for i in range(300)}
    frame = spark.createDataFrame([(1, *edge) for edge in edges.items()], "booking_id BIGINT, old_offender_no STRING, new_offender_no STRING")
    got = {r["old_offender_no"]: (r["final_offender_no"], r["hops"]) for r in chains.resolve_merge_chains(frame).collect()}
    assert got == {old: brute_chain(edges, old) for old in edges}


def test_consecutive_chains_report_missing_and_cyclic_pointers(spark):
    terms = spark.createDataFrame(
        [(1, 1, None, None, None), (1, 2, None, None, 1), (1, 3, None, None, 2), (1, 4, None, None, 9),
         (2, 1, None, None, 2), (2, 2, None, None, 1)],
        SCHEMAS["sentence_terms"],
    )
    got = {(r["booking_id"], r["sentence_sequence"]): (r["root_sequence"], r["depth"])
           for r in chains.consecutive_term_chains(terms).collect()}
    assert got == {(1, 1): (1, 0), (1, 2): (1, 1), (1, 3): (1, 2), (1, 4): (None, 0), (2, 1): (None, 1), (2, 2): (None, 1)}


def test_decoding_odd_envelopes(spark):
    # Made-up deliveries for the test, including broken ones.
    def body(message, event_type="IMPRISONMENT_STATUS-CHANGED", message_id="m1"):
        envelope = {"MessageId": message_id, "Message": message}
        if event_type is not None:
            envelope["MessageAttributes"] = {"eventType": {"Type": "String", "Value": event_type}}
        return json.dumps(envelope)

    t = datetime(2024, 1, 1)
    rows = [
        ("d1", t, body(json.dumps({"bookingId": 5}))),
        ("d1", t, body(json.dumps({"bookingId": 5}))),
        ("d2", t + timedelta(hours=1), body(json.dumps({"bookingId": 5}))),
        ("d3", t, body(json.dumps({"bookingId": "17", "imprisonmentStatusSeq": 2}), message_id="m2")),
        ("d4", t, body(json.dumps({"bookingId": "N/A"}), event_type=None, message_id="m3")),
        ("d5", t, body(json.dumps({"bookingId": 3}), event_type="imprisonment_status-changed", message_id="m4")),
        ("d6", t, body("not json", message_id="m5")),
        ("d7", t, body(json.dumps({"bookingId": 3}))[:40]),
        ("d8", t, "[1, 2]"),
    ]
    decoded = decode_envelopes(spark.createDataFrame(rows, SCHEMAS["envelopes"]))
    got = {r["delivery_id"]: r for r in decoded.collect()}
    assert len(decoded.collect()) == 8
    assert (got["d1"]["ok"], got["d1"]["booking_id"], got["d1"]["status_seq"]) == (True, 5, 0)
    assert (got["d3"]["booking_id"], got["d3"]["status_seq"]) == (17, 2)
    assert (got["d4"]["event_type"], got["d4"]["booking_id"]) == (None, None)
    assert got["d5"]["event_type"] == "imprisonment_status-changed"
    assert [got[d]["ok"] for d in ("d6", "d7", "d8")] == [False, False, False]
    assert got["d6"]["message_id"] is None
    messages = {r["message_id"]: r for r in decoded_messages(decoded).collect()}
    assert messages["m1"]["created_date"] == t and messages["m1"]["delivery_id"] == "d1"


def test_merge_deletes_win_over_upserts(spark):
    base = ledger_rows(spark, [dict(created_date=AS_OF), dict(created_date=AS_OF), dict(created_date=AS_OF)])
    upserts = base.filter(F.col("id").isin("id000", "id001")).withColumn("status", F.lit("COMPLETED"))
    deletes = base.filter(F.col("id") == "id001").select("id")
    merged = {r["id"]: r["status"] for r in ledger.merge_ledger(base, upserts, deletes).collect()}
    assert merged == {"id000": "COMPLETED", "id002": None}


def test_mark_retry_and_processed(spark):
    base = ledger_rows(spark, [
        dict(created_date=AS_OF, retry_count=2, matching_crns="X1", delete_by=100),
        dict(created_date=AS_OF, retry_count=3, matching_crns="X2", delete_by=100),
    ])
    attempts = spark.createDataFrame(
        [("id000", AS_OF, False, "NO_MATCH", "", None), ("id001", AS_OF + timedelta(hours=5), False, "NO_MATCH", None, date(2024, 5, 1))],
        "id STRING, attempted_at TIMESTAMP_NTZ, done BOOLEAN, status STRING, matching_crns STRING, retry_until DATE",
    )
    got = {r["id"]: (r["retry_count"], r["matching_crns"], r["delete_by"]) for r in ledger.mark_retry(base, attempts).collect()}
    may_first = int(datetime(2024, 5, 1, 5).timestamp() - datetime(1970, 1, 1).timestamp())
    assert got == {"id000": (3, "", 100), "id001": (4, "X2", may_first)}
    done = ledger.mark_processed(base, attempts.withColumn("done", F.lit(True))).collect()
    assert {r["delete_by"] for r in done if r["id"] == "id000"} == {1711929600 + 30 * 86400}


def test_age_histogram_counts_whole_days(spark):
    attempts = spark.createDataFrame(
        [(STATUS, AS_OF - timedelta(hours=36), AS_OF, True, "COMPLETED", 3, 0)],
        "event_type STRING, created_date TIMESTAMP_NTZ, attempted_at TIMESTAMP_NTZ, done BOOLEAN, status STRING, "
        "retry_count INT, delete_by BIGINT",
    )
    rows = {r["le"]: r["n"] for r in metrics.age_histogram(attempts).collect()}
    assert rows[1.0] == 0 and rows[2.0] == 1 and rows[float("inf")] == 1
    retries = metrics.retries_histogram(attempts).collect()
    assert {r["le"]: r["n"] for r in retries}[3.0] == 1 and retries[0]["sum"] == 3


def test_replace_offender_numbers_results(spark):
    # Made-up cases and numbers for the test.
    cases = cases_frame(spark, [
        dict(crn="C1", noms_number="OLD1"), dict(crn="C2", noms_number="OLD1"),
        dict(crn="C3", noms_number="OLD2"), dict(crn="C4", noms_number="NEW2"),
    ])
    pairs = spark.createDataFrame(
        [(1, "OLD1", "NEW1"), (2, "OLD1", "NEWX"), (3, "OLD2", "NEW2"), (4, "NONE", "NEW4")],
        "booking_id BIGINT, old_offender_no STRING, new_offender_no STRING",
    )
    updated, pair_results, _ = updates.replace_offender_numbers(cases, pairs)
    results = {r["booking_id"]: r["result"] for r in pair_results.collect()}
    assert results == {1: "NOT_FOUND", 2: "UPDATED", 3: "CONFLICT", 4: "NOT_FOUND"}
    numbers = {r["crn"]: (r["noms_number"], r["changed"]) for r in updated.collect()}
    assert numbers == {"C1": ("NEWX", True), "C2": ("NEWX", True), "C3": ("OLD2", False), "C4": ("NEW2", False)}


def test_assign_booking_numbers_outcomes(spark):
    # Made-up cases and convictions for the test.
    cases = cases_frame(spark, [dict(crn="C1", noms_number="A1"), dict(crn="C2", noms_number="A2"), dict(crn="C3", noms_number="A3")])
    custody = "STRUCT<institution: STRUCT<description: STRING>, booking_number: STRING>"
    convictions = spark.createDataFrame(
        [("C1", "1", True, Row(start_date=date(2020, 1, 30)), Row(institution=None, booking_number=None)),
         ("C2", "1", True, Row(start_date=date(2020, 2, 6)), Row(institution=None, booking_number="B2")),
         ("C3", "1", True, Row(start_date=date(2020, 1, 30)), Row(institution=None, booking_number="OLD")),
         ("C3", "2", True, Row(start_date=date(2020, 1, 29)), None)],
        f"crn STRING, conviction_index STRING, active BOOLEAN, sentence STRUCT<start_date: DATE>, custody {custody}",
    )
    requests = spark.createDataFrame(
        [(1, "A1", "B1", date(2020, 1, 30)), (2, "A2", "B2", date(2020, 1, 30)), (3, "A3", "B3", date(2020, 1, 30)),
         (4, "A9", "B9", date(2020, 1, 30))],
        "booking_id BIGINT, offender_no STRING, booking_no STRING, start_date DATE",
    )
    updated, results = updates.assign_booking_numbers(convictions, cases, requests)
    got = {r["booking_id"]: r["result"] for r in results.collect()}
    assert got == {1: "INSERTED", 2: "ALREADY_SET", 3: "UPDATED", 4: "NOT_FOUND"}
    numbers = {(r["crn"], r["conviction_index"]): (r["custody"] or {}).asDict().get("booking_number") if r["custody"] else None
               for r in updated.collect()}
    assert numbers[("C1", "1")] == "B1" and numbers[("C3", "1")] == "B3" and numbers[("C3", "2")] is None


def test_report_csv_layout(spark, tmp_path):
    """Every field is quoted; absent ones are empty; a CSV reader gets back what went in."""
    # Made-up ledger rows: one without a booking snapshot, one with separators and a quote in its fields.
    made = datetime(2022, 3, 4, 5, 6, 7)
    expiry = int((made + timedelta(days=30)).replace(tzinfo=timezone.utc).timestamp())
    full = dict(booking_no="777Z", matching_crns="C1, C2", legal_status="REMAND", location_description='North "A", wing',
                location_id="NTH", offender_no="Z9", recall=True, status="NO_MATCH")
    rows = ledger_rows(spark, [
        dict(booking_id=1, created_date=made, delete_by=expiry), dict(booking_id=2, created_date=made, delete_by=expiry, **full),
    ])
    reports.write_report_csv(reports.in_progress_report(rows), str(tmp_path / "report"))
    lines = [line for part in sorted((tmp_path / "report").glob("part-*")) for line in part.read_text().splitlines()]
    assert lines[0] == ('"BOOKINGID","BOOKINGNO","CREATEDDATE","CRNS","DELETEBY","EVENTTYPE","LEGALSTATUS","LOCATION",'
                        '"LOCATIONID","OFFENDERNO","RECALL","STATUS"')
    assert all(line.startswith('"') and line.endswith('"') for line in lines)
    read = {row["BOOKINGID"]: row for row in csv.DictReader(lines)}
    assert set(read) == {"1", "2"}
    assert {key for key, value in read["1"].items() if value} == {"BOOKINGID", "CREATEDDATE", "DELETEBY", "EVENTTYPE"}
    assert read["2"]["CREATEDDATE"] == "2022-03-04T05:06:07" and read["2"]["DELETEBY"] == "2022-04-03T05:06:07"
    got = [read["2"][key] for key in ("BOOKINGNO", "CRNS", "LEGALSTATUS", "LOCATION", "LOCATIONID", "OFFENDERNO", "RECALL", "STATUS")]
    assert got == [str(value).lower() if value is True else value for value in full.values()]


def test_report_csv_keeps_one_header_and_none_when_empty(spark, tmp_path):
    # Made-up ledger rows, spread over several partitions, one with a quote.
    rows = ledger_rows(spark, [
        dict(booking_id=100 + i, created_date=datetime(2021, 1, 1) + timedelta(hours=i), delete_by=1610000000,
             location_description='Wing "B"' if i == 3 else None)
        for i in range(12)
    ]).repartition(5)
    reports.write_report_csv(reports.in_progress_report(rows), str(tmp_path / "full"))
    lines = [line for part in sorted((tmp_path / "full").glob("part-*")) for line in part.read_text().splitlines()]
    assert len(lines) == 13 and lines[0].startswith('"BOOKINGID"')
    assert [line.split(",")[0] for line in lines[1:]] == [f'"{100 + i}"' for i in range(12)]
    assert any('"Wing ""B"""' in line for line in lines)

    reports.write_report_csv(reports.in_progress_report(rows.limit(0)), str(tmp_path / "empty"))
    assert "".join(part.read_text() for part in (tmp_path / "empty").glob("part-*")) == ""


def test_ledger_export_accepts_times_without_seconds(spark, tmp_path):
    from custodylink.sources.tables import read_ledger_export

    # Made-up exported items for the test.
    items = [
        {"id": "a", "bookingId": 99, "retryCount": 0, "createdDate": "2020-12-09T15:15", "deleteBy": 1608390950,
         "eventType": "IMPRISONMENT_STATUS-CHANGED", "message": "{}"},
        {"id": "b", "bookingId": 98, "retryCount": 1, "createdDate": "2020-12-09T15:15:50.123",
         "processedDate": "2020-12-10T01:02:03", "deleteBy": 1, "eventType": "BOOKING_NUMBER-CHANGED",
         "message": "{}", "reportable": False},
    ]
    path = tmp_path / "export.json"
    path.write_text("\n".join(json.dumps(i) for i in items))
    rows = {r["id"]: r for r in read_ledger_export(spark, str(path)).collect()}
    assert rows["a"]["created_date"] == datetime(2020, 12, 9, 15, 15) and rows["a"]["reportable"] is True
    assert rows["b"]["created_date"] == datetime(2020, 12, 9, 15, 15, 50, 123000)
    assert rows["b"]["processed_date"] == datetime(2020, 12, 10, 1, 2, 3) and rows["b"]["reportable"] is False


def test_buckets_add_up_to_the_total(spark, sf001):
    from custodylink.sources.tables import Tables

    summary = reports.match_summary(Tables(spark, sf001).ledger(), AS_OF).first()
    assert summary["completed_total"] + summary["waiting_total"] + summary["exceeded_total"] == summary["total"]
    assert summary["completed_success"] + summary["completed_rejected"] == summary["completed_total"]
    assert summary["waiting_new"] + summary["waiting_retry"] == summary["waiting_total"]
    breakdown = reports.sla_breakdown(Tables(spark, sf001).ledger(), AS_OF).agg(F.sum("n")).first()[0]
    assert breakdown == summary["total"]


@pytest.mark.parametrize("days", [0, 1, 7])
def test_band_join_equals_brute_force_pairs(spark, days):
    from custodylink.operators.joins import band_join

    def day(offset):
        return None if offset is None else date(1970, 1, 1) + timedelta(days=offset)

    # Made-up rows: dates on both sides of 1970, exactly on the band's edges,
    # across bucket boundaries, null dates and keys, and a repeated right row.
    offsets = [-400, -16, -15, -8, -7, -1, 0, 1, 6, 7, 8, 14, 15, 16, 29, 30, 365]
    left_rows = [(key, offset) for key in ("a", "b") for offset in offsets] + [("a", None), (None, 0)]
    left = [(i, key, day(offset)) for i, (key, offset) in enumerate(left_rows)]
    right_rows = [("a", -9), ("a", 0), ("a", 7), ("a", 15), ("a", 15), ("a", 22), ("b", 8), ("c", 0),
                  ("a", None), (None, 0)]
    right = [(key, day(offset), n) for n, (key, offset) in enumerate(right_rows)]
    ldf = spark.createDataFrame(left, "id int, key string, ldate date")
    rdf = spark.createDataFrame(right, "key string, rdate date, n int")

    def near(l_row, r_row):
        return (
            l_row[1] is not None and l_row[1] == r_row[0] and l_row[2] is not None and r_row[1] is not None
            and abs((l_row[2] - r_row[1]).days) <= days
        )

    expected_pairs = sorted((l_row[0], r_row[2]) for l_row in left for r_row in right if near(l_row, r_row))
    joined = band_join(ldf, rdf, ["key"], "ldate", "rdate", days)
    assert joined.columns == ["id", "key", "ldate", "rdate", "n"]
    assert sorted((r["id"], r["n"]) for r in joined.collect()) == expected_pairs

    semi = band_join(ldf, rdf, ["key"], "ldate", "rdate", days, "left_semi")
    assert semi.columns == ldf.columns
    assert sorted(r["id"] for r in semi.collect()) == sorted({pair[0] for pair in expected_pairs})


def test_stale_offender_numbers(spark):
    # Made-up numbers: pairs are (booking_id, former number, number now in use).
    pairs = spark.createDataFrame([
        (1, "OLD1", "NEW1"),   # plain merge
        (2, "OLD1", "NEW1"),   # a second booking merged the same way
        (3, "OLD2", "NEW2"),   # merged two ways
        (4, "OLD2", "NEW3"),
        (5, "SAME", "SAME"),   # not a change
        (6, "USED", "NEW4"),   # former number still used by a booking
        (7, "", "NEW5"),       # blank former number
    ], "booking_id long, old_offender_no string, new_offender_no string")
    bookings = spark.createDataFrame(
        [(b, n) for b, n in [(1, "NEW1"), (2, "NEW1"), (3, "NEW2"), (4, "NEW3"), (5, "SAME"), (6, "NEW4"),
                             (7, "NEW5"), (8, "USED")]],
        "booking_id long, offender_no string",
    )
    cases = spark.createDataFrame([
        ("C1", "OLD1"), ("C2", "OLD2"), ("C3", "SAME"), ("C4", "USED"), ("C5", ""), ("C6", None),
        ("C7", "NEW2"),
    ], "crn string, noms_number string")
    got = sorted(tuple(r) for r in updates.stale_offender_numbers(cases, pairs, bookings).collect())
    assert got == [
        ("C1", "OLD1", "NEW1", 2, False),
        ("C2", "OLD2", "NEW2", 1, True),
        ("C2", "OLD2", "NEW3", 1, False),
    ]


def test_metric_range_totals_equal_brute_force_sums(spark):
    end = datetime(2024, 4, 1)
    start = end - timedelta(hours=24)
    epoch = datetime(1970, 1, 1)

    def seconds(ts):
        return int((ts - epoch).total_seconds())

    # Made-up attempts: both range edges, rows outside it, other types, an
    # error and a null status, and retries on either side of their last day.
    rows = [
        ("a", STATUS, end, True, "COMPLETED", 3, end - timedelta(days=2, hours=5), seconds(end) + 30 * 86400),
        ("b", STATUS, start, True, "COMPLETED", 1, start - timedelta(days=1), seconds(start) + 86400),
        ("c", STATUS, start + timedelta(seconds=1), False, "NO_MATCH", 2, start - timedelta(days=9),
         seconds(start) + 3600),
        ("d", STATUS, end - timedelta(hours=1), False, "NO_MATCH", 4, start - timedelta(days=3),
         seconds(end) + 10 * 86400),
        ("e", STATUS, end - timedelta(hours=2), False, "ERROR", 0, start, seconds(end)),
        ("f", STATUS, end - timedelta(hours=3), True, None, 0, end - timedelta(hours=4), seconds(end) + 86400),
        ("g", BOOKING, end - timedelta(hours=3), True, "COMPLETED", 0, start, seconds(end)),
        ("h", STATUS, end + timedelta(seconds=1), True, "COMPLETED", 5, start, seconds(end)),
        ("i", STATUS, end - timedelta(hours=23), False, "TOO_MANY_MATCHES", 7, start - timedelta(days=20),
         seconds(end - timedelta(hours=23)) + 86400),
    ]
    attempts = spark.createDataFrame(
        rows,
        "id string, event_type string, attempted_at timestamp_ntz, done boolean, status string, "
        "retry_count int, created_date timestamp_ntz, delete_by long",
    )
    got = {
        (r["metric"], r["type"]): r["n"]
        for r in metrics.metric_range_totals(metrics.metric_increments(attempts), end).collect()
    }

    expected: dict[tuple[str, str], float] = {}

    def add(key, amount):
        expected[key] = expected.get(key, 0.0) + amount

    for _, event_type, attempted, done, status, retries, created, delete_by in rows:
        if event_type != STATUS or status == "ERROR" or not (start < attempted <= end):
            continue
        failed = not done and delete_by - 86400 < seconds(attempted)
        if done or failed:
            add(("status_change_total", "counter"), 1.0)
        if done:
            add(("status_change_success", "counter"), 1.0)
            add(("retries_at_success", "count"), 1.0)
            add(("retries_at_success", "sum"), float(retries))
            add(("days_to_success", "count"), 1.0)
            add(("days_to_success", "sum"), float((attempted - created).days + 1))
        if failed:
            add(("status_change_fail", "counter"), 1.0)
    assert got == expected


def test_movement_counters_count_independently(spark):
    # Made-up movement outcomes, one of them undecided.
    outcomes = spark.createDataFrame([(True,), (True,), (False,), (None,)], "succeeded boolean")
    row = metrics.movement_counters(outcomes).collect()[0]
    assert (row["received"], row["succeeded"], row["failed"]) == (4, 2, 1)


def test_checkpoint_folder_must_be_shared_on_a_cluster():
    from custodylink.session import checkpoint_root

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        # A stand-in for a cluster session that names no checkpoint folder.
        sparkContext = Context()
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


@pytest.mark.parametrize("how", ["lookup", "band_join", "links", "re-keyed", "candidates"])
def test_tables_are_never_copied_to_every_machine(spark, how):
    """Made-up rows; they are so few that Spark, left to itself, would copy them."""
    cases = spark.createDataFrame([("X1", "N1", "1")], "crn string, noms_number string, current_disposal string")
    cases = spark.createDataFrame([], SCHEMAS["probation_cases"]).unionByName(cases, allowMissingColumns=True)
    dated = spark.createDataFrame([(1, "X1", date(2024, 1, 1))], "booking_id long, crn string, a date")
    requests = spark.createDataFrame([(1, "A", "B", date(1990, 1, 1), "N1", "P", "C")], "booking_id long, first_name string, "
                                     "surname string, date_of_birth date, noms_number string, pnc_number string, cro_number string")
    pairs = spark.createDataFrame([("N1", "N2", 1)], "old_offender_no string, new_offender_no string, booking_id long")
    joined = {
        "lookup": lambda: joins.lookup(dated, cases.select("crn"), ["crn"], "found"),
        "band_join": lambda: joins.band_join(dated, dated.select("crn", F.col("a").alias("b")), ["crn"], "a", "b", 7),
        "links": lambda: updates.link_offender_numbers(cases, dated.withColumn("offender_no", F.lit("N2"))),
        "re-keyed": lambda: updates.replace_offender_numbers(cases, pairs)[2],
        "candidates": lambda: linkage.match_candidates(requests, cases),
    }[how]()
    assert joined.count() == 1
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
