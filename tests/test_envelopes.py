"""Bodies of unusual shape, all made up for these tests."""

from __future__ import annotations

import json

from custodylink.sources.envelopes import decode_envelopes, decoded_messages

MESSAGE = json.dumps({"bookingId": 7, "eventDatetime": "2024-01-01T10:00:00"})


def _raw(spark, *bodies: str):
    rows = [(f"d{i}", body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "delivery_id string, body string").selectExpr(
        "delivery_id", "timestamp_ntz'2024-01-01 10:00:00' as received_at", "body"
    )


def test_only_whole_objects_are_accepted(spark):
    body = json.dumps({"MessageId": "m", "Message": MESSAGE})
    rows = decode_envelopes(_raw(spark, body, "\n" + body, body + " xyz", "[" + body + "]")).collect()
    assert {row.delivery_id: row.ok for row in rows} == {"d0": True, "d1": True, "d2": False, "d3": False}


def test_attributes_of_another_shape_leave_the_type_null(spark):
    body = json.dumps({"MessageId": "m", "Message": MESSAGE, "MessageAttributes": "none"})
    row = decode_envelopes(_raw(spark, body)).first()
    assert (row.ok, row.event_type, row.booking_id) == (True, None, 7)


def test_messages_without_an_id_stay_apart(spark):
    other = json.dumps({"bookingId": 8})
    bodies = [json.dumps({"Message": message}) for message in (MESSAGE, other, other)]
    messages = decoded_messages(decode_envelopes(_raw(spark, *bodies, "{broken"))).collect()
    assert sorted(row.booking_id for row in messages) == [7, 8]
    assert len({row.message_id for row in messages}) == 2


def test_a_signed_number_counts_only_without_quotes(spark):
    rows = [("a", "-5"), ("b", '"-5"'), ("c", '"7"'), ("d", "7.5"), ("e", "null")]
    bodies = [(name, json.dumps({"MessageId": name, "Message": f'{{"bookingId": {value}}}'})) for name, value in rows]
    raw = spark.createDataFrame(bodies, "delivery_id string, body string").selectExpr("*", "timestamp_ntz'2024-01-01' received_at")
    got = {r["message_id"]: r["booking_id"] for r in decode_envelopes(raw).collect()}
    assert got == {"a": -5, "b": None, "c": 7, "d": None, "e": None}
