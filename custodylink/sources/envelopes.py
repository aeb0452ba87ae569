"""Decoding inbound queue envelopes.

An envelope body is a JSON notification whose ``Message`` field is itself JSON
text. The routing type is the envelope attribute
``MessageAttributes.eventType.Value``, not the payload's own field, and it is
compared exactly. Numbers in the payload are read as text first and then
checked, so a quoted digit string is accepted and anything else becomes null
instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("MessageId", T.StringType()),
    T.StructField("Message", T.StringType()),
    # As text: attributes of another shape leave the rest of the body readable.
    T.StructField("MessageAttributes", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("bookingId", T.StringType()),
    T.StructField("imprisonmentStatusSeq", T.StringType()),
    T.StructField("movementSeq", T.StringType()),
    T.StructField("eventDatetime", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])

DECODED_COLUMNS = [
    "delivery_id", "received_at", "ok", "message_id", "event_type",
    "booking_id", "status_seq", "movement_seq", "payload",
]


def _is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed cleanly as a JSON object."""
    return (
        parsed.isNotNull()
        & parsed[_CORRUPT].isNull()
        & F.coalesce(text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$"), F.lit(False))
    )


def _integer(text: Column) -> Column:
    """An integer token or digit string as bigint; anything else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def _booking_id(payload: Column, text: Column) -> Column:
    """An integer token or a string of digits; a string with a sign is neither."""
    written = F.schema_of_variant(F.try_variant_get(F.try_parse_json(payload), "$.bookingId", "variant"))
    return F.when(~text.startswith("-") | (written != "STRING"), _integer(text))


def decode_envelopes(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct (delivery_id, received_at, body), decoded; with
    ``distinct=False`` one row per delivery row, exact repeats included.

    ``ok`` is false when the body or its Message is not a JSON object; every
    decoded column is then null. An absent status sequence reads as 0. The
    raw ``body`` and the payload's ``event_datetime`` are kept for callers
    that quarantine or time the deliveries.
    """
    deliveries = raw.select("delivery_id", "received_at", "body")
    if distinct:
        deliveries = deliveries.dropDuplicates()
    env = F.from_json("body", ENVELOPE_SCHEMA, _JSON_OPTIONS)
    staged = deliveries.withColumn("_env", env).withColumn(
        "_msg", F.from_json(F.col("_env.Message"), PAYLOAD_SCHEMA, _JSON_OPTIONS)
    )
    ok = _is_object(F.col("body"), F.col("_env")) & _is_object(F.col("_env.Message"), F.col("_msg"))
    staged = staged.withColumn("ok", ok)
    seq_text = F.col("_msg.imprisonmentStatusSeq")

    def keep(value: Column) -> Column:
        return F.when(F.col("ok"), value)

    return staged.select(
        "delivery_id",
        "received_at",
        "ok",
        keep(F.col("_env.MessageId")).alias("message_id"),
        keep(F.get_json_object("_env.MessageAttributes", "$.eventType.Value")).alias("event_type"),
        keep(_booking_id(F.col("_env.Message"), F.col("_msg.bookingId"))).alias("booking_id"),
        keep(F.when(seq_text.isNull(), F.lit(0).cast("bigint")).otherwise(_integer(seq_text))).alias("status_seq"),
        keep(_integer(F.col("_msg.movementSeq"))).alias("movement_seq"),
        keep(F.col("_env.Message")).alias("payload"),
        keep(F.col("_msg.eventDatetime").try_cast("timestamp_ntz")).alias("event_datetime"),
        "body",
    )


def message_key() -> Column:
    """The id of a decoded delivery's message; a body without one gets a hash of itself."""
    return F.coalesce("message_id", F.sha2("body", 256))


def decoded_messages(decoded: DataFrame) -> DataFrame:
    """One row per distinct message id of the decodable deliveries.

    Redeliveries carry the same message id; the message is taken from its
    earliest delivery and ``created_date`` is that delivery's arrival time.
    This is an aggregation, so a message delivered very many times is
    combined map-side before the shuffle.
    """
    first = F.min(F.struct(
        "received_at", "delivery_id", "event_type", "booking_id",
        "status_seq", "movement_seq", "payload",
    )).alias("_first")
    return (
        decoded.groupBy(message_key().alias("message_id"))
        # Filtered after the grouping: a filter before it would be pushed below
        # the decoding and parse every body again.
        .agg(first, F.max("ok").alias("_ok"))
        .filter("_ok")
        .select(
            "message_id",
            F.col("_first.received_at").alias("created_date"),
            F.col("_first.delivery_id").alias("delivery_id"),
            F.col("_first.event_type").alias("event_type"),
            F.col("_first.booking_id").alias("booking_id"),
            F.col("_first.status_seq").alias("status_seq"),
            F.col("_first.movement_seq").alias("movement_seq"),
            F.col("_first.payload").alias("payload"),
        )
    )
