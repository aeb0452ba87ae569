"""Readers and decoders for the input tables and the envelope stream."""

from custodylink.sources.envelopes import DECODED_COLUMNS, decode_envelopes, decoded_messages
from custodylink.sources.tables import SCHEMAS, Tables, one_copy, read_table

__all__ = [
    "DECODED_COLUMNS",
    "SCHEMAS",
    "Tables",
    "decode_envelopes",
    "decoded_messages",
    "one_copy",
    "read_table",
]
