"""Column functions: JSON value helpers, number coercion, shard hashing and the wire format."""

from meterstream.functions.json_values import json_text, json_type, plain_number_text
from meterstream.functions.numbers import coerce_reading, is_anomaly
from meterstream.functions.payloads import is_json, parse_object
from meterstream.functions.wire import decode_bytes, encode_record, epoch_seconds, valid_utf8

__all__ = [
    "coerce_reading",
    "decode_bytes",
    "encode_record",
    "epoch_seconds",
    "is_anomaly",
    "is_json",
    "json_text",
    "json_type",
    "parse_object",
    "plain_number_text",
    "valid_utf8",
]
