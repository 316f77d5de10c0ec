"""Validate and normalise raw upload bodies.

Each transform adds columns to the upload rows and never drops a row, so the
same plan serves receipts, the quarantine and the keyed log. Callers pass
one row per upload_id (see ``operators.dedupe``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream import settings
from meterstream.functions import coerce_reading, epoch_seconds, is_anomaly, json_type, parse_object
from meterstream.functions.numbers import trimmed_text
from meterstream.functions.payloads import object_key_count, with_struct_fields

_FIELDS = "fields"


def parse_bodies(uploads: DataFrame, body: str = "body") -> DataFrame:
    """Add ``accepted``, ``fields`` (the upload keys as VARIANT) and derived columns.

    Derived once per row, in their own projections, because several rules
    read them: ``schema_<key>`` (each value's schema_of_variant), ``kind_<key>``
    (its JSON type), ``reading_text`` (the trimmed reading when it is a
    string) and ``reading_value`` (the reading converted to a number, NULL
    when it cannot be).
    """
    parsed = parse_object(uploads, F.col(body), settings.UPLOAD_KEYS)
    parsed = parsed.select("*", *[F.schema_of_variant(field(k)).alias(f"schema_{k}") for k in settings.UPLOAD_KEYS])
    parsed = parsed.select("*", *[json_type(field(k), F.col(f"schema_{k}")).alias(f"kind_{k}") for k in settings.UPLOAD_KEYS])
    reading = field("reading")
    parsed = parsed.withColumn(
        "reading_text", F.when(kind("reading") == "string", trimmed_text(F.variant_get(reading, "$", "string")))
    )
    return parsed.withColumn("reading_value", coerce_reading(reading, kind("reading"), F.col("reading_text")))


def field(name: str) -> Column:
    """The sent value of an upload key: SQL NULL when absent, JSON null kept."""
    return F.col(f"{_FIELDS}.{name}")


def kind(name: str) -> Column:
    """JSON type of an upload key's value (NULL when absent)."""
    return F.col(f"kind_{name}")


def partition_key_ok(device_id: Column, device_id_kind: Column | None = None) -> Column:
    """device_id absent, or a JSON string of 1 to 256 characters."""
    t = json_type(device_id) if device_id_kind is None else device_id_kind
    n = F.char_length(F.variant_get(device_id, "$", "string"))
    return device_id.isNull() | ((t == "string") & n.between(1, settings.MAX_PARTITION_KEY_CHARS))


def with_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for publishable uploads, else a fixed reason code.

    The reason is computed behind a generator so that filters on it, pushed
    down by the optimizer, read a column instead of repeating the checks.
    """
    reason = F.when(~F.col("accepted"), F.lit(settings.INVALID_JSON)).when(
        ~partition_key_ok(field("device_id"), kind("device_id")), F.lit(settings.INVALID_PARTITION_KEY)
    )
    return with_struct_fields(parsed, F.struct(reason.alias("reason")))


def body_summary(parsed: DataFrame) -> DataFrame:
    """Per request: accepted, distinct key count, and the device_id key's presence and type."""
    accepted = F.col("accepted")
    return parsed.select(
        "upload_id",
        accepted.alias("accepted"),
        F.when(accepted, object_key_count(F.col("body"))).cast("int").alias("field_count"),
        F.when(accepted, field("device_id").isNotNull()).alias("has_device_id"),
        F.when(accepted, kind("device_id")).alias("device_id_json"),
    )


def _default(v: Column, json_literal: str) -> Column:
    # An absent key is SQL NULL; a key sent as null is a JSON-null variant and is kept.
    return F.coalesce(v, F.parse_json(F.lit(json_literal)))


def filled_fields() -> list[Column]:
    """The six defaulted fields in record order, as VARIANT."""
    d = settings.FIELD_DEFAULTS_JSON
    return [
        _default(field("device_type"), d["device_type"]).alias("device_type"),
        _default(field("device_id"), d["device_id"]).alias("device_id"),
        _default(field("reading"), "null").alias("reading"),
        _default(field("unit"), d["unit"]).alias("unit"),
        _default(field("battery"), d["battery"]).alias("battery"),
        _default(field("status"), d["status"]).alias("status"),
    ]


def clock_seconds(now: Column | None) -> Column:
    """The run's clock as float epoch seconds; ``now`` defaults to the query's current time."""
    return epoch_seconds(now if now is not None else F.current_timestamp())


def filled_timestamp(now: Column | None) -> Column:
    """The sent timestamp unchanged, or the clock as a JSON number when the key is absent."""
    return F.coalesce(field("timestamp"), clock_seconds(now).cast("variant"))


def reading_anomaly(low: float, high: float) -> Column:
    """The normaliser's anomaly flag from the converted reading."""
    return is_anomaly(F.col("reading_value"), low, high)


def normalized_columns(
    site: str = settings.DEFAULT_SITE,
    low: float = settings.ANOMALY_LOW,
    high: float = settings.ANOMALY_HIGH,
    now: Column | None = None,
) -> list[Column]:
    """The ten fields of the normalised record, in publish order, over parsed uploads."""
    return filled_fields() + [
        filled_timestamp(now).alias("timestamp"),
        reading_anomaly(low, high).alias("anomaly"),
        F.lit(site).alias("location"),
        clock_seconds(now).alias("ingest_time"),
    ]


def partition_key() -> Column:
    """Key the record is published under: device_id's text, or 'unknown' when absent."""
    return F.coalesce(F.variant_get(field("device_id"), "$", "string"), F.lit(settings.UNKNOWN_KEY))
