"""The keyed stream's wire format: JSON text as UTF-8 bytes, and the clock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENCODE_OPTIONS = {"ignoreNullFields": "false"}


# A VARIANT keeps 92.0 as the whole decimal 92, which JSON would spell as the
# integer 92. An integer literal is stored as BIGINT wherever it fits one, so a
# whole DECIMAL that fits a BIGINT always came from a number written with a
# fraction; it is re-encoded as a double to keep that spelling.
_WHOLE_DECIMAL = r"^DECIMAL\(\d+,0\)$"


def keep_fraction(v: Column, schema: Column | None = None) -> Column:
    """The variant, with a number sent as 92.0 turned into a double so it encodes as 92.0.

    ``schema`` is the value's ``schema_of_variant`` when already computed.
    """
    whole = (F.schema_of_variant(v) if schema is None else schema).rlike(_WHOLE_DECIMAL) & F.try_variant_get(v, "$", "bigint").isNotNull()
    return F.when(whole, F.try_variant_get(v, "$", "double").cast("variant")).otherwise(v)


def encode_record(columns: Sequence[Column], names: Sequence[str], schemas: dict[str, Column] | None = None) -> Column:
    """JSON object text with the given fields in order, nulls written as null.

    VARIANT fields are written with their own JSON type; SQL NULL is written as
    null, so no key is ever omitted. Fields with an entry in ``schemas`` (their
    sent value's ``schema_of_variant``) go through ``keep_fraction`` so that a
    number sent with a fraction stays a non-integer.
    """
    schemas = schemas or {}
    fields = [
        (keep_fraction(c, schemas[n]) if n in schemas else c).alias(n) for c, n in zip(columns, names, strict=True)
    ]
    return F.to_json(F.struct(*fields), _ENCODE_OPTIONS)


def encode_relayed(columns: Sequence[Column], names: Sequence[str], schemas: dict[str, Column]) -> Column:
    """Like ``encode_record``, but sent numbers that are NaN or infinite are written as bare tokens.

    The next tier then reads them as numbers again, while the string "NaN"
    stays a string. Inside arrays and objects they are written as strings.
    """

    def value(c: Column, name: str) -> Column:
        if name not in schemas:
            return F.to_json(c.cast("variant"))
        x = F.when(schemas[name] == "DOUBLE", F.try_variant_get(c, "$", "double"))
        bare = F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("string"))
        return F.coalesce(bare, F.to_json(keep_fraction(c, schemas[name])))

    fields = [F.concat(F.lit(f'"{n}":'), F.coalesce(value(c, n), F.lit("null"))) for c, n in zip(columns, names, strict=True)]
    return F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))


def valid_utf8(data: Column) -> Column:
    """True when the bytes are valid UTF-8; never null for non-null bytes."""
    return F.is_valid_utf8(data.cast("string"))


def decode_bytes(data: Column) -> Column:
    """The bytes as UTF-8 text, byte for byte, or NULL when they are not valid UTF-8."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as float epoch seconds with microsecond precision."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
