"""Conform records to the warehouse table's types, widths and column order.

A record fits when every one of its ten fields fits its column; the first
column in table order that does not fit is the reject reason. Absent keys and
JSON nulls load as SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream import schemas, settings
from meterstream.functions import decode_bytes, json_text, json_type, parse_object, valid_utf8
from meterstream.functions.payloads import with_struct_fields

WAREHOUSE_COLUMNS = tuple(f.name for f in schemas.WAREHOUSE.fields)

_SMALLINT_MIN, _SMALLINT_MAX = -(2**15), 2**15 - 1


def _absent(v: Column, k: Column) -> Column:
    return v.isNull() | (k == "null")


def _finite(v: Column, k: Column) -> tuple[Column, Column]:
    x = F.try_variant_get(v, "$", "double")
    return x, (k == "number") & ~F.isnan(x) & (F.abs(x) != float("inf"))


def _typed(name: str, v: Column, k: Column) -> Column:
    """The column's typed value, or NULL when the value does not fit its type.

    ``k`` is the value's JSON type. Text columns take a string's text or any
    other value's compact JSON; reading a finite number truncated toward zero
    within bigint range; battery a whole number within smallint range;
    anomaly a boolean; ingest_time a finite number.
    """
    if name in settings.WAREHOUSE_TEXT_WIDTHS:
        return json_text(v, k)
    if name == "anomaly":
        return F.when(k == "boolean", F.variant_get(v, "$", "boolean"))
    x, finite = _finite(v, k)
    if name == "reading":
        exact = F.regexp_extract(F.try_variant_get(v, "$", "string"), r"^(-?\d+)(\.\d+)?$", 1)
        return F.when(finite, F.when(exact != "", exact.try_cast("bigint")).otherwise(x.try_cast("bigint")))
    if name == "battery":
        whole = finite & (x == F.floor(x)) & x.between(_SMALLINT_MIN, _SMALLINT_MAX)
        return F.when(whole, x.cast("smallint"))
    return F.when(finite, x)


def conform(staged: DataFrame, values: dict[str, Column], keep: tuple[str, ...]) -> DataFrame:
    """Typed warehouse columns and ``reason`` (first column that does not fit, else NULL).

    ``values`` maps each warehouse column to its VARIANT value. Each value's
    JSON type is computed once, then the typed values, then the reason, each
    in its own projection so that every conversion is written once.
    """
    kinds = staged.select(
        *keep,
        *[values[n].alias(f"_v_{n}") for n in WAREHOUSE_COLUMNS],
        *[json_type(values[n]).alias(f"_k_{n}") for n in WAREHOUSE_COLUMNS],
    )
    typed = kinds.select(
        *keep,
        *[_typed(n, F.col(f"_v_{n}"), F.col(f"_k_{n}")).alias(f"_t_{n}") for n in WAREHOUSE_COLUMNS],
        *[_absent(F.col(f"_v_{n}"), F.col(f"_k_{n}")).alias(f"_a_{n}") for n in WAREHOUSE_COLUMNS],
    )
    reason = F.lit(None).cast("string")
    for name in reversed(WAREHOUSE_COLUMNS):
        t, absent = F.col(f"_t_{name}"), F.col(f"_a_{name}")
        fits = absent | t.isNotNull()
        if name in settings.WAREHOUSE_TEXT_WIDTHS:
            fits = absent | (F.octet_length(t) <= settings.WAREHOUSE_TEXT_WIDTHS[name])
        reason = F.when(~fits, F.lit(name)).otherwise(reason)
    out = [
        F.when(~F.col(f"_a_{n}"), F.col(f"_t_{n}")).cast(schemas.WAREHOUSE[n].dataType).alias(n)
        for n in WAREHOUSE_COLUMNS
    ]
    # Behind a generator, a later filter on reason reads a column instead of
    # re-evaluating the conversions.
    conformed = with_struct_fields(typed, F.struct(*out, reason.alias("reason")))
    return conformed.select(*keep, *WAREHOUSE_COLUMNS, "reason")


def conform_stream(records: DataFrame) -> DataFrame:
    """Stream records with the ten warehouse columns and ``reason``.

    reason is 'invalid_json' when the bytes are not UTF-8 or not one JSON
    object, else the first column that does not fit, else NULL.
    """
    text = decode_bytes(F.col("data"))
    staged = parse_object(records.select("sequence", "data"), text, WAREHOUSE_COLUMNS)
    staged = staged.withColumn("_readable", valid_utf8(F.col("data")) & F.col("accepted"))
    conformed = conform(staged, {c: F.col(f"fields.{c}") for c in WAREHOUSE_COLUMNS}, ("sequence", "data", "_readable"))
    return conformed.select(
        "sequence",
        "data",
        *WAREHOUSE_COLUMNS,
        F.when(~F.col("_readable"), F.lit(settings.INVALID_JSON)).otherwise(F.col("reason")).alias("reason"),
    )


def conform_normalized(records: DataFrame, keep: tuple[str, ...] = ("upload_id",)) -> DataFrame:
    """Normalised upload records conformed to the warehouse, with ``reason``."""
    values = {c: F.col(c) for c in WAREHOUSE_COLUMNS}
    values["anomaly"] = F.col("anomaly").cast("variant")
    values["location"] = F.col("location").cast("variant")
    values["ingest_time"] = F.col("ingest_time").cast("variant")
    return conform(records, values, keep)
