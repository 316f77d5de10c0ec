"""Helpers for VARIANT values that came from JSON.

Upload fields are kept as VARIANT so that a value keeps the JSON type the meter
sent (a battery of "92" stays a string, an explicit null stays a JSON null).
These helpers classify such values and render them as text. Each helper is a
small expression: it is applied to many fields at once and ends up inside
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First word of schema_of_variant -> JSON type name; every other word is a number type.
_TYPE_NAMES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def json_type(v: Column, schema: Column | None = None) -> Column:
    """JSON type name of a variant: string, number, boolean, null, array or object.

    SQL NULL (an absent key) gives SQL NULL. ``schema`` is the value's
    ``schema_of_variant`` when already computed.
    """
    names = F.create_map(*[F.lit(x) for kv in _TYPE_NAMES.items() for x in kv])
    word = F.regexp_extract(F.schema_of_variant(v) if schema is None else schema, "^[A-Z]+", 0)
    return F.when(v.isNotNull(), F.coalesce(F.try_element_at(names, word), F.lit("number")))


def _strip_fraction_zeros(text: Column) -> Column:
    # '1772323522.339787000' -> '1772323522.339787', '15.000' -> '15'; the text always has a point.
    return F.regexp_replace(text, r"\.?0+$", "")


def _without_exponent(text: Column) -> Column:
    """Double text such as 1.25E-13 in plain decimal notation; other text as it is."""
    sign, lead, rest, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    rest, power = F.when(rest == "0", "").otherwise(rest), power.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), lead, rest)
    whole = F.concat(sign, lead, F.rpad(rest, power, "0"))
    mixed = F.concat(sign, lead, F.substring(rest, F.lit(1), power), F.lit("."), F.substring(rest, power + 1, F.length(rest)))
    return F.when(power.isNull(), text).when(power < 0, small).when(power >= F.length(rest), whole).otherwise(mixed)


def plain_number_text(x: Column, exact: Column | None = None) -> Column:
    """Plain decimal text of a number, the shortest that reads back to the same value.

    ``exact`` is the same number as DECIMAL(38, 12) when it is known exactly
    (a JSON number kept as a decimal); otherwise the double is converted,
    which keeps the digits of its shortest representation. NaN and the
    infinities keep Spark's text.
    """
    d = exact if exact is not None else x.try_cast("decimal(38,12)")
    ok = d.isNotNull() & (d.cast("double") == x)
    return F.when(ok, _strip_fraction_zeros(d.cast("string"))).otherwise(_without_exponent(x.cast("string")))


def json_text(v: Column, t: Column | None = None) -> Column:
    """Text of a variant: a string's own text, any other value its compact JSON.

    Numbers are written in plain decimal notation. SQL NULL and JSON null both
    give SQL NULL. ``t`` is the value's ``json_type`` when already computed.
    """
    t = json_type(v) if t is None else t
    number = plain_number_text(F.try_variant_get(v, "$", "double"), F.try_variant_get(v, "$", "decimal(38,12)"))
    return (
        F.when(t == "string", F.variant_get(v, "$", "string"))
        .when(t == "number", number)
        .when(t != "null", F.to_json(v))
    )
