"""Reading coercion and the anomaly rule of the normaliser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterstream import settings
from meterstream.functions.json_values import json_type

# Decimal text with optional sign, point and exponent, ASCII digits optionally
# grouped by single underscores between digits, or inf, infinity and nan in
# any case. This is the grammar of the normaliser's float conversion.
NUMERIC_TEXT = r"(?i)^[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|inf(inity)?|nan)$"

# White space trimmed from both ends of a numeric string before matching.
_EDGE_SPACE = r"^[\s\x1c-\x1f\p{Z}]+|[\s\x1c-\x1f\p{Z}]+$"


def trimmed_text(s: Column) -> Column:
    """The string with white space removed from both ends."""
    return F.regexp_replace(s, "(?U)" + _EDGE_SPACE, "")


def text_to_double(trimmed: Column) -> Column:
    """A trimmed numeric string as a double, or NULL when it is not NUMERIC_TEXT.

    Underscores between digits are dropped; nan and inf(inity) in any case,
    with an optional sign, become NaN and the infinities.
    """
    plain = F.regexp_replace(trimmed, "_", "")
    lowered = F.lower(plain)
    value = (
        F.when(lowered.endswith("nan"), F.lit(float("nan")))
        .when(lowered.startswith("-i"), F.lit(float("-inf")))
        .when(lowered.contains("i"), F.lit(float("inf")))
        .otherwise(plain.try_cast("double"))
    )
    return F.when(trimmed.rlike(NUMERIC_TEXT), value)


def coerce_reading(v: Column, kind: Column | None = None, trimmed: Column | None = None) -> Column:
    """Reading variant as a double, or NULL when it cannot be converted.

    JSON numbers convert as they are (NaN and infinities included), true is 1
    and false 0, and strings convert when they match NUMERIC_TEXT after
    trimming white space. Missing values, null, arrays, objects and other
    strings give NULL. ``kind`` (the value's json_type) and ``trimmed`` (its
    trimmed string) may be passed when already computed.
    """
    t = json_type(v) if kind is None else kind
    text = trimmed_text(F.variant_get(v, "$", "string")) if trimmed is None else trimmed
    return (
        F.when(t == "number", F.try_variant_get(v, "$", "double"))
        .when(t == "boolean", F.when(F.variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(t == "string", text_to_double(text))
    )


def is_anomaly(x: Column, low: float = settings.ANOMALY_LOW, high: float = settings.ANOMALY_HIGH) -> Column:
    """True when the converted reading is missing, below low or above high.

    NaN is not anomalous: it compares neither below nor above a bound. The
    explicit isnan guard is needed because Spark orders NaN above every number.
    """
    return x.isNull() | (~F.isnan(x) & ((x < F.lit(low)) | (x > F.lit(high))))
