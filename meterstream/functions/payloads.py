"""Parse a request body that must be exactly one JSON object.

The body is wrapped as ``[<body>, {"<check>": <hash of body>}]`` and parsed once
with ``from_json`` into an array of structs of VARIANT fields. The body is one
JSON object exactly when the array has two elements, its first element is a
non-null object and the second carries the body's own hash: text after the
object, a second object, a closing bracket or any other trailing token breaks
one of these conditions. Repeated keys keep their last value and bare NaN,
Infinity and -Infinity are read as numbers, as Spark's JSON reader does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


CHECK = "__meterstream_check"

# Bare tokens the JSON reader would take as numbers but that are not among
# the allowed NaN, Infinity and -Infinity.
_NONSTANDARD_LITERAL = r"[\[:,]\s*(\+INF|-INF|\+Infinity|[+-]NaN)\s*[,}\]]"

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


# A string literal, closed or not.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?'


def _nonstandard(body: Column, pattern: str = _NONSTANDARD_LITERAL) -> Column:
    """Whether such a token stands in the body outside its strings."""
    suspect = body.contains("INF") | body.contains("NaN") | body.contains("+Inf")
    return F.when(suspect, F.regexp_replace(body, "(?s)" + _STRING, '""').rlike(pattern)).otherwise(F.lit(False))


def parse_object(df: DataFrame, body: Column, keys: Iterable[str]) -> DataFrame:
    """``df`` plus ``accepted`` (boolean, never null) and ``fields`` for a body column.

    ``fields`` is a struct holding each requested key as a VARIANT: SQL NULL
    when the key is absent, a JSON null variant when it is present with null.
    Keys compare case-sensitively. The body is parsed once per row.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last repeated key wins at any depth
    keys = list(keys)
    tag = F.xxhash64(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"' + CHECK + '":'), tag.cast("string"), F.lit("}]"))
    element = ", ".join(f"`{k}`: variant" for k in keys) + f", `{CHECK}`: bigint"
    parsed = F.from_json(wrapped, f"array<struct<{element}>>", _OPTIONS)
    staged = with_struct_fields(
        df, F.struct(parsed.alias("_parsed"), tag.alias("_tag"), _nonstandard(body).alias("_nonstandard"))
    )
    arr = F.col("_parsed")
    first = F.get(arr, 0)
    accepted = F.coalesce(
        (F.size(arr) == 2) & (F.get(arr, 1)[CHECK] == F.col("_tag")) & first.isNotNull() & ~F.col("_nonstandard"),
        F.lit(False),
    )
    staged = staged.withColumn("accepted", accepted)
    fields = F.struct(*[F.when(F.col("accepted"), first[k]).alias(k) for k in keys])
    return staged.withColumn("fields", fields).drop("_parsed", "_tag", "_nonstandard")


def object_key_count(body: Column) -> Column:
    """Number of distinct top-level keys of a body that is one JSON object.

    The body is re-read as text through the JSON reader, which writes NaN and
    infinities as strings, so the key listing accepts every body the parser
    accepts. Callers apply it to accepted bodies only.
    """
    tag = F.xxhash64(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',"'), tag.cast("string"), F.lit('"]'))
    text = F.get(F.from_json(wrapped, "array<string>", _OPTIONS), 0)
    return F.size(F.array_distinct(F.json_object_keys(text)))


def is_json(body: Column) -> Column:
    """True when the text is one JSON value of any kind; never null.

    Objects, arrays, strings, numbers, true, false and null all count, with
    bare NaN, Infinity and -Infinity allowed; empty text, malformed text and
    text after the value do not.
    """
    tag = F.xxhash64(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',"'), tag.cast("string"), F.lit('"]'))
    parsed = F.from_json(wrapped, "array<string>", _OPTIONS)
    nonstandard = _nonstandard(body) | _nonstandard(body, r"^\s*(\+INF|-INF|\+Infinity|[+-]NaN)\s*$")
    return F.coalesce((F.size(parsed) == 2) & (F.get(parsed, 1) == tag.cast("string")) & ~nonstandard, F.lit(False))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """``df`` plus the fields of ``struct`` as columns, the struct computed once per row.

    The struct goes through a one-element generator. The optimizer never
    inlines a generator's output into later projections, so a parse inside
    ``struct`` is not repeated, or re-pruned, for each field read downstream.
    """
    return df.select("*", F.inline(F.array(struct)))
