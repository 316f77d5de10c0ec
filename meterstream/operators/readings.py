"""The alert job's view of the keyed stream: decode, parse, flatten, filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, VariantType

from meterstream import schemas, settings
from meterstream.functions import decode_bytes, json_text, valid_utf8
from meterstream.functions.payloads import CHECK, with_struct_fields

# Strict JSON: single-quoted text is not a JSON object.
_PARSE_OPTIONS = {"allowSingleQuotes": "false"}


def decode(records: DataFrame) -> DataFrame:
    """sequence, valid (bytes are UTF-8), text (NULL when not valid)."""
    return records.select("sequence", valid_utf8(F.col("data")).alias("valid"), decode_bytes(F.col("data")).alias("text"))


def _null_record(schema: StructType):
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def parse_record(data_col: str = "data", schema: StructType = schemas.READING, text: bool = False):
    """Typed record parsed permissively from the bytes; data that is not one JSON object gives all-null fields.

    A field whose JSON value does not fit its type is nulled on its own; keys
    match exactly and a repeated key keeps its last value. With ``text`` the
    column already holds JSON text instead of bytes.
    """
    source = F.col(data_col) if text else decode_bytes(F.col(data_col))
    tag = F.xxhash64(source)
    wrapped = F.concat(F.lit("["), source, F.lit(f',{{"{CHECK}":'), tag.cast("string"), F.lit("}]"))
    parsed = F.from_json(wrapped, ArrayType(StructType([*schema.fields, StructField(CHECK, LongType())])), _PARSE_OPTIONS)

    def single(items: Column) -> Column:
        first = F.get(items, 0)
        one = (F.size(items) == 2) & (F.get(items, 1)[CHECK] == tag) & first.isNotNull()
        return F.when(one, F.struct(*[first[f.name].alias(f.name) for f in schema.fields]))

    # The lambda holds the parse once, however often its result is read.
    return F.coalesce(F.get(F.transform(F.array(parsed), single), 0), _null_record(schema))


def parse_readings(records: DataFrame, schema: StructType = schemas.READING, keep: tuple[str, ...] = ("sequence",)) -> DataFrame:
    """``keep`` columns plus ``record``, the typed reading struct."""
    return records.select(*_with_data(keep)).select(*keep, parse_record("data", schema).alias("record"))


def flatten(parsed: DataFrame, keep: tuple[str, ...] = ("sequence",)) -> DataFrame:
    """Nine flat typed columns after the ``keep`` columns; stream metadata dropped."""
    return parsed.select(*keep, "record.*")


def _with_data(keep: tuple[str, ...]) -> list[str]:
    return list(dict.fromkeys([*keep, "data"]))


def readings(records: DataFrame, keep: tuple[str, ...] = ("sequence",)) -> DataFrame:
    """Decode, parse and flatten stream records; each record is parsed once.

    ``keep`` lists stream columns carried in front of the nine typed fields.
    """
    parsed = with_struct_fields(records.select(*_with_data(keep)), parse_record("data"))
    return parsed.select(*keep, *schemas.READING_FIELDS)


def readings_text_timestamp(records: DataFrame, keep: tuple[str, ...] = ("sequence",)) -> DataFrame:
    """Like ``readings`` but the timestamp is text: strings as sent, numbers in plain decimal."""
    rest = schemas.READING.fields[1:]
    schema = StructType([StructField("timestamp", VariantType())] + list(rest))
    parsed = with_struct_fields(records.select(*_with_data(keep)), parse_record("data", schema))
    return parsed.select(*keep, json_text(F.col("timestamp")).alias("timestamp"), *[f.name for f in rest])


def field_loss(records: DataFrame) -> DataFrame:
    """How often each typed field was sent, kept and lost by the typed parse: field, sent, kept, lost.

    ``records`` has one row per sequence. A field counts as sent when its key
    holds anything but null. One row of counts crosses the network per task.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last repeated key wins at any depth
    sent = StructType([StructField(name, VariantType()) for name in schemas.READING_FIELDS])
    both = F.struct(parse_record("data", sent).alias("sent"), parse_record("data").alias("kept"))
    parsed = with_struct_fields(records.select("data"), both)

    def counted(name: str) -> list[Column]:
        held = F.col(f"sent.{name}")
        return [F.count_if(held.isNotNull() & ~F.is_variant_null(held)).alias(f"sent_{name}"), F.count(f"kept.{name}").alias(f"kept_{name}")]

    totals = parsed.agg(*[c for name in schemas.READING_FIELDS for c in counted(name)])
    rows = [F.struct(F.lit(n).alias("field"), F.col(f"sent_{n}").alias("sent"), F.col(f"kept_{n}").alias("kept")) for n in schemas.READING_FIELDS]
    return totals.select(F.inline(F.array(*rows))).withColumn("lost", F.col("sent") - F.col("kept"))


def above_threshold(flat: DataFrame, threshold: float = settings.ALERT_THRESHOLD) -> DataFrame:
    """Rows whose typed reading is strictly above the threshold.

    Spark orders NaN above every number, so NaN readings pass, as they do in the
    alert job; NULL never passes. The anomaly flag plays no part.
    """
    return flat.filter(F.col("reading") > F.lit(float(threshold)))
