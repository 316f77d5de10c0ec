"""Active meters and typical and extreme readings by day, week and month, from stored daily summaries.

A day's summary holds mergeable sketches, so longer periods are made from the
summaries alone and the records of past days are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream import settings
from meterstream.operators import readings as RD
from meterstream.operators.dedupe import one_per_key
from meterstream.sources.sinks import path_exists

SUMMARY = "day date, device_type string, records bigint, finite bigint, meters binary, readings binary"

#: Sketch sizes: distinct counts err by about 0.8%, ranks of readings by about 0.15%.
_METER_BITS = 14
_RANK_SIZE = 4096

_LARGE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def daily_summaries(typed: DataFrame) -> DataFrame:
    """One row per UTC day of arrival and device type, as ``SUMMARY`` says.

    ``typed`` has one row per sequence. Device types are compared without spaces
    and tabs around them and with A-Z in lower case; null is a type of its own.
    NaN and infinite readings count as records only.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_time") / 86_400).cast("int"))
    kind = F.translate(F.btrim("device_type", F.lit(" \t")), _LARGE, _LARGE.lower())
    finite = F.when(~F.isnan("reading") & (F.abs("reading") != float("inf")), F.col("reading"))
    meter = F.when(F.col("device_id") != settings.UNKNOWN_KEY, F.xxhash64("device_id"))  # the sketch would skip an empty text
    rows = typed.select(day.alias("day"), kind.alias("device_type"), finite.alias("reading"), meter.alias("meter"))
    return rows.groupBy("day", "device_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reading").alias("finite"),
        F.hll_sketch_agg("meter", _METER_BITS).alias("meters"),
        F.kll_sketch_agg_double("reading", _RANK_SIZE).alias("readings"),
    )


def store_days(records: DataFrame, path: str, before: str | None = None) -> None:
    """Append the summaries of the days after the last one stored at ``path``, up to the date ``before``.

    A stored day is final, so ``before`` should be the first day that is not
    over yet; without it every day in ``records`` is stored.
    """
    spark = records.sparkSession
    seconds = F.unix_seconds("arrival_time")
    if path_exists(spark, path):
        last = spark.read.schema(SUMMARY).parquet(path).agg(F.unix_date(F.max("day"))).first()[0]
        if last is not None:
            records = records.filter(seconds >= (last + 1) * 86_400)
    if before is not None:
        records = records.filter(seconds < F.unix_date(F.lit(before).cast("date")).cast("bigint") * 86_400)
    distinct = one_per_key(records, "sequence", "sequence", "arrival_time", "data")
    daily_summaries(RD.readings(distinct, keep=("sequence", "arrival_time"))).write.mode("append").parquet(path)


def usage_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Per day, week (from Monday) and month, and device type: records, active meters, median and 99th percentile reading."""
    days = spark.read.schema(SUMMARY).parquet(path)
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")]
    starts.insert(0, F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))
    merged = (
        days.select("*", F.inline(F.array(*starts)))
        .groupBy("period", "period_start", "device_type")
        .agg(
            F.sum("records").alias("records"),
            F.sum("finite").alias("finite"),
            F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meters"),
            F.kll_merge_agg_double("readings").alias("readings"),
        )
    )

    def reading_at(share: float):
        return F.when(F.col("finite") > 0, F.kll_sketch_get_quantile_double("readings", F.lit(share)))

    return merged.select("period", "period_start", "device_type", "records", "meters", reading_at(0.5).alias("median_reading"), reading_at(0.99).alias("p99_reading"))
