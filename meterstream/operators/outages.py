"""Silences of meters, and how many other meters were silent at the same time.

Silences are counted, never paired: those that overlap one are all that began
before its end, less those that were over by its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterstream.functions.meters import NO_METER, meter_name
from meterstream.sources.sinks import materialize

_HOUR = 3_600_000_000
_MINUTE = 60_000_000


def silences(records: DataFrame, silence_hours: float = 24) -> DataFrame:
    """Each time that a meter sent nothing for more than ``silence_hours``: device_id, start, following, end.

    Times are epoch microseconds. ``start`` is the last arrival before the
    silence, ``following`` the next one or null, and ``end`` the next one or the
    latest arrival of any record. Within a stretch as long as the limit no
    silence has room, so the first and last arrival of each stretch are enough,
    and a meter that sends much of the data is no large group.
    """
    limit = int(silence_hours * _HOUR)
    arrivals = records.select(meter_name(F.col("partition_key")).alias("device_id"), F.unix_micros("arrival_time").alias("at"))
    stretches = arrivals.groupBy("device_id", F.floor(F.col("at") / limit).alias("stretch")).agg(F.min("at").alias("first"), F.max("at").alias("start"))
    stretches = materialize(stretches)
    latest = stretches.agg(F.max("start")).first()[0]
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("stretch"))
    gaps = stretches.filter(~F.col("device_id").isin(*NO_METER)).withColumn("following", following)
    gaps = gaps.withColumn("end", F.coalesce("following", F.lit(latest).cast("bigint")))
    return gaps.filter(F.col("end") - F.col("start") > limit).select("device_id", "start", "following", "end")


def _running_counts(points: DataFrame) -> DataFrame:
    """For each time of (time, starts, ends), the silences begun before it, begun up to it, and ended up to it.

    Minutes are summed up first and put in order on their own, then the times
    within each minute, so no task orders more than the minutes of the whole
    period or the distinct times of one minute.
    """
    each = points.groupBy("time").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")).withColumn("minute", F.floor(F.col("time") / _MINUTE))
    minutes = each.groupBy("minute").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    upto = Window.partitionBy(F.lit(0)).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    earlier = minutes.select("minute", *[(F.sum(c).over(upto) - F.col(c)).alias(f"earlier_{c}") for c in ("starts", "ends")])
    inside = Window.partitionBy("minute").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    begun, ended = (F.col(f"earlier_{c}") + F.sum(c).over(inside) for c in ("starts", "ends"))
    return each.join(earlier, "minute").select("time", (begun - F.col("starts")).alias("begun_before"), begun.alias("begun_upto"), ended.alias("ended_upto"))


def common_outages(silent: DataFrame, together_hours: float = 1) -> DataFrame:
    """Each silence with the number of silences of other meters that overlap it, and that began with it.

    ``silent`` is what ``silences`` returns. Silences that only touch do not
    overlap. Two began together when their starts are at most
    ``together_hours`` apart, which must be less than the silence limit: then a
    meter's own silences never count.
    """
    near = int(together_hours * _HOUR)
    start, end = F.col("start"), F.col("end")

    def point(time: Column, starts: int = 0, ends: int = 0) -> Column:
        return F.struct(time.alias("time"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    counts = _running_counts(silent.select(F.inline(F.array(point(start, starts=1), point(end, ends=1), point(start - near), point(start + near)))))

    def asked(time: Column, what: str) -> Column:
        return F.struct(time.alias("time"), F.lit(what).alias("what"))

    questions = F.array(asked(end, "begun by end"), asked(start, "over by start"), asked(start + near, "begun by then"), asked(start - near, "begun before"))
    found = silent.select("device_id", "start", "following", F.inline(questions)).join(counts, "time")
    what = F.col("what")
    overlapping = F.when(what == "begun by end", F.col("begun_before")).when(what == "over by start", -F.col("ended_upto"))
    together = F.when(what == "begun by then", F.col("begun_upto")).when(what == "begun before", -F.col("begun_before"))
    totals = found.groupBy("device_id", "start", "following").agg((F.sum(overlapping) - 1).alias("overlapping"), (F.sum(together) - 1).alias("began_together"))
    times = [F.timestamp_micros("start").alias("last_arrival"), F.timestamp_micros("following").alias("next_arrival")]
    return totals.select("device_id", *times, "overlapping", "began_together")
