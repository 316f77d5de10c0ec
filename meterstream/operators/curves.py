"""Hourly consumption of every meter, without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterstream import settings

_HOUR = 3600


def hourly_curve(timed: DataFrame, trusted_days: float = 7) -> DataFrame:
    """One row per meter and full UTC hour between its first and its last reading.

    ``timed`` has one row per sequence, with device_id, reading, arrival_time
    and device_time. A reading belongs to the hour of its device time, or of its
    arrival where the device time is unreadable or more than ``trusted_days``
    away from it. Null, NaN and infinite readings take no part, nor do records
    without a meter. An hour without readings is marked as filled and lies on
    the straight line between its neighbours.

    Readings are summed up per hour within each task, so what is put in order
    for a meter is one row for each hour, however much the meter sends.
    """
    meter = F.col("device_id").isNotNull() & (F.col("device_id") != settings.UNKNOWN_KEY)
    finite = F.col("reading").isNotNull() & ~F.isnan("reading") & (F.abs("reading") != float("inf"))
    apart = F.abs(F.unix_micros("device_time") - F.unix_micros("arrival_time"))
    at = F.when(apart <= int(trusted_days * 86_400_000_000), F.col("device_time")).otherwise(F.col("arrival_time"))
    hours = (
        timed.filter(meter & finite)
        .groupBy("device_id", F.floor(F.unix_seconds(at) / _HOUR).alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("reading").alias("usage"))
    )
    following = Window.partitionBy("device_id").orderBy("hour")
    hours = hours.withColumns({"next_hour": F.lead("hour").over(following), "next_usage": F.lead("usage").over(following)})
    upto = F.coalesce(F.col("next_hour") - 1, F.col("hour"))
    grid = hours.withColumn("at", F.explode(F.sequence("hour", upto)))
    filled = F.col("at") > F.col("hour")
    share = (F.col("at") - F.col("hour")) / (F.col("next_hour") - F.col("hour"))
    return grid.select(
        "device_id",
        F.timestamp_seconds(F.col("at") * _HOUR).alias("hour_start"),
        F.when(filled, F.lit(0)).otherwise(F.col("readings")).cast("bigint").alias("readings"),
        F.when(filled, F.col("usage") + (F.col("next_usage") - F.col("usage")) * share).otherwise(F.col("usage")).alias("usage"),
        filled.alias("filled"),
    )
