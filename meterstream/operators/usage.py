"""Consumption, lateness and load reports over the keyed stream and the uploads.

All are grouped aggregates with map-side combining, so a meter or gateway
that sends a large share of the data costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream import settings
from meterstream.functions import json_text
from meterstream.functions.times import stated_time
from meterstream.operators import readings as RD
from meterstream.operators.dedupe import one_per_key

LATE_AFTER_SECONDS = 3600


def timed_readings(records: DataFrame) -> DataFrame:
    """One row per sequence: device_id, reading, arrival_time and the parsed device time."""
    distinct = one_per_key(records, "sequence", "sequence", "arrival_time", "data")
    typed = RD.readings_text_timestamp(distinct, keep=("sequence", "arrival_time"))
    return typed.select("sequence", "arrival_time", "device_id", "reading", stated_time(F.col("timestamp")).alias("device_time"))


def lateness(timed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per device: readings, how many carry a readable device time, how many arrived late or early.

    lag_seconds is arrival time minus device time. A reading is late when the
    lag exceeds ``late_after_seconds`` and ahead when the device time is after
    the arrival time.
    """
    lag = F.unix_micros("arrival_time") / 1e6 - F.unix_micros("device_time") / 1e6
    return (
        timed.select("device_id", "device_time", lag.alias("lag"))
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("device_time").alias("timed"),
            F.count(F.when(F.col("lag") > late_after_seconds, F.lit(1))).alias("late"),
            F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("ahead"),
            F.max("lag").alias("max_lag_seconds"),
            F.percentile_approx("lag", 0.99, 1000).alias("p99_lag_seconds"),
        )
    )


def daily_usage(timed: DataFrame) -> DataFrame:
    """Per device and UTC arrival day: readings and the count, sum, min and max of finite readings."""
    finite = F.col("reading").isNotNull() & ~F.isnan("reading") & (F.abs("reading") != float("inf"))
    value = F.when(finite, F.col("reading"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrival_time") / 86_400).cast("int"))  # whatever the session's time zone
    return (
        timed.select("device_id", day.alias("day"), value.alias("value"))
        .groupBy("device_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("value").alias("valued"),
            F.sum("value").alias("total"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def hourly_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts per device and one-hour arrival window."""
    return (
        alerts.groupBy(F.window("arrival_time", "1 hour").alias("window"), "device_id")
        .agg(F.count(F.lit(1)).alias("alerts"), F.max(F.when(~F.isnan("reading"), F.col("reading"))).alias("max_reading"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "device_id", "alerts", "max_reading")
    )


def gateway_load(classified: DataFrame) -> DataFrame:
    """Per gateway (NULL: none): requests, publishable ones, rejects by reason, relayed requests."""
    ok = F.col("reason").isNull()
    return (
        classified.groupBy("gateway_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(ok, F.lit(1))).alias("publishable"),
            F.count(F.when(F.col("reason") == settings.INVALID_JSON, F.lit(1))).alias("invalid_json"),
            F.count(F.when(F.col("reason") == settings.INVALID_PARTITION_KEY, F.lit(1))).alias("invalid_partition_key"),
            F.count(F.when(F.col("route") == settings.ROUTE_RELAY, F.lit(1))).alias("relayed"),
        )
    )


# A reading is identified by its device, its device time as sent and its value;
# ingest_time and location change with every load.
READING_IDENTITY = ("device_id", "timestamp", "reading")


def missing_from_warehouse(conformed: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Conformed stream records whose reading is not in the warehouse yet.

    Readings match on device, device time and value (NULLs compare equal). A
    shuffle anti-join; adaptive execution broadcasts the warehouse side only
    when its measured size allows it.
    """
    stored = warehouse.select(*READING_IDENTITY).distinct()
    condition = [conformed[c].eqNullSafe(stored[c]) for c in READING_IDENTITY]
    return conformed.join(stored, condition, "left_anti")


def units_by_type(normalized: DataFrame) -> DataFrame:
    """Normalised records per reported device type and unit (text, grouped exactly)."""
    return (
        normalized.select(json_text(F.col("device_type")).alias("device_type"), json_text(F.col("unit")).alias("unit"))
        .groupBy("device_type", "unit")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def latest_battery(timed_batteries: DataFrame, low: int = 20) -> DataFrame:
    """Per device: the battery of its latest record (highest sequence with a battery), and whether it is low.

    ``max_by`` keeps one candidate per device and task on the map side, so a
    device with a large share of the records never forms one large group.
    """
    with_battery = timed_batteries.filter(F.col("battery").isNotNull())
    return (
        with_battery.groupBy("device_id")
        .agg(
            F.max_by("battery", "sequence").alias("battery"),
            F.max("sequence").alias("sequence"),
            F.count(F.lit(1)).alias("records"),
        )
        .withColumn("low", F.col("battery") < F.lit(low))
    )
