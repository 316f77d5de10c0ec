"""What came before: a meter's last normal reading before each alert, and the periods of its settings.

Both look back over a meter's records in order of arrival. A meter can send a
large share of all records, so its time is cut into stretches that are worked
through on their own; only one row for each stretch is then put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterstream import settings

#: Length of a stretch in seconds.
STRETCH = 3600


def _stretch() -> Column:
    return F.floor(F.unix_seconds("arrival_time") / STRETCH)


def _is_meter() -> Column:
    return F.col("device_id").isNotNull() & (F.col("device_id") != settings.UNKNOWN_KEY)


def normal_before(alerts: DataFrame, readings: DataFrame, low: float = settings.ANOMALY_LOW, high: float = settings.ANOMALY_HIGH) -> DataFrame:
    """Each alert with the meter's last reading from ``low`` to ``high`` before it, however far back.

    Both tables hold sequence, device_id, arrival_time and reading; ``alerts``
    one row per sequence. Records are ordered by arrival, then sequence. The
    normal_ columns are null where there is no such reading, or no meter.
    """
    normal = readings.filter(_is_meter() & F.col("reading").between(float(low), float(high)))
    record = F.struct("arrival_time", "sequence", "reading")
    normal = normal.select("device_id", _stretch().alias("stretch"), record.alias("normal"))
    asked = alerts.select("device_id", _stretch().alias("stretch"), record.alias("alert"))

    # The last normal reading of each stretch, and of all those before it.
    last = normal.groupBy("device_id", "stretch").agg(F.max("normal").alias("last"))
    keys = asked.select("device_id", "stretch").filter(_is_meter()).distinct()
    before = Window.partitionBy("device_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = last.withColumn("asked", F.lit(False)).unionByName(keys.withColumns({"last": F.lit(None).cast(last.schema["last"].dataType), "asked": F.lit(True)}))
    ends = ends.groupBy("device_id", "stretch").agg(F.max("last").alias("last"), F.max("asked").alias("asked"))
    earlier = ends.withColumn("earlier", F.last("last", ignorenulls=True).over(before)).filter("asked").select("device_id", "stretch", "earlier")

    # Within a stretch that has alerts, all its records in order.
    inside = normal.join(keys, ["device_id", "stretch"], "left_semi").withColumn("alert", F.lit(None).cast(asked.schema["alert"].dataType))
    both = inside.unionByName(asked.withColumn("normal", F.lit(None).cast(normal.schema["normal"].dataType)))
    order = F.coalesce("alert", "normal")
    upto = Window.partitionBy("device_id", "stretch").orderBy(order["arrival_time"], order["sequence"])
    found = both.withColumn("inside", F.last("normal", ignorenulls=True).over(upto.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.filter("alert IS NOT NULL").join(earlier, ["device_id", "stretch"], "left")
    match = F.when(_is_meter(), F.coalesce("inside", "earlier"))
    return found.select("device_id", "alert", match.alias("match")).select(
        F.col("alert.sequence").alias("sequence"),
        "device_id",
        F.col("alert.arrival_time").alias("arrival_time"),
        F.col("alert.reading").alias("reading"),
        *[F.col(f"match.{c}").alias(f"normal_{c}") for c in ("sequence", "arrival_time", "reading")],
    )


def settings_periods(records: DataFrame, columns: tuple[str, ...] = ("unit", "location")) -> DataFrame:
    """The periods in which a meter's records had the same ``columns``, without overlaps or gaps.

    ``records`` has one row per sequence, with device_id and arrival_time. Text
    compares exactly and null equals null. Each run of equal neighbours is one
    period, from its first record to the next run's.
    """
    value = F.struct(*columns)
    rows = records.filter(_is_meter()).select("device_id", _stretch().alias("stretch"), "arrival_time", "sequence", value.alias("value"))
    inside = Window.partitionBy("device_id", "stretch").orderBy("arrival_time", "sequence")
    starts = ~F.col("value").eqNullSafe(F.lag("value").over(inside)) | (F.row_number().over(inside) == 1)
    # Runs of a stretch, of which the first may go on from the stretch before.
    runs = rows.withColumn("run", F.sum(starts.cast("int")).over(inside)).groupBy("device_id", "stretch", "run")
    runs = runs.agg(F.min(F.struct("arrival_time", "sequence")).alias("start"), F.first("value").alias("value"), F.count(F.lit(1)).alias("records"))
    whole = Window.partitionBy("device_id").orderBy("stretch", "run")
    fresh = ~F.col("value").eqNullSafe(F.lag("value").over(whole)) | (F.row_number().over(whole) == 1)
    periods = runs.withColumn("period", F.sum(fresh.cast("int")).over(whole)).groupBy("device_id", "period")
    periods = periods.agg(F.min("start").alias("start"), F.first("value").alias("value"), F.sum("records").alias("records"))
    following = F.lead("start").over(Window.partitionBy("device_id").orderBy("period"))
    return periods.withColumn("next", following).select(
        F.col("start.sequence").alias("first_sequence"),
        "device_id",
        *[F.col(f"value.{c}").alias(c) for c in columns],
        F.col("start.arrival_time").alias("valid_from"),
        F.col("next.arrival_time").alias("valid_to"),
        "records",
    )
