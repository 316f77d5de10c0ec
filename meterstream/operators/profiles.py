"""Groups of meters whose days have the same shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream import settings
from meterstream.sources.sinks import materialize

_HOURS = range(24)


def day_profiles(warehouse: DataFrame, least_rows: int = 20) -> DataFrame:
    """Per meter: device_id, readings, peak_hour and profile, the share of each UTC hour of the day in all it used.

    Stored copies count once. Rows need a reading within the normal range and a
    finite ingest time. Meters with fewer than ``least_rows`` of them, or that
    used nothing, have no profile.
    """
    usable = (
        (F.col("device_id") != settings.UNKNOWN_KEY)
        & F.col("reading").between(int(settings.ANOMALY_LOW), int(settings.ANOMALY_HIGH))
        & ~F.isnan("ingest_time")
        & (F.abs("ingest_time") != float("inf"))
    )
    hour = F.pmod(F.floor(F.col("ingest_time") / 3600), F.lit(24))
    rows = warehouse.filter(usable).distinct().select("device_id", "reading", hour.alias("hour"))
    used = F.array(*[F.sum(F.when(F.col("hour") == h, F.col("reading")).otherwise(0)) for h in _HOURS])
    meters = rows.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), F.sum("reading").alias("total"), used.alias("used"))
    peak = (F.array_position("used", F.array_max("used")) - 1).cast("int")
    shares = F.transform("used", lambda u: u / F.col("total"))
    return meters.filter((F.col("readings") >= least_rows) & (F.col("total") > 0)).select("device_id", "readings", peak.alias("peak_hour"), shares.alias("profile"))


def _squares(centres: list[list[float]]) -> Column:
    """The squared distance of ``profile`` to each centre."""

    def square(centre: list[float]) -> Column:
        return F.aggregate(F.zip_with("profile", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)

    return F.array(*map(square, centres))


def _drawn(profiles: DataFrame, centres: list[list[float]], draw: int) -> list[float] | None:
    """A profile drawn with a chance in proportion to its squared distance to the centres, or None if all lie on one."""
    gap = F.array_min(_squares(centres)) if centres else F.lit(1.0)
    chance = (F.pmod(F.xxhash64(F.lit(draw), "device_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    far = profiles.withColumn("gap", gap).filter("gap > 0")
    return far.agg(F.min_by("profile", -F.log(chance) / F.col("gap"))).first()[0]


def load_groups(profiles: DataFrame, groups: int = 6, rounds: int = 100) -> DataFrame:
    """Each meter with the number of its group and the distance of its profile to the group's mean.

    k-means over all meters: only ``groups`` centres reach the driver. A group
    that runs empty starts again at another profile, so there are as many groups
    as asked for unless there are fewer different profiles. Reruns agree.
    """
    profiles = materialize(profiles)
    centres: list[list[float]] = []
    while len(centres) < groups and (found := _drawn(profiles, centres, len(centres))) is not None:
        centres.append(found)
    if not centres:
        return profiles.select("device_id", "readings", "peak_hour", F.lit(0).alias("group_no"), F.lit(0.0).alias("distance"))
    for number in range(rounds):
        squares = _squares(centres)
        grouped = profiles.withColumn("squares", squares).withColumn("group_no", (F.array_position("squares", F.array_min("squares")) - 1).cast("int"))
        found = grouped.groupBy("group_no").agg(F.array(*[F.avg(F.col("profile")[h]) for h in _HOURS]).alias("mean")).collect()  # a row per group
        means = {r["group_no"]: r["mean"] for r in found}
        moved = [means.get(g, c) for g, c in enumerate(centres)]
        still = len(means) == len(centres) and all(abs(a - b) < 1e-12 for old, new in zip(centres, moved) for a, b in zip(old, new))
        if still or number == rounds - 1:
            break
        for g in range(len(centres)):
            if g not in means:
                moved[g] = _drawn(profiles, moved, groups + number) or moved[g]
        centres = moved
    distance = F.sqrt(F.element_at(_squares(moved), F.col("group_no") + 1))
    return grouped.select("device_id", "readings", "peak_hour", "group_no", distance.alias("distance"))
