"""Hourly curves, common outages and meter states against plain Python."""

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from meterstream import jobs
from meterstream.operators.curves import hourly_curve
from meterstream.operators.outages import common_outages, silences

HOUR = timedelta(hours=1)
START = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def _curve(readings):
    """(device, time, reading) to {(device, hour): (readings, usage, filled)}."""
    hours = defaultdict(lambda: defaultdict(list))
    for device, at, reading in readings:
        hours[device][at.replace(minute=0, second=0, microsecond=0)].append(reading)
    out = {}
    for device, held in hours.items():
        for hour, following in itertools.pairwise([*sorted(held), None]):
            a = math.fsum(held[hour])
            out[device, hour] = (len(held[hour]), a, False)
            steps = (following - hour) // HOUR if following else 1
            for step in range(1, steps):
                out[device, hour + step * HOUR] = (0, a + (math.fsum(held[following]) - a) * step / steps, True)
    return out


def test_hours_between_are_filled_on_a_line(spark):
    schema = "sequence long, device_id string, reading double, arrival_time timestamp, device_time timestamp"
    rows = [
        (1, "a", 10.0, START, None),
        (2, "a", -4.0, START + 9 * HOUR, START + 3 * HOUR + HOUR / 2),  # late, counts in its own hour
        (3, "a", 2.0, START + 5 * HOUR, START - timedelta(days=7, microseconds=5)),  # a clock that is off
        (4, "a", math.nan, START + 30 * HOUR, None),
        (5, None, 1.0, START, None),
        (6, "unknown", 1.0, START, None),
    ]
    got = hourly_curve(spark.createDataFrame(rows, schema)).orderBy("hour_start").collect()
    assert [(r.readings, round(r.usage, 6), r.filled) for r in got] == [
        (1, 10.0, False), (0, 5.333333, True), (0, 0.666667, True), (1, -4.0, False), (0, -1.0, True), (1, 2.0, False),
    ]
    assert hourly_curve(spark.createDataFrame([], schema)).count() == 0


def _outages(arrivals, limit=24 * HOUR, near=HOUR):
    by_meter, latest = defaultdict(set), max(at for _, at in arrivals)
    for key, at in arrivals:
        meter = "".join(c.upper() if "a" <= c <= "z" else c for c in key.strip(" \t"))
        if meter not in ("", "UNKNOWN"):
            by_meter[meter].add(at)
    found = []
    for meter, times in by_meter.items():
        for at, following in itertools.pairwise([*sorted(times), None]):
            if (following or latest) - at > limit:
                found.append((meter, at, following, following or latest))
    out = []
    for meter, start, following, end in found:
        others = [o for o in found if o[0] != meter]
        out.append((meter, start, following, sum(o[1] < end and start < o[3] for o in others), sum(abs(o[1] - start) <= near for o in others)))
    return sorted(out, key=str)


def test_common_outages(spark, tables):
    arrivals = [tuple(r) for r in spark.read.parquet(f"{tables}/stream_records.parquet").select("partition_key", "arrival_time").collect()]
    got = [tuple(r) for r in jobs.common_outages(spark, tables).collect()]
    assert got and sorted(got, key=str) == _outages(arrivals)


def test_outages_that_touch_begin_together_or_never_end(spark):
    pick = random.Random(5)
    # Whole half hours, so that many silences begin, end and touch at the same instant.
    arrivals = [(f" m{pick.randrange(60)}\t", START + pick.randrange(600) * HOUR / 2) for _ in range(500)] + [("unknown", START + 400 * HOUR), ("", START)]
    records = spark.createDataFrame(arrivals, "partition_key string, arrival_time timestamp")
    got = [tuple(r) for r in common_outages(silences(records)).collect()]
    assert sorted(got, key=str) == _outages(arrivals)
    assert sum(r[3] for r in got) % 2 == 0 and any(r[4] for r in got) and any(r[2] is None for r in got)
    assert common_outages(silences(records.limit(0))).count() == 0
