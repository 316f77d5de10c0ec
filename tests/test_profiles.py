"""Load profiles and their groups against plain Python."""

import math
from collections import defaultdict

import pytest

from meterstream import jobs
from meterstream.operators.profiles import day_profiles, load_groups


def _profiles(rows):
    held = defaultdict(list)
    for r in set(map(tuple, rows)):
        device, reading, at = r[1], r[2], r[9]
        if device not in (None, "unknown") and reading is not None and 0 <= reading <= 1000 and at is not None and math.isfinite(at):
            held[device].append((int(at // 3600) % 24, reading))
    out = {}
    for device, readings in held.items():
        total = sum(v for _, v in readings)
        if len(readings) >= 20 and total:
            out[device] = (len(readings), [sum(v for h, v in readings if h == hour) / total for hour in range(24)])
    return out


def test_load_profiles(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    want = _profiles(spark.read.parquet(f"{tables}/warehouse_readings.parquet").collect())
    got = jobs.load_profile_job(spark, tables).collect()
    assert len(got) == len(want) and {r.device_id for r in got} == set(want)
    members = defaultdict(list)
    for r in got:
        readings, profile = want[r.device_id]
        assert (r.readings, r.peak_hour) == (readings, profile.index(max(profile)))
        members[r.group_no].append(profile)
    assert set(members) == set(range(6))
    centres = {g: [sum(hour) / len(hour) for hour in zip(*held)] for g, held in members.items()}
    nearest = 0
    for r in got:
        distances = {g: math.dist(want[r.device_id][1], c) for g, c in centres.items()}
        assert math.isclose(r.distance, distances[r.group_no], abs_tol=1e-9)
        nearest += distances[r.group_no] <= min(distances.values()) + 1e-9
    assert nearest >= 0.99 * len(got)


@pytest.mark.parametrize("shapes", [0, 1, 3, 6])
def test_few_different_profiles(spark, shapes):
    rows = [(f"{shape}-{copy}", 20, shape, [float(h == shape) for h in range(24)]) for shape in range(shapes) for copy in range(3)]
    got = load_groups(spark.createDataFrame(rows, "device_id string, readings long, peak_hour int, profile array<double>")).collect()
    assert len(got) == 3 * shapes and len({r.group_no for r in got}) == shapes
    assert len({(r.group_no, r.peak_hour) for r in got}) == shapes and all(r.distance < 1e-9 for r in got)


def test_no_profile_without_rows(spark, data_dir):
    assert day_profiles(spark.read.parquet(f"{data_dir}/sf0.001/warehouse_readings.parquet").limit(0)).count() == 0
