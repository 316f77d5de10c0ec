"""Usage rollups from stored summaries, and the warehouse layout, against the rows themselves."""

import glob
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pyarrow.parquet as pq
import pytest

from meterstream import jobs, schemas
from meterstream.operators import readings as RD
from meterstream.operators.rollups import store_days, usage_rollup
from meterstream.plans.warehouse_layout import lay_out


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def periods(spark, tables):
    """(period, its first day, device type) to [records, meters, finite readings in order]."""
    rows = RD.readings(spark.read.parquet(f"{tables}/stream_records.parquet"), keep=("sequence", "arrival_time")).collect()
    found = defaultdict(lambda: [0, set(), []])
    for r in {r.sequence: r for r in rows}.values():
        day = r.arrival_time.date()
        kind = r.device_type
        if kind is not None:
            kind = "".join(c.lower() if "A" <= c <= "Z" else c for c in kind.strip(" \t"))
        for period, start in (("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            held = found[period, start, kind]
            held[0] += 1
            if r.device_id not in (None, "unknown"):
                held[1].add(r.device_id)
            if r.reading is not None and math.isfinite(r.reading):
                held[2].append(r.reading)
    for held in found.values():
        held[2].sort()
    return found


def _check(rows, periods):
    assert {(r.period, r.period_start, r.device_type) for r in rows} == set(periods) and len(rows) == len(periods)
    for r in rows:
        records, meters, readings = periods[r.period, r.period_start, r.device_type]
        assert r.records == records and abs(r.meters - len(meters)) <= max(1, 0.05 * len(meters))
        for share, v in ((0.5, r.median_reading), (0.99, r.p99_reading)):
            if not readings:
                assert v is None
                continue
            assert bisect_left(readings, v) <= (share + 0.005) * len(readings) and bisect_right(readings, v) >= (share - 0.005) * len(readings)


def test_usage_rollup(spark, tables, periods):
    _check(jobs.usage_rollup_job(spark, tables).collect(), periods)


def test_usage_rollup_day_by_day(spark, tables, periods, tmp_path):
    records, path = spark.read.parquet(f"{tables}/stream_records.parquet"), str(tmp_path / "days")
    for before in ("2026-03-02", "2026-03-02", "2026-03-17", None):  # a repeated run adds nothing
        store_days(records, path, before)
    _check(usage_rollup(spark, path).collect(), periods)


def _files_opened(path):
    """Mean number of files whose ranges meet one meter, one UTC day, and one meter on one day, and each file's rows."""
    tables = [pq.read_table(f, columns=["device_id", "ingest_time"]).to_pydict() for f in glob.glob(f"{path}/*.parquet")]
    ranges, pairs = [], set()
    for t in tables:
        ids, times = ([v for v in t[c] if v is not None] for c in ("device_id", "ingest_time"))
        ranges.append((min(ids), max(ids), min(times) // 86400, max(times) // 86400))
        pairs |= {(d, at // 86400) for d, at in zip(t["device_id"], t["ingest_time"]) if d is not None and at is not None}
    by_meter = {d: sum(r[0] <= d <= r[1] for r in ranges) for d, _ in pairs}
    by_day = {day: sum(r[2] <= day <= r[3] for r in ranges) for _, day in pairs}
    both = [sum(r[0] <= d <= r[1] and r[2] <= day <= r[3] for r in ranges) for d, day in pairs]
    return mean(by_meter.values()), mean(by_day.values()), mean(both), [len(t["device_id"]) for t in tables]


def test_laid_out_warehouse_opens_few_files(spark, tables, tmp_path):
    warehouse = spark.read.parquet(f"{tables}/warehouse_readings.parquet")
    new = lay_out(warehouse, str(tmp_path / "new"))
    assert new.columns == warehouse.columns
    assert Counter(map(repr, new.collect())) == Counter(map(repr, warehouse.collect()))
    meter, day, both, rows = _files_opened(tmp_path / "new")
    assert len(rows) == 64 and max(rows) <= 2 * mean(rows)
    assert meter <= 64 / 3 and day <= 64 / 3 and both <= 64 / 10


def test_equal_rows_and_empty_tables_are_laid_out(spark, tmp_path):
    row = ("water_meter", None, 1, "L", 5, "ok", "1", False, "x", None)
    same = spark.createDataFrame([row] * 5000, schemas.WAREHOUSE)
    assert lay_out(same, str(tmp_path / "same"), files=10).count() == 5000
    rows = [pq.read_metadata(f).num_rows for f in glob.glob(f"{tmp_path}/same/*.parquet")]
    assert len(rows) == 10 and max(rows) <= 1000
    assert lay_out(same.limit(0), str(tmp_path / "none")).count() == 0
