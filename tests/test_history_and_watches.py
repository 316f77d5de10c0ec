"""Jobs that judge records by history or by arrival time, against plain Python over whole tables."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import numpy as np
import pytest

from meterstream import jobs

RECORD_DDL = "sequence bigint, shard int, partition_key string, data binary, arrival_time timestamp"
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def stream(tables):
    """(partition_key, arrival_time) of every record."""
    return duckdb.sql(f"SELECT partition_key, arrival_time FROM '{tables}/stream_records.parquet'").fetchall()


@pytest.fixture(scope="module")
def alerts(spark, tables):
    """The backfilled alerts with their arrival times, by sequence."""
    times = dict(duckdb.sql(f"SELECT sequence, arrival_time FROM '{tables}/stream_records.parquet'").fetchall())
    return {r.sequence: (times[r.sequence], r) for r in jobs.alert_backfill(spark, tables).collect()}


def _naive(t):
    return t.replace(tzinfo=None) if t.tzinfo else t


def silences(stream, limit=timedelta(hours=24)):
    seen = defaultdict(list)
    for key, at in stream:
        meter = "".join(c.upper() if "a" <= c <= "z" else c for c in key.strip(" \t"))
        if meter not in ("", "UNKNOWN"):
            seen[meter].append(at)
    end = max(at for _, at in stream)
    found = set()
    for meter, times in seen.items():
        times.sort()
        found |= {(meter, a) for a, b in zip(times, [*times[1:], end]) if b - a > limit}
    return found


def test_silent_meters_match_sorted_arrivals(spark, tables, stream):
    got = [tuple(r) for r in jobs.silent_meter_stream(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(m, _naive(t)) for m, t in silences(stream)}


def test_alert_rates_hold_every_final_hour(spark, tables, stream, alerts):
    mark = max(at for _, at in stream) - timedelta(minutes=10)
    expected = Counter((r.device_id, at.replace(minute=0, second=0, microsecond=0)) for at, r in alerts.values())
    expected = {(d, _naive(h), _naive(h + HOUR), n) for (d, h), n in expected.items() if h + HOUR <= mark}
    got = [tuple(r) for r in jobs.alert_rate_stream(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def _arrivals(spark, rows):
    start = datetime(2026, 3, 1)
    data = [(i, 0, key, json.dumps({"device_id": key, "reading": reading}).encode(), start + timedelta(hours=h)) for i, key, reading, h in rows]
    return spark.createDataFrame(data, RECORD_DDL)


def test_late_alerts_are_backfilled_alerts(spark, tables, alerts):
    late = {r.sequence: r for r in jobs.late_alert_backfill(spark, tables).collect()}
    texts = {r.sequence: r.timestamp for r in jobs.parse_readings_text_timestamp(spark, tables).collect()}
    expected = set()
    for sequence, (at, _) in alerts.items():
        text = texts[sequence] or ""
        try:
            if "T" in text:
                sent = datetime.fromisoformat(text)
            else:
                sent = datetime.fromtimestamp(float(text) / (1000 if float(text) >= 1e11 else 1), timezone.utc)
        except ValueError:
            continue
        if sent.replace(tzinfo=timezone.utc) - sent.utcoffset() < at.replace(tzinfo=timezone.utc) - HOUR:
            expected.add(sequence)
    assert set(late) == expected and late
    assert all(tuple(r)[3:] == tuple(alerts[s][1])[1:] for s, r in late.items())


def test_baselines_match_numpy(spark, tables):
    history = defaultdict(list)
    for device, reading in duckdb.sql(f"SELECT device_id, reading FROM '{tables}/warehouse_readings.parquet' WHERE reading IS NOT NULL").fetchall():
        history[device].append(reading)
    expected = {}
    for r in jobs.flatten_stream_records(spark, tables).collect():
        known = history.get(r.device_id, ())
        if r.device_id in (None, "unknown") or r.reading is None or len(known) < 20:
            continue
        q1, q3 = np.percentile(known, [25, 75])
        lower, upper = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        stored = r.reading if not math.isfinite(r.reading) else math.trunc(r.reading)
        if math.isnan(stored) or stored < lower or stored > upper:
            expected[r.sequence] = (r.device_id, repr(r.reading), lower, upper)
    got = jobs.device_baseline_anomalies(spark, tables).collect()
    assert {r.sequence: (r.device_id, repr(r.reading), r.lower, r.upper) for r in got} == expected and len(got) == len(expected) > 0


def test_field_loss_counts_sent_and_kept(spark, tables):
    loss = {r.field: r for r in jobs.typed_field_loss(spark, tables).collect()}
    sent, kept = Counter(), Counter()
    payloads = dict(duckdb.sql(f"SELECT sequence, data FROM '{tables}/stream_records.parquet'").fetchall())
    for data in payloads.values():
        try:
            value = json.loads(data.decode("utf-8"))
        except ValueError:
            continue
        if isinstance(value, dict):
            sent.update(k for k in loss if value.get(k) is not None)
    for r in jobs.flatten_stream_records(spark, tables).collect():
        kept.update(k for k in loss if r[k] is not None)
    assert len(loss) == 9
    for field, r in loss.items():
        assert (r.sent, r.kept, r.lost) == (sent[field], kept[field], sent[field] - kept[field]), field


def test_repair_keeps_every_distinct_row_once(spark, tables):
    columns = spark.read.parquet(f"{tables}/warehouse_readings.parquet").columns
    stored = [tuple(r) for r in spark.read.parquet(f"{tables}/warehouse_readings.parquet").collect()]
    fits = [tuple(r) for r in jobs.conform_to_warehouse(spark, tables).select(*columns).collect()]
    got = [tuple(r) for r in jobs.warehouse_repair_job(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == set(stored) | set(fits)
