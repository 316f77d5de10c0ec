"""Values of the upload, alert and warehouse jobs, request by request, against plain Python."""

import json
import math
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from meterstream import jobs
from meterstream.operators import usage
from tests import brute

SPECIAL = {"NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "+INF"}  # texts that the typed schema reads as alerting numbers


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def bodies(tables):
    """(route, parsed object or None) of every request."""
    rows = duckdb.sql(f"SELECT DISTINCT upload_id, route, body FROM '{tables}/meter_uploads.parquet'").fetchall()
    return {i: (route, brute.parse_object(body)) for i, route, body in rows}


def plain(v):
    """A value that compares: numbers as floats, NaN equal to itself."""
    v = v.toPython() if hasattr(v, "toPython") else v
    if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
        return "NaN number" if math.isnan(v) else float(v)
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    return [plain(x) for x in v] if isinstance(v, list) else v


def same_record(row, obj):
    expected = brute.normalize(obj)
    clock = {"ingest_time"} | ({"timestamp"} if "timestamp" not in obj else set())
    return all(plain(row[k]) == plain(v) for k, v in expected.items() if k not in clock)


def test_normalised_records(spark, tables, bodies):
    got = {r.upload_id: r for r in jobs.normalize_uploads(spark, tables).collect()}
    assert set(got) == {i for i, (_, o) in bodies.items() if o is not None and brute.key_ok(o)}
    assert [i for i, r in got.items() if not same_record(r, bodies[i][1])] == []


def test_relayed_records_keep_every_value(spark, tables, bodies):
    got = {r.upload_id: r for r in jobs.normalize_twice_relay(spark, tables).collect()}
    assert set(got) == {i for i, (route, o) in bodies.items() if o is not None and route == "/metrics/upload"}
    assert [i for i, r in got.items() if not same_record(r, bodies[i][1])] == []
    assert all(r.ingest_time >= r.edge_ingest_time for r in got.values())


def _table(spark, folder, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")


UPLOAD_DDL = "upload_id bigint, received_at timestamp, tier string, route string, gateway_id string, body string"


def test_relay_keeps_numbers_and_texts_apart(spark, tmp_path):
    # Made-up bodies with numbers that JSON has no literal for, and the same as text.
    values = ["NaN", '"NaN"', "-Infinity", '"Infinity"', "null", "true", "15.0", '"a\\"b"', '{"a":[1,null]}']
    rows = [(i, datetime(2026, 3, 1), "edge", "/metrics/upload", None, f'{{"reading":{v},"status":{v}}}') for i, v in enumerate(values)]
    _table(spark, tmp_path, "meter_uploads", rows, UPLOAD_DDL)
    got = {r.upload_id: r for r in jobs.normalize_twice_relay(spark, str(tmp_path)).collect()}
    for i, v in enumerate(values):
        assert plain(got[i].reading) == plain(got[i].status) == plain(json.loads(v)), v


def test_anomalies_and_alerts_are_counted(spark, tables, bodies):
    expected = Counter()
    for _, obj in bodies.values():
        if obj is not None and brute.key_ok(obj):
            v = obj.get("reading")
            number = isinstance(v, (int, float)) and not isinstance(v, bool)
            alert = (number and not v <= 1000) or (isinstance(v, str) and v in SPECIAL)
            expected[brute.anomaly(obj.get("reading", brute.ABSENT)), alert] += 1
    assert {(r.anomaly, r.alert): r.records for r in jobs.anomaly_vs_alert_breakdown(spark, tables).collect()} == expected


def test_chained_streams_equal_the_batch_job(spark, tables):
    stream = {r.upload_id: tuple(r) for r in jobs.uploads_to_alerts_stream(spark, tables).collect()}
    batch = {r.upload_id: tuple(r) for r in jobs.edge_to_alerts_job(spark, tables).collect()}
    assert set(stream) == set(batch) and batch
    assert all(repr(stream[i]) == repr(batch[i]) for i in batch)


def test_console_job_returns_the_backfill(spark, tables):
    backfill = sorted(repr(tuple(r)[1:]) for r in jobs.alert_backfill(spark, tables).collect())
    assert sorted(set(repr(tuple(r)) for r in jobs.alert_console_sink(spark, tables).collect())) == sorted(set(backfill))


def test_republished_payloads_alert_again(spark, tmp_path):
    # Made-up records: one payload under two sequences, one delivered twice under the same.
    rows = [(i, 0, "k", data, datetime(2026, 3, 1)) for i, data in [(1, b'{"reading":2000}'), (5, b'{"reading":2000}'), (7, b'{"reading":3000}'), (7, b'{"reading":3000}'), (8, b'{"reading":1}'), (9, b'{"reading":1}')]]
    _table(spark, tmp_path, "stream_records", rows, "sequence bigint, shard int, partition_key string, data binary, arrival_time timestamp")
    got = [(bytes(r.data), r.alerts, r.first_sequence, r.last_sequence) for r in jobs.alert_stream_republished(spark, str(tmp_path)).collect()]
    assert got == [(b'{"reading":2000}', 2, 1, 5)]


def test_uploads_load_by_the_warehouse_rules(spark, tables, bodies):
    got = {r.upload_id: r for r in jobs.uploads_to_warehouse(spark, tables).collect()}
    expected = {}
    for i, (_, obj) in bodies.items():
        if obj is not None and brute.key_ok(obj):
            reason, row = brute.conform(json.dumps(brute.normalize(obj, now=1772323660.5)).encode())
            if reason is None:
                expected[i] = row
    assert set(got) == set(expected)
    for i, row in expected.items():
        skipped = {"ingest_time"} | ({"timestamp"} if "timestamp" not in bodies[i][1] else set())
        assert {k: got[i][k] for k in row if k not in skipped} == {k: v for k, v in row.items() if k not in skipped}, i


def test_site_replaces_the_sent_location(spark, tables, bodies):
    got = {r.upload_id: r for r in jobs.stamp_site_location(spark, tables).collect()}
    assert set(got) == {i for i, (_, o) in bodies.items() if o is not None}
    for i, r in got.items():
        sent = bodies[i][1].get("location", brute.ABSENT)
        assert r.location == "Dublin"
        assert (r.sent_location is None) if sent is brute.ABSENT else json.loads(r.sent_location) == sent


def test_posts_are_received_when_they_are_json(spark, tables):
    posts = duckdb.sql(f"SELECT post_id, body FROM '{tables}/alert_posts.parquet'").fetchall()

    def valid(body):
        try:
            json.loads(body)
        except ValueError:
            return False
        return True

    got = {r.post_id: r.status == "received" for r in jobs.log_alert_posts(spark, tables).collect()}
    assert got == {i: valid(body) for i, body in posts}


def test_a_repeated_load_returns_nothing(spark, tables, tmp_path):
    from meterstream.plans.warehouse_load import read_warehouse, warehouse_load_job

    records = spark.read.parquet(f"{tables}/stream_records.parquet")
    paths = str(tmp_path / "warehouse"), str(tmp_path / "rejects")
    first = warehouse_load_job(records, *paths)
    assert first.count() == read_warehouse(spark, paths[0]).count() == first.select("sequence").distinct().count() > 0
    assert warehouse_load_job(records, *paths).count() == 0


def test_relay_of_nothing_publishes_nothing(spark, tables, tmp_path):
    from meterstream.plans.ingest import IngestTables, relay_ingest_job
    from meterstream.sources.tables import read_table

    out = IngestTables.under(str(tmp_path))
    uploads = read_table(spark, tables, "meter_uploads")
    assert relay_ingest_job(uploads, out).count() > 0
    assert relay_ingest_job(uploads.filter("route = '/upload'"), out).count() == 0


def test_usage_days_are_utc_in_any_session(spark):
    late = spark.createDataFrame([("a", 1.0, 1767225600 - 60), ("a", 2.0, 1767225600)], "device_id string, reading double, at long")
    timed = late.select("device_id", "reading", F.timestamp_seconds("at").alias("arrival_time"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(str(r.day) for r in usage.daily_usage(timed).collect()) == ["2025-12-31", "2026-01-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
