import json
import math
import os

import duckdb
import pytest

from meterstream import jobs, oracles
from tests import brute

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def _uploads(tables):
    con = duckdb.connect()
    rows = con.sql(f"SELECT DISTINCT upload_id, tier, route, body FROM '{tables}/meter_uploads.parquet'").fetchall()
    return {r[0]: r for r in rows}


def _json_type(v):
    if v is None:
        return "null"
    return {bool: "boolean", str: "string", list: "array", dict: "object"}.get(type(v), "number")


def test_parse_upload_bodies(spark, tables):
    got = {r.upload_id: r for r in jobs.parse_upload_bodies(spark, tables).collect()}
    expected = _uploads(tables)
    assert set(got) == set(expected)
    for uid, (_, _, _, body) in expected.items():
        obj = brute.parse_object(body)
        row = got[uid]
        assert row.accepted == (obj is not None), body
        if obj is not None:
            assert row.field_count == len(obj)
            assert row.has_device_id == ("device_id" in obj)
            assert row.device_id_json == (_json_type(obj["device_id"]) if "device_id" in obj else None)


def test_upload_receipts(spark, tables):
    got = {r.upload_id: r for r in jobs.upload_receipts(spark, tables).collect()}
    expected = {u: r for u, r in _uploads(tables).items() if r[2] == "/upload"}
    assert set(got) == set(expected)
    for uid, (_, _, _, body) in expected.items():
        _, reason = brute.classify(body)
        row = got[uid]
        assert (row.status, row.message) == (("ok", None) if reason is None else ("error", reason)), body
        assert row.sequence == (uid if reason is None else None)


def test_quarantine_and_normalised_cover_every_request_once(spark, tables):
    quarantined = [r.upload_id for r in jobs.reject_quarantine(spark, tables).select("upload_id").collect()]
    normalised = [r.upload_id for r in jobs.normalize_uploads(spark, tables).select("upload_id").collect()]
    assert len(quarantined) == len(set(quarantined)) and len(normalised) == len(set(normalised))
    assert not set(quarantined) & set(normalised)
    assert set(quarantined) | set(normalised) == set(_uploads(tables))


def test_flag_and_coerce(spark, tables):
    flags = {r.upload_id: r.anomaly for r in jobs.flag_reading_anomaly(spark, tables).collect()}
    values = {r.upload_id: r for r in jobs.coerce_reading_number(spark, tables).collect()}
    for uid, (_, _, _, body) in _uploads(tables).items():
        obj = brute.parse_object(body)
        if obj is None:
            assert uid not in flags
            continue
        reading = obj.get("reading", brute.ABSENT)
        assert flags[uid] == brute.anomaly(reading), body
        x = brute.coerce(reading)
        assert values[uid].converted == (x is not None)
        if x is not None:
            assert (math.isnan(x) and math.isnan(values[uid].value)) or values[uid].value == x


def test_shard_assignment(spark, tables):
    got = {r.partition_key: (r.shard, r.records) for r in jobs.shard_assignment(spark, tables).collect()}
    expected = {}
    for _, _, _, body in _uploads(tables).values():
        accepted, reason = brute.classify(body)
        if accepted and reason is None:
            key = brute.parse_object(body).get("device_id", "unknown")
            expected[key] = expected.get(key, 0) + 1
    assert got == {k: (brute.shard(k), n) for k, n in expected.items()}
    load = {r.shard: r for r in jobs.shard_load(spark, tables).collect()}
    assert sorted(load) == [0, 1, 2, 3]
    assert sum(r.records for r in load.values()) == sum(expected.values())
    for s, row in load.items():
        keys = {k: n for k, n in expected.items() if brute.shard(k) == s}
        assert row.keys == len(keys)
        if keys:
            top = min(keys, key=lambda k: (-keys[k], k.encode("utf-8")))
            assert (row.top_key, row.top_key_records) == (top, keys[top])


def test_edge_to_alerts_round_trip(spark, tables):
    got = {r.upload_id for r in jobs.edge_to_alerts_job(spark, tables).collect()}
    expected = set()
    for uid, (_, _, _, body) in _uploads(tables).items():
        accepted, reason = brute.classify(body)
        if accepted and reason is None:
            r = brute.parse_object(body).get("reading")
            number = isinstance(r, (int, float)) and not isinstance(r, bool)
            if (number and (math.isnan(r) or r > 1000)) or r in ("NaN", "+NaN", "-NaN", "Infinity", "+Infinity", "+INF"):
                expected.add(uid)
    assert got == expected


def test_stream_decode_and_warehouse_law(spark, tables):
    con = duckdb.connect()
    raw = dict(con.sql(f"SELECT DISTINCT sequence, data FROM '{tables}/stream_records.parquet'").fetchall())
    decoded = {r.sequence: r for r in jobs.decode_stream_bytes(spark, tables).collect()}
    assert set(decoded) == set(raw)
    for seq, data in raw.items():
        try:
            text, valid = bytes(data).decode("utf-8"), True
        except UnicodeDecodeError:
            text, valid = None, False
        assert (decoded[seq].valid, decoded[seq].text) == (valid, text)
    fits = [r.sequence for r in jobs.conform_to_warehouse(spark, tables).select("sequence").collect()]
    rejects = [r.sequence for r in jobs.warehouse_reject_rows(spark, tables).select("sequence").collect()]
    assert len(fits) + len(rejects) == len(raw) and set(fits) | set(rejects) == set(raw)


def test_encoded_json_has_ten_fields_in_order(spark, tables):
    for row in jobs.encode_normalized_json(spark, tables).collect():
        assert list(json.loads(row.json)) == ["device_type", "device_id", "reading", "unit", "battery", "status", "timestamp", "anomaly", "location", "ingest_time"]


ORACLES = {
    "warehouse_alert_history": oracles.WAREHOUSE_ALERT_HISTORY,
    "warehouse_duplicate_rows": oracles.WAREHOUSE_DUPLICATE_ROWS,
    "stream_redelivery_report": oracles.STREAM_REDELIVERY_REPORT,
    "upload_retry_report": oracles.UPLOAD_RETRY_REPORT,
    "read_keyed_stream": oracles.READ_KEYED_STREAM,
    "decode_stream_bytes": oracles.DECODE_STREAM_BYTES,
}


def _normal(rows):
    def cell(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_oracle_sql(spark, tables, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("meter_uploads", "stream_records", "alert_posts", "warehouse_readings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    expected = con.sql(ORACLES[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, tables).collect()]
    assert _normal(got) == _normal(expected)


def test_usage_reports_add_up(spark, tables):
    con = duckdb.connect()
    records = con.sql(f"SELECT count(DISTINCT sequence) FROM '{tables}/stream_records.parquet'").fetchall()[0][0]
    late = jobs.late_readings_report(spark, tables).collect()
    assert sum(r.readings for r in late) == records
    assert all(r.timed <= r.readings and r.late <= r.timed for r in late)
    daily = jobs.device_daily_usage(spark, tables).collect()
    assert sum(r.readings for r in daily) == records
    hourly = jobs.hourly_alert_counts(spark, tables).collect()
    assert sum(r.alerts for r in hourly) == jobs.alert_backfill(spark, tables).count()
    gateways = jobs.gateway_relay_load(spark, tables).collect()
    assert sum(r.requests for r in gateways) == len(_uploads(tables))


def test_warehouse_conform_matches_rules(spark, tables):
    con = duckdb.connect()
    raw = dict(con.sql(f"SELECT DISTINCT sequence, data FROM '{tables}/stream_records.parquet'").fetchall())
    fits = {r.sequence: r for r in jobs.conform_to_warehouse(spark, tables).collect()}
    rejects = {r.sequence: r.reason for r in jobs.warehouse_reject_rows(spark, tables).collect()}
    for seq, data in raw.items():
        reason, row = brute.conform(bytes(data))
        if reason is None:
            got = fits[seq].asDict()
            got.pop("sequence")
            assert got == row, data
        else:
            assert rejects.get(seq) == reason, data


def test_text_timestamp_matches_rules(spark, tables):
    con = duckdb.connect()
    raw = dict(con.sql(f"SELECT DISTINCT sequence, data FROM '{tables}/stream_records.parquet'").fetchall())
    got = {r.sequence: r.timestamp for r in jobs.parse_readings_text_timestamp(spark, tables).collect()}
    for seq, data in raw.items():
        try:
            obj = brute.parse_object(bytes(data).decode("utf-8"))
        except UnicodeDecodeError:
            obj = None
        expected = brute.json_text(obj.get("timestamp")) if obj is not None else None
        assert got[seq] == expected, data


def test_domain_reports(spark, tables):
    fits = jobs.conform_to_warehouse(spark, tables).count()
    missing = jobs.warehouse_missing_records(spark, tables).count()
    assert 0 <= missing <= fits
    units = jobs.units_by_device_type(spark, tables).collect()
    assert sum(r.records for r in units) == jobs.normalize_uploads(spark, tables).count()
    battery = {r.device_id: r for r in jobs.battery_status(spark, tables).collect()}
    flat = [r for r in jobs.flatten_stream_records(spark, tables).collect() if r.battery is not None]
    latest = {}
    for r in sorted(flat, key=lambda r: r.sequence):
        latest[r.device_id] = r.battery
    assert {d: r.battery for d, r in battery.items()} == latest


def test_receipt_summary_and_anomaly_rate(spark, tables):
    summary = {(r.tier, r.route, r.status, r.message): r.requests for r in jobs.receipt_summary(spark, tables).collect()}
    expected, rates = {}, {}
    for _, tier, route, body in _uploads(tables).values():
        accepted, reason = brute.classify(body)
        if route == "/metrics/upload":
            status, message = ("ok", None) if accepted else ("error", "invalid_json")
        else:
            status, message = ("ok", None) if reason is None else ("error", reason)
        expected[(tier, route, status, message)] = expected.get((tier, route, status, message), 0) + 1
        if accepted and reason is None:
            obj = brute.parse_object(body)
            dtype = brute.json_text(obj.get("device_type", "unknown"))
            n, a = rates.get(dtype, (0, 0))
            rates[dtype] = (n + 1, a + int(brute.anomaly(obj.get("reading", brute.ABSENT))))
    assert summary == expected
    got = {r.device_type: (r.records, r.anomalies, r.share) for r in jobs.anomaly_rate_by_device_type(spark, tables).collect()}
    assert got == {k: (n, a, a / n) for k, (n, a) in rates.items()}


def test_alerts_per_device(spark, tables):
    alerts = jobs.alert_backfill(spark, tables).collect()
    expected = {}
    for r in alerts:
        n, nan, top = expected.get(r.device_id, (0, 0, None))
        if math.isnan(r.reading):
            nan += 1
        else:
            top = r.reading if top is None else max(top, r.reading)
        expected[r.device_id] = (n + 1, nan, top)
    got = {r.device_id: (r.alerts, r.nan_alerts, r.max_reading) for r in jobs.alerts_per_device(spark, tables).collect()}
    assert got == expected
