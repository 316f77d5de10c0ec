import hashlib
import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterstream.functions import coerce_reading, is_anomaly
from meterstream.operators import readings as RD
from meterstream.operators import uploads as U
from meterstream.operators.warehouse import conform_stream
from tests import brute


def _upload_rows(spark, bodies):
    rows = [(i, None, "edge", "/upload", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "upload_id bigint, received_at timestamp, tier string, route string, gateway_id string, body string")


# Reading values and the normaliser's results: (JSON text, converted value or None, anomaly).
READING_TABLE = [
    ("0", 0.0, False),
    ("15.7", 15.7, False),
    ("1000", 1000.0, False),
    ("1000.01", 1000.01, True),
    ("15000", 15000.0, True),
    ("Infinity", math.inf, True),
    ("-1", -1.0, True),
    ("-Infinity", -math.inf, True),
    ("null", None, True),
    ('"abc"', None, True),
    ("[1]", None, True),
    ('"1500"', 1500.0, True),
    ('"12"', 12.0, False),
    ("true", 1.0, False),
    ("false", 0.0, False),
    ('"nan"', math.nan, False),
    ("NaN", math.nan, False),
    ('" 12 "', 12.0, False),
    ('"1_000"', 1000.0, False),
    ('"12d"', None, True),
    ('""', None, True),
    ('"0x1p3"', None, True),
    ('"1,5"', None, True),
    ('"2.5E+03"', 2500.0, True),
    ('"-inf"', -math.inf, True),
    ('{"a": 1}', None, True),
]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_reading_table(spark):
    bodies = ['{"reading": %s}' % j for j, _, _ in READING_TABLE] + ["{}"]
    parsed = U.parse_bodies(_upload_rows(spark, bodies))
    rows = parsed.orderBy("upload_id").select(
        coerce_reading(U.field("reading")).alias("x"), U.reading_anomaly(0.0, 1000.0).alias("anomaly")
    ).collect()
    for (text, value, flag), row in zip(READING_TABLE, rows):
        assert _same(row.x, value), text
        assert row.anomaly == flag, text
    assert rows[-1].x is None and rows[-1].anomaly


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789_.eE+- naifINF\t", max_size=8), min_size=1, max_size=30))
def test_coercion_agrees_with_python_float(spark, texts):
    df = spark.createDataFrame([(i, json.dumps({"reading": t})) for i, t in enumerate(texts)], "i int, body string")
    parsed = U.parse_bodies(df.withColumnRenamed("i", "upload_id"))
    got = {r.upload_id: r.x for r in parsed.select("upload_id", coerce_reading(U.field("reading")).alias("x")).collect()}
    for i, t in enumerate(texts):
        assert _same(got[i], brute.coerce(t)), repr(t)


def test_anomaly_bounds_are_parameters(spark):
    df = spark.createDataFrame([(x,) for x in [-5.0, 5.0, 50.0, float("nan")]], "x double")
    got = [r[0] for r in df.select(is_anomaly(F.col("x"), 0.0, 10.0)).collect()]
    assert got == [True, False, True, False]


def test_defaults_replace_missing_keys_only(spark):
    bodies = ["{}", '{"unit": null, "battery": null, "timestamp": null}', '{"unit": "", "battery": 0}', '{"battery": "92"}']
    parsed = U.parse_bodies(_upload_rows(spark, bodies))
    cols = U.filled_fields() + [U.filled_timestamp(F.lit("2026-03-01 00:00:00").cast("timestamp")).alias("timestamp")]
    rows = parsed.orderBy("upload_id").select(*[F.to_json(c).alias(n) for c, n in zip(cols, ["device_type", "device_id", "reading", "unit", "battery", "status", "timestamp"])]).collect()
    assert rows[0].asDict() == {
        "device_type": '"unknown"', "device_id": '"unknown"', "reading": "null", "unit": '"L"', "battery": "-1", "status": '"unknown"', "timestamp": "1.7723232E9",
    }
    assert (rows[1].unit, rows[1].battery, rows[1].timestamp) == ("null", "null", "null")
    assert (rows[2].unit, rows[2].battery) == ('""', "0")
    assert rows[3].battery == '"92"'


def test_normalising_twice_changes_only_ingest_time(spark):
    from meterstream.plans.ingest import classify

    # Made-up meter payloads.
    bodies = [
        '{"timestamp": "1752777370000", "device_type": "water_meter", "device_id": "WM1001", "reading": 15000, "unit": "L", "battery": 92, "location": "Apt-305", "status": "normal", "anomaly": false}',
        '{"reading": "NaN", "extra": 1, "Reading": 5}',
        "{}",
    ]
    first = classify(_upload_rows(spark, bodies), now=F.lit("2026-03-01 00:00:00").cast("timestamp"), keep=("upload_id",))
    again = classify(first.select("upload_id", F.col("json").alias("body")), now=F.lit("2026-03-02 00:00:00").cast("timestamp"), keep=("upload_id",))
    a = {r.upload_id: json.loads(r.json) for r in first.collect()}
    b = {r.upload_id: json.loads(r.json) for r in again.collect()}
    for k in a:
        assert list(a[k]) == ["device_type", "device_id", "reading", "unit", "battery", "status", "timestamp", "anomaly", "location", "ingest_time"]
        assert b[k]["ingest_time"] > a[k]["ingest_time"]
        assert {x: v for x, v in a[k].items() if x != "ingest_time"} == {x: v for x, v in b[k].items() if x != "ingest_time"}
    assert a[0]["anomaly"] is True and a[0]["location"] == "Dublin" and a[0]["timestamp"] == "1752777370000"
    assert a[1]["anomaly"] is False and "extra" not in a[1]


def _records(spark, payloads):
    rows = [(i, 0, "k", None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8")), None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "sequence bigint, shard int, partition_key string, data binary, arrival_time timestamp")


def test_stream_parse_follows_typed_schema(spark):
    # Made-up stream payloads, including bytes that are not UTF-8.
    payloads = [
        '{"timestamp": 1752777370000, "reading": 2000, "battery": "92", "device_id": 7}',
        '{"timestamp": "1752777370000", "reading": "NaN", "battery": 92.5}',
        '{"reading": 1, "reading": 2000, "Reading": 3}',
        "[1]",
        "",
        b"\xff\xfe{}",
        '{"reading": "1500", "anomaly": true, "status": ["a"]}',
        '{"reading": Infinity, "battery": 3000000000}',
    ]
    rows = {r.sequence: r for r in RD.readings(_records(spark, payloads)).collect()}
    assert rows[0].timestamp == 1752777370000 and rows[0].reading == 2000.0 and rows[0].battery is None and rows[0].device_id == "7"
    assert rows[1].timestamp is None and math.isnan(rows[1].reading) and rows[1].battery is None
    assert rows[2].reading == 2000.0
    for i in (3, 4, 5):
        assert all(v is None for k, v in rows[i].asDict().items() if k != "sequence")
    assert rows[6].reading is None and rows[6].anomaly is True and rows[6].status == '["a"]'
    assert rows[7].reading == math.inf and rows[7].battery is None
    alerts = sorted(r.sequence for r in RD.above_threshold(RD.readings(_records(spark, payloads))).collect())
    assert alerts == [0, 1, 2, 7]


def test_text_timestamp(spark):
    payloads = ['{"timestamp": "2025-07-17T18:36:10Z"}', '{"timestamp": 1772323522.339787}', '{"timestamp": 1772323660830}', '{"timestamp": null}', "{}", '{"timestamp": true}']
    got = [r.timestamp for r in RD.readings_text_timestamp(_records(spark, payloads)).orderBy("sequence").collect()]
    assert got == ["2025-07-17T18:36:10Z", "1772323522.339787", "1772323660830", None, None, "true"]


def test_warehouse_conform_rules(spark):
    payloads = [
        '{"device_type": "water_meter", "reading": 15.7, "battery": 92, "anomaly": false, "ingest_time": 1.5, "timestamp": 1772323522.339787}',
        '{"reading": -3.9}',
        '{"reading": "12"}',
        '{"battery": 40000}',
        '{"unit": "abcdefghijk"}',
        '{"reading": NaN}',
        "{bad",
        '{"device_id": "%s"}' % ("x" * 65),
        '{"unit": "é" * 6}'.replace('"é" * 6', '"' + "é" * 6 + '"'),
        '{"battery": 92.0, "status": null, "reading": 1e300}',
    ]
    rows = {r.sequence: r for r in conform_stream(_records(spark, payloads)).collect()}
    assert rows[0].reason is None and rows[0].reading == 15 and rows[0].battery == 92 and rows[0].timestamp == "1772323522.339787"
    assert rows[1].reason is None and rows[1].reading == -3
    assert [rows[i].reason for i in range(2, 10)] == ["reading", "battery", "unit", "reading", "invalid_json", "device_id", "unit", "reading"]


upload_values = st.one_of(
    st.none(), st.booleans(), st.integers(-5000, 5000), st.floats(-5000, 5000, allow_nan=False, width=32),
    st.sampled_from(["12", " 7 ", "1_000", "n/a", "NaN", "", "é"]), st.lists(st.integers(0, 3), max_size=2),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["device_type", "device_id", "reading", "unit", "battery", "status", "timestamp", "location", "anomaly", "extra"]), upload_values, max_size=6), min_size=1, max_size=15))
def test_normalising_again_changes_only_ingest_time(spark, objects):
    from meterstream.plans.ingest import classify

    bodies = [json.dumps(o) for o in objects]
    first = classify(_upload_rows(spark, bodies), now=F.lit("2026-03-01 00:00:00").cast("timestamp"), keep=("upload_id",))
    again = classify(first.filter("accepted").select("upload_id", F.col("json").alias("body")), now=F.lit("2026-03-02 00:00:00").cast("timestamp"), keep=("upload_id",))
    a = {r.upload_id: (r.json, r.reason) for r in first.collect()}
    b = {r.upload_id: (r.json, r.reason) for r in again.collect()}
    assert set(a) == set(range(len(bodies)))
    for k, (text, reason) in b.items():
        x, y = json.loads(a[k][0]), json.loads(text)
        assert x.pop("ingest_time") < y.pop("ingest_time")
        assert x == y
        assert reason == a[k][1]
        assert isinstance(y["anomaly"], bool)


def test_numbers_sent_with_a_fraction_stay_fractional(spark):
    from meterstream.plans.ingest import classify

    bodies = ['{"timestamp": 1772441907.0, "battery": 92.0, "reading": 2000.0}', '{"timestamp": 1772441907, "battery": 92, "reading": 2000}']
    classified = classify(_upload_rows(spark, bodies), keep=("upload_id",))
    parsed = classified.select("upload_id", RD.parse_record("json", text=True).alias("r")).orderBy("upload_id").collect()
    assert (parsed[0].r.timestamp, parsed[0].r.battery, parsed[0].r.reading) == (None, None, 2000.0)
    assert (parsed[1].r.timestamp, parsed[1].r.battery, parsed[1].r.reading) == (1772441907, 92, 2000.0)
    texts = [json.loads(r.json) for r in classified.orderBy("upload_id").collect()]
    assert texts[0]["battery"] == 92.0 and isinstance(texts[0]["battery"], float)
    assert texts[1]["battery"] == 92 and isinstance(texts[1]["battery"], int)
