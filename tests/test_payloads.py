import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterstream.functions import is_json, json_text, json_type
from meterstream.functions.payloads import object_key_count, parse_object
from tests import brute

KEYS = ("device_id", "reading", "unit")

# Bodies as sent by meters and by broken clients; all made up for the test.
BODIES = [
    '{"device_id": "WM1001", "reading": 15.7, "unit": "L"}',
    "{}",
    '{"unit": null, "battery": null, "timestamp": null}',
    '{"reading": 1, "reading": 2000}',
    '{"Reading": 2000}',
    '{"reading": NaN}',
    '{"reading": Infinity, "x": -Infinity}',
    '{"reading": +INF}',
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    '{"a": 1}, {"b": 2}',
    '{"a": 1}] x',
    "﻿{}",
    "{bad",
    "[1]",
    "null",
    "7",
    '"text"',
    "true",
    "{'unit': 1}",
    "",
    "   ",
    ' {"a": 1} \n',
    '{"reading": }',
    '{"device_id": "x", "__meterstream_check": 5}',
    '{"note": "a: +INF, b"}',
    '{"status": "x:+INF,", "reading": 2}',
    '{"status": "\\\\", "reading": +INF}',
    '{"device_id": [1, {"a": 2}]}',
    None,
]


def test_acceptance_matches_json_rule(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "i int, body string")
    got = {r.i: r.accepted for r in parse_object(df, F.col("body"), KEYS).collect()}
    for i, body in enumerate(BODIES):
        assert got[i] == (brute.parse_object(body) is not None), body


def test_last_duplicate_wins_and_keys_are_case_sensitive(spark):
    df = spark.createDataFrame([('{"reading": 1, "reading": 2000, "Unit": "x"}',)], "body string")
    row = parse_object(df, F.col("body"), KEYS).select(
        F.col("fields.reading").cast("string").alias("reading"), F.col("fields.unit").isNull().alias("unit_absent")
    ).first()
    assert row.reading == "2000"
    assert row.unit_absent


def test_absent_key_is_sql_null_and_json_null_is_kept(spark):
    df = spark.createDataFrame([('{"unit": null}',)], "body string")
    row = parse_object(df, F.col("body"), KEYS).select(
        F.col("fields.unit").isNull().alias("unit_sql_null"),
        F.is_variant_null(F.col("fields.unit")).alias("unit_json_null"),
        F.col("fields.reading").isNull().alias("reading_absent"),
    ).first()
    assert not row.unit_sql_null and row.unit_json_null and row.reading_absent


def test_object_key_count(spark):
    df = spark.createDataFrame([('{"a": 1, "b": NaN, "a": 3}',), ("{}",)], "body string")
    assert [r[0] for r in df.select(object_key_count(F.col("body"))).collect()] == [2, 0]


def test_is_json_accepts_any_value(spark):
    cases = ["{}", "[1, 2]", '"s"', "7", "true", "null", "NaN", "[NaN]", "", "{bad", "free text", '{"a": 1} x', "﻿{}"]
    df = spark.createDataFrame([(c,) for c in cases], "body string")
    got = [r[0] for r in df.select(is_json(F.col("body"))).collect()]

    def valid(text):
        try:
            json.loads(text)
            return True
        except ValueError:
            return False

    assert got == [valid(c) for c in cases]


def test_json_type_and_text(spark):
    cases = ['"abc"', "15.70", "1.772323522339787E9", "92.0", "true", "null", "[1, 2.50]", '{"a": 1}', "-3", "1772323660830"]
    df = spark.createDataFrame([(c,) for c in cases], "j string")
    v = F.from_json(F.concat(F.lit('{"v":'), F.col("j"), F.lit("}")), "v variant")["v"]
    rows = df.select(json_type(v).alias("t"), json_text(v).alias("x")).collect()
    assert [r.t for r in rows] == ["string", "number", "number", "number", "boolean", "null", "array", "object", "number", "number"]
    assert [r.x for r in rows] == ["abc", "15.7", "1772323522.339787", "92", "true", None, "[1,2.5]", '{"a":1}', "-3", "1772323660830"]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(allow_nan=False, allow_infinity=False, width=32) | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(st.sampled_from(["a", "reading", "device_id"]), children, max_size=3),
    max_leaves=6,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(json_values, min_size=1, max_size=20), st.sampled_from(["", " x", "]", ",1", "}"]))
def test_acceptance_property(spark, values, suffix):
    bodies = [json.dumps(v) + suffix for v in values]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: r.accepted for r in parse_object(df, F.col("body"), KEYS).collect()}
    assert [got[i] for i in range(len(bodies))] == [brute.parse_object(b) is not None for b in bodies]


def test_repeated_keys_inside_a_field_keep_the_last(spark):
    df = spark.createDataFrame([('{"device_id": {"a": 1, "a": 2}}',)], "body string")
    assert parse_object(df, F.col("body"), KEYS).select(F.to_json("fields.device_id")).first()[0] == '{"a":2}'
