"""Values keep their exact meaning from the stream to the warehouse; all records are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from meterstream import jobs
from meterstream.functions import json_text
from meterstream.operators.readings import readings
from meterstream.operators.warehouse import conform_stream


def _records(spark, *texts):
    return spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "sequence long, data binary")


def test_readings_are_truncated_toward_zero(spark):
    sent = {"15.9999999": 15, "-0.9999999": 0, "-15.99999999999999999999": -15, "1e3": 1000, "9223372036854775807": 2**63 - 1}
    rows = conform_stream(_records(spark, *[f'{{"reading": {x}}}' for x in sent])).orderBy("sequence").collect()
    assert [r.reading for r in rows] == list(sent.values())


def test_stream_data_must_be_one_object(spark):
    texts = ['{"reading": 5000} trailing', '{"reading": 5000} {}', '[{"reading": 5000}]', "null", '{"reading": 5000, "battery": "x"}']
    rows = readings(_records(spark, *texts)).orderBy("sequence").collect()
    assert [r.reading for r in rows] == [None, None, None, None, 5000.0]


def test_numbers_are_written_in_plain_decimal(spark):
    sent = {"1e-13": "0.0000000000001", "1e300": "1" + "0" * 300, "-1.25e-20": "-0.0000000000000000000125", "1.5": "1.5", "1.2345e30": "12345" + "0" * 26}
    df = spark.createDataFrame([(i, x) for i, x in enumerate(sent)], "i int, x string")
    rows = df.select("i", json_text(F.parse_json("x")).alias("text")).orderBy("i").collect()
    assert [r.text for r in rows] == list(sent.values())


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    """The tables as folders of several part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("meter_uploads", "stream_records", "alert_posts"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_streams_read_tables_stored_as_folders(spark, split_tables):
    records = spark.read.parquet(os.path.join(split_tables, "stream_records.parquet"))
    assert jobs.read_keyed_stream(spark, split_tables).count() == records.count()
    assert sorted(r.sequence for r in jobs.alert_stream_job(spark, split_tables).collect()) == sorted(r.sequence for r in jobs.alert_backfill(spark, split_tables).collect())
    received = {r.post_id for r in jobs.log_alert_posts(spark, split_tables).collect() if r.status == "received"}
    assert {r.post_id for r in jobs.alert_log_stream(spark, split_tables).collect()} == received


def test_building_a_query_starts_no_job(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    spark.sparkContext.setJobGroup("lazy", "building queries")
    try:
        for name in ("flatten_stream_records", "normalize_uploads", "conform_to_warehouse", "shard_load", "late_readings_report"):
            getattr(jobs, name)(spark, tables)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lazy")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
