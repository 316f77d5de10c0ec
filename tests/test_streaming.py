"""Streaming jobs equal their batch counterparts across micro-batches and restarts."""

import os
import time

from pyspark.sql import functions as F

from meterstream import schemas
from meterstream.plans import ingest as I
from meterstream.sources.sinks import read_if_exists
from tests import brute

RECORD_DDL = "sequence bigint, shard int, partition_key string, data binary, arrival_time timestamp"
UPLOAD_DDL = "upload_id bigint, received_at timestamp, tier string, route string, gateway_id string, body string"


def _records(spark, payloads, start=0):
    rows = [(start + i, 0, "k", p.encode("utf-8"), None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_DDL)


# Made-up stream payloads: alerts, non-alerts, a NaN alert, a republished payload.
PAYLOADS = ['{"reading": 2000}', '{"reading": 5}', '{"reading": "NaN"}', '{"reading": 2000}', "{bad", '{"reading": 1000}']


def _land(df, folder):
    df.write.mode("append").parquet(folder)


def _stream(spark, folder, ddl=RECORD_DDL):
    return spark.readStream.format("parquet").schema(ddl).load(folder)


def _uploads(spark, bodies, start=0, route="/upload"):
    rows = [(start + i, None, "edge", route, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, UPLOAD_DDL).withColumn("received_at", F.current_timestamp())


# Made-up request bodies.
BODIES = ['{"device_id": "WM1", "reading": 5}', '{"reading": 2000}', "{bad", '{"device_id": 7}', '{"device_id": "EM2", "reading": "NaN"}']


def test_relay_batch_publishes_twice_normalised_records(spark, tmp_path):
    out = I.IngestTables.under(str(tmp_path / "out"))
    published = I.relay_ingest_job(_uploads(spark, BODIES, route="/metrics/upload"), out)
    assert sorted(r.upload_id for r in published.collect()) == [0, 1, 4]
    quarantine = {r.upload_id: r.reason for r in read_if_exists(spark, out.quarantine, schemas.QUARANTINE).collect()}
    assert quarantine == {2: "invalid_json", 3: "invalid_partition_key"}


def test_keyed_log_is_partitioned_by_shard(spark, tmp_path):
    out = I.IngestTables.under(str(tmp_path / "out"))
    bodies = ['{"device_id": "WM%d", "reading": %d}' % (i % 7, i) for i in range(40)] + ["{}", "{}"]
    I.upload_ingest_job(_uploads(spark, bodies), out)
    folders = sorted(p for p in os.listdir(out.log) if p.startswith("shard="))
    assert folders and all(p.split("=")[1].isdigit() for p in folders)
    per_key = {}
    for folder in folders:
        files = spark.read.schema("upload_id bigint, sequence bigint, partition_key string, data binary").parquet(os.path.join(out.log, folder))
        for row in files.collect():
            per_key.setdefault(row.partition_key, set()).add(folder)
    assert all(len(f) == 1 for f in per_key.values())
    assert per_key["unknown"] == {f"shard={brute.shard('unknown')}"}
