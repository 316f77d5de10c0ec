"""Declared schemas of the tables and records the jobs exchange."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One HTTP request body received by an upload endpoint.
UPLOADS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("tier", StringType()),
        StructField("route", StringType()),
        StructField("gateway_id", StringType()),
        StructField("body", StringType()),
    ]
)

# One record of the keyed stream as a consumer receives it.
STREAM_RECORDS = StructType(
    [
        StructField("sequence", LongType()),
        StructField("shard", IntegerType()),
        StructField("partition_key", StringType()),
        StructField("data", BinaryType()),
        StructField("arrival_time", TimestampType()),
    ]
)

# One body posted to the alert receiver.
ALERT_POSTS = StructType(
    [
        StructField("post_id", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("sender", StringType()),
        StructField("body", StringType()),
    ]
)

# The warehouse table, in column order.
WAREHOUSE = StructType(
    [
        StructField("device_type", StringType()),
        StructField("device_id", StringType()),
        StructField("reading", LongType()),
        StructField("unit", StringType()),
        StructField("battery", ShortType()),
        StructField("status", StringType()),
        StructField("timestamp", StringType()),
        StructField("anomaly", BooleanType()),
        StructField("location", StringType()),
        StructField("ingest_time", DoubleType()),
    ]
)

# The nine-field typed reading the alert job parses from each stream record.
READING = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("device_type", StringType()),
        StructField("device_id", StringType()),
        StructField("reading", DoubleType()),
        StructField("unit", StringType()),
        StructField("battery", IntegerType()),
        StructField("location", StringType()),
        StructField("status", StringType()),
        StructField("anomaly", BooleanType()),
    ]
)

READING_FIELDS = tuple(f.name for f in READING.fields)

# The keyed log: what the publisher appends, partitioned by shard.
KEYED_LOG = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("sequence", LongType()),
        StructField("partition_key", StringType()),
        StructField("shard", IntegerType()),
        StructField("data", BinaryType()),
        StructField("arrival_time", TimestampType()),
    ]
)

# Receipts returned to upload requests.
RECEIPTS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("status", StringType()),
        StructField("sequence", LongType()),
        StructField("message", StringType()),
    ]
)

# Dead-letter rows for uploads that cannot be published.
QUARANTINE = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("tier", StringType()),
        StructField("route", StringType()),
        StructField("reason", StringType()),
        StructField("body", StringType()),
    ]
)
