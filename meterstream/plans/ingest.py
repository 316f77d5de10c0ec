"""The upload jobs: validate, normalise, publish to the keyed log, quarantine, answer.

Direct route: the receiving tier normalises and publishes. Relay route: the
edge normalises and forwards to the cloud tier, which normalises again and
publishes. Every output is written append-once by upload_id, so rerunning a
job on the same input publishes nothing twice.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream import settings
from meterstream.functions import encode_record
from meterstream.functions.wire import encode_relayed
from meterstream.operators import receipts as R
from meterstream.operators import uploads as U
from meterstream.operators.dedupe import REQUEST_COLUMNS, one_per_key
from meterstream.sources import keyed_log
from meterstream.sources.forward import ForwardTarget, TableIntake
from meterstream.sources.sinks import append_once, materialize

# Normalised fields that hold the sent JSON value as a VARIANT.
VARIANT_FIELDS = ("device_type", "device_id", "reading", "unit", "battery", "status", "timestamp")



@dataclass(frozen=True)
class IngestTables:
    """Where the upload jobs write: keyed log, receipts, quarantine, edge answers, cloud intake."""

    log: str
    receipts: str
    quarantine: str
    edge_receipts: str
    intake: str

    @classmethod
    def under(cls, folder: str) -> IngestTables:
        join = os.path.join
        return cls(
            log=join(folder, "keyed_log"),
            receipts=join(folder, "receipts"),
            quarantine=join(folder, "quarantine"),
            edge_receipts=join(folder, "edge_receipts"),
            intake=join(folder, "cloud_intake"),
        )


def classify(
    requests: DataFrame,
    site: str = settings.DEFAULT_SITE,
    low: float = settings.ANOMALY_LOW,
    high: float = settings.ANOMALY_HIGH,
    now: Column | None = None,
    keep: tuple[str, ...] = REQUEST_COLUMNS,
    encode: bool = True,
    relayed: bool = False,
) -> DataFrame:
    """One row per distinct upload_id: accepted, reason, partition_key and the record's JSON.

    ``json`` is the normalised record for every accepted body (the edge
    forwards those whatever their key); ``reason`` is NULL for publishable ones.
    With ``encode=False`` no record is built, for outputs that need only the
    outcome. With ``relayed`` the JSON is meant for the next tier, which reads
    NaN and the infinities back as numbers. Requests are deduplicated before parsing (``one_per_key``).
    """
    needed = list(dict.fromkeys([*keep, "upload_id", "body"]))
    parsed = U.with_reason(U.parse_bodies(one_per_key(requests, "upload_id", *needed)))
    columns = [*keep, "accepted", "reason", F.when(F.col("reason").isNull(), U.partition_key()).alias("partition_key")]
    if encode:
        record = U.normalized_columns(site, low, high, now)
        json = (encode_relayed if relayed else encode_record)(record, settings.NORMALIZED_FIELDS, {k: F.col(f"schema_{k}") for k in VARIANT_FIELDS})
        columns.append(F.when(F.col("accepted"), json).alias("json"))
    return parsed.select(*columns)


def for_checkpoint(classified: DataFrame) -> DataFrame:
    """Classified requests as stored for the outputs: bodies kept only where quarantined."""
    return classified.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))


def published_records(classified: DataFrame, shards: int = settings.SHARD_COUNT) -> DataFrame:
    """Keyed-log rows of the publishable requests."""
    ok = classified.filter(F.col("reason").isNull()).select(
        "upload_id",
        R.sequence_for(F.col("upload_id")).alias("sequence"),
        "partition_key",
        F.col("json").alias("data"),
    )
    return keyed_log.log_rows(ok, shards)


def upload_ingest_job(
    uploads: DataFrame,
    tables: IngestTables,
    site: str = settings.DEFAULT_SITE,
    low: float = settings.ANOMALY_LOW,
    high: float = settings.ANOMALY_HIGH,
    now: Column | None = None,
    shards: int = settings.SHARD_COUNT,
) -> DataFrame:
    """Direct-route uploads: publish good records, quarantine bad ones, return the receipts."""
    direct = uploads.filter(F.col("route") == settings.ROUTE_DIRECT)
    classified = materialize(for_checkpoint(classify(direct, site, low, high, now)))
    keyed_log.publish(published_records(classified, shards), tables.log)
    append_once(R.quarantine(classified), tables.quarantine, "upload_id")
    receipts = R.direct_receipts(classified)
    append_once(receipts, tables.receipts, "upload_id")
    return receipts


def edge_relay(
    uploads: DataFrame,
    tables: IngestTables,
    target: ForwardTarget | None = None,
    site: str = settings.DEFAULT_SITE,
    low: float = settings.ANOMALY_LOW,
    high: float = settings.ANOMALY_HIGH,
    now: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The edge half of the relay route.

    Answers every request (ok for each accepted body, the key unchecked),
    quarantines invalid bodies and forwards the normalised records once to
    ``target`` (default: the cloud intake table). Returns the edge's
    classified requests and its answers.
    """
    relay = uploads.filter(F.col("route") == settings.ROUTE_RELAY)
    edge = materialize(for_checkpoint(classify(relay, site, low, high, now, relayed=True)))
    answers = R.relay_receipts(edge)
    append_once(answers, tables.edge_receipts, "upload_id")
    append_once(R.quarantine(edge.filter(~F.col("accepted"))), tables.quarantine, "upload_id")
    target = target if target is not None else TableIntake(tables.intake)
    outcome = target.send(edge.filter(F.col("accepted")).select("upload_id", "json"))
    failed = outcome.filter(~F.col("delivered")).count()
    if failed:
        logging.getLogger("meterstream.forward").warning("%d records were not forwarded", failed)
    return edge, answers


def cloud_ingest(
    intake: DataFrame,
    requests: DataFrame,
    tables: IngestTables,
    site: str = settings.DEFAULT_SITE,
    low: float = settings.ANOMALY_LOW,
    high: float = settings.ANOMALY_HIGH,
    now: Column | None = None,
    shards: int = settings.SHARD_COUNT,
) -> DataFrame:
    """The cloud half: normalise the forwarded records again and publish them.

    ``intake`` holds (upload_id, json) as forwarded; ``requests`` the original
    requests, used to quarantine refused records with the body as received.
    Returns the published log rows.
    """
    cloud = materialize(classify(intake.select("upload_id", F.col("json").alias("body")), site, low, high, now, keep=("upload_id", "body")))
    published = materialize(published_records(cloud, shards))
    keyed_log.publish(published, tables.log)
    refused = cloud.filter(F.col("reason").isNotNull()).select("upload_id", "reason")
    rejected = refused.join(one_per_key(requests, "upload_id", *REQUEST_COLUMNS), "upload_id")
    append_once(rejected.select("upload_id", "received_at", "tier", "route", "reason", "body"), tables.quarantine, "upload_id")
    return published


def relay_ingest_job(
    uploads: DataFrame,
    tables: IngestTables,
    site: str = settings.DEFAULT_SITE,
    low: float = settings.ANOMALY_LOW,
    high: float = settings.ANOMALY_HIGH,
    edge_now: Column | None = None,
    cloud_now: Column | None = None,
    shards: int = settings.SHARD_COUNT,
) -> DataFrame:
    """Relay-route uploads through the edge, the cloud intake and the cloud tier.

    Returns the records the cloud tier published for these uploads.
    """
    edge, _ = edge_relay(uploads, tables, None, site, low, high, edge_now)
    return cloud_ingest(TableIntake(tables.intake).arrived(edge), edge, tables, site, low, high, cloud_now, shards)
