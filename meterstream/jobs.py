"""Runnable jobs over a folder of the pipeline's tables.

Each function takes a SparkSession and a folder holding ``meter_uploads``,
``stream_records``, ``alert_posts`` and ``warehouse_readings`` as Parquet, runs
one job over the whole tables and returns its result as a DataFrame. Jobs
that write (keyed log, receipts, quarantine, warehouse, alert sinks) write
into a new run folder under the session's checkpoint folder; streaming jobs
run until everything available is processed and return what their sink holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream import schemas, settings
from meterstream.functions import shard_of
from meterstream.functions.payloads import with_struct_fields
from meterstream.operators import baselines, curves, outages
from meterstream.operators import readings as RD
from meterstream.operators import receipts as R
from meterstream.operators import profiles, reports, rollups, sequels
from meterstream.operators import uploads as U
from meterstream.operators import usage
from meterstream.operators.dedupe import RECORD_COLUMNS, REQUEST_COLUMNS, one_per_key
from meterstream.operators.alert_log import log_posts
from meterstream.operators.warehouse import WAREHOUSE_COLUMNS
from meterstream.plans import alerts as A
from meterstream.plans import ingest as I
from meterstream.plans import warehouse_load as W
from meterstream.plans.warehouse_layout import lay_out
from meterstream.session import run_folder
from meterstream.sources import keyed_log
from meterstream.sources.sinks import append_once, materialize, read_if_exists
from meterstream.sources.tables import read_table, stream_location, table_stream
from meterstream.streaming import alert_stream as AS
from meterstream.streaming import jobs as SJ
from meterstream.streaming import episodes, meter_state, watches
from meterstream.streaming.runner import AVAILABLE_NOW, run_to_end

ALERT_COLUMNS = ("sequence",) + schemas.READING_FIELDS


def _uploads(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "meter_uploads")


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stream_records")


def _distinct_uploads(spark: SparkSession, tables: str) -> DataFrame:
    return one_per_key(_uploads(spark, tables), "upload_id", *REQUEST_COLUMNS)


def _distinct_records(spark: SparkSession, tables: str) -> DataFrame:
    return one_per_key(_records(spark, tables), "sequence", *RECORD_COLUMNS)


def _accepted(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed distinct upload requests whose body is one JSON object."""
    return U.parse_bodies(_distinct_uploads(spark, tables)).filter(F.col("accepted"))


def _streamed(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return table_stream(spark, tables, name)


# Keyed stream: decode, parse, flatten, alert.


def read_keyed_stream(spark: SparkSession, tables: str, start: str = "earliest") -> DataFrame:
    """Subscribe to the stream ('earliest' or 'latest') and copy what it delivers unchanged."""
    run = run_folder(spark, "read_keyed_stream")
    out, checkpoint = os.path.join(run, "records"), os.path.join(run, "checkpoint")
    path, options = stream_location(spark, tables, "stream_records")
    records = AS.subscribe(spark, path, schemas.STREAM_RECORDS, checkpoint, start, "parquet", options)
    run_to_end(SJ.stream_copy(records, out, checkpoint, AVAILABLE_NOW))
    return read_if_exists(spark, out, schemas.STREAM_RECORDS)


def decode_stream_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's bytes as UTF-8 text, or valid=false when they are not UTF-8."""
    return RD.decode(_distinct_records(spark, tables))


def parse_stream_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Each record parsed permissively into the nine-field typed reading struct."""
    return RD.parse_readings(_distinct_records(spark, tables))


def parse_readings_text_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings with the timestamp kept as text."""
    return RD.readings_text_timestamp(_distinct_records(spark, tables))


def flatten_stream_records(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings as nine flat columns after the sequence."""
    return RD.readings(_distinct_records(spark, tables))


def filter_high_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings strictly above the alert threshold."""
    return A.alert_rows(_records(spark, tables))


def alert_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The alert job in batch over the whole stream; alerts are also written to a table."""
    return A.alert_backfill(_records(spark, tables), AS.sink_path(run_folder(spark, "alert_backfill")))


def _run_alert_stream(spark: SparkSession, tables: str, name: str, trigger: dict | None, keep=("sequence",)) -> DataFrame:
    run = run_folder(spark, name)
    sink = AS.sink_path(run)
    query = AS.alert_stream(_streamed(spark, tables, "stream_records"), sink, os.path.join(run, "checkpoint"), trigger=trigger, keep=keep)
    run_to_end(query)
    if keep == ("sequence",):
        return read_if_exists(spark, sink, AS.ALERT_SINK)
    return spark.read.parquet(sink)


def alert_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """The continuous alert job, run over everything available with a checkpoint."""
    return _run_alert_stream(spark, tables, "alert_stream_job", AVAILABLE_NOW).select(*ALERT_COLUMNS)


def alert_stream_append(spark: SparkSession, tables: str) -> DataFrame:
    """The alert query with the default trigger in append mode, stopped once all records are processed."""
    return _run_alert_stream(spark, tables, "alert_stream_append", None).select(*ALERT_COLUMNS)


def alert_console_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Print each micro-batch of alerts untruncated with Spark's console sink; returns the alerts."""
    run = run_folder(spark, "alert_console_sink")
    run_to_end(AS.console_alert_stream(_streamed(spark, tables, "stream_records"), os.path.join(run, "checkpoint"), trigger=AVAILABLE_NOW))
    return RD.above_threshold(RD.readings(_records(spark, tables), keep=()))


def alert_stream_republished(spark: SparkSession, tables: str) -> DataFrame:
    """Alerting payloads published under two or more sequences, and how often each alerts."""
    alerts = _run_alert_stream(spark, tables, "alert_stream_republished", AVAILABLE_NOW, keep=("sequence", "data"))
    return (
        alerts.groupBy("data")
        .agg(F.count_distinct("sequence").alias("alerts"), F.min("sequence").alias("first_sequence"), F.max("sequence").alias("last_sequence"))
        .filter(F.col("alerts") >= 2)
    )


def late_alert_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts that reached the stream over an hour after the meter sent them; also written to a table."""
    return A.late_alerts(_records(spark, tables), AS.sink_path(run_folder(spark, "late_alert_backfill")))


def alert_rate_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts per device and hour of arrival as a stream, for every hour that is final."""
    run = run_folder(spark, "alert_rate_stream")
    out = os.path.join(run, "rates")
    run_to_end(watches.alert_rates(_streamed(spark, tables, "stream_records"), out, os.path.join(run, "checkpoint"), trigger=AVAILABLE_NOW))
    return read_if_exists(spark, out, watches.ALERT_RATES)


def silent_meter_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Meters that sent nothing for over a day, as a stream."""
    run = run_folder(spark, "silent_meter_stream")
    out = os.path.join(run, "silences")
    run_to_end(watches.silent_meters(_streamed(spark, tables, "stream_records"), out, os.path.join(run, "checkpoint"), trigger=AVAILABLE_NOW))
    return read_if_exists(spark, out, watches.SILENCES)


def meter_state_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each meter's last known value of every field, kept up to date by a stream."""
    run = run_folder(spark, "meter_state_stream")
    out = os.path.join(run, "states")
    run_to_end(meter_state.meter_state_table(_streamed(spark, tables, "stream_records"), out, os.path.join(run, "checkpoint"), trigger=AVAILABLE_NOW))
    return meter_state.current_states(spark, out)


def alert_episodes_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each meter's alerts as episodes with a start and an end, as a stream."""
    run = run_folder(spark, "alert_episodes_stream")
    out = os.path.join(run, "episodes")
    run_to_end(episodes.alert_episodes(_streamed(spark, tables, "stream_records"), out, os.path.join(run, "checkpoint"), trigger=AVAILABLE_NOW))
    return read_if_exists(spark, out, episodes.EPISODES)


def unposted_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts whose device no post named within the hour, as a stream over both tables."""
    run = run_folder(spark, "unposted_alerts_stream")
    out, records, posts = os.path.join(run, "unposted"), _streamed(spark, tables, "stream_records"), _streamed(spark, tables, "alert_posts")
    run_to_end(watches.unposted_alerts(records, posts, out, os.path.join(run, "checkpoint"), trigger=AVAILABLE_NOW))
    return read_if_exists(spark, out, watches.UNPOSTED)


def normal_before_alert(spark: SparkSession, tables: str) -> DataFrame:
    """Each alert with the meter's last normal reading before it."""
    keep = ("sequence", "arrival_time")
    return sequels.normal_before(A.alert_rows(_records(spark, tables), keep=keep), RD.readings(_records(spark, tables), keep=keep))


def meter_settings_history(spark: SparkSession, tables: str) -> DataFrame:
    """The periods in which each meter reported the same unit and location."""
    return sequels.settings_periods(RD.readings(one_per_key(_records(spark, tables), "sequence", "sequence", "arrival_time", "data"), keep=("sequence", "arrival_time")))


def typed_field_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Per field, how many sent values the alert job's typed schema keeps and loses."""
    return RD.field_loss(_distinct_records(spark, tables))


def device_baseline_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Stream readings far outside the usual range of their device in the warehouse."""
    ranges = baselines.reading_ranges(read_table(spark, tables, "warehouse_readings"))
    return baselines.outside_range(RD.readings(_records(spark, tables)), ranges)


def alerts_per_device(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts per device id with NaN alerts and the largest alerting reading."""
    return reports.alerts_by_device(A.alert_rows(_records(spark, tables)))


def stream_redelivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Sequences delivered more than once."""
    return reports.stream_redeliveries(_records(spark, tables))


# Uploads: parse, default, flag, normalise.


def parse_upload_bodies(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each body is one JSON object, its key count and its device_id's JSON type."""
    return U.body_summary(U.parse_bodies(_distinct_uploads(spark, tables)))


def coerce_reading_number(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted upload's reading as a number, or converted=false."""
    x = F.col("reading_value")
    return _accepted(spark, tables).select("upload_id", x.isNotNull().alias("converted"), x.alias("value"))


def flag_reading_anomaly(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted upload's recomputed anomaly flag."""
    flag = U.reading_anomaly(settings.ANOMALY_LOW, settings.ANOMALY_HIGH)
    return _accepted(spark, tables).select("upload_id", flag.alias("anomaly"))


def fill_missing_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The six defaulted fields of each accepted upload, as JSON values."""
    parsed = _accepted(spark, tables)
    return parsed.select("upload_id", *U.filled_fields())


def fill_missing_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted upload's timestamp as sent, or the run's clock when absent."""
    parsed = _accepted(spark, tables)
    return parsed.select("upload_id", U.filled_timestamp(None).alias("timestamp"), U.field("timestamp").isNull().alias("defaulted"))


def stamp_site_location(spark: SparkSession, tables: str) -> DataFrame:
    """The site constant as location, beside the location the meter sent (JSON text)."""
    return _accepted(spark, tables).select(
        "upload_id", F.lit(settings.DEFAULT_SITE).alias("location"), F.to_json(U.field("location")).alias("sent_location")
    )


def stamp_ingest_time(spark: SparkSession, tables: str) -> DataFrame:
    """The run's clock in float epoch seconds on every accepted upload."""
    return _accepted(spark, tables).select("upload_id", "received_at", U.clock_seconds(None).alias("ingest_time"))


def normalize_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Every publishable upload as the ten-field normalised record."""
    parsed = U.with_reason(U.parse_bodies(_distinct_uploads(spark, tables))).filter(F.col("reason").isNull())
    return parsed.select("upload_id", *U.normalized_columns())


def encode_normalized_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each normalised record as JSON text with its ten fields in order."""
    classified = I.classify(_uploads(spark, tables), keep=("upload_id",))
    return classified.filter(F.col("reason").isNull()).select("upload_id", "json")


def anomaly_rate_by_device_type(spark: SparkSession, tables: str) -> DataFrame:
    """Share of anomalous normalised uploads per reported device type."""
    return reports.anomaly_rate(normalize_uploads(spark, tables))


def upload_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Publishable uploads and their anomalies by tier, route and device type, with every subtotal."""
    parsed = U.with_reason(U.parse_bodies(_distinct_uploads(spark, tables))).filter(F.col("reason").isNull())
    return reports.upload_subtotals(parsed.select("tier", "route", *U.normalized_columns()))


def anomaly_vs_alert_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised uploads counted by anomaly flag and by whether the alert job would alert."""
    classified = I.classify(_uploads(spark, tables), keep=("upload_id",)).filter(F.col("reason").isNull())
    reading = F.from_json(F.col("json"), "reading double")["reading"]
    alert = F.coalesce(reading > F.lit(settings.ALERT_THRESHOLD), F.lit(False))
    anomaly = F.from_json(F.col("json"), "anomaly boolean")["anomaly"]
    return classified.select(anomaly.alias("anomaly"), alert.alias("alert")).groupBy("anomaly", "alert").agg(F.count(F.lit(1)).alias("records"))


# Receipts, quarantine and the keyed log.


def upload_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """The receipt of every direct-route request."""
    direct = _uploads(spark, tables).filter(F.col("route") == settings.ROUTE_DIRECT)
    return R.direct_receipts(I.classify(direct, keep=("upload_id",), encode=False))


def reject_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Requests of any route that can never be published, written to a dead-letter table."""
    rejected = materialize(R.quarantine(I.classify(_uploads(spark, tables), encode=False)))
    path = os.path.join(run_folder(spark, "reject_quarantine"), "quarantine")
    append_once(rejected, path, "upload_id")
    return rejected


def forward_to_cloud_tier(spark: SparkSession, tables: str) -> DataFrame:
    """Edge answers to relay-route requests after forwarding each record to the cloud intake."""
    tables_out = I.IngestTables.under(run_folder(spark, "forward_to_cloud_tier"))
    _, answers = I.edge_relay(_uploads(spark, tables), tables_out)
    return answers


def normalize_twice_relay(spark: SparkSession, tables: str) -> DataFrame:
    """The cloud tier's record for each relayed upload: the edge record normalised again."""
    relay = _uploads(spark, tables).filter(F.col("route") == settings.ROUTE_RELAY)
    edge = materialize(I.classify(relay, keep=("upload_id",), relayed=True).filter(F.col("accepted")))
    edge_time = F.from_json(F.col("json"), "ingest_time double")["ingest_time"]
    cloud = U.parse_bodies(edge.select("upload_id", F.col("json").alias("body"), edge_time.alias("edge_ingest_time")))
    return cloud.select("upload_id", *U.normalized_columns(), "edge_ingest_time")


def upload_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """The direct upload job: publish, quarantine and answer; returns the receipts."""
    out = I.IngestTables.under(run_folder(spark, "upload_ingest_job"))
    return I.upload_ingest_job(_uploads(spark, tables), out)


def relay_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """The relay upload job; returns what the cloud tier published."""
    out = I.IngestTables.under(run_folder(spark, "relay_ingest_job"))
    published = I.relay_ingest_job(_uploads(spark, tables), out)
    return published.select("upload_id", "sequence", "partition_key", "shard", "data")


def publish_keyed_log(spark: SparkSession, tables: str) -> DataFrame:
    """Both upload routes published into one keyed log; returns the log."""
    out = I.IngestTables.under(run_folder(spark, "publish_keyed_log"))
    uploads = _uploads(spark, tables)
    I.upload_ingest_job(uploads, out)
    I.relay_ingest_job(uploads, out)
    return keyed_log.read_log(spark, out.log).select("upload_id", "sequence", "partition_key", "shard", "data")


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Shard of every partition key of publishable uploads, with its record count.

    Keys are counted first and hashed once each; the shard is computed behind
    a generator so that filters the optimizer infers on it stay above the count.
    """
    keys = I.classify(_uploads(spark, tables), keep=("upload_id",), encode=False).filter(F.col("reason").isNull())
    counted = keys.groupBy("partition_key").agg(F.count(F.lit(1)).alias("records"))
    sharded = with_struct_fields(counted, F.struct(shard_of(F.col("partition_key"), settings.SHARD_COUNT).alias("shard")))
    return sharded.select("partition_key", "shard", "records")


def shard_load(spark: SparkSession, tables: str) -> DataFrame:
    """Records, keys and the hottest key per shard of the keyed stream."""
    return reports.shard_spread(shard_assignment(spark, tables), settings.SHARD_COUNT)


def receipt_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Upload outcomes counted by tier, route, status and message."""
    classified = I.classify(_uploads(spark, tables), keep=("upload_id", "tier", "route"), encode=False)
    relay = F.col("route") == settings.ROUTE_RELAY
    ok = F.when(relay, F.col("accepted")).otherwise(F.col("reason").isNull())
    message = F.when(relay, F.when(~F.col("accepted"), F.lit(settings.INVALID_JSON))).otherwise(F.col("reason"))
    return (
        classified.select("tier", "route", F.when(ok, "ok").otherwise("error").alias("status"), message.alias("message"))
        .groupBy("tier", "route", "status", "message")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def edge_to_alerts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which uploaded readings would raise an alert once published."""
    return A.upload_alerts(_uploads(spark, tables))


def upload_retry_report(spark: SparkSession, tables: str) -> DataFrame:
    """Bodies received under two or more upload ids."""
    return reports.upload_retries(_uploads(spark, tables))


# Streaming upload jobs.


def upload_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The direct upload job as a stream; returns the receipts it wrote."""
    run = run_folder(spark, "upload_ingest_stream")
    out = I.IngestTables.under(run)
    run_to_end(SJ.upload_stream(_streamed(spark, tables, "meter_uploads"), out, os.path.join(run, "checkpoint"), trigger=AVAILABLE_NOW))
    return read_if_exists(spark, out.receipts, schemas.RECEIPTS)


def uploads_to_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Upload streams publish to the keyed log; the alert stream reads the log."""
    run = run_folder(spark, "uploads_to_alerts_stream")
    out = I.IngestTables.under(run)
    uploads = _streamed(spark, tables, "meter_uploads")
    run_to_end(SJ.upload_stream(uploads, out, os.path.join(run, "direct_checkpoint"), trigger=AVAILABLE_NOW))
    run_to_end(SJ.relay_stream(uploads, out, os.path.join(run, "relay_checkpoint"), trigger=AVAILABLE_NOW))
    sink = AS.sink_path(run)
    alerts = AS.alert_stream(
        keyed_log.log_stream(spark, out.log), sink, os.path.join(run, "alert_checkpoint"), trigger=AVAILABLE_NOW, keep=("sequence", "upload_id")
    )
    run_to_end(alerts)
    return spark.read.parquet(sink).select("upload_id", *schemas.READING_FIELDS)


def alert_log_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The alert receiver as a stream appending received events to the alert log."""
    run = run_folder(spark, "alert_log_stream")
    log_path = os.path.join(run, "alert_log")
    run_to_end(SJ.alert_log_stream(_streamed(spark, tables, "alert_posts"), log_path, os.path.join(run, "checkpoint"), AVAILABLE_NOW))
    return spark.read.parquet(log_path).select("post_id", "received_at", "payload", "sender")


def log_alert_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Every alert post with its receive time and status; received ones go to the alert log."""
    logged = materialize(log_posts(read_table(spark, tables, "alert_posts")))
    path = os.path.join(run_folder(spark, "log_alert_posts"), "alert_log")
    append_once(logged.filter(F.col("status") == "received").drop("status"), path, "post_id")
    return logged


# Warehouse.


def conform_to_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Stream records cast to the warehouse's types and widths (those that fit)."""
    conformed = W.conformed_records(_records(spark, tables))
    return conformed.filter(F.col("reason").isNull()).select("sequence", *WAREHOUSE_COLUMNS)


def warehouse_reject_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Stream records the warehouse refuses, with the first column that does not fit."""
    conformed = W.conformed_records(_records(spark, tables))
    return conformed.filter(F.col("reason").isNotNull()).select("sequence", "reason", "data")


def uploads_to_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Publishable uploads normalised and loaded into the warehouse when they fit."""
    run = run_folder(spark, "uploads_to_warehouse")
    return W.uploads_to_warehouse(_uploads(spark, tables), os.path.join(run, "warehouse"), os.path.join(run, "quarantine"))


def warehouse_alert_history(spark: SparkSession, tables: str) -> DataFrame:
    """Warehouse rows above the alert threshold."""
    return reports.high_readings(read_table(spark, tables, "warehouse_readings"))


def warehouse_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Warehouse rows stored more than once, with their number of copies."""
    return reports.duplicate_rows(read_table(spark, tables, "warehouse_readings"))


def warehouse_repair_job(spark: SparkSession, tables: str) -> DataFrame:
    """The warehouse without copies and with the stream records it lacked, written as a new table."""
    repaired = os.path.join(run_folder(spark, "warehouse_repair_job"), "warehouse")
    return W.repair_warehouse(read_table(spark, tables, "warehouse_readings"), _records(spark, tables), repaired)


def warehouse_layout_job(spark: SparkSession, tables: str) -> DataFrame:
    """The warehouse rewritten so that one meter, one day, or both lie in few files."""
    return lay_out(read_table(spark, tables, "warehouse_readings"), os.path.join(run_folder(spark, "warehouse_layout_job"), "warehouse"))


# Consumption, lateness and load.


def late_readings_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per device: how late readings reach the stream (device time against arrival time)."""
    return usage.lateness(usage.timed_readings(_records(spark, tables)))


def device_daily_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Per device and UTC arrival day: reading counts and the sum, minimum and maximum."""
    return usage.daily_usage(usage.timed_readings(_records(spark, tables)))


def hourly_usage_job(spark: SparkSession, tables: str) -> DataFrame:
    """The hourly consumption curve of every meter, with gaps filled; written as a table."""
    path = os.path.join(run_folder(spark, "hourly_usage_job"), "hourly_usage")
    curves.hourly_curve(usage.timed_readings(_records(spark, tables))).write.parquet(path)
    return spark.read.parquet(path)


def usage_rollup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Active meters and typical and extreme readings by day, week and month, from stored daily summaries."""
    path = os.path.join(run_folder(spark, "usage_rollup_job"), "daily_summaries")
    rollups.store_days(_records(spark, tables), path)
    return rollups.usage_rollup(spark, path)


def load_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Meters grouped by the shape of their day."""
    return profiles.load_groups(profiles.day_profiles(read_table(spark, tables, "warehouse_readings")))


def common_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Each silence of a meter with the number of other meters' silences at the same time."""
    return outages.common_outages(outages.silences(_records(spark, tables)))


def hourly_alert_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts per device and one-hour arrival window."""
    return usage.hourly_alerts(A.alert_rows(_records(spark, tables), keep=("sequence", "arrival_time")))


def gateway_relay_load(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, rejects and relayed requests per gateway."""
    classified = I.classify(_uploads(spark, tables), keep=("upload_id", "gateway_id", "route"), encode=False)
    return usage.gateway_load(classified)


def warehouse_missing_records(spark: SparkSession, tables: str) -> DataFrame:
    """Stream records that fit the warehouse but whose reading is not in it yet."""
    fits = conform_to_warehouse(spark, tables)
    warehouse = read_table(spark, tables, "warehouse_readings")
    return usage.missing_from_warehouse(fits, warehouse)


def units_by_device_type(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised uploads per reported device type and unit, exposing units wrong for the type."""
    return usage.units_by_type(normalize_uploads(spark, tables))


def battery_status(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's latest battery level on the keyed stream and whether it is below 20%."""
    return usage.latest_battery(flatten_stream_records(spark, tables))
