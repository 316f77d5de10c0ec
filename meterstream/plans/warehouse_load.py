"""Load records into the typed warehouse table.

The warehouse is a Parquet folder read with its ten-column schema. Rows a
load appends also carry the key they were loaded from (``load_sequence`` for
stream records, ``load_upload_id`` for uploads); the declared schema does not
show it, and rerunning a load skips keys already stored, in the same atomic
write that appends the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterstream import schemas, settings
from meterstream.operators import uploads as U
from meterstream.operators.dedupe import RECORD_COLUMNS, REQUEST_COLUMNS, one_per_key
from meterstream.operators.warehouse import WAREHOUSE_COLUMNS, conform_normalized, conform_stream
from meterstream.sources.sinks import append_once, materialize, read_if_exists

STREAM_KEY = "load_sequence"
UPLOAD_KEY = "load_upload_id"


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse table with its declared ten columns."""
    return read_if_exists(spark, path, schemas.WAREHOUSE)


def loaded_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows that stream loads appended, with the sequence each came from."""
    schema = StructType(list(schemas.WAREHOUSE.fields) + [StructField(STREAM_KEY, LongType())])
    table = read_if_exists(spark, path, schema)
    return table.filter(F.col(STREAM_KEY).isNotNull()).select(F.col(STREAM_KEY).alias("sequence"), *WAREHOUSE_COLUMNS)


def conformed_records(records: DataFrame) -> DataFrame:
    """Stream records conformed, one per sequence, with data and reason.

    Records delivered once are conformed where they are read; only the
    sequences delivered more than once are deduplicated first.
    """
    return conform_stream(one_per_key(records, "sequence", *RECORD_COLUMNS))


def warehouse_load_job(records: DataFrame, warehouse: str, rejects: str) -> DataFrame:
    """Conform stream records, append those that fit, write refused ones with reasons.

    Returns the appended rows (sequence and the ten columns); records loaded
    by an earlier run are not among them.
    """
    conformed = materialize(conformed_records(records))
    return load_conformed(conformed, warehouse, rejects)


def load_conformed(conformed: DataFrame, warehouse: str, rejects: str) -> DataFrame:
    fits = conformed.filter(F.col("reason").isNull())
    added = append_once(fits.select(*WAREHOUSE_COLUMNS, F.col("sequence").alias(STREAM_KEY)), warehouse, STREAM_KEY)
    append_once(conformed.filter(F.col("reason").isNotNull()).select("sequence", "reason", "data"), rejects, "sequence")
    return added.select(F.col(STREAM_KEY).alias("sequence"), *WAREHOUSE_COLUMNS)


def uploads_to_warehouse(
    uploads: DataFrame,
    warehouse: str,
    quarantine: str,
    site: str = settings.DEFAULT_SITE,
    low: float = settings.ANOMALY_LOW,
    high: float = settings.ANOMALY_HIGH,
    now: Column | None = None,
) -> DataFrame:
    """Normalise publishable uploads and load those that fit; quarantine the rest.

    Returns the loaded rows (upload_id and the ten columns).
    """
    requests = one_per_key(uploads, "upload_id", *REQUEST_COLUMNS)
    parsed = U.with_reason(U.parse_bodies(requests))
    record = U.normalized_columns(site, low, high, now)
    staged = parsed.select(*REQUEST_COLUMNS, F.col("reason").alias("upload_reason"), *record)
    conformed = materialize(conform_normalized(staged, keep=(*REQUEST_COLUMNS, "upload_reason")))
    fits = conformed.filter(F.col("upload_reason").isNull() & F.col("reason").isNull())
    added = append_once(fits.select(*WAREHOUSE_COLUMNS, F.col("upload_id").alias(UPLOAD_KEY)), warehouse, UPLOAD_KEY)
    refused = conformed.filter(F.col("upload_reason").isNotNull() | F.col("reason").isNotNull()).select(
        "upload_id", "received_at", "tier", "route", F.coalesce("upload_reason", "reason").alias("reason"), "body"
    )
    append_once(refused, quarantine, "upload_id")
    return added.select(F.col(UPLOAD_KEY).alias("upload_id"), *WAREHOUSE_COLUMNS)


def repair_warehouse(warehouse: DataFrame, records: DataFrame, repaired: str) -> DataFrame:
    """Write the warehouse without copies and with every fitting stream record to the new folder ``repaired``.

    Rows are the same when all ten columns are (nulls and NaN equal
    themselves). The old table is only read, so a failed repair leaves it as
    it was; readers move to the new folder once this returns.
    """
    fits = conformed_records(records).filter(F.col("reason").isNull())
    rows = warehouse.select(*WAREHOUSE_COLUMNS).union(fits.select(*WAREHOUSE_COLUMNS)).distinct()
    rows.write.parquet(repaired)
    return read_warehouse(warehouse.sparkSession, repaired)


# Column types of the warehouse table when it lives in a SQL database.
WAREHOUSE_DDL = (
    "device_type VARCHAR(50), device_id VARCHAR(64), reading BIGINT, unit VARCHAR(10), battery SMALLINT, "
    'status VARCHAR(32), "timestamp" VARCHAR(32), anomaly BOOLEAN, location VARCHAR(100), ingest_time DOUBLE PRECISION'
)


def append_jdbc(conformed: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append conformed rows (the ten warehouse columns) to a database table over JDBC.

    The rows already fit the column widths, so the database never refuses
    them. Spark's JDBC writer commits per partition: a failed job can leave
    some partitions written, so callers rerun only with rows the table lacks.
    """
    (
        conformed.select(*WAREHOUSE_COLUMNS)
        .write.mode("append")
        .option("createTableColumnTypes", WAREHOUSE_DDL)
        .jdbc(url, table, properties=properties or {})
    )
