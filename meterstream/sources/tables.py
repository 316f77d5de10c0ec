"""Read the pipeline's tables with declared schemas, in batch or as streams.

A table is a Parquet file or a folder of part files. Streams pick up files as
they land.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterstream import schemas

SCHEMAS: dict[str, StructType] = {
    "meter_uploads": schemas.UPLOADS,
    "stream_records": schemas.STREAM_RECORDS,
    "alert_posts": schemas.ALERT_POSTS,
    "warehouse_readings": schemas.WAREHOUSE,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, dict[str, str]]:
    """Path and options under which a file stream delivers one table.

    A table stored as a folder of part files is streamed from that folder. A
    file stream needs a folder, so a single-file table is picked out of its
    parent by name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(folder, name), {}
    return folder, {"pathGlobFilter": f"{name}.parquet"}


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet`` with its declared schema."""
    path, options = stream_location(spark, folder, name)
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name]).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
