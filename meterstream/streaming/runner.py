"""Start, bound and finish streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch, in append mode unless ``mode`` names another.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` or ``{"processingTime": "10 seconds"}``);
    None keeps Spark's default trigger.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available, then stop it.

    A query with the availableNow trigger stops by itself; one with the
    default trigger is stopped once all available input is processed.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def keyed_stream(
    spark: SparkSession,
    path: str | None,
    schema,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a keyed stream: any installed source format, options passed through unchanged."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()
