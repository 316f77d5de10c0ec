"""Smart-meter telemetry on Spark.

Raw JSON meter readings are validated, normalised, flagged, published to a
log keyed by device, filtered for threshold alerts and loaded into a typed
warehouse table. Every step is a DataFrame transform, so the same code runs
over batch tables and Structured Streaming sources.
"""

__version__ = "0.1.0"
