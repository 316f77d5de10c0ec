"""SQL (DuckDB dialect) stating the result of the reports that plain SQL can state exactly.

Each constant is written over tables registered under their own names and
returns the same rows as the job of the same name.
"""

# Warehouse rows above the alert threshold of 1000, repeats kept.
WAREHOUSE_ALERT_HISTORY = """
SELECT device_type, device_id, reading, unit, battery, status, "timestamp", anomaly, location, ingest_time
FROM warehouse_readings
WHERE reading > 1000
"""

# Full warehouse rows stored two or more times; NULLs group together.
WAREHOUSE_DUPLICATE_ROWS = """
SELECT device_type, device_id, reading, unit, battery, status, "timestamp", anomaly, location, ingest_time,
       count(*) AS copies
FROM warehouse_readings
GROUP BY ALL
HAVING count(*) >= 2
"""

# Stream sequences delivered in two or more rows.
STREAM_REDELIVERY_REPORT = """
SELECT sequence, any_value(shard) AS shard, any_value(partition_key) AS partition_key, count(*) AS deliveries
FROM stream_records
GROUP BY sequence
HAVING count(*) >= 2
"""

# Upload bodies received under two or more distinct upload ids.
UPLOAD_RETRY_REPORT = """
SELECT body, count(DISTINCT upload_id) AS copies, min(upload_id) AS first_id, max(upload_id) AS last_id,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM meter_uploads
WHERE body IS NOT NULL
GROUP BY body
HAVING count(DISTINCT upload_id) >= 2
"""

# The keyed stream read from the earliest record: every row unchanged.
READ_KEYED_STREAM = """
SELECT sequence, shard, partition_key, data, arrival_time
FROM stream_records
"""

# Each stream record's bytes as UTF-8 text, or valid = false and NULL text.
DECODE_STREAM_BYTES = """
SELECT DISTINCT sequence, try(decode(data)) IS NOT NULL AS valid, try(decode(data)) AS text
FROM stream_records
"""
