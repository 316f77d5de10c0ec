"""Defaults shared by the normaliser, the alert job and the warehouse load."""

from __future__ import annotations

# Site constant the normalising tier writes into every record's location.
DEFAULT_SITE = "Dublin"

# A reading outside [ANOMALY_LOW, ANOMALY_HIGH] is anomalous; both bounds allowed.
ANOMALY_LOW = 0.0
ANOMALY_HIGH = 1000.0

# The alert job keeps readings strictly above this threshold.
ALERT_THRESHOLD = 1000.0

# An alert episode ends with a reading at or below this one.
EPISODE_END = 900.0

# Shards of the keyed stream.
SHARD_COUNT = 4

# Partition key used when a record has no device_id, and the longest key the
# stream accepts (characters).
UNKNOWN_KEY = "unknown"
MAX_PARTITION_KEY_CHARS = 256

# Fixed reason codes of receipts and the quarantine.
INVALID_JSON = "invalid_json"
INVALID_PARTITION_KEY = "invalid_partition_key"

# Upload routes: direct publish, and edge normalise-then-relay to the cloud tier.
ROUTE_DIRECT = "/upload"
ROUTE_RELAY = "/metrics/upload"

# Values the normaliser gives to absent keys, as JSON text.
FIELD_DEFAULTS_JSON = {
    "device_type": '"unknown"',
    "device_id": '"unknown"',
    "unit": '"L"',
    "battery": "-1",
    "status": '"unknown"',
}

# Field order of the normalised record the tiers publish.
NORMALIZED_FIELDS = (
    "device_type",
    "device_id",
    "reading",
    "unit",
    "battery",
    "status",
    "timestamp",
    "anomaly",
    "location",
    "ingest_time",
)

# Keys read from an upload body; everything else is dropped by the normaliser.
UPLOAD_KEYS = (
    "device_type",
    "device_id",
    "reading",
    "unit",
    "battery",
    "status",
    "timestamp",
    "location",
)

# Forwarding to the next tier: one attempt, this many seconds at most.
FORWARD_TIMEOUT_SECONDS = 5.0

# Warehouse text columns and their width limits in UTF-8 bytes.
WAREHOUSE_TEXT_WIDTHS = {
    "device_type": 50,
    "device_id": 64,
    "unit": 10,
    "status": 32,
    "timestamp": 32,
    "location": 100,
}
