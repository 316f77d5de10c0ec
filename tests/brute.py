"""Plain-Python statements of the pipeline's rules, row by row, to test the Spark jobs against."""

from __future__ import annotations

import hashlib
import json
import math
import re

NUMERIC_TEXT = re.compile(r"(?i)^[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|inf(inity)?|nan)$", re.ASCII)
ABSENT = object()


def parse_object(body):
    """The body as a dict when it is exactly one JSON object, else None."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def key_ok(obj) -> bool:
    if "device_id" not in obj:
        return True
    d = obj["device_id"]
    return isinstance(d, str) and 1 <= len(d) <= 256


def coerce(value):
    """The normaliser's float conversion, or None when it fails."""
    if value is ABSENT or value is None or isinstance(value, (list, dict)):
        return None
    if isinstance(value, bool):
        return 1.0 if value else 0.0
    if isinstance(value, (int, float)):
        return float(value)
    text = value.strip()
    if not NUMERIC_TEXT.match(text):
        return None
    return float(text)


def anomaly(value, low=0.0, high=1000.0) -> bool:
    x = coerce(value)
    if x is None:
        return True
    if math.isnan(x):
        return False
    return x < low or x > high


DEFAULTS = {"device_type": "unknown", "device_id": "unknown", "unit": "L", "battery": -1, "status": "unknown"}


def normalize(obj, site="Dublin", now=0.0):
    rec = {k: obj.get(k, DEFAULTS[k]) for k in ("device_type", "device_id")}
    rec["reading"] = obj.get("reading")
    for k in ("unit", "battery", "status"):
        rec[k] = obj.get(k, DEFAULTS[k])
    rec["timestamp"] = obj.get("timestamp", now)
    rec["anomaly"] = anomaly(obj.get("reading", ABSENT))
    rec["location"] = site
    rec["ingest_time"] = now
    return rec


def shard(key: str, n: int = 4) -> int:
    h = int.from_bytes(hashlib.md5(key.encode("utf-8")).digest(), "big")
    return (h * n) >> 128


def classify(body):
    """(accepted, reason) of an upload body."""
    obj = parse_object(body)
    if obj is None:
        return False, "invalid_json"
    if not key_ok(obj):
        return True, "invalid_partition_key"
    return True, None


WAREHOUSE_COLUMNS = ("device_type", "device_id", "reading", "unit", "battery", "status", "timestamp", "anomaly", "location", "ingest_time")
TEXT_WIDTHS = {"device_type": 50, "device_id": 64, "unit": 10, "status": 32, "timestamp": 32, "location": 100}


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _plain(x):
    import numpy as np

    if isinstance(x, int):
        return str(x)
    return np.format_float_positional(x, trim="-")


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if _is_number(v):
        return _plain(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def conform(data: bytes):
    """(reason, typed row) of a stream record under the warehouse rules."""
    try:
        obj = parse_object(data.decode("utf-8"))
    except UnicodeDecodeError:
        obj = None
    if obj is None:
        return "invalid_json", None
    row, reason = {}, None
    for col in WAREHOUSE_COLUMNS:
        v = obj.get(col)
        if v is None:
            row[col] = None
            continue
        if col in TEXT_WIDTHS:
            t = json_text(v)
            ok = len(t.encode("utf-8")) <= TEXT_WIDTHS[col]
        elif col == "reading":
            ok = _is_number(v) and math.isfinite(v) and -(2**63) <= math.trunc(v) < 2**63
            t = math.trunc(v) if ok else None
        elif col == "battery":
            ok = _is_number(v) and math.isfinite(v) and v == math.floor(v) and -(2**15) <= v < 2**15
            t = int(v) if ok else None
        elif col == "anomaly":
            ok, t = isinstance(v, bool), v
        else:
            ok = _is_number(v) and math.isfinite(v)
            t = float(v) if ok else None
        if not ok and reason is None:
            reason = col
        row[col] = t
    return reason, (row if reason is None else None)
