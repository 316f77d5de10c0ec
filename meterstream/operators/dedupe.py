"""One row per request or record.

The tables promise that rows equal in their key (upload_id, sequence) are
copies in full, so the distinct rows are one per key: one scan, and one
shuffle after copies within a task have been combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

REQUEST_COLUMNS = ("upload_id", "received_at", "tier", "route", "body")
RECORD_COLUMNS = ("sequence", "data")


def one_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` with ``columns`` (all columns when none are given).

    Rows equal in ``key`` must be equal in ``columns``.
    """
    return (df.select(*dict.fromkeys([key, *columns])) if columns else df).distinct().select(*(columns or df.columns))
