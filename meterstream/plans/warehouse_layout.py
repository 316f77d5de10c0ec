"""Lay the warehouse table out so that a meter, a day, or both are found in few files."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream.operators.warehouse import WAREHOUSE_COLUMNS
from meterstream.plans.warehouse_load import read_warehouse


def lay_out(warehouse: DataFrame, path: str, files: int = 64) -> DataFrame:
    """Write every row of ``warehouse`` to the new folder ``path`` in ``files`` files of about equal size, and read it back.

    Rows are cut into slices by meter, and each slice into files by ingest time.
    Slices run through time in turns forwards and backwards, so a file that
    spans two of them still covers a short time. A meter that fills more than a
    slice is cut by time there too. Rows without a meter or a time come first.
    The old table is only read, so a failed run leaves it as it was; readers
    move to the new folder once this returns. A table with fewer rows than
    ``files`` gets fewer files.
    """
    time = F.coalesce(F.nanvl("ingest_time", F.lit(0.0)), F.lit(0.0))
    place = F.struct(F.coalesce("device_id", F.lit("")).alias("meter"), time.alias("time"))
    slices = max(1, round(math.sqrt(files)))

    # Where each slice ends, from the two columns that decide it: one row per slice.
    ranges = warehouse.select(place.alias("place")).repartitionByRange(slices, "place")
    ends = sorted(tuple(r["end"]) for r in ranges.groupBy(F.spark_partition_id()).agg(F.max("place").alias("end")).collect())
    after = [(place > F.struct(F.lit(meter).alias("meter"), F.lit(at).alias("time"))).cast("int") for meter, at in ends[:-1]]
    number = reduce(add, after, F.lit(0))

    rows = warehouse.select(*WAREHOUSE_COLUMNS, number.alias("slice"), F.monotonically_increasing_id().alias("row"))  # parts equal rows
    turned = F.when(F.col("slice") % 2 == 0, time).otherwise(-time)
    dealt = rows.repartitionByRange(files, F.col("slice"), turned, F.col("row")).sortWithinPartitions("device_id", "ingest_time")
    dealt.select(*WAREHOUSE_COLUMNS).write.parquet(path)
    return read_warehouse(warehouse.sparkSession, path)
