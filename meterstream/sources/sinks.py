"""Append-once table writes, materialisation and the console sink.

Tables are Parquet folders. ``append_once`` makes a write idempotent by key:
rows whose key is already stored are skipped, so rerunning a job or
replaying a micro-batch, also one that stopped between its write and its
commit, never stores a row twice. The existing keys are read only within the
few narrow ranges that the new keys lie in; Parquet row-group statistics prune
the rest. Keys grow with arrival, so the check stays cheap as the table grows,
and a late row adds one short range of its own.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger("meterstream")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Everything derived afterwards sees one fixed result: the clock, the
    existing-key checks and the rows stay the same for every output written
    from it, and a lost executor recomputes nothing upstream.
    """
    return df.checkpoint(eager=True)


def key_ranges(df: DataFrame, key: str, most: int = 32, cells: int = 4096) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold every whole-number ``key`` of ``df`` and leave out the widest gaps between them.

    Keys are first summed up in ``cells`` equal cells, so only a few numbers
    reach the driver however many rows there are. Nulls lie in no range.
    """
    ends = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if ends["lo"] is None:
        return []
    width = (ends["hi"] - ends["lo"]) // cells + 1
    cell = F.floor((F.col(key) - F.lit(ends["lo"])) / width)
    found = df.where(F.col(key).isNotNull()).groupBy(cell).agg(F.min(key), F.max(key)).collect()
    held = sorted((r[1], r[2]) for r in found)
    gaps = {i: held[i][0] - held[i - 1][1] for i in range(1, len(held)) if held[i][0] - held[i - 1][1] > width}
    gaps = sorted(gaps, key=gaps.get, reverse=True)[: most - 1]
    cuts = [0, *sorted(gaps), len(held)]
    return [(held[a][0], held[b - 1][1]) for a, b in zip(cuts, cuts[1:])]


def append_once(df: DataFrame, path: str, key: str, partition_by: str | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not stored at ``path`` yet, and return them.

    ``df`` should be materialised: its keys are read twice before the write.
    """
    new = df
    if path_exists(df.sparkSession, path):
        ranges = key_ranges(df, key)
        if not ranges:
            return df
        near = reduce(or_, [F.col(key).between(lo, hi) for lo, hi in ranges])
        stored = df.sparkSession.read.schema(StructType([df.schema[key]])).parquet(path).filter(near)
        new = df.join(stored, key, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return new  # compares with the files listed before the write


def console(df: DataFrame) -> None:
    """Print every row with full-width cells, a partition at a time."""
    print(" | ".join(df.columns))
    for row in df.toLocalIterator():
        print(" | ".join(str(value) for value in row))
