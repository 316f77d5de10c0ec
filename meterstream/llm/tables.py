"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterstream.session import run_folder


#: Rows that go to Python together; texts are long, and each core holds such a batch several times over.
BATCH_ROWS = 2000


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches that fit the memory of an executor, also where texts are long."""
    if not 0 < int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, a file or a folder of part files."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    What follows starts from the files, so a lost executor repeats nothing upstream.
    """
    small_batches(df.sparkSession)
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
