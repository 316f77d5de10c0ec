"""Token ids of documents in ORC files that readers can split and prune.

Each row holds a document's ids, which ORC stores as run-length encoded
integers in stripes. Rows ascend by document id over all files, and every
stripe carries a row index and a Bloom filter on the document ids, so a
reader of a few documents skips the rest from metadata alone, and readers of
everything share the work stripe by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterstream.llm.encoding import word_encoder

SCHEMA = "doc_id long, part int, start_in_part long, n_tokens int, tokens array<int>"
ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text") -> None:
    """Encode every text with the tokenizer file, append ``end_id`` and write the ids by ascending doc_id.

    A null text counts as empty. Rows that share a doc_id stay rows of their
    own, ordered by text. Documents are dealt over the files by ranges of
    doc_id; each row notes its file's place in that order and how many ids
    come before it in the file.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text")).repartitionByRange("doc_id")
    rows = rows.sortWithinPartitions("doc_id", "text").select("doc_id", F.spark_partition_id().alias("part"), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = word_encoder(tokenizer), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sizes, ids = encoder.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                offsets = np.append(0, np.cumsum(sizes + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("part"),
                        pa.array(before + offsets[:-1]),
                        pa.array(sizes + 1, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))),
                    ],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
                )
                before += int(offsets[-1])

    rows.mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str, documents: Column | None = None) -> DataFrame:
    """The stored documents; a condition on doc_id is pushed down to the files' indexes and Bloom filters."""
    rows = spark.read.schema(SCHEMA).orc(path)
    return rows if documents is None else rows.where(documents)


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and the ids' CRC-32.

    Only the totals of the files are ordered in one place; a document's start
    is its file's start and its own place in the file.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            values, cuts = tokens.values.to_numpy().astype("<i4"), tokens.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            kept = [batch.column(c) for c in ("doc_id", "part", "start_in_part")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(cuts).astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).mapInArrow(digest, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long")
    last = read_tokens(spark, path).select("part", (F.col("start_in_part") + F.col("n_tokens")).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = last.groupBy("part").agg(F.max("ids").alias("ids")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = rows.join(F.broadcast(files), "part")  # a row for each file
    return placed.select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
