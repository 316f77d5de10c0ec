"""K-means clustering of 64-component vectors on packed bit planes.

Bit j of all 64 components of a vector is packed into one unsigned 64-bit
number, its plane j. The inner product of two vectors is then a weighted sum
of the ones that their planes have in common, which gives exact distances
from a few ANDs and bit counts. Vectors are packed once and stored; each
round reads only the planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterstream.llm.metric_tree import whole_numbers
from meterstream.llm.tables import stored

COMPONENTS = 64

#: Larger components could take a squared distance past 64 bits.
LARGEST = 1 << 27


def plane_weights(planes: int) -> np.ndarray:
    """What a one counts in each plane of a two's-complement number, whose top bit is negative."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(vectors: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of whole-number ``vectors`` (n x 64): n x planes unsigned 64-bit numbers."""
    bits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of packed vectors (n x planes) with packed ``others`` (k x planes)."""
    weights = plane_weights(planes.shape[1])
    total = np.zeros((len(others), len(planes)), np.int64)
    for i, one in enumerate(np.ascontiguousarray(planes.T)):
        part = np.zeros_like(total)
        for j, other in enumerate(others.T):
            part += np.bitwise_count(one[None, :] & other[:, None]).astype(np.int64) * weights[j]
        total += part * weights[i]
    return total.T


def plane_sums(planes: np.ndarray) -> np.ndarray:
    """The componentwise sum of packed vectors."""
    bits = np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8).reshape(len(planes), planes.shape[1], 8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def packed_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Store (vec_id, planes, square) of all vectors that take part; also give their number of planes."""
    whole = vectors.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), scale).alias("vector"))
    whole = whole.where((F.size("vector") == COMPONENTS) & (F.array_max("vector") <= LARGEST) & (F.array_min("vector") >= -LARGEST))
    reach = whole.agg(F.greatest(F.max(F.array_max("vector")), -F.min(F.array_min("vector")))).first()[0]
    planes = int(reach or 0).bit_length() + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, COMPONENTS)
            flat = pack(values, planes).astype("<u8").reshape(-1).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * planes, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists, pa.array((values**2).sum(axis=1))], ["vec_id", "planes", "square"])

    return stored(whole.mapInArrow(packed, "vec_id long, planes array<long>, square long"), "bit-planes"), planes


def nearest(batch: pa.RecordBatch, planes: int, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The planes of a batch's vectors, each one's nearest centroid (of equals the first) and the squared distance to it."""
    values = batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, planes)
    gaps = (centroids**2).sum(axis=1)[None, :] - 2 * products(values, pack(centroids, planes))
    cluster = gaps.argmin(axis=1)
    return values, cluster, gaps[np.arange(len(values)), cluster] + batch.column("square").to_numpy()


def first_centroids(packed: DataFrame, planes: int, k: int, salt: str) -> np.ndarray:
    """The ``k`` vectors whose salted ids have the smallest SHA-256, in that order."""
    order = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = packed.select(order.alias("order"), "planes").orderBy("order", "planes").limit(k).collect()  # k rows
    found = np.array([r["planes"] for r in rows], np.int64).reshape(-1, planes).view(np.uint64)
    return np.array([plane_sums(row[None, :]) for row in found], np.int64).reshape(-1, COMPONENTS)


def centroid_clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, salt: str = "2:") -> DataFrame:
    """Cluster the vectors after turning each component x into floor(``scale`` * x).

    Returns vec_id, cluster, distance (squared, to the centroid), and per
    cluster cluster_inertia and centroid_sha256; inertia sums up all
    distances. Every round moves each centroid to the mean of its vectors,
    rounded down; one without vectors stays. Only vectors of exactly 64
    components take part, none of them null, non-finite or, scaled, beyond
    2^27 in size. With fewer than ``k`` vectors each starts a cluster.
    Repeated rows each count.
    """
    packed, planes = packed_vectors(vectors, scale)
    centroids = first_centroids(packed, planes, k, salt)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                values, cluster, _ = nearest(batch, planes, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                for c in np.unique(cluster):
                    totals[c] += plane_sums(values[cluster == c])
            table = np.column_stack([counts, totals])
            at = np.indices(table.shape)
            columns = [pa.array(at[0].ravel(), pa.int32()), pa.array(at[1].ravel(), pa.int32()), pa.array(table.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "total"])

        exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        rows = packed.mapInArrow(sums, "cluster int, place int, total long").groupBy("cluster", "place").agg(exact).collect()  # k x 65 numbers
        found = {(r["cluster"], r["place"]): int(r["total"]) for r in rows}
        means = centroids.copy()
        for c in range(len(centroids)):
            if count := found.get((c, 0)):
                means[c] = [found[c, place + 1] // count for place in range(COMPONENTS)]
        return means

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = nearest(batch, planes, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned-vectors")
    digests = [(c, ",".join(map(str, row))) for c, row in enumerate(centroids.tolist())]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid string")
    per_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(named, "cluster")
    whole = per_cluster.select("cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"), F.sha2("centroid", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(whole), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # k rows
