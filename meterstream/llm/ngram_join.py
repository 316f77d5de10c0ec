"""Similarity self-join of texts on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; texts that agree in a band are
candidates, and every candidate group is verified on full n-gram sets. Texts
with equal sets are one class from the start, so copies are never paired with
each other. Large groups are dealt over blocks of bounded size, and every
pair of blocks that can hold a link is compared in a task of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.llm.components import components
from meterstream.llm.shingles import mixed, shingle_hashes
from meterstream.llm.tables import stored


@dataclass(frozen=True)
class JoinSettings:
    """``recall`` is the share of pairs at exactly ``similarity`` that banding finds.

    ``max_hashes`` bounds the signature; ``block_shingles`` the n-grams that a
    task compares with as many others.
    """

    words: int = 5
    similarity: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_shingles: int = 1_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the most rows (fewest false candidates) that reach ``recall`` within ``max_hashes``."""
    best = None
    for rows in range(1, max_hashes + 1):
        missed = 1 - similarity**rows
        bands = 1 if missed <= 0 else max(1, math.ceil(math.log(1 - recall) / math.log(missed)))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{max_hashes} hashes cannot reach recall {recall} at similarity {similarity}")
    return best


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit value per band of the MinHash signature; bands never share values."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at : at + 512, None] * factors).min(axis=0), out=least)
    value = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + row)
    return value.view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signature_columns(sets: list[np.ndarray], settings: JoinSettings) -> list[pa.Array]:
    """Per n-gram set its digest (null without words), its size and its band values."""
    bands, rows = choose_bands(settings.similarity, settings.recall, settings.max_hashes)
    digests = [_digest(s) if len(s) else None for s in sets]
    found = [band_hashes(s, bands, rows) if len(s) else None for s in sets]
    return [pa.array(digests, pa.binary()), pa.array([*map(len, sets)], pa.int64()), pa.array(found, pa.list_(pa.int64()))]


def signatures(docs: DataFrame, key: str, text: str, settings: JoinSettings) -> DataFrame:
    """Per row: id, digest, size and bands, as ``signature_columns`` gives them."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(value, settings.words) for value in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *signature_columns(sets, settings)], ["id", "digest", "size", "bands"])

    rows_in = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows_in.mapInArrow(sign, "id long, digest binary, size long, bands array<long>")


def _blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Deal the members (id, digest, cluster, size, copies) of candidate clusters over pairs of blocks.

    A small cluster is one block. A large one is cut by set size, as sets whose
    sizes differ by more than the similarity allows cannot be linked, and then
    by the hash of the id. Each member comes once for every pair of blocks in
    which it can have a link: columns pair, block and within are added, the last
    true where the pair compares a block with itself.
    """
    weight = F.greatest(F.col("size"), F.lit(500))
    size_class = F.floor(F.log(F.col("size")) / F.lit(-math.log(settings.similarity)) + 1e-9).cast("int")
    rows = members.withColumn("size_class", size_class)
    shares = rows.groupBy("cluster", "size_class").agg(F.ceil(F.sum(weight) / settings.block_shingles).cast("int").alias("blocks"), F.sum(weight).alias("weight"))
    plan = shares.groupBy("cluster").agg(
        F.map_from_entries(F.collect_list(F.struct("size_class", "blocks"))).alias("blocks"),  # a few dozen size classes
        F.sum("weight").alias("weight"),
    )

    def block(size_class: Column, number: Column) -> Column:
        return F.format_string("%04d-%08d", size_class, number)

    near = F.filter(F.map_keys("blocks"), lambda c: F.abs(c - F.col("size_class")) <= 1)
    others = F.flatten(F.transform(near, lambda c: F.transform(F.sequence(F.lit(0), F.element_at("blocks", c) - 1), lambda n: block(c, n))))
    rows = rows.join(plan, "cluster").withColumn(
        "block",
        F.when(F.col("weight") <= settings.block_shingles, "").otherwise(
            block(F.col("size_class"), F.pmod(F.xxhash64("id"), F.element_at("blocks", F.col("size_class"))).cast("int"))
        ),
    )
    rows = rows.withColumn("other", F.explode(F.when(F.col("block") == "", F.array(F.lit(""))).otherwise(others)))
    pair = F.concat_ws("/", F.col("cluster").cast("string"), F.least("block", "other"), F.greatest("block", "other"))
    return rows.select("id", "digest", "copies", "block", (F.col("block") == F.col("other")).alias("within"), pair.alias("pair"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sorted, distinct ``sets`` have in common."""
    n = len(sets)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    held = np.diff(np.append(first, len(values)))
    common = np.zeros((n, n), np.float32)
    rare = np.repeat((held > 1) & (held <= 16), held)
    v, o = values[rare], owner[rare]
    for step in range(1, 16):  # owners of a rare value stand next to each other
        same = v[step:] == v[:-step]
        if not same.any():
            break
        np.add.at(common.reshape(-1), o[:-step][same] * n + o[step:][same], np.float32(1))
    common += common.T
    often = np.flatnonzero(held > 16)
    for at in range(0, len(often), 2048):
        part = often[at : at + 2048]
        incidence = np.zeros((n, len(part)), np.float32)
        for column, k in enumerate(part):
            incidence[owner[first[k] : first[k] + held[k]], column] = 1
        common += incidence @ incidence.T
    return common


def linked(sets: list[np.ndarray], blocks: list[str], within: bool, similarity: float) -> np.ndarray:
    """Which sets are at least ``similarity`` alike, ``within`` one block or only between two, of which one may be empty."""
    size = np.array([len(s) for s in sets], np.float64)
    common = shared_counts(sets)
    links = np.array([row / (own + size - row) >= similarity - 1e-12 for own, row in zip(size, common)])  # by row, to save memory
    np.fill_diagonal(links, False)
    block = np.array([b == blocks[0] for b in blocks])
    return links if within else links & (block[:, None] != block)


def _roots(links: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row of its component."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            root[start], found = start, np.array([start])
            while len(found):
                found = np.flatnonzero(links[found].any(axis=0) & (root < 0))
                root[found] = start
    return root


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", settings: JoinSettings = JoinSettings(), signed: DataFrame | None = None
) -> DataFrame:
    """One row per document: its id, class_id and n_links.

    n_links counts the other documents whose n-gram sets are at least
    ``similarity`` alike, copies included. class_id is the smallest id among
    all documents reached over such links. A text without words has no links
    and is its own class. Ids should be unique: a repeated row counts as a
    copy, and different texts under one id fall into one class. ``signed``
    holds the signatures where they are already stored.
    """
    signed = stored(signatures(docs, key, text, settings), "signatures") if signed is None else signed
    sets = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.max("size").alias("size"))
    sets = stored(sets, "distinct-sets")

    # Candidates: an edge from each set to the first set in every band value that it shares.
    firsts = signed.where("digest IS NOT NULL").join(sets.select("digest", "id"), ["digest", "id"], "left_semi")
    banded = firsts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") < F.col("last"))
    edges = banded.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    clusters = components(edges)

    members = sets.join(clusters, sets["id"] == clusters["node"]).select("id", "digest", "size", "copies", F.col("root").alias("cluster"))
    dealt = _blocks(members, settings)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(members.select("id"), "id", "left_semi")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(t, settings.words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(_digest, found), pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["id", "digest", "shingles"],
            )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("digest", "ascending")])
        digests = table.column("digest").to_pylist()
        table = table.filter(pa.array([i == 0 or d != digests[i - 1] for i, d in enumerate(digests)]))  # repeated rows
        ids, copies = (table.column(c).to_numpy() for c in ("id", "copies"))
        sets = [np.frombuffer(b, np.uint64) for b in table.column("shingles").to_pylist()]
        found = linked(sets, table.column("block").to_pylist(), table.column("within")[0].as_py(), settings.similarity)
        counts = np.array([copies[row].sum() for row in found], np.int64)
        return pa.table({"id": ids, "root": ids[_roots(found)], "links": counts})

    full = texts.mapInArrow(hashed, "id long, digest binary, shingles binary")
    found = dealt.join(full, ["id", "digest"]).groupBy("pair").applyInArrow(compare, "id long, root long, links long")
    found = stored(found.where("links > 0"), "links")
    classes = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links")).join(classes, F.col("id") == F.col("node"))

    groups = sets.join(counted.select("id", "links", "root"), "id", "left").where("copies > 1 OR links > 0")
    groups = groups.select("digest", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    every = signed.select("id", "digest").join(groups, "digest", "left")
    return every.select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_first_of_class(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: JoinSettings = JoinSettings()) -> DataFrame:
    """The documents that are the first of their class of near duplicates, columns unchanged.

    Of rows that share an id one stays. Rows without an id all stay.
    """
    classes = near_duplicates(docs, key, text, settings)
    later = classes.where(F.col(key) != F.col("class_id")).select(key).hint("merge")  # its shuffle by id also serves the next step
    named = docs.where(F.col(key).isNotNull()).join(later, key, "left_anti").dropDuplicates([key])
    return named.select(*docs.columns).union(docs.where(F.col(key).isNull()))
