"""Pack documents into training sequences without mixing what belongs apart.

Best fit decreasing with conflicts: a sequence never holds two documents of
one source, nor two of one cluster of copies and near copies. Documents are dealt into
groups of bounded size by hash, and each group is packed on its own.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream.llm.encoding import word_counter
from meterstream.llm.ngram_join import JoinSettings, near_duplicates, signature_columns
from meterstream.llm.shingles import runs
from meterstream.llm.tables import stored


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """The bin and the place in it for each item, taken in the given order.

    Open bins are kept by residual space; each carries a bitmap of its sources
    and one of its clusters. From the tightest bin that has room, the search
    moves on to the next until one has neither the item's source nor its
    cluster; without one a bin is opened. Null sources and clusters conflict
    with nothing. Of equally tight bins the first opened wins.
    """
    bits: dict = {}
    residual: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        s = 0 if source is None else 1 << bits.setdefault(("source", source), len(bits))
        c = 0 if cluster is None else 1 << bits.setdefault(("cluster", cluster), len(bits))
        at = bisect_left(residual, (size, -1))
        while at < len(residual) and (held[residual[at][1]][0] & s or held[residual[at][1]][1] & c):
            at += 1
        if at < len(residual):
            room, number = residual.pop(at)
        else:
            room, number = capacity, len(held)
            held.append((0, 0))
        held[number] = (held[number][0] | s, held[number][1] | c)
        placed.append((number, capacity - room))
        if room > size:
            insort(residual, (room - size, number))
    return placed


def token_lengths(docs: DataFrame, tokenizer: str, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """doc_id, source, n_tokens, a digest of the text as the cluster of its copies, and the signature of its n-grams.

    Null texts have no tokens. Tokens and n-grams come from one reading of each distinct word.
    """
    cluster = F.when(F.col("text") != "", F.xxhash64("text"))
    kept = ["doc_id", "source", "cluster"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                sizes, words = counter.count(part.column("text"))
                columns = signature_columns([runs(w, settings.words) for w in words], settings)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(sizes, pa.int64()), *columns], [*kept, "n_tokens", "digest", "size", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), cluster.alias("cluster"), "text")
    return rows.mapInArrow(count, "doc_id long, source string, cluster long, n_tokens long, digest binary, size long, bands array<long>")


def with_near_copies(lengths: DataFrame, classes: DataFrame) -> DataFrame:
    """``lengths`` with the clusters of equal texts joined by ``classes``, the classes of near duplicates by doc_id.

    Texts without words have no such class and keep the cluster of their copies,
    as do rows without an id, unless a row with an id has the same text.
    """
    linked = classes.where("n_links > 0").select("doc_id", "class_id")
    known = lengths.join(linked, "doc_id").groupBy("cluster").agg(F.min("class_id").alias("class_id"))
    return lengths.join(known, "cluster", "left").select("doc_id", "source", F.coalesce("class_id", "cluster").alias("cluster"), "n_tokens")


def pack(lengths: DataFrame, capacity: int = 2048, group_size: int = 4096) -> DataFrame:
    """Where each part of each document goes: doc_id, part, n_tokens, sequence, position.

    ``lengths`` has doc_id, source, cluster and n_tokens. A document longer
    than ``capacity`` is cut into full parts and a rest; one without tokens
    takes no room but keeps its row. Documents are packed in groups of about
    ``group_size``, dealt by the hash of their id, longest part first.
    """
    lengths = stored(lengths, "token-lengths")
    last = F.greatest(F.ceil(F.col("n_tokens") / capacity).cast("int") - 1, F.lit(0))
    parts = lengths.withColumn("part", F.explode(F.sequence(F.lit(0), last)))
    size = F.least(F.lit(capacity), F.col("n_tokens") - F.col("part") * capacity).cast("int")
    groups = max(1, -(-lengths.count() // group_size))
    rows = parts.select("doc_id", "source", "cluster", "part", size.alias("n_tokens"), F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    full = rows.where(F.col("n_tokens") == capacity)  # fills a sequence alone
    alone = full.select("doc_id", "part", "n_tokens", F.concat_ws("-", F.lit("full"), "doc_id", "part").alias("sequence"), F.lit(0).alias("position"))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("part", "ascending")])
        sizes, sources, clusters = (table.column(c).to_pylist() for c in ("n_tokens", "source", "cluster"))
        placed = best_fit(sizes, sources, clusters, capacity)
        group = table.column("group")[0].as_py()
        names = pa.array([f"{group}-{number}" for number, _ in placed], pa.string())
        return table.select(["doc_id", "part", "n_tokens"]).append_column("sequence", names).append_column("position", pa.array([p for _, p in placed], pa.int32()))

    rest = rows.where(F.col("n_tokens") < capacity).groupBy("group")
    return rest.applyInArrow(fit, "doc_id long, part int, n_tokens int, sequence string, position int").union(alone)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack whole documents by their token counts; near copies never share a sequence."""
    lengths = stored(token_lengths(docs, tokenizer), "text-lengths")
    signed = lengths.select(F.col("doc_id").alias("id"), "digest", "size", "bands")
    return pack(with_near_copies(lengths, near_duplicates(docs, signed=signed)), capacity)
