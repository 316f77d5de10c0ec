"""Exact top-k search by inner product with M-trees.

Vectors become points of a metric space in which a larger inner product with
a query is a smaller distance to it. The distinct vectors are dealt over trees
of bounded size. A tree is a table of pages; a page holds routing points with
covering radii, or vectors, each with its distance to the page's own routing
point. The search always opens the nearest page, and uses those stored
distances and the triangle inequality to leave distances uncomputed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterstream.llm.tables import stored


@dataclass(frozen=True)
class TreeSettings:
    """Distinct vectors of a tree, entries of a page, and queries searched in one task."""

    tree_size: int = 8192
    page_size: int = 128
    query_block: int = 4096


PAGES = "tree int, page int, leaf boolean, points binary, parent_distance array<double>, radius array<double>, child array<long>, ids array<array<long>>"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((a - b) ** 2).sum(axis=-1), 0))


def build_pages(points: np.ndarray, page_size: int) -> list[dict]:
    """Bulk-load an M-tree top down over the rows of ``points``; page 0 is the root.

    A page too large to be a leaf is dealt to up to ``page_size`` of its own
    points, each point to the nearest. Entries of a leaf name rows; those of an
    inner page name child pages.
    """
    pages: list[dict] = [{}]
    random = np.random.default_rng(11)
    todo = [(0, np.arange(len(points)), points[:1].mean(axis=0))]
    while todo:
        number, rows, centre = todo.pop()
        if len(rows) <= page_size:
            pages[number] = {"leaf": True, "points": points[rows], "radius": np.zeros(len(rows)), "child": rows, "parent_distance": _distances(points[rows], centre)}
            continue
        pivots = points[random.choice(rows, min(page_size, -(-2 * len(rows) // page_size)), replace=False)]
        gaps = (pivots**2).sum(axis=1)[None, :] - 2 * points[rows] @ pivots.T
        nearest = gaps.argmin(axis=1)
        if (nearest == nearest[0]).all():  # points too close to tell apart
            nearest = np.arange(len(rows)) % len(pivots)
        used = np.unique(nearest)
        parts = [rows[nearest == p] for p in used]
        first = len(pages)
        pages.extend({} for _ in parts)
        pages[number] = {
            "leaf": False,
            "points": pivots[used],
            "radius": np.array([_distances(points[part], pivots[p]).max() for part, p in zip(parts, used)]),
            "child": np.arange(first, first + len(parts)),
            "parent_distance": _distances(pivots[used], centre),
        }
        todo += [(first + i, part, pivots[p]) for i, (part, p) in enumerate(zip(parts, used))]
    return pages


def search(pages: list[dict], lift: float, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The best ``k`` (score, id) of a tree for one query, without the id ``own``; ties go to smaller ids."""
    best: list[tuple[int, int]] = []  # a heap of (score, -id)
    norm = float(query @ query) + lift
    queue: list[tuple[float, int, float]] = [(0.0, 0, -1.0)]
    while queue:
        least, number, to_parent = heapq.heappop(queue)
        worst = np.sqrt(max(0.0, norm - 2 * best[0][0])) if len(best) == k else np.inf
        slack = 1e-6 * (1 + np.sqrt(norm))  # rounding must not hide a tie
        if least > worst + slack:
            break
        page = pages[number]
        near = page["points"]
        at = slice(None)
        if to_parent >= 0 and worst < np.inf:
            at = np.flatnonzero(np.abs(to_parent - page["parent_distance"]) - page["radius"] <= worst + slack)
            near = near[at]
        products = near[:, :-1] @ query
        if page["leaf"]:
            rows = np.arange(len(page["points"]))[at]
            if len(best) == k:
                good = products >= best[0][0]
                rows, products = rows[good], products[good]
            for row, score in zip(rows, products):
                for key in page["ids"][row]:
                    if key != own:
                        if len(best) < k:
                            heapq.heappush(best, (int(score), -key))
                        else:
                            heapq.heappushpop(best, (int(score), -key))
            continue
        # the query lies at height 0, the routing points at their own height
        squares = (near**2).sum(axis=1) + float(query @ query) - 2 * products
        distances = np.sqrt(np.maximum(squares, 0))
        bounds = np.maximum(0, distances - page["radius"][at])
        for bound, child, distance in zip(bounds, page["child"][at], distances):
            if bound <= worst + slack:
                heapq.heappush(queue, (float(bound), int(child), float(distance)))
    return [(score, -key) for score, key in best]


def _padded(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors.to_pylist()):
        out[row, : len(vector)] = vector
    return out


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null where the vector or a component is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def tree_pages(vectors: DataFrame, k: int, width: int, trees: int, settings: TreeSettings) -> DataFrame:
    """Build the trees over the distinct vectors of (vec_id, vector).

    Of each distinct vector the ``k`` + 1 smallest ids are kept: no others can
    be among a query's best ``k``, whether or not one is the query itself.
    """
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = vectors.withColumn("copy", order).where(F.col("copy") <= k + 1)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    dealt = distinct.withColumn("tree", F.pmod(F.xxhash64("vector"), F.lit(trees)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        points, ids = _padded(table.column("vector"), width), table.column("ids").to_pylist()
        norms = (points**2).sum(axis=1)
        points = np.column_stack([points, np.sqrt(norms.max() - norms)])  # all points at one distance from the origin
        rows = []
        for number, page in enumerate(build_pages(points, settings.page_size)):
            rows.append({
                "tree": table.column("tree")[0].as_py(), "page": number, "leaf": page["leaf"], "points": page["points"].tobytes(),
                "parent_distance": page["parent_distance"].tolist(), "radius": page["radius"].tolist(), "child": page["child"].tolist(),
                "ids": [ids[r] for r in page["child"]] if page["leaf"] else [],
            })
        return pa.Table.from_pylist(rows, schema=page_schema)

    numbers, longs = pa.list_(pa.float64()), pa.list_(pa.int64())
    page_schema = pa.schema([
        ("tree", pa.int32()), ("page", pa.int32()), ("leaf", pa.bool_()), ("points", pa.binary()),
        ("parent_distance", numbers), ("radius", numbers), ("child", longs), ("ids", pa.list_(longs)),
    ])
    return stored(dealt.groupBy("tree").applyInArrow(build, PAGES), "tree-pages")


def top_k(vectors: DataFrame, queries: Column, k: int = 5, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """The ``k`` highest integer inner products of each query row with all other rows.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition that picks
    the query rows, where null picks none. Returns query_id, rank (from 1), vec_id and score; ties go
    to smaller ids, and fewer rows come back where there are fewer candidates.
    Vectors that are null or hold a null or non-finite component take no part;
    shorter vectors count as padded with zeros. Rows that share an id are never
    candidates for each other, and a row stored again with the same vector
    counts once. Queries are searched in blocks, each against
    every tree.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding")).alias("vector"), F.coalesce(queries, F.lit(False)).alias("is_query"))
    whole = whole.where("vector IS NOT NULL").groupBy("vec_id", "vector").agg(F.max("is_query").alias("is_query"))
    whole = stored(whole, "whole-vectors")
    sizes = whole.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.count_if("is_query").alias("queries")).first()
    width, trees, blocks = sizes["width"] or 1, max(1, -(-sizes["n"] // settings.tree_size)), max(1, -(-sizes["queries"] // settings.query_block))
    pages = tree_pages(whole.select("vec_id", "vector"), k, width, trees, settings)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = whole.where("is_query").select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(trees).alias("tree"))
    held = pages.withColumn("block", every(blocks))

    def answer(tree: pa.Table, asked: pa.Table) -> pa.Table:
        opened: list[dict] = []
        for row in tree.sort_by("page").to_pylist():
            arrays = {c: np.array(row[c]) for c in ("parent_distance", "radius", "child")}
            opened.append({"leaf": row["leaf"], "ids": row["ids"], "points": np.frombuffer(row["points"]).reshape(-1, width + 1), **arrays})
        lift = float((opened[0]["points"][0] ** 2).sum()) if opened else 0.0
        found = []
        if opened:
            for key, query in zip(asked.column("vec_id").to_pylist(), _padded(asked.column("vector"), width)):
                found += [(key, other, score) for score, other in search(opened, lift, query, key, k)]
        columns = list(zip(*found)) or [()] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    near = held.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInArrow(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
