"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node of its component: (node, root).

    Every round moves all nodes to their smallest neighbour, and on to where
    that one and its target moved, and rewrites the edges between the nodes
    moved to, until no edge is left. Nothing but the
    emptiness of the edge table reaches the driver, and each round is
    checkpointed. A node with no edge but to itself keeps its own label.
    """
    work_dir(edges.sparkSession)  # sets the checkpoint folder where only the configuration names it
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    both = both.where("a <> b")
    while not both.isEmpty():
        move = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("to"))
        for _ in range(2):
            move = move.checkpoint()
            onward = move.select(F.col("a").alias("to"), F.col("to").alias("onward"))
            move = move.join(onward, "to").select("a", F.col("onward").alias("to"))
        move = move.checkpoint()
        labels = (
            labels.join(move, labels["root"] == move["a"], "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
        ends = move.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        moved = both.join(move, "a").join(ends, "b").where(F.col("to") != F.col("to_b"))
        both = moved.select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct().checkpoint()
    return labels
