"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.session import checkpoint_root

EDGES_PER_TASK = 200_000


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared checkpoint folder, so that lost executors cost nothing."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one task's edges: each node but the smallest of its group, with that smallest."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while node in above:
            up = above[node]
            above[node] = above.get(up, up)
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            if low != high:
                above[high] = low
    nodes = list(above)
    yield pa.record_batch({"a": pa.array(nodes, pa.int64()), "b": pa.array(map(root, nodes), pa.int64())})


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that it reaches) of all linked nodes.

    ``edges`` has the columns ``a`` and ``b``.  Every task first joins what its own
    edges join, about EDGES_PER_TASK of them.  What several tasks hold is joined in
    turns: every node hands its larger neighbours to its smallest one, then its smaller
    ones, until each component is a star.  The number of turns grows with the logarithm
    of its size.  Nodes without an edge to another node are left out.
    """
    links = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    # Few edges go into few files, however many partitions the session shuffles into.
    slices = links.count() // EDGES_PER_TASK + 1

    def joined(frame: DataFrame) -> DataFrame:
        return settled(frame.coalesce(slices).mapInArrow(stars, "a bigint, b bigint"))

    links, before = joined(links), None
    while slices > 1:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        higher = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Written between the turns, so that no plan holds more than one of them.
        links = settled(higher.distinct().coalesce(slices))
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        lower = links.join(least, "a").select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b"))
        links = joined(lower.unionByName(least.select("a", F.col("low").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") / 2**20)).first()
        if state == before or not state[0]:
            break
        before = state
    links = links.distinct()
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return roots.unionByName(links.select(F.col("a").alias("id"), F.col("b").alias("component")))
