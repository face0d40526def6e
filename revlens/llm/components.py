"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import written


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest reachable node of every node that has a link: node, component.

    `links` has the long columns `a` and `b`. Each pass points every node's larger
    neighbours, then its smaller ones, at the smallest node near it, until only stars are
    left; the number of passes grows with the logarithm of the longest path. A node with
    very many links is only ever aggregated and joined, never gathered in one place. Each
    pass is written to `folder`. Self-links and repeated links change nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, step, before = written(edges, f"{folder}/links"), 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours of a node move to the smallest node near it.
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        # A node and its smaller neighbours move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = written(small.where("a > b").distinct(), f"{folder}/pass{step}")
        # Only stars are left once no node is both a child and a parent and none moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
