"""Connected components of a distributed graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` that isn't the smallest of its component.

    Every round hangs each node's larger neighbours on its smallest one, then
    its smaller neighbours, until every component is a star around its smallest
    node. The number of rounds grows with the logarithm of the longest path.
    The graph stays distributed; each round is written to shared storage.
    """
    edges = saved(_downward(links.select("a", "b")), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        lower = hung.groupBy("a").agg(F.min("b").alias("m"))
        small = hung.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(_downward(small.unionByName(lower.select("a", F.col("m").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
