"""Connected components of a graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours from the smallest node around ``a``: the larger ones, or the smaller ones and ``a``."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = edges.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    joined = edges.join(smallest, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("_m").alias("b")).union(smallest.select("a", F.col("_m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)`` but the roots, the smallest node of each component.

    Each round at least halves the longest way to a root in practice; only the
    number of edges and their checksum come back to the driver.
    """
    edges, before = stored(edges.where("a != b").distinct()), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = now, stored(_stars(_stars(edges, larger=True), larger=False))
