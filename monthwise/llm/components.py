"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from monthwise.session import ensure_checkpoint_dir


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's neighbours (``large``: the larger ones, else the smaller ones) on the smallest of them."""
    both = edges.union(edges.select("b", "a")) if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = both.join(least, "a")
    if large:
        moved = hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (two columns of integers).

    Nodes are hung on smaller neighbours again and again until only stars are
    left, which takes about the logarithm of the longest path in rounds.  Each
    round is checkpointed, and only its row count and checksum reach the driver.
    Loops and repeated edges do no harm; rows with a null end are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    ends = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = ends.where(edges[a].isNotNull() & edges[b].isNotNull() & (edges[a] != edges[b])).distinct()
    seen = None
    while True:
        edges = _stars(_stars(edges, large=True), large=False).checkpoint()
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
