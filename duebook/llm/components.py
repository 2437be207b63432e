"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.staging import staged


def _with_least(edges: DataFrame) -> DataFrame:
    """Each directed edge (a, b) with the least node next to a, a included."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the least node that edges lead to.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; nodes
    without an edge don't appear.  Each round hangs every node's larger
    neighbours, then its smaller ones, below the least node next to it, until
    only stars are left.  The number of rounds grows with the logarithm of the
    longest path.
    """
    links = staged(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _with_least(large)
        small = near.select("a", F.col("low").alias("b")).unionByName(near.select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = staged(small.filter("a != b").distinct(), "edges")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
