"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (larger ones, or smaller ones and itself) to its smallest neighbour."""
    if large:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        linked = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        linked = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(item, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates large and small stars until nothing changes, which takes a
    number of rounds that grows with the logarithm of the graph's size.  A node
    with many neighbours is joined, never gathered.
    """
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    now = stored(edges.where("a <> b").select("a", "b").distinct())
    before, after = None, mark(now)
    while before != after and after[0]:
        now = stored(_star(_star(now, True), False))
        before, after = after, mark(now)
    return now.select(F.col("a").alias("item"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("item"), F.col("b").alias("component"))).distinct()
