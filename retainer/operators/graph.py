"""Connected components of links between numbered things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainer.sources.workspace import Scratch


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``(a, b)`` links as ``(node, component)``.

    ``component`` is the smallest node reachable. Each pass hangs every
    neighbour of a node under the smallest one (first the larger neighbours,
    then the smaller ones), until every component is a star around its
    smallest node; the number of passes grows with the logarithm of the
    longest chain. Passes are written, and removed once the next one is. Only
    nodes that have a link are returned; a link with null is none.
    """
    scratch = Scratch(links.sparkSession, "links")
    edges = scratch.written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = scratch.written(
            large.join(small, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a > b").distinct()
        )
        scratch.keep_last()
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
