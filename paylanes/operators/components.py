"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylanes.sources.sinks import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (a, b) the smallest node that it is connected with.

    Alternates two steps until the edges no longer change: every node links its larger
    neighbours, then itself and its smaller neighbours, to the smallest node it knows. This
    turns each component into a star in a number of rounds that grows with the logarithm of
    its size. Each round is written to the shared folder. Returns (node, root), roots
    included; edges with a null end are ignored and an empty table gives an empty one.
    """
    edges = edges.select("a", "b").filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = stored(edges, "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.filter("a <> b").distinct()
        # every remaining edge leads from a node to a smaller one
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least).filter("a <> b").distinct()
        edges = stored(edges, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "root")
        state = now
