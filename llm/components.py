"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for
    every node but the roots.  ``edges`` has columns ``a`` and ``b``.

    Alternates two steps that keep the components and shorten every path:
    link larger neighbours to a node's smallest one, then the smaller ones.
    Each round is written down; the number of rounds grows with the logarithm
    of the longest path."""
    ordered = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(ordered(edges), "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = ordered(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        linked = larger.join(smallest, "a").select(F.inline(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct(F.col("a"), F.col("m").alias("b")))))
        edges = written(ordered(linked), "components")
