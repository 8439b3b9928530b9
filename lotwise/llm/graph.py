"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``); the root is the component's smallest node.

    Each round hangs the larger neighbours of a node on its smallest one, then
    does the same with the smaller neighbours. The number of rounds grows with
    the logarithm of the longest path. A node that only links to itself is left
    out, as are rows with a null end.
    """
    links = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _nearest(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = _nearest(large)
        small = large.join(nearest, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.unionByName(nearest.withColumnRenamed("least", "b")).distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if before == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
