"""Connected components of a large graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node can reach, as ``node`` and ``component``.

    ``edges`` has two id columns; nodes without an edge to another node are
    absent.  Every round first hangs the larger neighbours of a node, then the
    smaller ones, on the smallest node next to it, until each component is a
    star around its smallest id.  The number of rounds grows with the logarithm
    of the graph.
    """
    a, b = edges.columns
    edges = saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct(),
                  "edges")
    state = None
    while state != (state := _state(edges)):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        edges = saved(small.filter("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
