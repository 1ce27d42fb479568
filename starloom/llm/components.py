"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node that it can reach: ``node`` and ``root``.

    ``links`` has the integer columns ``a`` and ``b``.  Nodes are hooked to their smallest
    neighbour, alternately over all neighbours and over smaller ones, until nothing
    changes; the number of rounds grows with the logarithm of a component's size.
    A hub with many links is reduced to a minimum before rows move, and the join
    back can be split, so no task gets all links of a hub.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hooked = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = hooked.groupBy("u").agg(F.min("v").alias("m"))
        joined = hooked.join(smaller, "u")
        edges = materialize(joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(smaller.select("u", "m")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        before = state
