"""Connected components of a graph given as a table of edges.

Large-star and small-star steps alternate: the first links every node's larger neighbours to the
smallest node it knows, the second does so for the smaller ones. Chains shrink by a constant factor
each time, so rounds grow with the logarithm of a component's length, and the table never holds more
edges than at the start. Every step is a grouped minimum and a join; nothing is gathered per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another one; root is the component's smallest node.

    ``edges`` has two columns of one ordered type. Direction, repeats, self-loops and nulls don't matter.
    Runs until nothing changes, however long the chains are.
    """
    scratch = Scratch(edges.sparkSession)
    a, b = edges.columns[:2]
    links = scratch.keep(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                         .where("u > v").distinct(), "links")  # with a null, u and v are equal
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
                 .unionByName(low.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        last, scratch = scratch, Scratch(edges.sparkSession)
        links = scratch.keep(large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                             .unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        last.clear()
