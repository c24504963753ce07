"""User identity clusters: connected components of users linked by shared cards or devices.

Users and shared values (a device address or a card hash) form a bipartite graph: each
user links to its values, never to every other user of a value, so a device shared by a
third of all users adds one edge per user instead of a quadratic number of pairs. Components are then found
to completion, in rounds that grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.components import connected_components

CLEAN_USER_PATTERN = r"^U[0-9]+$"


def identity_edges(profiles: DataFrame, cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (cleaned user IDs) and user-to-value edges from device addresses and card hashes."""
    valid = F.col("user_id").rlike(CLEAN_USER_PATTERN)
    nodes = (profiles.select("user_id").unionByName(cards.select("user_id"))
             .where(valid).distinct())
    devices = profiles.where(valid & F.col("device_address").isNotNull()).select(
        "user_id", F.concat(F.lit("device:"), F.col("device_address")).alias("value"))
    card_links = cards.where(valid & F.col("credit_card_number").isNotNull()).select(
        "user_id", F.concat(F.lit("card:"), F.col("credit_card_number")).alias("value"))
    edges = devices.unionByName(card_links).distinct()
    return nodes, edges


def user_identity_clusters(profiles: DataFrame, cards: DataFrame) -> DataFrame:
    nodes, edges = identity_edges(profiles, cards)
    # User IDs start with U and values in lower case, so a component's smallest node is a user.
    roots = connected_components(edges).withColumnRenamed("node", "user_id")
    clusters = nodes.join(roots, "user_id", "left").select("user_id", F.coalesce("root", "user_id").alias("cluster_id"))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("user_id", "cluster_id",
                                                     F.col("cluster_size").cast("bigint"))
