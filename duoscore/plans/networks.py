"""Collaboration networks of developers that share listing credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.functions.tokens import split_tokens
from duoscore.operators.graph import connected_components


def developer_collaboration_components(listings: DataFrame) -> DataFrame:
    """Per developer token: its network (smallest token of the component) and the network's size.

    Tokens of one developer cell are linked through the cell's smallest token,
    which joins them exactly as linking every pair would, with one edge per
    token instead of one per pair. Empty tokens are skipped; tokens are
    untrimmed and case-sensitive.
    """
    cells = listings.where(F.col("developer").isNotNull()).select(
        F.filter(split_tokens("developer"), lambda t: t != "").alias("tokens")
    ).where(F.size("tokens") > 0)
    credited = cells.select(F.array_min("tokens").alias("hub"), F.explode("tokens").alias("node"))
    nodes = credited.select("node").distinct()
    edges = credited.where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("src"), F.col("hub").alias("dst")
    ).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("network_size"))
    return comp.join(sizes, on="component").select(
        F.col("node").alias("developer"), F.col("component").alias("network"), "network_size"
    )
